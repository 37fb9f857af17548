"""Tests for tokenization, chunking and sequence packing."""

import math
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barframe.llm import packing, tokens
from barframe.llm.genetic import Island
from barframe.llm.packing import EvolutionConfig, assemble_sequences, pack_pieces
from barframe.llm.queries import VOCABULARY, packing_plan, table
from barframe.llm.tokens import (
    TOKEN_TYPE,
    Encoder,
    tokenize_into_pieces,
    get_tokenizer_path,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    INTERNAL_COLUMN_NAMES,
    collect_by_doc_id,
    make_edge_case_documents,
    generate_text,
)
from tests.samples import make_df, collect_sorted_tuples


@cache
def tokenizer(name=VOCABULARY):
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def encoder(name=VOCABULARY):
    return Encoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))


def plain_ids(text, name=VOCABULARY):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def encode_to_lists(texts, name=VOCABULARY):
    ids, offsets = encoder(name).encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def make_pieces_df(spark, lengths):
    return make_df(
        spark,
        "doc_id long, piece int, length long",
        [(doc_id, 0, int(n)) for doc_id, n in enumerate(lengths)],
    )


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    " ",
    "　",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "a",
    "é",
    "1",
    ".",
    ",",
    "漢",
    "😀",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join) | st.text(),
        max_size=5,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    assert encode_to_lists(texts) == list(map(plain_ids, texts))


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 0)
    for seed in (1, 2, 1):
        assert encode_to_lists([generate_text(600, seed)]) == [
            plain_ids(generate_text(600, seed))
        ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    name = "word_bpe_49k.json"
    texts = ["Two  Words", ""]
    assert encoder().encodes_by_word and not encoder(name).encodes_by_word
    assert encode_to_lists(texts, name) == [plain_ids(text, name) for text in texts]


def test_query_packs_all_tokens_with_near_optimal_sequence_count(spark, medium_data):
    rows = packing_plan(spark, medium_data).collect()
    tokens_by_doc = {
        doc_id: [*plain_ids(text), 0]
        for doc_id, text in collect_by_doc_id(
            table(spark, medium_data, "documents"), "text"
        ).items()
    }
    piece_lengths = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.piece):
        assert (row.piece, row.start) == (
            len(piece_lengths[row.doc_id]),
            sum(piece_lengths[row.doc_id]),
        )
        assert row.piece == 0 or row.length == 2048
        assert row.ids_crc32 == zlib.crc32(
            np.array(
                tokens_by_doc[row.doc_id][row.start : row.start + row.length], "<u4"
            )
        )
        piece_lengths[row.doc_id].append(row.length)
    assert {doc_id: sum(lengths) for doc_id, lengths in piece_lengths.items()} == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert (
        validate_and_count_sequences(rows, 2048)
        <= math.ceil(sum(map(len, tokens_by_doc.values())) / 2048) + 1
    )


def test_edge_case_rows_round_trip_through_packing(spark):
    pieces = tokenize_into_pieces(
        make_edge_case_documents(spark, "length"),
        get_tokenizer_path(VOCABULARY),
        512,
        end_id=7,
    )
    packed = pack_pieces(
        pieces.withColumns(
            {name: pieces.piece for name in (*INTERNAL_COLUMN_NAMES, "offset", "rank")}
        ),
        512,
    )
    rows = packed.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, TOKEN_TYPE)
        for row in assemble_sequences(packed).collect()
    }
    assert validate_and_count_sequences(rows, 512) == len(sequences)
    assert all(
        row[name] == row.piece
        for row in rows
        for name in (*INTERNAL_COLUMN_NAMES, "rank")
    )

    unpacked = [
        (
            row.doc_id,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length].tolist(),
        )
        for row in rows
    ]
    expected = [
        (doc_id, max(end - 512, 0), ids[max(end - 512, 0) : end])
        for doc_id, ids in (
            (doc_id, [*plain_ids(text), 7]) for doc_id, text in EDGE_CASE_ROWS
        )
        for end in range(len(ids), 0, -512)
    ]
    assert sorted(unpacked, key=str) == sorted(expected, key=str)


def test_genetic_packing_beats_best_fit_decreasing_regardless_of_partitioning(spark):
    lengths = np.sort(np.random.default_rng(0).integers(400, 900, 600))[::-1]
    island = Island(lengths, 2048, np.random.default_rng(0))
    pieces = make_pieces_df(spark, lengths)
    config = EvolutionConfig(pool_size=200)
    rows = pack_pieces(pieces, 2048, config).collect()
    assert (
        validate_and_count_sequences(rows, 2048)
        <= 1.02 * lengths.sum() / 2048
        < island.cost(island.founders(1)[0])[0]
    )
    assert sorted(pack_pieces(pieces.repartition(5), 2048, config).collect()) == sorted(
        rows
    )


@cache
def fewest_bins(lengths, free_space=()):
    """Return the minimum number of bins of capacity 100, found by exhaustive search."""
    if not lengths:
        return len(free_space)
    first, rest = lengths[0], lengths[1:]
    candidates = [
        (*free_space[:i], space - first, *free_space[i + 1 :])
        for i, space in enumerate((*free_space, 100))
        if space >= first
    ]
    return min(fewest_bins(rest, tuple(sorted(candidate))) for candidate in candidates)


def test_small_inputs_reach_optimum_even_when_best_fit_is_suboptimal():
    n_improved = 0
    for seed in range(60):
        rng = np.random.default_rng(seed)
        island = Island(np.sort(rng.integers(20, 50, 9))[::-1], 100, rng)
        n_bins = island.cost(island.evolve(island.founders(8), 8, 150)[0])[0]
        assert n_bins == fewest_bins(tuple(island.lengths.tolist()))
        n_improved += n_bins < island.cost(island.founders(1)[0])[0]
    assert n_improved


def test_crossover_injects_whole_bin_and_reinserts_displaced_items():
    island = Island(np.array([6, 5, 4, 3, 2]), 10, np.random.default_rng(0))
    child = island.cross(
        receiver=np.array([0, 1, 1, 0, 2]), donor=np.array([0, 1, 0, 2, 3])
    )
    assert child[0] == child[2] != child[1] == child[3] == child[4]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=60), st.integers(0, 9))
def test_offspring_pack_all_items_within_capacity(lengths, seed):
    island = Island(
        np.array(sorted(lengths, reverse=True)), 20, np.random.default_rng(seed)
    )
    parent_a, parent_b = island.founders(2)
    for child in (
        island.cross(parent_a, island.mutate(parent_b)),
        island.mutate(parent_a),
    ):
        bin_loads = np.bincount(child, island.lengths)
        assert (
            0 < bin_loads.min()
            and bin_loads.max() <= 20
            and bin_loads.sum() == sum(lengths)
        )


def test_elites_migrate_to_next_island_in_ring(spark):
    schema = "pool long, island int, lengths array<int>, population array<array<int>>"
    islands = make_df(
        spark,
        schema,
        [(0, island_id, [5], [[island_id], [9]]) for island_id in range(3)],
    )
    migrated = collect_sorted_tuples(
        packing._migrate(islands, ring_size=3, tasks=2), "island", "population"
    )
    assert [sorted(population) for _, population in migrated] == [
        [[0], [2], [9]],
        [[0], [1], [9]],
        [[1], [2], [9]],
    ]


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(make_pieces_df(spark, []), 8).isEmpty()
    with pytest.raises(ValueError, match="2 pieces do not have a length from 1 to 8"):
        pack_pieces(make_pieces_df(spark, [0, 8, 9]), 8)
