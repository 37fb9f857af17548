"""Tests for tokenizer alignment against a reference that tokenizes whole texts. All texts are synthetic."""

import hashlib
import random
import re
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barframe.llm import queries
from barframe.llm.alignment import align_documents, count_links
from barframe.llm.perfect_hash import find_pilots, lookup_slots
from barframe.llm.tokens import get_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)

SNIPPETS = (
    *(
        "the",
        " quick",
        "'s",
        "'ll",
        " ",
        "  ",
        "\n",
        "\r\n",
        ";\r",
        "\t",
        ".",
        ",",
        "12345",
        "é",
        "ß ",
        " ",
    ),
    *(
        "　",
        "\x85",
        "日本語",
        "😀",
        "\0",
        "ﬁ",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        "<|endoftext|>",
        "привет",
        "�",
    ),
)


def vocabularies():
    return get_tokenizer_path(queries.VOCABULARY), get_tokenizer_path(
        queries.PIECE_VOCABULARY
    )


@cache
def tokenizers():
    byte_level = Tokenizer.from_file(vocabularies()[0])
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(model_file=vocabularies()[1])


@cache
def plain_alignment(text):
    """Return a text's reference alignment: its groups as ``(a_ids, b_ids)`` and its links as ``(a_id, b_id)``."""
    byte_level, sentencepiece = tokenizers()
    a_encoding = byte_level.encode(f" {text}", add_special_tokens=False)
    b_ids = sentencepiece.encode(text or "")
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in map(sentencepiece.id_to_piece, b_ids)
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return [], []
    a_ids = a_encoding.ids
    tokenizations = (a_encoding.tokens, b_bytes)
    byte_to_token = (
        [index for index, token in enumerate(tokens) for _ in token]
        for tokens in tokenizations
    )
    links = [(a_ids[i], b_ids[j]) for i, j in set(zip(*byte_to_token))]
    a_index, b_index = (
        {end: n for n, end in enumerate(accumulate(map(len, tokens), initial=0))}
        for tokens in tokenizations
    )
    boundaries = sorted(a_index.keys() & b_index.keys())
    return [
        (a_ids[a_index[start] : a_index[end]], b_ids[b_index[start] : b_index[end]])
        for start, end in pairwise(boundaries)
    ], links


def reference_counts(texts):
    counts = Counter(link for text in texts for link in plain_alignment(text)[1])
    max_counts = {}
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(count, max_counts.get(b_id, 0))
    return counts, max_counts


def reference_rows(rows, corpus_texts):
    counts, max_counts = reference_counts(corpus_texts)
    for doc_id, text in rows:
        groups, links = plain_alignment(text)
        sizes = (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
        )
        num_best_links = sum(counts[link] == max_counts.get(link[1]) for link in links)
        serialized_groups = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        yield doc_id, *sizes, num_best_links, sum(
            counts[link] for link in links
        ), serialized_groups


def assert_matches_reference(aligned, rows, corpus_texts):
    assert Counter(map(tuple, aligned.collect())) == Counter(
        reference_rows(rows, corpus_texts)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices(SNIPPETS, k=rng.randrange(14))) for _ in range(600)]
    texts += [generate_text(80, 1), "only▁here unspellable", "a" * 3000, " ", None]
    return texts, count_links(
        documents(spark, texts).repartition(7), *vocabularies(), fan_in=2
    )


def test_pair_counts_match_reference_after_multilevel_tree_aggregation(corpus):
    texts, link_counts = corpus
    counts, max_counts = reference_counts(texts)
    expected = [
        (a_id, b_id, count, count == max_counts[b_id])
        for (a_id, b_id), count in counts.items()
    ]
    assert sorted(map(tuple, link_counts.pairs().collect())) == sorted(expected)


@pytest.mark.parametrize("broadcast_pairs", [200, 1_000_000])
def test_alignment_matches_reference_with_single_or_multiple_blocks(
    spark, corpus, broadcast_pairs
):
    texts, link_counts = corpus
    assert_matches_reference(
        align_documents(documents(spark, texts), link_counts, broadcast_pairs),
        enumerate(texts),
        texts,
    )


def test_unseen_pairs_do_not_collide_with_known_pairs(spark, corpus):
    texts, link_counts = corpus
    unseen = [generate_text(400, 9, "cfjqvwxyzeio"), "the quick Zebra"]
    assert_matches_reference(
        align_documents(documents(spark, unseen), link_counts), enumerate(unseen), texts
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, "groups", "n_a", "digest", "shard")
    assert_matches_reference(
        align_documents(docs, count_links(docs, *vocabularies())),
        EDGE_CASE_ROWS,
        [text for _, text in EDGE_CASE_ROWS],
    )


@pytest.mark.parametrize("texts", [[], [None, "", "▁"]])
def test_handles_corpus_without_tokens(spark, texts):
    docs = documents(spark, texts)
    assert_matches_reference(
        align_documents(docs, count_links(docs, *vocabularies())),
        enumerate(texts),
        texts,
    )


def test_query_returns_sha256_of_groups(spark, small_data):
    rows = (
        queries.table(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    reference = reference_rows(rows, [text for _, text in rows])
    expected = [
        (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *row, groups in reference
    ]
    assert sorted(
        map(tuple, queries.tokenizer_alignment(spark, small_data).collect())
    ) == sorted(expected)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 7, 100, 200_000])
def test_hash_is_minimal_and_perfect(size):
    keys = np.arange(size) % 500 << 32 | np.arange(size) // 500
    assert np.array_equal(
        np.sort(lookup_slots(keys, find_pilots(keys), 0, size)), np.arange(size)
    )
