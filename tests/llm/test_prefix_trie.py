"""Tests for the prefix trie against a reference built from full prefixes. All conversations are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barframe.llm.digests import id_list_digests
from barframe.llm.prefix_trie import build_prefix_trie
from barframe.llm.turns import number_turns
from barframe.llm.words import count_words
from tests.llm.samples import LONG_TEXT, INTERNAL_COLUMN_NAMES
from tests.samples import (
    make_df,
    count_shuffled_rows,
    collect_task_metrics,
    collect_sorted_tuples,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
NODE_COLUMNS = (
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "role",
    "text",
)


def build_reference_trie(rows, empty_conv_ids=()):
    """Return each node's statistics and the conversations ending there, keyed by (minimum conv_id, depth)."""
    sequences = {conv_id: () for conv_id in empty_conv_ids}
    valid_rows = (row for row in rows if row[0] is not None)
    sorted_rows = sorted(
        (c, turn is not None, turn, role or "", text or "")
        for c, turn, role, text in valid_rows
    )
    for conv_id, _, _, role, text in sorted_rows:
        sequences[conv_id] = (*sequences.get(conv_id, ()), (role, text))
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(sequences.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    nodes = {}
    for prefix, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        saved_tokens = sum(
            (len(ids_by_prefix[n]) - 1)
            * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1]))
            for n in subtree
            if n
        )
        n_leaves = sum(other not in parents for other in subtree)
        parent_conv_id, last_turn = (
            (ids_by_prefix[prefix[:-1]][0], prefix[-1])
            if prefix
            else (None, (None, None))
        )
        terminal_ids = [conv_id for conv_id in ids if sequences[conv_id] == prefix]
        nodes[ids[0], len(prefix)] = (
            parent_conv_id,
            len(ids),
            parents.count(prefix),
            n_leaves,
            saved_tokens,
            *last_turn,
            terminal_ids,
        )
    return nodes


def build_actual_trie(conversations, **options):
    trie = build_prefix_trie(conversations, **options)
    terminal_ids = defaultdict(list)
    for row in trie.ends.collect():
        terminal_ids[row.node].append(row.conv_id)
    nodes = trie.with_texts(conversations).collect()
    depths = {row.node: row.depth for row in nodes}
    assert len(depths) == len(nodes) and all(
        depths.get(row.parent, -1) == row.depth - 1 for row in nodes
    )
    return {
        (row.conv_id, row.depth): (
            *(row[name] for name in NODE_COLUMNS),
            sorted(terminal_ids[row.node]),
        )
        for row in nodes
    }


@pytest.mark.parametrize("row_turns", [4, 1024])
def test_branches_at_every_depth_match_reference_trie(spark, row_turns):
    rng = random.Random(3)
    sequences = [["go on"] * length for length in (4, 8, 16, 32)]
    for _ in range(60):
        prefix = rng.choice(sequences)[: rng.randrange(24)]
        sequences.append(
            prefix
            + rng.choices(["yes", "no no", "go on"], k=rng.randrange(not prefix, 9))
        )
    rows = [
        (c, 10 * turn, "user", text)
        for c, texts in enumerate(sequences[::-1])
        for turn, text in enumerate(texts)
    ]
    assert build_actual_trie(
        make_df(spark, TURNS_SCHEMA, rows), row_turns=row_turns
    ) == build_reference_trie(rows)


def test_handles_edge_case_rows(spark):
    rows = [
        *[(1, 0, "user", "hello there")] * 2,
        (2, 5, "user", "hello there"),
        (3, 0, "user", "b"),
        (3, 0, "assistant", "z"),
        (3, 0, "user", "a"),
        (3, None, "user", "hello there"),
        (4, 0, None, None),
        (-5, 0, "", ""),
        (6, 0, "us", "er"),
        (7, 0, "user", ""),
        (8, 0, "user", LONG_TEXT),
        (9, 0, "user", LONG_TEXT),
        (None, 0, "user", "lost"),
    ]
    conflicting_columns = dict.fromkeys(
        [*INTERNAL_COLUMN_NAMES, "depth", "node", "place", "position"], F.lit("mine")
    )
    ids = make_df(spark, "conv_id long", [(-9,), (-9,), (1,), (None,)])
    assert build_actual_trie(
        make_df(spark, TURNS_SCHEMA, rows).withColumns(conflicting_columns), ids=ids
    ) == build_reference_trie(rows, [-9])


def test_empty_input_produces_root_only_when_conversation_ids_are_given(spark):
    empty_turns = make_df(spark, TURNS_SCHEMA, [])
    assert build_actual_trie(empty_turns) == {}
    assert build_actual_trie(
        empty_turns, ids=make_df(spark, "conv_id long", [(4,), (2,)])
    ) == build_reference_trie([], [2, 4])


@pytest.mark.parametrize("task_turns", [5, 1_000])
def test_turn_numbering_is_independent_of_task_count(spark, task_turns):
    rng = random.Random(5)
    turn_keys = [
        (c, rng.choice([None, *range(6)])) for c in range(12) for _ in range(c + 1)
    ]
    rows = [
        (*turn_key, rng.choice(["user", "assistant"]), rng.choice("abc"))
        for turn_key in turn_keys
    ]
    sorted_rows = sorted(rows, key=lambda row: (row[0], row[1] is not None, *row[1:]))
    expected = [
        (c, i - c * (c + 1) // 2 + 1, c + 1, role, text)
        for i, (c, _, role, text) in enumerate(sorted_rows)
    ]
    assert (
        collect_sorted_tuples(
            number_turns(
                make_df(spark, TURNS_SCHEMA, rows),
                "role",
                "text",
                task_turns=task_turns,
            )
        )
        == expected
    )


def test_turn_numbering_shuffles_typical_conversations_once(spark, tmp_path):
    rows = [(c, turn, "user", f"turn {turn}") for c in range(100) for turn in range(5)]
    numbered = number_turns(make_df(spark, TURNS_SCHEMA, rows), "text")
    assert count_shuffled_rows(
        collect_task_metrics(spark, tmp_path / "log", numbered.collect)
    ) == len(rows)


@settings(deadline=None, database=None)
@given(st.lists(st.text("aé漢 \t\n\x0b\x0c\r\x1c\x85\xa0") | st.text(), max_size=6))
def test_word_counts_match_reference_regex(texts):
    expected = [len(re.findall(r"[^\x20\x09-\x0D]+", text)) for text in texts]
    assert count_words(pa.array(texts, pa.string())).tolist() == expected


def test_deep_branches_match_reference_trie(spark):
    base_turns = [f"step {i}" for i in range(70)]
    sequences = [
        base_turns,
        *(
            base_turns[:depth] + ["way out"] * (depth % 3)
            for depth in (7, 8, 9, 16, 24, 31, 32, 48, 64, 65)
        ),
    ]
    rows = [
        (c, turn, "user", text)
        for c, texts in enumerate(sequences)
        for turn, text in enumerate(texts)
    ]
    assert build_actual_trie(
        make_df(spark, TURNS_SCHEMA, rows)
    ) == build_reference_trie(rows)


def test_row_turns_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        build_prefix_trie(make_df(spark, TURNS_SCHEMA, []), row_turns=6)


def test_digest_hashes_ids_in_numeric_order_across_chunks(spark):
    id_lists = {"long": range(-30_000, 30_000), "short": [9, 10, 2**40]}
    df = make_df(
        spark,
        "name string, id long",
        [(name, i) for name, ids in id_lists.items() for i in [*ids, None, 9]],
    )
    expected = {
        name: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        for name, ids in id_lists.items()
    }
    assert dict(id_list_digests(df, "name", "id", run_bits=2).collect()) == expected
