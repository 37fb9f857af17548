"""Tests for jump consistent hashing and slot assignment within shards."""

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barframe.llm import sharding
from barframe.llm.queries import shard_manifest, table
from tests.llm.samples import (
    assert_preserves_edge_case_rows,
    collect_by_doc_id,
    make_edge_case_documents,
)
from tests.samples import (
    evaluate,
    max_partition_fraction,
    session_settings,
    collect_sorted_tuples,
)


def reference_jump_hash(key, shards):
    key, shard, next_shard = key % 2**64, -1, 0
    while next_shard < shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 8, 1000, 2**31 - 1])
def test_jump_hash_matches_published_algorithm(spark, shards):
    rng = random.Random(shards)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *(rng.randrange(-(2**63), 2**63) for _ in range(300)),
    ]
    assert evaluate(spark, sharding.jump_hash(F.col("x"), shards), "long", keys) == [
        reference_jump_hash(k, shards) for k in keys
    ]


def test_adding_shards_reassigns_rows_evenly_to_new_shards_only(spark, capsys):
    reassigned = sharding.find_reassigned_rows(spark.range(50_000), 8, 10, key="id")
    shard_sizes = dict(collect_sorted_tuples(reassigned.groupBy("new_shard").count()))
    assert shard_sizes == pytest.approx({8: 5_000, 9: 5_000}, rel=0.05)
    reassigned.explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)


def test_query_assigns_contiguous_slots_to_all_documents(spark, medium_data):
    rows = shard_manifest(spark, medium_data).collect()
    texts = collect_by_doc_id(table(spark, medium_data, "documents"), "text")
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    shard_sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot) for shard in range(8) for slot in range(shard_sizes[shard])
    ]
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}


def test_slot_assignment_spreads_hot_key_across_partitions(spark):
    skewed = spark.range(30_000, numPartitions=4).select(F.lit(7).alias("doc_id"))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assignments = sharding.assign_slots(sharding.assign_shards(skewed, 8))
        assert max_partition_fraction(assignments) < 0.3
    assert collect_sorted_tuples(assignments, "slot") == [
        (slot,) for slot in range(30_000)
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark, "shard", "slot")
    assignments = sharding.assign_slots(sharding.assign_shards(docs, 3)).toArrow()
    assert_preserves_edge_case_rows(assignments)
    rows = assignments.to_pylist()
    assert len({(row["doc_id"], row["shard"]) for row in rows}) == len(
        {row["doc_id"] for row in rows}
    )
    assert len({(row["shard"], row["slot"]) for row in rows}) == len(rows)
    assert sharding.assign_slots(sharding.assign_shards(docs.limit(0), 3)).isEmpty()


def test_write_shards_partitions_rows_by_assigned_shard(spark, tmp_path):
    sharding.write_shards(spark.range(200).toDF("doc_id"), f"{tmp_path}/shards", 4)
    string_key_assignments = sharding.assign_shards(
        spark.range(200).select(F.col("id").cast("string").alias("doc_id"), "id"), 4
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/shards")
    ) == collect_sorted_tuples(string_key_assignments, "id", "shard")
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4
