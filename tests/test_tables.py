"""Tests that stored tables stay consistent under failed writes, replays and concurrent writers."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from barframe.schemas import LONG, TEXT, build_schema
from barframe.scratch import CHECKPOINT_DIR_KEY, materialize, workspace
from barframe.sources import filesystem
from barframe.sources.commits import CommitLog, ConcurrentWriteError
from barframe.sources.tables import BucketSpec, CatalogTable, VersionedTable
from tests.samples import make_df, collect_sorted_tuples

KEY_VALUE_SCHEMA = build_schema(key=LONG, value=TEXT)


def failing(df):
    return df.repartition(2).withColumn(
        "value", F.raise_error("stopped on purpose").cast("string")
    )


def test_unwritten_table_returns_initial_rows_or_empty_df(spark, tmp_path):
    initial_df = make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")])
    assert collect_sorted_tuples(
        VersionedTable(spark, str(tmp_path), initial=initial_df).read()
    ) == [(1, "a")]
    assert VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).read().isEmpty()
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path)).read()


def test_replace_is_atomic_and_can_read_from_target_table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    with pytest.raises(Exception, match="stopped on purpose"):
        table.replace(failing(table.read()))
    assert collect_sorted_tuples(table.read()) == [(1, "a")]

    table.replace(table.read().withColumn("key", F.col("key") + 1))
    assert collect_sorted_tuples(table.read()) == [(2, "a")]
    assert [Path(version).is_dir() for version in table.versions()] == [True, True]


def test_second_commit_of_same_version_is_rejected(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    with pytest.raises(ConcurrentWriteError), commit_log.writing("version", 1):
        with commit_log.writing("version", 1) as committed_dir:
            pass
    assert commit_log.folders("version") == {1: committed_dir}


def test_commit_marker_race_aborts_one_writer(spark, tmp_path, monkeypatch):
    commit_log = CommitLog(spark, str(tmp_path))
    create_marker = filesystem.create_empty_file
    competing_commit = "version-0000000001-00000000"

    def create_marker_with_conflict(session, marker):
        create_marker(session, marker)
        (tmp_path / "_commits" / competing_commit).touch()

    monkeypatch.setattr(filesystem, "create_empty_file", create_marker_with_conflict)
    with pytest.raises(ConcurrentWriteError), commit_log.writing("version", 1):
        pass
    assert commit_log.folders("version") == {1: f"{tmp_path}/{competing_commit}"}


def test_stale_replace_is_rejected_and_update_retries_on_conflict(spark, tmp_path):
    writer, concurrent_writer = (
        VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA) for _ in range(2)
    )
    stale_df = writer.read()
    concurrent_writer.replace(make_df(spark, KEY_VALUE_SCHEMA, [(1, "theirs")]))
    with pytest.raises(ConcurrentWriteError):
        writer.replace(stale_df)

    def append_with_one_conflict(df):
        if len(concurrent_writer.versions()) == 1:
            concurrent_writer.update(
                lambda current_df: current_df.union(
                    make_df(spark, KEY_VALUE_SCHEMA, [(2, "theirs")])
                )
            )
        return df.union(make_df(spark, KEY_VALUE_SCHEMA, [(3, "ours")]))

    assert collect_sorted_tuples(writer.update(append_with_one_conflict)) == [
        (1, "theirs"),
        (2, "theirs"),
        (3, "ours"),
    ]
    assert writer.expired_versions(keep=2) == writer.versions()[:1]


def test_catalog_table_replace_is_atomic_and_allows_new_columns(spark, tmp_path):
    table = CatalogTable(spark, "switched", str(tmp_path))
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    with pytest.raises(Exception, match="stopped on purpose"):
        table.replace(failing(table.read()))
    assert collect_sorted_tuples(spark.sql("SELECT * FROM switched")) == [(1, "a")]

    table.replace(table.read().withColumn("added", F.lit(True)))
    assert collect_sorted_tuples(spark.sql("SELECT * FROM switched")) == [
        (1, "a", True)
    ]
    with pytest.raises(ValueError, match="other types for key"):
        table.replace(table.read().withColumn("key", F.lit("text")))


def test_catalog_table_preserves_original_bucket_spec(spark, tmp_path):
    df = make_df(spark, KEY_VALUE_SCHEMA, [(key, "a") for key in range(50)])
    for num_buckets in (3, 5):
        table = CatalogTable(
            spark, "bucketed", str(tmp_path), BucketSpec(num_buckets, ["key"], ["key"])
        )
        stored_df = table.replace(df)
        assert (table.bucketing.count, len(stored_df.inputFiles())) == (3, 3)
        assert (
            collect_sorted_tuples(stored_df.filter("key = 7")) == [(7, "a")]
            and stored_df.count() == 50
        )
    assert not spark.catalog.listTables(pattern="barframe_draft*")


def test_partitioned_catalog_table_is_rejected(spark, tmp_path):
    df = make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")])
    df.write.saveAsTable("divided", partitionBy="value")
    with pytest.raises(ValueError, match="unpartitioned"):
        CatalogTable(spark, "divided", str(tmp_path)).replace(df)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert collect_sorted_tuples(materialized_df) == [(1, "a")]


def test_workspace_deletes_materialized_files_on_exit(spark):
    with workspace(spark) as materialize_temp:
        files = materialize_temp(
            make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")])
        ).inputFiles()
        assert all(filesystem.exists(spark, path) for path in files)
    assert files and not any(filesystem.exists(spark, path) for path in files)
