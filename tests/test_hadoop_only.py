"""Tests for reading raw files from filesystems PyArrow cannot open. Files are synthetic, some deliberately malformed."""

import gzip
import uuid

import pytest
from pyspark.sql import functions as F
from barframe.schemas import BARS_SCHEMA
from barframe.sources import scans
from barframe.sources.bars_csv import BarsCsvTable, read_bars_csv
from barframe.sources.inventory import is_reachable, list_files
from tests.samples import make_bars_df, collect_sorted_tuples
from tests.test_inventory import write_tree

FILES = {
    "M&M 50%+[1].csv": "one\ntwo",
    "east/7/é₹'#.csv": "three\n",
    "west/x=7/NOEXT": "\n\nfour",
    "west/zero": "",
    "packed.gz": gzip.compress(b"five\nsix\n"),
    "east/_SUCCESS": "",
}


@pytest.fixture
def mounted(spark, tmp_path):
    """Mount the test's temporary directory at a ViewFS URI that only Hadoop can resolve."""
    mount_table = f"mounts{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    assert not is_reachable(f"viewfs://{mount_table}/data")
    return f"viewfs://{mount_table}/data"


def test_hadoop_file_and_split_reads_match_pyarrow(spark, tmp_path, mounted):
    def read_files_and_splits(root):
        files_df = list_files(spark, root).withColumn("file_id", F.col("file_name"))
        file_rows = collect_sorted_tuples(
            scans.read_files(files_df),
            "folder",
            "file_name",
            "size_bytes",
            "content",
            "read_error",
        )
        return file_rows, collect_sorted_tuples(scans.read_splits(files_df, "\n"))

    expected = read_files_and_splits(write_tree(tmp_path / "the {tree}", FILES))
    assert (
        read_files_and_splits(f"{mounted}/the {{tree}}") == expected
        and len(expected[0]) == 5
    )


def test_list_files_handles_globs_single_files_and_missing_paths(
    spark, tmp_path, mounted
):
    write_tree(tmp_path, FILES)
    assert collect_sorted_tuples(
        list_files(spark, f"{mounted}/w*/z*"), "folder", "file_name"
    ) == [("west", "zero")]
    assert collect_sorted_tuples(
        scans.read_files(list_files(spark, f"{mounted}/packed.gz")), "content"
    ) == [(b"five\nsix\n",)]
    assert list_files(spark, f"{mounted}/none", missing_ok=True).isEmpty()
    with pytest.raises(FileNotFoundError):
        list_files(spark, f"{mounted}/*/none")


@pytest.mark.parametrize("name", ["_X.csv", "a/b/.NSEI.csv", "_old/X.csv"])
def test_hidden_path_raises_instead_of_being_skipped(spark, tmp_path, mounted, name):
    write_tree(tmp_path, {"A.csv": "1", name: "2"})
    with pytest.raises(ValueError, match="start with _ or"):
        list_files(spark, mounted)


def test_file_deleted_after_listing_reports_read_error(spark, tmp_path, mounted):
    write_tree(tmp_path, {"gone": "1", "kept": "2"})
    files_df = spark.createDataFrame(list_files(spark, mounted).collect())
    (tmp_path / "gone").unlink()
    assert collect_sorted_tuples(
        scans.read_files(files_df).filter("read_error IS NOT NULL"), "file_name"
    ) == [("gone",)]


def test_reads_stored_history_through_hadoop(spark, tmp_path, mounted):
    bars_df = BarsCsvTable(spark, str(tmp_path / "history")).replace(
        make_bars_df(spark, [1, 2])
    )
    assert collect_sorted_tuples(
        read_bars_csv(spark, f"{mounted}/history"), *BARS_SCHEMA.names
    ) == collect_sorted_tuples(bars_df)
