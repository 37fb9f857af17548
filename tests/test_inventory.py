"""Tests for listing and reading files with arbitrary names. Files are synthetic, some deliberately malformed."""

import gzip
import json
import random

import pytest
from pyspark.sql import functions as F

from barframe.jobs import reports
from barframe.jobs.downloads import write_download_inventory
from barframe.jobs.reconcile import reconcile_table
from barframe.sources import scans
from barframe.sources.delimited import FileFormat, read_records
from barframe.sources.inventory import list_files
from barframe.sources.tables import VersionedTable
from tests.samples import (
    make_bar_rows,
    make_bars_df,
    day,
    make_df,
    max_partition_fraction,
    split_size_conf,
    session_settings,
    collect_sorted_tuples,
    make_vendor_csv,
)

EDGE_CASE_FILE_NAMES = (
    ".NSEI.csv",
    "_X.csv",
    "UP.CSV",
    "NOEXT",
    "M&M 50%+[1].csv",
    "é₹'#?.csv",
    "a:b.csv",
    "x=1.csv",
)
TRUNCATED_GZIP = gzip.compress(b"some lines\n" * 50)[:20]


def write_tree(root, files):
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(root)


def stored(spark, table_path, *columns):
    return collect_sorted_tuples(
        VersionedTable(spark, str(table_path)).read(), *columns
    )


def test_lists_all_non_marker_files_with_relative_folders(spark, tmp_path):
    files = {
        f"{folder}{name}": name
        for folder in ("", "east/7/", "west/7/", "_old/.x/")
        for name in EDGE_CASE_FILE_NAMES
    }
    root = write_tree(
        tmp_path / "the {tree} [1]",
        files | {"zero": "", "east/_SUCCESS": "", "west/.a.csv.crc": "x"},
    )
    expected = [
        (*path.rpartition("/")[::2], len(text.encode()), text.encode())
        for path, text in files.items()
    ]
    contents_df = scans.read_files(list_files(spark, root))
    assert collect_sorted_tuples(
        contents_df, "folder", "file_name", "size_bytes", "content"
    ) == sorted([*expected, ("", "zero", 0, b"")])
    assert max_partition_fraction(contents_df) < 0.6


def test_list_files_handles_globs_single_files_and_missing_paths(spark, tmp_path):
    root = write_tree(
        tmp_path,
        dict.fromkeys(
            ["a1/_x.csv", "a1/y.txt", "a2/z,.csv/deep", "a3/x.csv", "a.csv"], "1"
        ),
    )
    expected = [("a1", "_x.csv"), ("a2/z,.csv", "deep")]
    assert (
        collect_sorted_tuples(
            list_files(spark, f"{root}/?[!3]*/*.{{csv,tsv}}"), "folder", "file_name"
        )
        == expected
    )
    assert collect_sorted_tuples(
        list_files(spark, f"{root}/a1/_x.csv"), "folder", "file_name"
    ) == [("", "_x.csv")]
    assert list_files(spark, f"{root}/none", missing_ok=True).isEmpty()
    for missing_path in ("none", "*/none"):
        with pytest.raises(FileNotFoundError):
            list_files(spark, f"{root}/{missing_path}")


def test_read_splits_returns_each_value_once_across_split_boundaries(spark, tmp_path):
    rng = random.Random(0)
    texts = {
        str(i): "".join(rng.choices(["\n", "é", "x" * 30], [6, 6, 1], k=i))
        for i in range(60)
    }
    gz_texts = {"packed.gz": "one\ntwo\n" * 20, "misnamed.gz": "plain\ntext"}
    root = write_tree(
        tmp_path,
        texts | gz_texts | {"packed.gz": gzip.compress(gz_texts["packed.gz"].encode())},
    )
    with session_settings(spark, split_size_conf(97)):
        rows = collect_sorted_tuples(
            scans.read_splits(
                list_files(spark, root).withColumn("file_id", F.col("file_name")), "\n"
            )
        )
    reassembled = dict.fromkeys(texts | gz_texts, "")
    for name, _, _, value, is_terminated in rows:
        assert b"\n" not in value
        reassembled[name] += value.decode() + "\n" * is_terminated
    assert reassembled == texts | gz_texts and any(split for _, split, *_ in rows)


def test_download_inventory_covers_all_files_and_universe_tickers(spark, tmp_path):
    usable_csv = make_vendor_csv(make_bar_rows([1, 2]) + make_bar_rows([3])) + "junk"
    files = {
        "1/5d/A.csv": usable_csv,
        "2/5d/A.csv": "",
        "2/5d/_B.csv": usable_csv,
        "C.CSV": usable_csv,
        "2/a/b/A.gz": TRUNCATED_GZIP,
    }
    universe_df = make_df(spark, "ticker string", [("A",), ("A",), ("_B",), ("C",)])
    assert collect_sorted_tuples(
        write_download_inventory(
            write_tree(tmp_path / "in", files), universe_df, str(tmp_path)
        )
    ) == [
        (None, None, "C", None, None, None, "missing"),
        ("", "C.CSV", None, len(usable_csv), 3, day(1), "stray"),
        ("1/5d", "A.csv", "A", len(usable_csv), 3, day(1), "usable"),
        ("2/5d", "A.csv", "A", 0, 0, None, "failed"),
        ("2/5d", "_B.csv", "_B", len(usable_csv), 3, day(1), "usable"),
        ("2/a/b", "A.gz", None, 20, 0, None, "stray"),
    ]
    assert stored(spark, tmp_path / "unreadable_files", "file_name") == [("A.gz",)]


def test_statement_keys_accounts_by_path_and_uses_latest_file_even_if_hidden(
    spark, tmp_path
):
    qty_by_path = {
        "east/7/Holdings-1.csv": 1,
        "east/7/_latest.csv": 2,
        "west/7/.only": 3,
    }
    files = {
        path: f"Instrument,Qty.,Avg. cost,Invested\nAAA,{qty},5,10"
        for path, qty in qty_by_path.items()
    }
    statement_df = reports.write_account_statement(
        write_tree(tmp_path / "in", files), make_bars_df(spark, [10]), str(tmp_path)
    )
    assert collect_sorted_tuples(
        statement_df, "account_id", "file_count", "file_name", "market_value"
    ) == [
        ("east/7", 2, "_latest.csv", 20),
        ("west/7", 1, ".only", 30),
    ]


def test_reconciliation_reads_or_rejects_every_file(spark, tmp_path):
    files = {name: f"id\n{i}\n" for i, name in enumerate(EDGE_CASE_FILE_NAMES)} | {
        "gone.csv": "id\n8\n"
    }
    records_df = read_records(spark, write_tree(tmp_path / "in", files))
    (tmp_path / "in/gone.csv").unlink()
    result = reconcile_table(
        records_df, FileFormat(), spark.range(9), str(tmp_path), requests=[{"id": "0"}]
    )
    assert collect_sorted_tuples(result.unmatched) == [("8",)]
    assert collect_sorted_tuples(result.traced, "side", "is_unmatched") == [
        ("file", False),
        ("table", False),
    ]
    assert [
        file_id[-8:]
        for (file_id,) in stored(spark, tmp_path / "rejected_records", "file_id")
    ] == ["gone.csv"]
