"""Tests for histories and ticker lists in files Spark treats as hidden. Files are synthetic, some deliberately malformed."""

import pytest
from pyspark.errors import SparkRuntimeException

from barframe.operators.history import deduplicate_bars
from barframe.schemas import BARS_SCHEMA
from barframe.sources.bars_csv import read_bars_csv, read_histories
from barframe.sources.hidden import read_hidden_records
from barframe.sources.locations import load_universe
from tests.samples import day, collect_sorted_tuples
from tests.test_inventory import TRUNCATED_GZIP, write_tree

MESSY_HISTORY_CSV = (
    "\ufeffTicker,Date,Close,Volume\r\n\r\n"
    '" a,""b"" ",2024-01-01,1.5,12.0\r\n"",,oops,\r\n,2024-01-02\r\né₹,2024-01-03,3,4,extra'
)


def make_history_csv(close, *day_offsets):
    return "Date,Ticker,Close\n" + "".join(
        f"{day(offset)},A,{close}\n" for offset in day_offsets
    )


@pytest.mark.parametrize("multi_line", [False, True])
def test_hidden_and_visible_history_files_parse_identically(
    spark, tmp_path, multi_line
):
    file_names = ("plain +%.csv", "_old.csv", ".NSEI.csv", "_x=1.csv")
    csv_text = MESSY_HISTORY_CSV + '\r\n"line\nbreak",2024-01-04,4,5' * multi_line
    root = write_tree(
        tmp_path,
        dict.fromkeys(file_names, csv_text)
        | {"_SUCCESS": "", "_temporary/0/_part.csv": csv_text},
    )
    rows = collect_sorted_tuples(
        read_bars_csv(spark, root, multi_line=multi_line),
        "source_file",
        *BARS_SCHEMA.names,
    )
    visible_bars = [row[1:] for row in rows if row[0].endswith(file_names[0])]
    assert len(visible_bars) == 4 + multi_line
    assert rows == [
        (f"file:{root}/{name}", *bar)
        for name in sorted(file_names)
        for bar in visible_bars
    ]


def test_deduplication_follows_file_name_order_including_hidden_files(spark, tmp_path):
    files = {
        ".a.csv": make_history_csv(1, 0),
        "B.csv": make_history_csv(2, 0, 1),
        "d.csv": make_history_csv(5, 2, 3),
    }
    root = write_tree(
        tmp_path,
        files
        | {
            "_c.csv": make_history_csv(3, 1, 2) + make_history_csv(4, 2),
            "_notes.txt": "other",
        },
    )
    deduplicated_df = deduplicate_bars(read_histories(spark, [f"{root}/*.csv"]))
    assert collect_sorted_tuples(deduplicated_df, "bar_date", "close_price") == [
        (day(0), 1),
        (day(1), 2),
        (day(2), 3),
        (day(3), 5),
    ]


@pytest.mark.parametrize(
    ("name", "content", "message"),
    [
        ("_bare.csv", "1,A", "no header .*_bare"),
        ("_cut.gz", TRUNCATED_GZIP, "_cut.gz: cannot"),
    ],
    ids=["no header", "cut archive"],
)
def test_malformed_hidden_history_file_raises(spark, tmp_path, name, content, message):
    with pytest.raises(SparkRuntimeException, match=message):
        read_bars_csv(
            spark, f"{write_tree(tmp_path, {name: content})}/{name}", multi_line=True
        ).collect()


def test_load_universe_reads_hidden_ticker_lists(spark, tmp_path):
    root = write_tree(
        tmp_path, {".tickers": '\ufeffA\r\n\n "B \n', "more.txt": "\ufeffC"}
    )
    assert collect_sorted_tuples(load_universe(spark, f"{root}/.tickers")) == [
        ('"B',),
        ("A",),
    ]
    assert collect_sorted_tuples(load_universe(spark, root)) == [
        ('"B',),
        ("A",),
        ("C",),
    ]
    assert read_hidden_records(spark, f"{root}/more.txt") is None
