"""Tests for readers and writers. The malformed files are synthetic test data."""

import json
import os

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from barframe.operators.history import deduplicate_bars
from barframe.schemas import BARS_SCHEMA, JSON_RECORDS_SCHEMA
from barframe.sources import bars_csv, delimited, vendor
from barframe.sources.delimited import FileFormat
from barframe.sources.holdings_csv import read_holdings
from barframe.sources.inventory import list_files
from tests.samples import (
    NAN,
    make_bar_rows,
    day,
    make_exports_df,
    make_df,
    max_partition_fraction,
    split_size_conf,
    session_settings,
    collect_sorted_tuples,
)


def test_vendor_lines_are_parsed_using_per_export_header(spark):
    text = (
        "Close,Adj Close,Volume,Close\r\nTicker,A,A,A\r\nDate,,,\r\n\r\n"
        "2024-01-01,1, 9000.0 ,1e1,extra\r\nNaT,1,1,1\r\n2024-01-01,1,0.5\r\n2024-01-02T10:00:00Z"
    )
    exports_df = make_exports_df(
        spark,
        "5d",
        [
            ("A&B.csv.NS", text),
            ("NULL", None),
            ("EMPTY", ""),
            ("PAGE", "<html>\n<p>No"),
        ],
    )
    lines_df = vendor.parse_lines(exports_df)
    bars_df, rejected_df = vendor.validate_lines(lines_df)

    assert collect_sorted_tuples(
        bars_df, "line_no", "ticker", "bar_date", "open_price", "close_price", "volume"
    ) == [
        (5, "A&B.csv.NS", day(0), None, 10, 9000),
        (7, "A&B.csv.NS", day(0), None, None, None),
        (8, "A&B.csv.NS", day(1), None, None, None),
    ]
    assert collect_sorted_tuples(rejected_df, "export_id", "line_no", "line") == [
        (0, 6, "NaT,1,1,1"),
        (3, 2, "<p>No"),
    ]
    assert collect_sorted_tuples(
        vendor.build_load_audit(exports_df, lines_df),
        "export_id",
        "bar_lines",
        "bad_lines",
        "load_status",
    ) == [
        (0, 3, 1, "partial"),
        (1, 0, 0, "failed"),
        (2, 0, 0, "failed"),
        (3, 0, 1, "failed"),
    ]
    assert collect_sorted_tuples(exports_df.filter(vendor.has_bars()), "export_id") == [
        (0,)
    ]


def test_vendor_reader_preserves_file_names_and_utc_timestamps(spark, tmp_path):
    for name in ("M&M 50%.NS.csv", "notes.txt"):
        (tmp_path / name).write_text("Price,Close\n2024-01-01,5\n")
        os.utime(tmp_path / name, (0, 86_400))
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        lines = vendor.parse_daily_lines(
            vendor.read_all_exports(spark, str(tmp_path), "5d")
        ).collect()
    assert sorted(
        (line.ticker, str(line.fetched_at), line.close_price) for line in lines
    ) == [(ticker, "1970-01-02 00:00:00", 5) for ticker in ("M&M 50%.NS", "notes.txt")]


EDGE_CASE_BARS = [
    (' a,"b"\\ ', day(0), 0.1 + 0.2, 1e-300, -0.5, 1.7976931348623157e308, 2**63 - 1),
    ("", None, None, None, None, None, None),
    ("Date", day(1), 1, 2, 3, 4, 0),
    ("line\nbreak", day(2), 1, 2, 3, 4, 5),
    ("#é₹", day(2), 1, 2, 3, 4, 5),
]


def test_mixed_csv_layouts_round_trip_losslessly(spark, tmp_path):
    output_dir = str(tmp_path / "bars")
    bars_df = make_df(spark, BARS_SCHEMA, EDGE_CASE_BARS)
    bars_csv.write_bars_csv(bars_df, output_dir, bars_csv.HISTORY_LAYOUT)
    bars_csv.write_bars_csv(bars_df, output_dir, bars_csv.DOWNLOAD_LAYOUT, append=True)
    assert collect_sorted_tuples(
        bars_csv.read_bars_csv(spark, output_dir, multi_line=True), *BARS_SCHEMA.names
    ) == collect_sorted_tuples(bars_df.union(bars_df))
    with pytest.raises(AnalysisException, match="already exists"):
        bars_csv.write_bars_csv(bars_df, output_dir)


def test_csv_table_overwrites_and_reads_either_layout(spark, tmp_path):
    table = bars_csv.BarsCsvTable(spark, str(tmp_path))
    bars_df = make_df(spark, BARS_SCHEMA, EDGE_CASE_BARS)
    assert table.replace(make_df(spark, BARS_SCHEMA, [])).isEmpty()
    assert collect_sorted_tuples(
        table.replace(make_df(spark, BARS_SCHEMA, [("A", day(0), NAN, 1, 1, 1, 1)])),
        "open_price",
    ) == [(None,)]
    bars_csv.BarsCsvTable(spark, str(tmp_path), bars_csv.DOWNLOAD_LAYOUT).replace(
        bars_df
    )
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(bars_df)
    assert collect_sorted_tuples(
        bars_csv.read_bars_csv(spark, str(tmp_path), multi_line=True),
        *BARS_SCHEMA.names,
    ) == collect_sorted_tuples(bars_df)


def test_read_bars_csv_handles_malformed_fields_and_missing_paths(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\ufeffTicker,Note,Date,Close,Volume\nA,x,2024-01-02 00:00:00+05:30,oops,12.0\nB\n"
    )
    assert collect_sorted_tuples(
        bars_csv.read_bars_csv(spark, str(tmp_path)),
        "ticker",
        "bar_date",
        "close_price",
        "volume",
    ) == [
        ("A", day(0), None, 12),
        ("B", None, None, None),
    ]
    assert bars_csv.read_bars_csv(
        spark, str(tmp_path / "none"), missing_ok=True
    ).isEmpty()
    with pytest.raises(AnalysisException, match="does not exist"):
        bars_csv.read_bars_csv(spark, str(tmp_path / "none"))


def test_history_file_without_header_raises(spark, tmp_path):
    (tmp_path / "good.csv").write_text("Date,Ticker,Close\n2024-01-01,A,1\n")
    (tmp_path / "bare.csv").write_text("2024-01-02,A,2\n")
    with pytest.raises(SparkRuntimeException, match="no header .*bare.csv"):
        deduplicate_bars(bars_csv.read_histories(spark, [str(tmp_path)])).collect()


def test_repeated_header_is_skipped_and_conflicting_or_misplaced_header_raises(
    spark, tmp_path
):
    base_csv = "Date,Ticker,Close\n2024-01-01,A,1\n"
    reordered_csv = "Date,Close,Ticker\n2024-01-02,5,A\n"
    files = {
        "twice.csv": f"\n{base_csv}\ufeff{base_csv}",
        "mixed.csv": base_csv + reordered_csv,
        "late.csv": f"2024-01-02,5,A\n{base_csv}",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    assert (
        collect_sorted_tuples(
            bars_csv.read_bars_csv(spark, f"{tmp_path}/twice.csv"),
            "ticker",
            "close_price",
        )
        == [("A", 1)] * 2
    )
    for name, message in {
        "mixed.csv": "a second, different header",
        "late.csv": "no header",
    }.items():
        with pytest.raises(SparkRuntimeException, match=message):
            bars_csv.read_bars_csv(spark, f"{tmp_path}/{name}").collect()


def test_csv_table_is_read_in_multiple_partitions(spark, tmp_path):
    bars_df = make_df(spark, BARS_SCHEMA, make_bar_rows(range(300))).coalesce(1)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        stored_df = bars_csv.BarsCsvTable(spark, str(tmp_path)).replace(bars_df)
        assert max_partition_fraction(stored_df) < 0.25 and collect_sorted_tuples(
            stored_df
        ) == collect_sorted_tuples(bars_df)


def test_deduplication_prefers_first_source_and_line_across_file_splits(
    spark, tmp_path
):
    (tmp_path / "z.csv").write_text(
        "Date,Ticker,Close\n" + "".join(f"{day(n % 3)},A,{n}\n" for n in range(300))
    )
    (tmp_path / "a.csv").write_text(
        f"Close,Ticker,Date\n-1,A,{day(0)}\n-1,A,{day(3)}\n"
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        deduplicated_df = deduplicate_bars(
            bars_csv.read_histories(
                spark, [str(tmp_path / "z.csv"), str(tmp_path / "a.csv")]
            )
        )
        assert collect_sorted_tuples(deduplicated_df, "bar_date", "close_price") == [
            (day(0), 0),
            (day(1), 1),
            (day(2), 2),
            (day(3), -1),
        ]


def load(spark, text, columns, file_format=FileFormat()):
    files_df = make_df(spark, "file_id long, file_text string", [(1, text)])
    accepted_df, rejected_df = delimited.parse_records(
        delimited.split_records(files_df, file_format), columns, file_format
    )
    return [row[2:] for row in collect_sorted_tuples(accepted_df)], [
        row[2] for row in collect_sorted_tuples(rejected_df)
    ]


def test_delimited_fields_follow_quoting_and_null_rules(spark):
    text = (
        '\ufeff\n"b",unused,a\r\n\r\n'
        '"x, ""y""\r\n\\"z\\" \\\\",,\t1\u00a0\r\n'
        '"NULL",, NULL\n'
        '"",x, \n'
        "NA\n"
        '5" pipe,,back\\slash\n'
        "1,2,3,\n"
        ",,last"
    )
    assert load(spark, text, ["a", "b", "absent"]) == (
        [
            ("1", 'x, "y"\r\n"z" \\', None),
            ("NULL", None, None),
            ("", None, None),
            (None, "NA", None),
            ("back\\slash", '5" pipe', None),
            ("last", None, None),
        ],
        ["1,2,3,"],
    )


def test_delimited_format_options(spark):
    file_format = FileFormat(
        delimiter="||",
        header=False,
        skip_lines=2,
        quote="'",
        escape="'",
        null_tokens=("?",),
        skip_blank_lines=False,
    )
    text = "it's a title\n\n'a||''b'''||x|y\n\n?||NULL\n"
    assert load(spark, text, ["Qty.", "b"], file_format) == (
        [("a||'b'", "x|y"), ("", None), (None, "NULL")],
        [],
    )


def test_long_field_is_not_truncated(spark):
    field = 'ab\\"c,\n' * 100_000 + "end"
    assert load(spark, f'a\n"{field}"\n', ["a"]) == ([(field.replace("\\", ""),)], [])


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize("encoding", ["UTF-8", "ISO-8859-1", "UTF-16"])
def test_delimited_whole_file_and_split_reads_match(
    spark, tmp_path, encoding, multi_line
):
    (tmp_path / "1.csv").write_text(
        "title\n\na;b\n" + "".join(f'{n};"é;{n}"\r\n' for n in range(200)), encoding
    )
    (tmp_path / "2.csv").write_text("title\nb;a\nx;y\n", encoding)
    file_format = FileFormat(
        delimiter=";", skip_lines=1, encoding=encoding, multi_line=multi_line
    )
    with session_settings(spark, split_size_conf(500)):
        records_df = delimited.read_records(spark, str(tmp_path), file_format)
        assert delimited.collect_header_names(records_df) == ["a", "b"]
        loaded_rows = collect_sorted_tuples(
            delimited.parse_records(records_df, ["a", "b"], file_format).accepted,
            "a",
            "b",
        )
    assert loaded_rows == sorted(
        [("y", "x"), *((str(n), f"é;{n}") for n in range(200))]
    )


def test_read_holdings_uses_latest_file_per_account(spark, tmp_path):
    header = '"Instrument","Qty.","Avg. cost","LTP","Invested"\n'
    files = {
        "one/2024-01.csv": "OLD,1,1,1,1\nOLD,1,1,1,1,000",
        "one/2024-02 (it's).csv": " NEW,2,3.5,9,7\nNEW,1,1,1,1,000",
        "two/2023-01.csv": "X,n/a,,1,1",
        "sold/2023-01.csv": "OLD,1,1,1,1",
        "sold/2023-02.csv": "",
        "zero/2023-01.csv": "OLD,1,1,1,1",
    }
    for name, body in files.items():
        (tmp_path / "accounts" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "accounts" / name).write_text(header + body)
    (tmp_path / "accounts/zero/2023-02.csv").touch()
    accounts_df, holdings_df, malformed_df = read_holdings(
        spark, f"{tmp_path}/accounts"
    )
    assert collect_sorted_tuples(accounts_df) == [
        ("one", 2, "2024-02 (it's).csv"),
        ("sold", 2, "2023-02.csv"),
        ("two", 1, "2023-01.csv"),
        ("zero", 2, "2023-02.csv"),
    ]
    assert collect_sorted_tuples(malformed_df, "record") == [("NEW,1,1,1,1,000",)]
    assert collect_sorted_tuples(holdings_df.drop("holding_id", "file_name")) == [
        ("one", " NEW", 2, 3.5, 7),
        ("two", "X", None, None, 1),
    ]


def test_filtered_out_files_are_never_opened(spark, tmp_path):
    (tmp_path / "old.csv").write_text("a\n" * 100)
    (tmp_path / "new.csv").write_text("a\n1")
    selected_files_df = (
        list_files(spark, str(tmp_path))
        .filter("file_name = 'new.csv'")
        .withColumnRenamed("file_name", "file_id")
    )
    with session_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "50"}):
        assert collect_sorted_tuples(
            delimited.read_listed_records(selected_files_df), "record"
        ) == [("1",)]
