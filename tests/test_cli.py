"""End-to-end CLI tests, from raw input files to output tables."""

import json
import os
import shlex

import pytest

from barframe.cli import main
from barframe.plans.inputs import TABLE_SCHEMAS
from barframe.sources.bars_csv import BarsCsvTable
from barframe.sources.tables import VersionedTable
from barframe.streaming.vendor import VendorStream
from tests.samples import make_bar_rows, day, collect_sorted_tuples, make_vendor_csv


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command):
        main(shlex.split(command.replace("~", str(tmp_path))), spark)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def write(tmp_path):
    def write_file(relative_path, text):
        (tmp_path / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / relative_path).write_text(text)

    return write_file


def test_baskets_have_separate_histories_and_shared_logs(spark, tmp_path, run, write):
    for ticker in ("A", "B"):
        write(f"{ticker}/old.csv", f"Date,Ticker,Close\n2023-12-29,{ticker},1\n")
        write(f"{ticker}/today/{ticker}.csv", make_vendor_csv(make_bar_rows([2])))
        write(f"{ticker}/tickers.txt", ticker)
        input_args = f"--history ~/{ticker}/old.csv --exports ~/{ticker}/today --tickers ~/{ticker}/tickers.txt"
        run(f"daily {input_args} --logs ~/logs --output ~/{ticker}/store")
        assert (
            collect_sorted_tuples(
                BarsCsvTable(spark, f"{tmp_path}/{ticker}/store/history").read(),
                "ticker",
            )
            == [(ticker,)] * 2
        )
    run("briefing --logs ~/logs --output ~/logs")
    assert collect_sorted_tuples(
        VersionedTable(spark, f"{tmp_path}/logs/briefing").read(), "ticker"
    ) == [("A",), ("B",)]


def test_load_folders_accounts_for_every_file(spark, tmp_path, run, write):
    for relative_path, text in {
        "day/A.csv": make_vendor_csv(make_bar_rows([1])) + "junk",
        "day/B & 1%.csv": "",
        "full/A.csv": "<html>",
    }.items():
        write(relative_path, text)
    run("load-folders --folders 5d=~/day 3y=~/full --output ~/out")
    tables = {
        name: VersionedTable(spark, f"{tmp_path}/out/{name}").read()
        for name in os.listdir(tmp_path / "out")
    }
    assert collect_sorted_tuples(
        tables["fetched_bars"], "fetch_span", "ticker", "line_no"
    ) == [("5d", "A", 4)]
    assert collect_sorted_tuples(tables["failed_downloads"]) == [
        ("3y", "A"),
        ("5d", "B & 1%"),
    ]
    assert collect_sorted_tuples(tables["rejected_lines"]) == [
        ("5d", "A.csv", 5, "junk")
    ]
    write("tickers.txt", "A")
    assert "stray" in run(
        "inventory --downloads ~/day --tickers ~/tickers.txt --output ~/out"
    )


def test_merge_loads_initial_history_only_once(spark, tmp_path, run, write):
    write("old.csv", "Date,Ticker,Close\n2023-12-29,A,1\n")
    for day_offset, row in enumerate(make_bar_rows([2, 3])):
        write(f"day{day_offset}/A.csv", make_vendor_csv([row]))
        run(f"merge --history ~/old.csv --exports ~/day{day_offset} --output ~/store")
    assert collect_sorted_tuples(
        BarsCsvTable(spark, f"{tmp_path}/store/history").read(), "close_price"
    ) == [(1,), (2,), (3,)]


def test_reconcile_accepts_format_options(spark, tmp_path, run, write):
    spark.createDataFrame(
        [("a", None), ("b", 2)], "name string, size int"
    ).write.parquet(f"{tmp_path}/table.parquet")
    write("export.txt", "a;-\nb;3\n")
    format_args = "--delimiter ; --no-header --null-tokens -"
    run(
        f"reconcile --files ~/export.txt --table ~/table.parquet {format_args} --trace name=b --output ~/out"
    )
    assert collect_sorted_tuples(
        VersionedTable(spark, f"{tmp_path}/out/traced").read()
    ) == [
        (1, "file", "b", "3", False),
        (1, "table", "b", "2", True),
    ]
    assert collect_sorted_tuples(
        VersionedTable(spark, f"{tmp_path}/out/unmatched").read()
    ) == [("b", "2")]


def test_scd2_converts_parquet_tables(spark, small_data, tmp_path, run):
    table_args = f"--versions {small_data}/customer_versions.parquet --dimension {small_data}/customer_dim.parquet"
    run(
        f"scd2 {table_args} --keys customer_id region_id --tie-break load_id --output ~/dim"
    )
    run(f"query scd2_convert --data {small_data} --output ~/query")
    converted_df, query_df = (
        VersionedTable(spark, f"{tmp_path}/{name}").read() for name in ("dim", "query")
    )
    assert collect_sorted_tuples(converted_df) == collect_sorted_tuples(query_df)


def test_vendor_stream_loads_each_file_once_and_marks_empty_files_failed(
    spark, tmp_path, run, write
):
    expected_statuses = {"A": "ok", "B": "failed", "_C": "ok", "_D": "failed"}
    for ticker, status in expected_statuses.items():
        write(
            f"inbox/{ticker}.csv",
            make_vendor_csv(make_bar_rows([1, 2])) if status == "ok" else "",
        )
        run("stream-vendor --source ~/inbox --output ~/job")
    job = VendorStream(spark, f"{tmp_path}/job")
    assert (
        collect_sorted_tuples(job.result(), "ticker", "load_status"),
        job.bars.read().count(),
    ) == (list(expected_statuses.items()), 4)


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("ingest --exports {vendor_exports}", "delta"),
        (
            "calendar-backtest --exports {vendor_exports} --tickers {basket_members}",
            "calendar_metrics",
        ),
        (
            "refetch-plan --history {price_history} --tickers {basket_members}",
            "refetch_plan",
        ),
        (
            "daily-baskets --history {price_history} --delta {price_delta} --members {basket_members}",
            "latest_bars",
        ),
        (
            "catch-up --delta {price_delta} --tickers {basket_members} --run-dates 2025-06-27",
            "report",
        ),
        (
            "adjustment-audit --history {price_history} --exports {vendor_exports} --tickers {basket_members}",
            "adjustment_audit",
        ),
        (
            "staged-refresh --delta {price_delta} --tickers {basket_members}",
            "shortlist_pick_metrics",
        ),
        ("stream-history --history {price_history} --source {price_delta}*", "bars"),
        ("stream-tiers --source {price_delta}*", "tiers"),
        (
            "stream-monitor --members {basket_members} --source {price_delta}*",
            "feed_health",
        ),
        ("stream-alerts --source {tier_log}*", "alerts"),
        (
            "stream-scd2 --keys customer_id --dimension {customer_dim} --source {customer_versions}* "
            "--schema 'load_id long, customer_id long, load_timestamp timestamp_ntz'",
            "dimension",
        ),
    ],
)
def test_commands_accept_parquet_tables(small_data, tmp_path, run, command, written):
    run(
        command.format_map(
            {name: f"{small_data}/{name}.parquet" for name in TABLE_SCHEMAS}
        )
        + " --output ~"
    )
    assert list(
        (tmp_path / written / "_commits").glob(
            "changes-*" if command.startswith("stream") else "version-*"
        )
    )


def test_missing_input_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="Path does not exist"):
        run("ingest --exports ~/nowhere --output ~")


def test_every_query_is_listed_with_description(run):
    output = run("queries")
    assert "momentum_tiers" in output and " None\n" not in output
