"""CLI commands for the batch jobs and built-in queries."""

import datetime as dt
import logging
from argparse import BooleanOptionalAction, Namespace
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barframe import schemas
from barframe.cli import options
from barframe.cli.options import (
    EXPORTS,
    FIRST_HISTORY,
    HISTORY,
    OUTPUT,
    RUN_DATE,
    TICKERS,
    Command,
    option,
)
from barframe.jobs import backtests, baskets, history, logs, reports
from barframe.jobs.catch_up import DailyRuns
from barframe.jobs.daily import run_daily
from barframe.jobs.dimensions import convert_to_scd2
from barframe.jobs.downloads import write_download_inventory
from barframe.jobs.reconcile import reconcile_table
from barframe.jobs.rejects import quarantine_rejects
from barframe.operators.audits import find_adjustment_periods, missed_sessions
from barframe.operators.commentary import load_configured_model
from barframe.operators.history import deduplicate_bars
from barframe.plans.catalog import discover_queries
from barframe.sources import json_logs, locations, vendor
from barframe.sources.bars_csv import BarsCsvTable
from barframe.sources.delimited import FileFormat, read_records
from barframe.sources.holdings_csv import read_holdings
from barframe.sources.tables import (
    CatalogTable,
    VersionedTable,
    create_empty_df,
    publish_table,
)

logger = logging.getLogger(__name__)

_PREVIEW_ROWS = 50
_LOG_LAYOUTS = {
    "tiers": json_logs.TIER_RECORDS,
    "indicators": json_logs.INDICATOR_RECORDS,
    "backtests": json_logs.BACKTEST_RECORDS,
}


def queries(_spark: SparkSession, _args: Namespace) -> None:
    """List the built-in queries."""
    for name, query_fn in discover_queries().items():
        print(f"{name:28} {query_fn.__doc__}")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query against a directory of Parquet tables."""
    result_df = discover_queries()[args.name](spark, args.data)
    _show_preview(publish_table(result_df, args.output) if args.output else result_df)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest the daily vendor files into a single typed CSV delta."""
    history.ingest_exports(
        locations.load_exports(spark, args.exports, vendor.DAILY_SPAN), args.output
    )


def load_folders(spark: SparkSession, args: Namespace) -> None:
    """Load folders of vendor files into typed bars, reporting every failed or empty download."""
    history.load_download_folders(spark, dict(args.folders), args.output)


def inventory(spark: SparkSession, args: Namespace) -> None:
    """Check a download directory tree against the ticker universe and count files by status."""
    inventory_df = write_download_inventory(
        args.downloads, locations.load_universe(spark, args.tickers), args.output
    )
    _show_preview(inventory_df.groupBy("file_status").count())


def refetch_plan(spark: SparkSession, args: Namespace) -> None:
    """List each ticker's trading sessions with a missing close and the download needed to backfill them."""
    gaps_df = missed_sessions(
        load_input_bars(spark, args), locations.load_universe(spark, args.tickers)
    )
    _show_preview(publish_table(gaps_df, f"{args.output}/refetch_plan"))


def adjustment_audit(spark: SparkSession, args: Namespace) -> None:
    """Compare stored closes with a full download to find periods adjusted for splits or dividends."""
    exports = locations.load_exports(spark, args.exports, vendor.FULL_SPAN)
    reloaded_df = history.reload_history(
        exports, locations.load_universe(spark, args.tickers), f"{args.output}/reloaded"
    )
    periods_df = find_adjustment_periods(
        locations.load_histories(spark, args.history), reloaded_df
    )
    _show_preview(
        publish_table(periods_df, f"{args.output}/adjustment_audit").filter(
            F.col("verdict") != "agrees"
        )
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert the daily vendor files into the price history."""
    exports = locations.load_exports(spark, args.exports, vendor.DAILY_SPAN)
    history.merge_exports(_load_current_bars(spark, args), exports, args.output)


def reload(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the price history from full vendor downloads."""
    exports = locations.load_exports(spark, args.exports, vendor.FULL_SPAN)
    history.reload_history(
        exports, locations.load_universe(spark, args.tickers), args.output
    )


def daily(spark: SparkSession, args: Namespace) -> None:
    """Update the price history, screen and backtest the tickers, update the logs and show the shortlist."""
    exports = locations.load_exports(spark, args.exports, vendor.DAILY_SPAN)
    universe = locations.load_universe(spark, args.tickers)
    shared_logs = logs.Logs.in_folder(spark, args.logs or args.output)
    _show_preview(
        run_daily(
            _load_current_bars(spark, args),
            exports,
            universe,
            args.run_date,
            args.output,
            shared_logs,
        )
    )


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Run or resume missed daily runs in order, each using the data fetched as of its run date."""
    delta_df = spark.read.schema(schemas.PRICE_DELTA_SCHEMA).parquet(args.delta)
    universe = locations.load_universe(spark, args.tickers)
    runs = DailyRuns(
        spark, args.output, logs.Logs.in_folder(spark, args.logs or args.output)
    )
    _show_preview(
        publish_table(
            runs.catch_up(
                load_input_bars(spark, args), delta_df, universe, args.run_dates
            ),
            f"{args.output}/report",
        )
    )


def daily_baskets(spark: SparkSession, args: Namespace) -> None:
    """Run the daily pipeline for all baskets in one job, each on its own history, and update the shared logs."""
    # Stored bars get the minimum row id to take precedence, so --history only adds missing baskets and bars.
    histories_df = (
        baskets.basket_histories(spark, args.output)
        .read()
        .withColumn("row_id", F.lit(-(2**63)))
    )
    if args.history:
        histories_df = histories_df.unionByName(
            spark.read.schema(schemas.PRICE_HISTORY_SCHEMA).parquet(args.history)
        )
    deltas_df = spark.read.schema(schemas.PRICE_DELTA_SCHEMA).parquet(args.delta)
    members_df = spark.read.schema(schemas.BASKET_MEMBERS_SCHEMA).parquet(args.members)
    shared_logs = logs.Logs.in_folder(spark, args.logs or args.output)
    _show_preview(
        baskets.run_baskets(
            histories_df, deltas_df, members_df, args.run_date, args.output, shared_logs
        )
    )


def staged_refresh(spark: SparkSession, args: Namespace) -> None:
    """Upsert a delta through staging tables in the catalog and backtest the updated shortlist."""
    delta_df = spark.read.schema(schemas.PRICE_DELTA_SCHEMA).parquet(args.delta)
    universe = locations.load_universe(spark, args.tickers)
    _show_preview(
        backtests.run_staged_refresh(
            _load_current_bars(spark, args),
            delta_df,
            universe,
            args.output,
            args.table_prefix,
        )
    )


def calendar_backtest(spark: SparkSession, args: Namespace) -> None:
    """Load full vendor downloads, backtest the screen on a shared calendar and report on the shortlist."""
    exports = locations.load_exports(spark, args.exports, vendor.FULL_SPAN)
    _show_preview(
        backtests.run_calendar_report(
            exports, locations.load_universe(spark, args.tickers), args.output
        )
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the tier log for every ticker and day."""
    logs.backfill_tier_log_from_files(
        args.history, logs.Logs.in_folder(spark, args.output).tiers
    )


def import_log(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a log with records from JSON files, unless there are no valid records."""
    log_table = getattr(logs.Logs.in_folder(spark, args.output), args.log)
    logs.import_log_files(args.source, _LOG_LAYOUTS[args.log], log_table)


def briefing(spark: SparkSession, args: Namespace) -> None:
    """Generate a briefing on the shortlisted tickers from the logs."""
    briefing_df = reports.write_briefing(
        logs.Logs.in_folder(spark, args.logs), args.output
    )
    if args.recommend:
        reports.write_recommendations(
            briefing_df, load_configured_model(spark), args.output
        )
    _show_preview(briefing_df)


def portfolio(spark: SparkSession, args: Namespace) -> None:
    """Generate a portfolio report from each account's latest holdings file."""
    if locations.is_parquet(args.holdings):
        holdings_df = spark.read.schema(schemas.HOLDING_SNAPSHOTS_SCHEMA).parquet(
            args.holdings
        )
    else:
        _, holdings_df, malformed_df = read_holdings(spark, args.holdings)
        quarantine_rejects(malformed_df, f"{args.output}/rejected_holdings")
    report_df = reports.write_portfolio_report(
        holdings_df, load_input_bars(spark, args), args.output
    )
    if args.news:
        reports.write_news_commentary(
            report_df, load_configured_model(spark), args.run_date, args.output
        )
    _show_preview(report_df)


def statement(spark: SparkSession, args: Namespace) -> None:
    """Report each account's value and profit from its latest file, including accounts with no holdings left."""
    _show_preview(
        reports.write_account_statement(
            args.holdings, load_input_bars(spark, args), args.output
        )
    )


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """List table rows that are missing from the source files and trace any requested values."""
    format_options = {
        field.name: getattr(args, field.name) for field in fields(FileFormat)
    }
    file_format = FileFormat(
        **{name: value for name, value in format_options.items() if value is not None}
    )
    table_df = locations.load_table(spark, args.table, dict(args.jdbc))
    records = read_records(spark, args.files, file_format)
    trace_options = {
        "requests": [dict(request) for request in args.trace],
        "trace_prefix": args.trace_prefix,
    }
    result = reconcile_table(
        records, file_format, table_df, args.output, mode=args.mode, **trace_options
    )
    _show_preview(result.traced if args.trace else result.profile)


def scd2(spark: SparkSession, args: Namespace) -> None:
    """Convert an SCD Type 1 dimension to Type 2. Catalog tables are converted in place."""
    if locations.is_parquet(args.dimension):
        dimension = VersionedTable(
            spark, args.output, initial=locations.load_table(spark, args.dimension)
        )
    else:
        dimension = CatalogTable(spark, args.dimension, args.output)
    versions_df = locations.load_table(spark, args.versions)
    convert_to_scd2(
        versions_df,
        dimension,
        args.keys,
        args.loaded_at,
        args.tie_break,
        args.like_legacy,
        args.origin,
    )


def expired_versions(spark: SparkSession, args: Namespace) -> None:
    """Print the directories of expired table versions, which are safe to delete."""
    for path in args.tables:
        for version_dir in VersionedTable(spark, path).expired_versions(args.keep):
            print(version_dir)


def load_input_bars(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the ``--history`` inputs, deduplicated to one bar per ticker and date."""
    histories_df = locations.load_histories(spark, args.history)
    return (
        create_empty_df(spark, schemas.BARS_SCHEMA)
        if histories_df is None
        else deduplicate_bars(histories_df).select(schemas.BARS_SCHEMA.names)
    )


def _load_current_bars(spark: SparkSession, args: Namespace) -> DataFrame:
    history_table = BarsCsvTable(spark, f"{args.output}/history")
    if not history_table.versions():
        return load_input_bars(spark, args)
    if args.history:
        logger.warning(
            "%s exists, so --history is ignored; give each basket its own --output",
            history_table.path,
        )
    return history_table.read()


def _show_preview(df: DataFrame) -> None:
    df.show(_PREVIEW_ROWS, truncate=False)


COMMANDS = (
    Command(
        daily, FIRST_HISTORY, EXPORTS, TICKERS, RUN_DATE, options.SHARED_LOGS, OUTPUT
    ),
    Command(
        catch_up,
        FIRST_HISTORY,
        option("--delta", "Parquet table of fetched rows"),
        option(
            "--run-dates",
            "yyyy-mm-dd of each run",
            nargs="+",
            type=dt.date.fromisoformat,
        ),
        TICKERS,
        options.SHARED_LOGS,
        OUTPUT,
    ),
    Command(
        daily_baskets,
        option(
            "--history",
            "Parquet table of the baskets' histories, for bars that the output lacks",
            default=None,
        ),
        option("--delta", "Parquet table of the rows that each basket fetched"),
        option("--members", "Parquet table of basket members"),
        RUN_DATE,
        options.SHARED_LOGS,
        OUTPUT,
    ),
    Command(ingest, EXPORTS, OUTPUT),
    Command(
        load_folders,
        option(
            "--folders",
            "folders of vendor files",
            nargs="+",
            type=options.key_and_value,
            metavar="SPAN=FOLDER",
        ),
        OUTPUT,
    ),
    Command(
        inventory,
        option("--downloads", "folder with vendor files at any depth"),
        TICKERS,
        OUTPUT,
    ),
    Command(refetch_plan, HISTORY, TICKERS, OUTPUT),
    Command(adjustment_audit, HISTORY, EXPORTS, TICKERS, OUTPUT),
    Command(merge, FIRST_HISTORY, EXPORTS, OUTPUT),
    Command(reload, EXPORTS, TICKERS, OUTPUT),
    Command(backfill, HISTORY, OUTPUT),
    Command(calendar_backtest, EXPORTS, TICKERS, OUTPUT),
    Command(
        staged_refresh,
        FIRST_HISTORY,
        option("--delta", "Parquet table of fetched rows"),
        option(
            "--table-prefix",
            "start of the staged tables' names",
            default="barframe_staged",
        ),
        TICKERS,
        OUTPUT,
    ),
    Command(
        import_log,
        option("log", "which log to replace", choices=list(_LOG_LAYOUTS)),
        option(
            "--source",
            "file or folder of JSON arrays and JSON Lines, or another stored log",
        ),
        OUTPUT,
    ),
    Command(
        briefing,
        option("--logs", "folder that holds the three logs"),
        option(
            "--recommend",
            "also ask the configured language model for verdicts",
            action="store_true",
        ),
        OUTPUT,
    ),
    Command(
        portfolio,
        option(
            "--holdings",
            "an account's folder or their parent, or a Parquet table of holding lines",
        ),
        option(
            "--news",
            "also ask the configured language model about the news",
            action="store_true",
        ),
        HISTORY,
        RUN_DATE,
        OUTPUT,
    ),
    Command(
        statement,
        option("--holdings", "an account's folder or their parent"),
        HISTORY,
        OUTPUT,
    ),
    Command(
        reconcile,
        option("--files", "delimited file, or folder or glob of them"),
        option(
            "--table", "catalog table, Parquet table or, with --jdbc, database table"
        ),
        option(
            "--jdbc",
            "Spark JDBC options",
            nargs="+",
            type=options.key_and_value,
            metavar="KEY=VALUE",
            default=[],
        ),
        option(
            "--mode",
            "which missing rows to report",
            choices=["unique", "distinct", "all"],
            default="unique",
        ),
        option("--delimiter", "text between cells", default=None),
        option(
            "--header",
            "whether the first record names the columns",
            action=BooleanOptionalAction,
        ),
        option(
            "--skip-lines",
            "lines to drop from the top of each file",
            type=int,
            default=None,
        ),
        option("--quote", "character that encloses a cell", default=None),
        option(
            "--escape", "character that escapes a quote within a cell", default=None
        ),
        option("--encoding", "character set of the files", default=None),
        option(
            "--null-tokens", "cell texts that stand for null", nargs="*", default=None
        ),
        option(
            "--skip-blank-lines",
            "whether empty lines are dropped",
            action=BooleanOptionalAction,
        ),
        option(
            "--multi-line",
            "whether a quoted cell may span lines",
            action=BooleanOptionalAction,
        ),
        option(
            "--trim",
            "whether white space around the files' cells is dropped",
            action=BooleanOptionalAction,
        ),
        option(
            "--trace",
            "show both sides' rows that have all these values; may be repeated",
            action="append",
            nargs="+",
            type=options.key_and_value,
            metavar="COLUMN=VALUE",
            default=[],
        ),
        option(
            "--trace-prefix",
            "start of the names of the columns that a trace adds",
            default="",
        ),
        OUTPUT,
    ),
    Command(
        scd2,
        option("--versions", "catalog or Parquet table of raw versions"),
        option("--dimension", "catalog or Parquet table of the dimension"),
        options.KEYS,
        options.LOADED_AT,
        option(
            "--tie-break",
            "column that orders versions loaded at the same instant",
            default=None,
        ),
        option(
            "--like-legacy",
            "reproduce the legacy procedure, defects included",
            action="store_true",
        ),
        option(
            "--origin",
            "column in which --like-legacy notes each row's step",
            default="origin",
        ),
        OUTPUT,
    ),
    Command(
        expired_versions,
        option("tables", "folders of stored tables", nargs="+"),
        option("--keep", "how many of the newest versions to leave out", type=int),
    ),
    Command(queries),
    Command(
        query,
        option(
            "name",
            "one of the names that 'queries' lists",
            choices=list(discover_queries()),
            metavar="NAME",
        ),
        option("--data", "folder of Parquet tables"),
        option("--output", "folder to store the whole result in", default=None),
    ),
)
