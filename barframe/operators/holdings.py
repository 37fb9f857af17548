"""Holdings valuation against the price history.

Holdings are skewed: a few instruments appear in nearly every account and a few accounts are very large.
Joins on holdings therefore count rows per key first and salt the hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barframe.functions.dates import first_date_in
from barframe.functions.numbers import finite, percent, percent_change
from barframe.functions.series import BY_TICKER
from barframe.functions.text import format_value_with_percent
from barframe.operators.keyed import balanced_join, top_n_per_key
from barframe.operators.screens import latest_bars
from barframe.scratch import materialize

# Instrument names in holdings have no exchange suffix; this one is appended to look up prices.
EXCHANGE_SUFFIX = ".NS"

# Close, change and text column names for each lookback. Closes are numbered from 1, latest first,
# so "close_7" is six sessions back.
LOOKBACKS = {
    2: ("yesterday_close", "change_1_pct", "yesterday_text"),
    **{
        n: (f"close_{n}", f"change_{n}_pct", f"text_{n}") for n in (7, 30, 90, 180, 365)
    },
}
NOTHING_INVESTED_TEXT = "0.00(0.00%)"


def get_latest_holdings(snapshots: DataFrame) -> DataFrame:
    """Materialize each account's current holdings, taken from the snapshot file whose name sorts last."""
    file_key = ["account_id", "file_name"]
    file_row_counts = materialize(snapshots.groupBy(*file_key).count())
    latest_files = file_row_counts.groupBy("account_id").agg(
        F.max("file_name").alias("file_name")
    )
    holdings = balanced_join(
        snapshots, latest_files, file_key, "left_semi", counts=file_row_counts
    )
    return materialize(
        holdings.withColumns(
            {name: finite(F.col(name)) for name in ("avg_cost", "invested")}
        )
    )


def get_last_closes(bars: DataFrame) -> DataFrame:
    """Return each ticker's latest non-null close and its date."""
    closes = _closes(bars).groupBy("ticker")
    return closes.agg(
        F.max("bar_date").alias("close_date"),
        F.max_by("close_price", "bar_date").alias("last_close"),
    )


def compute_trailing_changes(bars: DataFrame) -> DataFrame:
    """Return the last close and its percent change over each of the ``LOOKBACKS``, for tickers with enough history."""
    max_lookback = max(LOOKBACKS)
    today_close = F.col("today_close")
    close_names = {1: "today_close"} | {
        position: close for position, (close, _, _) in LOOKBACKS.items()
    }
    close_aggs = [
        F.max(F.when(F.col("position") == position, F.col("close_price"))).alias(name)
        for position, name in close_names.items()
    ]
    return (
        top_n_per_key(_closes(bars), ["ticker"], [F.desc("bar_date")], max_lookback)
        .groupBy("ticker")
        .agg(F.max("bar_date").alias("last_date"), *close_aggs)
        .filter(F.col(close_names[max_lookback]).isNotNull())
        .withColumns(
            {
                change: percent_change(today_close, F.col(close))
                for close, change, _ in LOOKBACKS.values()
            }
        )
    )


def value_holdings(
    holdings: DataFrame, bars: DataFrame, suffix: str = EXCHANGE_SUFFIX
) -> DataFrame:
    """Add ``symbol``, ``close_date``, ``last_close`` and ``pnl_pct``; the last three are null if unpriced."""
    priced = _with_prices(holdings, get_last_closes(bars), suffix, "left")
    last_close = F.col("last_close")
    return priced.withColumn(
        "pnl_pct",
        F.when(last_close.isNotNull(), _profit_pct(last_close * F.col("qty"))),
    )


def build_holdings_report(
    holdings: DataFrame, bars: DataFrame, suffix: str = EXCHANGE_SUFFIX
) -> DataFrame:
    """Report trailing changes and P&L, as numbers and formatted text, for each holding with enough history."""
    invested = F.col("invested")
    pnl_pct = _profit_pct(F.col("today_close") * F.col("qty"))
    invested_text = F.when(
        invested > 0, format_value_with_percent(invested, pnl_pct)
    ).otherwise(NOTHING_INVESTED_TEXT)
    text_columns = {
        text: format_value_with_percent(F.col(close), F.col(change))
        for close, change, text in LOOKBACKS.values()
    }
    return _with_prices(
        holdings,
        compute_trailing_changes(bars).withColumns(text_columns),
        suffix,
        "inner",
    ).select(
        "holding_id",
        "account_id",
        "symbol",
        "today_close",
        *(change for _, change, _ in LOOKBACKS.values()),
        pnl_pct.alias("pnl_pct"),
        F.col("avg_cost").alias("average_buy_price"),
        F.col("qty").alias("no_of_shares"),
        *text_columns,
        invested_text.alias("invested_text"),
    )


def account_statement(
    accounts: DataFrame,
    holdings: DataFrame,
    bars: DataFrame,
    suffix: str = EXCHANGE_SUFFIX,
) -> DataFrame:
    """Add each account's holding count, and the cost, market value and P&L of the holdings that can be valued.

    All of these are 0 for an account with no holdings.
    """
    totals = _aggregate_totals(
        _with_prices(holdings, get_last_closes(bars), suffix, "left"),
        ["account_id"],
        F.col("last_close"),
    )
    return accounts.join(totals, "account_id", "left").fillna(0, totals.columns[1:])


def compute_exposure_by_tier(
    holdings: DataFrame, tiered_bars: DataFrame, suffix: str = EXCHANGE_SUFFIX
) -> DataFrame:
    """Break down each account's market value by latest tier, grouping holdings with no price as ``Unpriced``."""
    last_close = F.col("last_close")
    forward_filled = tiered_bars.withColumn(
        "last_close", F.last("close_price", ignorenulls=True).over(BY_TICKER.so_far)
    )
    latest = (
        latest_bars(forward_filled)
        .filter(last_close.isNotNull())
        .select("ticker", "tier", "last_close")
    )
    exposure = (
        _with_prices(holdings, latest, suffix, "left")
        .groupBy("account_id", F.coalesce("tier", F.lit("Unpriced")).alias("tier"))
        .agg(
            F.count("*").alias("holdings"),
            _sum_or_zero(F.col("qty") * last_close).alias("market_value"),
        )
    )
    account_value = F.sum("market_value").over(Window.partitionBy("account_id"))
    return exposure.withColumn(
        "value_pct", percent(F.col("market_value"), account_value)
    )


def value_snapshots(
    snapshots: DataFrame, bars: DataFrame, suffix: str = EXCHANGE_SUFFIX
) -> DataFrame:
    """Value each holdings snapshot at the closing prices as of the date in its file name."""
    holdings = snapshots.withColumns(
        {
            "symbol": _symbol(suffix),
            "snapshot_date": first_date_in(F.col("file_name")),
            "invested": finite(F.col("invested")),
        }
    )
    join_keys = ["symbol", "snapshot_date"]
    priced = balanced_join(
        holdings,
        _get_closes_as_of(holdings.select(join_keys).dropna().distinct(), bars),
        join_keys,
        "left",
    )
    return _aggregate_totals(
        priced, ["account_id", "file_name", "snapshot_date"], F.col("close_price")
    )


def _aggregate_totals(
    priced: DataFrame, keys: Sequence[str], close: Column
) -> DataFrame:
    market_value = F.col("qty") * close
    is_valued = market_value.isNotNull() & F.col("invested").isNotNull()
    totals = priced.groupBy(*keys).agg(
        F.count("*").alias("holdings"),
        F.count_if(is_valued).alias("valued_holdings"),
        _sum_or_zero(F.when(is_valued, F.col("invested"))).alias("invested"),
        _sum_or_zero(F.when(is_valued, market_value)).alias("market_value"),
    )
    return totals.withColumn("pnl_pct", _profit_pct(F.col("market_value")))


def _closes(bars: DataFrame) -> DataFrame:
    return bars.filter(F.col("close_price").isNotNull()).select(
        "ticker", "bar_date", "close_price"
    )


def _get_closes_as_of(lookup_keys: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the latest close on or before ``snapshot_date`` for each distinct ``symbol`` and date.

    This as-of join unions the lookup keys with the price series and forward-fills the close, which avoids
    a range join against every earlier bar.
    """
    closes = _closes(bars).withColumnsRenamed({"ticker": "symbol"})
    lookup_rows = lookup_keys.withColumn("bar_date", F.col("snapshot_date"))
    as_of_window = Window.partitionBy("symbol").orderBy("bar_date")
    return (
        closes.unionByName(lookup_rows, allowMissingColumns=True)
        .withColumn(
            "close_price", F.last("close_price", ignorenulls=True).over(as_of_window)
        )
        .filter(F.col("snapshot_date").isNotNull())
        .drop("bar_date")
    )


def _with_prices(
    holdings: DataFrame, prices: DataFrame, suffix: str, how: str
) -> DataFrame:
    holdings_with_symbol = holdings.withColumn("symbol", _symbol(suffix))
    return balanced_join(
        holdings_with_symbol,
        prices.withColumnsRenamed({"ticker": "symbol"}),
        ["symbol"],
        how,
    )


def _symbol(suffix: str) -> Column:
    return F.concat("instrument", F.lit(suffix))


def _profit_pct(market_value: Column) -> Column:
    invested = F.col("invested")
    return F.when(invested > 0, percent_change(market_value, invested)).otherwise(0.0)


def _sum_or_zero(values: Column) -> Column:
    return F.coalesce(F.sum(values), F.lit(0.0))
