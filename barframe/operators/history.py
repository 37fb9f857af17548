"""Build and maintain the price history: clean, deduplicate, upsert and slice bars."""

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barframe.functions.dates import parse_utc_date
from barframe.functions.numbers import finite, parse_double, parse_long
from barframe.operators.keyed import first_per_key, filter_by_keys
from barframe.operators.validation import ValidationResult, validate
from barframe.partitions import (
    repartition_by_keys,
    repartition_by_range,
    estimate_partition_count,
)
from barframe.schemas import BAR_KEY_COLUMNS, BAR_VALUE_COLUMNS, PRICE_COLUMNS

# Sort columns for delta rows, oldest first.
DELTA_ORDER = ("fetched_at", "delta_id")


def with_finite_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null."""
    return bars.withColumns({price: finite(F.col(price)) for price in PRICE_COLUMNS})


def with_typed_values(raw_bars: DataFrame) -> DataFrame:
    """Parse string prices and volume as numbers; unparseable values become null."""
    prices = {price: parse_double(F.col(price)) for price in PRICE_COLUMNS}
    return raw_bars.withColumns({**prices, "volume": parse_long(F.col("volume"))})


def deduplicate_bars(
    history: DataFrame, keys: Sequence[str] = BAR_KEY_COLUMNS
) -> DataFrame:
    """Deduplicate bars from overlapping history files, keeping the row with the lowest ``row_id`` per key.

    Rows with a null date are dropped, and ``copies`` counts the input rows per key. This step removes
    the skew from a ticker stored in every basket; afterwards each ticker has at most one row per day.

    Most bars have no duplicates, so map-side aggregation would buffer nearly every scanned row. A large
    history is therefore repartitioned by ticker and date first.
    """
    return _keep_first_occurrences(
        repartition_by_keys(_drop_undated_rows(history), keys),
        keys,
        F.count("*").alias("copies"),
    )


def clean_delta(delta: DataFrame) -> ValidationResult:
    """Parse each fetched row's UTC date and replace non-finite prices with null.

    Rows with an unparseable ``date_text`` are rejected with the original text. Duplicates are kept.
    """
    parsed = with_finite_prices(delta).withColumn(
        "bar_date", parse_utc_date(F.col("date_text"))
    )
    return validate(parsed, F.col("bar_date").isNotNull())


def get_latest_values(
    fetched: DataFrame, order_by: Sequence[str], keys: Sequence[str] = BAR_KEY_COLUMNS
) -> DataFrame:
    """Return one row per ticker and date with each column's latest non-null value, according to ``order_by``."""
    sort_key = F.struct(*order_by)
    latest_values = [
        F.max_by(name, F.when(F.col(name).isNotNull(), sort_key)).alias(name)
        for name in BAR_VALUE_COLUMNS
    ]
    return fetched.groupBy(*keys).agg(*latest_values)


def join_stored_and_fetched(
    stored: DataFrame,
    fetched: DataFrame,
    order_by: Sequence[str],
    keys: Sequence[str] = BAR_KEY_COLUMNS,
) -> DataFrame:
    """Full outer join stored and fetched bars, returning the upserted values with the previous ones in ``old``.

    ``old`` is null for newly inserted bars.
    """
    existing = stored.select(*keys, F.struct(*BAR_VALUE_COLUMNS).alias("old"))
    # Co-partition the updates with the deduplicated history to avoid reshuffling it.
    updates = repartition_by_keys(
        get_latest_values(fetched, order_by, keys),
        keys,
        estimate_partition_count(stored),
    )
    joined = existing.join(updates, list(keys), "full")
    return joined.withColumns(
        {name: F.coalesce(name, f"old.{name}") for name in BAR_VALUE_COLUMNS}
    )


def upsert_bars(
    stored: DataFrame,
    fetched: DataFrame,
    order_by: Sequence[str] = DELTA_ORDER,
    keys: Sequence[str] = BAR_KEY_COLUMNS,
) -> DataFrame:
    """Upsert fetched rows into the stored bars, column by column.

    The latest non-null fetched value takes precedence, so revisions overwrite stored values but nulls do not.
    The upsert is idempotent and never deletes a bar.
    """
    return join_stored_and_fetched(stored, fetched, order_by, keys).select(
        *keys, *BAR_VALUE_COLUMNS
    )


def deduplicate_and_upsert(
    history: DataFrame,
    fetched: DataFrame,
    order_by: Sequence[str] = DELTA_ORDER,
    keys: Sequence[str] = BAR_KEY_COLUMNS,
) -> DataFrame:
    """Combine ``deduplicate_bars`` and ``upsert_bars`` in a single shuffle, returning bars sorted by key."""
    updates = get_latest_values(fetched, order_by, keys).select(
        *keys, F.struct(*BAR_VALUE_COLUMNS).alias("new")
    )
    combined = (
        _drop_undated_rows(history)
        .select(*keys, "row_id", *BAR_VALUE_COLUMNS)
        .unionByName(updates, allowMissingColumns=True)
    )
    # Match join semantics: a fetched row with a null key never updates a stored bar.
    is_null_key_update = F.col("new").isNotNull() & F.array_contains(
        F.array(*map(F.isnull, keys)), True
    )
    partitioned = repartition_by_range(combined, keys).withColumn(
        "is_apart", is_null_key_update
    )
    new_values = (
        F.max(f"new.{name}").alias(f"new_{name}") for name in BAR_VALUE_COLUMNS
    )
    merged = _keep_first_occurrences(partitioned, [*keys, "is_apart"], *new_values)
    values = (F.coalesce(f"new_{name}", name).alias(name) for name in BAR_VALUE_COLUMNS)
    return merged.select(*keys, *values).sortWithinPartitions(*keys)


def restrict_to_universe(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Return the bars whose ticker has an exact match in ``universe``."""
    return filter_by_keys(bars, universe, ["ticker"])


def slice_bars(
    bars: DataFrame,
    tickers: Collection[str] | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Filter bars by ticker and by date, from ``start`` to ``end`` inclusive. Each filter is optional.

    Filter by date only after computing indicators, because their values depend on all earlier bars.
    """
    if tickers is not None:
        bars = bars.filter(F.col("ticker").isin(list(tickers)))
    if start is not None:
        bars = bars.filter(F.col("bar_date") >= start)
    if end is not None:
        bars = bars.filter(F.col("bar_date") <= end)
    return bars


def _drop_undated_rows(history: DataFrame) -> DataFrame:
    return history.filter(F.col("bar_date").isNotNull())


def _keep_first_occurrences(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    return with_finite_prices(first_per_key(df, keys, "row_id", *extra_aggs))
