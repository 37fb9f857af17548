"""Export the shortlisted tickers' indicator series for charting, partitioned by run date and tier."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barframe.functions.indicators import INDICATORS
from barframe.operators.keyed import replace_rows
from barframe.operators.screens import is_pick, with_latest_tier
from barframe.schemas import BAR_KEY_COLUMNS
from barframe.sources.tables import VersionedTable

SERIES_VALUE_COLUMNS = ("close_price", *INDICATORS)


def write_shortlist_series(
    tiered_bars: DataFrame,
    run_date: dt.date,
    output: str,
    analysed_tickers: DataFrame | None = None,
) -> DataFrame:
    """Write each shortlisted ticker's full series, partitioned by latest tier, and return the run date's rows.

    No shuffle is needed if the input already has ``latest_tier``. Baskets share a run date, so a run replaces
    only the rows for ``analysed_tickers`` (by default, the tickers in ``tiered_bars``) and preserves the rest.
    """
    columns = (*BAR_KEY_COLUMNS, *SERIES_VALUE_COLUMNS)
    bars_with_latest_tier = (
        tiered_bars
        if "latest_tier" in tiered_bars.columns
        else with_latest_tier(tiered_bars)
    )
    tier_folder = F.translate("latest_tier", " ", "_").alias("tier_folder")
    series = bars_with_latest_tier.filter(is_pick("latest_tier")).select(
        *columns, tier_folder
    )
    table = VersionedTable(
        tiered_bars.sparkSession,
        f"{output}/{run_date.isoformat()}",
        series.schema,
        partition_by=["tier_folder"],
    )
    tickers_to_replace = tiered_bars if analysed_tickers is None else analysed_tickers
    written_df = table.update(
        lambda existing_df: replace_rows(
            existing_df, series, ["ticker"], tickers_to_replace
        )
    )
    return written_df.select(F.lit(run_date).alias("run_date"), "tier_folder", *columns)
