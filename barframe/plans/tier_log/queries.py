"""Queries on ticker transitions between tiers."""

from pyspark.sql import DataFrame, SparkSession

from barframe.operators import tier_moves
from barframe.operators.distributions import estimate_weekly_distinct_tickers
from barframe.operators.screens import compute_tiers_per_source
from barframe.plans.inputs import table


def current_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the picks on the latest date in the tier log."""
    return tier_moves.get_picks_on_latest_date(table(spark, data_dir, "tier_log"))


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each of the six types of tier upgrade per ticker."""
    return tier_moves.count_upgrades(_records(spark, data_dir))


def tier_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market-wide transition probability for each pair of tiers."""
    return tier_moves.compute_transition_matrix(_records(spark, data_dir))


def tier_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's tier streaks, with their length and the next tier."""
    return tier_moves.find_streaks(_records(spark, data_dir))


def tier_log_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tier records per ticker that a backfill would keep, update, delete or insert."""
    return tier_moves.compute_tier_drift(
        _records(spark, data_dir),
        compute_tiers_per_source(table(spark, data_dir, "price_history")),
    )


def diamond_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's probability of reaching Diamond within one, three and five records."""
    return tier_moves.compute_reach_probability(_records(spark, data_dir))


def tier_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's steady-state distribution (long-run share of time in each tier)."""
    return tier_moves.compute_steady_state(_records(spark, data_dir))


def weekly_distinct_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct ticker counts for each tier."""
    return estimate_weekly_distinct_tickers(_records(spark, data_dir))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tier_moves.tier_records(table(spark, data_dir, "tier_log"))
