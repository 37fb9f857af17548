"""Analyse the tier transitions recorded in the tier log."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barframe.functions.numbers import determinant, total
from barframe.functions.series import BY_TICKER
from barframe.operators.keyed import last_per_key
from barframe.operators.screens import is_pick
from barframe.partitions import repartition_by_keys, repartition_join
from barframe.rules import DIAMOND, GOLDEN, NO_TIER, SILVER, TIERS
from barframe.schemas import BAR_KEY_COLUMNS

UPGRADES = {
    "none_to_silver": (NO_TIER, SILVER),
    "none_to_gold": (NO_TIER, GOLDEN),
    "none_to_diamond": (NO_TIER, DIAMOND),
    "silver_to_gold": (SILVER, GOLDEN),
    "silver_to_diamond": (SILVER, DIAMOND),
    "gold_to_diamond": (GOLDEN, DIAMOND),
}

_RANKS = range(len(TIERS))
_LARGEST_ID = 2**63 - 1


def write_order() -> Column:
    """Return a sort key that puts log records in write order. Records added by a job have no id and sort last."""
    return F.coalesce("record_id", F.lit(_LARGEST_ID))


def tier_records(tier_log: DataFrame) -> DataFrame:
    """Deduplicate the tier log, keeping the last record written for each ticker and date.

    The result is the ``records`` input to the other functions in this module.
    """
    return last_per_key(
        tier_log.filter(F.col("bar_date").isNotNull()), BAR_KEY_COLUMNS, write_order()
    )


def with_latest_flag(imported_df: DataFrame) -> DataFrame:
    """Add ``is_latest``, which flags the last record for each ticker and date. Every record must have an id."""
    latest_ids_df = imported_df.groupBy(*BAR_KEY_COLUMNS).agg(
        F.max("record_id").alias("record_id"), F.lit(True).alias("is_latest")
    )
    return imported_df.join(
        latest_ids_df.drop(*BAR_KEY_COLUMNS), "record_id", "left"
    ).fillna(False, ["is_latest"])


def get_picks_on_latest_date(tier_log: DataFrame) -> DataFrame:
    """Return the picks on the latest date in the whole log. Tickers with no record on that date are excluded."""
    latest_date = tier_log.select(F.max("bar_date")).scalar()
    latest_records = tier_records(tier_log.filter(F.col("bar_date") == latest_date))
    return latest_records.filter(is_pick()).select(*BAR_KEY_COLUMNS, "tier")


def count_upgrades(records: DataFrame) -> DataFrame:
    """Count each of the ``UPGRADES`` between consecutive records, per ticker."""
    counts = [
        _count_transitions(*transition).alias(name)
        for name, transition in UPGRADES.items()
    ]
    return _get_transitions(records).groupBy("ticker").agg(*counts)


def list_upgrades(records: DataFrame) -> DataFrame:
    """Return one row for each record whose tier ranks above the ticker's previous tier."""
    return _get_transitions(records).filter(
        _tier_rank(F.col("to_tier")) > _tier_rank(F.col("from_tier"))
    )


def find_streaks(records: DataFrame) -> DataFrame:
    """Find runs of consecutive records with the same tier, along with the tier that followed each run."""
    tier = F.col("tier")
    boundaries_df = records.withColumns(
        {
            "starts_streak": ~tier.eqNullSafe(BY_TICKER.previous(tier)),
            "next_tier": BY_TICKER.following(tier),
        }
    )
    start_date = F.max(F.when(F.col("starts_streak"), F.col("bar_date"))).over(
        BY_TICKER.so_far
    )
    record_number = F.row_number().over(BY_TICKER.in_order).cast("long")
    numbered_df = boundaries_df.withColumns(
        {"start_date": start_date, "record_number": record_number}
    )
    previous_streak_end = F.coalesce(BY_TICKER.previous("record_number"), F.lit(0))
    return numbered_df.filter(~tier.eqNullSafe(F.col("next_tier"))).select(
        "ticker",
        "start_date",
        F.col("bar_date").alias("end_date"),
        "tier",
        (F.col("record_number") - previous_streak_end).alias("record_count"),
        "next_tier",
    )


def compute_tier_drift(records: DataFrame, recomputed_df: DataFrame) -> DataFrame:
    """Compare recorded and recomputed tiers, counting unchanged, changed, dropped and added dates per ticker."""
    old_tier = F.col("old_tier")
    new_tier = F.col("new_tier")
    recorded_df = records.select(*BAR_KEY_COLUMNS, F.col("tier").alias("old_tier"))
    joined_df = repartition_join(
        recorded_df,
        recomputed_df.select(*BAR_KEY_COLUMNS, F.col("tier").alias("new_tier")),
        BAR_KEY_COLUMNS,
        "full",
    )
    return (
        repartition_by_keys(joined_df, BY_TICKER.keys)
        .groupBy("ticker")
        .agg(
            F.count_if(old_tier == new_tier).alias("same_days"),
            F.count_if(old_tier != new_tier).alias("changed_days"),
            F.count_if(new_tier.isNull()).alias("dropped_days"),
            F.count_if(old_tier.isNull()).alias("added_days"),
            F.min(F.when(old_tier != new_tier, F.col("bar_date"))).alias(
                "first_changed_date"
            ),
        )
    )


def compute_transition_matrix(records: DataFrame) -> DataFrame:
    """Compute the transition count and probability for each pair of tiers, across all tickers."""
    matrix_entries = [
        F.struct(
            F.lit(TIERS[source]).alias("from_tier"),
            F.lit(TIERS[target]).alias("to_tier"),
            _transition_count(source, target).alias("moves"),
            F.try_divide(
                _transition_count(source, target), _outgoing_transition_count(source)
            ).alias("probability"),
        )
        for source, target in product(_RANKS, _RANKS)
    ]
    return (
        _get_valid_transitions(records)
        .agg(*_transition_count_aggregates())
        .select(F.inline(F.array(*matrix_entries)))
    )


def compute_reach_probability(
    records: DataFrame, horizons: tuple[int, ...] = (1, 3, 5)
) -> DataFrame:
    """Estimate each ticker's probability of reaching Diamond within each horizon from its own transition history.

    Each iteration uses the probabilities of reaching Diamond within ``n`` transitions, one per starting tier,
    to derive those for ``n + 1``. A tier that the ticker has never left is treated as an absorbing state.
    """
    *lower_ranks, top_rank = _RANKS
    latest_tier = F.max_by("to_tier", "bar_date").alias("latest_tier")
    markov_df = (
        _get_valid_transitions(records)
        .groupBy("ticker")
        .agg(latest_tier, *_transition_count_aggregates())
    )
    markov_df = markov_df.withColumn(
        "within_0", F.lit([float(rank == top_rank) for rank in _RANKS])
    )
    for step in range(max(horizons)):
        current_probs = F.col(f"within_{step}")
        weighted_sums = [
            total(
                _transition_count(source, target) * current_probs[target]
                for target in _RANKS
            )
            for source in lower_ranks
        ]
        next_probs = [
            F.try_divide(
                weighted_sums[source],
                F.greatest(_outgoing_transition_count(source), F.lit(1)),
            )
            for source in lower_ranks
        ]
        markov_df = markov_df.withColumn(
            f"within_{step + 1}", F.array(*next_probs, F.lit(1.0))
        )
    start_rank = _tier_rank(F.col("latest_tier"))
    reach_probs = [
        F.col(f"within_{horizon}")[start_rank].alias(f"reach_{horizon}")
        for horizon in horizons
    ]
    return markov_df.select("ticker", "latest_tier", *reach_probs)


def compute_steady_state(records: DataFrame) -> DataFrame:
    """Compute each ticker's stationary distribution, the long-run share of time it would spend in each tier.

    Add-one (Laplace) smoothing of the transition counts makes the solution unique. No iteration is needed: by
    the Markov chain tree theorem, a tier's share is proportional to the determinant of ``I - P``
    with that tier's row and column removed.
    """
    laplacian_entries = {
        f"gap_{source}_{target}": int(source == target)
        - (_transition_count(source, target) + 1)
        / (_outgoing_transition_count(source) + len(TIERS))
        for source, target in product(_RANKS, _RANKS)
    }
    weights = {}
    for rank, tier in enumerate(TIERS):
        other_ranks = [other for other in _RANKS if other != rank]
        weights[tier] = determinant(
            [
                [F.col(f"gap_{row}_{column}") for column in other_ranks]
                for row in other_ranks
            ]
        )
    weights_df = (
        _get_valid_transitions(records)
        .groupBy("ticker")
        .agg(*_transition_count_aggregates())
        .withColumns(laplacian_entries)
        .withColumns(weights)
    )
    total_weight = total(map(F.col, TIERS))
    shares_df = weights_df.select(
        "ticker", *((F.col(tier) / total_weight).alias(tier) for tier in TIERS)
    )
    return shares_df.unpivot("ticker", TIERS, "tier", "long_run_share")


def _get_transitions(records: DataFrame) -> DataFrame:
    return records.select(
        *BAR_KEY_COLUMNS,
        BY_TICKER.previous("bar_date").alias("previous_date"),
        BY_TICKER.previous("tier").alias("from_tier"),
        F.col("tier").alias("to_tier"),
    )


def _get_valid_transitions(records: DataFrame) -> DataFrame:
    return _get_transitions(records.filter(F.col("tier").isin(*TIERS)))


def _tier_rank(tier: Column) -> Column:
    """Return the tier's index in ``TIERS``, or null for an unknown label."""
    return F.coalesce(
        *(F.when(tier == label, rank) for rank, label in enumerate(TIERS))
    )


def _count_transitions(from_tier: str, to_tier: str) -> Column:
    return F.count_if((F.col("from_tier") == from_tier) & (F.col("to_tier") == to_tier))


def _transition_count_aggregates() -> list[Column]:
    """Build the aggregate columns read by ``_transition_count`` and ``_outgoing_transition_count``."""
    pair_counts = [
        _count_transitions(TIERS[source], TIERS[target]).alias(
            f"moves_{source}_{target}"
        )
        for source, target in product(_RANKS, _RANKS)
    ]
    return pair_counts + [
        F.count_if(F.col("from_tier") == TIERS[rank]).alias(f"moves_{rank}")
        for rank in _RANKS
    ]


def _transition_count(source: int, target: int) -> Column:
    return F.col(f"moves_{source}_{target}")


def _outgoing_transition_count(source: int) -> Column:
    return F.col(f"moves_{source}")
