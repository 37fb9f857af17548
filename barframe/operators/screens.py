"""Rule-based screens over indicators: momentum tiers, compound signals and oscillator zones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barframe.functions import indicators
from barframe.functions.layers import Layers, apply_layers
from barframe.functions.numbers import (
    above,
    at_least,
    is_at_most,
    is_below,
    holds,
    percent,
    total,
)
from barframe.functions.series import BY_BASKET_AND_TICKER, BY_TICKER, SeriesSpec
from barframe.operators.history import deduplicate_bars
from barframe.operators.keyed import first_per_key, salted_join
from barframe.partitions import (
    repartition_by_keys,
    repartition_join,
    estimate_partition_count,
)
from barframe.rules import (
    DIAMOND,
    GOLDEN,
    NO_SIGNAL_LABEL,
    NO_TIER,
    SIGNALS,
    SILVER,
    STANDARD_RULES,
    TIERS,
    ZONES,
    Band,
    MomentumRules,
    Signal,
    ZoneThresholds,
)
from barframe.schemas import BAR_KEY_COLUMNS

FLAG_COLUMNS = ("rsi_flag", "williams_flag", "macd_flag", "cci_flag")
CONFIRMATION_COLUMNS = ("cci_flag", "obv_rising", "is_surge")


def compute_score(flags: Sequence[Column]) -> Column:
    """Count the flags that are true."""
    return total(flag.cast("int") for flag in flags)


def score_to_tier(score: Column) -> Column:
    """Map a score to its tier. Scores above three also map to Diamond."""
    return F.array(*map(F.lit, TIERS))[F.least(score, F.lit(len(TIERS) - 1))]


def is_pick(tier_col: str = "tier") -> Column:
    """Return whether the tier column has a value other than ``NO_TIER``."""
    return F.col(tier_col) != NO_TIER


def with_momentum_flags(
    indicators_df: DataFrame,
    rules: MomentumRules = STANDARD_RULES,
    series: SeriesSpec = BY_TICKER,
) -> DataFrame:
    """Add the four non-null ``FLAG_COLUMNS`` and the lagged indicator values they depend on."""

    def is_rising(name: str) -> Column:
        return above(F.col(name), F.col(f"{name}_prev"))

    flags = {
        "rsi_flag": at_least(F.col("rsi"), rules.rsi_min) & is_rising("rsi"),
        "williams_flag": at_least(F.col("williams_r"), rules.williams_min)
        & is_rising("williams_r"),
        "macd_flag": above(F.col("macd"), F.col("macd_signal")) & is_rising("macd"),
        "cci_flag": is_below(F.abs("cci"), rules.cci_limit),
    }
    lagged_df = apply_layers(
        indicators_df,
        indicators.lag_columns(("rsi", "macd", "williams_r", "cci"), series),
    )
    return lagged_df.withColumns({name: holds(flag) for name, flag in flags.items()})


def with_score(
    flagged_df: DataFrame, rules: MomentumRules = STANDARD_RULES
) -> DataFrame:
    """Add ``score``, ``tier`` and ``conditions``, a comma-separated description of the true flags."""
    score = compute_score(
        [F.col(name) for name in FLAG_COLUMNS if name != "cci_flag" or rules.count_cci]
    )
    # Report labels, in FLAG_COLUMNS order.
    labels = (
        f"RSI >= {rules.rsi_min:g} & Increasing",
        f"Williams %R >= {rules.williams_min:g} & Increasing",
        "MACD > Signal & Increasing",
        "CCI within thresholds",
    )
    conditions = F.concat_ws(
        ", ", *(F.when(F.col(flag), label) for flag, label in zip(FLAG_COLUMNS, labels))
    )
    return flagged_df.withColumns(
        {"score": score, "tier": score_to_tier(score), "conditions": conditions}
    )


def with_tiers(
    indicators_df: DataFrame,
    rules: MomentumRules = STANDARD_RULES,
    series: SeriesSpec = BY_TICKER,
) -> DataFrame:
    """Add flags, score and tier to rows that already have the momentum indicators."""
    return with_score(with_momentum_flags(indicators_df, rules, series), rules)


def compute_tiers(
    bars: DataFrame, *extra_layers: Layers, rules: MomentumRules = STANDARD_RULES
) -> DataFrame:
    """Compute momentum indicators, flags, score, tier and any ``extra_layers`` from raw bars."""
    return with_tiers(
        apply_layers(
            repartition_by_keys(bars, BY_TICKER.keys),
            indicators.momentum(),
            *extra_layers,
        ),
        rules,
    )


def compute_signals(
    bars: DataFrame, rules: MomentumRules = STANDARD_RULES
) -> DataFrame:
    """Compute tiers and compound signals from raw bars."""
    return with_signals(
        compute_tiers(
            bars,
            indicators.obv(),
            indicators.volume_surge(),
            latest_flag(),
            rules=rules,
        )
    )


def compute_tiers_per_source(
    history: DataFrame, rules: MomentumRules = STANDARD_RULES
) -> DataFrame:
    """Compute the tier for each ticker and date, calculating indicators separately for each basket's source file.

    Files may use different price adjustments, so they are merged only after computing indicators, which keeps
    averages from mixing price scales. The first file containing a date takes precedence. Basket/ticker series
    that contribute no dates are skipped, which covers most duplicates of a ticker that is in many baskets.
    """
    source_series = BY_BASKET_AND_TICKER
    num_partitions = estimate_partition_count(history)
    source_keys_df = repartition_by_keys(
        deduplicate_bars(history).select(*source_series.keys),
        source_series.keys,
        num_partitions,
    ).distinct()
    basket_bars = deduplicate_bars(history, ("basket_id", *BAR_KEY_COLUMNS))
    # Avoid a semi join: Spark would push it below the repartition, where it may need an extra shuffle.
    indicators_df = apply_layers(
        repartition_join(basket_bars, source_keys_df, source_series.keys),
        indicators.momentum(source_series),
    )
    repartitioned_df = repartition_by_keys(
        indicators_df.select(
            *BAR_KEY_COLUMNS, "row_id", *indicators.MOMENTUM_INDICATORS
        ),
        BY_TICKER.keys,
        num_partitions,
    )
    return with_tiers(
        first_per_key(repartitioned_df, BAR_KEY_COLUMNS, "row_id"), rules
    ).select(*BAR_KEY_COLUMNS, "tier")


def filter_all_conditions_met(flagged_df: DataFrame) -> DataFrame:
    """Keep the bars where all four flags are true."""
    return flagged_df.filter(
        compute_score([F.col(flag) for flag in FLAG_COLUMNS]) == len(FLAG_COLUMNS)
    )


def with_signals(
    tiered_df: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Add ``setup`` and ``signal_name`` to tiered bars that have the ``CONFIRMATION_COLUMNS``.

    ``setup`` names the compound signal whose bands contain RSI and Williams %R while MACD is positive and above
    its signal line. ``signal_name`` is set to that name if at least one confirmation is true.
    """
    macd = F.col("macd")
    band_matches = [
        F.when(
            _is_within_band(F.col("rsi"), signal.rsi)
            & _is_within_band(F.col("williams_r"), signal.williams_r),
            signal.name,
        )
        for signal in signals
    ]
    setup = F.when(
        above(macd, F.col("macd_signal")) & above(macd, 0), F.coalesce(*band_matches)
    )
    return tiered_df.withColumns(
        {
            "setup": setup,
            "signal_name": F.when(F.greatest(*CONFIRMATION_COLUMNS), setup),
        }
    )


def signal_text(signals: Sequence[Signal] = SIGNALS) -> Column:
    """Map ``signal_name`` to its report label."""
    labels = [
        F.when(F.col("signal_name") == signal.name, signal.label) for signal in signals
    ]
    return F.coalesce(*labels, F.lit(NO_SIGNAL_LABEL))


def with_zones(indicators_df: DataFrame) -> DataFrame:
    """Add the ``ZONES`` columns for the four oscillators, plus ``macd_sign`` and ``macd_diff``."""
    macd = F.col("macd")
    sign = (
        F.when(above(macd, 0), 1).when(is_below(macd, 0), -1).when(macd.isNotNull(), 0)
    )
    zones = {name: _zone_label(zone) for name, zone in ZONES.items()}
    return indicators_df.withColumns(
        {**zones, "macd_sign": sign, "macd_diff": macd - F.col("macd_signal")}
    )


def latest_flag(series: SeriesSpec = BY_TICKER) -> Layers:
    """Build the ``is_latest`` layer, which flags each ticker's most recent bar regardless of its age."""
    return [{"is_latest": series.following("bar_date").isNull()}]


def with_latest_tier(tiered_df: DataFrame, series: SeriesSpec = BY_TICKER) -> DataFrame:
    """Add ``latest_tier``, the tier of the ticker's latest bar, to all of its bars."""
    return tiered_df.withColumn("latest_tier", F.last("tier").over(series.whole))


def latest_bars(bars: DataFrame) -> DataFrame:
    """Return the latest bar for each ticker. No shuffle is needed if ``latest_flag`` has already been applied."""
    return (
        bars if "is_latest" in bars.columns else apply_layers(bars, latest_flag())
    ).filter("is_latest")


def select_shortlist(tiered_df: DataFrame) -> DataFrame:
    """Return each ticker's latest bar if that bar is a pick."""
    return latest_bars(tiered_df).filter(is_pick())


def build_shortlist_report(
    signals_df: DataFrame, keys: Sequence[str] = BY_TICKER.keys
) -> DataFrame:
    """Build the shortlist report, listing each pick with the conditions it meets and its active signal."""
    report_df = select_shortlist(signals_df).withColumn("signal_text", signal_text())
    return report_df.select(
        *keys, "bar_date", "close_price", "score", "tier", "conditions", "signal_text"
    )


def filter_to_shortlist(
    df: DataFrame, picks: DataFrame, join_keys: Sequence[str] = BY_TICKER.keys
) -> DataFrame:
    """Keep the rows for tickers in the shortlist ``picks`` and add each ticker's tier as ``latest_tier``."""
    return df.join(
        picks.select(*join_keys, F.col("tier").alias("latest_tier")), list(join_keys)
    )


def compute_breadth_by_basket(tiered_df: DataFrame, members: DataFrame) -> DataFrame:
    """Count the tickers with a bar, in total and by tier, for each basket and date.

    A ticker's series is replicated for every basket that contains it, so the join is
    salted by basket to reduce skew.
    """
    basket_tickers = members.select("basket_id", "ticker").distinct()
    member_bars = salted_join(
        basket_tickers,
        tiered_df.select(*BAR_KEY_COLUMNS, "tier"),
        ["ticker"],
        spread_by=["basket_id"],
    )
    tier = F.col("tier")
    return member_bars.groupBy("basket_id", "bar_date").agg(
        F.count("*").alias("tickers"),
        F.count_if(tier == DIAMOND).alias("diamond_count"),
        F.count_if(tier == GOLDEN).alias("golden_count"),
        F.count_if(tier == SILVER).alias("silver_count"),
        percent(F.count_if(is_pick()), F.count("*")).alias("pick_pct"),
    )


def _is_within_band(value: Column, band: Band) -> Column:
    meets_lower_bound = at_least if band.includes_low else above
    return meets_lower_bound(value, band.low) & is_at_most(value, band.high)


def _zone_label(zone: ZoneThresholds) -> Column:
    value = F.col(zone.indicator)
    return (
        F.when(above(value, zone.overbought), "overbought")
        .when(is_below(value, zone.oversold), "oversold")
        .when(value.isNotNull(), "neutral")
    )
