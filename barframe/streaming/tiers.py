"""Incremental updates of each bar's tier as delta rows arrive."""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barframe.functions.indicators import momentum
from barframe.functions.layers import apply_layers
from barframe.functions.numbers import holds
from barframe.functions.series import BY_TICKER
from barframe.operators.history import clean_delta
from barframe.operators.screens import score_to_tier, with_tiers
from barframe.partitions import repartition_by_keys
from barframe.rules import STANDARD_RULES, MomentumRules
from barframe.schemas import BAR_KEY_COLUMNS, DATE, INT, LONG, TEXT, build_schema
from barframe.scratch import workspace
from barframe.session import run_concurrently
from barframe.sources.incremental import IncrementalTable
from barframe.streaming.base import StreamJob
from barframe.streaming.history import STAMPED_BARS, HistoryStream, upserted
from barframe.streaming.tails import (
    LOOKBACK_BARS,
    TAIL_BAR_SCHEMA,
    TAILS_SCHEMA,
    StatefulTailScorer,
)

_TIERS_SCHEMA = build_schema(ticker=TEXT, bar_date=DATE, score=INT, tier=TEXT)
# A batch reads only part of the history, so its task count is based on ticker count rather than file size.
_TICKERS_PER_TASK = 500


class TierStream(StreamJob):
    """Upserts delta rows into the history and re-emits every tier that they may have changed.

    New bars, and revisions of a ticker's last ``revisable_bars``, are computed using only its tail in Spark's
    state store. An older correction rebuilds just that ticker from the history. The rebuilt tail is saved to a
    table and read from there until it has been loaded into the state store.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: MomentumRules = STANDARD_RULES,
        revisable_bars: int = 5,
    ):
        super().__init__(spark, folder)
        self.history = HistoryStream(spark, folder)
        self._tiers = IncrementalTable(
            spark, f"{folder}/tiers", _TIERS_SCHEMA, BAR_KEY_COLUMNS
        )
        self._tails = IncrementalTable(
            spark, f"{folder}/tails", TAILS_SCHEMA, ["ticker"]
        )
        self._keeper = StatefulTailScorer(rules, revisable_bars)

    def start_from(self, bars: DataFrame) -> "TierStream":
        """Bootstrap the history, tails and tiers from existing bars, unless they are already initialized."""
        self.history.start_from(bars)
        if not self._tiers.has_started:
            with workspace(self.spark) as materialize:
                scored = materialize(
                    self._assess(
                        repartition_by_keys(
                            self.history.bars.read(before=0), BY_TICKER.keys
                        )
                    )
                )
                self._tails.start_from(
                    _build_tails(scored.withColumn("revision", F.lit(0).cast(LONG)))
                )
                self._tiers.start_from(scored)
        return self

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._keeper.outcomes(
            clean_delta(stream).accepted, self._tails.written_rows()
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        with workspace(self.spark) as materialize:
            # Reread in the job's session: as in any stateful stream, the batch's session has adaptive execution disabled.
            updates = self.spark.read.schema(batch.schema).parquet(
                *materialize(batch).inputFiles()
            )
            bars = updates.filter("revision IS NULL").select(STAMPED_BARS.names)
            tiers = (
                updates.filter("score IS NOT NULL")
                .withColumn("tier", score_to_tier(F.col("score")))
                .select(_TIERS_SCHEMA.names)
            )
            deferred_bars = updates.filter("revision IS NOT NULL")
            upsert_bars, upsert_tiers = (
                partial(table.upsert, batch_id)
                for table in (self.history.bars, self._tiers)
            )
            if deferred_bars.isEmpty():
                run_concurrently(
                    self.spark, lambda: upsert_bars(bars), lambda: upsert_tiers(tiers)
                )
                return

            def rebuild_tiers_and_tails() -> None:
                scored = self._assess_from_tables(deferred_bars, batch_id, materialize)
                run_concurrently(
                    self.spark,
                    lambda: upsert_tiers(
                        tiers.union(
                            scored.filter("is_renewed").select(_TIERS_SCHEMA.names)
                        )
                    ),
                    lambda: self._tails.upsert(batch_id, _build_tails(scored)),
                )

            def merge_history() -> None:
                upsert_bars(
                    bars.union(
                        self.history.merge(deferred_bars, batch_id).select(
                            STAMPED_BARS.names
                        )
                    )
                )

            run_concurrently(self.spark, rebuild_tiers_and_tails, merge_history)

    def result(self) -> DataFrame:
        return self._tiers.read()

    def _assess_from_tables(
        self,
        deferred_bars: DataFrame,
        batch_id: int,
        materialize: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Upsert deferred bars into each ticker's saved tail, or its history if no tail covers them, and rescore.

        ``is_renewed`` is true from a ticker's first revised bar onward.
        """
        saved_tails = self._tails.read(
            before=batch_id, matching=deferred_bars.select("ticker")
        )
        # A saved tail is valid only if no other batch has updated its ticker since it was written.
        tails = saved_tails.withColumn("revision", F.col("revision") + 1)
        earliest_updates = deferred_bars.groupBy("ticker", "revision").agg(
            F.min("bar_date").alias("touched_from")
        )
        affected = materialize(
            earliest_updates.join(tails, ["ticker", "revision"], "left")
        )

        needs_history = F.col("bars").isNull() | holds(
            F.col("touched_from") <= F.col("resume_on")
        )
        history_bars = self.history.bars.read(
            before=batch_id, matching=affected.filter(needs_history).select("ticker")
        )
        tail_bars = affected.filter(~needs_history).select("ticker", F.inline("bars"))
        resume_points = affected.select(
            "ticker",
            "revision",
            F.when(~needs_history, F.col("resume_on")).alias("resume_on"),
        )
        stored_bars = tail_bars.unionByName(history_bars, allowMissingColumns=True)
        series = upserted(
            stored_bars, deferred_bars, math.ceil(affected.count() / _TICKERS_PER_TASK)
        ).join(resume_points, "ticker")
        needs_tier_update = (
            F.bool_or("is_revised").over(BY_TICKER.so_far).alias("is_renewed")
        )
        return materialize(
            self._assess(series, "revision", needs_tier_update, resume_on="resume_on")
        )

    def _assess(
        self,
        bars: DataFrame,
        *extra_columns: Column | str,
        resume_on: str | None = None,
    ) -> DataFrame:
        """Compute each bar's tier, its ticker's next ``resume_on`` and, for bars in the tail, ``tail_bar``."""
        has_change = (
            F.col("close_price").isNotNull()
            & BY_TICKER.previous("close_price").isNotNull()
        )
        is_stable = BY_TICKER.following(
            "bar_date", self._keeper.revisable_bars
        ).isNotNull()
        tail_layers = [
            {
                "can_resume": has_change & is_stable,
                "needed_until": BY_TICKER.following("bar_date", LOOKBACK_BARS),
            }
        ]
        has_state = F.col("changes_seen").isNotNull()
        next_resume_on = F.max(
            F.when(F.col("can_resume") & has_state, F.col("bar_date"))
        ).over(BY_TICKER.whole)
        indicators = apply_layers(
            bars, momentum(resume_on=resume_on), tail_layers
        ).withColumn("resume_on", next_resume_on)
        is_in_tail = ~holds(F.col("needed_until") < F.col("resume_on"))
        tail_bar = F.when(
            is_in_tail, F.struct(*TAIL_BAR_SCHEMA.names).cast(TAIL_BAR_SCHEMA)
        ).alias("tail_bar")
        return with_tiers(indicators, self._keeper.rules).select(
            *_TIERS_SCHEMA.names, "resume_on", tail_bar, *extra_columns
        )


def _build_tails(scored: DataFrame) -> DataFrame:
    tail_bars = scored.filter(F.col("tail_bar").isNotNull())
    return tail_bars.groupBy("ticker", "revision", "resume_on").agg(
        F.collect_list("tail_bar").alias("bars")
    )
