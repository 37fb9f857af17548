"""Per-ticker tails held in Spark's keyed state store, so that a typical micro-batch needs no table reads.

A tier depends on all earlier bars through the exponential averages. To avoid rereading them, each
ticker has a *tail*: its last few bars, the averages as of the preceding bar (the one dated
``resume_on``), and enough earlier bars to fill the rolling windows.

A state update function cannot read the history table. When an older bar is corrected, it *defers* the ticker to the
batch handler and drops its tail until a rebuilt one arrives on a second stream. A ticker's ``revision`` counts the
batches that contained bars for it, and a saved tail is accepted only if its revision matches. Late, duplicate and
stale tails are therefore harmless.

Bars are passed to Python as JSON, because pandas would round a large volume in a column that has nulls.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructType

from barframe.functions.indicators import CCI_PERIOD, SMOOTHING_STATE, WILLIAMS_PERIOD
from barframe.operators.history import DELTA_ORDER
from barframe.rules import MomentumRules
from barframe.schemas import (
    BAR_KEY_COLUMNS,
    BAR_VALUE_COLUMNS,
    BARS_SCHEMA,
    DATE,
    DOUBLE,
    LONG,
    TEXT,
    build_schema,
)
from barframe.streaming.history import STAMP_OF, STAMPED_BARS, stamped
from barframe.streaming.scoring import score_bars

TAIL_BAR_SCHEMA = StructType(
    [*STAMPED_BARS[1:], *build_schema(**dict.fromkeys(SMOOTHING_STATE, DOUBLE))]
)
TAILS_SCHEMA = build_schema(
    ticker=TEXT, revision=LONG, resume_on=DATE, bars=ArrayType(TAIL_BAR_SCHEMA)
)
LOOKBACK_BARS = max(WILLIAMS_PERIOD, CCI_PERIOD) - 1

_OUTPUT_SCHEMA = "ticker string, bar string, score int, revision long"
_STATE_SCHEMA = "revision long, tail string"
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

Day = tuple[int, ...]


@dataclass(frozen=True)
class StatefulTailScorer:
    """Scores new bars, and revisions of a ticker's last ``revisable_bars``, from the tails in the state store."""

    rules: MomentumRules
    revisable_bars: int

    def outcomes(self, delta: DataFrame, saved_tails: DataFrame) -> DataFrame:
        """Combine streams of cleaned delta rows and saved tails (``TAILS_SCHEMA``) into a stream of stamped bars.

        A bar with a ``revision`` is deferred and still needs to be upserted. All other bars are already merged, and
        have a ``score`` if it may have changed. The first batch must include the tail of every ticker with a history.
        """
        rows = delta.select(*BARS_SCHEMA.names, *DELTA_ORDER)
        bars = stamped(rows.mapInArrow(contenders, rows.schema)).select(
            "ticker", _to_json(STAMPED_BARS).alias("bar")
        )
        tails = saved_tails.select("ticker", _to_json(TAILS_SCHEMA).alias("tail"))
        by_ticker = bars.unionByName(tails, allowMissingColumns=True).groupBy("ticker")
        updates = by_ticker.applyInPandasWithState(
            self._take,
            _OUTPUT_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        bar = F.from_json("bar", STAMPED_BARS[1:], _JSON_TIMESTAMP_OPTIONS)
        return updates.select("ticker", F.inline(F.array(bar)), "score", "revision")

    def _take(
        self, key: tuple, chunks: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        revision, tail_json = state.get if state.exists else (0, "null")
        tail, incoming_bars = json.loads(tail_json), {}
        for chunk in chunks:
            for saved_tail in map(json.loads, chunk["tail"].dropna()):
                if saved_tail["revision"] == revision:
                    tail = saved_tail
            _upsert(incoming_bars, map(json.loads, chunk["bar"].dropna()))
        if tail is None and revision == 0:
            tail = {"bars": []}

        rows = []
        if incoming_bars:
            revision += 1
            tail, changed = self._moved_on(tail, incoming_bars) if tail else (None, [])
            rows = [(*key, json.dumps(bar), score, None) for bar, score in changed]
            if tail is None:
                rows = [
                    (*key, json.dumps(bar), None, revision)
                    for bar in incoming_bars.values()
                ]
        state.update((revision, json.dumps(tail, separators=(",", ":"))))
        if rows:
            yield pd.DataFrame(
                rows, columns=["ticker", "bar", "score", "revision"], dtype=object
            )

    def _moved_on(
        self, tail: dict, incoming_bars: dict[Day, dict]
    ) -> tuple[dict | None, list[tuple[dict, int | None]]]:
        """Return the updated tail and the ``(bar, score)`` pairs to store, or ``(None, [])`` if a revised bar is too old."""
        before = {_day(bar["bar_date"]): bar for bar in tail["bars"]}
        after = dict(before)
        _upsert(after, incoming_bars.values())
        days = sorted(after)
        bars = [after[day] for day in days]
        revised_indices = [
            index
            for index, day in enumerate(days)
            if _get_bar_values(after[day]) != _get_bar_values(before.get(day))
        ]
        resume_index = (
            days.index(_day(tail["resume_on"])) if "resume_on" in tail else None
        )
        if not revised_indices:
            return {**tail, "bars": bars}, [
                (after[day], None) for day in incoming_bars if after[day] != before[day]
            ]
        if resume_index is not None and revised_indices[0] <= resume_index:
            return None, []

        scored = score_bars(bars, resume_index, self.rules)
        changed = [
            (after[day], None)
            for day in days[: revised_indices[0]]
            if after[day] != before[day]
        ]
        changed += [
            (bars[index], scored[index][0])
            for index in range(revised_indices[0], len(bars))
        ]
        stable_indices = (
            index for index in scored if 0 < index < len(bars) - self.revisable_bars
        )
        resumable_indices = (
            index
            for index in stable_indices
            if "close_price" in bars[index].keys() & bars[index - 1].keys()
        )
        if (start := max(resumable_indices, default=None)) is None:
            return {**tail, "bars": bars}, changed
        bars[start] = bars[start] | scored[start][1]
        return {
            "resume_on": bars[start]["bar_date"],
            "bars": bars[max(start - LOOKBACK_BARS, 0) :],
        }, changed


def contenders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch, keeping each bar's latest row and the latest non-null row per value column.

    Spark does not allow an aggregation before ``applyInPandasWithState``. This acts as a map-side combine instead, so
    that a ticker fetched by every basket shuffles only a few rows per date to its task.
    """
    fetch_order = [(name, "ascending") for name in DELTA_ORDER]
    for batch in batches:
        rows = pa.table(batch).append_column("row", pa.array(np.arange(len(batch))))
        # Keep a row for every bar, even if all of its values are null.
        latest_indices = [
            _last_row_index_per_bar(
                rows.sort_by(fetch_order, null_placement="at_start")
            )
        ]
        for name in BAR_VALUE_COLUMNS:
            non_null = rows.filter(rows[name].is_valid())
            latest_indices.append(
                _last_row_index_per_bar(
                    non_null.sort_by(
                        [*fetch_order, (name, "ascending")], null_placement="at_start"
                    )
                )
            )
        yield batch.take(np.unique(np.concatenate(latest_indices)))


def _last_row_index_per_bar(rows: pa.Table) -> np.ndarray:
    return (
        rows.group_by(list(BAR_KEY_COLUMNS), use_threads=False)
        .aggregate([("row", "last")])["row_last"]
        .to_numpy()
    )


def _to_json(schema: StructType) -> Column:
    return F.to_json(
        F.struct(*schema.names[1:]),
        {**_JSON_TIMESTAMP_OPTIONS, "ignoreNullFields": "true"},
    )


def _day(iso_date: str) -> Day:
    return tuple(map(int, iso_date.rsplit("-", 2)))


def _get_bar_values(bar: dict | None) -> list | None:
    return bar and [bar.get(name) for name in BAR_VALUE_COLUMNS]


def _upsert(bars: dict[Day, dict], incoming_bars: Iterable[dict]) -> None:
    """Upsert into ``bars`` in place, keeping the most recently fetched value of each field. Nulls are missing keys."""
    for update in incoming_bars:
        day = _day(update["bar_date"])
        bar = bars[day] = {**bars.get(day, {}), "bar_date": update["bar_date"]}
        for name, stamp_column in STAMP_OF.items():
            if name in update and (
                name not in bar
                or _fetch_sort_key(update, name) > _fetch_sort_key(bar, name)
            ):
                bar[name], bar[stamp_column] = update[name], update[stamp_column]


def _fetch_sort_key(bar: dict, name: str) -> tuple:
    """Return a key that sorts a field's values in fetch order, with nulls first as in Spark."""
    stamp = bar.get(STAMP_OF[name])
    return (
        []
        if stamp is None
        else [(field in stamp, stamp.get(field)) for field in DELTA_ORDER]
    ), bar[name]
