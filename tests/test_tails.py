"""Tests that the recent bars (tails) in the state store reproduce batch tiers and bars without table scans."""

import datetime as dt
import random

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barframe import schemas
from barframe.operators.history import DELTA_ORDER, clean_delta, upsert_bars
from barframe.operators.screens import compute_tiers
from barframe.rules import RULES_WITH_CCI, MomentumRules
from barframe.streaming.scoring import score_bars
from barframe.streaming.tails import LOOKBACK_BARS, contenders
from barframe.streaming.tiers import TierStream
from tests.comparison import assert_same_rows
from tests.samples import (
    make_bar_rows,
    day,
    make_df,
    make_timestamp,
    random_walk,
    count_scanned_rows,
    collect_sorted_tuples,
)


class TierStreamHarness:
    """Run a ``TierStream`` on a file source and track every row written to that source."""

    def __init__(self, spark, base_dir, initial_bars):
        self.spark = spark
        self.inbox = f"{base_dir}/inbox"
        self.delivered = []
        self.stored = make_df(spark, schemas.BARS_SCHEMA, initial_bars)
        self.job = TierStream(spark, str(base_dir), RULES_WITH_CCI)
        if initial_bars:
            self.job.start_from(self.stored)

    def deliver(self, bars, fetched_at):
        rows = [
            (len(self.delivered), 0, fetched_at, ticker, str(date), *values)
            for ticker, date, *values in bars
        ]
        make_df(self.spark, schemas.PRICE_DELTA_SCHEMA, rows).coalesce(1).write.parquet(
            self.inbox, mode="append"
        )
        self.delivered += rows

    def catch_up(self):
        reader = self.spark.readStream.schema(schemas.PRICE_DELTA_SCHEMA).option(
            "maxFilesPerTrigger", 1
        )
        self.job.catch_up(reader.parquet(self.inbox))

    def assert_equals_a_batch_run(self):
        expected_bars_df = upsert_bars(
            self.stored,
            clean_delta(
                make_df(self.spark, schemas.PRICE_DELTA_SCHEMA, self.delivered)
            ).accepted,
        )
        assert collect_sorted_tuples(
            self.job.history.result()
        ) == collect_sorted_tuples(expected_bars_df)
        assert_same_rows(
            self.job.result(),
            compute_tiers(expected_bars_df, rules=RULES_WITH_CCI).select(
                self.job.result().columns
            ),
        )


def make_edge_case_series(length):
    return {
        "PLAIN": random_walk(length, 1),
        "GAPPY": random_walk(length, 2, null_share=0.3),
        "HALTED": [*random_walk(length - 50, 3), *[None] * 30, *random_walk(20, 4)],
        "FLAT": [*[50.0] * 30, *random_walk(length - 60, 5), *[70.0] * 30],
        "RISING": [10.0 + step for step in range(length)],
        "YOUNG": [*[None] * (length - 25), *random_walk(25, 6)],
    }


@pytest.mark.parametrize(
    "rules", [RULES_WITH_CCI, MomentumRules(rsi_min=40, williams_min=-60)]
)
def test_incremental_scores_match_window_function_scores(spark, rules):
    rows_by_ticker = {
        ticker: make_bar_rows(closes, ticker)
        for ticker, closes in make_edge_case_series(600).items()
    }
    scores = []
    for rows in rows_by_ticker.values():
        bars = [
            {
                name: value
                for name, value in zip(schemas.BARS_SCHEMA.names, row)
                if value is not None
            }
            for row in rows
        ]
        scores += [
            (*rows[index][:2], score)
            for index, (score, _) in score_bars(bars, None, rules).items()
        ]
    bars_df = make_df(
        spark,
        schemas.BARS_SCHEMA,
        [row for rows in rows_by_ticker.values() for row in rows],
    )
    assert sorted(scores) == collect_sorted_tuples(
        compute_tiers(bars_df, rules=rules), *schemas.BAR_KEY_COLUMNS, "score"
    )


def test_overlapping_fetches_build_series_from_empty_history_with_bounded_state(
    spark, tmp_path
):
    rows = [
        row
        for ticker, closes in make_edge_case_series(120).items()
        for row in make_bar_rows(closes, ticker)
    ]
    harness = TierStreamHarness(spark, tmp_path, [])
    for start_day, end_day in ((0, 2), (1, 60), (56, 85), (81, 104), (100, 119)):
        partial_bars = [
            (ticker, day(end_day), 9, 99, 8, 90, 1)
            for ticker in make_edge_case_series(120)
        ]
        harness.deliver(
            [
                *(row for row in rows if day(start_day) <= row[1] < day(end_day)),
                *partial_bars,
            ],
            make_timestamp(end_day),
        )
    harness.catch_up()
    harness.assert_equals_a_batch_run()
    assert not (tmp_path / "tails").exists()
    state_df = spark.read.format("statestore").load(f"{tmp_path}/checkpoint")
    tails_by_ticker = dict(
        state_df.select("key.ticker", "value.groupState.tail").collect()
    )
    assert tails_by_ticker["PLAIN"].count("bar_date") == LOOKBACK_BARS + 1 + 5


def test_rebuilt_ticker_resumes_from_saved_tail_then_state_store(spark, tmp_path):
    rows = make_bar_rows(random_walk(3_030, 7), "A")
    harness = TierStreamHarness(spark, tmp_path, rows[:3_000])
    harness.deliver(rows[3_000:3_010], make_timestamp(1))
    harness.deliver([("A", day(2_990), 1, 300, 1, 250, 1)], make_timestamp(2))
    harness.deliver(rows[3_010:3_020], make_timestamp(3))
    # Expect a single rebuild, which scans the history once and its scored copy twice.
    assert (
        3 * 3_000
        < count_scanned_rows(spark, tmp_path / "first log", harness.catch_up)
        < 3 * 3_000 + 1_000
    )

    harness.deliver(rows[3_020:], make_timestamp(4))
    # Only the micro-batch and its own output are scanned.
    assert (
        count_scanned_rows(spark, tmp_path / "second log", harness.catch_up) <= 4 * 10
    )
    assert len(list(tmp_path.glob("tails/changes-*"))) == 2
    harness.assert_equals_a_batch_run()


def test_late_arriving_fetch_updates_only_fields_not_set_by_newer_fetch(
    spark, tmp_path
):
    harness = TierStreamHarness(spark, tmp_path, make_bar_rows(random_walk(40, 8), "A"))
    one_microsecond = dt.timedelta(microseconds=1)
    newer_bars = [
        ("A", day(39), None, 0.1 + 0.2, None, 7, 2**62 + 1),
        ("A", day(40), *[None] * 5),
    ]
    harness.deliver(newer_bars, make_timestamp(1) + one_microsecond)
    harness.deliver([("A", day(39), 1, 2, None, 3, 4)], make_timestamp(1))
    harness.catch_up()
    harness.assert_equals_a_batch_run()
    revised_df = harness.job.history.result().where(f"bar_date = '{day(39)}'")
    assert collect_sorted_tuples(
        revised_df, "open_price", "high_price", "close_price", "volume"
    ) == [(1, 0.1 + 0.2, 7, 2**62 + 1)]


def test_superseded_fetches_of_hot_ticker_are_pruned_before_shuffle():
    schema = to_arrow_schema(
        StructType(
            [
                *schemas.BARS_SCHEMA,
                *(schemas.PRICE_DELTA_SCHEMA[name] for name in DELTA_ORDER),
            ]
        )
    )
    base_row = {
        "ticker": "HOT",
        "bar_date": day(0),
        "fetched_at": make_timestamp(0),
        "close_price": 1.0,
    }
    rows = [
        {**base_row, "delta_id": delta_id, "volume": 5 if delta_id <= 17 else None}
        for delta_id in range(5_000)
    ]
    random.Random(1).shuffle(rows)
    [pruned_batch] = contenders([pa.RecordBatch.from_pylist(rows, schema)])
    assert sorted(pruned_batch["delta_id"].to_pylist()) == [17, 4_999]
