"""Tests that streaming jobs match their batch equivalents regardless of batch boundaries, replays and restarts."""

import random

import pytest
from pyspark.sql import functions as F

from barframe import schemas
from barframe.operators.dimensions import with_validity
from barframe.operators.history import clean_delta, upsert_bars
from barframe.operators.screens import compute_tiers
from barframe.plans.dimensions.queries import CUSTOMER_VERSIONING
from barframe.plans.inputs import load_stored_bars, table
from barframe.rules import DIAMOND, GOLDEN, NO_TIER, RULES_WITH_CCI
from barframe.streaming.alerts import UpgradeAlerts
from barframe.streaming.dimensions import DimensionStream
from barframe.streaming.tiers import TierStream
from barframe.streaming.vendor import VendorStream
from tests.comparison import assert_same_rows
from tests.samples import (
    make_bar_rows,
    day,
    make_exports_df,
    make_df,
    make_timestamp,
    random_walk,
    count_scanned_rows,
    collect_sorted_tuples,
    make_vendor_csv,
)


def feed_batch(job, batch_df, batch_id):
    """Process one micro-batch. Stateful jobs read it from a file source, as keyed state requires a running stream."""
    if isinstance(job, TierStream):
        batch_df.write.parquet(f"{job.folder}/inbox", mode="append")
        job.catch_up(
            job.spark.readStream.schema(batch_df.schema).parquet(f"{job.folder}/inbox")
        )
    else:
        job.apply_batch(batch_df, batch_id)


def test_tiers_match_batch_after_new_bars_recent_revisions_and_historical_corrections(
    spark, tmp_path
):
    closes_by_ticker = {
        "PLAIN": random_walk(140, 1),
        "GAPPY": random_walk(140, 2, null_share=0.4),
        "OTHER": random_walk(140, 3),
    }
    closes_by_ticker["HALTED"] = [
        *random_walk(70, 4),
        *[None] * 45,
        *random_walk(25, 5),
    ]
    closes_by_ticker["YOUNG"] = [*[None] * 90, *random_walk(50, 6)]
    closes_by_ticker["UNSEEN"] = random_walk(140, 7)
    rows = [
        row
        for ticker, closes in closes_by_ticker.items()
        for row in make_bar_rows(closes, ticker)
    ]
    stored_df = make_df(
        spark,
        schemas.BARS_SCHEMA,
        [row for row in rows if row[1] < day(100) and row[0] != "UNSEEN"],
    )
    batches = [
        [row for row in rows if day(100) <= row[1] < day(108)],
        [
            *((ticker, day(103), 90, 99, 80, 95, 1) for ticker in closes_by_ticker),
            *(row for row in rows if row[1] >= day(108)),
        ],
        [
            ("PLAIN", day(60), 1, 300, 1, 250, 1),
            *make_bar_rows(closes_by_ticker["OTHER"][:9], "OTHER"),
        ],
    ]

    job = TierStream(spark, str(tmp_path), RULES_WITH_CCI).start_from(stored_df)
    all_delta_rows = []
    for batch_id, batch in enumerate(batches):
        delta_rows = [
            (0, 0, make_timestamp(batch_id), ticker, str(date), *values)
            for ticker, date, *values in batch
        ]
        feed_batch(
            job, make_df(spark, schemas.PRICE_DELTA_SCHEMA, delta_rows), batch_id
        )
        all_delta_rows += delta_rows
        merged_df = upsert_bars(
            stored_df,
            clean_delta(
                make_df(spark, schemas.PRICE_DELTA_SCHEMA, all_delta_rows)
            ).accepted,
        )
        assert_same_rows(
            job.result(),
            compute_tiers(merged_df, rules=RULES_WITH_CCI).select(job.result().columns),
        )


KEYS, DAYS = 1_000, 200


def large_grid(spark):
    """Return one row per key per day for ``KEYS`` tickers or customers over ``DAYS`` days."""
    return spark.range(KEYS * DAYS).withColumns(
        {
            **dict.fromkeys(["record_id", "load_id", "export_id"], F.col("id")),
            "customer_id": F.col("id") % KEYS,
            "ticker": (F.col("id") % KEYS).cast("string"),
            "bar_date": F.date_add(F.lit(day(0)), (F.col("id") / KEYS).cast("int")),
            **dict.fromkeys(schemas.PRICE_COLUMNS, 100 + F.sin("id")),
        }
    )


def conform_to_schema(df, schema):
    return (
        make_df(df.sparkSession, schema, [])
        .unionByName(df, allowMissingColumns=True)
        .select(schema.names)
    )


def test_late_arriving_versions_match_batch_validity_ranges(spark, tmp_path):
    rng = random.Random(4)
    job = DimensionStream(
        spark, str(tmp_path), schemas.CUSTOMER_VERSIONS_SCHEMA, CUSTOMER_VERSIONING
    )
    all_rows = []
    for batch_id, batch_size in enumerate((300, 70, 70)):
        loads = (
            (rng.randrange(60), make_timestamp(rng.randrange(12), rng.randrange(2)))
            for _ in range(batch_size)
        )
        rows = [
            {
                "load_id": rng.getrandbits(60),
                "customer_id": key,
                "load_timestamp": loaded_at,
            }
            for key, loaded_at in loads
        ]
        job.apply_batch(
            make_df(spark, schemas.CUSTOMER_VERSIONS_SCHEMA, rows), batch_id
        )
        all_rows += rows
    assert_same_rows(
        job.result(),
        with_validity(
            make_df(spark, schemas.CUSTOMER_VERSIONS_SCHEMA, all_rows),
            CUSTOMER_VERSIONING,
        ),
    )


def test_deduplicates_exports_within_batch(spark, tmp_path):
    job = VendorStream(spark, str(tmp_path))
    exports_df = make_exports_df(
        spark, "5d", [("A", make_vendor_csv(make_bar_rows([1, 2])))]
    )
    job.apply_batch(exports_df.union(exports_df), 0)
    assert (
        collect_sorted_tuples(job.result(), "ticker", "bar_lines"),
        job.bars.read().count(),
    ) == ([("A", 2)], 2)


def test_late_arriving_record_retracts_alert(spark, tmp_path):
    job = UpgradeAlerts(spark, str(tmp_path))
    job.apply_batch(
        make_df(
            spark,
            schemas.TIER_LOG_SCHEMA,
            [(1, "A", day(0), NO_TIER), (2, "A", day(2), GOLDEN)],
        ),
        0,
    )
    assert collect_sorted_tuples(job.result()) == [
        ("A", day(2), day(0), NO_TIER, GOLDEN)
    ]
    job.apply_batch(
        make_df(
            spark,
            schemas.TIER_LOG_SCHEMA,
            [(3, "A", day(1), DIAMOND), (4, "A", None, NO_TIER)],
        ),
        1,
    )
    assert collect_sorted_tuples(job.result()) == [
        ("A", day(1), day(0), NO_TIER, DIAMOND)
    ]


def test_inserting_version_into_long_history_writes_only_two_rows(spark, tmp_path):
    def make_versions_df(load_ids):
        rows = [
            {
                "load_id": load_id,
                "customer_id": 7,
                "load_timestamp": make_timestamp(load_id),
            }
            for load_id in load_ids
        ]
        return make_df(spark, schemas.CUSTOMER_VERSIONS_SCHEMA, rows)

    job = DimensionStream(
        spark, str(tmp_path), schemas.CUSTOMER_VERSIONS_SCHEMA, CUSTOMER_VERSIONING
    )
    job.apply_batch(make_versions_df(range(0, 400, 2)), 0)
    job.apply_batch(make_versions_df([101]), 1)
    changes_df = spark.read.parquet(
        *map(str, tmp_path.glob("dimension/changes-0000000001-*"))
    )
    assert collect_sorted_tuples(changes_df, "load_id", "end_date") == [
        (100, day(100)),
        (101, day(101)),
    ]


def test_appending_version_to_long_history_scans_only_adjacent_version_page(
    spark, tmp_path
):
    versions = [
        {
            "load_id": load_id,
            "customer_id": 7,
            "load_timestamp": make_timestamp(load_id),
        }
        for load_id in range(5_001)
    ]
    history_df, latest_df = (
        make_df(spark, schemas.CUSTOMER_VERSIONS_SCHEMA, rows)
        for rows in (versions[:-1], versions[-1:])
    )
    job = DimensionStream(
        spark, f"{tmp_path}/job", schemas.CUSTOMER_VERSIONS_SCHEMA, CUSTOMER_VERSIONING
    )
    job.apply_batch(history_df, 0)
    assert (
        count_scanned_rows(
            spark, tmp_path / "log", lambda: job.apply_batch(latest_df, 1)
        )
        < 300
    )
    assert collect_sorted_tuples(
        job.result().filter("end_date IS NULL"), "load_id"
    ) == [(5_000,)]
