"""Tests for deduplicating, upserting and auditing price history."""

from barframe.operators import audits, history
from barframe.schemas import (
    BARS_SCHEMA,
    BASKET_MEMBERS_SCHEMA,
    PRICE_DELTA_SCHEMA,
    PRICE_HISTORY_SCHEMA,
)
from tests.samples import (
    INFINITY,
    NAN,
    make_bar_rows,
    day,
    make_df,
    make_timestamp,
    collect_sorted_tuples,
)


def make_delta_row(delta_id, fetch_day_offset, date_text, **values):
    return {
        "delta_id": delta_id,
        "fetched_at": make_timestamp(fetch_day_offset),
        "ticker": "A",
        "date_text": date_text,
        **values,
    }


def test_deduplicate_bars_keeps_entire_first_row_per_key(spark):
    rows = [
        (2, 20, "A", day(0), 1, 2, 3, 4, 5),
        (1, 10, "A", day(0), None, NAN, INFINITY, 0, None),
        (3, 20, "a", day(0), 1, 2, 3, 4, 5),
        (4, 20, "A", None, 1, 2, 3, 4, 5),
    ]
    assert collect_sorted_tuples(
        history.deduplicate_bars(make_df(spark, PRICE_HISTORY_SCHEMA, rows)),
        *BARS_SCHEMA.names,
        "basket_id",
        "copies"
    ) == [
        ("A", day(0), None, None, None, 0, None, 10, 2),
        ("a", day(0), 1, 2, 3, 4, 5, 20, 1),
    ]


def test_upsert_merges_columns_independently_and_is_idempotent(spark):
    stored_df = make_df(
        spark, BARS_SCHEMA, [("A", day(0), 1, 1, 1, 1, 1), ("B", day(0), 1, 1, 1, 1, 1)]
    )
    delta_rows = [
        make_delta_row(1, 9, "2024-01-01", close_price=NAN, volume=9),
        make_delta_row(2, 5, "2024-01-01", close_price=5, high_price=5, volume=5),
        make_delta_row(3, 5, "2024-01-02 00:00:00+05:30", high_price=6),
        make_delta_row(4, 5, "2024-01-03"),
        make_delta_row(5, 9, "NaT", close_price=7),
    ]
    updates_df, undated_df = history.clean_delta(
        make_df(spark, PRICE_DELTA_SCHEMA, delta_rows)
    )
    merged_df = history.upsert_bars(stored_df, updates_df)

    assert collect_sorted_tuples(undated_df, "date_text") == [("NaT",)]
    assert collect_sorted_tuples(merged_df) == [
        ("A", day(0), 1, 6, 1, 5, 9),
        ("A", day(2), *[None] * 5),
        ("B", day(0), 1, 1, 1, 1, 1),
    ]
    assert collect_sorted_tuples(
        audits.find_pending_revisions(stored_df, updates_df),
        "change_type",
        "changed_columns",
    ) == [
        ("insert", ""),
        ("update", "high_price,close_price,volume"),
    ]
    assert audits.find_pending_revisions(merged_df, updates_df).isEmpty()


def test_slice_bars_date_bounds_are_inclusive(spark):
    bars_df = make_df(
        spark,
        BARS_SCHEMA,
        make_bar_rows([1, 2, 3, 4], "A") + make_bar_rows([1, 2, 3, 4], "B"),
    )
    sliced_df = history.slice_bars(bars_df, {"A"}, day(1), day(2))
    assert collect_sorted_tuples(sliced_df, "ticker", "close_price") == [
        ("A", 2),
        ("A", 3),
    ]


def test_coverage_of_empty_history_returns_total_row_with_zero_counts(spark):
    assert collect_sorted_tuples(
        audits.summarize_coverage(make_df(spark, PRICE_HISTORY_SCHEMA, []))
    ) == [(True, None, 0, 0, 0, None, None)]


def test_quality_audit_counts_each_issue_type(spark):
    rows = [
        (1, 1, "A", day(0), 1, 2, 1, 2, 5),
        (2, 1, "A", day(0), 1, 2, 1, 3, 5),
        (3, 1, "A", day(9), 1, 1, 2, NAN, 5),
        (4, 1, "A", None, 0, 2, 1, 2, None),
        (5, 2, "A", day(9), 1, 2, 1, 7, 5),
    ]
    assert collect_sorted_tuples(
        audits.audit_file_quality(make_df(spark, PRICE_HISTORY_SCHEMA, rows))
    ) == [
        (1, "A", 4, 1, 1, 2, 2, 1, 9),
        (2, "A", 1, 0, 0, 0, 0, 0, None),
    ]


def test_feed_health_counts_members_with_no_data(spark):
    schema = "basket_id long, fetch_date date, fetched_at timestamp_ntz, ticker string, is_undated boolean"
    rows = [
        (1, day(0), make_timestamp(0, 5), "A", True),
        (1, day(0), make_timestamp(0, 9), "A", False),
        (1, day(0), make_timestamp(0, 5), "UNLISTED", False),
        (2, day(0), make_timestamp(0, 5), "B", False),
    ]
    members_df = make_df(
        spark, BASKET_MEMBERS_SCHEMA, [(1, "A"), (1, "B"), (1, "B"), (1, "a"), (3, "A")]
    )
    assert collect_sorted_tuples(
        audits.feed_health(make_df(spark, schema, rows), members_df)
    ) == [
        (1, day(0), 3, 1, 2, 2, make_timestamp(0, 9)),
        (2, day(0), 1, 0, 1, 0, make_timestamp(0, 5)),
    ]
