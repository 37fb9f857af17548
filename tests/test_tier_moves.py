"""Tests for tier upgrades, streaks and Markov chain estimates."""

import random

import numpy as np
import pytest

from barframe.operators import tier_moves
from barframe.rules import DIAMOND, GOLDEN, NO_TIER, SILVER, TIERS
from barframe.schemas import TIER_LOG_SCHEMA
from tests.samples import day, make_df, collect_sorted_tuples


def make_tier_log_df(spark, **tiers_by_ticker):
    rows = [
        (0, ticker, day(3 * n), tier)
        for ticker, tiers in tiers_by_ticker.items()
        for n, tier in enumerate(tiers)
    ]
    return make_df(spark, TIER_LOG_SCHEMA, rows)


def test_picks_use_latest_record_per_date_and_treat_null_id_as_latest(spark):
    rows = [
        (2, "REWRITTEN", day(1), NO_TIER),
        (1, "REWRITTEN", day(1), GOLDEN),
        (3, "STALE", day(0), DIAMOND),
        (4, "STALE", None, DIAMOND),
        (None, "ADDED", day(1), SILVER),
        (5, "ADDED", day(1), NO_TIER),
    ]
    assert collect_sorted_tuples(
        tier_moves.get_picks_on_latest_date(make_df(spark, TIER_LOG_SCHEMA, rows))
    ) == [("ADDED", day(1), SILVER)]


def test_multi_tier_upgrade_counts_once_and_unknown_tiers_are_not_counted(spark):
    tier_log_df = make_tier_log_df(
        spark,
        A=[NO_TIER, SILVER, GOLDEN, DIAMOND, SILVER, DIAMOND],
        B=[NO_TIER, "odd", GOLDEN],
    )
    assert collect_sorted_tuples(tier_moves.count_upgrades(tier_log_df)) == [
        ("A", 1, 0, 0, 1, 1, 1),
        ("B", 0, 0, 0, 0, 0, 0),
    ]
    assert collect_sorted_tuples(tier_moves.list_upgrades(tier_log_df), "bar_date") == [
        (day(3),),
        (day(6),),
        (day(9),),
        (day(15),),
    ]


def test_streaks_ignore_missing_days(spark):
    assert collect_sorted_tuples(
        tier_moves.find_streaks(
            make_tier_log_df(spark, A=[SILVER, SILVER, NO_TIER, SILVER])
        )
    ) == [
        ("A", day(0), day(3), SILVER, 2, NO_TIER),
        ("A", day(6), day(6), NO_TIER, 1, SILVER),
        ("A", day(9), day(9), SILVER, 1, None),
    ]


def test_tier_drift_classifies_dates_into_four_categories(spark):
    logged_df = make_tier_log_df(spark, A=[SILVER, SILVER], B=[GOLDEN])
    rebuilt_df = make_tier_log_df(spark, A=[SILVER, GOLDEN, GOLDEN])
    assert collect_sorted_tuples(
        tier_moves.compute_tier_drift(logged_df, rebuilt_df)
    ) == [("A", 1, 1, 0, 1, day(3)), ("B", 0, 0, 1, 0, None)]


def test_transition_matrix_includes_all_tier_pairs_for_empty_input(spark):
    assert (
        collect_sorted_tuples(
            tier_moves.compute_transition_matrix(make_tier_log_df(spark)),
            "moves",
            "probability",
        )
        == [(0, None)] * 16
    )


@pytest.fixture(scope="module")
def chains():
    rng = random.Random(1)
    tiers_by_ticker = {
        f"T{length}": rng.choices([*TIERS, "odd"], k=length)
        for length in (2, 3, 5, 8, 13, 21, 200)
    }
    return tiers_by_ticker | {
        "ONE": [GOLDEN],
        "THERE": [NO_TIER, DIAMOND],
        "STUCK": [DIAMOND, NO_TIER, DIAMOND, SILVER],
    }


def count_tier_moves(tiers):
    ranks = [TIERS.index(tier) for tier in tiers if tier in TIERS]
    counts = np.zeros((4, 4))
    for source, target in zip(ranks, ranks[1:]):
        counts[source, target] += 1
    return counts, ranks[-1]


def test_reach_probabilities_match_absorbing_chain_matrix_powers(spark, chains):
    result = collect_sorted_tuples(
        tier_moves.compute_reach_probability(make_tier_log_df(spark, **chains))
    )
    assert len(result) == len(chains)
    for ticker, latest_tier, *reach_probabilities in result:
        counts, start_rank = count_tier_moves(chains[ticker])
        counts[3] = 0
        counts += np.diag(counts.sum(axis=1) == 0)
        transition_matrix = counts / counts.sum(axis=1, keepdims=True)
        assert latest_tier == TIERS[start_rank]
        assert reach_probabilities == pytest.approx(
            [
                np.linalg.matrix_power(transition_matrix, n)[start_rank, 3]
                for n in (1, 3, 5)
            ]
        )


def test_steady_state_matches_limiting_distribution(spark, chains):
    result = collect_sorted_tuples(
        tier_moves.compute_steady_state(
            make_tier_log_df(spark, UNKNOWN=["odd"], **chains)
        )
    )
    assert len(result) == 4 * len(chains)
    for ticker, tier, probability in result:
        smoothed_counts = count_tier_moves(chains[ticker])[0] + 1
        limiting_matrix = np.linalg.matrix_power(
            smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True), 1000
        )
        assert probability == pytest.approx(
            limiting_matrix[0, TIERS.index(tier)], rel=1e-10
        )
