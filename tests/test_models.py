"""Model behavior on unseen events, and checks for leakage of future data."""

import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from shoptrail.models import (
    cart_purchase,
    forecast,
    outliers,
    recommendations,
    segments,
)
from shoptrail.plans.sql import definition
from shoptrail.sources.tables import user_behavior
from tests.comparison import assert_same_rows, rows_of
from tests.made_up import DAY, MONDAY

EVENTS_SQL = f"({definition('timed_events')})"
COMPLETE_EVENTS_SQL = f"({definition('complete_events')})"
APRIL_14 = MONDAY + 42 * DAY


def area_under_roc(labels, scores):
    labels = np.array(labels)
    positives = labels.sum()
    rank_sum = pd.Series(scores).rank().to_numpy()[labels].sum()
    return (
        (rank_sum - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_cart_features_use_only_strictly_earlier_events(events, both_ways):
    past = [
        ("u", "a", "click", MONDAY - DAY),
        ("u", "a", "collect", MONDAY - 1),
        ("u", "a", "cart", MONDAY),
    ]
    future = [
        ("u", "b", action, MONDAY + delay)
        for action in ("click", "collect", "cart", "buy")
        for delay in (0, 1)
    ]
    past_only, with_future = (
        rows_of(cart_purchase.build_cart_features(events(*rows)).where("item_id = 'a'"))
        for rows in (past, past + future)
    )
    assert (
        past_only
        == with_future
        == [("u", MONDAY, "a", False, 1, 1, 0, 0, MONDAY - 1, None)]
    )


def test_candidate_pruning_preserves_top_recommendations(spark, shop_dir):
    history = (user_behavior(spark, shop_dir), date(2025, 3, 3), date(2025, 3, 23))
    interactions = recommendations.build_interactions(
        *history, history[-1] - timedelta(7)
    )
    ranker = recommendations.train(interactions, n=10)
    pruned_df, full_df = (
        recommendations.candidates(interactions, n) for n in (10, 1000)
    )
    assert pruned_df.count() * 5 < full_df.count()
    assert_same_rows(
        *(
            recommendations.rank_candidates(df, ranker, 10).collect()
            for df in (pruned_df, full_df)
        )
    )


def test_recommends_remaining_items_when_most_are_already_purchased(events, both_ways):
    items = [f"i{i:02}" for i in range(60)]
    bought = {"all": items, "most": items[:57], "many": items[:45]}
    df = events(
        *((user, item, "buy", MONDAY, None) for user in bought for item in bought[user])
    )
    recommended = defaultdict(list)
    for row in recommendations.recommend(
        df, date(2025, 3, 3), date(2025, 3, 9)
    ).collect():
        recommended[row.user_id].append(row.item_id)
    assert {
        user: len(set(items) - set(bought[user])) for user, items in recommended.items()
    } == {"most": 3, "many": 10}


def test_fewer_distinct_users_than_segments(events):
    result = segments.user_segments(
        events(("u", "i", "buy", 1), ("v", None, "buy", None), ("w", "i", "share", 1))
    )
    assert rows_of(result) == [("u", 0, 0.0), ("v", 0, 0.0)]


def test_two_distinct_user_profiles_form_two_segments(events):
    result = rows_of(
        segments.user_segments(events(("u", "i", "buy", 1), ("v", "i", "click", 1)))
    )
    assert sorted(row[1:] for row in result) == [(0, 0.0), (1, 0.0)]


def test_forecast_preserves_weekly_seasonality_with_partial_weeks(events):
    fridays_at_nine = [
        ("u", "i", "click", MONDAY + day * DAY + 9 * 3600)
        for day in (4, 11)
        for _ in range(50)
    ]
    result = forecast.forecast_hourly_traffic(
        events(*fridays_at_nine), date(2025, 3, 3), date(2025, 3, 18)
    )
    assert rows_of(result.where("forecast > 0")) == [
        ("toys", MONDAY + 18 * DAY + 9 * 3600, 0, 50.0)
    ]


def test_forecast_covers_full_week_with_short_history(events):
    morning_clicks = [
        ("u", "i", "click", MONDAY + day * DAY + 9 * 3600)
        for day in range(45, 49)
        for _ in range(30)
    ]
    result = forecast.forecast_hourly_traffic(
        events(*morning_clicks), date(2025, 3, 3), date(2025, 4, 20)
    )
    assert [
        row.forecast for row in result.where("forecast > 0").collect()
    ] == pytest.approx([30] * 7)


def test_forecast_is_robust_to_single_hour_spike(events):
    baseline = [
        ("u", "i", "click", MONDAY + hour * 3600, name)
        for hour in range(28 * 24)
        for name in ("tea", "toys")
    ]
    spike = [("u", "i", "click", MONDAY + 9 * DAY, "toys")] * 5000
    result = forecast.forecast_hourly_traffic(
        events(*baseline, *spike), date(2025, 3, 3), date(2025, 3, 30)
    )
    assert [row.forecast for row in result.collect()] == pytest.approx(
        [1] * 2 * 168, rel=0.05
    )


def test_injected_outliers_are_detected_with_correct_reason(spark, shop_dir, events):
    # These three accounts are synthetic test data.
    synthetic_df = events(
        *(("script", f"i{n % 20}", "click", MONDAY + n // 4) for n in range(600)),
        *(("reseller", f"i{n}", "buy", MONDAY + n * 9000) for n in range(500)),
        ("timeless", None, None, None),
    )
    scores = outliers.unusual_user_scores(
        user_behavior(spark, shop_dir).union(synthetic_df)
    ).collect()
    by_user = {row.user_id: row for row in scores}
    p97_score = np.quantile([row.score for row in scores], 0.97)
    assert len(by_user) == len(scores)
    assert by_user["timeless"].score < p97_score < 5
    assert min(by_user[user].score for user in ("script", "reseller", "u0")) > 5
    assert (by_user["script"].main_reason, by_user["reseller"].main_reason) == (
        "pace",
        "mix",
    )
