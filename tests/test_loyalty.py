"""Retention, repurchase and user activity on synthetic events."""

from datetime import date

from shoptrail.analyses import repurchase, retention
from tests.comparison import rows_of
from tests.made_up import DAY, MONDAY


def make_activity_events(events, **days_by_user):
    return events(
        *(
            (user, "i", "click", MONDAY + day * DAY)
            for user, days in days_by_user.items()
            for day in days
        )
    )


def test_retention_looks_back_from_each_date(events):
    assert rows_of(
        retention.day2_retention(
            make_activity_events(events, u=[0, 0, 1, 3], v=[1], w=[0])
        )
    ) == [
        (date(2025, 3, 3), 2, 0, 0.0),
        (date(2025, 3, 4), 2, 1, 50.0),
        (date(2025, 3, 6), 1, 0, 0.0),
    ]


def test_retention_with_custom_gap_ignores_intermediate_days(events):
    result = retention.day2_retention(
        make_activity_events(events, u=[0, 30, 70, 71]), gap_days=70
    )
    assert [retained for _, _, retained, _ in rows_of(result)] == [0, 0, 1, 0]


def test_retention_keeps_rows_for_null_users_and_null_dates(events):
    df = events(
        ("u", "i", "click", None), (None, "i", "click", 0), (None, "i", "click", DAY)
    )
    assert rows_of(retention.day2_retention(df)) == [
        (None, 1, 0, 0.0),
        (date(1970, 1, 1), 0, 0, None),
        (date(1970, 1, 2), 0, 0, None),
    ]


def test_time_zone_determines_day_boundary(events):
    df = events(("u", "i", "click", 0), ("u", "i", "click", 12 * 3600))
    assert rows_of(retention.previous_active_date(df)) == [
        ("u", date(1970, 1, 1), None)
    ]
    assert rows_of(retention.previous_active_date(df, "America/New_York")) == [
        ("u", date(1969, 12, 31), None),
        ("u", date(1970, 1, 1), date(1969, 12, 31)),
    ]


def test_user_expires_at_each_rolling_window_boundary(events):
    result = retention.rolling_active_users(
        make_activity_events(events, once=[0], regular=[6, 7, 29, 30, 200])
    )
    assert [row[1:4] for row in rows_of(result)] == [
        (1, 1, 1),
        (1, 2, 2),
        (1, 1, 2),
        (1, 1, 2),
        (1, 1, 1),
        (1, 1, 1),
    ]


def test_weeks_start_on_monday_and_empty_weeks_are_omitted(events):
    assert rows_of(
        retention.weekly_user_growth(make_activity_events(events, u=[6, 7, 21], v=[0]))
    ) == [
        (date(2025, 3, 3), 2, 2, 0, 0, 0),
        (date(2025, 3, 10), 1, 0, 1, 0, 1),
        (date(2025, 3, 24), 1, 0, 0, 1, 0),
    ]


def test_repurchase_ignores_null_buyers(events):
    df = events(
        ("u", "a", "buy", 1),
        ("u", "a", "buy", 1),
        ("v", "a", "buy", None),
        (None, "b", "buy", 1),
    )
    assert rows_of(repurchase.item_repurchase(df)) == [
        ("a", 2, 1, 50.0),
        ("b", 0, 0, None),
    ]
    assert rows_of(repurchase.item_repurchase(df, min_buys=3))[0] == ("a", 2, 0, 0.0)


def test_lower_bound_ranks_large_sample_above_single_buyer_with_perfect_rate(events):
    tea_buys = [(f"u{i}", "tea", "buy", 1) for i in [*range(40), *range(20)]]
    items = repurchase.item_repurchase(
        events(*tea_buys, *[("u", "kite", "buy", 1)] * 2, ("u", "atlas", "buy", 1))
    )
    assert [row[1] for row in rows_of(repurchase.top_repurchased_items(items))] == [
        "kite",
        "tea",
        "atlas",
    ]
    assert [
        row[1] for row in rows_of(repurchase.top_items_by_repurchase_lower_bound(items))
    ] == ["tea", "kite"]
