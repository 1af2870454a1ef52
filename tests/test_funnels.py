"""Positional and ordered funnels, cart conversion and last-click attribution."""

import pytest

from shoptrail.analyses import funnel, paths, purchases
from tests.comparison import rows_of
from tests.made_up import DAY, MONDAY

WEEK = 7 * DAY


@pytest.mark.parametrize(
    ("path", "users"),
    [
        ([("click", 1), ("collect", 2), ("cart", 3), ("buy", 4)], (1, 1, 1, 1)),
        ([("cart", 1), ("collect", 2), ("cart", 3)], (0, 1, 1, 0)),
        ([("share", 1), ("click", 2)], (0, 0, 0, 0)),
        ([("click", 1), ("click", 1), ("collect", 2)], (1, 0, 0, 0)),
        (
            [(None, 5), ("buy", 5), ("cart", 5), ("collect", 5), ("click", 5)],
            (1, 1, 1, 1),
        ),
        ([("collect", -1), ("click", None)], (1, 1, 0, 0)),
    ],
    ids=[
        "whole path",
        "earlier steps skipped",
        "other action",
        "repeat",
        "one second",
        "null time first",
    ],
)
def test_funnel_matches_steps_by_position_only(events, path, users):
    assert rows_of(
        funnel.funnel_users(events(*(("u", "i", *event) for event in path)))
    ) == [users]


def test_funnel_spans_items_and_ignores_null_users(events):
    df = events(
        ("u", "a", "click", 1),
        ("u", None, "cart", 1),
        ("u", None, "collect", 2),
        (None, "a", "click", 1),
    )
    assert rows_of(funnel.funnel_users(df)) == [(1, 1, 0, 0)]
    assert rows_of(funnel.funnel_conversion(funnel.funnel_users(df))) == [
        (100.0, 0.0, None, 0.0)
    ]


def test_custom_steps_determine_column_names(events):
    steps = ["click", "buy"]
    df = events(("u", "i", "click", 1), ("u", "i", "buy", 2), ("v", "i", "click", 1))
    rates = funnel.funnel_conversion(funnel.funnel_users(df, steps), steps).first()
    assert rates.asDict() == {"click_to_buy": 50.0, "overall_conversion": 50.0}


def test_funnel_rejects_duplicate_steps(events):
    with pytest.raises(ValueError, match="different steps"):
        funnel.funnel_users(events(), ["click", "click"])


def test_duplicate_events_get_consecutive_row_numbers(events, low_thresholds):
    duplicates = [(None, None, "click", MONDAY)] * 25_000
    path = funnel.behavior_path(
        events(*duplicates, (None, None, "buy", None), (None, None, "buy", MONDAY))
    )
    ordered_actions = sorted((row.action_order, row.action) for row in path.collect())
    assert ordered_actions == list(
        enumerate(["buy", *["click"] * len(duplicates), "buy"], start=1)
    )


@pytest.mark.parametrize(
    ("path", "reach"),
    [
        ([("click", 0), ("collect", 0), ("cart", 0), ("buy", WEEK)], 4),
        ([("click", 0), ("collect", 0), ("cart", 0), ("buy", WEEK + 1)], 3),
        (
            [
                ("click", 0),
                ("click", 5),
                ("collect", 6),
                ("cart", 7),
                ("buy", WEEK + 5),
            ],
            4,
        ),
        (
            [
                ("click", 0),
                ("collect", 1),
                ("click", 5),
                ("cart", 7),
                ("buy", WEEK + 5),
            ],
            3,
        ),
        ([("click", 0), ("cart", 1), ("collect", 2), ("buy", 3)], 2),
        ([("collect", 0), ("cart", 1)], 0),
    ],
)
def test_ordered_funnel_uses_one_week_window_from_any_click(events, path, reach):
    result = paths.ordered_funnel(
        events(*(("u", "i", action, MONDAY + offset) for action, offset in path))
    )
    assert [users for *_, users in rows_of(result)] == [1] * reach + [0] * (4 - reach)


def test_purchase_converts_carts_from_preceding_24_hours(events):
    buy_ts = MONDAY + 500
    expected = {
        buy_ts - DAY - 1: False,
        buy_ts - DAY: True,
        buy_ts - 1: True,
        buy_ts: True,
        buy_ts + 1: False,
    }
    carts = [("u", "i", "cart", ts) for ts in expected]
    df = events(*carts, ("u", "i", "buy", buy_ts), ("v", "i", "buy", buy_ts + 1))
    assert {
        row.cart_time: row.bought for row in purchases.cart_outcomes(df).collect()
    } == expected


def test_last_click_attribution_uses_one_day_lookback(events, both_ways):
    df = events(
        ("u", "early", "click", MONDAY - 1),
        ("u", "b", "click", MONDAY),
        ("u", "a", "click", MONDAY),
        ("u", "a", "buy", MONDAY),
        ("u", "b", "buy", MONDAY + DAY),
        ("u", "b", "buy", MONDAY + DAY + 1),
    )
    assert rows_of(purchases.last_click_attribution(df)) == [(None, 1, 0), ("a", 2, 1)]
