"""Totals, rates, hourly counts and top-N rankings on synthetic events."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shoptrail.analyses import counts, items, users
from shoptrail.functions.ratios import percent
from tests.comparison import rows_of
from tests.made_up import DAY, MONDAY


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_percent_rounds_half_up_and_is_null_for_zero_denominator(
    spark, configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    cases = {
        (23, 160): 14.38,
        (1, 32): 3.13,
        (1, 3): 33.33,
        (3, 2): 150.0,
        (0, 5): 0.0,
        (5, 0): None,
    }
    cases[10**13, 3 * 10**13] = 33.33
    rates = spark.range(1).select(
        *(
            percent(F.lit(numerator), F.lit(denominator))
            for numerator, denominator in cases
        )
    )
    assert list(rates.first()) == list(cases.values())


@pytest.mark.parametrize(
    ("actions", "rate"),
    [
        (["click", "click", "buy", "BUY"], 50.0),
        (["click"], 0.0),
        (["buy"], None),
        (["click", "buy", "buy"], 200.0),
    ],
)
def test_conversion_rate_uses_event_counts(events, actions, rate):
    totals = counts.action_totals(
        events(*(("u", "i", action, None) for action in actions))
    )
    assert rows_of(counts.conversion_rate(totals)) == [(rate,)]


def test_conversion_rate_supports_custom_actions(events):
    totals = counts.action_totals(
        events(*(("u", "i", action, 1) for action in ["click", "cart", "cart", "buy"]))
    )
    assert rows_of(counts.conversion_rate(totals, start="cart", goal="buy")) == [
        (50.0,)
    ]


@pytest.mark.parametrize(
    ("zone", "hour"),
    [("UTC", "00"), ("Asia/Shanghai", "08"), ("America/New_York", "19")],
)
def test_hourly_activity_uses_time_zone_and_maps_invalid_timestamps_to_null(
    events, zone, hour
):
    clicks = events(
        *(("u", "i", "click", ts) for ts in (0, MONDAY, None, -1, MONDAY * 1000))
    )
    assert rows_of(counts.hourly_activity(clicks, zone)) == [(None, 3), (hour, 2)]


def test_peak_hours_fall_back_to_hours_tied_for_max_count(events):
    hourly_counts = counts.hourly_activity(
        events(*(("u", "i", "click", hour * 3600) for hour in (1, 1, 2, 2, 3)))
    )
    assert rows_of(counts.peak_hours(hourly_counts)) == [("01", 2), ("02", 2)]
    assert len(rows_of(counts.peak_hours(hourly_counts, threshold=1))) == 3


def test_top_buyers_breaks_ties_by_ascending_id_with_nulls_last(events):
    buys = events(*((user, "i", "buy", 1) for user in (None, "u2", "u10", "u3", "u3")))
    assert [row.user_id for row in counts.top_buyers(buys).collect()] == [
        "u3",
        "u10",
        "u2",
    ]


def test_heatmap_handles_daylight_saving_time(events):
    dst_start = MONDAY + 27 * DAY + 3600
    clicks = events(("u", "i", "click", dst_start - 1), (None, "i", "click", dst_start))
    assert rows_of(counts.local_activity_heatmap(clicks, ["Europe/Berlin"])) == [
        ("Europe/Berlin", 7, "01", 1, 1),
        ("Europe/Berlin", 7, "03", 1, 0),
    ]


@pytest.mark.parametrize(
    ("week_before", "usual"),
    [([3, 9, 0, 4, 0, 5, 1], [3]), ([4, 4, 4, 4], []), ([1, 1, 1], [])],
)
def test_spike_must_exceed_three_times_a_positive_median(events, week_before, usual):
    per_day = dict(enumerate(week_before)) | {7: 12}
    clicks = events(
        *(
            ("u", "i", "click", MONDAY + day * DAY)
            for day, count in per_day.items()
            for _ in range(count)
        )
    )
    assert [
        row.usual_count for row in counts.category_traffic_spikes(clicks).collect()
    ] == usual


def test_trending_items_uses_seven_day_baseline(events):
    per_day = {0: 100, 1: 7, 8: 10}
    clicks = events(
        *(
            ("u", "i", "click", MONDAY + day * DAY)
            for day, count in per_day.items()
            for _ in range(count)
        )
    )
    assert rows_of(items.trending_items(clicks)) == [
        (date(2025, 3, 3), "i", 100, 0, None),
        (date(2025, 3, 11), "i", 10, 7, 10.0),
    ]


def test_abc_class_uses_cumulative_share_of_preceding_items(events):
    buys = events(*(("u", item, "buy", 1) for item in "a" * 16 + "bbb" + "c"))
    assert rows_of(items.item_sales_concentration(buys)) == [
        ("a", 16, 1, 0.8, "A"),
        ("b", 3, 2, 0.95, "B"),
        ("c", 1, 3, 1.0, "C"),
    ]


def test_burst_is_detected_across_hour_boundary(events, both_ways):
    timestamps = [MONDAY - 59, MONDAY - 1, MONDAY - 1, MONDAY, MONDAY + 1]
    clicks = events(*(("u", "i", "click", ts) for ts in timestamps))
    assert rows_of(users.burst_users(clicks, min_events=3)) == [
        ("u", 3, MONDAY - 59, 4)
    ]
