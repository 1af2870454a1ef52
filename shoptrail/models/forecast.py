"""Forecast next week's hourly traffic per category."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.clock import (
    DAY,
    HOUR,
    is_in_date_range,
    date_to_epoch_day,
    period_number,
)
from shoptrail.functions.events import has_valid_fields, build_sum_aggs
from shoptrail.workspace import materialize


def forecast_hourly_traffic(
    events: DataFrame,
    first_day: date,
    last_day: date,
    horizon_days: int = 7,
    min_events: int = 100,
    spike_factor: float | None = 2.0,
) -> DataFrame:
    """Return the `forecast` and actual event counts per category and hour for the `horizon_days` after `last_day`.

    Only categories with at least `min_events` from `first_day` to `last_day` are forecast. Hourly counts
    for a single category are too noisy to model, so the forecast is the category's share of historical
    traffic times the typical shop-wide traffic for that weekday and hour.

    Leading days with no traffic are ignored. Hourly spikes, such as bursts of duplicate events, are capped at
    `spike_factor` times the 90th percentile of nonzero counts for that hour of day. None disables the cap.
    """
    history_days = (last_day - first_day).days + 1
    if history_days < 7:
        raise ValueError("the history must cover every weekday")
    start_time = date_to_epoch_day(first_day) * DAY
    history_hours = history_days * 24
    counts = materialize(
        events.filter(
            has_valid_fields("category")
            & is_in_date_range(first_day, last_day + timedelta(horizon_days))
        )
        .groupBy(
            "category",
            period_number(F.col("timestamp") - start_time, HOUR).alias("hour"),
        )
        .count()
    )
    history = counts.filter(F.col("hour") < history_hours)

    hourly_totals = np.zeros(history_hours)
    for hour, count in history.groupBy("hour").agg(*build_sum_aggs("count")).collect():
        hourly_totals[hour] = count
    capped_totals = _cap_spikes(hourly_totals.reshape(history_days, 24), spike_factor)
    shares = F.posexplode(
        F.lit(_expected_hourly_shares(capped_totals, horizon_days))
    ).alias("offset", "share")

    capped_count = (
        F.col("count")
        * F.lit(capped_totals.ravel() / np.maximum(hourly_totals, 1))[F.col("hour")]
    )
    category_totals = history.groupBy("category").agg(
        *build_sum_aggs("count"), F.sum(capped_count).alias("total")
    )
    forecast_hours = category_totals.filter(F.col("count") >= min_events).select(
        "category", "total", shares
    )
    with_actuals = forecast_hours.withColumn(
        "hour", F.col("offset") + history_hours
    ).join(counts, ["category", "hour"], "left")
    return with_actuals.select(
        "category",
        (F.col("hour").cast("bigint") * HOUR + start_time).alias("hour_start"),
        F.coalesce("count", F.lit(0)).alias("actual_count"),
        (F.col("total") * F.col("share")).alias("forecast"),
    )


def _cap_spikes(hourly_totals: np.ndarray, spike_factor: float | None) -> np.ndarray:
    """Cap a day-by-hour count matrix at `spike_factor` times the 90th percentile of each hour's nonzero counts."""
    if spike_factor is None:
        return hourly_totals
    hourly_p90 = [
        np.quantile(counts[counts > 0], 0.9, method="higher") if counts.any() else 0
        for counts in hourly_totals.T
    ]
    return np.minimum(hourly_totals, spike_factor * np.array(hourly_p90))


def _expected_hourly_shares(hourly_totals: np.ndarray, horizon_days: int) -> np.ndarray:
    """Forecast each hour of the next `horizon_days` from a day-by-hour count matrix, as a share of its total.

    A weekday's volume is the median of its nonzero days, which is robust to sale days, times the
    fraction of its days that had traffic. A weekday with no history yet falls back to using all days.
    """
    shares = hourly_totals / max(hourly_totals.sum(), 1)
    daily_shares = np.trim_zeros(shares.sum(axis=1), "f")

    def estimate_daily_share(day_offset: int) -> float:
        weekday_shares = daily_shares[(len(daily_shares) + day_offset) % 7 :: 7]
        samples = weekday_shares if len(weekday_shares) else daily_shares
        return (
            np.median(samples[samples > 0]) * np.mean(samples > 0)
            if samples.any()
            else 0.0
        )

    return np.outer(
        [estimate_daily_share(day_offset) for day_offset in range(horizon_days)],
        shares.sum(axis=0),
    ).ravel()
