"""Approximate aggregations whose memory use does not grow with the number of users, items or requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.analyses.retention import ROLLING_SPANS
from shoptrail.functions.clock import event_date
from shoptrail.functions.events import has_valid_fields, is_action
from shoptrail.schema import CLICK

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14

# The relative rank error of approximate quantiles is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def category_reach(events: DataFrame) -> DataFrame:
    """Return the exact event count and approximate distinct user and item counts per date and category."""
    return (
        events.filter(has_valid_fields("timestamp"))
        .groupBy(event_date().alias("event_date"), "category")
        .agg(
            F.count("*").alias("event_count"),
            F.hll_sketch_estimate(_build_hll_sketch("user_id")).alias("approx_users"),
            F.hll_sketch_estimate(_build_hll_sketch("item_id")).alias("approx_items"),
        )
    )


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog `sketch` of active users per active_date."""
    by_date = events.filter(has_valid_fields("user_id", "timestamp")).groupBy(
        event_date().alias("active_date")
    )
    return by_date.agg(_build_hll_sketch("user_id").alias("sketch"))


def rolling_users_from_sketches(
    sketches: DataFrame, window_sizes: Sequence[int] = ROLLING_SPANS
) -> DataFrame:
    """Estimate rolling active users and day-over-day retained users from the output of `daily_user_sketches`.

    `window_sizes` are in days. Retained users are estimated by inclusion-exclusion: the sum of both
    days' counts minus the count of their union.
    """
    age = F.col("age")

    def estimate_users(day_filter: Column) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(F.when(day_filter, F.col("sketch")))
        )

    users_today = estimate_users(age == 0)
    users_yesterday = estimate_users(age == 1)
    retained_users = F.greatest(
        F.least(
            users_today + users_yesterday - estimate_users(age <= 1),
            users_today,
            users_yesterday,
        ),
        F.lit(0),
    )
    rolling_counts = (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(*window_sizes, 2) - 1)))
        )
        .groupBy(F.date_add("active_date", age).alias("active_date"))
        .agg(
            F.min(age).alias("age"),
            *(
                estimate_users(age < days).alias(f"users_{days}d")
                for days in window_sizes
            ),
            retained_users.alias("retained_user"),
        )
    )
    return rolling_counts.filter(age == 0).drop("age")


def heavy_hitter_items(events: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Return the items that receive at least 1 / `inverse_support` of all clicks.

    The first pass uses a fixed number of counters (Misra-Gries) to find candidates, with no false
    negatives. The second pass counts each candidate and groups all other items into a single bucket.
    """
    clicks = events.filter(is_action(CLICK) & has_valid_fields("item_id"))
    (candidates,) = clicks.freqItems(
        ["item_id"], support=1 / (inverse_support + 1)
    ).first()
    candidate_id = F.when(F.col("item_id").isin(candidates), F.col("item_id"))
    counts = clicks.groupBy(candidate_id.alias("item_id")).agg(
        F.count("*").alias("approx_clicks")
    )
    with_total = counts.withColumn(
        "total", F.sum("approx_clicks").over(Window.partitionBy())
    )
    return with_total.filter(
        has_valid_fields("item_id")
        & (F.col("approx_clicks") * inverse_support >= F.col("total"))
    ).drop("total")


def traffic_quantiles(
    requests: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return, per date, the count of requests with a known size and the approximate `percentiles` of that size."""
    estimates = F.percentile_approx(
        "traffic", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        requests.filter(has_valid_fields("request_date", "traffic"))
        .groupBy("request_date")
        .agg(
            F.count("*").alias("request_count"),
            *(
                estimates[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def _build_hll_sketch(column: str) -> Column:
    # Hash the IDs first because the sketch ignores empty strings, which are valid IDs.
    return F.hll_sketch_agg(
        F.when(has_valid_fields(column), F.xxhash64(column)), _HLL_LG_CONFIG_K
    )
