"""Data quality metrics for events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.clock import (
    DAY,
    HOUR,
    MAX_TIMESTAMP,
    local_epoch_seconds,
    event_date,
    period_start,
)
from shoptrail.functions.events import has_valid_fields, is_action
from shoptrail.schema import BEHAVIOR_COLUMNS, FUNNEL_STEPS


def daily_data_quality(events: DataFrame) -> DataFrame:
    """Count total events, missing fields, unknown actions and duplicate rows per date."""

    def count_failures(check: Column) -> Column:
        return F.sum(F.when(check, 0).otherwise(F.col("count")))

    distinct_events = events.groupBy(*BEHAVIOR_COLUMNS).count()
    return distinct_events.groupBy(event_date().alias("event_date")).agg(
        F.sum("count").alias("total_rows"),
        count_failures(F.col("user_id") != "").alias("missing_user"),
        count_failures(F.col("item_id") != "").alias("missing_item"),
        count_failures(F.col("category") != "").alias("missing_category"),
        count_failures(is_action(*FUNNEL_STEPS)).alias("unknown_action"),
        F.sum(F.col("count") - 1).alias("repeated_rows"),
    )


def item_category_conflicts(events: DataFrame) -> DataFrame:
    """Return items with multiple categories, their most frequent category and the event count in the others.

    Category reports use the category recorded on each event, so these items are split across report rows.
    """
    category_counts = (
        events.filter(has_valid_fields("item_id", "category"))
        .groupBy("item_id", "category")
        .count()
    )
    items = category_counts.groupBy("item_id").agg(
        F.count("*").alias("categories"),
        F.min(F.struct(-F.col("count"), "category"))["category"].alias("main_category"),
        F.sum("count").alias("event_count"),
        (F.sum("count") - F.max("count")).alias("stray_events"),
    )
    return items.filter(F.col("categories") > 1)


def hourly_arrivals(feed: DataFrame) -> DataFrame:
    """Count rows per arrival hour: all received, those with no valid timestamp, and those over an hour or a day late."""
    received_at = F.col("received_at")
    delay = received_at - local_epoch_seconds()
    by_hour = feed.filter(received_at.between(0, MAX_TIMESTAMP)).groupBy(
        period_start(received_at, HOUR).alias("hour_start")
    )
    return by_hour.agg(
        F.count("*").alias("received"),
        F.count_if(delay.isNull()).alias("untimed"),
        F.count_if(delay > HOUR).alias("over_an_hour_late"),
        F.count_if(delay > DAY).alias("over_a_day_late"),
        F.max(delay).alias("longest_delay"),
    )
