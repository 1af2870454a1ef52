"""Retention analyses: day-over-day retention, cohorts, rolling active users and weekly growth.

A user is active on a date if they performed any action on that date.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.clock import (
    UTC,
    day_to_date,
    event_date,
    event_day,
    week_number,
    week_to_monday,
)
from shoptrail.functions.events import has_valid_fields, build_sum_aggs
from shoptrail.functions.ratios import percent
from shoptrail.operators.periods import active_periods

ROLLING_SPANS = (1, 7, 30)


def user_active_days(events: DataFrame, time_zone: str = UTC) -> DataFrame:
    """Return distinct (user_id, active_date) pairs, keeping nulls in both columns."""
    return events.select(
        "user_id", event_date(time_zone).alias("active_date")
    ).distinct()


def previous_active_date(events: DataFrame, time_zone: str = UTC) -> DataFrame:
    """Return each user's active dates with prev_active_date, which is null for their first date and for null dates."""
    user_days = active_periods(events, ["user_id"], event_day(time_zone), "day")
    previous_day = F.lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    date_columns = {
        "active_date": day_to_date("day"),
        "prev_active_date": day_to_date(previous_day),
    }
    return user_days.withColumns(date_columns).drop("day")


def day2_retention(
    events: DataFrame, time_zone: str = UTC, gap_days: int = 1
) -> DataFrame:
    """Return the active user count per date and the percentage who were also active `gap_days` earlier.

    The rate is backward-looking: its denominator is the current date's users, not the earlier date's.
    """
    return compute_retention(
        events.select("user_id", event_date(time_zone).alias("active_date")), gap_days
    )


def compute_retention(active_days: DataFrame, gap_days: int = 1) -> DataFrame:
    """Compute `day2_retention` from (user_id, active_date) pairs, which may contain duplicates."""
    user_days = active_periods(
        active_days, ["user_id"], F.unix_date("active_date"), "day"
    )
    lookback_window = (
        Window.partitionBy("user_id")
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -gap_days)
    )
    return with_retention_rate(
        user_days.withColumn(
            "retained", F.max("day").over(lookback_window) == F.col("day") - gap_days
        )
        .groupBy(day_to_date("day").alias("active_date"))
        .agg(
            F.count("user_id").alias("current_active_user"),
            F.count_if(has_valid_fields("user_id") & F.col("retained")).alias(
                "retained_user"
            ),
        )
    )


def with_retention_rate(dates: DataFrame) -> DataFrame:
    """Add day2_retention_rate: retained_user as a percentage of current_active_user."""
    return dates.withColumn(
        "day2_retention_rate", percent("retained_user", "current_active_user")
    )


def latest_retention(retention: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` latest dates from the output of `day2_retention`, with nulls last."""
    return retention.orderBy(F.desc_nulls_last("active_date")).limit(n)


def cohort_retention(events: DataFrame) -> DataFrame:
    """Return active users and retention rate per cohort (first active date) and day offset."""
    user_days = _get_valid_user_days(events).withColumn(
        "first_day", F.min("day").over(Window.partitionBy("user_id"))
    )
    day_offset = (F.col("day") - F.col("first_day")).cast("int").alias("day_offset")
    cohort_counts = user_days.groupBy(
        day_to_date("first_day").alias("cohort_date"), day_offset
    ).agg(F.count("*").alias("active_users"))
    # All members are active at offset 0, so the maximum count is the cohort size.
    with_cohort_size = cohort_counts.withColumn(
        "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_date"))
    )
    return with_cohort_size.withColumn(
        "retention_rate", percent("active_users", "cohort_size")
    )


def rolling_active_users(
    events: DataFrame, window_sizes: Sequence[int] = ROLLING_SPANS
) -> DataFrame:
    """Return exact distinct user counts per active date over trailing windows of `window_sizes` days.

    Stickiness is the shortest window's count divided by the longest window's count.

    On any date, only a user's latest active day contributes to the count. Users are therefore pre-aggregated
    by active day and gap to their next active day, and only those counts are exploded across dates.
    """
    min_window = min(window_sizes)
    max_window = max(window_sizes)
    days_to_next_activity = F.lead("day").over(
        Window.partitionBy("user_id").orderBy("day")
    ) - F.col("day")
    gap_counts = (
        _get_valid_user_days(events)
        .withColumn("stay", F.least(days_to_next_activity, F.lit(max_window)))
        .groupBy("day", "stay")
        .count()
    )
    age = F.col("age")
    rolling_counts = (
        gap_counts.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("stay") - 1)))
        .groupBy(day_to_date(F.col("day") + age).alias("active_date"))
        .agg(
            F.min(age).alias("age"),
            *(
                F.sum(F.when(age < days, F.col("count"))).alias(f"users_{days}d")
                for days in window_sizes
            ),
        )
    )
    stickiness = F.col(f"users_{min_window}d") / F.col(f"users_{max_window}d")
    return (
        rolling_counts.filter(age == 0).drop("age").withColumn("stickiness", stickiness)
    )


def weekly_user_growth(events: DataFrame) -> DataFrame:
    """Count weekly active users, split into new, retained and returning, and users churned since the previous week."""
    user_weeks = active_periods(
        events.filter(has_valid_fields("user_id", "timestamp")),
        ["user_id"],
        week_number(event_day()),
        "week",
    )
    week = F.col("week")
    user_window = Window.partitionBy("user_id").orderBy("week")
    previous_week = F.lag(week).over(user_window)
    status = (
        F.when(previous_week.isNull(), "new")
        .when(previous_week == week - 1, "retained")
        .otherwise("returning")
    )
    churns_next_week = ~F.lead(week).over(user_window).eqNullSafe(week + 1)
    status_counts = (
        user_weeks.select(week, status.alias("kind"), churns_next_week.alias("leaves"))
        .groupBy(week, "kind", "leaves")
        .count()
    )
    churn_record = F.struct(
        (week + 1).alias("week"), F.when(F.col("leaves"), "lost").alias("kind")
    )
    transitions = status_counts.select(
        "count", F.inline(F.array(F.struct(week, "kind"), churn_record))
    )
    count_columns = {
        f"{name}_users": F.when(F.col("kind") == name, F.col("count")).otherwise(0)
        for name in ("new", "retained", "returning", "lost")
    }
    totals = (
        transitions.withColumns(count_columns)
        .groupBy(week_to_monday(week).alias("week_start"))
        .agg(*build_sum_aggs(*count_columns))
    )
    active_users = (
        F.col("new_users") + F.col("retained_users") + F.col("returning_users")
    )
    return totals.filter(active_users > 0).select(
        "week_start", active_users.alias("active_users"), *count_columns
    )


def _get_valid_user_days(events: DataFrame) -> DataFrame:
    return active_periods(
        events.filter(has_valid_fields("user_id", "timestamp")),
        ["user_id"],
        event_day(),
        "day",
    )
