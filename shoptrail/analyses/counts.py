"""Event counts by action, category, hour and buyer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions import clock
from shoptrail.functions.clock import DAY, HOUR, UTC
from shoptrail.functions.events import (
    build_action_count_aggs,
    has_valid_fields,
    is_action,
    build_sum_aggs,
)
from shoptrail.functions.ratios import percent
from shoptrail.operators.ranking import descending_order, top_n
from shoptrail.schema import BUY, CLICK, FUNNEL_STEPS
from shoptrail.workspace import materialize

PEAK_THRESHOLD = 8000
MARKET_TIME_ZONES = (UTC, "Asia/Shanghai", "Europe/Berlin")


def action_totals(events: DataFrame) -> DataFrame:
    """Count events per action, including unknown and null actions."""
    return events.groupBy("action").agg(F.count("*").alias("total_count"))


def conversion_rate(
    totals: DataFrame, start: str = CLICK, goal: str = BUY
) -> DataFrame:
    """Return one row with `goal` events as a percentage of `start` events, given the output of `action_totals`."""
    start_count, goal_count = (
        F.sum(F.when(is_action(action), F.col("total_count")).otherwise(0))
        for action in (start, goal)
    )
    return totals.filter(is_action(start, goal)).agg(
        percent(goal_count, start_count).alias("purchase_conversion_rate")
    )


def category_clicks(events: DataFrame) -> DataFrame:
    """Count clicks per category, omitting categories with no clicks."""
    return (
        events.filter(is_action(CLICK))
        .groupBy("category")
        .agg(F.count("*").alias("click_count"))
    )


def top_categories(clicks: DataFrame, n: int = 3) -> DataFrame:
    """Return the `n` most clicked categories with their rank, given the output of `category_clicks`."""
    return top_n(clicks, descending_order("click_count", "category"), n)


def hourly_activity(events: DataFrame, time_zone: str = UTC) -> DataFrame:
    """Count events per hour of the day. Events without a valid timestamp get a null hour."""
    hours = events.groupBy(
        clock.hour_of_day(clock.local_epoch_seconds(time_zone)).alias("hour")
    )
    return hours.agg(F.count("*").alias("total_behavior_count")).withColumn(
        "hour", clock.hour_label(F.col("hour"))
    )


def busy_hours(hours: DataFrame, threshold: int = PEAK_THRESHOLD) -> DataFrame:
    """Return the `hourly_activity` rows with at least `threshold` events, busiest first."""
    count_column = "total_behavior_count"
    return hours.filter(F.col(count_column) >= threshold).orderBy(
        *descending_order(count_column, "hour")
    )


def peak_hours(hours: DataFrame, threshold: int = PEAK_THRESHOLD) -> DataFrame:
    """Filter `hourly_activity` (at most 25 rows) to the hours that reach `threshold`, or the busiest if none do."""
    count = F.col("total_behavior_count")
    with_max = hours.withColumn("highest", F.max(count).over(Window.partitionBy()))
    return with_max.filter(count >= F.least("highest", F.lit(threshold))).drop(
        "highest"
    )


def distributions(
    events: DataFrame, time_zone: str = UTC
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compute `action_totals`, `category_clicks` and `hourly_activity` from a single eager scan."""
    hour = clock.hour_of_day(clock.local_epoch_seconds(time_zone)).alias("hour")
    counts = materialize(events.groupBy("action", "category", hour).count())
    total = F.sum("count")
    return (
        counts.groupBy("action").agg(total.alias("total_count")),
        counts.filter(is_action(CLICK))
        .groupBy("category")
        .agg(total.alias("click_count")),
        counts.groupBy(clock.hour_label(F.col("hour")).alias("hour")).agg(
            total.alias("total_behavior_count")
        ),
    )


def top_buyers(events: DataFrame, n: int = 3) -> DataFrame:
    """Return the `n` users with the most purchases. Null user_ids are ranked as a single user."""
    return rank_top_buyers(
        events.filter(is_action(BUY)).withColumn("buy_times", F.lit(1)), n
    )


def rank_top_buyers(purchases: DataFrame, n: int = 3) -> DataFrame:
    """Compute `top_buyers` from rows of user_id and `buy_times`."""
    buyers = purchases.groupBy("user_id").agg(F.sum("buy_times").alias("buy_count"))
    return buyers.orderBy(*descending_order("buy_count", "user_id")).limit(n)


def item_action_counts(events: DataFrame) -> DataFrame:
    """Count events per item, category and action, treating empty strings as null."""
    keys = [
        F.nullif(F.col(name), F.lit("")).alias(name)
        for name in ("item_id", "category", "action")
    ]
    return events.groupBy(*keys).agg(F.count("*").alias("total_count"))


def daily_counts(events: DataFrame) -> DataFrame:
    """Count events per date, category and action."""
    groups = events.groupBy(
        clock.event_date().alias("event_date"), "category", "action"
    )
    return groups.agg(F.count("*").alias("total_count"))


def hourly_counts(events: DataFrame) -> DataFrame:
    """Count events, clicks and purchases per hourly bucket and category."""
    return (
        events.filter(has_valid_fields("timestamp"))
        .groupBy(clock.period_start("timestamp", HOUR).alias("hour_start"), "category")
        .agg(F.count("*").alias("event_count"), *build_action_count_aggs(CLICK, BUY))
    )


def with_conversion_rate(rows: DataFrame) -> DataFrame:
    """Add `purchase_conversion_rate`: `buys` as a percentage of `clicks`."""
    return rows.withColumn("purchase_conversion_rate", percent("buys", "clicks"))


def conversion_cube(events: DataFrame) -> DataFrame:
    """Compute action counts and conversion by date and category, with all subtotals identified by `level`.

    The cube runs on pre-aggregated counts to avoid expanding each event into four grouping sets.
    """
    counts = events.groupBy(clock.event_date().alias("event_date"), "category").agg(
        *build_action_count_aggs(*FUNNEL_STEPS)
    )
    measures = counts.columns[2:]
    level = F.lit(["date_category", "date", "category", "all"])[
        F.grouping_id().cast("int")
    ]
    cube = counts.cube("event_date", "category").agg(
        level.alias("level"), *build_sum_aggs(*measures)
    )
    return with_conversion_rate(cube.select("level", *counts.columns))


def local_activity_heatmap(
    events: DataFrame, time_zones: Sequence[str] = MARKET_TIME_ZONES
) -> DataFrame:
    """Count events and distinct users per local weekday and hour in each of `time_zones`."""
    local_times = F.posexplode(
        F.array(*(clock.local_epoch_seconds(zone) for zone in time_zones))
    ).alias("zone", "local")
    per_user = (
        events.filter(has_valid_fields("timestamp"))
        .select("user_id", local_times)
        .groupBy(
            "zone",
            clock.weekday(clock.period_number("local", DAY)).alias("weekday"),
            clock.hour_of_day(F.col("local")).alias("hour"),
            "user_id",
        )
        .count()
    )
    cells = per_user.groupBy("zone", "weekday", "hour").agg(
        F.sum("count").alias("event_count"), F.count("user_id").alias("users")
    )
    time_zone = F.lit(list(time_zones))[F.col("zone")]
    hour = clock.hour_label(F.col("hour"))
    return cells.select(
        time_zone.alias("time_zone"),
        "weekday",
        hour.alias("hour"),
        "event_count",
        "users",
    )


def category_traffic_spikes(
    events: DataFrame, min_events: int = 10, factor: int = 3
) -> DataFrame:
    """Find hours when a category's traffic exceeds `factor` times its same-hour median over the prior seven days."""
    hours = hourly_counts(events.filter(has_valid_fields("category"))).select(
        "category", "hour_start", "event_count"
    )
    same_hour_window = Window.partitionBy(
        "category", F.col("hour_start") % DAY
    ).orderBy("hour_start")
    prior_week_counts = F.collect_list("event_count").over(
        same_hour_window.rangeBetween(-7 * DAY, -DAY)
    )
    # The median of seven values is the fourth largest. With fewer than four active hours it is zero: no baseline.
    with_baseline = hours.withColumn(
        "usual_count", F.get(F.sort_array(prior_week_counts, asc=False), 3)
    )
    count = F.col("event_count")
    return with_baseline.filter(
        (count >= min_events) & (count > factor * F.col("usual_count"))
    )
