"""Repurchase rates, repurchase intervals and returning buyers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.clock import day_to_date, event_day
from shoptrail.functions.events import has_valid_fields, is_action
from shoptrail.functions.ratios import percent
from shoptrail.operators.periods import active_periods
from shoptrail.operators.ranking import descending_order, top_n
from shoptrail.schema import BUY

MIN_REPURCHASE_BUYS = 2


def item_user_purchase_counts(events: DataFrame) -> DataFrame:
    """Count purchases per item and user, keeping nulls in both grouping keys."""
    return (
        events.filter(is_action(BUY))
        .groupBy("item_id", "user_id")
        .agg(F.count("*").alias("buy_times"))
    )


def item_repurchase(
    events: DataFrame, min_buys: int = MIN_REPURCHASE_BUYS
) -> DataFrame:
    """Return each purchased item's non-null buyer count and the percentage who bought it at least `min_buys` times."""
    return compute_repurchase_rates(item_user_purchase_counts(events), min_buys)


def compute_repurchase_rates(
    purchase_counts: DataFrame, min_buys: int = MIN_REPURCHASE_BUYS
) -> DataFrame:
    """Compute `item_repurchase` from the output of `item_user_purchase_counts`."""
    return with_repurchase_rate(
        purchase_counts.groupBy("item_id").agg(
            F.count("user_id").alias("total_buy_user"),
            F.count_if(
                has_valid_fields("user_id") & (F.col("buy_times") >= min_buys)
            ).alias("repurchase_user"),
        )
    )


def with_repurchase_rate(items: DataFrame) -> DataFrame:
    """Add repurchase_rate: repurchase_user as a percentage of total_buy_user."""
    return items.withColumn(
        "repurchase_rate", percent("repurchase_user", "total_buy_user")
    )


def top_repurchased_items(items: DataFrame, n: int = 10) -> DataFrame:
    """Rank the output of `item_repurchase` by repurchase rate and return the top `n` items."""
    return top_n(items, descending_order("repurchase_rate", "item_id"), n)


def top_items_by_repurchase_lower_bound(
    items: DataFrame, n: int = 10, z_score: float = 1.96
) -> DataFrame:
    """Rank the output of `item_repurchase` by the rate's lower confidence bound and return the top `n` items.

    The highest raw rates come from items with only one or two buyers. `assured_rate` is the lower bound of
    the Wilson score interval for `z_score`, as a percentage, and increases with the number of buyers.
    """
    buyers = F.col("total_buy_user").cast("double")
    repeat_buyers = F.col("repurchase_user")
    margin = z_score * F.sqrt(
        repeat_buyers * (buyers - repeat_buyers) / buyers + z_score**2 / 4
    )
    lower_bound = (
        100 * (repeat_buyers + z_score**2 / 2 - margin) / (buyers + z_score**2)
    )
    repurchased_items = items.filter(repeat_buyers > 0).withColumn(
        "assured_rate", lower_bound
    )
    return top_n(repurchased_items, descending_order("assured_rate", "item_id"), n)


def daily_new_buyers(events: DataFrame) -> DataFrame:
    """Count non-null buyers per date, split into new (no purchase on an earlier date) and returning buyers."""
    purchase_days = active_periods(
        events.filter(is_action(BUY) & has_valid_fields("user_id", "timestamp")),
        ["user_id"],
        event_day(),
        "day",
    )
    return (
        purchase_days.withColumn(
            "is_first", F.col("day") == F.min("day").over(Window.partitionBy("user_id"))
        )
        .groupBy(day_to_date("day").alias("event_date"))
        .agg(
            F.count("*").alias("buyers"),
            F.count_if("is_first").alias("new_buyers"),
            F.count_if(~F.col("is_first")).alias("returning_buyers"),
        )
        .withColumn("returning_rate", percent("returning_buyers", "buyers"))
    )


def repurchase_intervals(events: DataFrame) -> DataFrame:
    """Return, per item, the mean and median number of days between a buyer's consecutive purchase dates.

    The median keeps one counter per distinct interval length, so a best seller uses no more memory
    than any other item.
    """
    purchases = events.filter(
        is_action(BUY) & has_valid_fields("user_id", "item_id", "timestamp")
    )
    user_item_window = Window.partitionBy("user_id", "item_id").orderBy("day")
    intervals = active_periods(
        purchases, ["user_id", "item_id"], event_day(), "day"
    ).select(
        "item_id",
        (F.col("day") - F.lag("day").over(user_item_window)).alias("days"),
        F.row_number().over(user_item_window).alias("purchase"),
    )
    return (
        intervals.filter(has_valid_fields("days"))
        .groupBy("item_id")
        .agg(
            F.count_if(F.col("purchase") == 2).alias("repeat_buyers"),
            F.count("*").alias("intervals"),
            F.avg("days").alias("mean_days"),
            F.median("days").alias("median_days"),
        )
    )
