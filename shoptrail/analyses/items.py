"""Best sellers, trending items and sales concentration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.clock import MINUTE, day_to_date, event_day, period_number
from shoptrail.functions.events import has_valid_fields, is_action
from shoptrail.functions.ratios import percent
from shoptrail.operators.ranking import descending_order, top_per_group
from shoptrail.operators.running import with_global_running_sums
from shoptrail.schema import BUY, CLICK
from shoptrail.workspace import materialize_and_measure


def top_items_per_category(events: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` most purchased items per category, with their click counts and conversion rates."""
    item_sales = (
        events.filter(is_action(CLICK, BUY) & has_valid_fields("item_id"))
        .groupBy("category", "item_id")
        .agg(
            F.count_if(is_action(BUY)).alias("buy_count"),
            F.count_if(is_action(CLICK)).alias("click_count"),
        )
        .filter(F.col("buy_count") > 0)
    )
    top_items = top_per_group(
        item_sales, ["category"], descending_order("buy_count", "item_id"), n
    )
    conversion = percent("buy_count", "click_count").alias("purchase_conversion_rate")
    return top_items.select(
        "category", "rank", "item_id", "buy_count", "click_count", conversion
    )


def trending_items(
    events: DataFrame, min_clicks: int = 10, factor: int = 3, baseline_days: int = 7
) -> DataFrame:
    """Find days when an item's clicks are at least `factor` times its daily average over the prior `baseline_days`."""
    daily_clicks = (
        events.filter(is_action(CLICK) & has_valid_fields("item_id", "timestamp"))
        .groupBy("item_id", event_day().alias("day"))
        .agg(F.count("*").alias("click_count"))
    )
    baseline_window = (
        Window.partitionBy("item_id").orderBy("day").rangeBetween(-baseline_days, -1)
    )
    clicks = F.col("click_count")
    previous_clicks = F.col("previous_clicks")
    growth = F.try_divide(baseline_days * clicks, previous_clicks)
    return (
        daily_clicks.withColumn(
            "previous_clicks", F.coalesce(F.sum(clicks).over(baseline_window), F.lit(0))
        )
        .filter(
            (clicks >= min_clicks)
            & (baseline_days * clicks >= factor * previous_clicks)
        )
        .select(
            day_to_date("day").alias("event_date"),
            "item_id",
            clicks,
            previous_clicks,
            growth.alias("growth"),
        )
    )


def window_clicks(
    events: DataFrame, slide: int = 15 * MINUTE, slides_per_window: int = 4
) -> DataFrame:
    """Count clicks per item and sliding window.

    Clicks are pre-aggregated per slide interval, so only the counts are exploded into the overlapping windows.
    """
    slide_counts = (
        events.filter(is_action(CLICK) & has_valid_fields("item_id", "timestamp"))
        .groupBy("item_id", period_number("timestamp", slide).alias("slide"))
        .count()
    )
    return (
        slide_counts.withColumn(
            "first_slide",
            F.explode(F.sequence(F.col("slide") - (slides_per_window - 1), "slide")),
        )
        .groupBy((F.col("first_slide") * slide).alias("window_start"), "item_id")
        .agg(F.sum("count").alias("click_count"))
    )


def hot_items(window_counts: DataFrame, n: int = 3) -> DataFrame:
    """Return the `n` most clicked items per window with their rank, given the output of `window_clicks`."""
    top_items = top_per_group(
        window_counts, ["window_start"], descending_order("click_count", "item_id"), n
    )
    return top_items.select("window_start", "rank", "item_id", "click_count")


def item_sales_concentration(
    events: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all purchased items, with their cumulative share of purchases and ABC class.

    An item is in class A if higher-ranked items account for less than `a_percent` of all purchases,
    in B if they account for less than `b_percent`, and otherwise in C.
    """
    item_sales, metrics = materialize_and_measure(
        events.filter(is_action(BUY) & has_valid_fields("item_id"))
        .groupBy("item_id")
        .agg(F.count("*").alias("buy_count")),
        buys=F.sum("buy_count"),
    )
    ranked = with_global_running_sums(
        item_sales,
        descending_order("buy_count", "item_id"),
        {"earlier_items": F.lit(1), "earlier_buys": F.col("buy_count")},
    )
    preceding_buys = F.col("earlier_buys")
    total_buys = F.lit(metrics["buys"]).cast("bigint")
    return ranked.select(
        "item_id",
        "buy_count",
        (F.col("earlier_items") + 1).alias("rank"),
        ((preceding_buys + F.col("buy_count")) / total_buys).alias("cumulative_share"),
        F.when(preceding_buys * 100 < total_buys * a_percent, "A")
        .when(preceding_buys * 100 < total_buys * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )
