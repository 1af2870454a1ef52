"""Jobs for item and category sales, trends and associations."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analyses import (
    audiences,
    baskets,
    browsing,
    counts,
    items,
    purchases,
    repurchase,
    sketches,
)
from shoptrail.sources.tables import user_behavior


def top_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten best-selling items per category, with their conversion rates."""
    return items.top_items_per_category(user_behavior(spark, data_dir))


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days when an item's clicks reach three times its daily average for the previous week."""
    return items.trending_items(user_behavior(spark, data_dir))


def item_sales_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all items by purchases and assign ABC classes by cumulative share."""
    return items.item_sales_concentration(user_behavior(spark, data_dir))


def reliably_repurchased_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten items by the lower confidence bound of their repurchase rate."""
    return repurchase.top_items_by_repurchase_lower_bound(
        repurchase.item_repurchase(user_behavior(spark, data_dir))
    )


def item_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each item's purchases refunded within two weeks."""
    return purchases.item_refund_rates(user_behavior(spark, data_dir))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median days between repeat purchases for each item."""
    return repurchase.repurchase_intervals(user_behavior(spark, data_dir))


def category_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours when a category's traffic exceeds three times its baseline for that time of day."""
    return counts.category_traffic_spikes(user_behavior(spark, data_dir))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs with at least three buyers in common, with confidence and lift."""
    return baskets.items_bought_together(user_behavior(spark, data_dir))


def co_purchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items into connected components linked by high buyer overlap."""
    return baskets.co_purchase_groups(user_behavior(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four items that occur in at least three user-day baskets."""
    return baskets.frequent_baskets(user_behavior(spark, data_dir))


def items_clicked_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five items most often clicked immediately after each item."""
    return browsing.items_clicked_next(user_behavior(spark, data_dir))


def item_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the item-to-item browsing graph."""
    return browsing.item_pagerank(user_behavior(spark, data_dir))


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and item counts per date and category without storing their IDs."""
    return sketches.category_reach(user_behavior(spark, data_dir))


def approx_heavy_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter items with at least 0.5% of all clicks, using fixed memory."""
    return sketches.heavy_hitter_items(user_behavior(spark, data_dir))


def approx_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs with at least 50% audience overlap, without comparing all pairs."""
    return audiences.similar_items(user_behavior(spark, data_dir))
