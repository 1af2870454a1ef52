"""Jobs for funnel, conversion and attribution analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.analyses import counts, funnel, journeys, paths, purchases, sessions
from shoptrail.sources.tables import app_events, user_behavior

APP_FUNNEL_STEPS = ("view", "click", "signup", "purchase")


def conversion_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute action counts and conversion rates by date and category, with all subtotals."""
    return counts.conversion_cube(user_behavior(spark, data_dir))


def funnel_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users in the positional funnel per category."""
    return funnel.funnel_by_category(user_behavior(spark, data_dir))


def funnel_custom_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the positional funnel (view, click, signup, purchase) on app events, using `props.k` as the item ID."""
    steps_df = funnel.funnel_steps(
        app_events(spark, data_dir),
        APP_FUNNEL_STEPS,
        user=F.col("user_id"),
        item=F.from_json("props", "k bigint", {"allowSingleQuotes": "false"})["k"],
        action=F.col("event_type"),
        order=[F.col("ts"), F.col("event_id")],
    )
    return steps_df.withColumnRenamed("action", "event_type")


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the paths and users that complete the funnel steps in order within seven days."""
    return paths.ordered_funnel(user_behavior(spark, data_dir))


def action_path_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user-item action sequences, including those with skipped or out-of-order steps."""
    return paths.action_path_patterns(user_behavior(spark, data_dir))


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between funnel steps on an item to show where users backtrack."""
    return paths.action_transitions(user_behavior(spark, data_dir))


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and 90th-percentile time from first click to purchase per category."""
    return purchases.time_to_purchase(user_behavior(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each item's add-to-cart events with no purchase within a day."""
    return purchases.cart_abandonment(user_behavior(spark, data_dir))


def favourite_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each item's favourites that convert to a purchase within a week."""
    return purchases.favourite_conversion(user_behavior(spark, data_dir))


def landing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session bounce and conversion rates per landing item, to help choose what to advertise."""
    return sessions.landing_items(user_behavior(spark, data_dir))


def last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last clicked item within a one-day lookback window."""
    return purchases.last_click_attribution(user_behavior(spark, data_dir))


def category_buy_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent sequences of two to four categories, ordered by the buyer's first purchase in each."""
    return journeys.category_buy_sequences(user_behavior(spark, data_dir))


def category_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's removal effect over full journeys: the share of purchases that depend on browsing it."""
    return journeys.category_removal_effect(user_behavior(spark, data_dir))
