"""Jobs for user profiles, activity and retention."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analyses import counts, repurchase, retention, sessions, sketches, users
from shoptrail.sources.results import publish_table
from shoptrail.sources.tables import user_behavior
from shoptrail.workspace import output_folder


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session; a session ends after more than 30 minutes of inactivity."""
    return sessions.user_sessions(user_behavior(spark, data_dir))


def daily_visit_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily session count, bounce rate, conversion rate and mean session length."""
    return sessions.daily_visit_quality(user_behavior(spark, data_dir))


def concurrent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak and mean concurrent sessions per hour, for customer service scheduling."""
    return sessions.concurrent_visits(user_behavior(spark, data_dir))


def user_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one profile per user with activity, loyalty, purchases and favourite category."""
    profiles_df = users.user_profiles(user_behavior(spark, data_dir))
    return publish_table(
        profiles_df, f"{output_folder(spark, output_dir)}/user_profiles"
    )


def buyer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on purchase recency and frequency."""
    return users.buyer_value_scores(user_behavior(spark, data_dir))


def daily_new_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-time and returning buyers per date."""
    return repurchase.daily_new_buyers(user_behavior(spark, data_dir))


def burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with 30 or more events within a minute, which distort click and conversion metrics."""
    return users.burst_users(user_behavior(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-by-day retention for each daily cohort of new users."""
    return retention.cohort_retention(user_behavior(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rolling 1-, 7- and 30-day active user counts for each date."""
    return retention.rolling_active_users(user_behavior(spark, data_dir))


def approx_rolling_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write compact daily user sketches, then estimate rolling active and retained users from the sketches alone."""
    sketches_df = sketches.daily_user_sketches(user_behavior(spark, data_dir))
    published_df = publish_table(
        sketches_df, f"{output_folder(spark, output_dir)}/daily_user_sketches"
    )
    return sketches.rolling_users_from_sketches(published_df)


def weekly_user_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down weekly active user growth into new, retained, reactivated and churned users."""
    return retention.weekly_user_growth(user_behavior(spark, data_dir))


def local_activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and users by weekday and hour in UTC, Shanghai and Berlin time."""
    return counts.local_activity_heatmap(user_behavior(spark, data_dir))
