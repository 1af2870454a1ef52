"""Readers for the Parquet tables in a data directory. Each table is a file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.schema import BEHAVIOR_SCHEMA, FEED_SCHEMA, LINES_SCHEMA


def user_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingested clickstream, one row per user action."""
    return spark.read.schema(BEHAVIOR_SCHEMA).parquet(
        f"{data_dir}/user_behavior.parquet"
    )


def behavior_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured live feed, one row per received message, including duplicates."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/behavior_feed.parquet")


def behavior_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived behaviour CSV exports, one row per line."""
    return spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/behavior_lines.parquet")


def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived web server access logs, one row per line."""
    return spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/access_lines.parquet")


def app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the app event log, which has its own schema: event_id, ts, user_id, event_type and JSON props."""
    return spark.read.parquet(f"{data_dir}/events.parquet")
