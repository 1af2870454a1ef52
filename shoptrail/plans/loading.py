"""Jobs for behaviour data ingestion, result exports and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail import ingest, views
from shoptrail.analyses import cleanup, counts, quality
from shoptrail.sources import filesystem
from shoptrail.sources.behavior_csv import align_by_header, read_behavior_csv
from shoptrail.sources.results import publish_csv, publish_table
from shoptrail.sources.tables import behavior_lines, user_behavior
from shoptrail.sources.text_files import restore_files
from shoptrail.workspace import output_folder

# Purchase metrics by number of active days. Uses the views created by `views.register_analyses`.
PURCHASES_BY_ACTIVE_DAYS = """
WITH activity AS (
    SELECT user_id, count(active_date) AS active_days FROM user_active_days WHERE user_id IS NOT NULL GROUP BY user_id
),
purchases AS (SELECT user_id, sum(buy_times) AS buys, max(buy_times) AS most FROM item_user_buys GROUP BY user_id)
SELECT active_days, count(*) AS users, count(buys) AS buyers, count_if(most >= 2) AS repeat_buyers,
    coalesce(sum(buys), 0) AS buys
FROM activity LEFT JOIN purchases USING (user_id)
GROUP BY active_days
ORDER BY active_days
"""


def behavior_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw CSV exports, reading malformed values as null, and register the behavior_events view."""
    return views.register_events(
        read_behavior_csv(spark, restore_files(behavior_lines(spark, data_dir)))
    )


def behavior_csv_load_by_header(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV exports with different column orders into one typed table."""
    events_df = align_by_header(behavior_lines(spark, data_dir))
    return publish_table(events_df, f"{output_folder(spark, output_dir)}/events")


def behavior_ingest_validated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid CSV lines partitioned by date, quarantine invalid ones, and return each line's status."""
    ingested_df = ingest.ingest_behavior_lines(
        behavior_lines(spark, data_dir), output_folder(spark, output_dir)
    )
    return ingested_df.select("line_id", "status", "event_date")


def result_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the CSV export of event counts per item, category and action, and read it back."""
    counts_df = counts.item_action_counts(user_behavior(spark, data_dir))
    return publish_csv(
        counts_df, f"{output_folder(spark, output_dir)}/item_action_counts"
    )


def sql_result_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    statement: str = PURCHASES_BY_ACTIVE_DAYS,
) -> DataFrame:
    """Run a SQL query on the event and analysis views and export it as CSV, overwriting the previous export."""
    path = f"{output_folder(spark, output_dir)}/sql_result"
    return views.export_statement(user_behavior(spark, data_dir), statement, path)


def behavior_cleanup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated clickstream with normalized spellings and timestamps, and quarantine incomplete rows.

    The output directory can then be used as `data_dir` for any job that reads only the clickstream.
    """
    events_df = user_behavior(spark, data_dir)
    output_path = output_folder(spark, output_dir)
    if filesystem.is_same_path(spark, output_path, data_dir):
        raise ValueError(
            "the clean table would replace the raw one; choose another output folder"
        )
    prefiltered_df, sample = cleanup.prefilter_and_sample(events_df)
    publish_table(
        cleanup.get_rejected_events(prefiltered_df), f"{output_path}/quarantine"
    )
    return publish_table(
        cleanup.clean_events(events_df, sample), f"{output_path}/user_behavior.parquet"
    )


def daily_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, unknown and duplicate events per date."""
    return quality.daily_data_quality(user_behavior(spark, data_dir))


def item_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List items recorded under multiple categories, with each item's most frequent category."""
    return quality.item_category_conflicts(user_behavior(spark, data_dir))
