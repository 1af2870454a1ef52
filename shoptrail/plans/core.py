"""Jobs for the seven core reports, their intermediate results and their summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import reports
from shoptrail.analyses import counts, funnel, repurchase, retention, web_traffic
from shoptrail.sources.results import read_result_csv
from shoptrail.sources.tables import access_lines, behavior_lines, user_behavior
from shoptrail.sources.text_files import restore_files
from shoptrail.workspace import output_folder


def full_report_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all seven reports and their summary from the archived CSV exports."""
    csv_path = restore_files(behavior_lines(spark, data_dir))
    return reports.run_full_report(spark, csv_path, output_folder(spark, output_dir))


def full_report_with_videos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the seven reports and video statistics in one run; return their row counts and the top ten videos."""
    output_path = output_folder(spark, output_dir)
    csv_path = restore_files(behavior_lines(spark, data_dir))
    row_counts_df = reports.run_full_report(
        spark,
        csv_path,
        output_path,
        log_path=restore_files(access_lines(spark, data_dir)),
    )
    summary_df = row_counts_df.select(
        F.lit("report"), "*", F.lit(None).cast("int")
    ).toDF("kind", "name", "value", "rank")
    if dict(row_counts_df.collect())["popular_videos"] is None:
        return summary_df
    top_videos_df = web_traffic.top_videos(
        read_result_csv(
            spark, f"{output_path}/popular_videos", web_traffic.VIDEOS_SCHEMA
        )
    )
    return summary_df.union(
        top_videos_df.select(F.lit("top_video"), "video_id", "request_count", "rank")
    )


def metrics_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the key metrics of all seven reports in long format and write them to summary.txt."""
    path = f"{output_folder(spark, output_dir)}/summary.txt"
    return reports.publish_summary(user_behavior(spark, data_dir), path)


def action_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish event counts per action and report purchases as a percentage of clicks."""
    return _publish_core_report("action_totals", spark, data_dir, output_dir)


def category_clicks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish click counts per category and report the top three."""
    return _publish_core_report("category_clicks", spark, data_dir, output_dir)


def hourly_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish event counts per UTC hour of day and report the peak hours."""
    return _publish_core_report("hourly_activity", spark, data_dir, output_dir)


def top_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the three users with the most purchases."""
    return _publish_core_report("top_buyers", spark, data_dir, output_dir)


def funnel_conversion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish step-to-step and overall user conversion rates for the positional funnel."""
    return _publish_core_report("funnel_conversion", spark, data_dir, output_dir)


def item_repurchase(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each item's share of repeat buyers and report the top three."""
    return _publish_core_report("item_repurchase", spark, data_dir, output_dir)


def day2_retention(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the daily share of users also active the previous day and report the latest three dates."""
    return _publish_core_report("day2_retention", spark, data_dir, output_dir)


def purchase_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchases as a percentage of clicks, counting events rather than users."""
    return counts.conversion_rate(counts.action_totals(user_behavior(spark, data_dir)))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three most clicked categories."""
    return counts.top_categories(counts.category_clicks(user_behavior(spark, data_dir)))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours of the day with at least 8000 events, falling back to the busiest."""
    return counts.peak_hours(counts.hourly_activity(user_behavior(spark, data_dir)))


def behavior_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number events chronologically for each user and item."""
    return funnel.behavior_path(user_behavior(spark, data_dir))


def funnel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag events whose position in the path matches their funnel step."""
    return funnel.funnel_flags(funnel.behavior_path(user_behavior(spark, data_dir)))


def funnel_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct users at each step of the positional funnel."""
    return funnel.funnel_users(user_behavior(spark, data_dir))


def item_user_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per item and user."""
    return repurchase.item_user_purchase_counts(user_behavior(spark, data_dir))


def top_repurchased_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten items with the highest share of repeat buyers."""
    return repurchase.top_repurchased_items(
        repurchase.item_repurchase(user_behavior(spark, data_dir))
    )


def user_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's active dates."""
    return retention.user_active_days(user_behavior(spark, data_dir))


def previous_active_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each of a user's active dates with the previous one."""
    return retention.previous_active_date(user_behavior(spark, data_dir))


def latest_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-2 retention for the latest ten dates."""
    return retention.latest_retention(
        retention.day2_retention(user_behavior(spark, data_dir))
    )


def _publish_core_report(
    name: str, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    path = f"{output_folder(spark, output_dir)}/{name}"
    return reports.core_reports()[name].publish(user_behavior(spark, data_dir), path)
