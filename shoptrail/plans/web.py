"""Jobs for video and site traffic analysis from web server access logs."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail import ingest, reports
from shoptrail.analyses import sketches, web_traffic
from shoptrail.sources.access_logs import parse_requests
from shoptrail.sources.tables import access_lines
from shoptrail.sources.text_files import restore_files
from shoptrail.workspace import output_folder


def popular_videos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the log files and publish requests, visitors and traffic per video, most requested first."""
    log_path = restore_files(access_lines(spark, data_dir))
    return reports.run_video_report(spark, log_path, output_folder(spark, output_dir))


def access_log_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write parsed requests partitioned by date, quarantine malformed log lines, and return each line's status."""
    ingested_df = ingest.ingest_access_lines(
        access_lines(spark, data_dir), output_folder(spark, output_dir)
    )
    return ingested_df.drop("request_date")


def daily_top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three most requested videos per date."""
    return web_traffic.daily_top_videos(parse_requests(access_lines(spark, data_dir)))


def videos_watched_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five videos most often requested immediately after each video, for watch-next recommendations."""
    return web_traffic.videos_watched_next(
        parse_requests(access_lines(spark, data_dir))
    )


def daily_peak_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean, 95th-percentile and peak bytes per second over five-minute intervals."""
    return web_traffic.daily_peak_bandwidth(
        parse_requests(access_lines(spark, data_dir))
    )


def site_section_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, visitors and traffic per site section."""
    return web_traffic.site_section_traffic(
        parse_requests(access_lines(spark, data_dir))
    )


def approx_traffic_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median, 90th- and 99th-percentile response size, for capacity planning."""
    return sketches.traffic_quantiles(parse_requests(access_lines(spark, data_dir)))
