"""Incremental batch and streaming jobs that maintain result tables from the recorded feed and archived files.

Rerunning a job with the same `output_dir` resumes unfinished work and processes new feed rows or lines
without creating duplicates. The historical clickstream used to backfill a result must not change.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptrail.incremental.categories import CategoryHistory
from shoptrail.incremental.counts import DailyCounts, HourlyConversion
from shoptrail.incremental.deliveries import (
    MaintainedResult,
    BackfillableResult,
    apply_feed,
)
from shoptrail.incremental.events import EventTable
from shoptrail.incremental.funnel import FunnelUsers
from shoptrail.incremental.hot_items import HotItems
from shoptrail.incremental.ingest import IngestedEvents
from shoptrail.incremental.purchases import AbandonedCarts, ClickMatches
from shoptrail.incremental.repurchase import RepurchaseRates
from shoptrail.incremental.retention import Retention
from shoptrail.incremental.sessions import Sessions
from shoptrail.incremental.totals import ActionTotals, FeedHealth, VideoTraffic
from shoptrail.sources.access_logs import stream_access_logs
from shoptrail.sources.behavior_csv import stream_behavior_csv
from shoptrail.sources.tables import (
    access_lines,
    behavior_feed,
    behavior_lines,
    user_behavior,
)
from shoptrail.sources.text_files import as_archived, stream_lines
from shoptrail.streaming.feed import replay_feed
from shoptrail.streaming.files import replay_files
from shoptrail.workspace import output_folder


def feed_merge_once(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge feed batches into a date-partitioned event table, deduplicating messages."""
    return apply_feed(
        EventTable(spark, output_folder(spark, output_dir)),
        behavior_feed(spark, data_dir),
    )


def daily_counts_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill counts per date, category and action, then upsert the dates affected by each batch."""
    return _update_incrementally(DailyCounts, spark, data_dir, output_dir)


def retention_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill day-2 retention, then recompute the dates that each batch may affect."""
    return _update_incrementally(Retention, spark, data_dir, output_dir)


def repurchase_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill purchase counts per item and user, then update repurchase rates for the items in each batch."""
    return _update_incrementally(RepurchaseRates, spark, data_dir, output_dir)


def item_category_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill item category history with validity intervals, then recompute the items in each batch."""
    return _update_incrementally(CategoryHistory, spark, data_dir, output_dir)


def stream_behavior_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    orders: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Stream the CSV exports into a validated, date-partitioned event table, quarantining invalid lines.

    `orders` maps each source directory name to the column order of its headerless files.
    """
    output_path = output_folder(spark, output_dir)
    target = IngestedEvents(
        spark, output_path, orders, partial(as_archived, inbox=f"{output_path}/inbox")
    )
    return replay_files(behavior_lines(spark, data_dir), stream_lines, target)


def stream_csv_action_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain event counts per action from a file stream of CSV exports."""
    target = ActionTotals(spark, output_folder(spark, output_dir))
    return replay_files(behavior_lines(spark, data_dir), stream_behavior_csv, target)


def stream_video_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain request counts and traffic per date and video from a file stream of access logs."""
    target = VideoTraffic(spark, output_folder(spark, output_dir))
    return replay_files(access_lines(spark, data_dir), stream_access_logs, target)


def stream_hourly_conversion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain event, click and purchase counts and conversion rates per hour and category from the feed."""
    return _run_streaming_job(HourlyConversion, spark, data_dir, output_dir)


def stream_hot_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the feed's three most clicked items per one-hour window, sliding every 15 minutes."""
    return _run_streaming_job(HotItems, spark, data_dir, output_dir)


def stream_user_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain user sessions from the feed, merging sessions bridged by a late event."""
    return _run_streaming_job(Sessions, spark, data_dir, output_dir)


def stream_funnel_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain positional funnel user counts from the feed, handling out-of-order events."""
    return _run_streaming_job(FunnelUsers, spark, data_dir, output_dir)


def stream_click_to_buy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match feed purchases to the buyer's clicks on the same item in the preceding hour, and append the pairs."""
    return _run_streaming_job(ClickMatches, spark, data_dir, output_dir)


def stream_abandoned_carts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the feed's add-to-cart events with no purchase within an hour, for sending reminders."""
    return _run_streaming_job(AbandonedCarts, spark, data_dir, output_dir)


def stream_day2_retention(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily active users and day-2 retention from the feed."""
    return _run_streaming_job(Retention, spark, data_dir, output_dir)


def stream_feed_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts of received and late messages to show how long reports take to stabilize."""
    return _run_streaming_job(FeedHealth, spark, data_dir, output_dir)


def _update_incrementally(
    result: Callable[[SparkSession, str], BackfillableResult],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    target = result(spark, output_folder(spark, output_dir))
    target.load_history(user_behavior(spark, data_dir))
    return apply_feed(target, behavior_feed(spark, data_dir))


def _run_streaming_job(
    result: Callable[[SparkSession, str], MaintainedResult],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    return replay_feed(
        behavior_feed(spark, data_dir), result(spark, output_folder(spark, output_dir))
    )
