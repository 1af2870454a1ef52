"""Request, visitor and bandwidth metrics from the access logs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.analyses.browsing import count_moves
from shoptrail.functions.clock import DAY, MINUTE, period_start
from shoptrail.functions.events import has_valid_fields, build_sum_aggs
from shoptrail.functions.log_fields import extract_site_section
from shoptrail.operators.ranking import descending_order, top_n, top_with_share
from shoptrail.workspace import materialize

# Output schema of `popular_videos`.
VIDEOS_SCHEMA = (
    "video_id string, request_count bigint, visitors bigint, total_traffic bigint"
)


def popular_videos(requests: DataFrame) -> DataFrame:
    """Return the request count, distinct IP count and total traffic per video."""
    return _aggregate_usage(requests.filter(has_valid_fields("video_id")), "video_id")


def top_videos(videos: DataFrame, n: int = 10) -> DataFrame:
    """Rank the output of `popular_videos` by request count and return the top `n` videos."""
    return top_n(videos, descending_order("request_count", "video_id"), n)


def site_section_traffic(requests: DataFrame) -> DataFrame:
    """Return the request count, distinct IP count and total traffic per site section (first URL path segment)."""
    return _aggregate_usage(
        requests.withColumn("section", extract_site_section(F.col("url"))), "section"
    )


def daily_video_traffic(requests: DataFrame) -> DataFrame:
    """Return the request count and total traffic per date and video. `requests` may be a streaming DataFrame."""
    return (
        requests.filter(has_valid_fields("request_date", "video_id"))
        .groupBy("request_date", "video_id")
        .agg(*_build_traffic_aggs())
    )


def daily_top_videos(requests: DataFrame, n: int = 3) -> DataFrame:
    """Return the `n` most requested videos per date, with their share of that date's video requests."""
    return top_with_share(
        daily_video_traffic(requests), "request_date", "video_id", "request_count", n
    )


def videos_watched_next(requests: DataFrame, n: int = 3) -> DataFrame:
    """Return, for each video, the `n` videos most often requested next by the same IP within 30 minutes."""
    columns = ("ip", "request_time", "video_id")
    views = materialize(requests.filter(has_valid_fields(*columns)).select(*columns))
    transitions = count_moves(views.toDF("user_id", "timestamp", "item_id"))
    return top_with_share(
        transitions.toDF("video_id", "next_video_id", "moves"),
        "video_id",
        "next_video_id",
        "moves",
        n,
    )


def daily_peak_bandwidth(requests: DataFrame, interval: int = 5 * MINUTE) -> DataFrame:
    """Return the mean, 95th percentile and peak bytes per second for each date, using `interval`-second buckets.

    IP transit is commonly billed at the 95th percentile, which excludes the busiest 5% of the day's intervals.
    """
    if DAY % interval:
        raise ValueError(
            f"a day must be a whole number of intervals, which {interval} seconds do not give"
        )
    interval_traffic = (
        requests.filter(has_valid_fields("request_time", "traffic"))
        .groupBy("request_date", period_start("request_time", interval).alias("start"))
        .agg(*build_sum_aggs("traffic"))
    )
    traffic_rank = F.row_number().over(
        Window.partitionBy("request_date").orderBy(
            *descending_order("traffic", "start")
        )
    )
    p95_traffic = F.when(
        F.col("place") == DAY // interval // 20 + 1, F.col("traffic")
    ).otherwise(0)
    return (
        interval_traffic.withColumn("place", traffic_rank)
        .groupBy("request_date")
        .agg(
            (F.sum("traffic") / DAY).alias("mean_rate"),
            (F.max(p95_traffic) / interval).alias("p95_rate"),
            (F.max("traffic") / interval).alias("peak_rate"),
            F.min_by("start", "place").alias("peak_start"),
        )
    )


def _aggregate_usage(requests: DataFrame, group_key: str) -> DataFrame:
    per_ip = requests.groupBy(group_key, "ip").agg(*_build_traffic_aggs())
    return per_ip.groupBy(group_key).agg(
        F.sum("request_count").alias("request_count"),
        F.count("ip").alias("visitors"),
        F.sum("total_traffic").alias("total_traffic"),
    )


def _build_traffic_aggs() -> list[Column]:
    return [
        F.count("*").alias("request_count"),
        F.coalesce(F.sum("traffic"), F.lit(0)).alias("total_traffic"),
    ]
