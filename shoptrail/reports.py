"""Definitions of the seven core reports (computation, sort order, summary) and the jobs that publish them."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.analyses import (
    counts,
    funnel,
    repurchase,
    retention,
    summary,
    web_traffic,
)
from shoptrail.functions.clock import UTC
from shoptrail.operators.ranking import descending_order
from shoptrail.schema import BEHAVIOR_COLUMNS
from shoptrail.session import run_concurrently
from shoptrail.sources import filesystem
from shoptrail.sources.access_logs import read_access_logs
from shoptrail.sources.behavior_csv import read_behavior_csv
from shoptrail.sources.results import publish_csv, publish_text
from shoptrail.workspace import materialize, release_materialized

logger = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Report:
    """A report definition: the analysis to run, its CSV sort order, highlight rows and summary metrics."""

    compute: Transform
    order: Sequence[Column | str]
    highlights: Transform
    figures: Transform

    def publish(self, events: DataFrame, path: str) -> DataFrame:
        """Write the report as CSV to `path` and return it. Highlights are logged and written to `path`.txt.

        On failure, overwrite any previous highlights with the error message and re-raise.
        """
        try:
            report_df = publish_csv(self.compute(events), path, self.order)
            text = _format_highlights(self.highlights(report_df))
        except Exception as error:
            filesystem.write_text(
                events.sparkSession, f"{path}.txt", f"{_format_error_line(error)}\n"
            )
            raise
        filesystem.write_text(events.sparkSession, f"{path}.txt", text)
        logger.info("published %s\n%s", path, text)
        return report_df


def core_reports(
    time_zone: str = UTC, peak_events: int = counts.PEAK_THRESHOLD
) -> dict[str, Report]:
    """Return the seven core reports, keyed by name.

    Hours and dates use `time_zone`. `peak_events` is the event count threshold for a peak hour.
    """
    return {
        "action_totals": Report(
            counts.action_totals,
            descending_order("total_count", "action"),
            counts.conversion_rate,
            summary.conversion_figures,
        ),
        "category_clicks": Report(
            counts.category_clicks,
            descending_order("click_count", "category"),
            counts.top_categories,
            summary.category_figures,
        ),
        "hourly_activity": Report(
            partial(counts.hourly_activity, time_zone=time_zone),
            ["hour"],
            partial(counts.busy_hours, threshold=peak_events),
            summary.hour_figures,
        ),
        "top_buyers": Report(
            counts.top_buyers,
            descending_order("buy_count", "user_id"),
            lambda buyers: buyers,
            summary.buyer_figures,
        ),
        "funnel_conversion": Report(
            lambda events: funnel.funnel_conversion(funnel.funnel_users(events)),
            [],
            lambda rates: rates,
            summary.funnel_figures,
        ),
        "item_repurchase": Report(
            repurchase.item_repurchase,
            descending_order("repurchase_rate", "item_id"),
            partial(repurchase.top_repurchased_items, n=3),
            summary.repurchase_figures,
        ),
        "day2_retention": Report(
            partial(retention.day2_retention, time_zone=time_zone),
            ["active_date"],
            partial(retention.latest_retention, n=3),
            summary.retention_figures,
        ),
    }


def video_report(log_path: str) -> Report:
    """Build the report of requests, visitors and traffic per video.

    It reads the access logs under `log_path` instead of the events.
    """
    return Report(
        lambda events: web_traffic.popular_videos(
            read_access_logs(events.sparkSession, log_path)
        ),
        descending_order("request_count", "video_id"),
        web_traffic.top_videos,
        summary.video_figures,
    )


def run_full_report(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    log_path: str | None = None,
    columns: Sequence[str] = BEHAVIOR_COLUMNS,
    drop_headers: bool = False,
    time_zone: str = UTC,
    peak_events: int = counts.PEAK_THRESHOLD,
) -> DataFrame:
    """Publish the core reports for the behaviour CSV files under `input_path`. See `publish_reports`.

    If `log_path` is set, `video_report` is also published. The CSV input is parsed once and materialized
    in a columnar format, so each report reads only the columns it needs.
    """
    events = materialize(read_behavior_csv(spark, input_path, columns, drop_headers))
    video_reports = {"popular_videos": video_report(log_path)} if log_path else {}
    row_counts_df = publish_reports(
        events, output_dir, core_reports(time_zone, peak_events) | video_reports
    )
    release_materialized(events)
    return row_counts_df


def run_video_report(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Publish and return requests, visitors and traffic per video from the access logs under `input_path`."""
    videos = web_traffic.popular_videos(read_access_logs(spark, input_path))
    return publish_csv(
        videos,
        f"{output_dir}/popular_videos",
        descending_order("request_count", "video_id"),
    )


def publish_reports(
    events: DataFrame, output_dir: str, reports: Mapping[str, Report]
) -> DataFrame:
    """Write one CSV directory per report plus summary.txt, and return each `report` with its `row_count`.

    Reports run concurrently. A failed report is logged, shown as an error in the summary and given
    a null row_count; the others still run.
    """
    spark = events.sparkSession

    def try_publish(name: str) -> tuple[int | None, DataFrame]:
        try:
            report_df = reports[name].publish(events, f"{output_dir}/{name}")
            return report_df.count(), reports[name].figures(report_df)
        except Exception as error:
            logger.exception("report %s failed", name)
            return None, spark.range(1).select(
                F.lit(f"  {_format_error_line(error)}").alias("line")
            )

    row_counts, sections = zip(
        *run_concurrently(spark, [partial(try_publish, name) for name in reports])
    )
    _write_summary(
        _union_sections(sections), list(reports), f"{output_dir}/summary.txt"
    )
    results = [
        F.struct(F.lit(name), F.lit(count).cast("bigint"))
        for name, count in zip(reports, row_counts)
    ]
    return spark.tvf.inline(F.array(*results)).toDF("report", "row_count")


def publish_summary(events: DataFrame, path: str, time_zone: str = UTC) -> DataFrame:
    """Write only the text summary of the core reports to `path`, and return its (metric, subject, value) rows.

    The events are scanned four times: once each for counts, purchases, the funnel and retention.
    """
    reports = core_reports(time_zone)
    scans = [
        partial(counts.distributions, events, time_zone),
        partial(materialize, repurchase.item_user_purchase_counts(events)),
        partial(materialize, reports["funnel_conversion"].compute(events)),
        partial(materialize, reports["day2_retention"].compute(events)),
    ]
    distributions, purchases_df, conversion_df, retention_df = run_concurrently(
        events.sparkSession, scans
    )
    results = [
        *distributions,
        counts.rank_top_buyers(purchases_df),
        conversion_df,
        repurchase.compute_repurchase_rates(purchases_df),
        retention_df,
    ]
    metrics_df = materialize(
        _union_sections(
            [report.figures(df) for report, df in zip(reports.values(), results)]
        )
    )
    _write_summary(metrics_df, list(reports), path)
    return metrics_df.select("metric", "subject", "value")


def _format_error_line(error: Exception) -> str:
    reason = str(error).strip().partition("\n")[0]
    return f"ERROR {type(error).__name__}: {reason}"


def _format_highlights(highlights: DataFrame) -> str:
    """Format the highlights as tab-separated text with a header. Collects at most 24 rows (one per hour)."""
    table = [highlights.columns, *highlights.collect()]
    return "".join(
        "\t".join("null" if value is None else str(value) for value in row) + "\n"
        for row in table
    )


def _union_sections(sections: Sequence[DataFrame]) -> DataFrame:
    indexed_sections = [
        df.withColumn("section", F.lit(index)) for index, df in enumerate(sections)
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), indexed_sections
    )


def _write_summary(metrics_df: DataFrame, titles: Sequence[str], path: str) -> None:
    headings = metrics_df.sparkSession.tvf.posexplode(F.lit(titles)).toDF(
        "section", "line"
    )
    headings = headings.withColumns(
        {"is_heading": F.lit(True), "place": F.lit(None), "subject": F.lit(None)}
    )
    order_by = [
        "section",
        F.desc("is_heading"),
        F.asc_nulls_last("place"),
        F.asc_nulls_last("subject"),
    ]
    publish_text(
        headings.unionByName(metrics_df, allowMissingColumns=True), path, order_by
    )
