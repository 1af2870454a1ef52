"""Key metrics from the core analyses in a common schema.

Each function converts an analysis result into (metric, subject, value) rows. The `line` column holds
the formatted text for the summary, and `place` is its sort key within the metric.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.analyses.counts import conversion_rate
from shoptrail.analyses.repurchase import top_repurchased_items
from shoptrail.analyses.retention import latest_retention
from shoptrail.analyses.web_traffic import top_videos
from shoptrail.schema import FUNNEL_STEPS


def conversion_figures(totals: DataFrame) -> DataFrame:
    """Build the metric row for purchases as a percentage of clicks."""
    rate_col = "purchase_conversion_rate"
    format_args = ("buys over clicks: %s", _format_percent(rate_col))
    return _build_metric_rows(
        conversion_rate(totals),
        "conversion",
        F.lit(None),
        rate_col,
        F.lit(0),
        *format_args,
    )


def category_figures(clicks: DataFrame) -> DataFrame:
    """Build metric rows for clicks per category, ranked by descending click count."""
    count_col = "click_count"
    return _build_metric_rows(
        clicks,
        "category_clicks",
        F.col("category"),
        count_col,
        -F.col(count_col),
        "%s: %s",
        "category",
        count_col,
    )


def hour_figures(hours: DataFrame) -> DataFrame:
    """Build metric rows for event counts per hour of the day."""
    count_col = "total_behavior_count"
    return _build_metric_rows(
        hours,
        "hourly_events",
        F.col("hour"),
        count_col,
        F.col("hour").isNotNull(),
        "%s: %s",
        "hour",
        count_col,
    )


def buyer_figures(buyers: DataFrame) -> DataFrame:
    """Build metric rows for the purchase counts of the top buyers."""
    count_col = "buy_count"
    return _build_metric_rows(
        buyers,
        "top_buyer",
        F.col("user_id"),
        count_col,
        -F.col(count_col),
        "%s: %s",
        "user_id",
        count_col,
    )


def funnel_figures(conversion: DataFrame) -> DataFrame:
    """Build metric rows for the step-to-step and overall funnel conversion rates."""
    rate_cols = {
        to_step: f"{from_step}_to_{to_step}"
        for from_step, to_step in pairwise(FUNNEL_STEPS)
    }
    rate_cols["overall"] = "overall_conversion"
    rate_structs = [
        F.struct(F.lit(index), F.lit(step), F.lit(name), F.col(name).alias("rate"))
        for index, (step, name) in enumerate(rate_cols.items())
    ]
    step_rates = conversion.select(F.inline(F.array(*rate_structs))).toDF(
        "place", "step", "name", "rate"
    )
    return _build_metric_rows(
        step_rates,
        "funnel",
        F.col("step"),
        "rate",
        F.col("place"),
        "%s: %s",
        "name",
        _format_percent("rate"),
    )


def repurchase_figures(items: DataFrame) -> DataFrame:
    """Build metric rows for the ten highest repurchase rates, including buyer counts."""
    rate_col = "repurchase_rate"
    format_args = (
        "%s: %s (%s of %s buyers)",
        "item_id",
        _format_percent(rate_col),
        "repurchase_user",
        "total_buy_user",
    )
    return _build_metric_rows(
        top_repurchased_items(items),
        "repurchase",
        F.col("item_id"),
        rate_col,
        F.col("rank"),
        *format_args,
    )


def retention_figures(dates: DataFrame) -> DataFrame:
    """Build metric rows for the retention rates of the ten latest dates, including user counts."""
    date_col = "active_date"
    rate_col = "day2_retention_rate"
    format_args = (
        "%s: %s (%s of %s active users)",
        date_col,
        _format_percent(rate_col),
        "retained_user",
        "current_active_user",
    )
    return _build_metric_rows(
        latest_retention(dates),
        "retention",
        F.col(date_col),
        rate_col,
        -F.unix_date(date_col),
        *format_args,
    )


def video_figures(videos: DataFrame) -> DataFrame:
    """Build metric rows for the request counts of the ten most requested videos."""
    format_args = ("%s: %s requests", "video_id", "request_count")
    return _build_metric_rows(
        top_videos(videos),
        "top_video",
        F.col("video_id"),
        "request_count",
        F.col("rank"),
        *format_args,
    )


def _format_percent(rate_col: str) -> Column:
    return F.coalesce(
        F.concat(F.col(rate_col).cast("string"), F.lit("%")), F.lit("n/a")
    )


def _build_metric_rows(
    df: DataFrame,
    metric: str,
    subject: Column,
    value_col: str,
    sort_key: Column,
    template: str,
    *template_args: Column | str,
) -> DataFrame:
    template_cols = (
        F.col(arg).cast("string") if isinstance(arg, str) else arg
        for arg in template_args
    )
    return df.select(
        F.lit(metric).alias("metric"),
        subject.cast("string").alias("subject"),
        F.col(value_col).cast("double").alias("value"),
        sort_key.cast("bigint").alias("place"),
        F.format_string(f"  {template}", *template_cols).alias("line"),
    )
