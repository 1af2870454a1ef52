"""User-level analyses: profiles, recency and frequency scores, and burst detection."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.analyses.repurchase import MIN_REPURCHASE_BUYS
from shoptrail.functions.clock import MINUTE, day_to_date, event_day, period_number
from shoptrail.functions.events import has_valid_fields, is_action
from shoptrail.operators.narrowing import bloom_filter_rows
from shoptrail.operators.ranking import exact_quantiles
from shoptrail.operators.skew import apply_with_skew_handling
from shoptrail.schema import BUY, CLICK, FUNNEL_STEPS
from shoptrail.workspace import materialize

_SPANS_PER_PERIOD = 10


def user_profiles(events: DataFrame) -> DataFrame:
    """Build one profile per non-null user: action counts, repurchased items, active days and favourite category.

    The events are scanned once. Each user's facets are pre-aggregated across many tasks, and only their
    active dates are collected into an array.
    """
    action_counts = {
        f"{step}s": F.sum(F.when(is_action(step), F.col("events")).otherwise(0))
        for step in FUNNEL_STEPS
    }
    category_sort_key = F.when(
        has_valid_fields("category"), F.struct(-F.col("events"), "category")
    )
    profiles = (
        _count_user_facets(events.filter(has_valid_fields("user_id")))
        .groupBy("user_id")
        .agg(
            *(count.alias(name) for name, count in action_counts.items()),
            F.count_if(
                has_valid_fields("item_id") & (F.col("events") >= MIN_REPURCHASE_BUYS)
            ).alias("repurchased_items"),
            F.sort_array(F.collect_list("day")).alias("days"),
            F.min(category_sort_key)["category"].alias("top_category"),
        )
    )
    return profiles.select(
        "user_id",
        *action_counts,
        "repurchased_items",
        day_to_date(F.array_min("days")).alias("first_date"),
        day_to_date(F.array_max("days")).alias("last_date"),
        F.size("days").cast("bigint").alias("active_days"),
        _longest_streak(F.col("days")).alias("longest_streak"),
        "top_category",
    )


def _count_user_facets(events: DataFrame) -> DataFrame:
    """Count each user's events over two grouping sets: (day) and (action, clicked category, purchased item)."""
    day_keys = {"day": event_day().cast("int")}
    action_keys = {
        "action": F.col("action"),
        "category": F.when(is_action(CLICK), F.col("category")),
        "item_id": F.when(is_action(BUY), F.col("item_id")),
    }
    facets = (
        F.struct(
            *(
                facet.get(name, F.lit(None)).alias(name)
                for name in day_keys | action_keys
            )
        )
        for facet in (day_keys, action_keys)
    )
    facet_rows = events.select("user_id", F.inline(F.array(*facets)))
    return facet_rows.groupBy(*facet_rows.columns).agg(F.count("*").alias("events"))


def _longest_streak(days: Column) -> Column:
    """Return the length of the longest run of consecutive numbers in a sorted array of distinct `days`."""
    indices = F.sequence(F.lit(0), F.size(days))
    boundaries = F.filter(
        indices,
        lambda index: ~(F.get(days, index) - F.get(days, index - 1)).eqNullSafe(1),
    )
    lengths = F.zip_with(
        F.array_prepend(boundaries, 0), boundaries, lambda start, end: end - start
    )
    return F.array_max(lengths).cast("bigint")


def buyer_value_scores(events: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score buyers from 1 to `num_buckets` on recency and frequency; more recent or frequent buyers score higher.

    A score is one plus the number of exact quantile boundaries that the buyer's value exceeds, which
    avoids a global sort of the buyers. Equal values get equal scores.
    """
    buyers = materialize(
        events.filter(is_action(BUY) & has_valid_fields("user_id", "timestamp"))
        .groupBy("user_id")
        .agg(F.max("timestamp").alias("last_buy_time"), F.count("*").alias("buy_count"))
    )
    score_measures = {"recency_score": "last_buy_time", "frequency_score": "buy_count"}
    quantiles = {
        f"bound_{bucket}": Fraction(bucket, num_buckets)
        for bucket in range(1, num_buckets)
    }
    measure_values = buyers.unpivot(
        [], list(score_measures.values()), "measure", "value"
    )
    bounds = {
        row.measure: [row[name] for name in quantiles]
        for row in exact_quantiles(
            measure_values, "measure", "value", quantiles
        ).collect()
    }
    return buyers.withColumns(
        {
            score_col: sum(
                (
                    (F.col(measure) > bound).cast("int")
                    for bound in bounds.get(measure, [])
                ),
                F.lit(1),
            )
            for score_col, measure in score_measures.items()
        }
    )


def peak_activity(events: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Return each user's peak distinct event count over a sliding window of `window_seconds`.

    The result also includes the start of the earliest peak window and the user's total distinct events.
    """
    event_time = F.col("timestamp")
    event_period = period_number(event_time, window_seconds * _SPANS_PER_PERIOD)

    def compute_peaks(df: DataFrame, _is_skewed: bool) -> DataFrame:
        # Each window partition holds at most one row per second of its period and of the following `window_seconds`.
        per_second = df.distinct().groupBy("user_id", event_time).count()
        lookahead_window = (
            Window.partitionBy("user_id", "period")
            .orderBy(event_time)
            .rangeBetween(0, window_seconds - 1)
        )
        window_counts = per_second.select(
            "*", _explode_periods(window_seconds)
        ).withColumn("events", F.sum("count").over(lookahead_window))
        peak = F.max(F.struct("events", (-event_time).alias("earliness")))
        return (
            window_counts.filter(F.col("period") == event_period)
            .groupBy("user_id")
            .agg(
                peak["events"].alias("peak_events"),
                (-peak["earliness"]).alias("peak_start"),
                F.sum("count").alias("total_events"),
            )
        )

    valid_events = events.filter(has_valid_fields("user_id", "timestamp")).select(
        "user_id", "item_id", "action", event_time
    )
    return apply_with_skew_handling(valid_events, ["user_id"], compute_peaks)


def burst_users(
    events: DataFrame, min_events: int = 30, window_seconds: int = MINUTE
) -> DataFrame:
    """Return users with at least `min_events` distinct events in any sliding window of `window_seconds`.

    A simple count per period first filters out users who never reach the threshold even over a whole
    period, so only the remaining candidates' events need to be sorted.
    """
    valid_events = events.filter(has_valid_fields("user_id", "timestamp"))
    period_counts = (
        valid_events.select("user_id", _explode_periods(window_seconds))
        .groupBy("user_id", "period")
        .count()
    )
    candidate_users = materialize(
        period_counts.filter(F.col("count") >= min_events).select("user_id").distinct()
    )
    return peak_activity(
        bloom_filter_rows(valid_events, candidate_users), window_seconds
    ).filter(F.col("peak_events") >= min_events)


def _explode_periods(window_seconds: int) -> Column:
    """Emit a row per `period` in which a window containing the event can start: its own and possibly the previous one."""
    event_time = F.col("timestamp")
    period_seconds = window_seconds * _SPANS_PER_PERIOD
    return F.explode(
        F.sequence(
            period_number(event_time - (window_seconds - 1), period_seconds),
            period_number(event_time, period_seconds),
        )
    ).alias("period")
