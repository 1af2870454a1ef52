"""Path analysis of each user's actions on an item: ordered funnels, patterns and transitions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.clock import WEEK, period_number
from shoptrail.functions.evaluation import sort_prefix_hash
from shoptrail.functions.events import has_valid_fields, is_action, step_number
from shoptrail.operators.running import with_running_aggregates, time_slice
from shoptrail.operators.skew import apply_with_skew_handling
from shoptrail.schema import FUNNEL_STEPS, PATH_KEYS


def ordered_funnel(
    events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS, within: int = WEEK
) -> DataFrame:
    """For each step, count the paths and users that complete all steps up to it in order, `within` seconds of the first.

    Any first-step event can start a sequence, and other events may occur between its steps.
    """
    step_nums = range(1, len(steps) + 1)
    paths = apply_with_skew_handling(
        _select_step_events(events, steps),
        PATH_KEYS,
        partial(_reach, length=len(steps), within=within),
    )
    per_user = paths.groupBy("user_id").agg(
        *(
            F.count_if(F.col("reach") >= step_num).alias(f"paths_{step_num}")
            for step_num in step_nums
        )
    )
    totals = [
        F.struct(
            F.lit(step_num).alias("step"),
            F.lit(action).alias("action"),
            F.coalesce(F.sum(f"paths_{step_num}"), F.lit(0)).alias("paths"),
            F.count_if(F.col(f"paths_{step_num}") > 0).alias("users"),
        )
        for step_num, action in zip(step_nums, steps)
    ]
    return per_user.agg(F.array(*totals).alias("steps")).select(F.inline("steps"))


def action_path_patterns(
    events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Count paths and users per pattern of steps ordered by first occurrence, such as 'click>cart>buy'."""
    first_times = (
        events.filter(has_valid_fields(*PATH_KEYS, "timestamp") & is_action(*steps))
        .groupBy(*PATH_KEYS)
        .agg(
            *(
                F.min(F.when(is_action(step), F.col("timestamp"))).alias(f"first_{n}")
                for n, step in enumerate(steps)
            )
        )
    )
    first_occurrences = [
        F.struct(
            F.col(f"first_{n}").alias("time"),
            F.lit(n).alias("place"),
            F.when(F.col(f"first_{n}").isNotNull(), step).alias("action"),
        )
        for n, step in enumerate(steps)
    ]
    pattern = F.array_join(F.sort_array(F.array(*first_occurrences))["action"], ">")
    per_user = first_times.groupBy(pattern.alias("pattern"), "user_id").count()
    patterns = per_user.groupBy("pattern").agg(
        F.sum("count").alias("paths"), F.count("*").alias("users")
    )
    # The unpartitioned window is safe because the step count bounds the number of patterns: 64 for four steps.
    return patterns.withColumn(
        "share", F.col("paths") / F.sum("paths").over(Window.partitionBy())
    )


def action_transitions(
    events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Count transitions between consecutive steps of a path, with their `share` of all transitions from the source.

    A path's distinct events are ordered by timestamp and then by step. A null `action` marks the path's start.
    """
    step = F.col("step")

    def add_previous_step(rows: DataFrame, hot: bool) -> DataFrame:
        return with_running_aggregates(
            rows.distinct(),
            PATH_KEYS,
            ["timestamp", "step"],
            lasts={"before": step},
            slice_by=time_slice(hot),
        )

    counts = (
        apply_with_skew_handling(
            _select_step_events(events, steps), PATH_KEYS, add_previous_step
        )
        .groupBy("before", step)
        .count()
    )
    step_names = F.lit(list(steps))
    return counts.select(
        F.get(step_names, F.col("before") - 1).alias("action"),
        F.get(step_names, step - 1).alias("next_action"),
        F.col("count").alias("transitions"),
        (F.col("count") / F.sum("count").over(Window.partitionBy("before"))).alias(
            "share"
        ),
    )


def _reach(rows: DataFrame, hot: bool, length: int, within: int) -> DataFrame:
    """Return each path that enters the funnel, with the furthest step any of its sequences completes as `reach`."""
    step = F.col("step")
    timestamp = F.col("timestamp")
    start = F.col("start")
    keys = PATH_KEYS
    if hot:
        # A sequence is assigned to the period it starts in and ends no later than the next one, so a
        # window partition contains the distinct timestamps of at most two periods.
        period = period_number(timestamp, within)
        periods = F.when(step == 1, F.array(period)).otherwise(
            F.array(period - 1, period)
        )
        rows = rows.distinct().withColumn("period", F.explode(periods))
        keys = (*PATH_KEYS, "period")
    running_window = (
        Window.partitionBy("hash", *keys)
        .orderBy(timestamp, step)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    step_events = rows.withColumns(
        {"hash": sort_prefix_hash(keys), "start": F.when(step == 1, timestamp)}
    )
    for step_num in range(2, length + 1):
        # Of the sequences leading to an event, the latest to start has the most time left in the conversion window.
        latest_start = F.max(F.when(step == step_num - 1, start)).over(running_window)
        step_events = step_events.withColumn(
            "start", F.when(step == step_num, latest_start).otherwise(start)
        )
    return (
        step_events.filter(timestamp - start <= within)
        .groupBy(*PATH_KEYS)
        .agg(F.max(step).alias("reach"))
    )


def _select_step_events(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    valid_events = events.filter(
        has_valid_fields(*PATH_KEYS, "timestamp") & is_action(*steps)
    )
    return valid_events.select(
        *PATH_KEYS, "timestamp", step_number(steps).alias("step")
    )
