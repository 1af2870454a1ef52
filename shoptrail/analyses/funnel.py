"""Positional funnel analysis.

A path is one user's events on one item, ordered by timestamp (nulls first) and then by funnel step.
An event is a hit if it has the k-th step's action and is at position k of its path, regardless of
earlier events. Every event occupies a position, including duplicates and actions outside the funnel.
For a funnel that enforces step order, see `paths.ordered_funnel`.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.evaluation import sort_prefix_hash
from shoptrail.functions.events import has_valid_fields, is_action, step_number
from shoptrail.functions.ratios import percent
from shoptrail.operators.ranking import top_per_group
from shoptrail.operators.running import with_running_aggregates, repeat_rows, time_slice
from shoptrail.operators.skew import apply_with_skew_handling
from shoptrail.schema import FUNNEL_STEPS, PATH_KEYS


def behavior_path(
    events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS, lazy: bool = False
) -> DataFrame:
    """Return each event with its 1-based position in its path as `action_order`.

    If `lazy`, skip the upfront skew detection scan and treat every path as a hot key, which is more expensive.
    """
    columns = [*PATH_KEYS, "action", "timestamp"]
    order = ["timestamp", step_number(steps), F.asc_nulls_last("action")]

    def add_action_order(rows: DataFrame, hot: bool) -> DataFrame:
        if not hot:
            path_window = Window.partitionBy(
                sort_prefix_hash(PATH_KEYS), *PATH_KEYS
            ).orderBy(*order)
            return rows.withColumn("action_order", F.row_number().over(path_window))
        # Collapse duplicates so that a time slice has at most one row per second and action.
        event_counts = rows.groupBy(*columns).count()
        with_offsets = with_running_aggregates(
            event_counts,
            PATH_KEYS,
            order,
            sums={"earlier": F.col("count")},
            slice_by=time_slice(hot),
        )
        position = (F.col("earlier") + F.col("copy") + 1).cast("int")
        return repeat_rows(with_offsets, "count", "copy").select(
            *columns, position.alias("action_order")
        )

    return (
        add_action_order(events, hot=True)
        if lazy
        else apply_with_skew_handling(
            events.select(*columns), PATH_KEYS, add_action_order
        )
    )


def funnel_flags(paths: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Filter `behavior_path` output to funnel events and set `is_valid_funnel` to 1 for hits and 0 otherwise."""
    is_hit = (F.col("action_order") == step_number(steps)).cast("int")
    return paths.filter(is_action(*steps)).select(
        *PATH_KEYS, "action", is_hit.alias("is_valid_funnel")
    )


def funnel_users(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Count distinct users with a hit on each step, as one row with a `<step>_user` column per step."""
    return _count_step_users(
        _hits(events, steps, ["timestamp", "step"]), [], get_step_user_columns(steps)
    )


def funnel_conversion(
    user_counts: DataFrame, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Compute step-to-step and overall conversion percentages from the output of `funnel_users`."""
    rates = [
        percent(f"{step}_user", f"{previous}_user").alias(f"{previous}_to_{step}")
        for previous, step in pairwise(steps)
    ]
    return user_counts.select(*rates, _overall_conversion(steps))


def funnel_by_category(
    events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Count funnel users for every category, attributing each hit to its event's category.

    Paths span categories. Within a path, the category is only used as a sort tiebreaker.
    """
    hits = _hits(events, steps, ["timestamp", "step", F.asc_nulls_last("category")])
    all_categories = events.select("category").distinct()
    user_counts = _count_step_users(
        hits.unionByName(all_categories, allowMissingColumns=True),
        ["category"],
        get_step_user_columns(steps),
    )
    return user_counts.select("*", _overall_conversion(steps))


def funnel_steps(
    log: DataFrame,
    steps: Sequence[str],
    *,
    user: Column,
    item: Column,
    action: Column,
    order: Sequence[Column],
) -> DataFrame:
    """Compute the funnel for any event log, with one row per step: step, action, users and step_rate.

    `user`, `item` and `action` select the corresponding columns of the log. Paths are sorted by the
    `order` expressions, ascending with nulls first, and then by step.
    """
    sort_keys = {f"order_{index}": value for index, value in enumerate(order)}
    mapping = {"user_id": user, "item_id": item, "action": action} | sort_keys
    events = log.select(*(value.alias(name) for name, value in mapping.items()))
    count_columns = [f"users_{index}" for index in range(len(steps))]
    rates = [
        F.lit(None).cast("double"),
        *(percent(current, previous) for previous, current in pairwise(count_columns)),
    ]
    rows = [
        F.struct(
            F.lit(step_num).alias("step"),
            F.lit(step).alias("action"),
            F.col(name).alias("users"),
            rate.alias("step_rate"),
        )
        for step_num, (step, name, rate) in enumerate(
            zip(steps, count_columns, rates), start=1
        )
    ]
    return _count_step_users(
        _hits(events, steps, [*sort_keys, "step"]), [], count_columns
    ).select(F.inline(F.array(*rows)))


def get_step_user_columns(steps: Sequence[str] = FUNNEL_STEPS) -> list[str]:
    """Return the name of the user count column for each step."""
    return [f"{step}_user" for step in steps]


def _hits(
    events: DataFrame, steps: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return hits for known users. Hits only occur at a path's start, so long paths are truncated before the shuffle."""
    if not steps or len(set(steps)) < len(steps):
        raise ValueError(
            f"a funnel needs one or more different steps, not {list(steps)}"
        )
    numbered = events.filter(has_valid_fields("user_id")).withColumn(
        "step", step_number(steps)
    )
    first_events = top_per_group(
        numbered,
        [sort_prefix_hash(PATH_KEYS), *PATH_KEYS],
        order,
        len(steps),
        "position",
    )
    return first_events.filter(F.col("position") == F.col("step"))


def _count_step_users(
    hits: DataFrame, keys: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Count distinct users per step, using one bitmask per user instead of one distinct count per step."""
    step_masks = hits.groupBy(*keys, "user_id").agg(
        F.expr("bit_or(shiftleft(1L, step - 1))").alias("steps")
    )
    return step_masks.groupBy(*keys).agg(
        *(
            F.count_if(F.bit_get("steps", F.lit(bit)) == 1).alias(name)
            for bit, name in enumerate(count_columns)
        )
    )


def _overall_conversion(steps: Sequence[str]) -> Column:
    return percent(f"{steps[-1]}_user", f"{steps[0]}_user").alias("overall_conversion")
