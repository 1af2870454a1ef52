"""Predicates and aggregate expressions for behaviour events."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.clock import has_valid_time
from shoptrail.schema import FUNNEL_STEPS


def is_action(*actions: str) -> Column:
    """Check whether the event's action exactly matches one of `actions`."""
    return F.col("action").isin(*actions)


def has_valid_fields(*columns: str) -> Column:
    """Check that all `columns` are non-null. If included, `timestamp` must also be in the years 1970 to 9999."""
    return reduce(
        and_,
        (
            has_valid_time() if name == "timestamp" else F.col(name).isNotNull()
            for name in columns
        ),
    )


def step_number(steps: Sequence[str] = FUNNEL_STEPS) -> Column:
    """Return the one-based position of the event's action in `steps`. Other and null actions rank last."""
    step_expr = F.when(is_action(steps[0]), 1)
    for position, step in enumerate(steps[1:], start=2):
        step_expr = step_expr.when(is_action(step), position)
    return step_expr.otherwise(len(steps) + 1)


def build_action_count_aggs(*actions: str) -> list[Column]:
    """Build one event count aggregate per action, aliased to its plural (e.g. clicks, buys)."""
    return [F.count_if(is_action(action)).alias(f"{action}s") for action in actions]


def build_sum_aggs(*columns: str) -> list[Column]:
    """Build one sum aggregate per column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in columns]
