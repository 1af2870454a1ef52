"""Registries of runnable jobs and incrementally updated results, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoptrail.incremental.categories import CategoryHistory
from shoptrail.incremental.counts import DailyCounts, HourlyConversion
from shoptrail.incremental.deliveries import MaintainedResult
from shoptrail.incremental.events import EventTable
from shoptrail.incremental.funnel import FunnelUsers
from shoptrail.incremental.hot_items import HotItems
from shoptrail.incremental.purchases import AbandonedCarts, ClickMatches
from shoptrail.incremental.repurchase import RepurchaseRates
from shoptrail.incremental.retention import Retention
from shoptrail.incremental.sessions import Sessions
from shoptrail.incremental.totals import FeedHealth
from shoptrail.plans import (
    catalogue,
    conversion,
    core,
    customers,
    loading,
    predictions,
    updates,
    web,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        core,
        loading,
        conversion,
        customers,
        catalogue,
        web,
        updates,
        predictions,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

INCREMENTAL_RESULTS: dict[str, Callable[[SparkSession, str], MaintainedResult]] = {
    "events": EventTable,
    "daily_counts": DailyCounts,
    "hourly_conversion": HourlyConversion,
    "hot_items": HotItems,
    "funnel_users": FunnelUsers,
    "click_matches": ClickMatches,
    "abandoned_carts": AbandonedCarts,
    "repurchase": RepurchaseRates,
    "retention": Retention,
    "sessions": Sessions,
    "category_history": CategoryHistory,
    "feed_health": FeedHealth,
}
