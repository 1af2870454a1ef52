"""The events and the core analyses as temporary views, for those who would rather ask in SQL."""

from pyspark.sql import DataFrame

from shoptrail.analyses import counts, funnel, repurchase, retention
from shoptrail.functions.clock import UTC
from shoptrail.sources.results import publish_csv

EVENTS_VIEW = "behavior_events"


def register_events(events: DataFrame, name: str = EVENTS_VIEW) -> DataFrame:
    """Offer `events` as the view `name`, in place of any earlier one, and return that view."""
    events.createOrReplaceTempView(name)
    return events.sparkSession.table(name)


def register_analyses(events: DataFrame, time_zone: str = UTC) -> list[str]:
    """Offer the events, the core analyses and their intermediate steps as views, reading nothing yet."""
    paths = funnel.behavior_path(events, lazy=True)
    funnel_users = funnel.funnel_users(events)
    views = {
        EVENTS_VIEW: events,
        "action_totals": counts.action_totals(events),
        "category_clicks": counts.category_clicks(events),
        "hourly_activity": counts.hourly_activity(events, time_zone),
        "top_buyers": counts.top_buyers(events),
        "behavior_path": paths,
        "funnel_flags": funnel.funnel_flags(paths),
        "funnel_users": funnel_users,
        "funnel_conversion": funnel.funnel_conversion(funnel_users),
        "item_user_buys": repurchase.item_user_purchase_counts(events),
        "item_repurchase": repurchase.item_repurchase(events),
        "user_active_days": retention.user_active_days(events, time_zone),
        "previous_active_date": retention.previous_active_date(events, time_zone),
        "day2_retention": retention.day2_retention(events, time_zone),
    }
    for name, rows in views.items():
        rows.createOrReplaceTempView(name)
    return list(views)


def export_statement(
    events: DataFrame, statement: str, path: str, time_zone: str = UTC
) -> DataFrame:
    """Publish the whole result of `statement` over those views, in its order, as the CSV folder `path`."""
    register_analyses(events, time_zone)
    return publish_csv(events.sparkSession.sql(statement), path)
