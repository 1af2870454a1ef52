"""Incremental joins of purchases to clicks and cart events in the preceding hour, regardless of arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.analyses.purchases import cart_outcomes, match_clicks_to_buys
from shoptrail.functions.clock import HOUR, seconds_to_date, event_date
from shoptrail.functions.events import has_valid_fields, is_action
from shoptrail.incremental.deliveries import MaintainedResult
from shoptrail.incremental.messages import event_hour, expand_to_adjacent_hours
from shoptrail.schema import BUY, CART, CLICK, PATH_KEYS
from shoptrail.sources.stored import DatedTable, Journal, KeyedTable

_EVENTS_SCHEMA = (
    "user_id string, item_id string, action string, timestamp bigint, event_date date"
)
_MATCHES_SCHEMA = "user_id string, item_id string, click_time bigint, buy_time bigint, delay_seconds bigint, buy_date date"
_CARTS_SCHEMA = (
    "cart_date date, user_id string, item_id string, cart_time bigint, bought boolean"
)


class ClickMatches(MaintainedResult):
    """Match each click to the same user's purchases of that item within the following hour."""

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        self._events = Journal(
            spark, f"{state_dir}/events", _EVENTS_SCHEMA, "event_date", event_hour()
        )
        self._matches = DatedTable(
            spark, f"{state_dir}/matches", _MATCHES_SCHEMA, "buy_date"
        )

    def result(self) -> DataFrame:
        """Return all click-purchase pairs matched so far."""
        return self._matches.read().drop("buy_date", "delivery")

    def _take_in(self, messages: DataFrame, batch_id: int) -> None:
        """Append the pairs completed by this batch, so that each pair is written exactly once."""
        nearby_events = _store_and_load_path_events(
            self._events, messages, [CLICK, BUY], batch_id
        )
        clicks, buys = (
            nearby_events.filter(is_action(action))
            .select(*PATH_KEYS, "timestamp", "delivery")
            .toDF(*PATH_KEYS, f"{action}_time", f"{action}_delivery")
            for action in (CLICK, BUY)
        )
        pairs = match_clicks_to_buys(clicks, buys, HOUR).withColumn(
            "buy_date", seconds_to_date("buy_time")
        )
        self._matches.write(
            pairs.filter(F.greatest("click_delivery", "buy_delivery") == batch_id),
            batch_id,
        )


class AbandonedCarts(MaintainedResult):
    """Track cart events with no purchase within an hour. The state table stores all carts with a `bought` flag."""

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        self._events = Journal(
            spark, f"{state_dir}/events", _EVENTS_SCHEMA, "event_date", event_hour()
        )
        self._carts = KeyedTable(
            spark,
            f"{state_dir}/carts",
            _CARTS_SCHEMA,
            ["cart_date", *PATH_KEYS, "cart_time"],
            "cart_date",
        )

    def result(self) -> DataFrame:
        """Return the carts that have no matching purchase yet."""
        return self._carts.read().filter(~F.col("bought")).drop("cart_date", "bought")

    def _take_in(self, messages: DataFrame, batch_id: int) -> None:
        """Upsert the batch's new carts and any existing carts converted by its purchases."""
        nearby_events = _store_and_load_path_events(
            self._events, messages, [CART, BUY], batch_id
        )
        previous_outcomes = cart_outcomes(
            nearby_events.filter(F.col("delivery") < batch_id), HOUR
        )
        changed_outcomes = cart_outcomes(nearby_events, HOUR).exceptAll(
            previous_outcomes
        )
        self._carts.write(
            changed_outcomes.withColumn("cart_date", seconds_to_date("cart_time")),
            batch_id,
        )


def _store_and_load_path_events(
    event_log: Journal, messages: DataFrame, actions: Sequence[str], batch_id: int
) -> DataFrame:
    """Store new events for `actions` and return all events for their user-item keys in the same or adjacent hours."""
    valid_events = messages.filter(
        is_action(*actions) & has_valid_fields(*PATH_KEYS, "timestamp")
    )
    new_events = event_log.add(
        valid_events.select(
            *PATH_KEYS, "action", "timestamp", event_date().alias("event_date")
        ),
        batch_id,
    )
    return event_log.read(near=expand_to_adjacent_hours(new_events), on=PATH_KEYS)
