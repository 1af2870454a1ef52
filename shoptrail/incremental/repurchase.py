"""Incrementally updated repurchase rates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.analyses.repurchase import (
    MIN_REPURCHASE_BUYS,
    item_user_purchase_counts,
    with_repurchase_rate,
)
from shoptrail.functions.events import has_valid_fields, is_action
from shoptrail.incremental.deliveries import BackfillableResult
from shoptrail.incremental.messages import MessageDeduplicator
from shoptrail.schema import BUY
from shoptrail.sources.stored import CounterTable


class RepurchaseRates(BackfillableResult):
    """Maintain purchase counts per item and user, and buyer and repeat buyer counts per item.

    An item's counts change only on a user's first or second purchase, so each batch writes only
    the affected rows and never recounts all buyers of a popular item.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        keys = ["item_id string", "user_id string"]
        counters = ["total_buy_user", "repurchase_user"]
        self._seen = MessageDeduplicator(spark, f"{state_dir}/messages")
        self._buys = CounterTable(
            spark,
            f"{state_dir}/buys",
            keys,
            ["buy_times"],
            hashed=["item_id", "user_id"],
        )
        self._items = CounterTable(
            spark,
            f"{state_dir}/items",
            keys[:1],
            counters,
            hashed=["item_id"],
            derive=with_repurchase_rate,
        )

    def result(self) -> DataFrame:
        """Return the buyer count, repeat buyer count and repurchase rate for each purchased item."""
        return self._items.read()

    def _take_in_history(self, events: DataFrame, batch_id: int) -> None:
        """Backfill purchase counts from historical events."""
        self._seen.admit_none(batch_id)
        self._count(events, batch_id)

    def _take_in(self, messages: DataFrame, batch_id: int) -> None:
        """Deduplicate purchase messages and add the new ones to the counts."""
        self._count(
            self._seen.admit(messages.filter(is_action(BUY)), batch_id), batch_id
        )

    def _count(self, events: DataFrame, batch_id: int) -> None:
        def crossed_threshold(min_buys: int) -> Column:
            return (
                has_valid_fields("user_id")
                & (F.col("buy_times_before") < min_buys)
                & (F.col("buy_times") >= min_buys)
            ).cast("int")

        updated = self._buys.add(item_user_purchase_counts(events), batch_id)
        deltas = updated.withColumns(
            {
                "total_buy_user": crossed_threshold(1),
                "repurchase_user": crossed_threshold(MIN_REPURCHASE_BUYS),
            }
        )
        self._items.add(deltas, batch_id)
