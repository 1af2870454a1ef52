"""Incremental event counts over the feed. Each message is counted once, in the date or hour of its event time."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analyses.counts import daily_counts, hourly_counts, with_conversion_rate
from shoptrail.functions.clock import seconds_to_date
from shoptrail.functions.events import has_valid_fields
from shoptrail.incremental.deliveries import MaintainedResult, BackfillableResult
from shoptrail.incremental.messages import MessageDeduplicator
from shoptrail.sources.stored import CounterTable


class DailyCounts(BackfillableResult):
    """Event counts by date, category and action, covering backfilled events and deduplicated feed messages."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        keys = ["event_date date", "category string", "action string"]
        self._seen = MessageDeduplicator(spark, f"{folder}/messages")
        self._counts = CounterTable(
            spark, f"{folder}/counts", keys, ["total_count"], date="event_date"
        )

    def result(self) -> DataFrame:
        """Return the counts for all dates."""
        return self._counts.read()

    def _take_in_history(self, events: DataFrame, delivery: int) -> None:
        """Backfill the counts from historical events."""
        self._seen.admit_none(delivery)
        self._counts.add(daily_counts(events), delivery)

    def _take_in(self, messages: DataFrame, delivery: int) -> None:
        """Deduplicate the messages and increment the counts for the affected dates."""
        self._counts.add(daily_counts(self._seen.admit(messages, delivery)), delivery)


class HourlyConversion(MaintainedResult):
    """Event, click and purchase counts and the conversion rate by clock hour and category."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        keys = ["event_date date", "hour_start bigint", "category string"]
        counters = ["event_count", "clicks", "buys"]
        self._seen = MessageDeduplicator(spark, f"{folder}/messages")
        self._hours = CounterTable(
            spark,
            f"{folder}/hours",
            keys,
            counters,
            date="event_date",
            derive=with_conversion_rate,
        )

    def result(self) -> DataFrame:
        """Return the counts and conversion rates for all hours."""
        return self._hours.read().drop("event_date")

    def _take_in(self, messages: DataFrame, delivery: int) -> None:
        """Deduplicate the messages and increment the counts for the affected hours."""
        new_messages = self._seen.admit(
            messages.filter(has_valid_fields("timestamp")), delivery
        )
        self._hours.add(
            hourly_counts(new_messages).withColumn(
                "event_date", seconds_to_date("hour_start")
            ),
            delivery,
        )
