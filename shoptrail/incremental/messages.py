"""Message deduplication and helpers for looking up stored events in adjacent hours."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.clock import (
    HOUR,
    local_epoch_seconds,
    event_date,
    period_number,
)
from shoptrail.functions.events import has_valid_fields
from shoptrail.schema import MESSAGE_COLUMNS, MESSAGE_SCHEMA
from shoptrail.session import empty_dataframe
from shoptrail.sources.stored import Journal

# Log2 of the message ID bucket size. IDs increase over time, so lookups skip old buckets.
_ID_BLOCK_BITS = 12


class MessageDeduplicator:
    """Deduplicate messages across batches, no matter how late a duplicate arrives.

    Each lookup reads only the message's event hour, or its ID bucket if the timestamp is invalid.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        bucket = F.coalesce(event_hour(), message_id_bucket())
        self._journal = Journal(
            spark, path, f"{MESSAGE_SCHEMA}, event_date date", "event_date", bucket
        )

    def admit(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Record the messages and return those not seen in an earlier batch."""
        # Dropping received_at makes redelivered messages exact duplicates.
        return self._journal.add(
            messages.select(*MESSAGE_COLUMNS, event_date().alias("event_date")),
            batch_id,
        )

    def admit_none(self, batch_id: int) -> None:
        """Record a batch with no messages, such as a backfill."""
        self.admit(empty_dataframe(self._spark, MESSAGE_SCHEMA), batch_id)


def event_hour() -> Column:
    """Return the event time in whole hours since the epoch, or null if the timestamp is invalid."""
    return period_number(local_epoch_seconds(), HOUR)


def message_id_bucket() -> Column:
    """Return the bucket number for the message ID."""
    return F.shiftright("message_id", _ID_BLOCK_BITS)


def expand_to_adjacent_hours(events: DataFrame) -> DataFrame:
    """Explode each event into rows shifted by -1, 0 and +1 hours, and recompute event_date."""
    shifted = events.withColumn(
        "timestamp",
        F.explode(F.array(*(F.col("timestamp") + n * HOUR for n in (-1, 0, 1)))),
    )
    return shifted.filter(has_valid_fields("timestamp")).withColumn(
        "event_date", event_date()
    )
