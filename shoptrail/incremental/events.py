"""Table of all received events, deduplicated by message ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.clock import event_date
from shoptrail.incremental.deliveries import MaintainedResult
from shoptrail.incremental.messages import message_id_bucket
from shoptrail.operators.ranking import top_per_group
from shoptrail.schema import BEHAVIOR_COLUMNS, FEED_SCHEMA
from shoptrail.sources.stored import DatedTable, Journal
from shoptrail.workspace import materialize, release_materialized

_MESSAGE_RECEIPT_SCHEMA = "message_id bigint, received_at bigint"


class EventTable(MaintainedResult):
    """The earliest received record for each message, partitioned by `event_date`.

    If batches arrive out of `received_at` order, a stored record may be superseded by an earlier one. It is
    then tombstoned in the `overtaken` log and excluded from the result.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._events = DatedTable(
            spark, f"{folder}/events", f"{FEED_SCHEMA}, event_date date", "event_date"
        )
        self._stored = Journal(
            spark, f"{folder}/stored", _MESSAGE_RECEIPT_SCHEMA, slot=message_id_bucket()
        )
        self._overtaken = Journal(spark, f"{folder}/overtaken", _MESSAGE_RECEIPT_SCHEMA)

    def result(self) -> DataFrame:
        """Return all stored events, excluding superseded records."""
        events = self._events.read().drop("delivery")
        return events.join(
            self._overtaken.read(), ["message_id", "received_at"], "left_anti"
        )

    def _take_in(self, messages: DataFrame, delivery: int) -> None:
        """Store the earliest record seen for each message ID. A resent message may have a different event time."""
        receipts = self._stored.read(delivery, near=messages, on=["message_id"])
        earliest_receipts = receipts.groupBy("message_id").agg(
            F.min("received_at").alias("known_at")
        )
        deduplicated_df = top_per_group(
            messages, ["message_id"], ["received_at", *BEHAVIOR_COLUMNS], 1
        )
        is_earliest = F.coalesce(F.col("received_at") < F.col("known_at"), F.lit(True))
        new_df = materialize(
            deduplicated_df.join(earliest_receipts, "message_id", "left").filter(
                is_earliest
            )
        )
        self._events.write(new_df.withColumn("event_date", event_date()), delivery)
        self._stored.write(new_df, delivery)
        self._overtaken.write(
            new_df.select(
                "message_id", F.col("known_at").alias("received_at")
            ).dropna(),
            delivery,
        )
        release_materialized(new_df)
