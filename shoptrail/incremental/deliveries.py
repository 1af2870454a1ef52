"""Base classes and helpers for applying input batches ("deliveries") to a persisted result in sequence."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.schema import FEED_SCHEMA
from shoptrail.sources import filesystem

# Default number of batches to split a recorded feed's new rows into.
DEFAULT_BATCH_COUNT = 3


class MaintainedResult(ABC):
    """A result persisted in its own `folder`, with a log of started and committed batches."""

    # Whether rows are deduplicated against earlier batches, making any input safe to replay.
    recognises_repeats = True

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self.folder = spark, folder

    def apply(self, batch_df: DataFrame, *, name: str | None = None) -> None:
        """Process `batch_df` as the next batch, skipping it if it is the latest batch and already committed.

        `name` must uniquely identify these rows and defaults to their checksum. An interrupted batch
        must be retried before any other is accepted.
        """
        name = (
            name
            or f"rows {batch_df.agg(_checksum(F.hash(*batch_df.columns))).first()[0]}"
        )
        if (batch_id := self._begin(name)) is not None:
            self._take_in(batch_df, batch_id)
            self._finish(batch_id)

    def latest_delivery(self) -> str | None:
        """Return the name of the most recently started batch, if any."""
        batch_count = filesystem.count_sequential_paths(self._spark, self._entry)
        return (
            filesystem.read_text(self._spark, self._entry(batch_count - 1))
            if batch_count
            else None
        )

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the currently stored result."""

    @abstractmethod
    def _take_in(self, messages: DataFrame, delivery: int) -> None:
        """Process a batch, writing to each table once. Must be idempotent to allow a retry after any failure."""

    def _begin(self, name: str) -> int | None:
        """Log the batch as started and return its ID, or None if it is already committed."""
        batch_count = filesystem.count_sequential_paths(self._spark, self._entry)
        latest_name = self.latest_delivery()
        is_uncommitted = batch_count > 0 and not self._is_finished(batch_count - 1)
        if name == latest_name:
            return batch_count - 1 if is_uncommitted else None
        if is_uncommitted:
            raise ValueError(
                f"the delivery '{latest_name}' stopped midway and must be repeated before '{name}'"
            )
        filesystem.write_text_if_absent(self._spark, self._entry(batch_count), name)
        return batch_count

    def _finish(self, batch_id: int) -> None:
        filesystem.write_text(self._spark, f"{self._entry(batch_id)}.finished", "")

    def _is_finished(self, batch_id: int) -> bool:
        return filesystem.exists(self._spark, f"{self._entry(batch_id)}.finished")

    def _entry(self, batch_id: int) -> str:
        return f"{self.folder}/deliveries/{batch_id}"


class BackfillableResult(MaintainedResult):
    """An incremental result that can be backfilled with events that predate the feed."""

    def load_history(self, events: DataFrame) -> None:
        """Backfill historical events, including duplicate rows, as the first batch unless already loaded.

        A rerun only checks the row count and does not reload the events. A different count is rejected
        because historical rows have no IDs to identify the new ones.
        """
        name = f"history of {events.count()} events"
        if self._is_finished(0):
            if (
                first_batch := filesystem.read_text(self._spark, self._entry(0))
            ) != name:
                raise ValueError(
                    f"a {name} cannot be loaded after the first delivery, '{first_batch}'; use a new folder"
                )
        else:
            self._take_in_history(events, self._begin(name))
            self._finish(0)

    @abstractmethod
    def _take_in_history(self, events: DataFrame, delivery: int) -> None:
        """Backfill the tables, with the same write guarantees as `_take_in`."""


def apply_feed(
    target: MaintainedResult, feed: DataFrame, batch_count: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    """Apply a recorded feed's new rows to `target` in `batch_count` batches and return the stored result."""
    inbox = f"{target.folder}/inbox"
    for batch_id in land_batches(feed, inbox, batch_count):
        target.apply(
            feed.sparkSession.read.schema(FEED_SCHEMA).parquet(f"{inbox}/{batch_id}"),
            name=f"inbox {batch_id}",
        )
    return target.result()


def land_batches(
    feed: DataFrame, inbox: str, batch_count: int = DEFAULT_BATCH_COUNT
) -> Iterator[int]:
    """Write the feed rows missing from `inbox` to `batch_count` new numbered folders, one at a time.

    Yield each batch ID once its folder is written. The last ID from a previous run is yielded first,
    since that run may have stopped before processing it.
    """
    spark = feed.sparkSession
    landed_count = filesystem.count_sequential_paths(
        spark, lambda batch_id: f"{inbox}/{batch_id}"
    )
    if landed_count:
        yield landed_count - 1
        feed = _exclude_landed_rows(
            feed,
            spark.read.schema(FEED_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(inbox),
        )
    for batch_id, messages in enumerate(
        split_into_batches(feed, batch_count), start=landed_count
    ):
        filesystem.create_folder_if_absent(
            spark, f"{inbox}/{batch_id}", messages.write.parquet
        )
        yield batch_id


def split_into_batches(
    feed: DataFrame, batch_count: int = DEFAULT_BATCH_COUNT
) -> list[DataFrame]:
    """Split the feed into `batch_count` equal `received_at` ranges, earliest first. Return [] for an empty feed."""
    received_at = F.col("received_at")
    min_time, max_time = feed.agg(F.min(received_at), F.max(received_at)).first()
    if min_time is None:
        return []
    boundaries = [
        min_time + (max_time + 1 - min_time) * i // batch_count
        for i in range(batch_count + 1)
    ]
    return [
        feed.filter(received_at.between(start, end - 1))
        for start, end in pairwise(boundaries)
    ]


def _exclude_landed_rows(feed: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Return rows not yet landed. Compare full rows only if the feed changed at or before the high-water mark."""
    received_at = F.col("received_at")
    checksum = _checksum(F.hash("message_id", "received_at"))
    high_water_mark, landed_checksum = landed_df.agg(
        F.max(received_at), checksum
    ).first()
    if (
        high_water_mark is not None
        and feed.filter(received_at <= high_water_mark).agg(checksum).first()[0]
        == landed_checksum
    ):
        return feed.filter(received_at > high_water_mark)
    return feed.select(*landed_df.columns).exceptAll(landed_df)


def _checksum(row_hash: Column) -> Column:
    return F.concat_ws(" ", F.count("*"), F.sum(row_hash))
