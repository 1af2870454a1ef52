"""Read the live feed as a stream of Parquet files.

Arbitrarily late rows must be counted, so no watermark could ever evict Spark's state. These streams are
therefore stateless: state lives in the `shoptrail.incremental` tables, and each micro-batch reads only
the hours or keys it affects.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.incremental.deliveries import (
    DEFAULT_BATCH_COUNT,
    MaintainedResult,
    land_batches,
)
from shoptrail.schema import FEED_SCHEMA
from shoptrail.sources.inbox import file_stream_reader
from shoptrail.streaming.batches import start_batch_query


def read_feed(spark: SparkSession, inbox: str) -> DataFrame:
    """Return a streaming DataFrame of the feed messages arriving under `inbox`."""
    return file_stream_reader(spark).schema(FEED_SCHEMA).parquet(inbox)


def replay_feed(
    feed: DataFrame, target: MaintainedResult, batch_count: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    """Stream the new rows of a recorded feed into `target` and return the stored result.

    The rows are written to an inbox in the target's folder in `batch_count` batches. For each batch, the
    query resumes from its checkpoint and then stops, like a scheduled job.
    """
    inbox = f"{target.folder}/inbox"
    for _ in land_batches(feed, inbox, batch_count):
        start_batch_query(
            read_feed(feed.sparkSession, inbox), target
        ).awaitTermination()
    return target.result()
