"""Apply streaming micro-batches to an incremental result."""

import json

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoptrail.incremental.deliveries import MaintainedResult
from shoptrail.sources import filesystem


def start_batch_query(
    stream: DataFrame,
    target: MaintainedResult,
    interval: str | None = None,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to `target`, checkpointing in the target's folder by default.

    With a trigger `interval` such as '10 minutes' the query keeps running; otherwise it processes the
    available data and stops. On restart, Spark replays the uncommitted batch, which the target identifies
    by query ID and batch ID. The query fails if the checkpoint would cause missing or duplicate rows.
    """
    checkpoint = checkpoint or f"{target.folder}/checkpoint"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        source = f"stream {json.loads(filesystem.read_text(batch_df.sparkSession, f'{checkpoint}/metadata'))['id']}"
        latest_batch = target.latest_delivery()
        if latest_batch is None and batch_id > 0:
            raise ValueError(
                f"{checkpoint} has passed over files that {target.folder} never got"
            )
        if (
            latest_batch is not None
            and not latest_batch.startswith(source)
            and not target.recognises_repeats
        ):
            raise ValueError(
                f"{target.folder} was filled without {checkpoint}, and would count the same files again"
            )
        target.apply(batch_df, name=f"{source} batch {batch_id}")

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
