"""Archived CSV exports and access logs, played back as streams of files."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoptrail.incremental.deliveries import MaintainedResult
from shoptrail.sources.text_files import land_files
from shoptrail.streaming.batches import start_batch_query

# Opens a stream from a session, a folder and the number of files per batch.
StreamOpener = Callable[[SparkSession, str, int], DataFrame]


def replay_files(
    lines: DataFrame,
    open_stream: StreamOpener,
    target: MaintainedResult,
    batches: int = 3,
) -> DataFrame:
    """Unpack the lines that are new into an inbox in the target's folder, and stream them in about `batches`."""
    inbox = f"{target.folder}/inbox"
    files = land_files(lines, inbox)
    start_batch_query(
        open_stream(lines.sparkSession, inbox, math.ceil(files / batches)), target
    ).awaitTermination()
    return target.result()
