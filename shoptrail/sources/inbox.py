"""Streaming file source for landing directories."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from shoptrail.session import BATCH_BYTES

# By default, Spark ignores files more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader for files of any age under a directory. Backlogs are read in bounded micro-batches."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES.of(spark))
