"""Publish results as CSV directories, Parquet tables and text files. Each write overwrites the previous output."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail.sources import filesystem
from shoptrail.workspace import scratch_path

# RFC 4180 quoting without trimming, so any string round-trips unchanged.
_RESULT_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The default is NUL, which would be dropped when it precedes a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def publish_csv(
    df: DataFrame, path: str, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Write `df` as CSV with a header and read it back to avoid recomputation downstream.

    Rows are sorted by `order_by` across part files in file name order. Nulls are written as empty
    fields and empty strings as a pair of quotes.
    """
    (df.orderBy(*order_by) if order_by else df).write.mode("overwrite").options(
        **_RESULT_CSV_OPTIONS
    ).csv(path)
    return read_result_csv(df.sparkSession, path, df.schema)


def read_result_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV directory written by `publish_csv`."""
    # Empty fields are always read as null; a unique null marker stops quoted empty strings from becoming null too.
    null_marker = uuid.uuid4().hex
    return (
        spark.read.schema(schema)
        .options(multiLine=True, nullValue=null_marker, **_RESULT_CSV_OPTIONS)
        .csv(path)
    )


def publish_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as a Parquet table and read it back.

    Rows are rebalanced by the partition columns, so small partitions get one file and large ones get several.
    """
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def publish_text(lines: DataFrame, path: str, order_by: Sequence[Column | str]) -> None:
    """Write the `line` column of a summary, sorted by `order_by`, to a single UTF-8 file at `path`."""
    spark = lines.sparkSession
    staging_path = scratch_path(spark)
    lines.repartition(1).sortWithinPartitions(*order_by).select("line").write.text(
        staging_path
    )
    (part_file,) = filesystem.glob(spark, f"{staging_path}/part-*")
    filesystem.copy_file(spark, part_file, path)
