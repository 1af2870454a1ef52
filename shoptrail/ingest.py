"""Ingest raw lines into a date-partitioned table and quarantine malformed lines.

Both tables are written in one pass, under `ingested` in the output directory. `table=accepted` holds typed
rows, partitioned by date. `table=quarantine` holds rejected lines with their raw text and status. Every row
keeps its source file, line number and content hash as a deduplication key, so loads are incremental
and idempotent.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.schema import BEHAVIOR_COLUMNS
from shoptrail.sources import access_logs, behavior_csv, filesystem
from shoptrail.sources.text_files import (
    LINE_KEY_COLUMNS,
    prune_to_matching_files,
    filter_unseen_lines,
    with_line_hash,
)


def ingest_behavior_lines(
    lines: DataFrame, output_dir: str, columns: Sequence[str] = BEHAVIOR_COLUMNS
) -> DataFrame:
    """Ingest CSV lines with the given `columns`, partitioned by event_date; return each line's ID, status and event."""
    validate = partial(
        behavior_csv.validate_lines, layout=behavior_csv.build_column_layout(columns)
    )
    return _ingest(lines, validate, BEHAVIOR_COLUMNS, "event_date", output_dir)


def ingest_access_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Ingest access log lines, partitioned by request_date; return each line's ID, status and request columns."""
    return _ingest(
        lines,
        access_logs.validate_lines,
        access_logs.REQUEST_COLUMNS,
        "request_date",
        output_dir,
    )


def _ingest(
    lines: DataFrame,
    validate: Callable[[DataFrame], DataFrame],
    columns: Sequence[str],
    date_column: str,
    output_dir: str,
) -> DataFrame:
    """Append lines not already in either table, then reconcile the input and stored row counts."""
    spark = lines.sparkSession
    path = f"{output_dir}/ingested"
    is_valid = F.col("status") == "ok"
    lines = with_line_hash(lines)
    is_first_load = not filesystem.exists(spark, path)
    routing_columns = {
        "table": F.when(is_valid, "accepted").otherwise("quarantine"),
        "line": F.when(~is_valid, F.col("line")),
    }
    reader = spark.read.schema(validate(lines).withColumns(routing_columns).schema)

    new_lines = (
        lines if is_first_load else filter_unseen_lines(lines, reader.parquet(path))
    )
    routed_lines = (
        validate(new_lines)
        .withColumns(routing_columns)
        .hint("rebalance", "table", date_column)
    )
    routed_lines.write.mode("append").partitionBy("table", date_column).parquet(path)

    stored_lines = reader.parquet(path)
    if not is_first_load:
        stored_lines = (
            prune_to_matching_files(stored_lines, lines)
            .drop("line_id")
            .join(lines.drop("line"), LINE_KEY_COLUMNS)
        )
    input_count = lines.count()
    stored_count = stored_lines.count()
    if input_count != stored_count:
        raise RuntimeError(
            f"read {input_count} lines, but {output_dir} holds {stored_count} of them"
        )
    return stored_lines.select("line_id", "status", *columns, date_column)
