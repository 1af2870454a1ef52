"""Read behaviour events from CSV exports with permissive parsing, header alignment or strict validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions import csv_fields
from shoptrail.functions.clock import event_date
from shoptrail.functions.evaluation import evaluate_once
from shoptrail.functions.events import has_valid_fields, is_action
from shoptrail.operators.skew import SaltedRows
from shoptrail.schema import BEHAVIOR_COLUMNS, FUNNEL_STEPS
from shoptrail.sources.inbox import file_stream_reader
from shoptrail.workspace import materialize


def read_behavior_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = BEHAVIOR_COLUMNS,
    drop_headers: bool = False,
) -> DataFrame:
    """Read events from the CSV files under `path`, using `columns` as the field order.

    Parsing is permissive: blank lines are skipped, extra fields are ignored, and empty, missing or
    unparseable values become null. Header lines are treated as data unless `drop_headers` is set.
    """
    return _parse_lines(
        spark.read.schema("line string").text(path, recursiveFileLookup=True),
        columns,
        drop_headers,
    )


def stream_behavior_csv(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    columns: Sequence[str] = BEHAVIOR_COLUMNS,
) -> DataFrame:
    """Stream events from CSV files as they arrive under `path`, parsed as in `read_behavior_csv`."""
    return _parse_lines(
        file_stream_reader(spark, files_per_batch).schema("line string").text(path),
        columns,
        drop_headers=False,
    )


def build_column_layout(columns: Sequence[str] = BEHAVIOR_COLUMNS) -> Column:
    """Build a column layout: an array holding the index of each event column in `columns`."""
    if sorted(columns) != sorted(BEHAVIOR_COLUMNS):
        raise ValueError(
            f"columns must be {', '.join(BEHAVIOR_COLUMNS)} in some order, not {', '.join(columns)}"
        )
    return F.lit([columns.index(name) for name in BEHAVIOR_COLUMNS])


def header_layout(line: Column) -> Column:
    """Return the column layout defined by `line`, or null if it is not a header."""
    fields = F.split(F.replace(line, F.lit('"')), ",")
    layout = F.array(
        *(F.array_position(fields, name).cast("int") - 1 for name in BEHAVIOR_COLUMNS)
    )
    return F.when(csv_fields.is_header(line, fields), layout)


def align_by_header(lines: DataFrame) -> DataFrame:
    """Parse numbered CSV lines into events, keeping their file_name.

    A header on a file's first line defines that file's column order. All header and blank lines
    are dropped. The lookup side of the join holds only files with a non-default column order.
    """
    line, fields = F.col("line"), F.col("fields")
    first_lines = lines.filter(F.col("line_no") == 1).withColumn(
        "layout", header_layout(line)
    )
    reordered_headers = first_lines.filter(F.col("layout") != build_column_layout())
    layouts = materialize(
        reordered_headers.groupBy("file_name").agg(
            F.min_by("layout", "line_id").alias("layout")
        )
    )
    return (
        SaltedRows(lines, ["file_name"])
        .join(layouts, "left")
        .withColumn("fields", evaluate_once(csv_fields.split_fields(line)))
        .filter(~csv_fields.is_blank(line) & ~csv_fields.is_header(line, fields))
        .select(
            "file_name",
            *_event_columns(fields, F.coalesce("layout", build_column_layout())),
        )
    )


def validate_lines(lines: DataFrame, layout: Column) -> DataFrame:
    """Parse CSV lines using `layout`, adding the event columns, a status and, for 'ok' rows, an event_date.

    An invalid row's status is its first failed check: blank, malformed, header, missing_id, bad_action, bad_timestamp.
    """
    line, fields = F.col("line"), F.col("fields")
    status = (
        F.when(csv_fields.is_blank(line), "blank")
        .when(~csv_fields.is_well_formed(line), "malformed")
        .when(csv_fields.is_header(line, fields), "header")
        .when(~has_valid_fields("user_id", "item_id"), "missing_id")
        .when(~(has_valid_fields("action") & is_action(*FUNNEL_STEPS)), "bad_action")
        .when(event_date().isNull(), "bad_timestamp")
        .otherwise("ok")
    )
    return (
        lines.withColumn("fields", evaluate_once(csv_fields.split_fields(line)))
        .select("*", *_event_columns(fields, layout))
        .withColumn("status", evaluate_once(status))
        .withColumn("event_date", F.when(F.col("status") == "ok", event_date()))
        .drop("fields")
    )


def _parse_lines(
    lines: DataFrame, columns: Sequence[str], drop_headers: bool
) -> DataFrame:
    """Parse lines into events. Spark's CSV reader is avoided because it skips lines with only control characters."""
    line, fields = F.col("line"), F.col("fields")
    df = lines.filter(~csv_fields.is_blank(line)).withColumn(
        "fields", evaluate_once(csv_fields.split_fields(line))
    )
    if drop_headers:
        df = df.filter(~csv_fields.is_header(line, fields))
    return df.select(*_event_columns(fields, build_column_layout(columns)))


def _event_columns(fields: Column, layout: Column) -> list[Column]:
    values = {
        name: csv_fields.field_at(fields, layout[index])
        for index, name in enumerate(BEHAVIOR_COLUMNS)
    }
    values["timestamp"] = csv_fields.parse_integer(values["timestamp"])
    return [value.alias(name) for name, value in values.items()]
