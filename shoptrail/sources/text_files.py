"""Read text files into a DataFrame of numbered lines and write them back to files."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.operators.narrowing import bloom_filter_rows
from shoptrail.operators.running import with_running_aggregates
from shoptrail.operators.skew import SaltedRows, hot_key_condition
from shoptrail.session import shuffle_partitions
from shoptrail.sources import filesystem
from shoptrail.sources.inbox import file_stream_reader
from shoptrail.workspace import materialize, scratch_path

# Composite key used to deduplicate lines.
LINE_KEY_COLUMNS = ["file_name", "line_no", "line_hash"]

_LINES_PER_RUN = 1000
_BYTE_ORDER_MARK = "\ufeff"

# Each landed batch stores a line index next to its files. The leading underscore makes file readers skip it.
_INDEX = "_index/lines"
_INDEX_SCHEMA = "file_name string, line_no bigint, line_hash bigint, first_line string"


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under `path` as rows of line_id, file_name, line_no and line.

    Large files are read in parallel blocks, so a line's number is its position within its block plus
    the line count of all preceding blocks.
    """
    lines = materialize(
        _with_line_id(
            _select_file_metadata(
                spark.read.option("recursiveFileLookup", True).text(path)
            )
        )
    )
    blocks = lines.groupBy("file_name", "block").agg(
        F.min("line_id").alias("first_id"), F.count("*").alias("size")
    )
    blocks = with_running_aggregates(
        blocks, ["file_name"], ["block"], sums={"lines_before": F.col("size")}
    )
    line_no = F.col("lines_before") + F.col("line_id") - F.col("first_id") + 1
    return lines.join(blocks, ["file_name", "block"]).select(
        "line_id", "file_name", line_no.alias("line_no"), "line"
    )


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the text files arriving under `path` as rows of file_name, block (start offset) and line."""
    return _select_file_metadata(
        file_stream_reader(spark, files_per_batch).schema("value string").text(path)
    )


def with_header(lines: DataFrame, read: Callable[[Column], Column]) -> DataFrame:
    """Add a `header` column to a `stream_lines` micro-batch by parsing each file's first line with `read`."""
    first_blocks = _with_line_id(lines.filter(F.col("block") == 0)).groupBy("file_name")
    headers = first_blocks.agg(read(F.min_by("line", "line_id")).alias("header"))
    return SaltedRows(lines, ["file_name"]).join(headers, "left")


def with_line_hash(lines: DataFrame) -> DataFrame:
    """Add the `line_hash` column required by `LINE_KEY_COLUMNS` to numbered lines."""
    return lines.withColumn("line_hash", F.xxhash64("line"))


def filter_unseen_lines(lines: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the `lines` that have no match in `seen` on `LINE_KEY_COLUMNS`."""
    return lines.join(
        prune_to_matching_files(seen, lines).select(LINE_KEY_COLUMNS),
        LINE_KEY_COLUMNS,
        "left_anti",
    )


def prune_to_matching_files(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Prune `stored` to the files in `lines`, allowing false positives. The range filter enables data skipping."""
    min_name, max_name = lines.agg(F.min("file_name"), F.max("file_name")).first()
    return bloom_filter_rows(
        stored.filter(F.col("file_name").between(min_name, max_name)),
        lines.select("file_name"),
    )


def restore_files(lines: DataFrame, folder: str | None = None) -> str:
    """Write `lines` as text files to a new `folder` (a scratch path by default) and return the folder.

    Each file_name becomes one file with its lines in order. Files large enough to cause skew are split
    across part files in chunks of consecutive lines. A chunk that starts mid-file or with U+FEFF gets a
    leading blank line, so readers neither treat its first line as a header nor strip the byte order mark.
    """
    spark, line = lines.sparkSession, F.col("line")
    folder = folder or scratch_path(spark)
    is_hot = hot_key_condition(lines, ["file_name"])
    chunk_id = (
        F.lit(0)
        if is_hot is None
        else F.when(is_hot, F.floor(F.col("line_no") / _LINES_PER_RUN))
    )
    chunks = lines.withColumns({"file": F.md5("file_name"), "run": chunk_id})
    chunks = chunks.repartition(shuffle_partitions(spark), "file", "run")
    is_chunk_start = (
        F.row_number().over(Window.partitionBy("file", "run").orderBy("line_no")) == 1
    )
    needs_blank = is_chunk_start & (
        (F.col("line_no") != 1) | line.startswith(_BYTE_ORDER_MARK)
    )
    padded = chunks.withColumn(
        "line", F.when(needs_blank, F.concat(F.lit("\n"), line)).otherwise(line)
    )
    padded.sortWithinPartitions("file", "run", "line_no").select(
        "file", "line"
    ).write.partitionBy("file").text(folder)
    return folder


def land_files(lines: DataFrame, inbox: str) -> int:
    """Write previously unseen lines to a new batch folder in `inbox` and return their source file count."""
    spark = lines.sparkSession
    lines = with_line_hash(lines)
    batch_count = _count_landed_batches(spark, inbox)
    new_lines = (
        materialize(filter_unseen_lines(lines, _read_index(spark, inbox)))
        if batch_count
        else lines
    )
    file_count = new_lines.select("file_name").distinct().count()

    def write_batch(folder: str) -> None:
        restore_files(new_lines, folder)
        first_line = F.when(F.col("line_no") == 1, F.col("line")).alias("first_line")
        new_lines.select(*LINE_KEY_COLUMNS, first_line).write.parquet(
            f"{folder}/{_INDEX}"
        )

    if file_count or not batch_count:
        filesystem.create_folder_if_absent(spark, f"{inbox}/{batch_count}", write_batch)
    return file_count


def as_archived(
    lines: DataFrame, read: Callable[[Column], Column], inbox: str
) -> DataFrame:
    """Like `with_header`, for files written to `inbox` by `land_files`. Also restores the original file names."""
    files = (
        _read_index(lines.sparkSession, inbox)
        .groupBy("file_name")
        .agg(read(F.max("first_line")).alias("header"))
    )
    landed_lines = lines.select(
        F.regexp_extract("file_name", r"/file=(\w+)/[^/]+$", 1).alias("file"), "line"
    )
    return (
        SaltedRows(landed_lines, ["file"])
        .join(files.withColumn("file", F.md5("file_name")))
        .drop("file")
    )


def _select_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    ).toDF("file_name", "block", "line")


def _with_line_id(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line_id", F.monotonically_increasing_id())


def _count_landed_batches(spark: SparkSession, inbox: str) -> int:
    return filesystem.count_sequential_paths(
        spark, lambda batch_id: f"{inbox}/{batch_id}"
    )


def _read_index(spark: SparkSession, inbox: str) -> DataFrame:
    index_paths = [
        f"{inbox}/{batch_id}/{_INDEX}"
        for batch_id in range(_count_landed_batches(spark, inbox))
    ]
    return spark.read.schema(_INDEX_SCHEMA).parquet(*index_paths)
