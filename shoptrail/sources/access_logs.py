"""Read and parse access logs. Each line contains a date, time, URL, traffic and IP address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions import log_fields
from shoptrail.functions.clock import DAY
from shoptrail.functions.evaluation import evaluate_once
from shoptrail.sources.inbox import file_stream_reader

FIELD_COUNT = 5
REQUEST_COLUMNS = ("request_time", "url", "traffic", "ip", "video_id")


def read_access_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read requests from the plain-text log files under `path`."""
    return parse_requests(
        spark.read.schema("line string").option("recursiveFileLookup", True).text(path)
    )


def stream_access_logs(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream requests from log files as they arrive under `path`, parsed as in `read_access_logs`."""
    return parse_requests(
        file_stream_reader(spark, files_per_batch).schema("line string").text(path)
    )


def parse_requests(lines: DataFrame) -> DataFrame:
    """Parse each five-field line into a request and drop other lines. Unparseable fields become null."""
    return (
        _with_request_fields(lines)
        .filter("is_request")
        .select("request_date", *REQUEST_COLUMNS)
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a status ('malformed', 'bad_time' or 'ok') and the request columns, which are null unless it is 'ok'."""
    status = (
        F.when(~F.col("is_request"), "malformed")
        .when(F.col("request_time").isNull(), "bad_time")
        .otherwise("ok")
    )
    request_cols = [
        F.when(F.col("status") == "ok", F.col(name)).alias(name)
        for name in (*REQUEST_COLUMNS, "request_date")
    ]
    return (
        _with_request_fields(lines)
        .withColumn("status", status)
        .select(*lines.columns, "status", *request_cols)
    )


def _with_request_fields(lines: DataFrame) -> DataFrame:
    split_df = lines.withColumn(
        "fields", evaluate_once(log_fields.split_request(F.col("line")))
    )
    date, time, url, traffic, ip = (
        F.get("fields", index) for index in range(FIELD_COUNT)
    )
    day_start_ts = F.unix_date("request_date").cast("bigint") * DAY
    return split_df.withColumn("request_date", log_fields.parse_date(date)).withColumns(
        {
            "is_request": F.size("fields") == FIELD_COUNT,
            "request_time": day_start_ts + log_fields.parse_time_of_day(time),
            "url": log_fields.null_if_dash(url),
            "traffic": log_fields.parse_traffic(traffic),
            "ip": log_fields.null_if_dash(ip),
            "video_id": log_fields.video_id(url),
        }
    )
