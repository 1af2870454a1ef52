"""Command-line interface. Run `python -m shoptrail --help` for usage."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from shoptrail import ingest, reports, views
from shoptrail.analyses.counts import PEAK_THRESHOLD
from shoptrail.functions.clock import UTC
from shoptrail.incremental.deliveries import BackfillableResult
from shoptrail.incremental.ingest import ANY_SOURCE, IngestedEvents
from shoptrail.incremental.totals import ActionTotals, VideoTraffic
from shoptrail.jobs import JOBS, INCREMENTAL_RESULTS
from shoptrail.schema import BEHAVIOR_COLUMNS, BEHAVIOR_SCHEMA
from shoptrail.session import build_session
from shoptrail.sources.access_logs import stream_access_logs
from shoptrail.sources.behavior_csv import read_behavior_csv, stream_behavior_csv
from shoptrail.sources.results import publish_table
from shoptrail.sources.text_files import read_numbered_lines, stream_lines
from shoptrail.streaming.batches import start_batch_query
from shoptrail.streaming.feed import read_feed


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, job in JOBS.items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    return options.command(
        SparkSession.getActiveSession() or build_session(options.master), options
    )


def _cmd_report(spark: SparkSession, options: argparse.Namespace) -> int:
    summary_df = reports.run_full_report(
        spark,
        options.input,
        options.output,
        log_path=options.logs,
        columns=options.columns,
        drop_headers=options.drop_headers,
        time_zone=options.time_zone,
        peak_events=options.peak_events,
    )
    summary_df.show(truncate=False)
    return 0 if summary_df.filter("row_count IS NULL").isEmpty() else 1


def _cmd_sql(spark: SparkSession, options: argparse.Namespace) -> int:
    events = read_behavior_csv(
        spark, options.input, options.columns, options.drop_headers
    )
    if options.output:
        result = views.export_statement(
            events, options.statement, f"{options.output}/sql_result", options.time_zone
        )
    else:
        views.register_analyses(events, options.time_zone)
        result = spark.sql(options.statement)
    result.show(options.rows, truncate=False)
    return 0


def _cmd_videos(spark: SparkSession, options: argparse.Namespace) -> int:
    reports.run_video_report(spark, options.input, options.output)
    return 0


def _cmd_ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    lines = read_numbered_lines(spark, options.input)
    if options.kind == "behavior":
        ingested_df = ingest.ingest_behavior_lines(
            lines, options.output, options.columns
        )
    else:
        ingested_df = ingest.ingest_access_lines(lines, options.output)
    ingested_df.groupBy("status").count().orderBy("status").show()
    return 0


def _cmd_watch(spark: SparkSession, options: argparse.Namespace) -> int:
    if options.result == "events":
        column_orders = dict(options.source) | {ANY_SOURCE: options.columns}
        stream = stream_lines(spark, options.inbox)
        target = IngestedEvents(spark, options.output, column_orders)
    elif options.result == "action_totals":
        stream = stream_behavior_csv(spark, options.inbox, columns=options.columns)
        target = ActionTotals(spark, options.output)
    else:
        stream = stream_access_logs(spark, options.inbox)
        target = VideoTraffic(spark, options.output)
    start_batch_query(stream, target, options.every).awaitTermination()
    target.result().show(truncate=60)
    return 0


def _cmd_follow(spark: SparkSession, options: argparse.Namespace) -> int:
    target = INCREMENTAL_RESULTS[options.result](spark, options.output)
    if options.history:
        if not isinstance(target, BackfillableResult):
            raise SystemExit(
                f"{options.result} follows the feed alone and takes no --history"
            )
        target.load_history(spark.read.schema(BEHAVIOR_SCHEMA).parquet(options.history))
    start_batch_query(
        read_feed(spark, options.inbox), target, options.every
    ).awaitTermination()
    target.result().show(truncate=60)
    return 0


def _cmd_run(spark: SparkSession, options: argparse.Namespace) -> int:
    job = JOBS[options.job]
    parameters = inspect.signature(job).parameters
    date_args = {
        name: day for name in ("first_day", "as_of") if (day := getattr(options, name))
    }
    if unsupported_args := date_args.keys() - parameters.keys():
        raise SystemExit(
            f"{options.job} takes no --{min(unsupported_args).replace('_', '-')}"
        )
    if "output_dir" in parameters:
        result = job(spark, options.data_dir, options.output, **date_args)
    else:
        result = job(spark, options.data_dir, **date_args)
        if options.output:
            result = publish_table(result, f"{options.output}/{options.job}")
    result.show(truncate=60)
    return 0


def _parse_source(text: str) -> tuple[str, list[str]]:
    folder, columns = text.rsplit("=", 1)
    return folder, columns.split(",")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shoptrail", description="Click-stream and access-log analytics on Spark."
    )
    parser.add_argument(
        "--master",
        help="the Spark master, such as local[8]; leave it out under spark-submit",
    )
    commands = parser.add_subparsers(required=True)

    commands.add_parser("list", help="show all jobs").set_defaults(command=None)

    column_args = argparse.ArgumentParser(add_help=False)
    column_args.add_argument(
        "--columns",
        type=lambda names: names.split(","),
        default=",".join(BEHAVIOR_COLUMNS),
        help="the field order (default: %(default)s)",
    )
    csv_args = argparse.ArgumentParser(add_help=False, parents=[column_args])
    csv_args.add_argument("input", help="a behaviour CSV file or a folder of them")
    csv_args.add_argument(
        "--drop-headers",
        action="store_true",
        help="leave header lines out instead of counting them",
    )
    csv_args.add_argument(
        "--time-zone",
        default=UTC,
        help="the zone of hours and dates (default: %(default)s)",
    )

    report = commands.add_parser(
        "report",
        parents=[csv_args],
        help="publish the seven core reports from CSV files",
    )
    report.add_argument("output", help="the folder for the reports")
    report.add_argument(
        "--logs",
        help="an access-log file or a folder of them, for an eighth report on videos",
    )
    report.add_argument(
        "--peak-events",
        type=int,
        default=PEAK_THRESHOLD,
        help="the events that make an hour a peak",
    )
    report.set_defaults(command=_cmd_report)

    sql = commands.add_parser(
        "sql",
        parents=[csv_args],
        help="query the events and core analyses of CSV files in SQL",
    )
    sql.add_argument(
        "statement", help="a Spark SQL statement; SHOW VIEWS lists what it can read"
    )
    sql.add_argument(
        "--rows",
        type=int,
        default=50,
        help="how many rows to print (default: %(default)s)",
    )
    sql.add_argument(
        "--output",
        help="a folder in which to save the whole result, as the CSV folder sql_result",
    )
    sql.set_defaults(command=_cmd_sql)

    videos = commands.add_parser(
        "videos", help="publish the popular videos from access-log files"
    )
    videos.add_argument("input", help="a log file or a folder of them")
    videos.add_argument("output", help="the folder for the report")
    videos.set_defaults(command=_cmd_videos)

    ingest_parser = commands.add_parser(
        "ingest",
        parents=[column_args],
        help="add text files to a dated table and a quarantine",
    )
    ingest_parser.add_argument(
        "kind",
        choices=["behavior", "access"],
        help="behaviour CSV exports or access logs",
    )
    ingest_parser.add_argument("input", help="a text file or a folder of them")
    ingest_parser.add_argument("output", help="the folder for both tables")
    ingest_parser.set_defaults(command=_cmd_ingest)

    every_help = (
        "keep running at an interval such as '10 minutes', instead of ending when done"
    )
    watch = commands.add_parser(
        "watch",
        parents=[column_args],
        help="keep a stored result current from arriving text files",
    )
    watch.add_argument(
        "result",
        choices=["events", "action_totals", "video_traffic"],
        help="the result to keep",
    )
    watch.add_argument(
        "inbox",
        help="the folder in which CSV exports, or for video_traffic access logs, land",
    )
    watch.add_argument(
        "output", help="the folder for the result and the stream's checkpoint"
    )
    watch.add_argument("--every", help=every_help)
    watch.add_argument(
        "--source",
        type=_parse_source,
        action="append",
        default=[],
        metavar="FOLDER=COLUMNS",
        help="for events, the field order of the files without a header in a folder of the inbox",
    )
    watch.set_defaults(command=_cmd_watch)

    follow = commands.add_parser(
        "follow", help="keep a stored result current from the feed files in a folder"
    )
    follow.add_argument(
        "result", choices=INCREMENTAL_RESULTS, help="the result to keep"
    )
    follow.add_argument(
        "inbox", help="the folder in which Parquet files of feed messages land"
    )
    follow.add_argument(
        "output", help="the folder for the result and the stream's checkpoint"
    )
    follow.add_argument("--every", help=every_help)
    follow.add_argument(
        "--history", help="a Parquet table of earlier events to start from"
    )
    follow.set_defaults(command=_cmd_follow)

    run = commands.add_parser("run", help="run one job on a folder of Parquet tables")
    run.add_argument("job", choices=JOBS, metavar="job", help="a name from the list")
    run.add_argument("data_dir", help="the folder of tables")
    run.add_argument("--output", help="the folder for the result")
    run.add_argument(
        "--first-day",
        type=date.fromisoformat,
        help="for a model, the first date to learn from",
    )
    run.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="for a model, the first date to predict",
    )
    run.set_defaults(command=_cmd_run)
    return parser
