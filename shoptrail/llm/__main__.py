"""Command-line interface for the corpus jobs: `python -m shoptrail.llm --help`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shoptrail.llm import queries
from shoptrail.session import build_session

JOBS = (
    queries.page_texts,
    queries.languages,
    queries.toxicity_scores,
    queries.secret_spans,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.fingerprints,
    queries.source_mix,
    queries.token_digests,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result to a Parquet table named after it. The table must not already exist."""
    parser = argparse.ArgumentParser(
        prog="shoptrail.llm", description="Prepare a text corpus on Spark."
    )
    parser.add_argument(
        "--master",
        help="the Spark master, such as local[8]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        job_parser.add_argument(
            "data_dir", help="the folder of the tables documents, labels and pages"
        )
        job_parser.add_argument("output", help="the folder for the result")
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(args.master)
    job_kwargs = (
        {"output_dir": args.output}
        if "output_dir" in inspect.signature(args.job).parameters
        else {}
    )
    args.job(spark, args.data_dir, **job_kwargs).write.parquet(
        f"{args.output}/{args.job.__name__}"
    )


if __name__ == "__main__":
    main()
