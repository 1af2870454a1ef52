"""Exact deduplication using a three-stage aggregation, so no single task processes an entire duplicate group.

Duplicates are pre-aggregated map-side, then aggregated by digest and salt, and finally merged across
salts. Every stage groups by the full content; the digest only determines partitioning.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.evaluation import evaluate_once
from shoptrail.llm.rows import document_key, keep_documents
from shoptrail.llm.texts import ascii_lower, null_to_empty, sha256
from shoptrail.operators.narrowing import bloom_filter_rows
from shoptrail.operators.skew import SaltedRows
from shoptrail.workspace import materialize, materialize_and_measure, ship_library

NUM_SALTS = 16

TextFunction = Callable[[Column], Column]


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalize: TextFunction = ascii_lower,
    digest: TextFunction = sha256,
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Return each row's id, its duplicate group's `keep_id` and `group_size`, a `kept` flag, and its `digest`.

    Texts of any length are duplicates if they are identical after `normalize`; the largest id is kept.
    Different texts are never grouped together, even if their digests collide.

    Null text is treated as empty, and null ids rank lowest. Repeated rows are all counted in
    `group_size` and all returned; rows tied for the largest id are all marked as kept. Empty input
    returns no rows. Other columns are not read.
    """
    _, groups = _build_duplicate_groups(
        docs, id_column, text_column, normalize, digest, salts
    )
    return groups.select(
        F.col("key.id").alias(id_column), "keep_id", "group_size", "kept", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalize: TextFunction = ascii_lower,
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, with all columns. On a tie, exactly one row is kept."""
    keys, groups = _build_duplicate_groups(
        docs, id_column, text_column, normalize, sha256, salts
    )
    kept_keys = (
        groups.filter("kept")
        .groupBy("digest", "keep_id")
        .agg(F.max("key").alias("key"))
        .select("key")
    )
    return keep_documents(docs, document_key(id_column, text_column), keys, kept_keys)


def _build_duplicate_groups(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    normalize: TextFunction,
    digest: TextFunction,
    salts: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized row keys, and the same keys annotated with their duplicate group details."""
    key = document_key(id_column, text_column)
    content = normalize(null_to_empty(text_column))
    texts = docs.select(key.alias("key"), content.alias("content")).withColumn(
        "digest", evaluate_once(digest(F.col("content")))
    )
    row_digests = materialize(texts.drop("content"))
    duplicate_digests, digest_metrics = materialize_and_measure(
        row_digests.groupBy("digest")
        .count()
        .filter(F.col("count") > 1)
        .select("digest"),
        digests=F.count("*"),
    )
    groups = _aggregate_duplicates(texts, duplicate_digests, salts)
    materialized_groups, group_metrics = materialize_and_measure(
        groups.drop("content"), contents=F.count("*")
    )

    # Equal counts rule out digest collisions, so the digest suffices as the join key. Otherwise also join on content.
    if group_metrics["contents"] == digest_metrics["digests"]:
        joined = SaltedRows(row_digests, ["digest"]).join(materialized_groups, "left")
    else:
        joined = SaltedRows(texts, ["digest", "content"]).join(groups, "left")
    keep_id = F.coalesce("keep_id", "key.id")
    return row_digests.select("key"), joined.select(
        "key",
        "digest",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("key.id")).alias("kept"),
    )


def _aggregate_duplicates(
    texts: DataFrame, duplicate_digests: DataFrame, salts: int
) -> DataFrame:
    """Compute `keep_id` and `group_size` per content matching `duplicate_digests`. All other texts are unique."""
    ship_library(texts.sparkSession)
    candidates = bloom_filter_rows(texts, duplicate_digests).select(
        "digest", "content", F.col("key.id").alias("keep_id")
    )
    partial_groups = candidates.mapInArrow(
        _aggregate_duplicate_batches,
        candidates.withColumn("group_size", F.lit(1).cast("bigint")).schema,
    )

    # Salt by partition id so a retried task routes its rows the same way regardless of batch boundaries.
    salted_groups = partial_groups.withColumn("salt", F.spark_partition_id() % salts)
    salted_digests = duplicate_digests.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    agg_exprs = F.max("keep_id").alias("keep_id"), F.sum("group_size").alias(
        "group_size"
    )
    confirmed = salted_groups.join(salted_digests, ["digest", "salt"], "left_semi")
    groups_by_salt = confirmed.groupBy("digest", "salt", "content").agg(*agg_exprs)
    return groups_by_salt.groupBy("digest", "content").agg(*agg_exprs)


def _aggregate_duplicate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.table(batch).group_by(["digest", "content"], use_threads=False)
        aggregated = grouped.aggregate([("keep_id", "max"), ([], "count_all")])
        yield from aggregated.rename_columns(
            {"keep_id_max": "keep_id", "count_all": "group_size"}
        ).to_batches()
