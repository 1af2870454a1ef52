"""Normalize text variants and timestamp units in clickstream events."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.clock import MAX_TIMESTAMP
from shoptrail.functions.evaluation import evaluate_once
from shoptrail.operators.skew import repartition_by_row_count
from shoptrail.schema import BEHAVIOR_COLUMNS, BUY, CART, COLLECT
from shoptrail.session import TASK_ROWS
from shoptrail.workspace import materialize

# Alternative action names used by some event producers.
ACTION_SYNONYMS = {"favorite": COLLECT, "add": CART, "purchase": BUY}

# 13-digit timestamps are epoch milliseconds.
_EPOCH_MILLIS_RANGE = (10**12, 10**13 - 1)

_REQUIRED_COLUMNS = ("user_id", "item_id", "action", "timestamp")

# Sampling fraction used to size partitions. It affects how rows are processed, never the result.
_SAMPLED = 0.0025


def prefilter_and_sample(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize a superset of the rows `get_rejected_events` returns and a sample for `clean_events`, in one pass."""
    flagged = _repair_events(events).withColumn("sampled", F.rand(0) < _SAMPLED)
    rejected_or_sampled = flagged.filter(F.col("reason").isNotNull() | F.col("sampled"))
    materialized = materialize(rejected_or_sampled.select(*BEHAVIOR_COLUMNS, "sampled"))
    return materialized.drop("sampled"), materialized.filter("sampled").drop("sampled")


def clean_events(events: DataFrame, sample: DataFrame | None = None) -> DataFrame:
    """Normalize, validate and deduplicate events, counting each event's input rows in `source_rows`.

    Text is NFKC-normalized and trimmed of spaces and tabs, actions and categories are lowercased, and milliseconds
    are converted to seconds. Empty strings and timestamps that are non-positive or after year 9999 become null.

    Duplicates are rare, so map-side aggregation would buffer each input task's rows for no benefit. Deduplication
    runs after the shuffle, in partitions of bounded size. A `sample` from `prefilter_and_sample` avoids the sizing scan.
    """
    row_count, hot_events = _estimate_size_and_skew(
        events.sample(_SAMPLED, seed=0) if sample is None else sample
    )
    is_hot = F.xxhash64(*BEHAVIOR_COLUMNS).isin(list(hot_events))
    deduplicated = _merge_by_sorting(
        repartition_by_row_count(
            _get_valid_events(events).filter(~is_hot), BEHAVIOR_COLUMNS, row_count
        )
    )
    if not hot_events:
        return deduplicated
    # Use map-side aggregation for events with enough duplicates to fill a task.
    hot_rows = _get_valid_events(
        events.filter(_normalize_timestamp().isin(list(hot_events.values())))
    ).filter(is_hot)
    return deduplicated.unionByName(
        hot_rows.groupBy(*BEHAVIOR_COLUMNS).agg(F.count("*").alias("source_rows"))
    )


def get_rejected_events(events: DataFrame) -> DataFrame:
    """Return the rows that `clean_events` rejects, unchanged, with a `reason` naming the first missing field."""
    return (
        _repair_events(events)
        .filter(F.col("reason").isNotNull())
        .select(*BEHAVIOR_COLUMNS, "reason")
    )


def _estimate_size_and_skew(sample: DataFrame) -> tuple[float, dict[int, int]]:
    """Return the estimated valid row count and a hash-to-timestamp map of events whose duplicates fill a task."""
    event = F.struct(F.xxhash64(*BEHAVIOR_COLUMNS), "timestamp").alias("event")
    row_count = F.col("rows")
    estimates = (
        _get_valid_events(sample)
        .groupBy(event)
        .agg((F.count("*") / _SAMPLED).alias("rows"))
    )
    is_hot = row_count >= TASK_ROWS.of(sample.sparkSession)
    total_rows, hot_events = estimates.agg(
        F.sum(row_count), F.collect_list(F.when(is_hot, F.col("event")))
    ).first()
    return total_rows or 0, dict(hot_events)


def _merge_by_sorting(events: DataFrame) -> DataFrame:
    """Deduplicate events and add `source_rows`. A sort buffers a task's rows once; two-phase aggregation does twice."""
    # Put timestamp first because it resolves most sort comparisons.
    window = Window.partitionBy(
        "timestamp", "user_id", "item_id", "action", "category"
    ).orderBy("timestamp")
    count = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    numbered = events.withColumns(
        {"source_rows": count, "repeat": F.row_number().over(window)}
    )
    return numbered.filter(F.col("repeat") == 1).drop("repeat")


def _get_valid_events(events: DataFrame) -> DataFrame:
    return _repair_events(events).filter(F.col("reason").isNull()).select("event.*")


def _repair_events(events: DataFrame) -> DataFrame:
    seconds = _normalize_timestamp()
    action = F.lower(_normalize_text("action"))
    synonyms = F.map_from_arrays(
        F.lit(list(ACTION_SYNONYMS)), F.lit(list(ACTION_SYNONYMS.values()))
    )
    event = F.struct(
        _normalize_text("user_id").alias("user_id"),
        _normalize_text("item_id").alias("item_id"),
        F.coalesce(synonyms[action], action).alias("action"),
        F.when(seconds.between(1, MAX_TIMESTAMP), seconds).alias("timestamp"),
        F.lower(_normalize_text("category")).alias("category"),
    )
    reason = F.coalesce(
        *(
            F.when(F.col("event")[name].isNull(), f"no_{name}")
            for name in _REQUIRED_COLUMNS
        )
    )
    return events.withColumn("event", evaluate_once(event)).withColumn("reason", reason)


def _normalize_timestamp() -> Column:
    timestamp = F.col("timestamp")
    return F.when(
        timestamp.between(*_EPOCH_MILLIS_RANGE), F.floor(timestamp / 1000)
    ).otherwise(timestamp)


def _normalize_text(column: str) -> Column:
    """NFKC-normalize and trim a text column, converting empty strings to null.

    Spark cannot normalize Unicode, so a UDF handles the non-ASCII text only, once per distinct value per batch.
    """

    def normalize(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        values = [
            unicodedata.normalize("NFKC", text)
            for text in encoded.dictionary.to_pylist()
        ]
        return pa.array(values, pa.string()).take(encoded.indices)

    non_ascii = F.when(
        F.length(column) != F.octet_length(column), F.make_valid_utf8(column)
    )
    normalized = F.coalesce(F.arrow_udf(normalize, "string")(non_ascii), column)
    return F.nullif(F.btrim(normalized, F.lit(" \t")), F.lit(""))
