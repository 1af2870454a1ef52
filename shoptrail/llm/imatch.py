"""I-Match fingerprints with randomised lexicons (Chowdhury et al., 2002; Kołcz et al., 2004).

The lexicon contains terms that are neither too common nor too rare to distinguish documents. A text's
first signature is the hash of its sorted, distinct lexicon terms. Subsequent signatures use progressively
smaller random subsets of the lexicon, and each is unaffected by edits to terms outside its subset.
The more similar two texts are, the more of their signatures match, regardless of text length.
"""

from collections.abc import Iterator, Mapping
from itertools import pairwise, repeat
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoptrail.llm.rows import get_unused_column_name
from shoptrail.llm.texts import HASH_SEED, map_texts, readable, sha256, tokenize_terms
from shoptrail.operators.narrowing import split_by_bloom_filter
from shoptrail.operators.skew import SaltedRows
from shoptrail.session import TuningLimit
from shoptrail.workspace import materialize, release_materialized, ship_library

# Default IDF range: terms that occur in at most 1 in 5 and at least 1 in 10,000 distinct texts.
MIN_IDF, MAX_IDF = log(5), log(10_000)

# Subset k includes each term with probability THINNING ** k, so the last has about one term in 6,500.
SUBSETS, THINNING = 64, 0.87

# Sentinel signature for a subset that contains none of a text's terms. It never counts as a match.
EMPTY_SIGNATURE = 0

# Broadcast threshold for the lexicon, in terms (8 bytes each). Larger lexicons are joined instead.
BROADCAST_TERMS = TuningLimit("spark.shoptrail.broadcastTerms", 4_000_000)

# A term is in a subset if its id times the subset's odd multiplier, modulo 2^64, is at most the subset's threshold.
_HASH_MULTIPLIERS = np.array(
    [xxh64_intdigest(b"subset", subset) | 1 for subset in range(SUBSETS)], np.uint64
)
_SUBSET_THRESHOLDS = np.array(
    [int(THINNING**subset * 2**64) - 1 for subset in range(SUBSETS)], np.uint64
)

_TEXTS_PER_BATCH = 256
_FINGERPRINT_TYPE = "array<bigint>"


def build_lexicon(
    docs: DataFrame,
    text_column: str = "text",
    min_idf: float = MIN_IDF,
    max_idf: float = MAX_IDF,
) -> DataFrame:
    """Return the materialized `term` ids whose `idf`, ln(texts / texts with the term), is in [min_idf, max_idf].

    Each distinct text counts once, so duplicates cannot push their own terms out of the IDF range. Null
    text is treated as empty. Empty input returns an empty lexicon.
    `max_idf` bounds the lexicon size to e^max_idf times the average number of distinct terms per document.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(readable(text_column).alias("text")).withColumn(
        "digest", F.unhex(sha256(F.col("text")))
    )
    digest_counts = materialize(texts.groupBy("digest").count())
    # Shuffle only the candidate duplicates. All other texts are counted map-side.
    candidates, unique_texts = split_by_bloom_filter(
        texts, digest_counts.filter(F.col("count") > 1).select("digest")
    )
    deduplicated = unique_texts.select("text").union(
        candidates.select("text").distinct()
    )
    term_counts = deduplicated.mapInArrow(_count_terms, "term bigint, documents bigint")
    term_idfs = term_counts.groupBy("term").agg(
        F.log(digest_counts.count() / F.sum("documents")).alias("idf")
    )
    lexicon = materialize(term_idfs.filter(F.col("idf").between(min_idf, max_idf)))
    release_materialized(digest_counts)
    return lexicon


def add_fingerprints(
    docs: DataFrame, lexicon: DataFrame, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Add or replace an array of `SUBSETS` signatures per output-to-input entry in `columns` (default fingerprint: text).

    Texts are never truncated, and equal texts get equal fingerprints. A text with no lexicon terms falls
    back to all of its own terms; one with no terms at all, such as "?!", is hashed as a single term. Only
    empty or null text has `EMPTY_SIGNATURE` in every position. All rows, including duplicates, and all
    other columns are preserved. Empty input returns no rows.
    """
    spark, columns = docs.sparkSession, columns or {"fingerprint": "text"}
    ship_library(spark)
    if lexicon.count() > BROADCAST_TERMS.of(spark):
        return _add_fingerprints_by_join(docs, lexicon, columns)
    broadcast_lexicon = spark.sparkContext.broadcast(
        np.sort(lexicon.select("term").toArrow()["term"].to_numpy())
    )

    def fingerprint(*texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            _fingerprint_columns(texts, broadcast_lexicon.value), list(columns)
        )

    temp_column = get_unused_column_name(docs, "_prints")
    fields = ", ".join(f"`{output}`: {_FINGERPRINT_TYPE}" for output in columns)
    fingerprinted = docs.withColumn(
        temp_column,
        F.arrow_udf(fingerprint, f"struct<{fields}>")(*map(readable, columns.values())),
    )
    return fingerprinted.withColumns(
        {output: F.col(temp_column)[output] for output in columns}
    ).drop(temp_column)


def estimate_similarity(a: Column | str, b: Column | str) -> Column:
    """Estimate the Jaccard similarity of the terms hashed into two fingerprints. Equal fingerprints score 1.

    At similarity J, about log(1 - J) / log(THINNING) signatures match.
    """
    a, b = (F.col(column) if isinstance(column, str) else column for column in (a, b))
    num_matches = F.size(F.array_remove(F.array_intersect(a, b), EMPTY_SIGNATURE))
    return F.when(a == b, 1.0).otherwise(1 - F.pow(THINNING, num_matches))


def format_fingerprint(fingerprint: Column | str) -> Column:
    """Format a fingerprint as hyphen-separated, lowercase hexadecimal signatures."""
    return F.lower(
        F.array_join(F.transform(fingerprint, lambda signature: F.hex(signature)), "-")
    )


def extract_term_ids(text: str) -> np.ndarray:
    """Return the ids of the text's distinct terms in ascending order. Each id matches Spark's `xxhash64` of the term."""
    return np.sort(
        np.fromiter(
            map(xxh64_intdigest, set(tokenize_terms(text)), repeat(HASH_SEED)),
            np.uint64,
        ).view(np.int64)
    )


def compute_signatures(term_id_arrays: list[np.ndarray]) -> np.ndarray:
    """Compute one row of signatures per text from its ascending term ids. Requires at least one text."""
    ids = np.concatenate(term_id_arrays).view(np.uint64)
    offsets = np.cumsum([0, *map(len, term_id_arrays)])
    signatures = np.empty((len(term_id_arrays), SUBSETS), np.uint64)
    for subset in range(SUBSETS):
        indices = np.flatnonzero(
            ids * _HASH_MULTIPLIERS[subset] <= _SUBSET_THRESHOLDS[subset]
        )
        id_bytes, byte_ranges = ids[indices].tobytes(), pairwise(
            (ids.itemsize * np.searchsorted(indices, offsets)).tolist()
        )
        # Each subset has its own seed, so signatures can only match at the same position.
        signatures[:, subset] = [
            (
                xxh64_intdigest(id_bytes[start:end], subset)
                if start < end
                else EMPTY_SIGNATURE
            )
            for start, end in byte_ranges
        ]
    return signatures.view(np.int64)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, counts = np.unique(
            np.concatenate([extract_term_ids(text.as_py()) for text in batch[0]]),
            return_counts=True,
        )
        yield pa.record_batch({"term": ids, "documents": counts})


def _extract_term_ids_with_fallback(text: str) -> np.ndarray:
    """Like `extract_term_ids`, but treat a non-empty text with no terms as a single term."""
    ids = extract_term_ids(text)
    if len(ids) or not text:
        return ids
    return np.array([xxh64_intdigest(text.encode(), HASH_SEED)], np.uint64).view(
        np.int64
    )


def _fingerprint_columns(
    columns: tuple[pa.Array, ...], lexicon: np.ndarray
) -> list[pa.Array]:
    """Fingerprint each column. Each distinct text is processed once per batch, across all columns."""

    def select_signature_terms(ids: np.ndarray) -> np.ndarray:
        lexicon_ids = (
            ids[lexicon.take(np.searchsorted(lexicon, ids), mode="clip") == ids]
            if len(lexicon)
            else ids[:0]
        )
        return lexicon_ids if len(lexicon_ids) else ids

    results = [[] for _ in columns]
    for start in range(0, len(columns[0]), _TEXTS_PER_BATCH):
        texts = [
            column.slice(start, _TEXTS_PER_BATCH).to_pylist() for column in columns
        ]
        distinct_texts = list(set().union(*texts))
        fingerprint_by_text = dict(
            zip(
                distinct_texts,
                compute_signatures(
                    [
                        select_signature_terms(_extract_term_ids_with_fallback(text))
                        for text in distinct_texts
                    ]
                ),
            )
        )
        for result, column in zip(results, texts):
            result += [fingerprint_by_text[text] for text in column]
    return [pa.array(result, pa.list_(pa.int64())) for result in results]


def _fingerprint_term_lists(lists: pa.Array) -> pa.Array:
    return pa.array(
        list(compute_signatures([ids.values.to_numpy() for ids in lists])),
        pa.list_(pa.int64()),
    )


def _add_fingerprints_by_join(
    docs: DataFrame, lexicon: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Implement `add_fingerprints` by joining the terms of each distinct text to the lexicon."""
    texts = docs.select(
        F.explode(F.array(*map(readable, columns.values()))).alias("text")
    ).distinct()
    term = F.explode(
        map_texts(
            docs.sparkSession, _extract_term_ids_with_fallback, "text", "array<bigint>"
        )
    )
    # Compute the digest before the explode; in the same select it would be recomputed for every term.
    occurrences = materialize(
        texts.withColumn("digest", sha256(F.col("text"))).select(
            "digest", term.alias("term")
        )
    )
    flagged_terms = SaltedRows(occurrences, ["term"]).join(
        lexicon.select("term", F.lit(True).alias("known")), "left"
    )
    lexicon_terms = F.collect_set(F.when(F.col("known"), F.col("term")))
    signature_terms = F.when(F.size(lexicon_terms) > 0, lexicon_terms).otherwise(
        F.collect_list("term")
    )
    term_lists = flagged_terms.groupBy("digest").agg(
        F.sort_array(signature_terms).alias("terms")
    )
    signatures = materialize(
        term_lists.select(
            "digest",
            F.arrow_udf(_fingerprint_term_lists, _FINGERPRINT_TYPE)("terms").alias(
                "signatures"
            ),
        )
    )

    temp_columns = {
        output: get_unused_column_name(docs, f"_print{index}")
        for index, output in enumerate(columns)
    }
    digests = {
        f"digest{index}": sha256(readable(text_column))
        for index, text_column in enumerate(columns.values())
    }
    rows = docs.select(
        F.struct("*").alias("row"),
        *(expr.alias(digest_column) for digest_column, expr in digests.items()),
    )
    for digest_column, temp_column in zip(digests, temp_columns.values()):
        # Salt by input partition id to spread large duplicate groups, since their rows may all be identical.
        rows = SaltedRows(rows, [digest_column], F.spark_partition_id()).join(
            signatures.toDF(digest_column, temp_column), "left"
        )
    empty_fingerprint = F.array_repeat(F.lit(EMPTY_SIGNATURE).cast("bigint"), SUBSETS)
    fingerprints = {
        output: F.coalesce(temp_column, empty_fingerprint)
        for output, temp_column in temp_columns.items()
    }
    return (
        rows.select("row.*", *temp_columns.values())
        .withColumns(fingerprints)
        .drop(*temp_columns.values())
    )
