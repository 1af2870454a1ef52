"""Test I-Match lexicons, fingerprints and similarity against a set-based reference implementation."""

import math
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoptrail.llm import imatch, tables
from tests.comparison import assert_same_rows, query, rows_of
from tests.llm.made_up import EDGE_CASE_ROWS, assert_preserves_columns, documents, prose


def to_signed_int64(value):
    return value - 2**64 * (value >= 2**63)


def term_ids(text):
    words = set(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))
    return {to_signed_int64(xxh64_intdigest(word.encode(), 42)) for word in words}


def reference_lexicon(texts, min_idf, max_idf):
    texts = {text or "" for text in texts}
    counts = Counter(term for text in texts for term in term_ids(text))
    return {
        term: idf
        for term, count in counts.items()
        if min_idf <= (idf := math.log(len(texts) / count)) <= max_idf
    }


def test_lexicon_contains_only_terms_in_idf_range(spark, corpus_dir):
    texts = [text for (text,) in query(corpus_dir, "SELECT text FROM documents")]
    lexicon = imatch.build_lexicon(
        tables.documents(spark, corpus_dir).repartition(3), min_idf=2.0, max_idf=5.0
    )
    assert_same_rows(lexicon.collect(), reference_lexicon(texts, 2.0, 5.0).items())


@pytest.mark.parametrize("broadcast_terms", [10**6, 0], ids=["broadcast", "joined"])
def test_edge_case_fingerprints_use_sorted_lexicon_terms(
    odd_docs, configure, both_ways, broadcast_terms
):
    configure(imatch.BROADCAST_TERMS.setting, broadcast_terms)
    lexicon = reference_lexicon(
        [row[1] for row in EDGE_CASE_ROWS], imatch.MIN_IDF, imatch.MAX_IDF
    )
    expected = []
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        fallback_ids = (
            {to_signed_int64(xxh64_intdigest(text.encode(), 42))} if text else set()
        )
        ids = np.array(
            sorted(term_ids(text) & lexicon.keys() or term_ids(text) or fallback_ids),
            np.int64,
        )
        expected.append((doc_id, imatch.compute_signatures([ids])[0].tolist()))
        assert expected[-1][1][0] == (
            to_signed_int64(xxh64_intdigest(ids.tobytes()))
            if len(ids)
            else imatch.EMPTY_SIGNATURE
        )
    result = imatch.add_fingerprints(odd_docs, imatch.build_lexicon(odd_docs))
    assert_same_rows(result.select("doc_id", "fingerprint").collect(), expected)
    assert_preserves_columns(result, "fingerprint")


def test_join_spreads_skewed_duplicates_across_partitions(
    spark, configure, low_thresholds
):
    configure(imatch.BROADCAST_TERMS.setting, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    text = F.when(F.col("id") % 3 == 0, "copy").otherwise(F.col("id").cast("string"))
    docs = spark.range(0, 3000, numPartitions=16).select(text.alias("text"))
    result = imatch.add_fingerprints(docs, imatch.build_lexicon(docs))
    duplicates = (
        result.withColumn("task", F.spark_partition_id())
        .filter("text = 'copy'")
        .collect()
    )
    assert [row.fingerprint for row in duplicates] == imatch.compute_signatures(
        [imatch.extract_term_ids("copy")]
    ).tolist() * 1000
    assert max(Counter(row.task for row in duplicates).values()) < 500


@pytest.mark.parametrize("broadcast_terms", [10**6, 0], ids=["broadcast", "joined"])
def test_heavily_duplicated_text_keeps_lexicon_terms_and_matches_near_duplicate(
    spark, configure, broadcast_terms
):
    configure(imatch.BROADCAST_TERMS.setting, broadcast_terms)
    text = prose("copied")
    near_duplicate = prose("copied") + " postscript"
    texts = [text] * 100 + [near_duplicate] + [prose(n) for n in range(199)]
    lexicon = imatch.build_lexicon(
        documents(spark, list(enumerate(texts))).repartition(3)
    )
    pairs = spark.createDataFrame(
        [(0, text, near_duplicate), (1, text, prose(0)), (2, text, "")],
        ["id", "a", "b"],
    )
    result = imatch.add_fingerprints(pairs, lexicon, {"a": "a", "b": "b"}).select(
        "id", imatch.estimate_similarity("a", "b")
    )
    near_duplicate_score, unrelated_score, empty_score = (
        score for _, score in sorted(result.collect())
    )
    assert near_duplicate_score > 0.9 and unrelated_score < 0.25 and empty_score == 0
    assert_same_rows(
        lexicon.collect(),
        reference_lexicon(texts, imatch.MIN_IDF, imatch.MAX_IDF).items(),
    )


def test_similarity_ignores_order_case_repeats_and_terms_outside_idf_range(spark):
    lexicon = imatch.build_lexicon(
        documents(spark, [(n, f"everywhere {prose(n)}") for n in range(20)])
    )
    variant = (
        " ".join(reversed(prose(0).upper().split() * 2)) + ", everywhere unheardof"
    )
    pairs = spark.createDataFrame(
        [(prose(0), variant), (prose(0), prose(1)), (None, ""), (prose(0), "")],
        ["a", "b"],
    )
    result = (
        imatch.add_fingerprints(pairs, lexicon, {"a": "a", "b": "b"})
        .select(imatch.estimate_similarity("a", "b"))
        .collect()
    )
    assert [row[0] for row in result] == [1, pytest.approx(0, abs=0.25), 1, 0]


@pytest.mark.parametrize("broadcast_terms", [10**6, 0], ids=["broadcast", "joined"])
def test_texts_without_lexicon_terms_match_only_if_similar(
    spark, configure, broadcast_terms
):
    configure(imatch.BROADCAST_TERMS.setting, broadcast_terms)
    lexicon = spark.range(1).select(F.xxhash64(F.lit("elsewhere")).alias("term"))
    expected = [
        ("one two", "three four", 0),
        ("one two", "", 0),
        ("?!", "\U0001f600", 0),
        ("?!", "?!", 1),
        ("one two", "Two, one", 1),
        (prose(0), prose(0) + " postscript", pytest.approx(0.98, abs=0.1)),
    ]
    pairs = spark.createDataFrame([row[:2] for row in expected], ["a", "b"])
    result = imatch.add_fingerprints(pairs, lexicon, {"x": "a", "y": "b"}).select(
        "a", "b", imatch.estimate_similarity("x", "y")
    )
    assert {(a, b): score for a, b, score in result.collect()} == {
        (a, b): score for a, b, score in expected
    }


def test_similarity_approximates_jaccard_for_short_and_long_texts(spark):
    rng, rows = np.random.default_rng(0), []
    for size, jaccard in [
        (40, 0.0),
        (40, 0.5),
        (40, 0.9),
        (1000, 0.0),
        (1000, 0.5),
        (1000, 0.9),
    ] * 40:
        ids = rng.integers(-(2**63), 2**63, size)
        offset = round(size * (1 - jaccard) / 2)
        rows.append(
            (
                size,
                jaccard,
                *imatch.compute_signatures(
                    [np.sort(ids[offset:]), np.sort(ids[: size - offset])]
                ).tolist(),
            )
        )
    pairs = spark.createDataFrame(
        rows, "size int, share double, a array<bigint>, b array<bigint>"
    )
    for _, jaccard, mean in rows_of(
        pairs.groupBy("size", "share").agg(F.avg(imatch.estimate_similarity("a", "b")))
    ):
        assert mean == pytest.approx(jaccard, abs=0.1)


def test_handles_empty_input_and_empty_lexicon(spark, no_docs):
    lexicon = imatch.build_lexicon(no_docs)
    assert imatch.add_fingerprints(no_docs, lexicon).collect() == []
    result = (
        imatch.add_fingerprints(documents(spark, [(1, "text"), (2, "")]), lexicon)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        result[0].fingerprint
        == imatch.compute_signatures([imatch.extract_term_ids("text")])[0].tolist()
    )
    assert set(result[1].fingerprint) == {0}
