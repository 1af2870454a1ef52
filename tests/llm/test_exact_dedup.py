"""Test exact deduplication against SQL and pure-Python reference implementations."""

import re
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from shoptrail.llm import queries
from shoptrail.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparison import assert_same_rows, get_physical_plan, query, rows_of
from tests.llm.made_up import EDGE_CASE_ROWS, assert_preserves_columns


def expected_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for content, ids in groups.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, sha256(content).hexdigest())
            for doc_id in ids
        )


def test_corpus_duplicates_match_reference_sql(spark, corpus_dir):
    result = queries.exact_duplicates(spark, corpus_dir)
    assert result.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert_same_rows(result.collect(), query(corpus_dir, queries.EXACT_DUPLICATES_SQL))


def test_groups_edge_case_rows_by_full_text_with_ascii_case_folding(
    odd_docs, both_ways
):
    assert_same_rows(
        find_exact_duplicates(odd_docs).collect(),
        expected_duplicate_groups(EDGE_CASE_ROWS),
    )


def test_hash_collisions_do_not_merge_distinct_texts(odd_docs):
    result = find_exact_duplicates(
        odd_docs, digest=lambda text: (F.length(text) % 2).cast("string")
    )
    assert_same_rows(
        result.drop("digest").collect(),
        [row[:4] for row in expected_duplicate_groups(EDGE_CASE_ROWS)],
    )


def test_deduplicates_in_one_shuffle_and_preserves_columns(odd_docs, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    deduped = drop_exact_duplicates(odd_docs)
    assert deduped.columns == odd_docs.columns
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*(?:text|first)#", get_physical_plan(deduped)
            )
        )
        == 1
    )
    assert_same_rows(
        deduped.select("doc_id").collect(),
        {
            row[4]: row[1:2] for row in expected_duplicate_groups(EDGE_CASE_ROWS)
        }.values(),
    )
    assert_preserves_columns(deduped)


def test_counts_skewed_group_across_partitions_and_salts(spark):
    text = F.when(F.col("id") % 3 == 0, "the same").otherwise(
        F.col("id").cast("string")
    )
    docs = spark.range(90_000, numPartitions=9).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    groups = (
        find_exact_duplicates(docs, salts=4)
        .groupBy("group_size")
        .agg(F.count_if("kept"), F.max("keep_id"))
    )
    assert rows_of(groups) == [(1, 60_000, 89_999), (30_000, 1, 89_997)]


def test_empty_input_returns_no_rows(no_docs):
    assert find_exact_duplicates(no_docs).collect() == []
