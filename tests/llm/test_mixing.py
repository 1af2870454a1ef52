"""Tests for source mixing against a reference weighted fair queue."""

from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from shoptrail.llm import mixing, queries
from shoptrail.llm.rows import document_key, hash_to_unit_interval
from tests.comparison import assert_same_rows, get_physical_plan, query, rows_of
from tests.llm.made_up import EDGE_CASE_ROWS, assert_preserves_columns, documents, prose


def test_source_targets_redistribute_excess_from_capped_sources():
    sizes = {"a": 10, "b": 110, "c": 880, "unweighted": 5, None: 0}
    weights = {"a": 3, "b": 1, "c": 1, None: 2}
    assert mixing.compute_source_targets(sizes, weights, 1000) == {
        "a": 30,
        "b": 330,
        "c": 640,
        "unweighted": 0,
        None: 0,
    }
    assert mixing.compute_source_targets({"a": 9, "b": 9}, {"a": 1, "b": 2}, 10) == {
        "a": Fraction(10, 3),
        "b": Fraction(20, 3),
    }
    assert mixing.compute_source_targets({"a": 9}, {"a": 1}, 100) == {"a": 27}


def test_mix_matches_reference_fair_queue_regardless_of_partitioning(spark, configure):
    rows = [
        (n, prose(n, 1 + n * 7 % 23), "en", "abc"[(n % 3 > 0) + (n % 30 == 1)])
        for n in range(300)
    ]
    docs = documents(spark, rows)
    weights = {"a": 1, "b": 2, "c": 3}
    budget = 3000
    sort_key = hash_to_unit_interval(
        F.xxhash64(F.lit(0), document_key("doc_id", "text", "source"))
    )
    sort_keys = dict(docs.select("doc_id", sort_key).collect())
    sizes = {n: len(text.split()) for n, text, *_ in rows}
    queues = {
        name: sorted((row[0] for row in rows if row[3] == name), key=sort_keys.get)
        for name in weights
    }
    targets = mixing.compute_source_targets(
        {name: sum(map(sizes.get, ids)) for name, ids in queues.items()},
        weights,
        budget,
    )
    schedule = sorted(
        (tokens / float(targets[name]), name, n)
        for name, ids in queues.items()
        for n, tokens in zip(ids * 3, accumulate(map(sizes.get, ids * 3)))
    )
    expected = [
        n
        for (*_, n), total in zip(schedule, accumulate(sizes[n] for *_, n in schedule))
        if total <= budget
    ]

    for num_partitions in (2, 7):
        configure("spark.sql.adaptive.coalescePartitions.enabled", num_partitions == 2)
        mixed_df = mixing.mix_sources(
            docs.repartition(num_partitions), weights, budget
        ).documents("place")
        assert rows_of(mixed_df.select("place", "doc_id")) == list(enumerate(expected))


def test_each_corpus_source_is_within_one_document_of_target(spark, corpus_dir):
    report = queries.source_mix(spark, corpus_dir).toPandas()
    sizes_sql = r"SELECT doc_id, len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')) FROM documents"
    assert_same_rows(
        report[["doc_id", "size"]].values.tolist(), query(corpus_dir, sizes_sql)
    )
    assert (report["taken"] <= 3 * report["size"]).all()
    total = report["size"].sum()
    sources = report.groupby("source")
    weights = [index % 3 + 1 for index in range(len(sources))]
    for weight, (_, group) in zip(weights, sources):
        assert set(group["source_size"]) == {group["size"].sum()}
        assert group["target"].max() == pytest.approx(total * weight / sum(weights))
        assert abs(group["taken"].sum() - group["target"].max()) < report["size"].max()
    assert total - report["size"].max() < report["taken"].sum() <= total


def test_report_covers_edge_case_rows_and_matches_output_counts(odd_docs):
    assert mixing.list_sources(odd_docs) == [
        "",
        "news",
        "web",
        "～",
        "\U0001f600",
        None,
    ]
    mix = queries.mix_by_standard_weights(odd_docs)
    report = mix.report().collect()
    mixed_df = mix.documents()
    assert_same_rows(
        [row[:2] for row in report],
        [(n, len((text or "").encode().split())) for n, text, *_ in EDGE_CASE_ROWS],
    )
    assert {row.copies for row in report if row.size < 1000} == {0, 3}
    assert all(row.copies == 0 for row in report if row.size == 0)
    copies = Counter(row.doc_id for row in report for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.select("doc_id").collect()) == copies
    assert mixed_df.columns == odd_docs.columns
    assert_preserves_columns(mixed_df)


@pytest.mark.parametrize("budget", [0, 700, 4000])
def test_omitting_positions_returns_same_rows_without_shuffle(spark, budget):
    rows = [
        (
            n if n % 9 else None,
            prose(n, n % 17),
            "en",
            ["a", "b", None, "unweighted"][n % 4],
        )
        for n in range(300)
    ]
    mix = mixing.mix_sources(
        documents(spark, rows), {"a": 1, "b": 5, None: 2}, budget, seed=7
    )
    assert rows_of(mix.documents()) == rows_of(mix.documents("place").drop("place"))
    assert ") Exchange" not in get_physical_plan(mix.documents())


def test_keeps_only_duplicates_before_budget_cutoff(spark):
    docs = documents(
        spark,
        [(1, "x y", "en", "a")] * 5
        + [(2, "x y z u v w t", "en", "b"), (3, None, "en", "a")],
    )
    mixed_df = mixing.mix_sources(docs, {"a": 1, "b": 1}, budget=28).documents()
    assert rows_of(mixed_df.groupBy("doc_id").count()) == [(1, 7), (2, 2)]


def test_breaks_finish_time_ties_by_source_order(spark):
    docs = documents(
        spark, [(1, "x y", "en", None), (2, "x y", "en", "b"), (3, "x y", "en", "a")]
    )
    mixed_df = mixing.mix_sources(docs, {"a": 1, "b": 1, None: 1}, budget=4).documents(
        "place"
    )
    assert rows_of(mixed_df.select("place", "doc_id")) == [(0, 3), (1, 2)]


def test_empty_input_returns_empty_mix(no_docs):
    mix = queries.mix_by_standard_weights(no_docs)
    assert mix.report().collect() == mix.documents().collect() == []


def test_too_many_sources_raises_instead_of_truncating(odd_docs, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 5)
    with pytest.raises(ValueError, match="more than 5 sources"):
        mixing.list_sources(odd_docs)
