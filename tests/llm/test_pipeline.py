"""Tests for each pipeline stage on the corpus plus synthetic documents, and on edge-case and empty tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoptrail.llm import tables
from shoptrail.sources import filesystem
from shoptrail.workspace import materialize
from tests.llm.made_up import assert_preserves_columns, documents

CLEAN, COPY, NEAR_COPY, TOXIC = range(10**6, 10**6 + 4)


def run_stages(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, data_dir))
    return results


def count_doc_ids(df):
    return Counter(row.doc_id for row in df.select("doc_id").collect())


@pytest.fixture
def unlabelled_dir(spark, corpus_dir, no_docs, tmp_path):
    tables.read_labels(spark, corpus_dir).limit(0).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def test_each_stage_outputs_expected_documents(spark, corpus_dir):
    text = " ".join(f"item{number}" for number in range(2000))
    added = [
        (CLEAN, text),
        (COPY, text.upper()),
        (NEAR_COPY, f"{text} more"),
        (TOXIC, "worthless idiot, stupid clown"),
    ]
    docs = tables.documents(spark, corpus_dir).union(documents(spark, added))
    results = run_stages(spark, docs, corpus_dir)
    counts = {name: count_doc_ids(df) for name, df in results.items()}
    retained_ids = [
        sorted(n for n in counts[name] if n >= CLEAN)
        for name in ("toxicity", "exact_dedup", "near_dedup")
    ]
    assert retained_ids == [[CLEAN, COPY, NEAR_COPY], [COPY, NEAR_COPY], [COPY]]

    labelled_clean = count_doc_ids(
        tables.read_labels(spark, corpus_dir).filter(F.col("toxic") == 0)
    )
    assert (labelled_clean - counts["toxicity"]).total() < 0.01 * labelled_clean.total()
    assert (
        counts["toxicity"].keys()
        > counts["exact_dedup"].keys()
        > counts["near_dedup"].keys()
        > counts["mix_sources"].keys()
    )
    assert 1 < max(counts["mix_sources"].values()) <= 3
    assert counts["tokenize"] == counts["mix_sources"]
    assert [df.dtypes == docs.dtypes for df in results.values()] == [
        True,
        True,
        True,
        True,
        False,
    ]


def test_all_stages_handle_edge_case_rows_and_extra_columns(
    spark, odd_docs, unlabelled_dir
):
    results = run_stages(spark, odd_docs, unlabelled_dir)
    assert [
        results[name].count() for name in ("toxicity", "exact_dedup", "near_dedup")
    ] == [17, 12, 10]
    assert_preserves_columns(results["mix_sources"])
    assert count_doc_ids(results["tokenize"].filter("n_tokens > 0")) == count_doc_ids(
        results["mix_sources"]
    )


def test_run_deletes_intermediate_results(spark, corpus_dir, monkeypatch):
    files = []
    stage = (
        "copy",
        lambda spark, docs, data_dir: files.append(docs.inputFiles()[0]) or docs,
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage] * 3)
    assert count_doc_ids(corpus_pipeline.run(spark, corpus_dir)) == count_doc_ids(
        tables.documents(spark, corpus_dir)
    )
    assert [filesystem.exists(spark, file) for file in files] == [True, False, False]


def test_empty_input_returns_no_tokens(spark, unlabelled_dir):
    tokens = corpus_pipeline.run(spark, unlabelled_dir)
    assert (tokens.columns, tokens.collect()) == (
        ["doc_id", "token_ids", "n_tokens", "decoded_sha256"],
        [],
    )
