"""Tests for filtering documents by key with different key filter sizes."""

import pytest
from pyspark.sql import functions as F

from shoptrail.llm import rows
from shoptrail.session import KEY_FILTER_WORDS
from tests.comparison import rows_of
from tests.llm.made_up import documents, prose


@pytest.fixture
def shuffled(monkeypatch):
    """Capture the DataFrames passed to `pick_documents`, which shuffles its input."""
    captured, original = [], rows.pick_documents
    monkeypatch.setattr(
        rows,
        "pick_documents",
        lambda docs, *args: captured.append(docs) or original(docs, *args),
    )
    return captured


@pytest.mark.parametrize(
    ("words", "most_shuffled"), [(1, 1005), (11, 250), (100_000, 5)]
)
def test_filter_size_affects_shuffled_row_count_but_not_result(
    spark, configure, shuffled, words, most_shuffled
):
    configure(KEY_FILTER_WORDS.setting, words)
    base_rows = [(n, prose(n, 3)) for n in range(1000)]
    docs = documents(
        spark,
        [
            *base_rows,
            base_rows[0],
            base_rows[1],
            (None, None),
            (None, None),
            (2, "the same id"),
        ],
    )
    expected_df = docs.filter(~(F.col("doc_id") % 10).eqNullSafe(0)).distinct()
    key = rows.document_key("doc_id", "text")
    assert rows_of(
        rows.keep_documents(docs, key, docs.select(key), expected_df.select(key))
    ) == rows_of(expected_df)
    assert 4 <= sum(df.count() for df in shuffled) <= most_shuffled
