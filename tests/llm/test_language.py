"""Test language identification on held-out documents and against exact kernel ridge regression."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoptrail.llm import language, queries
from tests.comparison import assert_same_rows, query
from tests.llm.made_up import EDGE_CASE_ROWS, assert_preserves_columns, documents

SENTENCES = [
    ("the weather is fine and the children are playing", "en"),
    ("where is the nearest railway station", "en"),
    ("das Wetter ist schön und die Kinder spielen", "de"),
    ("wo ist der nächste Bahnhof", "de"),
    ("погода хорошая и дети играют", "ru"),
    ("где ближайший вокзал", "ru"),
]


@pytest.fixture(scope="module")
def model(spark):
    unusable = [
        SENTENCES[0],
        ("no label", None),
        ("12345", "digits"),
        (None, "nothing"),
        ("", "nothing"),
    ]
    return language.train_language_model(
        documents(spark, [(None, *row) for row in SENTENCES + unusable])
    )


def reference_kernel_matrix(texts, others):
    def ngrams(text):
        padded = f" {text.lower()} "
        return {
            padded[start : start + n]
            for n in (1, 2, 3, 4)
            for start in range(len(padded) - n + 1)
        }

    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in map(ngrams, others)]
            for a in map(ngrams, texts)
        ]
    )


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(model):
    texts = [text for text, _ in SENTENCES]
    test_texts = ["The children are at the station", "die Kinder", "дети на вокзале"]
    assert model.languages == ("de", "en", "ru")
    one_hot = np.array(
        [[label == name for name in model.languages] for _, label in SENTENCES], float
    )
    scores = reference_kernel_matrix(test_texts, texts) @ np.linalg.solve(
        reference_kernel_matrix(texts, texts) + 0.03 * np.eye(len(texts)), one_hot
    )
    predictions = model.predict(pa.array(test_texts)).to_pylist()
    assert [row["lang"] for row in predictions] == ["en", "de", "ru"]
    assert [row["score"] for row in predictions] == pytest.approx(
        scores.max(axis=1), abs=0.02
    )


def test_identifies_language_of_held_out_documents(spark, corpus_dir):
    labels = dict(query(corpus_dir, "SELECT doc_id, lang FROM documents"))
    predictions = queries.languages(spark, corpus_dir).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels)
    assert 0.2 < len(is_correct) / len(predictions) < 0.3
    assert np.mean(is_correct) > 0.98
    assert all(0 <= row.score <= 1 for row in predictions)


def test_preserves_edge_case_rows_and_marks_texts_without_letters_undetermined(
    model, odd_docs
):
    predictions = language.identify_language(odd_docs, model)
    rows = predictions.select("doc_id", "language.*").collect()
    assert_same_rows([row[:1] for row in rows], [row[:1] for row in EDGE_CASE_ROWS])
    assert_same_rows(
        [row for row in rows if row.lang == "und"],
        [(n, "und", 0.0) for n in (3, 4, 5, None)],
    )
    assert_preserves_columns(predictions, "language")
    assert language.train_language_model(odd_docs).languages == ("en", "es")


def test_duplicates_and_texts_without_letters_do_not_reduce_sample_size(spark):
    def make_docs(count, text, label):
        return spark.range(count, numPartitions=2).select(
            text.alias("text"), F.lit(label).alias("lang")
        )

    docs = make_docs(100_000, F.lit("immer derselbe Satz"), "de").union(
        make_docs(100_000, F.col("id").cast("string"), "ru")
    )
    for text, label in SENTENCES[::2]:
        docs = docs.union(make_docs(300, F.concat_ws(" ", F.lit(text), "id"), label))
    examples = language._sample_examples(docs, "lang", "text", 20)
    assert dict(examples.groupBy("label").count().collect()) == {
        "de": 20,
        "en": 20,
        "ru": 20,
    }


def test_ngrams_cover_entire_long_text_across_window_boundaries():
    assert (
        language.extract_ngram_features("a" * (2**20 - 3) + "wxyz")
        == language.extract_ngram_features("aaaawxyz")
    ).all()


def test_ties_resolve_to_first_language():
    zero_weight_model = language.LanguageModel(
        ("aa", "bb"), np.zeros((2**16, 2), np.float32), 4
    )
    assert zero_weight_model.predict(pa.array(["text"])).to_pylist() == [
        {"lang": "aa", "score": 0.0}
    ]


def test_predicts_undetermined_when_training_set_is_empty(spark, no_docs):
    empty_model = language.train_language_model(no_docs)
    assert language.identify_language(no_docs, empty_model).collect() == []
    assert language.identify_language(
        documents(spark, [(1, "text")]), empty_model
    ).first().language == ("und", 0.0)
