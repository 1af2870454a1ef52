"""Tests for the toxicity classifier chain on held-out documents. All insults and threats here are synthetic."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.llm import queries, tables, toxicity
from shoptrail.llm.logistic import fit_lasso, sigmoid
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    documents,
    prose,
)

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"


@pytest.fixture(scope="module")
def chain(spark):
    labels = [
        (n, int(n % 5 == 0), int(n % 7 == 0), int(n % 5 == 0 or n % 7 == 0))
        for n in range(300)
    ]
    rows = [
        (n, prose(n) + " you" + insult * " Buffoon" + threat * " I pummel")
        for n, insult, threat, _ in labels
    ]
    edge_case_labels = [
        (None, 1, 1, 1),
        (1, None, None, None),
        labels[5],
        (999, 1, 1, 1),
        (300, None, 0, 0),
    ]
    docs = documents(spark, [*rows, rows[5], (None, "no id"), (300, None)])
    return toxicity.train_chain(
        docs,
        spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA),
        CATEGORIES,
    )


def test_distinguishes_categories_on_unseen_text(chain):
    for suffix, expected in {
        "": [0, 0, 0],
        " BUFFOON!": [1, 0, 1],
        " or I pummel you": [0, 1, 1],
    }.items():
        assert [
            round(probability)
            for probability in chain.predict(prose("new") + suffix).values()
        ] == expected


def test_detects_insult_at_end_of_long_text(chain):
    assert (
        chain.predict(LONG_TEXT)["toxic"]
        < 0.5
        < chain.predict(LONG_TEXT + " you buffoon")["toxic"]
    )


def test_repeated_stem_feature_requires_min_count_and_frequency():
    assert b"buff+" in toxicity.cues("buffoon buffoons" + " so" * 397)
    assert b"buff+" not in toxicity.cues("buffoon buffoons" + " so" * 398)
    assert b"buff+" not in toxicity.cues("buffoon")


def test_benign_word_sharing_insult_stem_is_not_flagged(spark):
    """Each insult is unique, so the model can only learn the stem, which also occurs in a quarter of clean texts."""
    insults = {
        n: f" buff{prose(n, 1)}{n} buff{prose(-n, 1)}{n}" for n in range(0, 400, 5)
    }
    rows = [
        (n, prose(n) + insults.get(n, f" buff{prose(n, 1)}" * (n % 5 == 1)))
        for n in range(400)
    ]
    labels = spark.createDataFrame(
        [(n, 0, 0, int(n in insults)) for n in range(400)], LABELS_SCHEMA
    )
    model = toxicity.train_chain(documents(spark, rows), labels, ["toxic"])
    assert model.predict(prose("new") + " buffet")["toxic"] < 0.1
    assert model.predict(prose("new") + " buffoonish buffoons")["toxic"] > 0.9


def test_prefix_filter_preserves_requested_features():
    text = f"{prose(1, 100)} Ñandú ñandúes a I x1 Überraschung überraschend"
    for feature in toxicity.cues(text):
        assert (
            feature
            in toxicity.cues(text, toxicity.feature_prefixes([feature]))
            <= toxicity.cues(text)
        )


def test_later_classifiers_use_earlier_probabilities(chain):
    assert [len(classifier.earlier) for classifier in chain.links] == [0, 1, 2]
    classifiers = toxicity.CategoryClassifier(
        "insult", -4.0, {b"oaf$": 8.0}, ()
    ), toxicity.CategoryClassifier("toxic", -3.0, {}, (6.0,))
    assert toxicity.ClassifierChain(classifiers).predict("an oaf")[
        "toxic"
    ] == pytest.approx(sigmoid(-3 + 6 * sigmoid(4.0)))


def test_overfitted_classifier_gets_low_downstream_weight(spark):
    """Both labels share the same random value, so in-sample predictions of the first would leak the second."""
    rng = random.Random(0)
    labels = spark.createDataFrame(
        [(n, *[int(rng.random() < 0.2)] * 3) for n in range(300)], LABELS_SCHEMA
    )
    docs = documents(spark, [(n, prose(n, 200)) for n in range(300)])
    first, second = toxicity.train_chain(docs, labels, ["insult", "toxic"]).links
    assert len(first.cues) > 20
    assert second.earlier[0] < 1


def test_recall_and_false_positive_rate_on_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = tables.documents(spark, data_dir)
    labels = tables.read_labels(spark, data_dir)
    held_out = F.col("doc_id") % 4 == 0
    model = queries.train_toxicity_chain(docs, labels.filter(~held_out))
    scored_df = toxicity.score_toxicity(
        docs.join(labels.filter(held_out), "doc_id"), model
    )
    rejection_rates = dict(
        scored_df.groupBy("toxic")
        .agg(F.avg((F.col("toxicity.toxic") >= 0.5).cast("int")))
        .collect()
    )
    assert rejection_rates[1] > 0.87
    assert rejection_rates[0] < 0.005


def test_edge_case_rows_are_preserved_and_blank_text_scores_zero(chain, odd_docs):
    scored_df = toxicity.score_toxicity(odd_docs, chain)
    actual = scored_df.select("doc_id", F.col("toxicity.toxic") == 0).collect()
    assert_same_rows([row[:1] for row in actual], [row[:1] for row in EDGE_CASE_ROWS])
    assert {doc_id for doc_id, is_zero in actual if is_zero} == {3, 4, 5, None}
    assert_preserves_columns(scored_df, "toxicity")
    filtered_df = toxicity.drop_toxic(odd_docs, chain)
    assert (filtered_df.columns, filtered_df.count()) == (
        odd_docs.columns,
        len(EDGE_CASE_ROWS),
    )


def test_model_trained_on_empty_input_flags_nothing(spark, no_docs):
    empty_model = toxicity.train_chain(
        no_docs, spark.createDataFrame([], LABELS_SCHEMA), CATEGORIES
    )
    assert empty_model.predict("you buffoon") == dict.fromkeys(CATEGORIES, 0.0)
    assert toxicity.drop_toxic(no_docs, empty_model).collect() == []


def test_lasso_selects_duplicate_feature_with_lower_penalty():
    labels = np.arange(200) < 40
    column = (np.arange(5, 45), np.ones(40))
    _, (high_penalty_weight, low_penalty_weight), _ = fit_lasso(
        [column, column], labels, np.ones(200, bool), penalty=[4.0, 1.0]
    )
    assert high_penalty_weight == 0 < low_penalty_weight


def test_lasso_fit_is_optimal_and_ignores_held_out_rows():
    rng = np.random.default_rng(0)
    features = (rng.random((600, 5)) < 0.2).astype(float)
    labels = rng.random(600) < sigmoid(features @ [3, -2, 0, 0, 1] - 1)
    train_mask = np.arange(600) < 500
    columns = [(np.flatnonzero(column), column[column > 0]) for column in features.T]
    bias, weights, margins = fit_lasso(columns, labels, train_mask, penalty=4.0)
    assert margins == pytest.approx(features @ weights + bias)
    for weight, gradient in zip(
        weights, features[train_mask].T @ (labels - sigmoid(margins))[train_mask]
    ):
        assert gradient == pytest.approx(4 * np.sign(weight), abs=0.2 if weight else 4)
    assert (
        fit_lasso(columns, labels ^ ~train_mask, train_mask, penalty=4.0)[1] == weights
    )
