"""Tests for secret scanning. All keys, tokens and passwords in this file are fake."""

import random
import re
import string
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import queries, secret_scan, tables
from tests.comparison import assert_same_rows, query
from tests.llm.made_up import LONG_TEXT, EDGE_CASE_ROWS, assert_preserves_columns

TEXT_FRAGMENTS = [
    "token",
    "API_KEY",
    "ſecret",
    "=",
    ": ",
    '"',
    " ",
    "AKIA",
    "MADEUP7",
    "0123abcd",
    "x.y/",
    "é\U0001f600",
    "\n",
]

NON_SECRETS = """AbstractSingletonProxyFactoryBean getElementsByClassName internationalization MAX_CONNECTIONS_PER_HOST
    com/example/shop/checkout read_parquet_table_v2 quarterly-report-2024 Donaudampfschifffahrt""".split()


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return secret_scan.train_randomness_model(
        secret_scan.generate_labelled_samples(tables.documents(spark, corpus_dir))
    )


def known_pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in secret_scan.SECRET_FORMATS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[match.lastindex]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans(text, model):
    return [span[:3] for span in secret_scan.find_secrets(text, model)]


def test_spans_use_code_point_offsets_and_break_ties_by_format_order(model):
    text = '\U0001f600 Token = "0123456789abcdef" AKIAMADEUPMADEUP12 secret: short passwd=twelve_chars'
    assert detect_spans(text, model) == [
        ("assign", 2, 27),
        ("hex", 11, 27),
        ("access", 29, 47),
        ("assign", 62, 81),
    ]


def test_match_below_min_length_still_consumes_input(model):
    assert detect_spans('token: secret = "long_enough_value"', model) == []


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_known_format_spans_match_regex_reference(model, text):
    assert [
        span for span in detect_spans(text, model) if span[0] != "random"
    ] == known_pattern_spans(text)


@pytest.mark.parametrize(
    "alphabet",
    [string.ascii_letters + string.digits, "0123456789ABCDEF", string.ascii_letters],
)
def test_detects_random_keys_of_unknown_format(model, alphabet):
    rng = random.Random(alphabet)
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(300)]
    assert (
        np.mean(
            [("random", 4, 36) in detect_spans(f"use {key}.", model) for key in keys]
        )
        > 0.97
    )


def generate_fake_keys(alphabet, length):
    rng = random.Random(alphabet)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(300)]


def test_detects_short_lowercase_keys(model):
    keys = generate_fake_keys(string.ascii_lowercase + string.digits, 16)
    assert (
        np.mean(
            [detect_spans(f"use {key}.", model) == [("random", 4, 20)] for key in keys]
        )
        > 0.9
    )


@pytest.mark.parametrize("letters", [string.ascii_letters, string.ascii_lowercase])
@pytest.mark.parametrize("after", ["", "/confirm/account"])
def test_detects_exact_key_span_in_url_path(model, letters, after):
    before = "https://example.com/account/password/reset/"
    keys = generate_fake_keys(letters + string.digits, 32)
    expected = [("random", len(before), len(before) + 32)]
    assert (
        np.mean([detect_spans(before + key + after, model) == expected for key in keys])
        > 0.97
    )
    assert detect_spans(before + "request" + after, model) == []


def test_detects_all_keys_in_long_path(model):
    separator = "/account/password/reset/request/session/"
    keys = generate_fake_keys(string.ascii_letters + string.digits, 32)
    text = "".join(separator + key for key in keys[:20])
    assert [text[start:end] for _, start, end in detect_spans(text, model)] == keys[:20]


def test_ordinary_identifiers_are_not_flagged(model):
    assert [name for name in NON_SECRETS if detect_spans(name, model)] == []


def test_detects_secret_at_end_of_long_text(model):
    assert detect_spans(f"{LONG_TEXT} {'ab12' * 4}", model) == [
        ("hex", len(LONG_TEXT) + 1, len(LONG_TEXT) + 17)
    ]


def test_corpus_counts_and_digests_match_regex_reference(spark, corpus_dir):
    def build_expected_row(doc_id, text):
        spans = known_pattern_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        return (
            doc_id,
            *map([span[0] for span in spans].count, secret_scan.SECRET_FORMATS),
            sha256(serialized.encode()).hexdigest(),
        )

    expected = [
        build_expected_row(*row)
        for row in query(corpus_dir, "SELECT doc_id, text FROM documents")
    ]
    assert_same_rows(
        queries.secret_spans(spark, corpus_dir).drop("spans").collect(), expected
    )


def test_assignment_span_covers_name_and_value(spark, tmp_path):
    rows = [(1, "é ApiKey': 'AKIAMADEUPMADEUP12' 0123456789abcdef")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    serialized = "assign:2:30,access:12:30,hex:32:48"
    expected = [(1, 1, 1, 1, sha256(serialized.encode()).hexdigest(), serialized)]
    assert_same_rows(queries.secret_spans(spark, str(tmp_path)).collect(), expected)


def test_randomness_model_learns_from_labels(spark):
    rows = [
        ("abababab", True),
        ("abababab", True),
        ("cdcdcdcd", False),
        (None, True),
        ("", False),
        ("cdcd" * 9, None),
    ]
    trained_model = secret_scan.train_randomness_model(
        spark.createDataFrame(rows, "text string, is_random boolean")
    )
    assert trained_model.evidence("cdcd") < 0 < trained_model.evidence("abab")


def test_edge_case_rows_are_preserved_with_no_spans(model, odd_docs):
    result_df = secret_scan.scan_secrets(odd_docs, model)
    assert_same_rows(
        result_df.select("doc_id", "secrets").collect(),
        [(row[0], []) for row in EDGE_CASE_ROWS],
    )
    assert_preserves_columns(result_df, "secrets")
    assert (
        secret_scan.generate_labelled_samples(odd_docs, size=10).dropna().count() == 20
    )


def test_empty_input_returns_no_rows_and_model_scores_zero(spark, no_docs):
    empty_model = secret_scan.train_randomness_model(
        secret_scan.generate_labelled_samples(no_docs, size=0)
    )
    assert empty_model.evidence("anything") == 0
    assert secret_scan.scan_secrets(no_docs, empty_model).collect() == []
