"""Test BPE encoding and decoding against the `tokenizers` library, and merging against a brute-force search."""

import json
import os
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import bpe, queries
from tests.comparison import assert_same_rows, query
from tests.llm.made_up import EDGE_CASE_ROWS, assert_preserves_columns

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])

TEXT_FRAGMENTS = [
    *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|> <| the ing aaa 's 'LL 2024 ... ΟΔΟΣ İ ß é 世界 \U0001f600 ½".split(),
    *" \n\t\x00\x1c\x85\xa0\xad\u180e\u200b \ufeff",
]

hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    return bpe.Tokenizer.load(request.param), tokenizers.Tokenizer.from_file(
        str(TOKENIZER_DIR / request.param)
    )


def encode_and_decode(reference, text):
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


def code_points(words):
    return pa.array(
        [[ord(char) for char in word] for word in words.to_pylist()],
        pa.list_(pa.int32()),
    )


@hypothesis_settings
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join))
def test_encode_and_decode_match_reference_tokenizer(both, text):
    tokenizer, reference = both
    ids = tokenizer.encode(pa.array([text]))
    assert (
        ids[0].as_py(),
        tokenizer.decode(ids)[0].as_py().decode(),
    ) == encode_and_decode(reference, text)


@hypothesis_settings
@given(st.lists(st.integers(0, 1), min_size=1, max_size=20))
def test_merge_table_matches_brute_force_search(symbols):
    pairs = [(0, 0), (0, 1), (2, 2), (1, 2), (3, 0), (2, 0), (5, 3)]
    merges = {pair: (rank, rank + 2) for rank, pair in enumerate(pairs)}
    expected = list(symbols)
    while candidates := [
        (merges[pair], index)
        for index, pair in enumerate(pairwise(expected))
        if pair in merges
    ]:
        (_, merged), index = min(candidates)
        expected[index : index + 2] = [merged]
    merge_table = bpe.MergeTable(
        [(*pair, merged) for pair, (_, merged) in merges.items()]
    )
    assert merge_table.apply(
        np.array(symbols * 2), np.arange(3) * len(symbols)
    ).to_pylist() == [expected, expected]


@hypothesis_settings
@given(
    st.integers(0, 4),
    st.lists(
        st.lists(st.lists(st.text("ab", max_size=3), max_size=4), max_size=3),
        max_size=5,
    ),
)
def test_cache_size_does_not_affect_token_ids(cache_size, batches):
    cache = bpe.WordCache(cache_size)
    for batch in batches:
        ids = cache.substitute(pa.array(batch, pa.list_(pa.string())), code_points)
        assert ids.to_pylist() == [
            [ord(char) for char in "".join(words)] for words in batch
        ]


def test_caches_only_most_frequent_short_words():
    cache = bpe.WordCache(2)
    long_word = "x" * 1000
    cache_misses = []
    words = pa.array([["a", "rare", "b", "a", "b", *[long_word] * 5]])
    for _ in range(2):
        cache.substitute(
            words,
            lambda uncached: cache_misses.append(uncached.to_pylist())
            or code_points(uncached),
        )
    assert cache_misses == [["a", "rare", "b", long_word], ["rare", long_word]]


def test_encodes_very_long_word_without_truncation(both):
    tokenizer, reference = both
    text = "theremin" * 25_000 + " end"
    assert (
        tokenizer.encode(pa.array([text]))[0].as_py()
        == encode_and_decode(reference, text)[0]
    )


def test_encodes_and_decodes_all_edge_case_rows(both, odd_docs):
    tokenizer, reference = both
    result = bpe.decode(bpe.encode(odd_docs, tokenizer), tokenizer)
    expected = [
        (doc_id, *encode_and_decode(reference, text))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        result.select("doc_id", "token_ids", "decoded").collect(), expected
    )
    assert_preserves_columns(result.filter("doc_id = 1"), "token_ids", "decoded")


def test_decode_handles_unknown_ids_and_invalid_utf8(spark, no_docs):
    tokenizer = bpe.Tokenizer.load("byte_bpe_50k.json")
    df = spark.createDataFrame(
        [(None,), ([],), ([64, None, -1, 10**6, 65],), ([127],)],
        "token_ids array<bigint>",
    )
    assert [row.decoded for row in bpe.decode(df, tokenizer).collect()] == [
        "",
        "",
        "ab",
        "\ufffd",
    ]
    assert bpe.decode(bpe.encode(no_docs, tokenizer), tokenizer).collect() == []


def test_corpus_digests_match_reference_tokenizer(spark, corpus_dir):
    reference = tokenizers.Tokenizer.from_file(
        str(TOKENIZER_DIR / queries.TOKENIZER_FILE)
    )

    def build_expected_row(doc_id, text):
        ids, decoded = encode_and_decode(reference, text)
        return (
            doc_id,
            len(ids),
            *(
                sha256(part.encode()).hexdigest()
                for part in (" ".join(map(str, ids)), decoded)
            ),
        )

    expected = [
        build_expected_row(*row)
        for row in query(corpus_dir, "SELECT doc_id, text FROM documents")
    ]
    assert_same_rows(queries.token_digests(spark, corpus_dir).collect(), expected)


def test_rejects_unsupported_pre_tokenizer():
    config = json.loads((TOKENIZER_DIR / "byte_bpe_50k.json").read_bytes())
    with pytest.raises(ValueError, match="not supported"):
        bpe.Tokenizer(config | {"pre_tokenizer": {"type": "Metaspace"}})
