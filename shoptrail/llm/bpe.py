"""Byte-pair encoding (BPE) and decoding with a pretrained vocabulary in the `tokenizers` JSON format.

Each distinct word in a batch is stored as a doubly linked list of symbols. A priority queue orders
candidate merges by lowest rank, then leftmost position, and stale entries are skipped. All entries
with the same rank are popped together and processed as one array.
"""

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.rows import get_unused_column_name
from shoptrail.llm.texts import map_arrow_chunks, readable

# Default pre-tokenization pattern for byte-level vocabularies that do not define their own.
BYTE_LEVEL_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pre-tokenization pattern for vocabularies that use an end-of-word suffix and discard whitespace.
SPACELESS_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
)

# Visible Latin-1 bytes map to themselves; the rest map to consecutive code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = [
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
]

# Larger batches benefit more from word deduplication; this size keeps worker memory under 200 MB.
_BYTES_PER_BATCH = 3 << 20

# Per-worker word cache limits: entry count and bytes per word. The cache uses about 12 MB for prose.
_CACHE_MAX_WORDS = 1 << 18
_CACHE_MAX_WORD_BYTES = 32

# Sentinel for word boundaries and for symbols that have been merged into their left neighbour.
_NO_SYMBOL = -1


class MergeTable:
    """BPE merges (left ID, right ID, merged ID) in rank order. Each must follow the merges that produce its inputs."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        rank_by_id = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
        if not merges or any(
            rank_by_id.get(part, -1) >= rank
            for rank, merge in enumerate(merges)
            for part in merge[:2]
        ):
            raise ValueError(
                "merges that are missing or out of order are not supported"
            )
        self._by_rank = np.array(merges)
        pairs = _pack_pairs(self._by_rank[:, 0], self._by_rank[:, 1])
        self._pairs = np.sort(pairs)
        self._ranks = np.argsort(pairs).astype(np.min_scalar_type(len(pairs)))

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Apply merges to each word `symbols[offsets[i]:offsets[i + 1]]` until none match; return token IDs per word."""
        symbols = np.append(symbols, _NO_SYMBOL).astype(np.int32)
        prev_idx, next_idx = (
            np.arange(step, len(symbols) + step, dtype=np.int32) for step in (-1, 1)
        )
        prev_idx[offsets[:-1]] = next_idx[offsets[1:] - 1] = len(symbols) - 1
        rank_heap: list[int] = []
        candidates_by_rank: dict[int, list[np.ndarray]] = {}

        def push_candidates(left_idx: np.ndarray) -> None:
            for rank, positions in self._fitting(
                left_idx, _pack_pairs(symbols[left_idx], symbols[next_idx[left_idx]])
            ):
                if rank not in candidates_by_rank:
                    heapq.heappush(rank_heap, rank)
                candidates_by_rank.setdefault(rank, []).append(positions)

        push_candidates(np.arange(len(symbols) - 1))
        while rank_heap:
            rank = heapq.heappop(rank_heap)
            left_symbol, right_symbol, merged_symbol = self._by_rank[rank].tolist()
            left_idx = np.concatenate(candidates_by_rank.pop(rank))
            left_idx = left_idx[symbols[left_idx] == left_symbol]
            left_idx = left_idx[symbols[next_idx[left_idx]] == right_symbol]
            if left_symbol == right_symbol:
                left_idx = _drop_overlapping_pairs(np.unique(left_idx), next_idx)
            if len(left_idx):
                right_idx = next_idx[left_idx]
                symbols[left_idx], symbols[right_idx] = merged_symbol, _NO_SYMBOL
                next_idx[left_idx], prev_idx[next_idx[right_idx]] = (
                    next_idx[right_idx],
                    left_idx,
                )
                predecessors = prev_idx[left_idx]
                push_candidates(
                    np.concatenate(
                        [predecessors[predecessors < len(symbols) - 1], left_idx]
                    )
                )
        remaining = np.flatnonzero(symbols != _NO_SYMBOL)
        return pa.ListArray.from_arrays(
            np.searchsorted(remaining, offsets), symbols[remaining]
        )

    def _fitting(
        self, left_idx: np.ndarray, pairs: np.ndarray
    ) -> list[tuple[int, np.ndarray]]:
        """Look up `pairs` in the merge table and return the left indices of the matches, grouped by rank."""
        positions = np.searchsorted(self._pairs, pairs)
        is_match = self._pairs.take(positions, mode="clip") == pairs
        ranks = self._ranks[positions[is_match]]
        order = np.argsort(ranks, kind="stable")
        ranks, left_idx = ranks[order], left_idx[is_match][order]
        boundaries = [
            0,
            *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(),
            len(ranks),
        ]
        return [
            (ranks.item(start), left_idx[start:end])
            for start, end in pairwise(boundaries)
            if start < end
        ]


class WordCache:
    """LFU cache of token IDs for up to `most` short words, to avoid re-encoding them in later batches."""

    def __init__(self, most: int = _CACHE_MAX_WORDS):
        self._most = most
        self._known = (
            pa.array([], pa.string()),
            pa.array([], pa.list_(pa.int32())),
            np.zeros(0, np.int64),
        )

    def substitute(
        self, word_lists: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Replace each word with its token IDs, passing only distinct cache misses to `encode_fn`."""
        cached_words, ids, cached_counts = self._known
        # Dictionary encoding preserves first-seen order, so cached words keep their indices.
        dict_array = pa.concat_arrays(
            [cached_words, word_lists.values.cast(pa.string())]
        ).dictionary_encode()
        word_idx = dict_array.indices[len(cached_words) :]
        new_words = dict_array.dictionary[len(cached_words) :]
        ids = pa.concat_arrays([ids, encode_fn(new_words)])
        counts = np.bincount(word_idx.to_numpy(), minlength=len(ids))
        counts[: len(cached_words)] += cached_counts
        cacheable_idx = np.flatnonzero(
            pc.binary_length(dict_array.dictionary).to_numpy() <= _CACHE_MAX_WORD_BYTES
        )
        # Break frequency ties in favour of the newest words.
        retained_idx = cacheable_idx[
            np.argsort(counts[cacheable_idx], kind="stable")[
                max(len(cacheable_idx) - self._most, 0) :
            ]
        ]
        self._known = (
            dict_array.dictionary.take(retained_idx),
            ids.take(retained_idx),
            counts[retained_idx],
        )
        return _concat_word_ids(word_lists, ids.take(word_idx))


class Tokenizer:
    """A byte-level BPE tokenizer with normalization and pre-tokenization rules. Other tokenizer types are rejected."""

    def __init__(self, config: dict):
        model = config["model"]
        added_tokens = config["added_tokens"]
        decoder = config["decoder"]
        _reject_unsupported_options(
            model, "dropout", "continuing_subword_prefix", "ignore_merges"
        )
        for token in added_tokens:
            _reject_unsupported_options(
                token,
                "single_word",
                "lstrip",
                "rstrip",
                *["normalized"] * bool(config["normalizer"]),
            )
        if (
            model.get("type", "BPE") != "BPE"
            or decoder
            and decoder["type"] != "ByteLevel"
        ):
            raise ValueError(
                "only BPE models with a byte-level decoder or none are supported"
            )

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )
        self._inner_ids, self._final_ids = np.array(
            [[vocab[byte + end] for byte in _BYTE_TO_UNICODE] for end in ("", suffix)]
        )
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        special_tokens = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._word = regex.compile(
            _get_pre_tokenizer_pattern(_steps(config["pre_tokenizer"], "pretokenizers"))
        )
        self._drops_space = (
            self._word.pattern == SPACELESS_WORD_PATTERN
            and not re.search(r"\s", "".join(special_tokens))
        )
        normalizers = map(
            _build_normalizer, _steps(config["normalizer"], "normalizers")
        )
        self._normalizers = [
            step
            for step in normalizers
            if not (step is _collapse_whitespace and self._drops_space)
        ]

        # Without a decoder, decoding joins the raw vocabulary strings with spaces.
        unicode_to_byte = {
            ord(char): byte for byte, char in enumerate(_BYTE_TO_UNICODE)
        }
        bytes_by_id = {
            token_id: (
                token.translate(unicode_to_byte).encode("latin-1")
                if decoder
                else token.encode()
            )
            for token, token_id in vocab.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        self._strings = pa.array(
            [bytes_by_id[token_id] for token_id in range(len(bytes_by_id))], pa.binary()
        )
        self._separator = b"" if decoder else b" "
        self._memo = WordCache()

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> "Tokenizer":
        """Load a tokenizer JSON file from a local `directory`, which defaults to $TOKENIZER_DIR."""
        return cls(
            json.loads(
                Path(directory or os.environ["TOKENIZER_DIR"], filename).read_bytes()
            )
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token IDs for each text."""
        # When tokens are independent across whitespace, each distinct segment is pre-tokenized only once.
        if self._drops_space:
            return self._memo.substitute(
                pc.ascii_split_whitespace(texts), self._encode_stretches
            )
        return self._memo.substitute(self._split(texts), self._encode_words)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes, skipping unknown and null IDs."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self._strings))
        ends = id_lists.value_lengths().fill_null(0).to_numpy().cumsum()
        offsets = np.searchsorted(np.flatnonzero(in_vocab), np.append(0, ends))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._strings.take(ids[in_vocab])),
            self._separator,
        )

    def _encode_stretches(self, segments: pa.Array) -> pa.Array:
        word_lists = self._split(segments)
        dict_array = word_lists.values.dictionary_encode()
        return _concat_word_ids(
            word_lists,
            self._encode_words(dict_array.dictionary).take(dict_array.indices),
        )

    def _split(self, texts: pa.Array) -> pa.Array:
        """Pre-tokenize each text into a list of normalized words and special tokens."""
        words, offsets = [], [0]
        for text in texts.to_numpy(zero_copy_only=False):
            for part in self._special.split(text):
                if part in self._special_ids:
                    words.append(part)
                    continue
                for normalize in self._normalizers:
                    part = normalize(part)
                words += (
                    [part]
                    if self._drops_space and part.isalpha()
                    else self._word.findall(part)
                )
            offsets.append(len(words))
        return pa.ListArray.from_arrays(offsets, pa.array(words, pa.string()))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_bytes = np.frombuffer(
            "".join(words.to_numpy(zero_copy_only=False)).encode(), np.uint8
        )
        ends = pc.binary_length(words).to_numpy().cumsum()
        symbols = self._inner_ids[word_bytes]
        symbols[ends - 1] = self._final_ids[word_bytes[ends - 1]]
        special_positions = pc.index_in(words, pa.array(self._special_ids, pa.string()))
        special_ids = pa.array(
            [[token_id] for token_id in self._special_ids.values()],
            pa.list_(pa.int32()),
        )
        return pc.coalesce(
            special_ids.take(special_positions),
            self._merges.apply(symbols, np.append(0, ends)),
        )


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text_column: str = "text",
    output_column: str = "token_ids",
) -> DataFrame:
    """Add or replace `output_column` with each text's token IDs, without truncation or a shuffle.

    Null and empty texts produce empty lists. Special tokens are never added, but those in the text map to
    their IDs. All rows and other columns are preserved, including duplicates; empty input returns no rows.
    """
    return docs.withColumn(
        output_column,
        _apply_tokenizer(
            docs, tokenizer, Tokenizer.encode, readable(text_column), "array<int>"
        ),
    )


def decode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    ids_column: str = "token_ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Add or replace `output_column` with the text decoded from each ID list. Rows are preserved as in `encode`.

    Null and empty lists decode to an empty string, unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    decoded = _apply_tokenizer(
        docs, tokenizer, Tokenizer.decode, F.col(ids_column), "binary"
    )
    return docs.withColumn(output_column, readable(decoded.cast("string")))


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Apply `encode` followed by `decode`, using one Python worker instead of two."""
    temp_column = get_unused_column_name(docs, "_coded")
    return_type = "struct<ids: array<int>, decoded: binary>"
    encoded_docs = docs.withColumn(
        temp_column,
        _apply_tokenizer(
            docs, tokenizer, _encode_and_decode, readable(text_column), return_type
        ),
    )
    decoded = readable(F.col(temp_column)["decoded"].cast("string"))
    return encoded_docs.withColumns(
        {"token_ids": F.col(temp_column)["ids"], "decoded": decoded}
    ).drop(temp_column)


def _apply_tokenizer(
    docs: DataFrame,
    tokenizer: Tokenizer,
    step: Callable[[Tokenizer, pa.Array], pa.Array],
    column: Column,
    return_type: str,
) -> Column:
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return map_arrow_chunks(
        docs.sparkSession,
        lambda values: step(tokenizer_bc.value, values),
        column,
        return_type,
        _BYTES_PER_BATCH,
    )


def _encode_and_decode(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    ids = tokenizer.encode(texts)
    return pa.StructArray.from_arrays([ids, tokenizer.decode(ids)], ["ids", "decoded"])


def _pack_pairs(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    """Pack each pair of IDs into an int64 key, which is negative if either ID is `_NO_SYMBOL`."""
    return left_ids.astype(np.int64) << 32 | right_ids


def _drop_overlapping_pairs(left_idx: np.ndarray, next_idx: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of identical symbols, starting with the first, so merges do not overlap."""
    positions = np.arange(len(left_idx))
    continues_run = np.isin(left_idx, next_idx[left_idx])
    return left_idx[
        (positions - np.maximum.accumulate(np.where(continues_run, 0, positions))) % 2
        == 0
    ]


def _concat_word_ids(word_lists: pa.Array, ids: pa.Array) -> pa.Array:
    """Concatenate the per-word token `ids` into one list for each row of `word_lists`."""
    return pa.ListArray.from_arrays(ids.offsets.take(word_lists.offsets), ids.values)


def _reject_unsupported_options(config: dict, *options: str) -> None:
    if enabled := [option for option in options if config.get(option)]:
        raise ValueError(
            f"tokenizer options that are not supported: {', '.join(enabled)}"
        )


def _steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            return _lowercase_per_char
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return _collapse_whitespace
    raise ValueError(f"the normalizer {step} is not supported")


def _collapse_whitespace(text: str) -> str:
    return regex.sub(r"\s+", " ", text)


def _lowercase_per_char(text: str) -> str:
    """Lowercase the text without the word-final sigma rule that `str.lower` applies."""
    return text.replace("Σ", "σ").lower()


def _get_pre_tokenizer_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False} as step] if step.get(
            "use_regex", True
        ):
            return BYTE_LEVEL_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"the pre-tokenizer {steps} is not supported")
