"""Language identification by kernel ridge regression with a string kernel.

The kernel counts the character n-grams, of all lengths up to a limit, that two texts share, normalized
so that a text's self-similarity is 1. Texts are compared only with a small set of landmarks
(the Nyström method), so tasks can accumulate the normal equations and the resulting system has one row
and column per landmark. A one-vs-rest regression is fitted for each language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.rows import hash_to_unit_interval
from shoptrail.llm.texts import map_texts, readable
from shoptrail.workspace import materialize, ship_library

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
NUM_LANDMARKS = 256
EXAMPLES_PER_LANGUAGE = 1_000

# The model has one weight column per language, so label columns with higher cardinality are rejected.
MAX_LANGUAGES = 250

# Number of hash bits used to bucket n-grams (feature hashing).
_NGRAM_HASH_BITS = 16
_NUM_NGRAM_BUCKETS = 1 << _NGRAM_HASH_BITS

# Odd multiplier for Fibonacci hashing (2^32 / golden ratio), which spreads consecutive values evenly.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Minimum expected sample size, so sampling variance does not undersample a language when few examples are requested.
_MIN_SAMPLE_SIZE = 100

_TEXTS_PER_BATCH = 32
_CHARS_PER_CHUNK = 1 << 20
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier whose `weights` matrix has one row per n-gram bucket and one column per language.

    The weights are the landmark presence matrix times the landmark coefficients, so a single product with
    a batch of texts is equivalent to evaluating the kernel against every landmark and applying the coefficients.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    longest_gram: int

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the highest-scoring `lang` for each text, with its regression `score` clipped to [0, 1]."""
        scores = [np.zeros((0, len(self.languages)))]
        scores += [
            presence @ self.weights * scale
            for presence, scale in _iter_feature_batches(texts, self.longest_gram)
        ]
        scores = np.concatenate(scores)
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
        labels = pa.array([*self.languages, UNDETERMINED]).take(
            np.where(is_valid, scores.argmax(1), len(self.languages))
        )
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores.max(1).clip(0, 1) * is_valid)], ["lang", "score"]
        )


def train_language_model(
    docs: DataFrame,
    label_column: str = "lang",
    text_column: str = "text",
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    landmarks: int = NUM_LANDMARKS,
    longest_gram: int = MAX_NGRAM_LENGTH,
    ridge: float = 0.03,
) -> LanguageModel:
    """Train on up to `examples_per_language` distinct, untruncated texts per language, sampled by hash.

    The `landmarks` are split evenly across languages, with at least one each. Rows with a null label or no
    letters are skipped, and duplicates count once. If no examples remain, as with empty input, the model
    predicts `und` for every text. Other columns are not read.
    """
    ship_library(docs.sparkSession)
    examples = _sample_examples(docs, label_column, text_column, examples_per_language)
    languages = sorted(
        language
        for (language,) in examples.filter(F.col("rank") == 1).select("label").collect()
    )
    if not languages:
        return LanguageModel(
            (UNDETERMINED,), np.zeros((_NUM_NGRAM_BUCKETS, 1), np.float32), longest_gram
        )

    feature_bits = map_texts(
        docs.sparkSession, partial(_pack_ngram_features, longest_gram), "text", "binary"
    )
    landmark_rows = examples.filter(
        F.col("rank") <= max(landmarks // len(languages), 1)
    ).select("label", "rank", feature_bits)
    packed_landmarks = np.array(
        [np.frombuffer(row[2], np.uint8) for row in sorted(landmark_rows.collect())]
    )
    broadcast_landmarks = docs.sparkSession.sparkContext.broadcast(packed_landmarks)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _compute_normal_equations(
            batches, broadcast_landmarks.value, languages, longest_gram
        )

    partial_sums = examples.mapInArrow(
        compute_partial_sums, "cell bigint, value double"
    )
    cell_sums = (
        partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    normal_equations = (
        cell_sums.sort_by("cell")["value"].to_numpy().reshape(len(packed_landmarks), -1)
    )
    ngram_ids, basis = _build_landmark_matrix(packed_landmarks)
    coefficients = _solve_ridge(
        (basis @ basis.T).astype(float),
        *np.hsplit(normal_equations, [len(packed_landmarks)]),
        ridge,
    )
    weights = np.zeros((_NUM_NGRAM_BUCKETS, len(languages)), np.float32)
    weights[ngram_ids] = basis.T @ coefficients.astype(np.float32)
    return LanguageModel(tuple(languages), weights, longest_gram)


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    output: str = "language",
) -> DataFrame:
    """Add or replace the struct column `output` with `lang` and a `score` in [0, 1]. Requires no shuffle.

    Prediction uses only the text, without truncation. Text that is null or has no letters gets `und` with
    score 0. Ties go to the language that sorts first by code point. All rows, including duplicates, and
    all other columns are preserved. Empty input returns no rows.
    """
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts)

    text = F.when(F.col(text_column).rlike(_LETTER_PATTERN), readable(text_column))
    return docs.withColumn(
        output, F.arrow_udf(predict, "struct<lang: string, score: double>")(text)
    )


def extract_ngram_features(
    text: str, longest_gram: int = MAX_NGRAM_LENGTH
) -> np.ndarray:
    """Return a presence vector of hashed n-grams for the text, lowercased and padded with a space at each end."""
    presence = np.zeros(_NUM_NGRAM_BUCKETS, bool)
    text = f" {text.lower()} "
    for start in range(0, len(text), _CHARS_PER_CHUNK):
        chunk = text[start : start + _CHARS_PER_CHUNK + longest_gram - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        hashes = np.full(len(code_points) + 1, _HASH_MULTIPLIER)
        for offset in range(longest_gram):
            hashes = (hashes[:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER
            presence[hashes >> (32 - _NGRAM_HASH_BITS)] = True
    return presence


def _sample_examples(
    docs: DataFrame, label_column: str, text_column: str, max_examples: int
) -> DataFrame:
    """Return `text`, `label` and `rank` for up to `max_examples` texts per language, taking the lowest hashes."""
    label = F.col(label_column).cast("string")
    labelled = docs.filter(label.isNotNull()).select(
        label.alias("label"), readable(text_column).alias("text")
    )
    text_hash = F.xxhash64("text")
    has_letter = F.col("text").rlike(_LETTER_PATTERN)
    # Only distinct texts containing a letter are sampled, so the sampling rate must be based on their count.
    counts = (
        labelled.groupBy("label")
        .agg(F.count_distinct(F.when(has_letter, text_hash)))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{label_column} has more than {MAX_LANGUAGES} different values"
        )
    # Downsample first so only about twice the requested number of texts is shuffled and ranked.
    rates = {
        language: max(2 * max_examples, _MIN_SAMPLE_SIZE) / count
        for language, count in counts
        if count
    }
    sample_rate = F.coalesce(
        *(F.when(F.col("label") == language, rate) for language, rate in rates.items()),
        F.lit(0.0),
    )
    sample_key = hash_to_unit_interval(text_hash)
    sampled = labelled.filter((sample_key < sample_rate) & has_letter).distinct()
    ranked = sampled.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("label").orderBy(sample_key, "text")),
    )
    return materialize(ranked.filter(F.col("rank") <= max_examples))


def _pack_ngram_features(longest_gram: int, text: str) -> bytes:
    return np.packbits(extract_ngram_features(text, longest_gram)).tobytes()


def _iter_feature_batches(
    texts: pa.Array, longest_gram: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each batch's presence matrix and a column vector of factors that L2-normalize its rows."""
    matrix = np.empty((_TEXTS_PER_BATCH, _NUM_NGRAM_BUCKETS), np.float32)
    for start in range(0, len(texts), _TEXTS_PER_BATCH):
        rows = [
            extract_ngram_features(text.as_py() or "", longest_gram)
            for text in texts.slice(start, _TEXTS_PER_BATCH)
        ]
        ngram_counts = np.array([[np.count_nonzero(row)] for row in rows])
        yield np.stack(rows, out=matrix[: len(rows)]), ngram_counts**-0.5


def _build_landmark_matrix(
    packed_landmarks: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ids found in any landmark, and the landmark presence matrix over them with L2-normalized rows."""
    presence = np.unpackbits(packed_landmarks, axis=1)
    ngram_ids = np.flatnonzero(presence.any(axis=0))
    return ngram_ids, presence[:, ngram_ids] * (
        presence.sum(axis=1, keepdims=True) ** -0.5
    ).astype(np.float32)


def _compute_normal_equations(
    batches: Iterator[pa.RecordBatch],
    packed_landmarks: np.ndarray,
    languages: list[str],
    longest_gram: int,
) -> pa.RecordBatch:
    """Compute one partition's partial sum of [K'K | K'Y], for text-landmark kernel matrix K and one-hot labels Y."""
    ngram_ids, basis = _build_landmark_matrix(packed_landmarks)
    sums = np.zeros((len(packed_landmarks), len(packed_landmarks) + len(languages)))
    for batch in batches:
        feature_batches = _iter_feature_batches(batch["text"], longest_gram)
        kernels = np.concatenate(
            [
                presence.take(ngram_ids, axis=1) @ basis.T * scale
                for presence, scale in feature_batches
            ]
        )
        one_hot_labels = np.equal.outer(
            np.array(batch["label"].to_pylist(), object), np.array(languages, object)
        )
        sums += kernels.T @ np.hstack([kernels, one_hot_labels])
    return pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})


def _solve_ridge(
    landmark_kernel: np.ndarray,
    gram_matrix: np.ndarray,
    moments: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Solve for the landmark coefficients, dropping components of the landmark kernel with near-zero eigenvalues."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    keep_mask = eigenvalues > 1e-5 * eigenvalues[-1]
    whitening = eigenvectors[:, keep_mask] / np.sqrt(eigenvalues[keep_mask])
    return whitening @ np.linalg.solve(
        whitening.T @ gram_matrix @ whitening + ridge * np.eye(keep_mask.sum()),
        whitening.T @ moments,
    )
