"""Detect secrets in text, using regular expressions for known formats and a randomness model for the rest.

Two character-level Markov models are trained on labelled samples: one on random strings, one on ordinary identifiers.
A long run of key characters, or a substring of one, is flagged if it is much more likely under the random model.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.rows import hash_to_unit_interval
from shoptrail.llm.texts import map_texts, null_to_empty

# Known formats as (regex, minimum secret length), where the secret is the last capture group. The order breaks ties
# between spans with the same start. A span covers the whole match, so an assignment's span starts at the variable name.
SECRET_FORMATS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]+)", 16),
}

# Kind assigned to spans detected by the randomness model.
RANDOM_KIND = "random"

MIN_LENGTH = 16
MIN_EVIDENCE = 10.0
SAMPLE_DOCUMENTS = 500
SAMPLES_PER_CLASS = 20_000

_ALPHABET = string.ascii_letters + string.digits + "+/_-"

# One extra symbol represents both out-of-alphabet characters and start-of-string padding.
_NUM_SYMBOLS = len(_ALPHABET) + 1
_BYTE_TO_SYMBOL = np.array(
    [_ALPHABET.find(chr(byte)) % _NUM_SYMBOLS for byte in range(256)]
)

# Maps bytes that can occur in a secret to 1, so long runs can be found with a substring search.
_KEY_BYTE_MASK = bytes(chr(byte) in _ALPHABET for byte in range(256))

# Equivalent mask for alphanumeric bytes, which make up the segments of a path or identifier.
_ALNUM_BYTE_MASK = bytes(bytes([byte]).isalnum() for byte in range(256))

# Smoothing pseudocounts for the next lower-order model: a base amount plus an amount per observation of the context.
_BORROWED, _BORROWED_EACH = 10.0, 0.3

_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, (pattern, _) in SECRET_FORMATS.items()
}

# Common words in code identifiers, which a prose corpus may lack.
_CODE_WORDS = """
    abstract access account adapter add api application array async attribute auth base buffer build cache callback
    check class client column com config connection content context controller count create current data database
    default delete directory document element error event exception factory field file filter find format function
    get handler header html http id image impl index info init input instance interface item java json key length lib
    list listener load local logger manager map max message method min model module name network node number object
    option org output page parse path pool process property provider query queue read request resource response
    result retry server service session set size source sql src start state static status stream string system table
    test text thread time timeout type update url user usr util value version view window with worker write xml
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) for each symbol given the previous two."""

    log_ratios: np.ndarray

    def evidence(self, candidate: str) -> float:
        """Return the log-likelihood ratio of the whole string. Positive values suggest it is random."""
        return float(self.log_ratios[_encode_trigrams(candidate)].sum(dtype=float))

    def stretches(
        self, candidate: str, min_length: int, min_evidence: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (start, end, evidence) for the best substrings of at least `min_length` scoring above `min_evidence`.

        Each is a maximum subarray of the log ratios. It is emitted once the running score falls more than
        `min_evidence` below its value at the span's end, so every key in `candidate` is found in linear time.
        """
        prefix_sums = [
            0.0,
            *np.cumsum(
                self.log_ratios[_encode_trigrams(candidate)], dtype=float
            ).tolist(),
        ]
        offset = 0
        while True:
            start = offset
            best_span = None
            best_score = min_evidence
            for end in range(offset + min_length, len(prefix_sums)):
                if (
                    best_span
                    and prefix_sums[end] < prefix_sums[best_span[1]] - min_evidence
                ):
                    break
                if prefix_sums[end - min_length] < prefix_sums[start]:
                    start = end - min_length
                if prefix_sums[end] - prefix_sums[start] > best_score:
                    best_span = (start, end)
                    best_score = prefix_sums[end] - prefix_sums[start]
            if not best_span:
                return
            yield *best_span, best_score
            offset = best_span[1]


def train_randomness_model(
    samples: DataFrame, text_column: str = "text", label_column: str = "is_random"
) -> RandomnessModel:
    """Fit a second-order Markov model per class from the trigram counts of `samples`.

    Null labels and null or empty texts are ignored, and duplicate rows are each counted. A class with no samples
    gets a uniform distribution. At most 2 x 67^3 counts are collected to the driver, regardless of input size.
    """
    label = F.col(label_column).cast("boolean").cast("int")
    trigram = F.explode(
        map_texts(samples.sparkSession, _encode_trigrams, text_column, "array<bigint>")
    )
    labelled_trigrams = samples.filter(label.isNotNull()).select(
        label.alias("label"), trigram.alias("trigram")
    )
    count_table = labelled_trigrams.groupBy("label", "trigram").count().toArrow()
    counts = np.zeros((2, _NUM_SYMBOLS**3))
    counts[count_table["label"].to_numpy(), count_table["trigram"].to_numpy()] = (
        count_table["count"].to_numpy()
    )
    ordinary_probs, random_probs = (
        _estimate_transition_probs(table.reshape((_NUM_SYMBOLS,) * 3))
        for table in counts
    )
    return RandomnessModel(
        np.log(random_probs / ordinary_probs).astype(np.float32).ravel()
    )


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    text_column: str = "text",
    output: str = "secrets",
    min_length: int = MIN_LENGTH,
    min_evidence: float = MIN_EVIDENCE,
) -> DataFrame:
    """Add or replace the `output` column with each text's secret spans: `kind`, `start`, `end` and model `evidence`.

    Offsets are zero-based code points, end-exclusive. All `SECRET_FORMATS` matches are reported. A run of at
    least `min_length` key characters scoring above `min_evidence` is reported as `random`. In other runs, each
    qualifying substring (such as a key in a path) is reported, aligned to alphanumeric segment boundaries.
    A `random` span contained in an earlier span is dropped. Spans are sorted by start, with ties in
    `SECRET_FORMATS` order and `random` last.

    Texts are never truncated; null and empty texts have no spans. All rows, including duplicates, are
    returned with their other columns. Empty input returns no rows. No shuffle is required.
    """
    if min_length < 1:
        raise ValueError(f"min_length must be at least 1, not {min_length}")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def scan(text: str) -> list[tuple]:
        return find_secrets(text, broadcast_model.value, min_length, min_evidence)

    spans_schema = (
        "array<struct<kind: string, start: bigint, end: bigint, evidence: double>>"
    )
    return docs.withColumn(
        output, map_texts(docs.sparkSession, scan, text_column, spans_schema)
    )


def find_secrets(
    text: str,
    model: RandomnessModel,
    min_length: int = MIN_LENGTH,
    min_evidence: float = MIN_EVIDENCE,
) -> list[tuple[str, int, int, float]]:
    """Return the secret spans in a single text. See `scan_secrets` for the rules."""
    candidates = list(
        _find_candidate_spans(
            text, min(min_length, SECRET_FORMATS["access"][1], SECRET_FORMATS["hex"][1])
        )
    )
    spans = (
        list(_matches("assign", text, 0, len(text)))
        if ":" in text or "=" in text
        else []
    )
    spans += [
        span
        for kind in ("access", "hex")
        for bounds in candidates
        for span in _matches(kind, text, *bounds)
    ]
    scored = [
        (kind, start, end, model.evidence(text[start:end]))
        for kind, start, end in spans
    ]
    for start, end in candidates:
        if end - start >= min_length:
            random_spans = _find_random_spans(
                text[start:end], model, min_length, min_evidence
            )
            scored += [
                (RANDOM_KIND, start + rel_start, start + rel_end, evidence)
                for rel_start, rel_end, evidence in random_spans
            ]

    secrets, max_end = [], 0
    for kind, start, end, evidence in sorted(scored, key=lambda span: span[1]):
        if kind != RANDOM_KIND or end > max_end:
            secrets.append((kind, start, end, evidence))
            max_end = max(max_end, end)
    return secrets


def generate_labelled_samples(
    docs: DataFrame,
    text_column: str = "text",
    max_documents: int = SAMPLE_DOCUMENTS,
    size: int = SAMPLES_PER_CLASS,
) -> DataFrame:
    """Generate up to `size` training samples (`text`, `is_random`) per class for an unlabelled corpus.

    Negative samples are identifiers in common naming styles, built from code vocabulary and words from up to
    `max_documents` hash-sampled texts. Positive samples are hashes in common key encodings.
    """
    spark = docs.sparkSession
    text = F.col("text")
    seed = F.col("id")
    texts = docs.select(null_to_empty(text_column).alias("text"))
    sample_key = hash_to_unit_interval(F.xxhash64(text))
    sampled = (
        texts.filter(sample_key < 2 * max_documents / max(docs.count(), 1))
        .distinct()
        .orderBy(sample_key, text)
        .limit(max_documents)
    )
    ngrams = F.regexp_extract_all(
        F.lower(text), F.lit("(?<![a-z])[a-z]++(?: [a-z]++){0,2}"), 0
    )
    phrases = (
        sampled.select(F.explode(ngrams).alias("text"))
        .distinct()
        .withColumn("id", F.xxhash64(text))
    )
    prose_words = (
        phrases.orderBy(seed)
        .limit(size // 2)
        .select(seed, F.split(text, " ").alias("words"))
    )
    code_words = F.array(
        *(
            _choose_by_hash(F.lit(_CODE_WORDS), seed, f"word {index}")
            for index in range(3)
        )
    )
    word_lists = prose_words.union(spark.range(size // 2).select(seed, code_words))
    negatives = word_lists.select(
        _generate_identifier(F.col("words"), seed).alias("text"),
        F.lit(False).alias("is_random"),
    )
    return negatives.union(
        spark.range(size).select(_generate_random_key(seed), F.lit(True))
    )


def _choose_by_hash(options: Column, seed: Column, salt: str) -> Column:
    return F.get(options, F.pmod(F.hash(seed, F.lit(salt)), F.size(options)))


def _generate_identifier(words: Column, seed: Column) -> Column:
    pascal = F.array_join(F.transform(words, lambda word: F.initcap(word)), "")
    snake = F.array_join(words, "_")
    camel = F.concat(F.lower(F.left(pascal, F.lit(1))), F.substr(pascal, F.lit(2)))
    flat, kebab, path = (F.array_join(words, separator) for separator in ("", "-", "/"))
    styles = F.array(
        flat,
        F.initcap(flat),
        F.upper(flat),
        camel,
        pascal,
        snake,
        F.upper(snake),
        kebab,
        path,
    )
    digits = F.right(
        F.crc32(seed.cast("string")).cast("string"),
        _choose_by_hash(F.lit([1, 2, 4, 8]), seed, "digits"),
    )
    suffixes = F.array(
        *[F.lit("")] * 7,
        digits,
        F.concat(F.lit("_"), digits),
        F.concat(F.lit("-"), digits),
    )
    return F.concat(
        _choose_by_hash(styles, seed, "style"),
        _choose_by_hash(suffixes, seed, "ending"),
    )


def _generate_random_key(seed: Column) -> Column:
    hexadecimal = F.sha2(seed.cast("string"), 384)
    base64 = F.base64(F.unhex(hexadecimal))
    base62 = F.translate(base64, "+/", "")
    url_safe = F.translate(base64, "+/", "-_")
    encodings = F.array(
        hexadecimal,
        F.upper(hexadecimal),
        base64,
        url_safe,
        base62,
        F.upper(base62),
        F.lower(base62),
    )
    return F.left(
        _choose_by_hash(encodings, seed, "encoding"),
        _choose_by_hash(F.lit([16, 20, 32, 40]), seed, "length"),
    )


def _encode_trigrams(text: str) -> np.ndarray:
    symbols = _BYTE_TO_SYMBOL[
        np.frombuffer(f"  {text}".encode("ascii", "replace"), np.uint8)
    ]
    return (symbols[:-2] * _NUM_SYMBOLS + symbols[1:-1]) * _NUM_SYMBOLS + symbols[2:]


def _estimate_transition_probs(trigram_counts: np.ndarray) -> np.ndarray:
    """Estimate P(symbol | previous two), smoothed by interpolating with the bigram, unigram and uniform models."""
    probs = 1 / _NUM_SYMBOLS
    for counts in (
        trigram_counts.sum(axis=(0, 1)),
        trigram_counts.sum(axis=0),
        trigram_counts,
    ):
        context_counts = counts.sum(axis=-1, keepdims=True)
        pseudocounts = _BORROWED + _BORROWED_EACH * context_counts
        probs = (counts + pseudocounts * probs) / (context_counts + pseudocounts)
    return probs


def _find_candidate_spans(text: str, min_length: int) -> Iterator[tuple[int, int]]:
    mask = text.encode("ascii", "replace").translate(_KEY_BYTE_MASK) + b"\0"
    end = 0
    while (start := mask.find(b"\1" * min_length, end)) >= 0:
        end = mask.index(b"\0", start)
        yield start, end


def _find_random_spans(
    candidate: str, model: RandomnessModel, min_length: int, min_evidence: float
) -> list[tuple[int, int, float]]:
    """Return the candidate's full span if it scores as random, otherwise its random subspans aligned to separators."""
    if (evidence := model.evidence(candidate)) > min_evidence:
        return [(0, len(candidate), evidence)]
    # Extend to the separators, since the best-scoring substring can omit ordinary-looking characters at a key's ends.
    mask = candidate.encode().translate(_ALNUM_BYTE_MASK) + b"\0"
    spans = []
    for start, end, evidence in model.stretches(candidate, min_length, min_evidence):
        first_alnum = mask.find(1, start, end)
        last_alnum = mask.rfind(1, start, end)
        if spans and 0 <= first_alnum < spans[-1][1]:
            prev_start, prev_end, prev_evidence = spans.pop()
            spans.append(
                (
                    prev_start,
                    mask.index(0, max(last_alnum, prev_end)),
                    max(evidence, prev_evidence),
                )
            )
        elif first_alnum >= 0:
            spans.append(
                (mask.rfind(0, 0, first_alnum) + 1, mask.index(0, last_alnum), evidence)
            )
    return spans


def _matches(
    kind: str, text: str, start: int, end: int
) -> Iterator[tuple[str, int, int]]:
    for match in _PATTERNS[kind].finditer(text, start, end):
        if len(match[match.lastindex]) >= SECRET_FORMATS[kind][1]:
            yield kind, *match.span()
