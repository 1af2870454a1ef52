"""Shared text normalization and tokenization, and Arrow UDF helpers for text columns."""

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shoptrail.workspace import ship_library

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Matches the seed of Spark's xxhash64, so strings hash identically in Python and SQL.
HASH_SEED = 42

_MAX_CHUNK_BYTES = 1 << 20

_NON_ASCII_SEPARATORS = regex.compile(r"[^\x00-\x7f\p{L}\p{M}\p{N}]")
_ASCII_SEPARATORS_TO_SPACES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    """Count the words in the text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def sha256(text: Column) -> Column:
    """Return the lowercase SHA-256 hex digest of the UTF-8 encoded text."""
    return F.sha2(text, 256)


def tokenize_terms(text: str) -> list[bytes]:
    """Split text into lowercase, UTF-8 encoded terms made up of Unicode letters, marks and digits."""
    if not text.isascii():
        text = _NON_ASCII_SEPARATORS.sub(" ", text)
    return text.lower().encode().translate(_ASCII_SEPARATORS_TO_SPACES).split()


def readable(text: Column | str) -> Column:
    """Sanitize text for Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def map_texts(
    spark: SparkSession,
    function: Callable[[str], object],
    text: Column | str,
    result_type: str,
) -> Column:
    """Apply `function` to each text after sanitizing it with `readable`."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([function(text) for text in texts.to_pylist()], arrow_type)

    return map_arrow_chunks(spark, apply, readable(text), result_type)


def map_arrow_chunks(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    column: Column | str,
    result_type: str,
    max_bytes: int = _MAX_CHUNK_BYTES,
) -> Column:
    """Apply `function` to the column in Arrow chunks that hold at most `max_bytes` or a single value.

    Results are streamed back to Spark per chunk, so worker memory does not scale with Spark's batch size.
    """
    ship_library(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _split_into_chunks(batch, max_bytes):
                yield function(chunk)
                # Arrow's pool retains freed memory, making it unavailable to numpy and the worker's next task.
                pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, result_type)(column)


def _split_into_chunks(values: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    if values.nbytes <= max_bytes or len(values) == 1:
        yield values
    else:
        for half in (values[: len(values) // 2], values[len(values) // 2 :]):
            yield from _split_into_chunks(half, max_bytes)
