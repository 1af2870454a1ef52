"""Bloom filter pruning, which shrinks a large table before a shuffle when only some of its keys are needed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.evaluation import key_hash
from shoptrail.session import KEY_FILTER_WORDS

# At this many keys per word, the filter still rejects about 90% of non-matching keys.
_KEYS_PER_WORD = 10


def bloom_filter_rows(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the rows in `df` that match `keys_df` on all of its columns, using null-safe equality.

    The keys are aggregated into a Bloom filter, in which each sets two bits of one 64-bit word. The
    word count is fixed, which bounds the broadcast size regardless of the number of keys. The false
    positive rate rises as the filter fills, so downstream results must not be affected by extra rows.
    """
    return _join_bloom_filter(df, keys_df, "left_semi")


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows that `bloom_filter_rows` keeps and the rest, none of which match `keys_df`."""
    return _join_bloom_filter(df, keys_df, "left_semi"), _join_bloom_filter(
        df, keys_df, "left_anti"
    )


def bloom_filter_capacity(spark: SparkSession) -> int:
    """Return the number of keys the Bloom filter can hold while still rejecting most non-matching rows."""
    return _KEYS_PER_WORD * KEY_FILTER_WORDS.of(spark)


def _join_bloom_filter(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    hashed_key = key_hash(df.schema, keys_df.columns)
    word_index = F.pmod(hashed_key, F.lit(KEY_FILTER_WORDS.of(df.sparkSession)))
    first_bit, second_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            (F.shiftrightunsigned(hashed_key, shift) % 64).cast("int"),
        )
        for shift in (52, 58)
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == bloom_filter["_word"]) & (
        bloom_filter["_bits"].bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how)
