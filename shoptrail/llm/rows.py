"""Helpers for keying and selecting documents in tables with null or duplicate ids.

Operators work on narrow key tables and shuffle the text at most once, in the final step.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.texts import null_to_empty
from shoptrail.operators.narrowing import (
    split_by_bloom_filter,
    bloom_filter_capacity,
    bloom_filter_rows,
)
from shoptrail.workspace import materialize_and_measure


def get_unused_column_name(rows: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with any column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def document_key(id_column: str, text_column: str, *extra_columns: str) -> Column:
    """Build a composite document key from the `id` and a `hash` of the text and `extra_columns`.

    Keys are never null and sort by id, nulls first.
    """
    return F.struct(
        F.col(id_column).alias("id"),
        F.xxhash64(null_to_empty(text_column), *extra_columns).alias("hash"),
    )


def pick_documents(docs: DataFrame, key: Column, chosen: DataFrame) -> DataFrame:
    """Return one row of `docs` per row of `chosen`, joining `key` to its first column and adding its other columns.

    `docs` is deduplicated to an arbitrary row per key, so each task shuffles at most one row for each key.
    """
    key_column = get_unused_column_name(docs, "_key")
    extra_columns = chosen.columns[1:]
    # Match the join key types exactly, including field nullability, to avoid a second shuffle.
    deduplicated = (
        docs.withColumn(key_column, key.cast(chosen.schema[0].dataType))
        .drop(*extra_columns)
        .dropDuplicates([key_column])
    )
    return deduplicated.join(chosen.toDF(key_column, *extra_columns), key_column).drop(
        key_column
    )


def keep_documents(
    docs: DataFrame, key: Column, all_keys: DataFrame, chosen: DataFrame
) -> DataFrame:
    """Return one row of `docs` per key in `chosen`, which must be distinct. `all_keys` holds every row's `key`.

    A Bloom filter of the keys with rows to drop lets most other rows pass through map-side. Only selected rows
    that match the filter are shuffled. If those keys exceed the filter's capacity, all rows are shuffled.
    """
    key_column = get_unused_column_name(docs, "_key")
    flagged = (
        all_keys.toDF(key_column)
        .withColumn("wanted", F.lit(False))
        .union(chosen.withColumn("wanted", F.lit(True)))
    )
    has_drops = F.count_if(~F.col("wanted")) > F.count_if("wanted")
    key_flags, metrics = materialize_and_measure(
        flagged.groupBy(key_column).agg(
            F.bool_or("wanted").alias("stays"), has_drops.alias("loses")
        ),
        losing=F.count_if("loses"),
    )
    selected_keys, keys_with_drops = (
        key_flags.filter(flag).select(key_column) for flag in ("stays", "loses")
    )
    if metrics["losing"] > bloom_filter_capacity(docs.sparkSession):
        return pick_documents(docs, key, selected_keys)
    matched, unmatched = split_by_bloom_filter(
        docs.withColumn(key_column, key.cast(key_flags.schema[key_column].dataType)),
        keys_with_drops,
    )
    keys_to_join = bloom_filter_rows(selected_keys, keys_with_drops)
    return unmatched.drop(key_column).union(
        pick_documents(
            bloom_filter_rows(matched, keys_to_join).drop(key_column), key, keys_to_join
        )
    )


def hash_to_unit_interval(hashed: Column) -> Column:
    """Map a 64-bit hash to a number in [0, 1)."""
    return F.shiftrightunsigned(hashed, 11) / float(1 << 53)
