"""Skew handling that keeps per-key analyses parallel when one key, such as a guest account, has most rows."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.evaluation import key_hash
from shoptrail.session import (
    HOT_KEY_PERCENT,
    HOT_KEY_ROWS,
    TASK_ROWS,
    shuffle_partitions,
)
from shoptrail.workspace import materialize

# Expected sample size for a key at the hot-key threshold, which gives a relative error of about 1/7.
_SAMPLE_ROWS = 50

# Number of top keys to collect from the sample. Sessions with enough partitions collect more.
_MAX_SAMPLED_KEYS = 1000

# Salt buckets per task that a hot key would fill, since several buckets may hash to the same partition.
_SALTS_PER_TASK = 4

# A key's subgroup counts as small if it has at most this fraction of the target rows per task.
_SMALL_SUBGROUP_RATIO = 0.1


def apply_with_skew_handling(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
    subgroups: Column | None = None,
) -> DataFrame:
    """Apply `transform(rows, is_hot)` to regular and hot keys separately, and union the results.

    Rows of regular keys are pre-partitioned by `keys`, so all aggregations and windows in the transform
    share one shuffle. Rows of hot keys are materialized and passed with `is_hot` set; the transform must
    split them into smaller groups. Detection takes one scan of the key columns, and materializing takes another scan.

    If the transform can process a key by subgroup, pass `subgroups`, an array of the one or two subgroups
    that need each row. A hot key whose subgroups are all small is then processed with the regular keys,
    avoiding the extra scan. Rows gain the additional key column `piece`, which is null for unsplit keys.
    """
    hashed_key, (row_count, key_shares, splittable_keys) = key_hash(
        rows.schema, keys
    ), _estimate_key_distribution(rows, keys, subgroups)
    hot_shares = _filter_hot_keys(
        rows.sparkSession, key_shares, _num_partitions_for(rows.sparkSession, row_count)
    )
    if subgroups is not None:
        split_shares = {
            key: hot_shares.pop(key) for key in splittable_keys if key in hot_shares
        }
        rows = rows.withColumn(
            "piece",
            F.explode_outer(F.when(hashed_key.isin(list(split_shares)), subgroups)),
        )
        # Splitting can double a key's rows, so raise the estimate to get more partitions rather than larger ones.
        keys = [*keys, "piece"]
        row_count = row_count * (1 + 2 * sum(split_shares.values()))
    if not hot_shares:
        return transform(repartition_by_row_count(rows, keys, row_count), False)
    is_hot = hashed_key.isin(*hot_shares)
    regular_df = repartition_by_row_count(rows.filter(~is_hot), keys, row_count)
    hot_df = materialize(rows.filter(is_hot))
    return transform(regular_df, False).unionByName(transform(hot_df, True))


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], row_count: float
) -> DataFrame:
    """Repartition by `keys`, scaling the number of partitions with the estimated `row_count`.

    Spark sizes partitions by compressed bytes, but a sort or hash table needs many times that much memory.
    """
    spark = rows.sparkSession
    return (
        rows.repartition(_num_partitions_for(spark, row_count), *keys)
        if row_count > TASK_ROWS.of(spark)
        else rows.repartition(*keys)
    )


def hot_key_condition(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys large enough to fill a task on their own, or None if there are none."""
    hot_shares = _estimate_hot_key_shares(rows, keys)
    return key_hash(rows.schema, keys).isin(*hot_shares) if hot_shares else None


class SaltedRows:
    """The potentially skewed side of a salted join with tables that have few rows per key.

    Each hot key is salted across a number of tasks proportional to its share of rows, and the other
    table's matching rows are replicated for every salt value. Without hot keys this is a plain join.
    The salt is derived from the integer `salt_source`, which defaults to a hash of the whole row.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], salt_source: Column | None = None
    ):
        self._tasks = shuffle_partitions(rows.sparkSession)
        hot_shares = _estimate_hot_key_shares(rows, keys)
        self._rows = rows
        self._on = list(keys)
        self._salts = None
        if hot_shares:
            # Round salt counts up to powers of two so each row is checked against only a few key sets.
            exponents = {
                key: math.ceil(math.log2(share * self._tasks * _SALTS_PER_TASK))
                for key, share in hot_shares.items()
            }
            keys_by_exponent = {
                exp: [key for key in exponents if exponents[key] == exp]
                for exp in set(exponents.values())
            }
            salt_counts = (
                F.when(key_hash(rows.schema, keys).isin(hot_keys), 2 ** max(exp, 1))
                for exp, hot_keys in keys_by_exponent.items()
            )
            self._salts = F.coalesce(*salt_counts, F.lit(1))
            self._on = [*keys, "_salt"]
            salt_source = F.hash(*rows.columns) if salt_source is None else salt_source
            self._rows = rows.withColumn("_salt", F.pmod(salt_source, self._salts))

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join `other` on the join keys; `how` must be 'inner' or a left join type."""
        if self._salts is not None:
            other = other.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), self._salts - 1))
            )
        return self._rows.join(other, self._on, how).drop("_salt")

    @contextmanager
    def cached(self) -> Iterator["SaltedRows"]:
        """Cache the rows partitioned and sorted by join key, so repeated joins shuffle only the other table."""
        self._rows = (
            self._rows.repartition(self._tasks, *self._on)
            .sortWithinPartitions(*self._on)
            .persist()
        )
        try:
            self._rows.count()
            yield self
        finally:
            self._rows.unpersist()


def _estimate_hot_key_shares(rows: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map the `key_hash` of each hot key to its estimated share of rows.

    The task count bounds the number of hot keys. Estimation error only affects which code path a key
    takes: every row is processed, and both paths produce the same result.
    """
    return _filter_hot_keys(
        rows.sparkSession,
        _estimate_key_distribution(rows, keys)[1],
        shuffle_partitions(rows.sparkSession),
    )


def _estimate_key_distribution(
    rows: DataFrame, keys: Sequence[str], subgroups: Column | None = None
) -> tuple[float, dict[int, float], list[int]]:
    """Estimate the total row count and each hot-key candidate's share of rows, keyed by `key_hash`.

    The third return value lists the candidates whose `subgroups` are all small.
    """
    spark = rows.sparkSession
    min_hot_rows = HOT_KEY_ROWS.of(spark)
    max_keys = max(_max_hot_keys(spark, shuffle_partitions(spark)), _MAX_SAMPLED_KEYS)
    hashed_key = key_hash(rows.schema, keys)
    fraction = min(_SAMPLE_ROWS / min_hot_rows, 1.0)
    observation = Observation()
    if subgroups is None:
        counts_df = (
            rows.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(hashed_key.alias("key"))
            .count()
        )
    else:
        counts_df = _count_key_and_subgroup_sizes(
            rows.sample(fraction, seed=0), hashed_key, subgroups
        )
    top_keys = (
        counts_df.observe(observation, F.sum("count").alias("rows"))
        .orderBy(F.desc("count"))
        .take(max_keys)
    )
    sample_size = observation.get["rows"] if top_keys else 0
    candidates = [row for row in top_keys if row["count"] >= min_hot_rows * fraction]
    max_subgroup_rows = _SMALL_SUBGROUP_RATIO * TASK_ROWS.of(spark) * fraction
    splittable_keys = [
        row["key"]
        for row in candidates
        if subgroups is not None and row["largest_piece"] <= max_subgroup_rows
    ]
    return (
        sample_size / fraction,
        {row["key"]: row["count"] / sample_size for row in candidates},
        splittable_keys,
    )


def _count_key_and_subgroup_sizes(
    rows: DataFrame, key: Column, subgroups: Column
) -> DataFrame:
    """Return each `key` with its row `count` and the size of its largest subgroup (`largest_piece`)."""
    exploded_df = rows.select(
        key.alias("key"), F.posexplode(subgroups).alias("place", "piece")
    )
    counts_df = exploded_df.groupBy("key", "piece").agg(
        F.count_if(F.col("place") == 0).alias("own"), F.count("*").alias("all")
    )
    return counts_df.groupBy("key").agg(
        F.sum("own").alias("count"), F.max("all").alias("largest_piece")
    )


def _filter_hot_keys(
    spark: SparkSession, key_shares: dict[int, float], num_partitions: int
) -> dict[int, float]:
    max_keys = _max_hot_keys(spark, num_partitions)
    return {key: share for key, share in key_shares.items() if share * max_keys > 1}


def _max_hot_keys(spark: SparkSession, num_partitions: int) -> int:
    return num_partitions * 100 // HOT_KEY_PERCENT.of(spark)


def _num_partitions_for(spark: SparkSession, row_count: float) -> int:
    return max(shuffle_partitions(spark), math.ceil(row_count / TASK_ROWS.of(spark)))
