"""Top-N rankings and exact quantiles."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.clock import period_number
from shoptrail.workspace import materialize

_BUCKET_WIDTH = 4096


def descending_order(measure: str, key: str) -> list[Column]:
    """Return the standard ranking order: `measure` descending, then `key` ascending, with nulls last."""
    return [F.desc_nulls_last(measure), F.asc_nulls_last(key)]


def top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top `n` rows by `order_by`, with a leading 1-based `rank`. Each task emits at most `n` rows."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*")
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the top `n` rows of each group by `order_by`, numbered from 1 in `rank_column`.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most `n` rows per input task.
    """
    ranked = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_column) <= n)


def top_with_share(
    counts: DataFrame, group: str, member: str, measure: str, n: int
) -> DataFrame:
    """Return the top `n` members of each non-null group as (group, rank, member, measure, share of the group total)."""
    totals = counts.groupBy(group).agg(F.sum(measure).alias("total"))
    top_members = top_per_group(counts, [group], descending_order(measure, member), n)
    share = F.col(measure) / F.col("total")
    return top_members.join(totals, group).select(
        group, "rank", member, measure, share.alias("share")
    )


def exact_quantiles(
    df: DataFrame, key: str, value_column: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Compute the `size`, `mean` and exact quantiles of an integer column per `key`.

    Quantile q is the ceil(q * size)-th smallest value. Values are counted in fixed-width buckets. The bucket
    totals identify the bucket containing each quantile, and only those buckets are sorted, so no group
    is ever sorted or held in memory as a whole.
    """
    bucket = F.struct(
        F.col(key), period_number(value_column, _BUCKET_WIDTH).alias("number")
    )
    counts = materialize(df.groupBy(key, value_column).count()).withColumn(
        "band", bucket
    )
    buckets = counts.groupBy("band").agg(
        F.sum("count").alias("band_size"),
        F.sum(F.col(value_column).cast("double") * F.col("count")).alias("band_sum"),
    )
    key_window = Window.partitionBy(F.col("band")[key])
    buckets = buckets.select(
        "band",
        "band_size",
        (
            F.sum("band_size").over(key_window.orderBy("band.number"))
            - F.col("band_size")
        ).alias("below"),
        F.sum("band_size").over(key_window).alias("size"),
        F.sum("band_sum").over(key_window).alias("total"),
    )

    def reaches_quantile(position: Column, quantile: Fraction) -> Column:
        return position * quantile.denominator >= F.col("size") * quantile.numerator

    bucket_offset = F.col("below")
    bucket_end = F.col("below") + F.col("band_size")
    contains_quantile = F.array(
        *(
            reaches_quantile(bucket_end, q) & ~reaches_quantile(bucket_offset, q)
            for q in quantiles.values()
        )
    )
    cumulative_counts = counts.join(
        buckets.filter(F.array_contains(contains_quantile, True)), "band"
    ).withColumn(
        "position",
        bucket_offset
        + F.sum("count").over(Window.partitionBy("band").orderBy(value_column)),
    )
    return cumulative_counts.groupBy(key).agg(
        F.max("size").alias("size"),
        F.max(F.col("total") / F.col("size")).alias("mean"),
        *(
            F.min(
                F.when(reaches_quantile(F.col("position"), q), F.col(value_column))
            ).alias(name)
            for name, q in quantiles.items()
        ),
    )
