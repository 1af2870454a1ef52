"""Running totals, previous values and row numbers without requiring all of a key's rows in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.clock import MINUTE, period_number
from shoptrail.session import shuffle_partitions
from shoptrail.workspace import materialize

_SLICE_SECONDS = 5 * MINUTE
_COPIES_PER_CHUNK = 10_000


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    sums: Mapping[str, Column] | None = None,
    lasts: Mapping[str, Column] | None = None,
    slice_by: Column | None = None,
) -> DataFrame:
    """Add running aggregates per key, ordered by `order_by` and excluding the current row.

    Each entry in `sums` adds an expression's running total, starting at 0. Each entry in `lasts` adds
    its last non-null value. Null keys are grouped like any other key.

    `slice_by` splits large keys into slices that run in separate tasks, so the per-key window only
    processes one summary row per slice. It must be non-decreasing along `order_by`.
    When `slice_by` is combined with `lasts`, `order_by` must contain only plain, ascending expressions.
    """
    sums, lasts = sums or {}, lasts or {}
    if slice_by is None:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.withColumns(
            {
                name: F.coalesce(F.sum(expr).over(window), F.lit(0))
                for name, expr in sums.items()
            }
            | {
                name: F.last(expr, ignorenulls=True).over(window)
                for name, expr in lasts.items()
            }
        )

    # Struct equality is null-safe for fields, so the window and the join can share one shuffle.
    sliced_df = df.withColumn("_slice", F.struct(*keys, slice_by.alias("_number")))
    summary_df = sliced_df.groupBy("_slice").agg(
        *(F.sum(expr).alias(name) for name, expr in sums.items()),
        *(
            F.max_by(expr, F.when(expr.isNotNull(), F.struct(*order_by))).alias(name)
            for name, expr in lasts.items()
        ),
    )
    carryover_df = with_running_aggregates(
        summary_df.select("*", "_slice.*"),
        keys,
        ["_number"],
        sums={name: F.col(name) for name in sums},
        lasts={name: F.col(name) for name in lasts},
    ).select("_slice", F.struct(*sums, *lasts).alias("_carried"))
    return (
        with_running_aggregates(sliced_df, ["_slice"], order_by, sums=sums, lasts=lasts)
        .join(carryover_df, "_slice")
        .withColumns(
            {name: F.col(name) + F.col("_carried")[name] for name in sums}
            | {name: F.coalesce(name, F.col("_carried")[name]) for name in lasts}
        )
        .drop("_slice", "_carried")
    )


def time_slice(is_hot: bool) -> Column | None:
    """Return the `slice_by` for time-ordered rows: a short time bucket for hot keys, otherwise None."""
    return period_number("timestamp", _SLICE_SECONDS) if is_hot else None


def with_global_running_sums(
    df: DataFrame, order_by: Sequence[Column | str], sums: Mapping[str, Column]
) -> DataFrame:
    """Apply `with_running_aggregates` to the whole table, sliced into roughly equal ranges of `order_by`.

    Range boundaries are sampled, so the partitioned data is materialized to keep them stable across retries.
    """
    ranged_df = df.repartitionByRange(*order_by).withColumns(
        {"_table": F.lit(0), "_range": F.spark_partition_id()}
    )
    totals_df = with_running_aggregates(
        materialize(ranged_df),
        ["_table"],
        order_by,
        sums=sums,
        slice_by=F.col("_range"),
    )
    return totals_df.drop("_table", "_range")


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row `count_col` times, numbering the copies from 0 in the new column `index_col`.

    Copies are generated in chunks across all tasks, so a single row can safely produce most of the output.
    """
    last_index = F.col(count_col) - 1
    chunks_df = df.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_CHUNK)))
    )
    chunk_end = F.least(F.col("_chunk") + _COPIES_PER_CHUNK - 1, last_index)
    repartitioned_df = chunks_df.repartition(
        shuffle_partitions(df.sparkSession), *chunks_df.columns
    )
    return repartitioned_df.withColumn(
        index_col, F.explode(F.sequence("_chunk", chunk_end))
    ).drop("_chunk")
