"""Find the distinct days or weeks in which each key occurs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.clock import period_number
from shoptrail.session import shuffle_partitions

_BITS_PER_WORD = 64


def active_periods(
    df: DataFrame, keys: Sequence[str], period: Column, output_column: str
) -> DataFrame:
    """Return the distinct integer `period` values per key as `output_column`, keeping null keys and periods.

    Periods are shuffled as 64-bit bitmaps and unpacked afterwards. The result is partitioned
    by `keys`, so a window over a key's periods needs no further shuffle. It has one row per
    key and calendar period, regardless of how many input rows the key had.
    """
    bit_positions = df.select(
        *keys,
        period_number(period, _BITS_PER_WORD).alias("block"),
        F.coalesce(F.pmod(period, F.lit(_BITS_PER_WORD)), F.lit(0))
        .cast("int")
        .alias("bit"),
    )
    bitmaps = bit_positions.groupBy(*keys, "block").agg(
        F.expr("bit_or(shiftleft(1L, bit))").alias("bits")
    )
    return (
        bitmaps.repartition(shuffle_partitions(df.sparkSession), *keys)
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(_BITS_PER_WORD - 1))))
        .filter(F.bit_get("bits", "bit") == 1)
        .select(
            *keys, (F.col("block") * _BITS_PER_WORD + F.col("bit")).alias(output_column)
        )
    )
