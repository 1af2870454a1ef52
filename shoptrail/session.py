"""Default SparkSession builder, tuning limits and utilities that work with any session.

None of these settings affect results.
"""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

T = TypeVar("T")

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Events take about five bytes each in Parquet, so even small files benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Keep sketches for a few thousand groups in memory before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Every micro-batch reuses the same plans, which together exceed the default cache size of 100 compiled classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


@dataclass(frozen=True)
class TuningLimit:
    """A size limit that can be overridden by a Spark config key. It affects query plans but never results."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default."""
        return int(spark.conf.get(self.setting, str(self.default)))


# A key is hot if it reaches both this row count and this percentage of the average rows per task.
HOT_KEY_ROWS = TuningLimit("spark.shoptrail.hotKeyRows", 20_000)
HOT_KEY_PERCENT = TuningLimit("spark.shoptrail.hotKeyPercentOfTask", 100)

# Target rows per task for large sorts and aggregations, regardless of the session's shuffle partition count.
TASK_ROWS = TuningLimit("spark.shoptrail.taskRows", 500_000)

# For baskets with more items than this, item pairs are generated in blocks of this size.
WIDE_BASKET_ITEMS = TuningLimit("spark.shoptrail.wideBasketItems", 500)

# Maximum number of rows (two numbers each) in a broadcast Bloom filter. At ten keys per row, it still rejects
# 90% of non-matching keys.
KEY_FILTER_WORDS = TuningLimit("spark.shoptrail.keyFilterWords", 1_000_000)

# Maximum input bytes per micro-batch, unless a single file is larger. This is about ten million messages,
# so a batch's keys never saturate the Bloom filter above.
BATCH_BYTES = TuningLimit("spark.shoptrail.batchBytes", 128 << 20)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("shoptrail").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so unions and joins with it are optimized away."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .limit(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
        )
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small stages do not leave executors idle.

    Results are returned in the order of `actions`. If one fails, its exception is raised after all have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
