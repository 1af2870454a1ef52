"""Parquet tables that jobs update incrementally, one batch at a time.

Batch IDs (`delivery`) are consecutive from 0, and each batch writes only to its own directories. Writes are
therefore idempotent: replaying a batch with the same ID gives the same result, even after a partial failure.
Each table supports a single writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.functions.events import build_sum_aggs
from shoptrail.operators.narrowing import bloom_filter_rows
from shoptrail.session import empty_dataframe
from shoptrail.sources import filesystem

# Compaction fan-in: this many directories with the same date and level are compacted into one at the next level.
# After n batches, each row has been rewritten O(log n) times and each date has O(log n) directories.
MERGED_AT_ONCE = 8

_HASH_SLOTS = 1024

# Scans filter with an IN list for up to this many slots, and fall back to a range predicate above that.
_MAX_LISTED_SLOTS = 1000

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Filters stored rows before the shuffle. Must depend only on key columns.
RowFilter = Callable[[DataFrame], DataFrame]


def hash_slot(*keys: str) -> Column:
    """Return the hash bucket to use as `slot` for a table that is looked up by `keys`."""
    return F.pmod(F.xxhash64(*keys), F.lit(_HASH_SLOTS))


class DatedTable:
    """An append-only output table, partitioned by `date` and then `delivery`, readable by any Parquet reader."""

    def __init__(self, spark: SparkSession, path: str, schema: str, date: str):
        self._spark = spark
        self._path = path
        self._date = date
        self._schema = StructType.fromDDL(f"{schema}, delivery bigint").toNullable()

    def read(self) -> DataFrame:
        """Read all rows, including the `delivery` column."""
        if not filesystem.exists(self._spark, self._path):
            return empty_dataframe(self._spark, self._schema)
        return (
            self._spark.read.schema(self._schema)
            .parquet(self._path)
            .select(*self._schema.names)
        )

    def write(self, rows: DataFrame, delivery: int) -> None:
        """Write `rows` as the complete output of batch `delivery`."""
        batch_df = rows.withColumn("delivery", F.lit(delivery)).select(
            *self._schema.names
        )
        writer = batch_df.hint("rebalance", self._date).write.partitionBy(
            self._date, "delivery"
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._path
        )


class StateTable:
    """Persisted job state, laid out so that each batch reads only the data relevant to its rows.

    Data is partitioned by the `date` column, and files are sorted by the numeric `slot` (such as the hour
    or a key hash) to enable data skipping with Parquet statistics. Each batch commits by writing a
    manifest of the live directories; no other directories are listed or read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        date: str | None = None,
        slot: Column | None = None,
    ):
        self._spark = spark
        self._path = path
        self._date = date
        self._slot = slot
        self._schema = StructType.fromDDL(
            f"{schema}, delivery bigint, slot bigint"
        ).toNullable()

    def write(self, rows: DataFrame, delivery: int) -> DataFrame:
        """Write `rows` unless batch `delivery` is already committed, and return the batch's stored rows."""
        if not filesystem.exists(self._spark, self._version(delivery)):
            slot = F.lit(0) if self._slot is None else self._slot
            new_dirs = self._write(
                rows.withColumns({"delivery": F.lit(delivery), "slot": slot}), delivery
            )
            manifest = {
                "written": list(new_dirs.values()),
                "live": self._merge_into(new_dirs, delivery),
            }
            filesystem.write_text_if_absent(
                self._spark, self._version(delivery), json.dumps(manifest)
            )
        return self._load(self._read_version(delivery)["written"]).drop(
            "delivery", "slot"
        )

    def _scan(
        self, before: int | None, near: DataFrame | None, on: Sequence[str]
    ) -> DataFrame:
        live_dirs, slot_filter = self._live(before), F.lit(True)
        if live_dirs and near is not None and (self._date or self._slot is not None):
            partitions, slot_filter = self._reach(near)
            live_dirs = {
                partition: live_dirs[partition]
                for partition in partitions
                if partition in live_dirs
            }
        rows = self._load(
            [directory for entries in live_dirs.values() for directory, _ in entries]
        ).filter(slot_filter)
        return bloom_filter_rows(rows, near.select(*on)) if live_dirs and on else rows

    def _reach(self, near: DataFrame) -> tuple[list[str], Column]:
        """Return the partitions in `near` (bounded by the number of dates) and a predicate covering its slots."""
        partition = F.lit("")
        slot = F.lit(0) if self._slot is None else self._slot
        if self._date:
            partition_value = F.coalesce(
                F.col(self._date).cast("string"), F.lit(_NULL_PARTITION)
            )
            partition = F.concat(F.lit(f"{self._date}="), partition_value)
        capped_slots = F.slice(F.collect_set(slot), 1, _MAX_LISTED_SLOTS + 1)
        partitions, slots, low, high = near.agg(
            F.collect_set(partition), capped_slots, F.min(slot), F.max(slot)
        ).first()
        if not 0 < len(slots) <= _MAX_LISTED_SLOTS:
            return partitions, F.col("slot").between(low, high)
        return partitions, F.expr(
            f"slot IN ({', '.join(f'{value}L' for value in slots)})"
        )

    def _merge_into(self, written: dict[str, str], delivery: int) -> dict[str, list]:
        """Return the live directories after adding `written`. Only partitions that were written to are compacted."""
        live_dirs = self._live(delivery)
        levels = dict.fromkeys(written, 0)
        dirs_to_compact = []
        for partition, directory in written.items():
            entries, num_siblings = (
                live_dirs.setdefault(partition, []),
                MERGED_AT_ONCE - 1,
            )
            while [level for _, level in entries[-num_siblings:]] == [
                levels[partition]
            ] * num_siblings:
                dirs_to_compact += [entries.pop()[0] for _ in range(num_siblings)]
                levels[partition] += 1
            dirs_to_compact += [directory] * bool(levels[partition])
        compacted_dirs = (
            self._write(self._current(self._load(dirs_to_compact)), delivery)
            if dirs_to_compact
            else {}
        )
        for partition, directory in (written | compacted_dirs).items():
            live_dirs[partition].append((directory, levels[partition]))
        return live_dirs

    def _current(self, rows: DataFrame) -> DataFrame:
        return rows

    def _write(self, rows: DataFrame, delivery: int) -> dict[str, str]:
        """Write `rows` to a new directory, and return a mapping of partition to relative path."""
        version_dir = f"version={delivery}-{uuid.uuid4().hex}"
        rows = rows.to(self._schema)
        if not self._date:
            rows.sortWithinPartitions("slot").write.parquet(
                f"{self._path}/{version_dir}"
            )
            return {"": version_dir}
        sorted_df = rows.hint("rebalance", self._date).sortWithinPartitions(
            self._date, "slot"
        )
        sorted_df.write.partitionBy(self._date).parquet(f"{self._path}/{version_dir}")
        names = filesystem.list_folder(self._spark, f"{self._path}/{version_dir}")
        return {
            name: f"{version_dir}/{name}"
            for name in names
            if name.startswith(f"{self._date}=")
        }

    def _load(self, dirs: Sequence[str]) -> DataFrame:
        if not dirs:
            return empty_dataframe(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(
            *(f"{self._path}/{directory}" for directory in dirs)
        ).select(*self._schema.names)

    def _live(self, before: int | None) -> dict[str, list]:
        """Return each partition's live (directory, compaction level) entries, oldest first."""
        num_versions = (
            filesystem.count_sequential_paths(self._spark, self._version)
            if before is None
            else before
        )
        return self._read_version(num_versions - 1)["live"] if num_versions else {}

    def _read_version(self, delivery: int) -> dict:
        return json.loads(filesystem.read_text(self._spark, self._version(delivery)))

    def _version(self, delivery: int) -> str:
        return f"{self._path}/_versions/{delivery}.json"


class Journal(StateTable):
    """An append-only set of rows. The `delivery` column records the batch that inserted each row."""

    def read(
        self,
        before: int | None = None,
        near: DataFrame | None = None,
        on: Sequence[str] = (),
    ) -> DataFrame:
        """Read rows with their `delivery` column, optionally only from batches earlier than `before`.

        If `near` is given, the scan may skip any row that does not match a row of `near` on date,
        slot and the `on` columns.
        """
        return self._scan(before, near, on).drop("slot")

    def add(self, rows: DataFrame, delivery: int) -> DataFrame:
        """Deduplicate `rows`, then append and return those not written by an earlier batch."""
        existing_df = self.read(delivery, near=rows, on=rows.columns)
        grouped = rows.unionByName(existing_df, allowMissingColumns=True).groupBy(
            *rows.columns
        )
        return self.write(
            grouped.agg(F.count("delivery").alias("known")).filter(F.col("known") == 0),
            delivery,
        )


class KeyedTable(StateTable):
    """A table with one row per key, upserted by `write`. `date` and `slot` must be determined by the keys."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        date: str | None = None,
        slot: Column | None = None,
    ):
        super().__init__(spark, path, schema, date, slot)
        self._keys = list(keys)

    def read(
        self,
        before: int | None = None,
        near: DataFrame | None = None,
        on: Sequence[str] = (),
        sift: RowFilter | None = None,
    ) -> DataFrame:
        """Return the latest row for each key that passes the optional `sift` filter.

        See `Journal.read` for the other arguments; `on` must contain only key columns.
        """
        rows = self._scan(before, near, on)
        return self._current(sift(rows) if sift else rows).drop("delivery", "slot")

    def _current(self, rows: DataFrame) -> DataFrame:
        latest_aggs = [
            F.max_by(name, "delivery").alias(name)
            for name in self._schema.names
            if name not in self._keys
        ]
        return (
            rows.groupBy(*self._keys)
            .agg(*latest_aggs)
            .filter(F.col("delivery").isNotNull())
            .select(*self._schema.names)
        )


class CounterTable:
    """Running counters and `maxima` per key, updated by each batch and backed by a `KeyedTable`.

    `keys` are DDL column definitions such as 'item_id string'. Large tables should be partitioned by a
    `date` key or looked up by a hash of the `hashed` keys. `derive` may add columns computed from a row's
    counters, such as a rate, which are stored alongside them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        counters: Sequence[str],
        *,
        maxima: Sequence[str] = (),
        date: str | None = None,
        hashed: Sequence[str] = (),
        derive: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self._keys = [key.split()[0] for key in keys]
        self._hashed = hashed
        self._derive = derive
        self._counters = counters
        self._maxima = maxima
        self._earlier = [f"{name}_before" for name in counters]
        metric_fields = (
            f"{name} bigint" for name in [*counters, *maxima, *self._earlier]
        )
        schema = derive(
            empty_dataframe(spark, ", ".join([*keys, *metric_fields]))
        ).schema.toDDL()
        self._table = KeyedTable(
            spark,
            path,
            schema,
            self._keys,
            date,
            hash_slot(*hashed) if hashed else None,
        )

    def read(
        self,
        near: DataFrame | None = None,
        before: int | None = None,
        sift: RowFilter | None = None,
    ) -> DataFrame:
        """Read counters for all keys, or at least those matching a row of `near` on the date and hashed keys.

        Return the current values, or the values prior to batch `before`. `sift` replaces the Bloom filter
        on the hashed keys.
        """
        on = () if near is None or sift else self._hashed
        return self._table.read(before, near, on, sift).drop(*self._earlier)

    def add(
        self,
        increments_df: DataFrame,
        delivery: int,
        existing_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply `increments_df` idempotently and return the updated keys with their counters.

        Each counter's previous value is returned as `<counter>_before`. To avoid a scan, pass previously
        read state as `existing_df`; it must cover at least these keys, as of just before batch `delivery`.
        """
        sum_cols = [*self._counters, *self._earlier]
        if existing_df is None:
            existing_df = self._table.read(
                delivery, increments_df, self._keys if self._hashed else ()
            )
        existing_df = existing_df.withColumns(
            {
                prev_col: F.col(name)
                for name, prev_col in zip(self._counters, self._earlier)
            }
        )
        updates_df = increments_df.select(
            *self._keys, *self._counters, *self._maxima, F.lit(True).alias("touched")
        )
        totals_df = (
            updates_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*self._keys)
            .agg(
                *build_sum_aggs(*sum_cols),
                *(F.max(name).alias(name) for name in [*self._maxima, "touched"]),
            )
        )
        return self._table.write(
            self._derive(totals_df.filter("touched").fillna(0, sum_cols)), delivery
        )
