"""Assign rows to shards using Maglev consistent hashing.

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim their next
free slot in round-robin order (Eisenbud et al., "Maglev", NSDI 2016). Slot counts therefore differ by at
most one, and adding or removing a shard moves few rows between the others.
"""

from collections.abc import Collection
from itertools import cycle, islice
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoptrail.llm.rows import get_unused_column_name
from shoptrail.llm.texts import null_to_empty

TABLE_SIZE = 65_537

# Limits the size of the broadcast lookup table.
MAX_TABLE_SIZE = 1 << 22


def build_lookup_table(shards: Collection[str], size: int = TABLE_SIZE) -> list[str]:
    """Return the shard assigned to each slot. The result depends on the shard names, not their order."""
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % divisor == 0 for divisor in range(2, isqrt(size) + 1)
    ):
        raise ValueError(
            f"the table's size must be a prime of at most {MAX_TABLE_SIZE}, not {size}"
        )
    if not 0 < len(shards) == len(set(shards)) <= size or not all(shards):
        raise ValueError(
            f"there must be from 1 to {size} shards, each with a name of its own"
        )
    # The table size is prime, so probing with any step visits every slot.
    next_slot = {shard: xxh64_intdigest(shard.encode(), 0) % size for shard in shards}
    step = {
        shard: xxh64_intdigest(shard.encode(), 1) % (size - 1) + 1 for shard in shards
    }
    lookup_table = [""] * size
    for shard in islice(cycle(sorted(shards)), size):
        while lookup_table[next_slot[shard]]:
            next_slot[shard] = (next_slot[shard] + step[shard]) % size
        lookup_table[next_slot[shard]] = shard
    return lookup_table


def assign_shards(
    rows: DataFrame,
    shards: Collection[str],
    key_column: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add each row's `slot`, hashed from its key cast to string, and the corresponding `shard`, without a shuffle.

    Equal keys and duplicate rows map to the same shard, and a null key is treated as an empty string.
    Existing `slot` and `shard` columns are replaced; all other columns are passed through unchanged.
    Empty input returns no rows.
    """
    slot_column = get_unused_column_name(rows, "_slot")
    shard_column = get_unused_column_name(rows, "_shard")
    lookup_table = pa.table(
        {
            slot_column: range(table_size),
            shard_column: build_lookup_table(shards, table_size),
        }
    )
    key_hash = F.xxhash64(null_to_empty(F.col(key_column).cast("string")))
    assigned = rows.withColumn(slot_column, F.pmod(key_hash, F.lit(table_size)))
    assigned = assigned.join(
        F.broadcast(rows.sparkSession.createDataFrame(lookup_table)),
        slot_column,
        "left",
    )
    return assigned.withColumns(
        {"slot": F.col(slot_column), "shard": F.col(shard_column)}
    ).drop(slot_column, shard_column)


def write_shards(
    rows: DataFrame,
    path: str,
    shards: Collection[str],
    key_column: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Write the `assign_shards` output to `path`, which must not exist, partitioned by shard, and read it back.

    Skewed shards, such as those with a hot key, are written by multiple tasks. Empty shards get no directory.
    """
    assigned = assign_shards(rows, shards, key_column, table_size)
    assigned.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return rows.sparkSession.read.schema(assigned.schema).parquet(path)
