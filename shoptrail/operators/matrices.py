"""Repeated sparse matrix-vector multiplication with a graph's block-partitioned adjacency matrix.

Nodes are hash-partitioned into blocks, and the links between two blocks form a tile. Tiles are packed once
and cached. Each multiplication shuffles one array into and one out of each tile, so its disk and network
cost scales with the number of nodes, not the number of links or the session's shuffle partitions.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.session import TuningLimit
from shoptrail.workspace import materialize, release_materialized, ship_library

# Approximate limits on nodes per block and links per chunk. Tiles are read in chunks.
BLOCK_NODES = TuningLimit("spark.shoptrail.blockNodes", 1_000_000)
CHUNK_LINKS = TuningLimit("spark.shoptrail.chunkLinks", 1_000_000)

_PACKED_SCHEMA = "block int, values array<double>"
_CHUNK_SCHEMA = "tile int, source_size int, target_block int, target_size int, sources binary, targets binary, weights binary"


@dataclass(frozen=True)
class LinkMatrix:
    """A weighted adjacency matrix that operates on vectors packed by `block`.

    Each block's `values` array is ordered by vector dimension, then by node.
    """

    blocks: int
    members: DataFrame
    chunks: DataFrame

    def pack(self, vectors: DataFrame) -> DataFrame:
        """Pack vectors into one array per block. Every `node` needs a short `vector` of the same length."""

        def pack_block(key: tuple, table: pa.Table) -> pa.Table:
            values = (
                pc.list_flatten(table.sort_by("node")["vector"])
                .to_numpy()
                .reshape(len(table), -1)
            )
            return pa.Table.from_batches(_sum_by_block([(key[0].as_py(), values.T)]))

        block_vectors = vectors.select(
            _block_id("node", self.blocks).alias("block"), "node", "vector"
        )
        return block_vectors.groupBy("block").applyInArrow(pack_block, _PACKED_SCHEMA)

    def times(self, packed: DataFrame) -> DataFrame:
        """Compute, for each node, the weighted sum of the source vectors of its incoming links."""
        tile_vectors = packed.select(_explode_source_tiles(self.blocks), "values")
        partial_sums = self.chunks.join(tile_vectors.hint("merge"), "tile").mapInArrow(
            _multiply_chunks, _PACKED_SCHEMA
        )
        return partial_sums.repartition(self.blocks, "block").mapInArrow(
            _sum_packed_vectors, _PACKED_SCHEMA
        )

    def unpack(self, packed: DataFrame) -> DataFrame:
        """Unpack block arrays into one row per `node` with its `vector`."""
        joined = self.members.select("block", "members.node").join(
            packed.hint("merge"), "block"
        )
        node_type = joined.schema["node"].dataType.elementType.simpleString()
        return joined.mapInArrow(
            _unpack_vectors, f"node {node_type}, vector array<double>"
        )


@contextmanager
def link_matrix(
    nodes: DataFrame, links: DataFrame, products: int = 1
) -> Iterator[LinkMatrix]:
    """Build and cache a matrix from `links` (source, target, weight), sized for `products` concurrent multiplications.

    Both inputs should be materialized. Each `node` must appear once in `nodes` and have an incoming link,
    even if its weight is zero. A link's weight is scaled by its source's `gives` and its target's `takes`
    factors. Duplicate links are summed. Results must be materialized before the context exits.
    """
    spark = nodes.sparkSession
    ship_library(spark)
    min_chunks = max(math.ceil(links.count() / CHUNK_LINKS.of(spark)), 1)
    target_tasks = min(min_chunks, spark.sparkContext.defaultParallelism / products)
    num_blocks = math.ceil(
        max(nodes.count() / BLOCK_NODES.of(spark), math.sqrt(target_tasks))
    )
    num_tiles = num_blocks**2
    chunks_per_tile = math.ceil(min_chunks / num_tiles)

    sorted_members = F.sort_array(
        F.collect_list(F.struct("node", "gives", "takes"))
    ).alias("members")
    members = materialize(
        nodes.groupBy(_block_id("node", num_blocks).alias("block")).agg(sorted_members)
    )
    ends = (
        members.select(
            _explode_source_tiles(num_blocks), F.col("members").alias("sources")
        )
        .withColumn("block", F.col("tile") % num_blocks)
        .join(members.withColumnRenamed("members", "targets").hint("merge"), "block")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(chunks_per_tile - 1))))
    )
    tile_id = _block_id("source", num_blocks) * num_blocks + _block_id(
        "target", num_blocks
    )
    tiled_links = links.withColumns(
        {
            "tile": tile_id,
            "part": F.pmod(F.hash("source", "target"), F.lit(chunks_per_tile)),
        }
    )
    tiled_links, ends = (
        df.repartition(num_tiles * chunks_per_tile, "tile", "part").groupBy(
            "tile", "part"
        )
        for df in (tiled_links, ends)
    )
    materialized_chunks = materialize(
        tiled_links.cogroup(ends).applyInArrow(_pack_links, _CHUNK_SCHEMA)
    )
    # Use at least two partitions: Spark would reshuffle a single-partition table for every join.
    chunks = (
        materialized_chunks.repartition(max(num_tiles, 2), "tile")
        .sortWithinPartitions("tile")
        .persist()
    )
    try:
        chunks.count()
        yield LinkMatrix(num_blocks, members, chunks)
    finally:
        chunks.unpersist()
        release_materialized(materialized_chunks)


def _block_id(node_column: str, num_blocks: int) -> Column:
    return F.pmod(
        F.xxhash64(F.col(node_column).cast("string")), F.lit(num_blocks)
    ).cast("int")


def _explode_source_tiles(num_blocks: int) -> Column:
    first_tile = F.col("block") * num_blocks
    return F.explode(F.sequence(first_tile, first_tile + num_blocks - 1)).alias("tile")


def _pack_links(links: pa.Table, ends: pa.Table) -> pa.Table:
    """Pack links into one chunk, encoding each endpoint as its index within its block."""
    chunk = {"tile": ends["tile"], "target_block": ends["block"]}
    weights = links["weight"].to_numpy()
    for endpoint, factor in (("source", "gives"), ("target", "takes")):
        members = ends[f"{endpoint}s"][0].values
        indices = (
            pc.index_in(links[endpoint], members.field("node"))
            .combine_chunks()
            .to_numpy()
        )
        weights = weights * members.field(factor).to_numpy()[indices]
        chunk |= {
            f"{endpoint}_size": pa.array([len(members)], pa.int32()),
            f"{endpoint}s": [indices.tobytes()],
        }
    return pa.table(chunk | {"weights": [weights.astype(float).tobytes()]})


def _multiply_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def multiply_chunk(chunk: dict[str, pa.Scalar]) -> np.ndarray:
        sources, targets = (
            np.frombuffer(chunk[field].as_buffer(), "i4").astype(int)
            for field in ("sources", "targets")
        )
        weights = np.frombuffer(chunk["weights"].as_buffer())
        target_size = chunk["target_size"].as_py()
        values_by_dim = (
            chunk["values"].values.to_numpy().reshape(-1, chunk["source_size"].as_py())
        )
        return np.array(
            [
                np.bincount(targets, weights * values[sources], target_size)
                for values in values_by_dim
            ]
        )

    return _sum_by_block(
        (chunk["target_block"].as_py(), multiply_chunk(chunk))
        for chunk in _rows(batches)
    )


def _sum_packed_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _sum_by_block(
        (row["block"].as_py(), row["values"].values.to_numpy())
        for row in _rows(batches)
    )


def _unpack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        nodes = row["node"].values
        values_by_dim = row["values"].values.to_numpy().reshape(-1, len(nodes))
        offsets = np.arange(
            0, values_by_dim.size + 1, len(values_by_dim), dtype=np.int32
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "vector": pa.ListArray.from_arrays(offsets, values_by_dim.T.ravel()),
            }
        )


def _sum_by_block(
    partial_sums: Iterable[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    totals = {}
    for block, values in partial_sums:
        totals[block] = totals.get(block, 0.0) + values.ravel()
    for block, total in totals.items():
        values = pa.ListArray.from_arrays([0, len(total)], total)
        yield pa.record_batch(
            {"block": pa.array([block], pa.int32()), "values": values}
        )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    return (
        dict(zip(batch.schema.names, row))
        for batch in batches
        for row in zip(*batch.columns)
    )
