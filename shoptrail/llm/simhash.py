"""Near-duplicate detection with SimHash, using BK-trees to search fingerprints by Hamming distance.

When split into `radius + k` blocks, two fingerprints within the radius match in at least k blocks. Each
distinct fingerprint therefore gets one blocking key per combination of k blocks, and searching only the trees
for those keys finds every match. Keys are hashed to shards, and executors build each shard's trees.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoptrail.llm.bk_trees import BITS, Forest
from shoptrail.llm.rows import document_key, keep_documents
from shoptrail.llm.texts import HASH_SEED, map_texts
from shoptrail.operators.graphs import connected_components
from shoptrail.operators.skew import SaltedRows
from shoptrail.session import TuningLimit
from shoptrail.workspace import materialize, materialize_and_measure, ship_library

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Shards with more fingerprints than this, e.g. from many near duplicates, are split into forests of about this size.
FOREST_NODES = TuningLimit("spark.shoptrail.forestNodes", 8192)

# Broadcast threshold in total tree nodes (24 bytes each). Above it, trees and probes use a regular join.
BROADCAST_TREE_NODES = TuningLimit("spark.shoptrail.broadcastTreeNodes", 400_000)

# Shuffling one fingerprint costs about as much as this many fingerprint comparisons.
_COMPARISONS_PER_SHUFFLED_ROW = 50

_SHINGLES_PER_BATCH = 1 << 16
_FOREST_COLUMNS = ("keys", "values", "edges")


def find_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's id, signed `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints cover the full text regardless of length, and are connected if their Hamming distance is at
    most `max_distance`. Null and blank texts get fingerprint zero, which is matched like any other. Duplicate
    rows are preserved. A null id connects its neighbours but is the `component_id` only if the component has
    no other id. Empty input returns no rows, and other columns are not read.
    """
    fingerprints = _compute_fingerprints(docs, id_column, text_column, shingle_words)
    labelled = SaltedRows(fingerprints, ["fingerprint"]).join(
        _leaders(fingerprints, max_distance)
    )
    return labelled.select(
        F.col("key.id").alias(id_column),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, choosing the smallest id and preserving all columns."""
    fingerprints = _compute_fingerprints(docs, id_column, text_column, shingle_words)
    representatives = (
        _leaders(fingerprints, max_distance).filter("leads").select("leader")
    )
    return keep_documents(
        docs,
        document_key(id_column, text_column),
        fingerprints.select("key"),
        representatives,
    )


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash as a signed integer, setting each bit that is set in over half of the shingle hashes.

    ASCII letters are lowercased and repeated shingles count each time. A text with fewer than
    `shingle_words` words forms a single shingle.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def find_near_duplicate_edges(
    fingerprints: DataFrame, count: int, radius: int
) -> DataFrame:
    """Return edges (a, b) that yield the same connected components as all pairs within Hamming distance `radius`.

    `count` is the number of distinct `fingerprint` values.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1}, not {radius}")
    spark = fingerprints.sparkSession
    ship_library(spark)
    forests, metrics = materialize_and_measure(
        _build_forests(fingerprints, count, radius),
        nodes=F.sum(F.size("values") * (F.col("pieces") - F.col("piece"))),
    )
    # Probe each forest with its own fingerprints and those from later pieces of the same shard.
    probe_pieces = F.sequence("piece", F.col("pieces") - 1)
    tree_pieces = F.sequence(F.lit(0), "piece")
    trees = forests.select(
        "shard", "piece", F.explode(probe_pieces).alias("probing"), *_FOREST_COLUMNS
    )
    probes = forests.select(
        "shard",
        F.explode(tree_pieces).alias("piece"),
        F.col("piece").alias("probing"),
        F.col("keys").alias("probe_keys"),
        F.col("values").alias("probe_values"),
    )
    if (metrics["nodes"] or 0) <= BROADCAST_TREE_NODES.of(spark):
        trees = F.broadcast(trees)
    join_keys = ["shard", "piece", "probing"]
    return (
        probes.repartition(*join_keys)
        .join(trees, join_keys)
        .mapInArrow(partial(_search_forest_batches, radius), "a bigint, b bigint")
    )


def choose_blocking_masks(count: int, radius: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `radius` match under at least one mask.

    More blocks per key mean more keys but smaller trees. Picks the lowest estimated cost for `count` fingerprints.
    """

    def estimate_cost(k: int) -> float:
        tree_size = count / 2 ** (BITS * k / (k + radius))
        return comb(k + radius, k) * (_COMPARISONS_PER_SHUFFLED_ROW + tree_size)

    k = min(range(1, BITS - radius + 1), key=estimate_cost)
    blocks = [
        sum(1 << bit for bit in range(block, BITS, k + radius))
        for block in range(k + radius)
    ]
    return (
        np.array([sum(key_blocks) for key_blocks in combinations(blocks, k)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _compute_fingerprints(
    docs: DataFrame, id_column: str, text_column: str, shingle_words: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    simhash = map_texts(
        docs.sparkSession,
        partial(fingerprint, shingle_words=shingle_words),
        text_column,
        "bigint",
    )
    return materialize(
        docs.select(
            document_key(id_column, text_column).alias("key"),
            simhash.alias("fingerprint"),
        )
    )


def _leaders(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Map each distinct `fingerprint` to `leader`, the smallest document key in its component (null ids last).

    `leads` is true for the fingerprint of that representative document.
    """
    nulls_last = F.struct(F.col("key.id").isNull().alias("unnamed"), "key")
    distinct, metrics = materialize_and_measure(
        fingerprints.groupBy("fingerprint").agg(F.min(nulls_last).alias("first")),
        count=F.count("*"),
    )
    edges = find_near_duplicate_edges(distinct, metrics["count"], radius)
    components = connected_components(
        edges.select(*(F.col(endpoint).cast("string") for endpoint in "ab"))
    )
    labels = components.select(
        F.col("node").cast("bigint").alias("fingerprint"), "smallest"
    )
    labelled = materialize(distinct.join(labels, "fingerprint"))
    with_leaders = SaltedRows(labelled, ["smallest"]).join(
        labelled.groupBy("smallest").agg(F.min("first").alias("leader"))
    )
    leader = F.coalesce("leader", "first")
    return distinct.join(
        with_leaders.select("fingerprint", "leader"), "fingerprint", "left"
    ).select(
        "fingerprint",
        leader["key"].alias("leader"),
        (leader == F.col("first")).alias("leads"),
    )


def _build_forests(fingerprints: DataFrame, count: int, radius: int) -> DataFrame:
    """Build one row of `Forest` arrays per (`shard`, `piece`), with the shard's piece count in `pieces`."""
    forest_size = FOREST_NODES.of(fingerprints.sparkSession)
    masks = choose_blocking_masks(count, radius)
    value = F.col("fingerprint")
    blocking_keys = F.array(
        *(
            F.xxhash64(F.lit(index), value.bitwiseAND(F.lit(mask)))
            for index, mask in enumerate(masks)
        )
    )
    # Shards are half full on average, so only hot keys cause an overflow.
    num_shards = max(ceil(2 * count * len(masks) / forest_size), 1)
    entries = fingerprints.select(
        value, F.explode(blocking_keys).alias("key")
    ).withColumn("shard", F.pmod("key", F.lit(num_shards)))
    piece_counts = entries.groupBy("shard").agg(
        F.ceil(F.count("*") / forest_size).alias("pieces")
    )
    skewed_shards, metrics = materialize_and_measure(
        piece_counts.filter(F.col("pieces") > 1), shards=F.count("*")
    )
    if metrics["shards"]:
        entries = (
            SaltedRows(entries, ["shard"])
            .join(skewed_shards, "left")
            .fillna(1, "pieces")
        )
    else:
        entries = entries.withColumn("pieces", F.lit(1).cast("bigint"))
    by_piece = entries.groupBy(
        "shard", F.pmod(F.xxhash64(value), "pieces").alias("piece"), "pieces"
    )
    entry_list = F.collect_list(F.struct("key", value))
    forest_inputs = by_piece.agg(
        entry_list["key"].alias("keys"), entry_list["fingerprint"].alias("values")
    )
    return forest_inputs.mapInArrow(
        _build_forest_batches, forest_inputs.withColumn("edges", F.col("keys")).schema
    )


def _build_forest_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            forest = Forest.build(*_get_row_arrays(batch, row_index, "keys", "values"))
            shard_columns = {
                name: batch[name].slice(row_index, 1)
                for name in ("shard", "piece", "pieces")
            }
            yield pa.record_batch(
                shard_columns
                | {name: pa.array([getattr(forest, name)]) for name in _FOREST_COLUMNS}
            )


def _search_forest_batches(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            forest = Forest(*_get_row_arrays(batch, row_index, *_FOREST_COLUMNS))
            a, b = forest.link(
                *_get_row_arrays(batch, row_index, "probe_keys", "probe_values"), radius
            )
            yield pa.record_batch({"a": a, "b": b})


def _get_row_arrays(
    batch: pa.RecordBatch, row_index: int, *columns: str
) -> list[np.ndarray]:
    return [batch[column][row_index].values.to_numpy() for column in columns]
