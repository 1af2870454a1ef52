"""Iterative graph algorithms using joins and aggregations. Intermediate results are materialized in the shared folder."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.matrices import LinkMatrix, link_matrix
from shoptrail.operators.skew import SaltedRows
from shoptrail.workspace import (
    materialize,
    materialize_and_measure,
    release_materialized,
    ship_library,
)

# Scores are materialized and checked for convergence after this many iterations.
_ITERATIONS_PER_CHECK = 5

# Number of hexadecimal hash digits prepended to a node ID.
_HASH_PREFIX_LENGTH = 8

# A task holds this many Arrow batches at a time: a million edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 100


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute the PageRank `score` of each `node` over edges (source, target, weight).

    The random walk follows an edge with probability `damping`; otherwise, or from a dangling node, it
    teleports to a random node. Iteration stops when the relative L1 change in scores is below `tolerance`.
    `nodes` must be distinct and include both endpoints of every edge. Both inputs should be materialized.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    num_nodes, teleport = nodes.count(), 1 - damping
    if not num_nodes:
        return nodes.withColumn("score", F.lit(1.0))
    with link_matrix(*_build_transitions(nodes, edges, damping)) as matrix:
        scores = matrix.pack(nodes.withColumn("vector", F.lit([1.0])))
        while True:
            start_scores = scores
            for _ in range(_ITERATIONS_PER_CHECK - 1):
                scores = _pagerank_step(matrix, scores, teleport)
            before = materialize(scores)
            totals = {name: F.sum(name) for name in ("before", "after", "moved")}
            scores, metrics = materialize_and_measure(
                _with_convergence_stats(
                    before, _pagerank_step(matrix, before, teleport)
                ),
                **totals,
            )
            release_materialized(start_scores, before)
            if metrics["moved"] < tolerance * metrics["after"]:
                score = F.col("vector")[0] / metrics["after"]
                return matrix.unpack(scores.select("block", "values")).select(
                    "node", score.alias("score")
                )
            # Any teleport term gives the same normalized scores, but replacing exactly the lost mass converges fastest.
            teleport += (metrics["before"] - metrics["after"]) / num_nodes


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with the `smallest` node and `size` of its connected component.

    Edges (a, b) are undirected and node IDs are strings. In each iteration, every task contracts the nodes
    connected within its partition, and the edges between contracted nodes form the next iteration's graph.
    Edges are partitioned by node, so each node merges at least with its smallest neighbour, and n nodes
    take about log n iterations regardless of graph topology.
    """
    remaining_edges = materialize(
        edges.select(*(_add_hash_prefix(endpoint) for endpoint in "ab"))
    )
    labels = None
    while True:
        local_labels = _find_local_components(remaining_edges).groupBy("node")
        label_mapping, metrics = materialize_and_measure(
            local_labels.agg(
                F.min("label").alias("label"), F.max("label").alias("rival")
            ),
            disputed=F.count_if(F.col("label") != F.col("rival")),
        )
        label_mapping = label_mapping.drop("rival")
        labels = (
            label_mapping
            if labels is None
            else materialize(_relabel(labels, "label", label_mapping))
        )
        if not metrics["disputed"]:
            break
        partly_relabelled = materialize(_relabel(remaining_edges, "a", label_mapping))
        contracted = _relabel(partly_relabelled, "b", label_mapping).filter(
            F.col("a") != F.col("b")
        )
        remaining_edges = materialize(
            contracted.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )

    labels = labels.withColumn("node", F.substr("node", F.lit(_HASH_PREFIX_LENGTH + 1)))
    components = labels.groupBy("label").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    return SaltedRows(labels, ["label"]).join(components).drop("label")


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the components of `a[i]` and `b[i]` in place. `roots` maps each node to its component's smallest node."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> tuple[DataFrame, DataFrame]:
    """Return nodes with their transition probability per unit weight (`gives`), and edges plus zero-weight self-loops."""
    source_factors = edges.groupBy(F.col("source").alias("node")).agg(
        (damping / F.sum("weight")).alias("gives")
    )
    node_factors = (
        nodes.join(source_factors, "node", "left")
        .fillna(0.0, "gives")
        .withColumn("takes", F.lit(1.0))
    )
    self_loops = nodes.select("node", "node", F.lit(0.0))
    return materialize(node_factors), edges.select("source", "target", "weight").union(
        self_loops
    )


def _pagerank_step(matrix: LinkMatrix, scores: DataFrame, teleport: float) -> DataFrame:
    """Run one PageRank iteration on the packed scores."""
    return matrix.times(scores).withColumn(
        "values", F.transform("values", lambda score: score + teleport)
    )


def _with_convergence_stats(before: DataFrame, after: DataFrame) -> DataFrame:
    """Add each block's score totals `before` and `after` an iteration, and its L1 change (`moved`), to the new scores."""
    joined = after.join(before.toDF("block", "earlier").hint("merge"), "block")
    abs_diffs = F.zip_with("earlier", "values", lambda a, b: F.abs(a - b))
    terms = {"before": "earlier", "after": "values", "moved": abs_diffs}
    return joined.withColumns(
        {
            name: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
            for name, values in terms.items()
        }
    )


def _add_hash_prefix(node: str) -> Column:
    """Prefix the node ID with its hash. In natural order, a sorted chain would merge only one node per iteration."""
    return F.concat(F.substring(F.md5(node), 1, _HASH_PREFIX_LENGTH), node).alias(node)


def _find_local_components(edges: DataFrame) -> DataFrame:
    """Find connected components within each chunk of edges, using each component's smallest node as its `label`."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            endpoints = pa.chunked_array(
                [batch[endpoint] for endpoint in "ab" for batch in chunk]
            )
            nodes = pc.unique(endpoints).sort()
            a, b = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
            roots = np.arange(len(nodes))
            union_components(roots, a, b)
            yield pa.record_batch({"node": nodes, "label": nodes.take(roots)})

    ship_library(edges.sparkSession)
    symmetric_edges = edges.union(edges.select("b", "a"))
    return symmetric_edges.hint("rebalance", "a").mapInArrow(
        label_partition, "node string, label string"
    )


def _relabel(rows: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    joined = SaltedRows(rows, [column]).join(
        label_mapping.toDF(column, "new_label"), "left"
    )
    return joined.withColumn(column, F.coalesce("new_label", column)).drop("new_label")
