"""Compare multiplication by a graph's block matrix with dense matrix multiplication."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.operators.matrices import BLOCK_NODES, CHUNK_LINKS, link_matrix
from tests.comparison import rows_of


@pytest.mark.parametrize(("size", "block_nodes", "blocks"), [(40, 15, 3), (3, 1, 3)])
def test_product_matches_dense_with_at_most_one_row_per_block(
    spark, configure, size, block_nodes, blocks
):
    configure(BLOCK_NODES.setting, block_nodes)
    configure(CHUNK_LINKS.setting, 30)
    rng = np.random.default_rng(1)
    source_scale = rng.random(size)
    target_scale = rng.random(size)
    vectors = rng.random((size, 3))
    edges = [
        (*rng.integers(size, size=2).tolist(), rng.random()) for _ in range(10 * size)
    ]
    edges += [(node, node, 0.0) for node in range(size)]
    dense = np.zeros((size, size))
    for source, target, weight in edges:
        dense[target, source] += weight * source_scale[source] * target_scale[target]

    node_rows = zip(
        range(size), source_scale.tolist(), target_scale.tolist(), vectors.tolist()
    )
    nodes = spark.createDataFrame(list(node_rows), ["node", "gives", "takes", "vector"])
    with link_matrix(
        nodes, spark.createDataFrame(edges, ["source", "target", "weight"])
    ) as matrix:
        product = matrix.times(matrix.times(matrix.pack(nodes)))
        assert product.count() <= matrix.blocks == blocks
        assert matrix.chunks.agg(F.max(F.length("weights") / 8)).first()[0] < 90
        assert np.array(
            [row[1] for row in rows_of(matrix.unpack(product))]
        ) == pytest.approx(dense @ dense @ vectors)
