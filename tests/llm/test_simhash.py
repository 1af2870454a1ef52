"""Tests for SimHash fingerprints, BK-tree search and connected components against brute-force references."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoptrail.llm import bk_trees, queries, simhash
from shoptrail.llm.bk_trees import Forest, hamming
from tests.comparison import assert_same_rows, get_physical_plan, query
from tests.llm.made_up import EDGE_CASE_ROWS, assert_preserves_columns


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_components(values, edges):
    components = {value: frozenset([value]) for value in values}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def brute_force_edges(values, radius):
    return [
        (a, b)
        for a in values
        for b in values
        if a < b and ((a ^ b) % 2**64).bit_count() <= radius
    ]


def expected_duplicate_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    values = {value for _, value in fingerprints}
    components = reference_components(values, brute_force_edges(values, 4))
    for doc_id, value in fingerprints:
        ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in components[value] and other_id is not None
        ]
        yield doc_id, value, min(ids, default=None)


def generate_fingerprint_chains(seed, num_chains=12, chain_length=25):
    """Generate fingerprint chains whose neighbours differ by 1-6 bits, so only some are within the search radius."""
    rng, values = random.Random(seed), set()
    for _ in range(num_chains):
        value = rng.getrandbits(64)
        for _ in range(chain_length):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            values.add(value - 2**64 * (value >= 2**63))
    return sorted(values)


def test_corpus_components_match_brute_force(spark, corpus_dir):
    expected = expected_duplicate_groups(
        query(corpus_dir, "SELECT doc_id, text FROM documents")
    )
    actual = queries.near_duplicates(spark, corpus_dir).collect()
    assert_same_rows(
        actual,
        [(doc_id, f"{value:016x}", min_id) for doc_id, value, min_id in expected],
    )


def test_edge_case_components_match_brute_force(odd_docs):
    actual = simhash.find_near_duplicates(odd_docs).collect()
    assert_same_rows(
        [(doc_id, value % 2**64, min_id) for doc_id, value, min_id in actual],
        expected_duplicate_groups(EDGE_CASE_ROWS),
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(odd_docs):
    deduped_df = simhash.drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert_same_rows(
        deduped_df.select("doc_id").collect(),
        [(n,) for n in (None, -(2**63), 1, 3, 6, 7, 8, 10, 11, 11)],
    )
    assert_preserves_columns(deduped_df)


def test_empty_input_returns_no_rows(no_docs):
    assert simhash.find_near_duplicates(no_docs).collect() == []


def test_fingerprint_bit_is_zero_on_tie():
    first, second = (
        xxh64_intdigest(shingle, 42) for shingle in (b"a b c d", b"b c d e")
    )
    assert simhash.fingerprint("A b\tc\n d e") % 2**64 == first & second


@pytest.mark.parametrize(
    ("forest_nodes", "broadcast_nodes"), [(8192, 400_000), (6, 400_000), (6, 0)]
)
def test_components_are_independent_of_shard_splits_and_join_strategy(
    spark, configure, forest_nodes, broadcast_nodes
):
    configure(simhash.FOREST_NODES.setting, forest_nodes)
    configure(simhash.BROADCAST_TREE_NODES.setting, broadcast_nodes)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    values = generate_fingerprint_chains(1)
    fingerprints_df = spark.range(1).select(
        F.explode(F.lit(values)).alias("fingerprint")
    )
    edges_df = simhash.find_near_duplicate_edges(fingerprints_df, len(values), 4)
    assert ("BroadcastExchange" in get_physical_plan(edges_df)) == (broadcast_nodes > 0)
    assert reference_components(values, edges_df.collect()) == reference_components(
        values, brute_force_edges(values, 4)
    )


@pytest.mark.parametrize("radius", [0, 1, 4, 9])
def test_bk_tree_radius_search_matches_brute_force_components(radius):
    values = generate_fingerprint_chains(radius)
    keys = np.zeros(len(values), np.int64)
    array = np.array(values)
    a, b = Forest.build(keys, array).link(keys, array, radius)
    assert reference_components(
        values, zip(a.tolist(), b.tolist())
    ) == reference_components(values, brute_force_edges(values, radius))


def test_subtree_values_are_at_edge_distance_from_parent():
    values = np.array(generate_fingerprint_chains(2))
    forest = Forest.build(values % 3, values)
    assert sorted(forest.values) == sorted(values)
    for node, value in enumerate(forest.values):
        while forest.edges[node] >= 0:
            node, distance = divmod(forest.edges[node], 65)
            assert hamming(forest.values[[node]], np.array([value])) == distance
        assert forest.keys[node] == value % 3


def test_dense_cluster_avoids_all_pairs_comparisons_and_edges(monkeypatch):
    values = np.arange(8192)
    keys = np.zeros(8192, np.int64)
    comparison_counts = []
    forest = Forest.build(keys, values)
    monkeypatch.setattr(
        bk_trees,
        "hamming",
        lambda a, b: comparison_counts.append(len(a)) or hamming(a, b),
    )
    a, b = forest.link(keys, values, 4)
    assert (len(a), set(b)) == (8191, {0})
    assert sum(comparison_counts) < 8192**2 / 100


@pytest.mark.parametrize(
    ("count", "keys"), [(10**5, 5), (10**8, 15), (2 * 10**9, 35), (3 * 10**10, 70)]
)
def test_blocking_keys_scale_with_corpus_size_without_false_negatives(count, keys):
    masks = simhash.choose_blocking_masks(count, 4)
    rng = random.Random(count)
    assert len(masks) == keys
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)
