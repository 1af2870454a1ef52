"""Test the generic operators against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.operators import graphs, markov, overlap, pairs
from shoptrail.operators.narrowing import split_by_bloom_filter, bloom_filter_rows
from shoptrail.operators.periods import active_periods
from shoptrail.operators.ranking import exact_quantiles
from shoptrail.operators.running import (
    with_running_aggregates,
    with_global_running_sums,
)
from shoptrail.operators.skew import SaltedRows, hot_key_condition
from shoptrail.session import KEY_FILTER_WORDS
from tests.comparison import assert_same_rows, rows_of


@pytest.fixture
def dice():
    return random.Random(3)


def make_skewed_df(spark, num_rows=600_000):
    return spark.range(num_rows).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id") % 3000).alias("key")
    )


def test_hot_key_condition_matches_only_dominant_keys(spark):
    df = make_skewed_df(spark)
    assert rows_of(
        df.filter(hot_key_condition(df, ["key"])).select("key").distinct()
    ) == [(None,)]
    assert hot_key_condition(df, ["id"]) is None
    assert hot_key_condition(make_skewed_df(spark, 9000), ["key"]) is None


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = make_skewed_df(spark).fillna(0)
    lookup_df = spark.range(2000).select(
        F.col("id").cast("int").alias("key"), F.col("id").cast("string").alias("name")
    )
    joined_df = SaltedRows(df, ["key"]).join(lookup_df.hint("merge"), "left")
    assert joined_df.exceptAll(df.join(lookup_df, "key", "left")).isEmpty()
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == df.count()
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_bloom_filter_matches_null_keys_and_ignores_integer_width(spark):
    df = make_skewed_df(spark, 6)
    keys_df = spark.createDataFrame([(None,), (4,), (4,)], "key int")
    assert rows_of(bloom_filter_rows(df, keys_df)) == [(0, None), (3, None), (4, 4)]


@pytest.mark.parametrize(
    ("words", "most_others"), [(1, 19_000), (100, 1900), (10_000, 19)]
)
def test_bloom_filter_has_bounded_false_positives_and_no_false_negatives(
    spark, configure, words, most_others
):
    configure(KEY_FILTER_WORDS.setting, words)
    matched_rows = rows_of(bloom_filter_rows(spark.range(20_000), spark.range(1000)))
    assert matched_rows[:1000] == [(key,) for key in range(1000)]
    assert len(matched_rows) - 1000 <= most_others


@pytest.mark.parametrize("words", [1, 10, 10_000])
def test_bloom_filter_split_preserves_all_rows_without_false_negatives(
    spark, configure, words
):
    configure(KEY_FILTER_WORDS.setting, words)
    df = make_skewed_df(spark, 900)
    keys = [None, *range(100)]
    matched_rows, unmatched_rows = map(
        rows_of,
        split_by_bloom_filter(
            df, spark.createDataFrame([(key,) for key in keys], "key int")
        ),
    )
    assert sorted(matched_rows + unmatched_rows) == rows_of(df)
    assert not {key for _, key in unmatched_rows} & set(keys)


@pytest.mark.parametrize("slice_width", [None, 1, 25])
def test_running_aggregates_are_independent_of_slice_width(spark, dice, slice_width):
    rows = [
        (dice.choice([None, "a", "b"]), time, dice.choice([None, None, 1, 5]))
        for time in [None, *range(-50, 150)]
    ]
    expected, totals, latest = [], Counter(), {}
    for key, time, value in rows:
        expected.append((key, time, value, totals[key], latest.get(key)))
        totals[key] += value or 0
        latest[key] = value or latest.get(key)
    df = spark.createDataFrame(
        dice.sample(rows, len(rows)), "key string, time int, value int"
    )
    slice_by = F.floor(F.col("time") / slice_width) if slice_width else None
    value = F.col("value")
    result_df = with_running_aggregates(
        df,
        ["key"],
        ["time"],
        sums={"total": value},
        lasts={"latest": value},
        slice_by=slice_by,
    )
    assert_same_rows(result_df.collect(), expected)


def test_global_running_sums_span_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_global_running_sums(
        spark.range(5000), [F.desc("id")], {"before": F.lit(1)}
    )
    assert rows_of(numbered_df) == [(row_id, 4999 - row_id) for row_id in range(5000)]


def test_quantiles_are_exact(spark, dice):
    groups = {
        None: [7],
        "ties": [5] * 9 + [6],
        "wide": [dice.randrange(-30_000, 30_000) for _ in range(501)],
    }
    quantiles = {
        "low": Fraction(1, 100),
        "median": Fraction(1, 2),
        "high": Fraction(9, 10),
        "top": Fraction(1),
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key string, value long",
    )
    expected = [
        (key, len(values), sum(values) / len(values))
        + tuple(
            sorted(values)[math.ceil(quantile * len(values)) - 1]
            for quantile in quantiles.values()
        )
        for key, values in groups.items()
    ]
    assert_same_rows(exact_quantiles(df, "key", "value", quantiles).collect(), expected)


def test_active_periods_round_trip_through_bit_packing(spark):
    rows = [
        (key, period)
        for key in (None, "a")
        for period in (None, -65, -64, -1, 0, 1, 62, 63, 64, 2_932_896)
    ]
    df = spark.createDataFrame(rows * 2, "key string, period long")
    assert_same_rows(
        active_periods(df, ["key"], F.col("period"), "period").collect(), rows
    )


def make_basket_members(spark, baskets, min_support):
    rows = [
        (basket, f"i{item:03}") for basket, items in baskets.items() for item in items
    ]
    return pairs.with_support(
        spark.createDataFrame(rows, "basket string, item_id string"), min_support
    )


@pytest.mark.parametrize("needed", [1, 3])
def test_frequent_pairs_include_all_shared_baskets(spark, dice, both_ways, needed):
    baskets = {
        f"b{index}": dice.sample(range(25), dice.choice([1, 2, 3, 9, 20]))
        for index in range(20)
    }
    baskets_by_pair = defaultdict(list)
    for basket, items in baskets.items():
        for first, second in combinations(sorted(items), 2):
            baskets_by_pair[f"i{first:03}", f"i{second:03}"].append(basket)
    cooccurrences_df = pairs.find_cooccurrences(
        make_basket_members(spark, baskets, needed), needed
    )
    frequent_pairs_df = pairs.count_shared_baskets(cooccurrences_df).filter(
        F.col("shared") >= needed
    )
    expected = [
        (*pair, len(basket_ids), basket)
        for pair, basket_ids in baskets_by_pair.items()
        if len(basket_ids) >= needed
        for basket in basket_ids
    ]
    assert_same_rows(
        pairs.shared_baskets(cooccurrences_df, frequent_pairs_df).collect(), expected
    )


def test_largest_baskets_are_counted_without_generating_pairs(spark):
    baskets = {"guest": range(5000), "reseller": range(5000), "person": [1, 2]}
    cooccurrences_df = pairs.find_cooccurrences(
        make_basket_members(spark, baskets, 1), 3
    )
    assert cooccurrences_df.count() == 1
    assert rows_of(pairs.count_shared_baskets(cooccurrences_df)) == [
        ("i001", "i002", 3, 3, 3)
    ]


@pytest.mark.parametrize("in_one_task", [True, False])
def test_connected_components_of_chain_star_and_pair(
    spark, dice, configure, both_ways, in_one_task
):
    if not in_one_task:
        configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    chain = [f"c{index:03}" for index in dice.sample(range(300), 300)]
    leaves = [f"s{index:03}" for index in range(200)]
    edges = [
        *pairwise(chain),
        *(("star", leaf) for leaf in leaves),
        ("x", "y"),
        ("y", "x"),
    ]
    components = [chain, ["star", *leaves], ["x", "y"]]
    result_df = graphs.connected_components(
        spark.createDataFrame(edges, "a string, b string")
    )
    assert_same_rows(
        result_df.collect(),
        [(node, min(nodes), len(nodes)) for nodes in components for node in nodes],
    )


def test_absorption_handles_self_loop_and_dead_end(spark):
    rows = [
        ("a", "a", 0.5),
        ("a", "b", 0.25),
        ("a", "dead end", 0.25),
        ("b", "a", 0.5),
        ("b", None, 0.5),
    ]
    transitions_df = spark.createDataFrame(
        rows, "source string, target string, chance double"
    )
    expected = [("a", 1 / 3, 8 / 3), ("b", 2 / 3, 4 / 3), ("dead end", 0.0, 1.0)]
    assert_same_rows(
        markov.compute_absorption(transitions_df).collect(), expected, tolerance=1e-7
    )


def test_absorption_of_sparse_chain_with_hub_matches_fundamental_matrix(spark, dice):
    transition_matrix = np.zeros((40, 41))
    for source in range(40):
        targets = {0, *dice.sample(range(41), 3 if source else 41)}
        transition_matrix[source, list(targets)] = 0.8 / len(targets)
    rows = [
        (str(a), None if b == 40 else str(b), float(transition_matrix[a, b]))
        for a, b in zip(*transition_matrix.nonzero())
    ]
    fundamental_matrix = np.linalg.inv(np.eye(40) - transition_matrix[:, :40])
    expected = zip(
        map(str, range(40)),
        (fundamental_matrix @ transition_matrix[:, 40]).tolist(),
        fundamental_matrix.diagonal().tolist(),
    )
    transitions_df = spark.createDataFrame(
        rows, "source string, target string, chance double"
    )
    assert_same_rows(
        markov.compute_absorption(transitions_df).collect(), expected, tolerance=1e-7
    )


@pytest.mark.parametrize(
    ("min_jaccard", "min_shared"), [(Fraction(1, 2), 1), (Fraction(1, 5), 2)]
)
def test_candidate_pairs_scale_linearly_when_three_users_interact_with_all_items(
    spark, min_jaccard, min_shared
):
    def count_candidates(num_items):
        user_index = F.col("id") % 15
        item = F.floor(F.col("id") / 15)
        user = F.when(user_index < 3, -1 - user_index).otherwise(
            15 * F.pmod(F.hash("id"), F.lit(num_items // 8)) + user_index
        )
        members_df = (
            spark.range(15 * num_items)
            .select(user, item, F.lit(15))
            .toDF("basket", "item_id", "support")
        )
        flagged_df = pairs.with_largest_baskets(members_df)
        return pairs.pair_in_tiles(
            *overlap.build_prefixes(flagged_df, min_jaccard, min_shared)
        ).count()

    assert count_candidates(4000) == pytest.approx(2 * count_candidates(2000), rel=0.1)
