"""Test PageRank and Markov removal effects against direct solutions of their linear systems."""

from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest

from shoptrail.analyses import journeys
from shoptrail.operators import graphs
from shoptrail.operators.matrices import BLOCK_NODES
from shoptrail.plans import catalogue, conversion
from shoptrail.plans.sql import definition
from tests.comparison import assert_same_rows, query, rows_of


def test_pagerank_matches_stationary_distribution(spark, data_dir):
    clicked_items = query(
        data_dir,
        f"SELECT DISTINCT item_id FROM ({definition('complete_events')}) WHERE action = 'click'",
    )
    item_index = {item: index for index, (item,) in enumerate(clicked_items)}
    transition_counts = np.zeros((len(item_index), len(item_index)))
    for source, target, count in query(data_dir, definition("click_moves")):
        transition_counts[item_index[source], item_index[target]] = count
    transition_counts[transition_counts.sum(axis=1) == 0] = 1
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(item_index)) - 0.85 * transition_matrix.T,
        np.full(len(item_index), 0.15 / len(item_index)),
    )
    assert_same_rows(
        catalogue.item_pagerank(spark, data_dir).collect(),
        zip(item_index, scores.tolist()),
        tolerance=1e-6,
    )


def test_removal_effects_match_direct_solution_without_each_category(spark, data_dir):
    steps = query(
        data_dir,
        f"""SELECT DISTINCT user_id, t, action = 'buy' AS is_buy, category FROM ({definition("timed_events")})
        WHERE action IN ('click', 'buy') AND user_id IS NOT NULL AND t IS NOT NULL AND category IS NOT NULL
        ORDER BY ALL""",
    )
    start_state, conversion_state, dropoff_state = range(3)
    category_states = {
        name: index
        for index, name in enumerate(
            {step[3] for step in steps if not step[2]}, start=3
        )
    }
    paths = []
    for _, user_steps in groupby(steps, key=lambda step: step[0]):
        paths.append([start_state])
        for _, _, is_buy, category in user_steps:
            paths[-1].append(conversion_state if is_buy else category_states[category])
            if is_buy:
                paths.append([start_state])
        paths[-1].append(dropoff_state)
    paths = [path for path in paths if len(path) > 2]
    transition_counts = np.zeros((len(category_states) + 3,) * 2)
    for transition, count in Counter(
        transition for path in paths for transition in pairwise(path)
    ).items():
        transition_counts[transition] = count

    def compute_conversion_probability(removed_state):
        transition_matrix = transition_counts / np.maximum(
            transition_counts.sum(axis=1, keepdims=True), 1
        )
        transition_matrix[removed_state] = 0
        return float(
            np.linalg.inv(np.eye(len(transition_counts)) - transition_matrix)[
                start_state, conversion_state
            ]
        )

    path_counts = Counter(state for path in paths for state in set(path))
    expected = [
        (
            name,
            path_counts[state],
            compute_conversion_probability(state),
            1
            - compute_conversion_probability(state)
            / compute_conversion_probability(dropoff_state),
        )
        for name, state in category_states.items()
    ]
    assert_same_rows(
        conversion.category_removal_effect(spark, data_dir).collect(),
        expected,
        tolerance=1e-7,
    )


@pytest.mark.parametrize(
    ("actions", "expected"),
    [(["click"], (0.0, None)), (["buy", "click", "buy"], (0.0, 1.0))],
)
def test_removal_effect_with_single_category(events, actions, expected):
    events_df = events(
        *(("u", "i", action, time) for time, action in enumerate(actions))
    )
    assert rows_of(journeys.category_removal_effect(events_df)) == [
        ("toys", 1, *expected)
    ]


def test_pagerank_materializes_one_row_per_node_block(spark, configure, monkeypatch):
    def materialize_and_record_count(df, **metrics):
        result = original_materialize(df, **metrics)
        row_counts.append(result[0].count())
        return result

    original_materialize = graphs.materialize_and_measure
    row_counts = []
    monkeypatch.setattr(graphs, "materialize_and_measure", materialize_and_record_count)
    configure(BLOCK_NODES.setting, 50)
    nodes_df = spark.range(100).toDF("node")
    edges_df = spark.range(50).selectExpr(
        "id AS source", "id + 50 AS target", "3 AS weight"
    )
    expected = [(node, (1 if node < 50 else 1.85) / (50 * 2.85)) for node in range(100)]
    assert_same_rows(
        graphs.pagerank(nodes_df, edges_df).collect(), expected, tolerance=1e-6
    )
    assert set(row_counts) == {2}
