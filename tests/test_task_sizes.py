"""Test that task count scales with row count and task size stays bounded, regardless of the session's partition count."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shoptrail.models import cart_purchase, outliers, recommendations
from shoptrail.operators.skew import apply_with_skew_handling
from shoptrail.schema import FUNNEL_STEPS
from shoptrail.session import HOT_KEY_ROWS, TASK_ROWS
from tests.made_up import MONDAY


@pytest.fixture
def crowd(spark, configure):
    """Return events for 2,000 users who each complete the funnel on three items, enough rows for 24 tasks."""
    configure(TASK_ROWS.setting, 1000)
    configure(HOT_KEY_ROWS.setting, 50)
    return spark.range(24_000).select(
        F.expr("concat('u', id div 12)").alias("user_id"),
        F.expr("concat('i', id div 4 % 500)").alias("item_id"),
        F.get(F.lit(list(FUNNEL_STEPS)), (F.col("id") % 4).cast("int")).alias("action"),
        (MONDAY + F.col("id")).alias("timestamp"),
        F.expr("concat('c', id div 4 % 5)").alias("category"),
    )


def rows_per_task(df):
    partition_ids_df = df.select(F.spark_partition_id().alias("task"))
    return [row["count"] for row in partition_ids_df.groupBy("task").count().collect()]


def test_skew_handling_bounds_partition_size_and_flags_oversized_key_as_hot(crowd):
    hot_key_df = crowd.filter(F.col("timestamp") < MONDAY + 2000).withColumn(
        "user_id", F.lit("guest")
    )
    flagged_df = apply_with_skew_handling(
        crowd.union(hot_key_df),
        ["user_id"],
        lambda df, is_hot: df.withColumn("hot", F.lit(is_hot)),
    )
    non_hot_partition_sizes = rows_per_task(flagged_df.filter(~F.col("hot")))
    assert (sum(non_hot_partition_sizes), flagged_df.count()) == (24_000, 26_000)
    assert max(non_hot_partition_sizes) < 1500


def test_cart_features_have_bounded_partition_size(crowd):
    partition_sizes = rows_per_task(cart_purchase.build_cart_features(crowd))
    assert sum(partition_sizes) == 6000
    assert max(partition_sizes) < 1500


def test_cart_features_cover_only_selected_carts_but_use_all_events(crowd):
    all_features_df = cart_purchase.build_cart_features(crowd)
    last_carts_df = all_features_df.filter("earlier_carts = 2")
    selected_features_df = cart_purchase.build_cart_features(
        crowd, only=last_carts_df.select("user_id", "item_id", "cart_time")
    )
    assert sorted(
        selected_features_df.select(*all_features_df.columns).collect()
    ) == sorted(last_carts_df.collect())
    partition_sizes = rows_per_task(selected_features_df)
    assert sum(partition_sizes) == 2000
    assert max(partition_sizes) < 500


def test_candidates_are_partitioned_by_user_to_avoid_ranking_shuffle(crowd):
    interactions_df = recommendations.build_interactions(
        crowd, date(2025, 3, 3), date(2025, 3, 9), date(2025, 3, 5)
    )
    user_partitions = (
        recommendations.candidates(interactions_df, 10)
        .select("user_id", F.spark_partition_id())
        .distinct()
        .collect()
    )
    assert len(user_partitions) == 2000
    assert len({partition_id for _, partition_id in user_partitions}) > 24


def test_user_outlier_features_have_bounded_partition_size(crowd, monkeypatch):
    original_materialize = outliers.materialize
    partition_sizes = []
    monkeypatch.setattr(
        outliers,
        "materialize",
        lambda df: partition_sizes.extend(rows_per_task(df))
        or original_materialize(df),
    )
    assert outliers.unusual_user_scores(crowd).count() == sum(partition_sizes) == 2000
    assert 12 * max(partition_sizes) < 1500
