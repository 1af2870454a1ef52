"""Event deduplication without buffering all rows of an input partition."""

import re

import pytest
from pyspark.sql import functions as F

from shoptrail.analyses import cleanup
from shoptrail.plans.loading import behavior_cleanup
from shoptrail.session import TASK_ROWS
from tests.comparison import assert_same_rows, get_physical_plan
from tests.made_up import MONDAY, write_tables


@pytest.fixture
def clicks(spark, configure):
    """Return enough distinct clicks for twenty tasks, all with the same timestamp and in one partition."""
    configure(TASK_ROWS.setting, 5000)
    return spark.range(100_000, numPartitions=1).select(
        F.expr("concat('u', id)").alias("user_id"),
        F.lit("i").alias("item_id"),
        F.lit("click").alias("action"),
        F.lit(MONDAY).cast("bigint").alias("timestamp"),
        F.lit("toys").alias("category"),
    )


def test_deduplication_shuffles_into_bounded_partitions_before_sorting(clicks):
    clean_df = cleanup.clean_events(clicks)
    operators = re.findall(
        r"^\(\d+\) (Exchange|Sort|\w+Aggregate)",
        get_physical_plan(clean_df),
        re.MULTILINE,
    )
    assert operators == ["Exchange", "Sort"]
    sizes = [
        n
        for _, n in clean_df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(sizes) == 100_000
    assert max(sizes) < 7500


def test_hot_key_duplicates_bypass_sort(clicks, monkeypatch):
    merge = cleanup._merge_by_sorting
    sorted_counts = []
    monkeypatch.setattr(
        cleanup,
        "_merge_by_sorting",
        lambda df: sorted_counts.append(df.count()) or merge(df),
    )
    timestamp_ms = MONDAY * 1000 + F.pmod(F.hash("user_id"), F.lit(1000))
    guest_df = clicks.limit(30_000).withColumns(
        {"timestamp": timestamp_ms, "user_id": F.lit(" guest")}
    )
    clean_df = cleanup.clean_events(clicks.union(guest_df))
    assert sorted(clean_df.groupBy("source_rows").count().collect()) == [
        (1, 100_000),
        (30_000, 1),
    ]
    assert sorted_counts == [100_000]


@pytest.mark.parametrize(
    "sampled", [1e-9, 1.0], ids=["no row sampled", "all rows sampled"]
)
def test_handles_nulls_and_duplicates_at_any_sample_fraction(
    spark, tmp_path, configure, monkeypatch, sampled
):
    configure(TASK_ROWS.setting, 3)
    monkeypatch.setattr(cleanup, "_SAMPLED", sampled)
    # The misspelled and invalid rows are synthetic test data.
    valid_rows = [("u", "i", "buy", 1, None)] * 2 + [
        ("u ", "i", "BUY", 1, " "),
        ("u", "i", "buy", 1, "toys"),
    ]
    valid_rows += [("u", "j", "add", 1, None), ("u", "j", "cart", 1, "")]
    invalid_rows = [(None, None, None, None, None, "no_user_id")] * 2 + [
        ("u", "", "buy", 1, "toys", "no_item_id")
    ]
    input_dir = write_tables(
        tmp_path, user_behavior=valid_rows + [row[:5] for row in invalid_rows]
    )

    expected = [
        ("u", "i", "buy", 1, None, 3),
        ("u", "i", "buy", 1, "toys", 1),
        ("u", "j", "cart", 1, None, 2),
    ]
    assert_same_rows(
        behavior_cleanup(spark, input_dir, f"{input_dir}/clean").collect(), expected
    )
    assert_same_rows(
        spark.read.parquet(f"{input_dir}/clean/quarantine").collect(), invalid_rows
    )


def test_empty_input_produces_empty_clean_and_quarantine_tables(
    spark, empty_dir, tmp_path
):
    assert behavior_cleanup(spark, empty_dir, str(tmp_path)).collect() == []
    assert spark.read.parquet(f"{tmp_path}/quarantine").collect() == []
