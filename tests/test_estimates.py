"""Compare the approximate jobs with exact results."""

from shoptrail.analyses import audiences, sketches
from shoptrail.plans import catalogue, customers, web
from shoptrail.plans.sql import definition
from tests.comparison import query, rows_of


def is_near(estimate, truth):
    return estimate >= 0 and abs(estimate - truth) <= max(0.05 * truth, 2)


def test_reach_is_within_five_percent(spark, data_dir):
    exact_sql = f"""SELECT day, category, count(*), count(DISTINCT user_id), count(DISTINCT item_id)
        FROM ({definition("timed_events")}) WHERE day IS NOT NULL GROUP BY ALL ORDER BY ALL NULLS FIRST"""
    estimates = rows_of(catalogue.approx_category_reach(spark, data_dir))
    for estimate, expected in zip(estimates, query(data_dir, exact_sql), strict=True):
        assert estimate[:3] == expected[:3]
        assert all(map(is_near, estimate[3:], expected[3:]))


def test_reach_counts_empty_ids_and_ignores_nulls(events):
    assert [
        row[2:]
        for row in rows_of(sketches.category_reach(events(("", None, "click", 1))))
    ] == [(1, 1, 0)]


def test_rolling_users_are_within_tolerance_with_bounded_sketch_size(
    spark, data_dir, tmp_path
):
    exact_sql = f"""SELECT active_date, users_1d, users_7d, users_30d, retained_user
        FROM ({definition("rolling_active_users")}) JOIN ({definition("day2_retention")}) USING (active_date)
        ORDER BY ALL"""
    estimates = rows_of(
        customers.approx_rolling_active_users(spark, data_dir, str(tmp_path))
    )
    for estimate, expected in zip(estimates, query(data_dir, exact_sql), strict=True):
        assert estimate[0] == expected[0]
        assert all(map(is_near, estimate[1:4], expected[1:4]))
        assert abs(estimate[4] - expected[4]) <= max(0.1 * expected[1], 4)
    stored_sketches = spark.read.parquet(
        str(tmp_path / "daily_user_sketches")
    ).collect()
    assert len(stored_sketches) == len(estimates)
    assert all(len(row.sketch) < 17_000 for row in stored_sketches)


def test_heavy_hitters_are_items_with_at_least_half_a_percent_of_clicks(
    spark, data_dir
):
    exact_sql = """SELECT item_id, count(*) FROM user_behavior WHERE action = 'click' AND item_id IS NOT NULL
        GROUP BY item_id QUALIFY 200 * count(*) >= sum(count(*)) OVER () ORDER BY ALL"""
    assert rows_of(catalogue.approx_heavy_items(spark, data_dir)) == query(
        data_dir, exact_sql
    )


def test_heavy_hitter_at_threshold_is_found_despite_long_tail(events):
    clicked = ["heavy"] * 10 + [f"rare{i}" for i in range(1990)]
    assert rows_of(
        sketches.heavy_hitter_items(
            events(*(("u", item, "click", 1) for item in clicked))
        )
    ) == [("heavy", 10)]


def test_traffic_quantiles_are_within_rank_error(spark, data_dir):
    exact_sql = f"""SELECT request_date, list(traffic ORDER BY traffic) FROM ({definition("requests")})
        WHERE request_date IS NOT NULL AND traffic IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    estimates = rows_of(web.approx_traffic_quantiles(spark, data_dir))
    for (date, count, *values), (expected_date, sizes) in zip(
        estimates, query(data_dir, exact_sql), strict=True
    ):
        assert (date, count) == (expected_date, len(sizes))
        for value, quantile in zip(values, (0.5, 0.9, 0.99), strict=True):
            ranks = [rank for rank, size in enumerate(sizes, start=1) if size == value]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


def test_similar_items_have_exact_scores_and_high_recall(spark, data_dir):
    exact_sql = """WITH audiences AS (
            SELECT *, count(*) OVER (PARTITION BY item_id) AS size
            FROM (SELECT DISTINCT item_id, user_id FROM user_behavior WHERE action = 'click' AND user_id IS NOT NULL)
            QUALIFY size >= 5
        )
        SELECT a.item_id, b.item_id, count(*) / (a.size + b.size - count(*)) AS jaccard
        FROM audiences AS a JOIN audiences AS b ON a.user_id = b.user_id AND a.item_id < b.item_id
        GROUP BY a.item_id, b.item_id, a.size, b.size HAVING jaccard >= 0.5"""
    actual = rows_of(catalogue.approx_similar_items(spark, data_dir))
    expected = set(query(data_dir, exact_sql))
    assert len(set(actual)) == len(actual)
    assert set(actual) <= expected
    assert len(expected) - len(actual) <= max(0.1 * len(expected), 2)


def test_small_audiences_at_similarity_threshold_are_found_despite_hot_user(events):
    clicks = [
        (user, f"{pair}{side}", "click", 1)
        for pair in range(200)
        for side in "ab"
        for user in [
            "guest",
            *(f"both{pair}-{n}" for n in range(3)),
            *(f"{side}{pair}-{n}" for n in range(2)),
        ]
    ]
    actual = rows_of(audiences.similar_items(events(*clicks)))
    assert set(actual) <= {(f"{pair}a", f"{pair}b", 0.5) for pair in range(200)}
    assert len(actual) >= 190
