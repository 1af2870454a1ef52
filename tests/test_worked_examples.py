"""Test jobs against hand-computed results on small inputs covering ties, nulls and boundary values.

All rows, including the invalid ones, are synthetic.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from shoptrail.jobs import JOBS
from tests.comparison import assert_same_rows
from tests.made_up import DAY, write_tables

WEEK = 7 * DAY
FIRST, SECOND = date(1970, 1, 1), date(1970, 1, 2)


def make_clickstream(*rows):
    """Build the user_behavior input from (user_id, item_id, action, timestamp[, category]) tuples."""
    return {"user_behavior": [(*row, "toys")[:5] for row in rows]}


def make_path_events(user, item, **times_by_action):
    """Build event rows for one user and item from lists of timestamps keyed by action."""
    return [
        (user, item, action, time)
        for action, times in times_by_action.items()
        for time in times
    ]


def make_file_lines(**lines_by_file):
    rows = [
        (file_name, line_no, line)
        for file_name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def make_request_line(day, video_id):
    return f"{day} 23:59:59 /video/{video_id} 1 192.0.2.1"


EXAMPLES = {
    # On equal timestamps, a click sorts before a favourite. The share with a null timestamp sorts first.
    "funnel_flags": (
        make_clickstream(
            *make_path_events("a", "i", collect=[5], click=[5], buy=[6, 7, 8]),
            *make_path_events(None, None, share=[None], click=[1]),
        ),
        [("a", "i", "click", 1), ("a", "i", "collect", 1), (None, None, "click", 0)]
        + [("a", "i", "buy", flag) for flag in (0, 1, 0)],
    ),
    # Three clicks share a timestamp, so the one with the smallest category sorts first. The buy is fourth.
    "funnel_by_category": (
        make_clickstream(
            *(("a", "i", "click", 1, name) for name in ("y", None, "x")),
            ("a", "i", "buy", 2, "x"),
        ),
        [("x", 1, 0, 0, 1, 100.0), ("y", 0, 0, 0, 0, None), (None, 0, 0, 0, 0, None)],
    ),
    # Event IDs break user 1's timestamp tie. User 2's click has a null timestamp, so the view sorts second.
    "funnel_custom_steps": (
        {
            "events": [
                (2, datetime(2024, 1, 1), 1, "click", '{"k": 7}'),
                (1, datetime(2024, 1, 1), 1, "view", '{"k": 7}'),
                (3, datetime(2024, 1, 1), 2, "view", None),
                (4, None, 2, "click", "{}"),
                (5, None, 3, "view", None),
            ]
        },
        [
            (1, "view", 2, None),
            (2, "click", 1, 50.0),
            (3, "signup", 0, 0.0),
            (4, "purchase", 0, None),
        ],
    ),
    "conversion_cube": (
        make_clickstream(
            *[("a", "i", "click", DAY - 1, "x")] * 3,
            ("a", "i", "buy", 0, "x"),
            ("a", "i", "buy", -1, None),
        ),
        [("date_category", FIRST, "x", 3, 0, 0, 1, 33.33)]
        + [
            ("date", FIRST, None, 3, 0, 0, 1, 33.33),
            ("category", None, "x", 3, 0, 0, 1, 33.33),
        ]
        + [
            (level, None, None, 0, 0, 0, 1, None)
            for level in ("date_category", "date", "category")
        ]
        + [("all", None, None, 3, 0, 0, 2, 66.67)],
    ),
    "action_path_patterns": (
        make_clickstream(
            *make_path_events("a", "i", buy=[0], click=[0, 9]),
            *make_path_events("a", "j", click=[1], buy=[2]),
            *make_path_events("b", "i", buy=[1], click=[2], cart=[None]),
            *make_path_events("c", "i", collect=[1], share=[2]),
        ),
        [("click>buy", 2, 1, 0.5), ("buy>click", 1, 1, 0.25), ("collect", 1, 1, 0.25)],
    ),
    # Paths start from a null state. Events are deduplicated, and a cart sorts after a click on equal timestamps.
    "action_transitions": (
        make_clickstream(
            *make_path_events("a", "i", cart=[0], click=[0, 0, 3], buy=[4, None]),
            *make_path_events(None, "i", click=[1], buy=[2]),
        ),
        [
            (None, "click", 1, 1.0),
            ("click", "cart", 1, 0.5),
            ("click", "buy", 1, 0.5),
            ("cart", "click", 1, 1.0),
        ],
    ),
    # The delays are 0, 10 and 50 seconds; the purchase before the first click is excluded.
    "time_to_purchase": (
        make_clickstream(
            *make_path_events("a", "i", click=[5], buy=[5]),
            *make_path_events("b", "i", click=[10, 15], buy=[9, 20, 30]),
            *make_path_events("c", "i", click=[0], buy=[50]),
            *make_path_events("d", "i", click=[None], buy=[1]),
        ),
        [("toys", 3, 20.0, 10, 50)],
    ),
    "favourite_conversion": (
        make_clickstream(
            *make_path_events("a", "i", collect=[0, 0], buy=[0]),
            *make_path_events("b", "i", collect=[0], buy=[WEEK]),
            *make_path_events("c", "i", collect=[0], buy=[WEEK + 1, None]),
        ),
        [("i", 3, 2, 66.67)],
    ),
    "item_refund_rates": (
        make_clickstream(
            *make_path_events("a", "one refund", buy=[1, 2, 3], refund=[4, 4]),
            *make_path_events("a", "two refunds", buy=[1, 2, 3], refund=[3, 5]),
            *make_path_events("a", "too many", buy=[5], refund=[4, 6, 7]),
            *make_path_events("a", "just in time", buy=[0], refund=[2 * WEEK]),
            *make_path_events("a", "too late", buy=[0], refund=[2 * WEEK + 1, None]),
            *make_path_events("b", "too late", refund=[1]),
            *make_path_events("b", "never bought", refund=[1]),
        ),
        [
            ("one refund", 3, 1, 33.33),
            ("two refunds", 3, 2, 66.67),
            ("too many", 1, 1, 100.0),
        ]
        + [("just in time", 1, 1, 100.0), ("too late", 1, 0, 0.0)],
    ),
    # Three users buy from category x before y. The third user's first purchases in y and z share a timestamp.
    "category_buy_sequences": (
        make_clickstream(
            *(
                (user, "i", "buy", time, name)
                for user in "abc"
                for time, name in enumerate(["x", "y", None])
            ),
            *((user, "i", "buy", time, "z") for user, time in zip("abc", [2, 2, 1])),
        ),
        [(["x", "y"], 3), (["x", "z"], 3)],
    ),
    "user_profiles": (
        make_clickstream(
            *(("a", "i", "click", DAY - 1, name) for name in ("y", "x", None, None)),
            *make_path_events("a", "i", buy=[DAY, None]),
            *make_path_events("a", None, buy=[3 * DAY, 3 * DAY]),
            *make_path_events("b", "i", cart=[-1]),
            *make_path_events(None, "i", click=[0]),
        ),
        [
            ("a", 4, 0, 0, 4, 1, FIRST, date(1970, 1, 4), 3, 2, "x"),
            ("b", 0, 0, 1, 0, 0, None, None, 0, 0, None),
        ],
    ),
    "buyer_value_scores": (
        make_clickstream(
            *(
                (user, "i", "buy", time)
                for user, time in zip("abcdeef", [0, 2, 2, 3, 1, 4, None])
            )
        ),
        [
            ("a", 0, 1, 1, 1),
            ("b", 2, 1, 2, 1),
            ("c", 2, 1, 2, 1),
            ("d", 3, 1, 4, 1),
            ("e", 4, 2, 5, 5),
        ],
    ),
    "daily_new_buyers": (
        make_clickstream(
            *make_path_events("a", "i", buy=[0, DAY - 1, DAY]),
            *make_path_events("b", "i", buy=[DAY, DAY, None]),
            (None, "i", "buy", 0),
        ),
        [(FIRST, 1, 1, 0, 0.0), (SECOND, 2, 1, 1, 50.0)],
    ),
    "cohort_retention": (
        make_clickstream(
            *(
                (user, "i", None, time)
                for user, time in zip("aabbccd", [0, 2 * DAY, 0, 0, DAY - 1, None, DAY])
            )
        ),
        [(FIRST, 0, 3, 3, 100.0), (FIRST, 2, 1, 3, 33.33), (SECOND, 0, 1, 1, 100.0)],
    ),
    # Eleven items tie at one purchase behind the best seller; the two with the largest IDs fall outside the top 10.
    "top_items_per_category": (
        make_clickstream(
            *(("a", item, "buy", None, None) for item in [*"abcdefghijkzz", None]),
            *[("a", "z", "click", 0, None)] * 3,
        ),
        [(None, 1, "z", 2, 3, 66.67)]
        + [(None, rank, item, 1, 0, None) for rank, item in enumerate("abcdefghi", 2)],
    ),
    # The intervals are 1, 1, 2 and 8 days.
    "repurchase_intervals": (
        make_clickstream(
            *make_path_events("a", "i", buy=[0, DAY - 1, DAY, 3 * DAY]),
            *make_path_events("b", "i", buy=[0, DAY, 9 * DAY, None]),
        ),
        [("i", 2, 4, 3.0, 1.5)],
    ),
    # Three baskets contain x and y. The third user buys z at the start of the next day, creating a fourth basket.
    "frequent_baskets": (
        make_clickstream(
            *(
                (user, item, "buy", DAY - 1)
                for user in ["a", "b", "c", None]
                for item in "xxy"
            ),
            *((user, "z", "buy", time) for user, time in zip("abc", [0, 0, DAY])),
        ),
        [(["x", "y"], 3, 0.75)],
    ),
    "items_clicked_next": (
        make_clickstream(
            *((user, "x", "click", 0) for user in ["a", "b", "c", None]),
            *zip(["a", "b", "c", None], "zyyy", ["click"] * 4, [0, 1800, 1801, 1]),
        ),
        [("x", 1, "y", 1, 0.5), ("x", 2, "z", 1, 0.5)],
    ),
    "daily_top_videos": (
        {
            "access_lines": make_file_lines(
                log=[
                    make_request_line("1970-01-01", video_id)
                    for video_id in (9, 10, 5, 5, 8, "list")
                ]
                + [make_request_line("1969-12-31", 9)]
            )
        },
        [(FIRST, 1, "5", 2, 0.4), (FIRST, 2, "10", 1, 0.2), (FIRST, 3, "8", 1, 0.2)],
    ),
    "daily_data_quality": (
        make_clickstream(
            *[(None, "", "BUY", DAY - 1, None)] * 2,
            ("a", "i", "buy", 0),
            *make_path_events("a", "i", buy=[None], share=[-1]),
        ),
        [(FIRST, 3, 2, 2, 2, 2, 1), (None, 2, 0, 0, 0, 1, 0)],
    ),
    "item_category_conflicts": (
        make_clickstream(
            *(
                ("a", item, "click", 0, name)
                for item, name in zip("iiiiiijj", [*"yyxxz", None, "x", None])
            )
        ),
        [("i", 3, "x", 5, 3)],
    ),
    # A header determines the column order only when it is the first line of the file.
    "behavior_csv_load_by_header": (
        {
            "behavior_lines": make_file_lines(
                first=[
                    "timestamp,category,action,item_id,user_id",
                    *['+7,"x, y",buy,,a'] * 2,
                    " ",
                ],
                second=[
                    "b,i,buy,9223372036854775808",
                    "timestamp,category,action,item_id,user_id",
                    "c,i,buy,1,x,more",
                ],
            )
        },
        [("first", "a", None, "buy", 7, "x, y")] * 2
        + [
            ("second", "b", "i", "buy", None, None),
            ("second", "c", "i", "buy", 1, "x"),
        ],
    ),
    # One session spans 1800 to 3600. Another user's events are 1801 seconds apart, giving two one-second sessions.
    "concurrent_visits": (
        make_clickstream(
            *make_path_events("a", "i", click=[1800, 3600]),
            *make_path_events("b", "i", click=[1799, 3600, None]),
            ("c", "i", "buy", 3000),
        ),
        [(0, 3, 2, 3000, 1802 / 3600), (3600, 2, 2, 3600, 2 / 3600)],
    ),
    "behavior_cleanup": (
        make_clickstream(
            ("Ｕ1", "i ", " Purchase\t", 1_740_960_000_999, "CAFÉ"),
            ("U1", "i", "buy", 1_740_960_000, "café"),
            ("u1", "i", "ADD", 253_402_300_799, " "),
            ("u1", "i", "share", 1, "ΟΔΟΣ"),
            *make_path_events("u1", "i", buy=[0, None, 253_402_300_800, 10**13]),
            ("\t", "i", "buy", 1),
        ),
        [
            ("U1", "i", "buy", 1_740_960_000, "café", 2),
            ("u1", "i", "cart", 253_402_300_799, None, 1),
        ]
        + [("u1", "i", "share", 1, "οδος", 1)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield futures for the selected examples, run concurrently because a single small job leaves most cores idle."""

    def run_example(name, input_dir):
        return JOBS[name](spark, write_tables(input_dir, **EXAMPLES[name][0])).collect()

    selected_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.originalname == "test_example"
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_example(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])


def test_cleanup_quarantines_rows_unchanged_and_refuses_to_overwrite_input(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path,
        **make_clickstream(
            (" ", "i", "BUY", 1), ("a", "i", "buy", 0), ("a", "i", "buy", 0)
        ),
    )
    assert (
        JOBS["behavior_cleanup"](spark, input_dir, f"{input_dir}/clean").collect() == []
    )
    expected = [
        (" ", "i", "BUY", 1, "toys", "no_user_id"),
        *[("a", "i", "buy", 0, "toys", "no_timestamp")] * 2,
    ]
    assert_same_rows(
        spark.read.parquet(f"{input_dir}/clean/quarantine").collect(), expected
    )
    with pytest.raises(ValueError, match="another output folder"):
        JOBS["behavior_cleanup"](spark, input_dir, f"{input_dir}/")
