"""Incremental updates with late, duplicate and interrupted batches."""

import shutil
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shoptrail.incremental import categories
from shoptrail.incremental.categories import CategoryHistory
from shoptrail.incremental.counts import DailyCounts, HourlyConversion
from shoptrail.incremental.events import EventTable
from shoptrail.incremental.funnel import FunnelUsers
from shoptrail.incremental.hot_items import HotItems
from shoptrail.incremental.messages import MessageDeduplicator
from shoptrail.incremental.purchases import AbandonedCarts, ClickMatches
from shoptrail.incremental.repurchase import RepurchaseRates
from shoptrail.incremental.retention import Retention
from shoptrail.incremental.sessions import Sessions
from shoptrail.incremental.totals import ActionTotals, FeedHealth
from shoptrail.jobs import JOBS
from shoptrail.plans import updates
from shoptrail.sources import stored
from shoptrail.sources.behavior_csv import stream_behavior_csv
from shoptrail.sources.stored import (
    DatedTable,
    Journal,
    KeyedTable,
    StateTable,
    hash_slot,
)
from shoptrail.sources.tables import behavior_feed
from shoptrail.streaming.batches import start_batch_query
from shoptrail.streaming.feed import read_feed
from tests import made_up
from tests.comparison import assert_matches_definition, get_physical_plan, rows_of
from tests.made_up import DAY, MONDAY

UPDATE_JOBS = [name for name, job in JOBS.items() if job.__module__ == updates.__name__]

INCREMENTAL_TARGETS = {
    "feed_merge_once": EventTable,
    "daily_counts_upsert": DailyCounts,
    "retention_incremental": Retention,
    "repurchase_incremental": RepurchaseRates,
    "item_category_history": CategoryHistory,
    "stream_hourly_conversion": HourlyConversion,
    "stream_hot_items": HotItems,
    "stream_abandoned_carts": AbandonedCarts,
    "stream_user_sessions": Sessions,
    "stream_funnel_users": FunnelUsers,
    "stream_click_to_buy": ClickMatches,
}


class Stopped(Exception):
    pass


@pytest.fixture
def stop_after(monkeypatch):
    """Return a function that injects a single failure right after the given number of further table writes."""
    remaining_writes = 0

    def inject_failure(write):
        def wrapper(*args):
            nonlocal remaining_writes
            result = write(*args)
            remaining_writes -= 1
            if remaining_writes == 0:
                raise Stopped
            return result

        return wrapper

    def schedule_failure(num_writes):
        nonlocal remaining_writes
        remaining_writes = num_writes

    for table_cls in (StateTable, DatedTable):
        monkeypatch.setattr(table_cls, "write", inject_failure(table_cls.write))
    return schedule_failure


@pytest.fixture
def messages(spark):
    """Build a batch of events for a single user and item from (message_id, action, timestamp) tuples."""

    def build_batch(*rows):
        feed = [
            (message_id, 0, "u", "i", action, ts, "toys")
            for message_id, action, ts in rows
        ]
        return spark.createDataFrame(made_up.table("behavior_feed", feed))

    return build_batch


@pytest.fixture(scope="module")
def partial_dirs(awkward_dir, tmp_path_factory):
    """Copy the edge-case tables, keeping each file's first lines and the "earlier" or "scattered" half of the feed."""
    feed_filters = {
        "earlier": pc.field("received_at") < 45_000,
        "scattered": pc.field("message_id") < 700,
    }
    dirs = {
        name: shutil.copytree(awkward_dir, tmp_path_factory.mktemp(name) / "tables")
        for name in feed_filters
    }
    for name, path in dirs.items():
        line_filters = dict.fromkeys(
            ["behavior_lines", "access_lines"], pc.field("line_no") < 40
        )
        for table, predicate in (
            line_filters | {"behavior_feed": feed_filters[name]}
        ).items():
            pq.write_table(
                pq.read_table(f"{awkward_dir}/{table}.parquet").filter(predicate),
                path / f"{table}.parquet",
            )
    return {name: str(path) for name, path in dirs.items()}


@pytest.mark.parametrize(
    "name", ["feed_merge_once", "stream_feed_health", "stream_behavior_ingest"]
)
def test_job_recovers_when_input_grows_after_failure(
    spark, awkward_dir, partial_dirs, tmp_path, stop_after, name
):
    stop_after(1)
    with pytest.raises((Stopped, StreamingQueryException)):
        JOBS[name](spark, partial_dirs["earlier"], str(tmp_path))
    assert_matches_definition(
        JOBS[name](spark, awkward_dir, str(tmp_path)), name, awkward_dir
    )


def test_stream_never_silently_loses_data_after_batch_load_or_checkpoint_change(
    spark, tmp_path, messages
):
    inbox = str(tmp_path / "inbox")
    counts = DailyCounts(spark, f"{tmp_path}/counts")
    health = FeedHealth(spark, f"{tmp_path}/health")
    counts.apply(messages((1, "click", MONDAY)))
    messages((2, "click", MONDAY)).write.parquet(inbox)
    for checkpoint in ("first", "second"):
        start_batch_query(
            read_feed(spark, inbox), counts, checkpoint=f"{tmp_path}/{checkpoint}"
        ).awaitTermination()
        assert [row.total_count for row in counts.result().collect()] == [2]

    messages((3, "click", MONDAY)).write.mode("append").parquet(inbox)
    with pytest.raises(StreamingQueryException, match="never got"):
        start_batch_query(
            read_feed(spark, inbox), health, checkpoint=f"{tmp_path}/first"
        ).awaitTermination()
    health.apply(messages((2, "click", MONDAY)))
    with pytest.raises(StreamingQueryException, match="same files again"):
        start_batch_query(read_feed(spark, inbox), health).awaitTermination()


@pytest.mark.parametrize(
    "name",
    ["stream_csv_action_totals", "stream_video_traffic", "stream_hourly_conversion"],
)
def test_stream_resumes_idempotently_from_post_write_failure(
    spark, awkward_dir, tmp_path, stop_after, name
):
    stop_after(1)
    with pytest.raises(StreamingQueryException):
        JOBS[name](spark, awkward_dir, str(tmp_path))
    assert_matches_definition(
        JOBS[name](spark, awkward_dir, str(tmp_path)), name, awkward_dir
    )
    assert_matches_definition(
        JOBS[name](spark, awkward_dir, str(tmp_path)), name, awkward_dir
    )
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]*"))) > 1


def test_running_stream_ingests_new_files(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    totals = ActionTotals(spark, str(tmp_path))
    query = start_batch_query(
        stream_behavior_csv(spark, str(inbox)), totals, "100 milliseconds"
    )
    try:
        for num_files in (1, 2):
            staged_file = tmp_path / f"{num_files}.csv"
            staged_file.write_text("u,i,buy,1,toys\n")
            staged_file.rename(inbox / staged_file.name)
            query.processAllAvailable()
            assert rows_of(totals.result()) == [("buy", num_files)]
    finally:
        query.stop()


def test_late_purchase_removes_only_abandoned_cart_in_partition(
    spark, tmp_path, messages
):
    carts = AbandonedCarts(spark, str(tmp_path))
    inbox = str(tmp_path / "inbox")
    for message, expected in [
        ((1, "cart", MONDAY - 1), [("u", "i", MONDAY - 1)]),
        ((2, "buy", MONDAY + 3599), []),
    ]:
        messages(message).write.mode("append").parquet(inbox)
        start_batch_query(read_feed(spark, inbox), carts).awaitTermination()
        assert rows_of(carts.result()) == expected


def test_late_event_rewrites_only_its_date_and_the_next(spark, tmp_path, messages):
    retention = Retention(spark, str(tmp_path))
    retention.apply(
        messages(*((day, "click", MONDAY + day * DAY) for day in (0, 2, 3)))
    )
    existing_files = set((tmp_path / "retention").rglob("*.parquet"))
    retention.apply(messages((9, "click", MONDAY + DAY)))
    rewritten_df = spark.read.parquet(
        *map(str, set((tmp_path / "retention").rglob("*.parquet")) - existing_files)
    )
    assert rows_of(rewritten_df.select("active_date")) == [
        (date(2025, 3, 4),),
        (date(2025, 3, 5),),
    ]
    assert rows_of(retention.result())[2] == (date(2025, 3, 5), 1, 1, 100.0)


def test_late_event_merges_sessions_across_midnight(spark, tmp_path, messages):
    sessions = Sessions(spark, str(tmp_path))
    sessions.apply(messages((1, "click", MONDAY - 1800), (2, "buy", MONDAY + 1800)))
    assert len(rows_of(sessions.result())) == 2
    sessions.apply(messages((3, "click", MONDAY), (2, "buy", MONDAY + 1800)))
    assert rows_of(sessions.result()) == [("u", MONDAY - 1800, MONDAY + 1800, 3, 1)]


def test_new_event_extends_multi_day_session(spark, tmp_path, messages):
    sessions = Sessions(spark, str(tmp_path))
    timestamps = range(MONDAY, MONDAY + 5 * DAY, 1800)
    sessions.apply(messages(*((ts, "click", ts) for ts in timestamps)))
    sessions.apply(messages((0, "buy", MONDAY + 5 * DAY)))
    assert rows_of(sessions.result()) == [
        ("u", MONDAY, MONDAY + 5 * DAY, len(timestamps) + 1, 1)
    ]


def test_batch_reads_and_writes_only_affected_date_partitions(
    spark, tmp_path, messages
):
    counts = DailyCounts(spark, str(tmp_path))
    counts.apply(messages((1, "click", MONDAY), (2, "click", MONDAY + DAY)))
    monday_files = {
        file: file.read_bytes()
        for file in tmp_path.rglob("event_date=2025-03-03/**/*.parquet")
    }
    for file in monday_files:
        file.write_text("deliberately broken for the test")
    counts.apply(messages((2, "click", MONDAY + DAY), (3, "click", MONDAY + DAY)))
    for file, content in monday_files.items():
        file.write_bytes(content)
    assert (
        len(monday_files)
        == len(list(tmp_path.rglob("event_date=2025-03-03/**/*.parquet")))
        == 2
    )
    assert [row[-1] for row in rows_of(counts.result())] == [1, 2]


def test_unranked_item_accumulates_clicks_and_can_enter_top_n(spark, tmp_path):
    hot_items = HotItems(spark, str(tmp_path), n=1)
    for batch_id, (clicked, top_item) in enumerate(
        [("aab", ("a", 2)), ("c", ("a", 2)), ("bb", ("b", 3))]
    ):
        feed = [
            (10 * batch_id + n, 0, "u", item, "click", MONDAY, "toys")
            for n, item in enumerate(clicked)
        ]
        hot_items.apply(spark.createDataFrame(made_up.table("behavior_feed", feed)))
        assert rows_of(hot_items.result()) == [
            (start, 1, *top_item) for start in range(MONDAY - 2700, MONDAY + 1, 900)
        ]


def test_feed_health_counts_file_arriving_three_days_late(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    health = FeedHealth(spark, str(tmp_path))
    for received_at in (MONDAY + 9, MONDAY + 3 * DAY, MONDAY + 5):
        feed = made_up.table(
            "behavior_feed", [(1, received_at, "u", "i", "click", MONDAY, "toys")]
        )
        spark.createDataFrame(feed).write.mode("append").parquet(inbox)
        start_batch_query(read_feed(spark, inbox), health).awaitTermination()
    assert rows_of(health.result()) == [
        (MONDAY, 2, 0, 0, 0, 9),
        (MONDAY + 3 * DAY, 1, 0, 1, 1, 3 * DAY),
    ]


def test_late_events_split_and_merge_category_periods(spark, tmp_path):
    def apply_batch(*rows):
        feed = [
            (message_id, 0, "u", "i", "click", MONDAY + day * DAY, category)
            for message_id, day, category in rows
        ]
        history.apply(spark.createDataFrame(made_up.table("behavior_feed", feed)))
        return [
            (row[2], row[3].day, row[4] and row[4].day)
            for row in rows_of(history.result())
        ]

    history = CategoryHistory(spark, str(tmp_path))
    assert apply_batch(
        (1, 0, "toys"), (2, 4, "toys"), (3, 2, "toys"), (4, 2, None)
    ) == [("toys", 3, None)]
    assert apply_batch((5, 2, "games")) == [
        ("toys", 3, 5),
        ("games", 5, 7),
        ("toys", 7, None),
    ]
    assert apply_batch((5, 2, "games"), (6, 2, "toys")) == [("toys", 3, None)]


def test_periods_are_recomputed_from_changed_dates_onward(
    spark, tmp_path, events, monkeypatch
):
    past_events = [
        ("u", f"i{item:03}", "click", MONDAY + day * DAY)
        for item in range(200)
        for day in range(20)
    ]
    feed = [
        (
            item,
            0,
            "u",
            f"i{item:03}",
            "click",
            MONDAY + (20 if item else 2) * DAY,
            "games",
        )
        for item in range(199)
    ]
    history = CategoryHistory(spark, str(tmp_path))
    original_leaders = categories._leaders
    rows_read = []
    history.load_history(events(*past_events))
    monkeypatch.setattr(
        categories,
        "_leaders",
        lambda df: rows_read.append(df.count()) or original_leaders(df),
    )
    history.apply(spark.createDataFrame(made_up.table("behavior_feed", feed)))

    late = [("i000", "toys", 3), ("i000", "games", 5), ("i000", "toys", 6)]
    on_time = [
        (f"i{item:03}", *period)
        for item in range(1, 199)
        for period in (("toys", 3), ("games", 23))
    ]
    assert [(row[0], row[2], row[3].day) for row in rows_of(history.result())] == [
        *late,
        *on_time,
        ("i199", "toys", 3),
    ]
    assert rows_read == [20 + 199]


def test_batch_scans_stored_counts_once(spark, tmp_path, events, messages, monkeypatch):
    history = CategoryHistory(spark, str(tmp_path))
    scan = StateTable._scan
    scanned = []
    history.load_history(
        events(*(("u", "i", "click", MONDAY + day * DAY, "games") for day in (0, 2)))
    )
    monkeypatch.setattr(
        StateTable,
        "_scan",
        lambda table, *args: scanned.append(table._path) or scan(table, *args),
    )
    history.apply(messages((1, "click", MONDAY + DAY)))
    assert sorted(Path(path).name for path in scanned) == [
        "counts",
        "messages",
        "periods",
    ]
    assert [(row[2], row[3].day) for row in rows_of(history.result())] == [
        ("games", 3),
        ("toys", 4),
        ("games", 5),
    ]


@pytest.mark.parametrize(
    "few_items", [0, 1000], ids=["all slots read", "slots skipped"]
)
def test_category_history_handles_nulls_duplicates_and_saturated_key_filter(
    spark, awkward_dir, tmp_path, messages, low_thresholds, monkeypatch, few_items
):
    monkeypatch.setattr(categories, "_FEW_ITEMS", few_items)
    updates.item_category_history(spark, awkward_dir, str(tmp_path))
    history = CategoryHistory(spark, str(tmp_path))
    for noop_batch in (messages((1, "click", None)), messages()):
        history.apply(noop_batch)
    assert_matches_definition(history.result(), "item_category_history", awkward_dir)


def test_reads_per_batch_stay_bounded_as_history_grows(
    spark, tmp_path, messages, monkeypatch
):
    def read_with_metrics(log, *args, **kwargs):
        df = original_read(log, *args, **kwargs | {"on": ()})
        costs.append((len(df.inputFiles()), df.count()))
        return df

    costs = []
    original_read = Journal.read
    deduplicator = MessageDeduplicator(spark, str(tmp_path))
    monkeypatch.setattr(Journal, "read", read_with_metrics)
    for batch_id in range(40):
        now, first_id = MONDAY + batch_id * DAY // 4, batch_id * 10_000
        timestamps = [now, now + 1, now - DAY // 4, now - 2 * DAY, None]
        deduplicator.admit(
            messages(*((first_id + i, "click", ts) for i, ts in enumerate(timestamps))),
            batch_id,
        )
    (early_files, early_rows), (late_files, late_rows) = (
        map(max, zip(*half)) for half in (costs[:20], costs[20:])
    )
    assert late_rows == early_rows == 5
    assert late_files <= early_files + 3


def test_keyed_read_pushes_down_hash_filter_and_filters_keys_before_shuffle(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), "id long, value long", ["id"], slot=hash_slot("id")
    )
    table.write(spark.range(50_000).withColumn("value", F.lit(1)), 0)
    matched_df = table.read(near=spark.range(7, 9), on=["id"])
    plan_details = get_physical_plan(matched_df).partition("\n\n")[2]
    assert rows_of(matched_df) == [(7, 1), (8, 1)]
    assert "PushedFilters: [In(slot, " in plan_details
    assert plan_details.index("BroadcastHashJoin") < plan_details.index(
        "hashpartitioning(id#"
    )


def test_late_event_can_reduce_funnel_counts(spark, tmp_path, messages):
    funnel = FunnelUsers(spark, str(tmp_path))
    funnel.apply(messages((1, "click", 10), (2, "collect", 20)))
    assert rows_of(funnel.result()) == [(1, 1, 0, 0)]
    funnel.apply(messages((3, "click", 5)))
    assert rows_of(funnel.result()) == [(1, 0, 0, 0)]


def test_keyed_table_ignores_uncommitted_writes_and_bounds_versions_read(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MERGED_AT_ONCE", 2)
    schema = "key string, value long"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    table.write(spark.createDataFrame([("lost", 0)], schema), 0)
    shutil.rmtree(tmp_path / "_versions")
    assert rows_of(table.read()) == []

    for batch_id in range(5):
        changes = [(None, batch_id), (f"k{batch_id}", batch_id)]
        assert (
            rows_of(table.write(spark.createDataFrame(changes, schema), batch_id))
            == changes
        )
    assert rows_of(table.read()) == [
        (None, 4),
        ("k0", 0),
        ("k1", 1),
        ("k2", 2),
        ("k3", 3),
        ("k4", 4),
    ]
    assert rows_of(table.read(before=2)) == [(None, 1), ("k0", 0), ("k1", 1)]
    assert {
        Path(file).parent.name.split("-")[0] for file in table.read().inputFiles()
    } == {"version=3", "version=4"}


def test_keyed_table_compacts_only_affected_date_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MERGED_AT_ONCE", 2)
    schema = "day date, value long"
    epoch = date(1970, 1, 1)
    table = KeyedTable(spark, str(tmp_path), schema, ["day"], date="day")
    for batch_id, day in enumerate([None, epoch, date(9999, 12, 31), epoch]):
        table.write(spark.createDataFrame([(day, batch_id)], schema), batch_id)
    assert rows_of(table.read()) == [(None, 0), (epoch, 3), (date(9999, 12, 31), 2)]
    assert rows_of(
        table.read(near=spark.createDataFrame([(None,), (epoch,)], "day date"))
    ) == [(None, 0), (epoch, 3)]
    assert [path.name for path in tmp_path.glob("version=3-*/day=*")] == [
        "day=1970-01-01"
    ] * 2


def test_rejects_out_of_order_operations(spark, tmp_path, messages, stop_after):
    retention = Retention(spark, str(tmp_path))
    clicks = messages((1, "click", MONDAY))
    stop_after(1)
    with pytest.raises(Stopped):
        retention.apply(clicks)
    with pytest.raises(ValueError, match="stopped midway"):
        retention.apply(messages((2, "click", MONDAY)))
    retention.apply(clicks)
    with pytest.raises(ValueError, match="after the first delivery"):
        retention.load_history(clicks)
    assert rows_of(retention.result()) == [(date(2025, 3, 3), 1, 0, 0.0)]


def test_load_history_rejects_changed_input(spark, tmp_path, events):
    counts = DailyCounts(spark, str(tmp_path))
    click = ("u", "i", "click", MONDAY)
    counts.load_history(events(click))
    with pytest.raises(ValueError, match="use a new folder"):
        counts.load_history(events(click, click))
