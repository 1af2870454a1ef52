"""Test report publishing, SQL views and the CLI. All file contents are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shoptrail import cli, reports, views
from shoptrail.incremental.totals import ActionTotals
from shoptrail.jobs import JOBS
from tests import made_up
from tests.comparison import rows_of

EXPORT_CSV = """\
user_id,item_id,action,timestamp,category
ann,kite,click,1740960000,玩具
ann,kite,collect,1740960001,玩具
ann,kite,cart,1740960002,玩具
ann,kite,buy,1740960003,玩具
ann,kite,buy,1741050000,玩具
bob,kite,click,1741050000,玩具
bob,atlas,click,1741050001,"maps, prints"
bob,atlas,buy,1741050002,"maps, prints"
"""

EXPECTED_SUMMARY = """\
action_totals
  buys over clicks: 100.0%
category_clicks
  玩具: 2
  maps, prints: 1
hourly_activity
  null: 1
  00: 4
  01: 4
top_buyers
  ann: 2
  bob: 1
funnel_conversion
  click_to_collect: 50.0%
  collect_to_cart: 100.0%
  cart_to_buy: 100.0%
  overall_conversion: 50.0%
item_repurchase
  kite: 100.0% (1 of 1 buyers)
  atlas: 0.0% (0 of 1 buyers)
day2_retention
  2025-03-04: 50.0% (1 of 2 active users)
  2025-03-03: 0.0% (0 of 1 active users)
  null: 0.0% (0 of 1 active users)
"""


@pytest.fixture
def export(tmp_path):
    (tmp_path / "export.csv").write_text(EXPORT_CSV, encoding="utf-8")
    return str(tmp_path / "export.csv")


def read_output_lines(output_dir):
    return [
        line
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text(encoding="utf-8").splitlines()
    ]


def test_full_report_writes_sorted_outputs_highlights_and_summary(
    spark, export, tmp_path
):
    output_dir = tmp_path / "reports"
    assert (
        cli.main(
            [
                "report",
                export,
                str(output_dir),
                "--drop-headers",
                "--time-zone",
                "Asia/Shanghai",
            ]
        )
        == 0
    )
    assert read_output_lines(output_dir / "hourly_activity") == [
        "hour,total_behavior_count",
        "08,4",
        "09,4",
    ]
    assert (
        output_dir / "hourly_activity.txt"
    ).read_text() == "hour\ttotal_behavior_count\n"

    assert cli.main(["report", export, str(output_dir), "--peak-events", "1"]) == 0
    assert (output_dir / "hourly_activity.txt").read_text().splitlines()[1:] == [
        "00\t4",
        "01\t4",
        "null\t1",
    ]
    assert read_output_lines(output_dir / "hourly_activity") == [
        "hour,total_behavior_count",
        ",1",
        "00,4",
        "01,4",
    ]
    assert read_output_lines(output_dir / "action_totals")[1:] == [
        "buy,3",
        "click,3",
        "action,1",
        "cart,1",
        "collect,1",
    ]
    assert read_output_lines(output_dir / "category_clicks")[1:] == [
        "玩具,2",
        '"maps, prints",1',
    ]
    assert read_output_lines(output_dir / "item_repurchase")[1:] == [
        "kite,1,1,100.0",
        "atlas,1,0,0.0",
    ]
    assert read_output_lines(output_dir / "day2_retention")[1:] == [
        ",1,0,0.0",
        "2025-03-03,1,0,0.0",
        "2025-03-04,2,1,50.0",
    ]
    assert (
        output_dir / "action_totals.txt"
    ).read_text() == "purchase_conversion_rate\n100.0\n"
    assert (output_dir / "summary.txt").read_text(encoding="utf-8") == EXPECTED_SUMMARY


def test_report_failure_is_recorded_and_later_reports_still_run(events, tmp_path):
    valid_report = reports.core_reports()["top_buyers"]
    failing_report = replace(
        valid_report,
        compute=lambda df: valid_report.compute(
            df.filter(F.raise_error("user_id").isNull())
        ),
    )
    valid_report.publish(events(("earlier", "i", "buy", 1)), str(tmp_path / "broken"))
    result_df = reports.publish_reports(
        events(("u", "i", "buy", 1)),
        str(tmp_path),
        {"broken": failing_report, "later": valid_report},
    )
    heading, error, *rest = (tmp_path / "summary.txt").read_text().splitlines()
    assert rows_of(result_df) == [("broken", None), ("later", 1)]
    assert (heading, error.split()[0], rest) == ("broken", "ERROR", ["later", "  u: 1"])
    assert (tmp_path / "broken.txt").read_text() == f"{error.strip()}\n"


def test_report_includes_top_videos_from_logs_and_shows_missing_rates_as_na(
    spark, tmp_path
):
    export_path = tmp_path / "export.csv"
    log_path = tmp_path / "access.log"
    output_dir = tmp_path / "reports"
    export_path.write_text("ann,kite,buy,1740960003,toys\n")
    log_path.write_text(
        "".join(f"2025-04-14 10:00:00 /video/{n} 5 192.0.2.1\n" for n in (9, 10, 2, 2))
    )
    assert (
        cli.main(["report", str(export_path), str(output_dir), "--logs", str(log_path)])
        == 0
    )
    summary = (output_dir / "summary.txt").read_text().splitlines()
    assert summary[1] == "  buys over clicks: n/a"
    assert summary[-4:] == [
        "popular_videos",
        "  2: 2 requests",
        "  10: 1 requests",
        "  9: 1 requests",
    ]


def test_views_can_be_reregistered_and_queried_with_sql(spark, events):
    views.register_analyses(events(("u", "i", "click", 1)))
    view_names = views.register_analyses(
        events(("u", "i", "click", 1), ("u", "i", "buy", 2))
    )
    assert all(spark.table(name).count() > 0 for name in view_names)
    assert rows_of(
        spark.sql("SELECT total_count FROM action_totals WHERE action = 'buy'")
    ) == [(1,)]


def test_cli_reports_on_and_ingests_access_logs(spark, tmp_path):
    log_path = tmp_path / "access.log"
    log_lines = [
        f"2025-04-14 10:00:00 http://shop.example/video/{n} 5 192.0.2.1\n"
        for n in (1, 2, 2)
    ]
    log_path.write_text("".join(log_lines) + "?\n")
    assert cli.main(["videos", str(log_path), str(tmp_path)]) == 0
    assert read_output_lines(tmp_path / "popular_videos")[1:] == ["2,2,1,10", "1,1,1,5"]
    assert cli.main(["ingest", "access", str(log_path), str(tmp_path)]) == 0
    quarantine_df = spark.read.parquet(f"{tmp_path}/ingested/table=quarantine")
    assert rows_of(quarantine_df.select("line_no", "line", "status")) == [
        (4, "?", "malformed")
    ]


def test_cli_lists_and_runs_jobs(spark, awkward_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    for job in ("top_categories", "top_buyers"):
        assert cli.main(["run", job, awkward_dir, "--output", str(tmp_path)]) == 0
    assert spark.read.parquet(str(tmp_path / "top_categories")).count() == 3
    assert len(read_output_lines(tmp_path / "top_buyers")) == 4


def test_cli_runs_sql_query_on_export(spark, export, capsys):
    assert (
        cli.main(
            ["sql", export, "SELECT user_id FROM item_user_buys WHERE buy_times > 1"]
        )
        == 0
    )
    assert [
        line.strip("| ") for line in capsys.readouterr().out.splitlines() if "|" in line
    ] == ["user_id", "ann"]


def test_cli_sql_output_preserves_order_and_overwrites_previous_result(
    spark, export, tmp_path
):
    for statement in (
        "SELECT * FROM behavior_events",
        "SELECT action_order FROM behavior_path ORDER BY 1 DESC",
    ):
        assert (
            cli.main(
                ["sql", export, statement, "--output", str(tmp_path), "--drop-headers"]
            )
            == 0
        )
    assert read_output_lines(tmp_path / "sql_result") == ["action_order", *"54322111"]


def test_cli_ingest_and_watch_support_custom_column_order(spark, tmp_path):
    column_order = "action,user_id,item_id,timestamp,category"
    input_dir = tmp_path / "inbox"
    (input_dir / "till").mkdir(parents=True)
    (input_dir / "till" / "a.csv").write_text("buy,ann,kite,1,toys\n")
    (input_dir / "b.csv").write_text(
        "timestamp,user_id,item_id,action,category\n2,bob,kite,buy,\n\n"
    )
    (input_dir / "c.csv").write_text("cy,kite,buy,3,toys\n")
    assert (
        cli.main(
            [
                "ingest",
                "behavior",
                f"{input_dir}/till",
                str(tmp_path),
                "--columns",
                column_order,
            ]
        )
        == 0
    )
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/ingested").select("user_id", "status")
    ) == [("ann", "ok")]
    assert (
        cli.main(
            [
                "watch",
                "action_totals",
                f"{input_dir}/till",
                f"{tmp_path}/totals",
                "--columns",
                column_order,
            ]
        )
        == 0
    )
    assert rows_of(ActionTotals(spark, f"{tmp_path}/totals").result()) == [("buy", 1)]
    assert (
        cli.main(
            [
                "watch",
                "events",
                str(input_dir),
                f"{tmp_path}/events",
                "--source",
                f"till={column_order}",
            ]
        )
        == 0
    )
    accepted_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/events/{name}")
        for name in ("accepted", "quarantine")
    )
    assert rows_of(accepted_df.select("user_id", "timestamp")) == [
        ("ann", 1),
        ("bob", 2),
        ("cy", 3),
    ]
    assert rows_of(quarantine_df.select("status")) == [("header",)]


def test_cli_follow_consumes_feed_and_resumes_after_restart(
    spark, events, tmp_path, capsys
):
    input_dir = str(tmp_path / "inbox")
    history_dir = str(tmp_path / "history")
    events(*[("u", "i", "buy", 0)] * 10).write.parquet(history_dir)
    for message_ids in ([1, 2], [2, 3]):
        feed = made_up.table(
            "behavior_feed",
            [(message_id, 0, "u", "i", "buy", 0, "toys") for message_id in message_ids],
        )
        spark.createDataFrame(feed).write.mode("append").parquet(input_dir)
        assert (
            cli.main(
                [
                    "follow",
                    "daily_counts",
                    input_dir,
                    str(tmp_path / "counts"),
                    "--history",
                    history_dir,
                ]
            )
            == 0
        )
        assert (
            f"|1970-01-01|toys|buy|{10 + message_ids[-1]}|"
            in capsys.readouterr().out.replace(" ", "")
        )
