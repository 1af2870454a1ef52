"""Test the access log analyses on synthetic log lines."""

from datetime import date

import pytest

from shoptrail.analyses import web_traffic
from shoptrail.sources.access_logs import parse_requests
from tests import made_up
from tests.comparison import rows_of
from tests.made_up import DAY, MONDAY


@pytest.fixture
def requests(spark):
    """Return a factory that parses log lines into a requests DataFrame."""

    def build_requests(*log_lines):
        rows = [
            (line_no, "access.log", line_no, log_line)
            for line_no, log_line in enumerate(log_lines, start=1)
        ]
        return parse_requests(
            spark.createDataFrame(made_up.table("access_lines", rows))
        )

    return build_requests


def line(url="/video/1", time="10:00:00", traffic="10", ip="192.0.2.1"):
    return f"2025-03-03 {time} {url} {traffic} {ip}"


def test_video_id_is_first_digit_sequence_as_string(requests):
    urls = [
        "/video/007",
        "/video/7x",
        "/video/list?next=/video/8",
        "/VIDEO/9",
        "/video/",
        "/video/1 2",
    ]
    assert [
        row[0]
        for row in rows_of(web_traffic.popular_videos(requests(*map(line, urls))))
    ] == ["007", "7", "8"]


def test_requests_with_invalid_time_size_or_ip_are_still_counted(requests):
    requests_df = requests(
        line(),
        line(),
        line(time="noon", traffic="-5", ip="-"),
        line("/video/2", traffic="-", ip="-"),
    )
    assert rows_of(web_traffic.popular_videos(requests_df)) == [
        ("1", 3, 1, 20),
        ("2", 1, 0, 0),
    ]


def test_site_section_is_first_path_segment(requests):
    urls = [
        "http://a.example?next=/item/1",
        "https://a.example/video#/item",
        "https://a.example/video/1",
        "/item/1",
    ]
    sections_df = web_traffic.site_section_traffic(requests(*map(line, urls)))
    assert [row[:2] for row in rows_of(sections_df)] == [
        (None, 1),
        ("", 1),
        ("video", 2),
    ]


def test_next_video_requires_same_ip_within_30_minutes(requests):
    requests_df = requests(
        line("/video/1", "10:00:00"),
        line("/video/9", "10:00:01", ip="192.0.2.2"),
        line("/item/5", "10:10:00"),
        line("/video/2", "10:30:00"),
        line("/video/3", "11:00:01"),
    )
    assert rows_of(web_traffic.videos_watched_next(requests_df)) == [
        ("1", 1, "2", 1, 1.0)
    ]


@pytest.mark.parametrize(("busy_intervals", "billed"), [(14, 0.0), (15, 2.0)])
def test_daily_bandwidth_is_billed_at_95th_percentile(requests, busy_intervals, billed):
    requests_df = requests(
        *(
            line(time=f"{hour:02}:04:59", traffic="600")
            for hour in range(busy_intervals)
        )
    )
    expected = (date(2025, 3, 3), 600 * busy_intervals / DAY, billed, 2.0, MONDAY)
    assert rows_of(web_traffic.daily_peak_bandwidth(requests_df)) == [expected]
