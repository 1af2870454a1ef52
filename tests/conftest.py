import os

import pytest

from shoptrail.session import (
    HOT_KEY_PERCENT,
    HOT_KEY_ROWS,
    KEY_FILTER_WORDS,
    WIDE_BASKET_ITEMS,
    build_session,
)
from tests import made_up

# Settings that make small tables exercise the code paths for hot keys, wide baskets and large batches.
LOW_THRESHOLDS = {
    HOT_KEY_ROWS.setting: 1,
    HOT_KEY_PERCENT.setting: 25,
    WIDE_BASKET_ITEMS.setting: 3,
    KEY_FILTER_WORDS.setting: 2,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a session time zone far from UTC to expose results that depend on it.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""
    overridden_keys = set()

    def set_conf(name, value):
        overridden_keys.add(name)
        spark.conf.set(name, value)

    yield set_conf
    for name in overridden_keys:
        spark.conf.unset(name)


@pytest.fixture
def low_thresholds(configure):
    """Apply `LOW_THRESHOLDS` for one test."""
    for name, value in LOW_THRESHOLDS.items():
        configure(name, value)


@pytest.fixture(params=["ordinary", "hot"])
def both_ways(request):
    """Run a test once with the default settings and once with `low_thresholds`."""
    if request.param == "hot":
        request.getfixturevalue("low_thresholds")


@pytest.fixture(scope="session")
def shop_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["shop", "awkward"])
def data_dir(request):
    """Run a test once on the shop dataset and once on the edge-case dataset with `low_thresholds`."""
    if request.param == "awkward":
        request.getfixturevalue("low_thresholds")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def events(spark):
    """Build a clickstream DataFrame from (user_id, item_id, action, timestamp[, category]) tuples."""

    def make_events(*rows):
        return spark.createDataFrame(
            made_up.table("user_behavior", [(*row, "toys")[:5] for row in rows])
        )

    return make_events
