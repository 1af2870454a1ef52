"""Compare every exact job with its SQL definition on the shop, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shoptrail.jobs import JOBS
from shoptrail.plans.sql import defined_jobs
from tests.comparison import assert_matches_definition, get_physical_plan
from tests.conftest import LOW_THRESHOLDS

CASES = [(dataset, name) for dataset in ("shop", "awkward") for name in defined_jobs()]
CASES += [("empty", name) for name in JOBS]

FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def check(spark, data_dir, name):
    result = JOBS[name](spark, data_dir)
    assert [
        operator
        for operator in FORBIDDEN_PLAN_NODES
        if operator in get_physical_plan(result)
    ] == []
    if name in defined_jobs():
        assert_matches_definition(result, name, data_dir)
    else:
        assert result.collect() == []


@pytest.fixture(scope="module")
def checks(request, spark, shop_dir, awkward_dir, empty_dir):
    """Yield a future per selected case, run concurrently because one job on small tables leaves most cores idle."""
    hot_key_spark = spark.newSession()
    for setting, value in LOW_THRESHOLDS.items():
        hot_key_spark.conf.set(setting, value)
    inputs = {
        "shop": (spark, shop_dir),
        "awkward": (hot_key_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }
    selected = [
        test.callspec.params["case"]
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (dataset, name): pool.submit(check, *inputs[dataset], name)
        for dataset, name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job(checks, case):
    checks[case].result()
