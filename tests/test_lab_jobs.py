"""Compare each exact lab job's output with its reference SQL query."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tablemirror.lab.index import discover_batch_jobs
from tests.support import assert_matches_sql

JOBS = discover_batch_jobs()
APPROXIMATE_JOBS = {
    "approx_change_volume",
    "approx_distinct_rollup",
    "approx_hot_keys",
    "approx_key_candidates",
    "approx_split_bounds",
    "change_likelihood_model",
}


def compare(spark, export, name):
    sql = getattr(inspect.getmodule(JOBS[name]), f"{name.upper()}_SQL")
    assert_matches_sql(JOBS[name](spark, export), export, sql)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""
    selected_tests = request.session.items
    cases = [
        item.callspec.params for item in selected_tests if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["data"]): pool.submit(
            compare,
            spark,
            request.getfixturevalue(f"{case['data']}_export"),
            case["name"],
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(JOBS.keys() - APPROXIMATE_JOBS))
@pytest.mark.parametrize("data", ["given", "odd", "empty"])
def test_job_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
