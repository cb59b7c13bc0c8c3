"""Compare every job with its reference SQL or Python model on sample, adversarial and empty tables.

The adversarial logs span several files with late and duplicate rows. Streaming jobs read them one file at a time.
"""

import inspect
import os
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from backhaul.plans import get_all_jobs, get_expected_sql
from tests.models import MODELS
from tests.support import assert_matches_sql, assert_rows, executed_plans, physical_plan

JOBS = get_all_jobs()

# These results are random or approximate. Other tests check their properties.
JOBS_WITHOUT_EXACT_RESULTS = {
    "approx_active_visitors",
    "approx_response_sizes",
    "assign_cohorts",
    "audit_stamp_orders",
    "customer_segments",
    "keyed_fingerprints",
    "kv_random_keys",
    "split_traffic_by_weight",
}


def check_job(spark, name: str, data_dir: str) -> None:
    job = JOBS[name]
    options = (
        {"max_files": 1} if "max_files" in inspect.signature(job).parameters else {}
    )
    with executed_plans(spark) as plans:
        result_df = job(spark.newSession(), data_dir, **options)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        "".join([*plans, physical_plan(result_df)]),
    )
    if get_expected_sql(job):
        assert_matches_sql(job, result_df, data_dir)
    if name in MODELS:
        assert_rows(result_df, MODELS[name](data_dir))
    if name in JOBS_WITHOUT_EXACT_RESULTS:
        result_df.collect()


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected checks concurrently, since small jobs spend most of their time waiting to be scheduled."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["folder"]): pool.submit(
            check_job, spark, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
        if case["folder"] != "sample_dir" or "TEST_DATA_DIR" in os.environ
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "hostile_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_result(request, checks, name, folder):
    request.getfixturevalue(folder)
    checks[name, folder].result()


@pytest.mark.parametrize(
    "wrong", [[], [(1, 0.5), (1, 0.5)], [(1, 0.5001)], [(1, None)], [(2, 0.5)]]
)
def test_assert_rows_detects_mismatches(spark, wrong):
    with pytest.raises(AssertionError):
        assert_rows(spark.sql("SELECT 1 AS id, 0.5D AS share"), wrong)
