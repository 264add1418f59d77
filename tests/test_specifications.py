"""Check that each job's output matches its SQL specification on messy and empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from bankgauge.jobs import get_all_jobs
from bankgauge.specifications import load_specifications
from tests.compare import assert_same_rows, run_specification

JOBS = get_all_jobs()
JOBS_WITH_SPECS = sorted(JOBS.keys() & load_specifications().keys())
JOBS_WITHOUT_SPECS = sorted(JOBS.keys() - {*JOBS_WITH_SPECS, "resume_run"})

MAX_CONCURRENT_JOBS = 4


@pytest.fixture(scope="module")
def folders(messy_dir, empty_dir) -> dict[str, str]:
    return {"messy": messy_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected case. Jobs run concurrently, as planning dominates at this size."""

    def run_job(name: str, tables: str):
        return JOBS[name](spark, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["messy", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SPECS)
def test_job_matches_sql_specification(results, folders, name, tables):
    expected = run_specification(folders[tables], name)
    assert expected.num_rows > 0 or tables == "empty"
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_SPECS)
def test_job_without_specification_returns_no_rows_for_empty_input(
    results, name, tables
):
    assert results[name, tables].result().num_rows == 0
