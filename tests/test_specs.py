"""Test that each job's output exactly matches the result of its SQL specification."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shutterkeep.cli import JOBS
from shutterkeep.specs import load_sql_specs
from tests.support import assert_same_rows, run_duckdb_query, skew_test_session

SPECS = load_sql_specs()


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def results(request, spark, sample_dir, odd_dir, empty_dir):
    """Yield a data directory and a future for each selected job's result on that data.

    Jobs run concurrently because small jobs spend most of their time waiting.
    """
    data_dir = {"sample": sample_dir("0.01"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]

    def run_job(name):
        session = (
            skew_test_session(spark) if request.param == "odd" else spark.newSession()
        )
        return JOBS[name](session, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield data_dir, {
        name: pool.submit(run_job, name) for name in _selected_jobs(request)
    }
    pool.shutdown(cancel_futures=True)


def _selected_jobs(request):
    test_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    return [
        params["name"] for params in test_params if params["results"] == request.param
    ]


@pytest.mark.parametrize("name", SPECS)
def test_job_matches_sql_spec(results, name, empty_dir):
    data_dir, futures = results
    expected = run_duckdb_query(data_dir, SPECS[name])
    assert expected.num_rows > 0 or data_dir == empty_dir
    assert_same_rows(futures[name].result(), expected)
