"""Check that every job with an exact result returns the same rows as its SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from swelter import sql
from swelter.jobs import JOBS
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected jobs concurrently, since a single job leaves most cores idle."""

    def run_job(name: str, data_dir: str):
        return JOBS[name](spark, data_dir).toArrow()

    cases = [
        (
            item.callspec.params["name"],
            request.getfixturevalue(item.callspec.params["data_dir"]),
        )
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if sql.has_definition(name)])
def test_job_matches_sql_definition(results, data_dir, name):
    expected = run_sql(sql.load_definition(name), data_dir)

    assert expected.num_rows > 0
    assert_same_rows(results[name, data_dir].result(), expected)
