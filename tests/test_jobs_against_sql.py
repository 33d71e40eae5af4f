"""Check that each job with a SQL equivalent returns the same rows as its DuckDB query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast.cli import BATCH_JOBS
from shelfcast.plans import sql
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected cases concurrently, since query planning dominates runtime on small inputs."""

    def run_job(name: str, data_dir: str):
        return BATCH_JOBS[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    keys = [(case["name"], request.getfixturevalue(case["data_set"])) for case in cases]
    pool = ThreadPoolExecutor(4)
    yield {key: pool.submit(run_job, *key) for key in keys}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data_set", ["sample_dir", "messy_dir"])
@pytest.mark.parametrize(
    "name", sorted(path.stem for path in sql.SQL_DIR.glob("*.sql"))
)
def test_job_matches_reference_sql(results, request, name, data_set):
    data_dir = request.getfixturevalue(data_set)
    assert_same_rows(
        results[name, data_dir].result(), run_sql(sql.load_statement(name), data_dir)
    )
