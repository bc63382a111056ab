"""Check that every job with a reference SQL query returns the same rows and schema as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rinkledger.plans.catalog import JOBS, get_reference_sql
from tests.support import LARGE_INPUT_SETTINGS, assert_same_table, run_sql

JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]
SETTINGS_BY_DATASET = {
    "sample_dir": {},
    "rough_dir": LARGE_INPUT_SETTINGS,
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Submit the selected tests' jobs to a thread pool up front, since one small job leaves most cores idle."""

    def run_job(name, data_dir, settings):
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        return JOBS[name](session, data_dir).toArrow()

    test_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job_matches_its_sql
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(
            run_job, name, request.getfixturevalue(tables), SETTINGS_BY_DATASET[tables]
        )
        for name, tables in ((case["name"], case["tables"]) for case in test_cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SETTINGS_BY_DATASET)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_its_sql(results, request, name, tables):
    expected = run_sql(get_reference_sql(name), request.getfixturevalue(tables))
    assert_same_table(results[name, tables].result(), expected)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_jobs_without_sql_handle_empty_input(spark, empty_dir, name):
    summary_jobs = {
        "approx_season_cardinalities": ("n_rows", 1),
        "model_scorecard": ("held_out_rows", 4),
    }
    count_column, expected_row_count = summary_jobs.get(name, (0, 0))
    assert [row[count_column] for row in JOBS[name](spark, empty_dir).collect()] == [
        0
    ] * expected_row_count
