"""Check jobs against their DuckDB reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from signalwatch.catalog import discover_jobs
from signalwatch.operators.blocks import BLOCK_ROWS_SETTING
from tests.comparison import assert_matches_sql, get_reference_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
END_TO_END_JOBS = [name for name in JOBS if ".steps." not in JOBS[name].__module__]

# Query planning dominates the runtime on tables this small, so run several jobs concurrently.
_MAX_CONCURRENT_JOBS = 5


def check(spark, name: str, data_dir: str) -> None:
    result = JOBS[name](spark, data_dir)
    if sql := get_reference_sql(JOBS[name]):
        assert_matches_sql(result, sql, data_dir)
    else:
        assert result.isEmpty()


@pytest.fixture(scope="class")
def outcomes(request, spark) -> dict[str, Future]:
    """Check the test class's selected jobs using its ``tables`` and ``block_rows`` settings."""
    data_dir = request.getfixturevalue(request.cls.tables)
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    if request.cls.block_rows:
        spark.conf.set(BLOCK_ROWS_SETTING, request.cls.block_rows)
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(check, spark, name, data_dir) for name in job_names
        }
    spark.conf.unset(BLOCK_ROWS_SETTING)
    return futures


class TestSampleTables:
    tables, block_rows = "sample_dir", None

    @pytest.mark.parametrize(
        "name", [name for name in END_TO_END_JOBS if name in JOBS_WITH_SQL]
    )
    def test_matches_sql(self, outcomes, name):
        outcomes[name].result()


class TestOddTablesInSmallBlocks:
    tables, block_rows = "odd_dir", 150

    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_matches_sql(self, outcomes, name):
        outcomes[name].result()


class TestEmptyTables:
    tables, block_rows = "empty_dir", None

    @pytest.mark.parametrize("name", END_TO_END_JOBS)
    def test_matches_sql_or_is_empty(self, outcomes, name):
        outcomes[name].result()
