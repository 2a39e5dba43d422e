"""Check each built-in job against its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import resources
from pathlib import Path

import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import plans
from tallyhouse.cli import jobs
from tallyhouse.plans.expected import load_expected_sql
from tests.support import assert_matches_sql

JOBS = jobs()
JOBS_WITH_SQL = [
    name for name in JOBS if (resources.files(plans) / "sql" / f"{name}.sql").is_file()
]

# Output schema contracts: the column names and types that each job's consumers rely on.
_COLUMN_CONTRACT_LINES = (
    Path(__file__).with_name("job_columns.txt").read_text().splitlines()
)
EXPECTED_COLUMNS = dict(line.split(": ") for line in _COLUMN_CONTRACT_LINES)

# Row counts for jobs with fixed-size output, which return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "check_column_rules": 14,
    "check_unique_keys": 7,
    "pending_summary": 1,
    "populate_calendar": 1461,
    "profile_invoices": 10,
    "revenue_forecast": 92,
    "table_row_counts": 4,
    "vw_pending_payments": 1,
}


@pytest.fixture(scope="module")
def run_job(request, spark):
    """Yield a job runner. For speed, it runs all jobs of a parametrized test concurrently."""
    pool, futures = ThreadPoolExecutor(4), {}

    def run(test_item, data_dir, spark_conf=None):
        if test_item not in futures:
            session = spark.newSession()
            for setting in (spark_conf or {}).items():
                session.conf.set(*setting)
            for item in request.session.items:
                if item.function is test_item.function:
                    job = JOBS[item.callspec.params["name"]]
                    futures[item] = pool.submit(
                        lambda job=job: job(session, data_dir).toArrow()
                    )
        return futures[test_item].result()

    yield run
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_data(request, run_job, small_dir, name):
    assert_matches_sql(
        run_job(request.node, small_dir), load_expected_sql(name), small_dir
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_many_partitions_and_non_utc_zone(
    request, run_job, odd_dir, name
):
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
    }
    assert_matches_sql(
        run_job(request.node, odd_dir, spark_conf), load_expected_sql(name), odd_dir
    )


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_expected_schema(request, run_job, empty_dir, name):
    result = run_job(request.node, empty_dir)
    assert len(result) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    if name in EXPECTED_COLUMNS:
        expected_schema = to_arrow_schema(StructType.fromDDL(EXPECTED_COLUMNS[name]))
        assert (result.schema.names, result.schema.types) == (
            expected_schema.names,
            expected_schema.types,
        )
