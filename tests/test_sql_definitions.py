"""Tests that every job with a SQL definition matches DuckDB on stored, edge-case and empty tables."""

from __future__ import annotations

import pytest

from faultline.plans.definitions import get_all_jobs, load_sql_definition
from tests.support import assert_matches_sql, cases_in_parallel, get_stored_tables_dir

JOBS = get_all_jobs()

# Jobs without a SQL definition have their own tests and are only checked here on empty input.
CASES = [
    (tables, name)
    for tables in ("stored", "awkward", "empty")
    for name, job in JOBS.items()
    if load_sql_definition(job) or tables == "empty"
]

# Disable automatic broadcasts and partition coalescing so the edge-case tables are planned like large ones.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def compare_with_sql(request, spark, awkward_dir, empty_dir):
    data_dirs = {
        "stored": get_stored_tables_dir("sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }

    def run_case(tables: str, name: str) -> None:
        session, job = spark.newSession(), JOBS[name]
        if tables == "awkward":
            for key, value in LARGE_TABLE_SETTINGS.items():
                session.conf.set(key, value)
        result_df = job(session, data_dirs[tables])
        if load_sql_definition(job):
            row_count = assert_matches_sql(result_df, job, data_dirs[tables])
            assert row_count > 0 or tables == "empty"
        else:
            assert result_df.isEmpty()

    with cases_in_parallel(request, run_case) as await_case:
        yield await_case


@pytest.mark.parametrize("tables, name", CASES)
def test_job_matches_sql_definition(compare_with_sql, tables, name):
    compare_with_sql(tables=tables, name=name)
