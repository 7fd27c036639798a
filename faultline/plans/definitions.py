"""Discover jobs and load the reference SQL that defines their results independently of the Spark code."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from faultline.plans import (
    alerting,
    clients,
    delivery,
    lines,
    monitoring,
    pages,
    traffic,
)

Job = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (monitoring, lines, alerting, traffic, pages, clients, delivery)


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql_definition(job: Job) -> str | None:
    """Return the job's reference query as a single DuckDB statement, or None if it has no SQL equivalent.

    SQL files for jobs in this package may use the CTEs defined in ``parsed_lines.sql``.
    """
    sql_file = resources.files(job.__module__) / f"{job.__name__}.sql"
    if not sql_file.is_file():
        return None
    if not job.__module__.startswith(__package__):
        return sql_file.read_text(encoding="utf-8")
    cte_file = resources.files(__package__) / "parsed_lines.sql"
    return f"{cte_file.read_text(encoding='utf-8')}SELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
