"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from faultline.plans.definitions import Job, load_sql_definition
from faultline.sources.tables import ALL_TABLES


def get_stored_tables_dir(scale: str) -> str:
    """Return the directory of the stored test tables for the given scale."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def cases_in_parallel(
    request: pytest.FixtureRequest, check: Callable
) -> Iterator[Callable[..., None]]:
    """Submit ``check`` for each selected case using the requesting fixture, and yield a function that awaits one case.

    Query planning dominates job runtime on tiny tables, so running a few jobs concurrently greatly speeds up the suite.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {frozenset(case.items()): pool.submit(check, **case) for case in cases}
    try:
        yield lambda **case: futures[frozenset(case.items())].result()
    finally:
        pool.shutdown(cancel_futures=True)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in ALL_TABLES:
        path = table.path(data_dir)
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(
            f"CREATE VIEW {table.name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(result_df: DataFrame, job: Job, data_dir: str) -> int:
    """Assert that the schema and rows match the output of the job's SQL definition, and return the row count."""
    expected = connect_duckdb(data_dir).sql(load_sql_definition(job)).to_arrow_table()
    actual = result_df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
    return actual.num_rows


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that two collections of rows are equal, ignoring order and comparing floats with a tolerance."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"unmatched: {(actual[len(expected):] or expected[len(actual):])[:3]}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame as a sorted list of tuples, with timestamps as timezone-aware UTC datetimes."""
    return sorted(
        _to_tuples((df.select(*columns) if columns else df).toArrow()), key=_sort_key
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(
        (value is not None, value) for value in row if not isinstance(value, float)
    )
    return non_float_key, tuple(value for value in row if isinstance(value, float))


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
