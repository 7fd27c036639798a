"""Common row filters applied at the start of most jobs. All filters are pushed down to the Parquet scan."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.http import MIN_ERROR_STATUS


def drop_nulls(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return rows.filter(
        reduce(and_, (F.col(name).isNotNull() for name in columns), F.lit(True))
    )


def filter_errors(
    requests: DataFrame, *columns: str, min_status: int = MIN_ERROR_STATUS
) -> DataFrame:
    """Return requests with a status of at least ``min_status`` and no nulls in the given columns."""
    return drop_nulls(requests, *columns).filter(F.col("status") >= min_status)


def deduplicate_requests(requests: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per request_id with the given columns.

    Rows with the same ID are exact duplicates, so ``distinct`` is sufficient and also deduplicates before the shuffle.
    """
    return requests.select("request_id", *columns).distinct()


def with_default_copies(requests: DataFrame) -> DataFrame:
    """Add a ``copies`` column set to 1 if it is missing, to match requests parsed from log lines."""
    return (
        requests
        if "copies" in requests.columns
        else requests.withColumn("copies", F.lit(1))
    )
