"""Request error counts and rates: overall, per key, per route, per network and over time."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from faultline.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    bucket_start,
    floor_to_multiple,
    to_utc_date,
)
from faultline.functions.http import (
    MIN_ERROR_STATUS,
    is_error,
    is_server_error,
    extract_route,
)
from faultline.operators.ordered import with_bounded_window, with_preceding_aggregate
from faultline.operators.scaling import materialize
from faultline.operators.selection import filter_errors, drop_nulls, with_default_copies


def count_errors(requests: DataFrame) -> DataFrame:
    """Return a single row with the total ``error_count``. For streaming input, this is a running total."""
    return filter_errors(requests).agg(F.count("*").alias("error_count"))


def count_requests(requests: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``request_count`` and ``error_count`` per key, weighting rows by ``copies`` if that column exists."""
    copies = F.col("copies")
    return (
        with_default_copies(requests)
        .groupBy(*keys)
        .agg(
            F.sum(copies).alias("request_count"),
            F.sum(F.when(is_error(), copies).otherwise(0)).alias("error_count"),
        )
    )


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def with_error_rate(counts: DataFrame) -> DataFrame:
    """Add ``error_rate``, the unrounded fraction of requests that failed."""
    return counts.withColumn("error_rate", F.try_divide("error_count", "request_count"))


def compute_error_frequency(requests: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the request count, error count and error rate per key, including keys with no errors."""
    return with_error_rate(count_requests(requests, *keys))


def compute_frequency_by_route(requests: DataFrame) -> DataFrame:
    """Compute error frequency per route, pre-aggregating by URL so that each URL's route is extracted only once."""
    per_url = (
        drop_nulls(requests, "url", "status")
        .groupBy("url")
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(is_error()).alias("error_count"),
            F.count_if(is_server_error()).alias("server_error_count"),
        )
    )
    per_route = per_url.groupBy(extract_route().alias("route")).agg(
        F.count("*").alias("url_count"),
        *sum_columns("request_count", "error_count", "server_error_count"),
    )
    return with_error_rate(per_route)


def unpivot_dimensions(
    rows: DataFrame, dimensions: Sequence[str] = ("url", "ip")
) -> DataFrame:
    """Emit each row once per dimension, with the column's name as ``dimension`` and its value as ``subject``."""
    dimension_structs = (
        F.struct(F.lit(name).alias("dimension"), F.col(name).alias("subject"))
        for name in dimensions
    )
    return rows.select("*", F.inline(F.array(*dimension_structs)))


def find_top_error_sources(
    requests: DataFrame, *, top_n: int = 10, period_seconds: int = HOUR
) -> DataFrame:
    """Return the URLs and clients with the most errors in each period, with their share of the period's errors.

    Spark keeps only each group's ``top_n`` rows per task before the ranking shuffle, so busy periods cause no skew.
    """
    group_keys = ("hour_start", "dimension")
    errors = filter_errors(requests, "log_ts", "url", "ip").withColumn(
        "hour_start", bucket_start("log_ts", period_seconds)
    )
    counts = (
        unpivot_dimensions(errors)
        .groupBy(*group_keys, "subject")
        .agg(F.count("*").alias("error_count"))
    )
    totals = counts.groupBy(*group_keys).agg(F.sum("error_count").alias("all_errors"))
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("error_count"), "subject")
    )
    top_sources = counts.withColumn("place", rank).filter(F.col("place") <= top_n)
    share = (F.col("error_count") / F.col("all_errors")).alias("error_share")
    return top_sources.join(totals, list(group_keys)).select(
        *group_keys, "place", "subject", "error_count", share
    )


def rollup_statuses(requests: DataFrame) -> DataFrame:
    """Roll up requests, errors, exact distinct clients and bytes by day, method and status.

    Rows are pre-aggregated per client at the finest grain before the rollup expands them into four grouping sets.
    """
    rollup_columns = ("log_day", "method", "status")
    per_client = (
        drop_nulls(requests, "log_ts", "method", "status")
        .groupBy(to_utc_date("log_ts").alias("log_day"), "method", "status", "ip")
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(is_error()).alias("error_count"),
            F.sum(F.coalesce("size_bytes", F.lit(0))).alias("total_bytes"),
        )
    )
    totals = per_client.rollup(*rollup_columns).agg(
        (len(rollup_columns) - F.bit_count(F.grouping_id())).alias("depth"),
        F.count_distinct("ip").alias("client_count"),
        *sum_columns("request_count", "error_count", "total_bytes"),
    )
    return totals.select(
        "depth",
        *rollup_columns,
        "request_count",
        "error_count",
        "client_count",
        "total_bytes",
    )


def count_by_minute(
    requests: DataFrame, min_status: int = MIN_ERROR_STATUS
) -> DataFrame:
    """Count requests and errors per ``minute`` (epoch seconds), zero-filling from the first request to the last."""
    counts = materialize(
        drop_nulls(requests, "log_ts", "status")
        .groupBy(floor_to_multiple(F.unix_seconds("log_ts"), MINUTE).alias("minute"))
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(F.col("status") >= min_status).alias("error_count"),
        )
    )
    first_minute = F.col("first")
    last_minute = F.col("last")
    day = F.col("day")
    minute_spine = (
        counts.agg(F.min("minute").alias("first"), F.max("minute").alias("last"))
        .withColumn("day", F.explode(F.sequence(first_minute, last_minute, F.lit(DAY))))
        .repartition("day")
        .select(
            F.explode(
                F.sequence(
                    day, F.least(day + (DAY - MINUTE), last_minute), F.lit(MINUTE)
                )
            ).alias("minute")
        )
    )
    return minute_spine.join(counts, "minute", "left").fillna(0)


def with_moving_sums(
    minute_counts: DataFrame, window_sizes: Collection[int]
) -> DataFrame:
    """Add n-minute moving sums ``requests_<n>m`` and ``errors_<n>m`` to the output of :func:`count_by_minute`."""

    def build_moving_sums(window: WindowSpec) -> dict[str, Column]:
        return {
            f"{prefix}_{size}m": F.sum(count_column).over(
                window.rangeBetween(-(size - 1) * MINUTE, 0)
            )
            for size in window_sizes
            for prefix, count_column in (
                ("requests", "request_count"),
                ("errors", "error_count"),
            )
        }

    lookback = max(window_sizes) * MINUTE
    block_size = max(DAY, lookback)
    return with_bounded_window(
        minute_counts,
        build_moving_sums,
        keys=[],
        position=F.col("minute"),
        block_size=block_size,
        before=lookback,
    )


def build_error_rate_timeline(
    requests: DataFrame, window_sizes: Sequence[int] = (5, 60)
) -> DataFrame:
    """Build a gap-filled per-minute traffic time series with moving error rates and a cumulative error count.

    ``window_sizes`` are in minutes. A rate is null when its window contains no requests.
    """
    day = floor_to_multiple(F.col("minute"), DAY)
    minute_counts = with_preceding_aggregate(
        count_by_minute(requests),
        "earlier",
        F.sum,
        F.col("error_count"),
        keys=[],
        order=["minute"],
        block=day,
    )
    return with_moving_sums(minute_counts, window_sizes).select(
        F.timestamp_seconds("minute").alias("minute_start"),
        "request_count",
        "error_count",
        *(
            F.try_divide(f"errors_{size}m", f"requests_{size}m").alias(f"rate_{size}m")
            for size in window_sizes
        ),
        (F.coalesce("earlier", F.lit(0)) + F.col("error_count")).alias("errors_so_far"),
    )
