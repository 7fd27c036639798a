"""Summarize high-volume traffic with sketches and samples."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.clock import to_utc_date
from faultline.functions.http import extract_path
from faultline.functions.ratios import is_ratio_at_least
from faultline.operators.selection import (
    filter_errors,
    drop_nulls,
    deduplicate_requests,
)

# 2**14 registers give a standard error of about 0.8% in at most 16 KB.
SKETCH_BITS = 14

# The maximum error of a frequent-items sketch is this factor times the row count, divided by the sketch capacity.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_GROUPS = 256


def build_client_sketches(requests: DataFrame) -> DataFrame:
    """Compute the exact ``error_count`` and a HyperLogLog sketch of affected ``clients`` per path and day."""
    return (
        filter_errors(requests, "log_ts", "url", "ip").groupBy(
            extract_path().alias("path"), to_utc_date("log_ts").alias("log_day")
        )
        # Hash the IP addresses first because the sketch ignores empty strings.
        .agg(
            F.count("*").alias("error_count"),
            F.hll_sketch_agg(F.xxhash64("ip"), SKETCH_BITS).alias("clients"),
        )
    )


def estimate_clients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients from sketches, per path and day and per path across all days (null ``log_day``)."""
    path_totals = sketches.groupBy("path").agg(
        F.sum("error_count").alias("error_count"),
        F.hll_union_agg("clients").alias("clients"),
    )
    return sketches.unionByName(path_totals, allowMissingColumns=True).select(
        "path",
        "log_day",
        "error_count",
        F.hll_sketch_estimate("clients").alias("approx_clients"),
    )


def find_heavy_error_pairs(
    requests: DataFrame, *, min_share: float = 0.001
) -> DataFrame:
    """Find (URL, client) pairs with at least ``min_share`` of all errors, in one pass with fixed memory per task.

    Each task builds a frequent-items sketch, and the sketches are merged in two levels. Shares are never
    underestimated and are overestimated by at most ``min_share / 4``, so every heavy hitter is reported and no
    pair below ``0.75 * min_share`` is included.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    max_items_tracked = F.lit(math.ceil(4 * _FREQUENT_ITEMS_ERROR / min_share))
    pairs = filter_errors(requests, "url", "ip").select(
        F.concat(F.length("ip").cast("string"), F.lit(" "), "ip", "url").alias("pair"),
        (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
    )
    partial_sketches = pairs.groupBy("merge_group").agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("pair"), max_items_tracked
        ).alias("sketch"),
        F.count("*").alias("errors"),
    )
    # Group by a constant so that input without errors produces no rows rather than an empty sketch.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("errors").alias("total_errors"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / min_share))
    )
    heavy_hitters = merged_sketch.select(F.inline(top_k), "total_errors").filter(
        is_ratio_at_least("count", "total_errors", min_share)
    )

    item = F.col("item")
    ip_length = F.substring_index(item, " ", 1).cast("int")
    ip_start = F.instr(item, " ") + 1
    return heavy_hitters.select(
        F.substr(item, ip_start + ip_length).alias("url"),
        F.substr(item, ip_start, ip_length).alias("ip"),
        F.col("count").alias("approx_count"),
        "total_errors",
    )


def estimate_size_quantiles(requests: DataFrame, *, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p90 and p99 response sizes per day and status, with rank error at most ``1 / accuracy``."""
    percentiles = (50, 90, 99)
    size_stats = (
        drop_nulls(requests, "log_ts", "status", "size_bytes")
        .groupBy(to_utc_date("log_ts").alias("log_day"), "status")
        .agg(
            F.count("*").alias("request_count"),
            F.max("size_bytes").alias("max_bytes"),
            F.percentile_approx(
                "size_bytes", [p / 100 for p in percentiles], accuracy
            ).alias("sizes"),
        )
    )
    return size_stats.withColumns(
        {f"p{p}_bytes": F.col("sizes")[i] for i, p in enumerate(percentiles)}
    ).drop("sizes")


def sample_errors(
    requests: DataFrame, *, per_stratum: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_stratum`` failed requests per day and status, with an inverse-probability ``weight``.

    Selecting the smallest request ID hashes gives a uniform sample that is unaffected by row order or duplicates.
    Each task applies the limit before the shuffle, so a large stratum does not cause skew.
    """
    stratum_keys = ["log_day", "status"]
    errors = deduplicate_requests(
        filter_errors(requests, "log_ts"),
        to_utc_date("log_ts").alias("log_day"),
        "status",
        "ip",
        "url",
    )
    sample_window = Window.partitionBy(*stratum_keys).orderBy(
        F.xxhash64(F.lit(seed), "request_id"), "request_id"
    )
    sampled = errors.withColumn("draw", F.row_number().over(sample_window)).filter(
        F.col("draw") <= per_stratum
    )
    weight = F.count("*") / F.least(F.count("*"), F.lit(per_stratum))
    return sampled.join(
        errors.groupBy(*stratum_keys).agg(weight.alias("weight")), stratum_keys
    ).select(*errors.columns, "weight")
