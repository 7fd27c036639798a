"""Error frequency, rollups, timelines, sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.operators import blame, forecast, frequency, networks, summaries
from faultline.operators.parsing import parse_requests, parse_topic_requests
from faultline.plans import batch_jobs
from faultline.sources.folders import create_work_folder
from faultline.sources.tables import (
    ADDRESS_BLOCKS,
    ARCHIVED_LINES,
    HTTP_REQUESTS,
    TOPIC_MESSAGES,
)


def error_frequency_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error frequency per client IP from raw topic messages."""
    return frequency.compute_error_frequency(
        parse_topic_requests(TOPIC_MESSAGES.read(spark, data_dir)), "ip"
    )


def error_frequency_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error frequency per URL from archived log lines."""
    return frequency.compute_error_frequency(
        parse_requests(ARCHIVED_LINES.read(spark, data_dir)), "url"
    )


def error_blame_client_or_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate intrinsic error rates for clients and pages, each adjusted for the effect of the other."""
    return blame.estimate_intrinsic_error_rates(HTTP_REQUESTS.read(spark, data_dir))


def error_frequency_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error frequency per route, so IDs and query strings do not split an endpoint into multiple groups."""
    return frequency.compute_frequency_by_route(HTTP_REQUESTS.read(spark, data_dir))


def error_frequency_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error frequency per registered network to detect failures spread across many IP addresses."""
    return networks.compute_frequency_by_network(
        HTTP_REQUESTS.read(spark, data_dir), ADDRESS_BLOCKS.read(spark, data_dir)
    )


def error_heavy_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most specific IP prefixes that each account for at least 1% of errors, as candidates for blocking."""
    return networks.find_heavy_hitter_prefixes(HTTP_REQUESTS.read(spark, data_dir))


def status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic by day, method and status, with subtotals for dashboards."""
    return frequency.rollup_statuses(HTTP_REQUESTS.read(spark, data_dir))


def error_rate_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-minute traffic timeline with rolling 5- and 60-minute error rates and a running total."""
    return frequency.build_error_rate_timeline(HTTP_REQUESTS.read(spark, data_dir))


def top_error_sources_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten URLs and top ten clients by error count in each hour."""
    return frequency.find_top_error_sources(HTTP_REQUESTS.read(spark, data_dir))


def hourly_error_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest day's hourly request and error counts with a forecast based on earlier days."""
    return forecast.forecast_latest_day(HTTP_REQUESTS.read(spark, data_dir))


def approx_affected_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients affected by errors on each page, per day and overall, from stored daily sketches."""
    return batch_jobs.sketch_affected_clients(
        HTTP_REQUESTS.read(spark, data_dir), create_work_folder(spark, "sketches")
    )


def approx_heavy_error_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (URL, client) pairs that account for at least 0.1% of errors, without keeping a counter for every pair."""
    return summaries.find_heavy_error_pairs(HTTP_REQUESTS.read(spark, data_dir))


def approx_response_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail response sizes per day and status to detect truncated or oversized responses."""
    return summaries.estimate_size_quantiles(HTTP_REQUESTS.read(spark, data_dir))


def sample_errors_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a uniform, reproducible sample of up to 100 failed requests per day and status for manual review."""
    return summaries.sample_errors(HTTP_REQUESTS.read(spark, data_dir))
