"""Jobs for page failure detection and root cause analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.operators import alerts, navigation, pages
from faultline.operators.scaling import materialize
from faultline.operators.selection import filter_errors
from faultline.sources.tables import HTTP_REQUESTS

# URL prefix that identifies internal referrers.
SITE = "https://shop.example"


def newly_failing_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which most requests to a previously healthy page fail, for example after a bad release."""
    return pages.find_newly_failing_paths(HTTP_REQUESTS.read(spark, data_dir))


def error_count_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which a page's error count spikes above its trailing 24-hour baseline."""
    return pages.find_error_spikes(HTTP_REQUESTS.read(spark, data_dir))


def path_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a page returned only server errors, and when it recovered."""
    return pages.find_outages(HTTP_REQUESTS.read(spark, data_dir))


def outage_alert_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when the (URL, client) alert rule first fired for each outage, and which outages it missed."""
    requests = HTTP_REQUESTS.read(spark, data_dir)
    fired_alerts = materialize(
        alerts.filter_above_threshold(
            alerts.count_errors_by_window(
                filter_errors(requests, "log_ts", *alerts.URL_IP_KEY)
            )
        )
    )
    return pages.with_first_alert(
        materialize(pages.find_outages(requests)), fired_alerts
    ).drop("recovered_ts")


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List referrers that link to missing pages, with each target page's last success time."""
    return pages.find_broken_links(HTTP_REQUESTS.read(spark, data_dir))


def error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the combinations of method, path, protocol version and user agent in which errors concentrate."""
    return pages.explain_errors(HTTP_REQUESTS.read(spark, data_dir))


def failing_page_rank(
    spark: SparkSession, data_dir: str, site: str = SITE
) -> DataFrame:
    """Weight each page's error rate by its centrality in the navigation graph, to prioritize fixes."""
    return navigation.rank_failing_pages(HTTP_REQUESTS.read(spark, data_dir), site)
