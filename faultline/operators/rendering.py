"""Render requests as log lines. Supports batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame

from faultline.functions import log_lines

# Requests with a null in any of these fields cannot be rendered and are dropped.
REQUIRED_FIELDS = ("ip", "log_ts", "method", "url", "status")


def render_short(requests: DataFrame) -> DataFrame:
    """Drop incomplete requests and add a short-format ``line`` with a UTC timestamp."""
    return requests.dropna(subset=REQUIRED_FIELDS).withColumn(
        "line", log_lines.format_short_line()
    )


def render_combined(requests: DataFrame) -> DataFrame:
    """Drop incomplete requests and add a combined-format ``line`` with a UTC timestamp."""
    return requests.dropna(subset=REQUIRED_FIELDS).withColumn(
        "line", log_lines.format_combined_line()
    )
