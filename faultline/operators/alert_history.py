"""Parse and deduplicate alert files, merge alerts into incidents, and find repeat offenders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.alert_lines import parse_alert_fields, parse_alert_time
from faultline.functions.clock import MINUTE, add_seconds
from faultline.operators.alerts import URL_IP_KEY, WINDOW_SECONDS, with_alert_line
from faultline.operators.ordered import merge_spans

ALERT_KEY = ("window_start", *URL_IP_KEY)


def parse_alert_lines(lines: DataFrame) -> DataFrame:
    """Return the well-formed alert lines with parsed window_start, url, ip and error_count columns."""
    line = F.col("line")
    return lines.filter(parse_alert_time(line).isNotNull()).withColumns(
        parse_alert_fields(line)
    )


def get_malformed_alert_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that :func:`parse_alert_lines` filters out."""
    return lines.filter(parse_alert_time(F.col("line")).isNull())


def get_latest_alerts(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per alert in an alert file, with its final count and any ``extra_aggs`` over its lines.

    Counts only increase, but a retried batch can write a stale line last, so the maximum is the final count.
    """
    return (
        parse_alert_lines(lines)
        .groupBy(*ALERT_KEY)
        .agg(F.max("error_count").alias("error_count"), *extra_aggs)
    )


def extract_alerts(lines: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Return one row per alert, with its window bounds, its final count and the alert line for that count."""
    window_end = add_seconds("window_start", window_seconds).alias("window_end")
    return with_alert_line(
        get_latest_alerts(lines).select(
            "window_start", window_end, "url", "ip", "error_count"
        )
    )


def compact_history(lines: DataFrame) -> DataFrame:
    """Return one row per alert, with its write count and the ``line_id`` of its first line."""
    return get_latest_alerts(
        lines,
        F.count("*").alias("times_written"),
        F.min("line_id").alias("first_line_id"),
    )


def count_final_lines(lines: DataFrame) -> DataFrame:
    """Count the lines that carry each alert's final count. More than one indicates a duplicate write."""
    versions = parse_alert_lines(lines).groupBy(*ALERT_KEY, "error_count").count()
    return versions.groupBy(*ALERT_KEY).agg(
        F.max("error_count").alias("error_count"),
        F.max_by("count", "error_count").alias("final_lines"),
    )


def merge_incidents(
    alerts: DataFrame,
    *,
    gap_seconds: int = MINUTE,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Sessionize alerts into incidents per (url, ip), splitting where starts are more than ``gap_seconds`` apart."""
    spans = alerts.select(
        *URL_IP_KEY,
        F.col("window_start").alias("incident_start"),
        F.col("window_start").alias("incident_end"),
        F.lit(1).alias("alert_count"),
        "error_count",
        F.col("error_count").alias("peak_count"),
    )
    incidents = merge_spans(
        spans,
        keys=URL_IP_KEY,
        start="incident_start",
        end="incident_end",
        gap_seconds=gap_seconds,
        totals={"alert_count": F.sum, "error_count": F.sum, "peak_count": F.max},
    )
    return incidents.withColumn(
        "incident_end", add_seconds("incident_end", window_seconds)
    )


def find_repeat_offenders(past: DataFrame, current: DataFrame) -> DataFrame:
    """Return clients with both past and current alerts, and the number of URLs on which they have both.

    The inputs are unioned and aggregated rather than joined, to avoid join fan-out for clients with many alerts.
    """
    all_alerts = past.select(
        *URL_IP_KEY, F.col("window_start").alias("past")
    ).unionByName(
        current.select(*URL_IP_KEY, F.col("window_start").alias("current")),
        allowMissingColumns=True,
    )
    per_url = all_alerts.groupBy(*URL_IP_KEY).agg(
        F.count("past").alias("past_alerts"),
        F.count("current").alias("current_alerts"),
        F.max("past").alias("past"),
        F.min("current").alias("current"),
    )
    has_both = (F.col("past_alerts") > 0) & (F.col("current_alerts") > 0)
    per_client = per_url.groupBy("ip").agg(
        F.sum("past_alerts").alias("past_alerts"),
        F.sum("current_alerts").alias("current_alerts"),
        F.count_if(has_both).alias("shared_urls"),
        F.max("past").alias("last_past_alert"),
        F.min("current").alias("first_current_alert"),
    )
    return per_client.filter(has_both)
