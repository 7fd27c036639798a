"""Tumbling-window alerts on the error count per URL and client."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.alert_lines import ALERT_TEMPLATE, alert_line
from faultline.functions.clock import (
    DAY,
    MINUTE,
    bucket_start,
    floor_to_multiple,
    add_seconds,
)
from faultline.functions.http import is_error
from faultline.operators.ordered import with_preceding_aggregate
from faultline.operators.scaling import Stages, materialize, skew_safe_join
from faultline.operators.selection import filter_errors, drop_nulls, with_default_copies
from faultline.operators.token_bucket import TokenBucket

# More than one error for a URL and client within five seconds raises an alert.
WINDOW_SECONDS = 5
THRESHOLD = 1
URL_IP_KEY = ("url", "ip")


def with_processing_time(rows: DataFrame) -> DataFrame:
    """Add the processing time as ``processed_ts``. All rows in a batch get the same timestamp."""
    return rows.withColumn("processed_ts", F.current_timestamp())


def count_errors_by_window(
    errors: DataFrame,
    time: str = "log_ts",
    *,
    seconds: int = WINDOW_SECONDS,
    slide_seconds: int | None = None,
    keys: Sequence[str] = URL_IP_KEY,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Count errors per key and epoch-aligned window in a batch or streaming DataFrame.

    Rows are weighted by ``copies`` if that column exists, and rows with a null timestamp are dropped.
    ``extra`` specifies additional aggregates. Partial aggregation before the shuffle keeps hot keys cheap.
    """
    window = F.window(time, f"{seconds} seconds", f"{slide_seconds or seconds} seconds")
    counts = (
        with_default_copies(errors)
        .groupBy(window, *keys)
        .agg(F.sum("copies").alias("error_count"), *extra)
    )
    bounds = [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]
    return counts.select(*bounds, *counts.columns[1:])


def filter_above_threshold(counts: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Return the rows whose ``error_count`` is strictly above the alert threshold."""
    return counts.filter(F.col("error_count") > threshold)


def with_alert_line(alerts: DataFrame, template: str = ALERT_TEMPLATE) -> DataFrame:
    """Add the formatted alert message as ``alert_line``."""
    return alerts.withColumn("alert_line", alert_line(template))


def backtest_thresholds(
    requests: DataFrame,
    window_lengths: Sequence[int] = (5, 10, 60, 300),
    thresholds: Sequence[int] = (1, 2, 5, 10, 20),
) -> DataFrame:
    """Count the alerts, affected clients and covered errors for each combination of window length and threshold.

    Errors are aggregated once at the finest granularity, and those counts are rolled up for every combination.
    """
    base_counts = count_errors_by_window(
        filter_errors(requests, "log_ts", *URL_IP_KEY),
        seconds=math.gcd(*window_lengths),
    )
    window_length = F.explode(F.lit(list(window_lengths))).alias("window_seconds")
    threshold = F.explode(F.lit(list(thresholds))).alias("threshold")
    alerts = (
        base_counts.select("*", window_length)
        .groupBy(
            "window_seconds",
            bucket_start("window_start", F.col("window_seconds")),
            *URL_IP_KEY,
        )
        .agg(F.sum("error_count").alias("error_count"))
        .filter(F.col("error_count") > min(thresholds))
        .select("window_seconds", "ip", "error_count", threshold)
        .filter(F.col("error_count") > F.col("threshold"))
    )
    param_grid = (
        requests.sparkSession.range(1, numPartitions=1)
        .select(window_length)
        .select("*", threshold)
    )
    return (
        alerts.unionByName(param_grid, allowMissingColumns=True)
        .groupBy("window_seconds", "threshold")
        .agg(
            F.count("error_count").alias("alert_count"),
            F.count_distinct("ip").alias("client_count"),
            F.coalesce(F.sum("error_count"), F.lit(0)).alias("covered_errors"),
        )
    )


def backtest_lateness(
    errors: DataFrame,
    lateness_limits: Sequence[int] = (1, 10, 60, 600, 3_600, 21_600),
    *,
    threshold: int = THRESHOLD,
) -> DataFrame:
    """Count the errors and event-time alerts that each allowed lateness, in seconds, would keep and drop.

    An error is kept if it arrives no earlier than its event time and within the allowed lateness.
    """

    def count_on_time_errors(seconds: int) -> Column:
        is_on_time = F.col("broker_ts").between(
            F.col("log_ts"), add_seconds("log_ts", seconds)
        )
        return F.struct(
            F.lit(seconds).alias("lateness_seconds"),
            F.sum(F.when(is_on_time, F.col("copies")).otherwise(0)).alias("kept"),
        )

    counts = count_errors_by_window(
        errors,
        extra=[F.array(*map(count_on_time_errors, lateness_limits)).alias("settings")],
    )
    total_count = F.col("error_count")
    on_time_count = F.col("kept")
    return (
        counts.select("error_count", F.inline("settings"))
        .groupBy("lateness_seconds")
        .agg(
            F.sum(on_time_count).alias("kept_errors"),
            F.sum(total_count - on_time_count).alias("dropped_errors"),
            F.count_if(on_time_count > threshold).alias("kept_alerts"),
            F.count_if((total_count > threshold) & (on_time_count <= threshold)).alias(
                "lost_alerts"
            ),
        )
    )


def compare_event_and_arrival_alerts(
    errors: DataFrame, *, seconds: int = WINDOW_SECONDS, threshold: int = THRESHOLD
) -> DataFrame:
    """Compare arrival-time (``broker_ts``) and event-time (``log_ts``) alerts per URL and client.

    ``false_errors`` are covered only by an arrival-time alert, ``missed_errors`` only by an event-time alert.
    Errors are pre-aggregated to one row per pair of windows, which is sufficient for both sums.
    """
    windows = (
        bucket_start("broker_ts", seconds).alias("arrival"),
        bucket_start("log_ts", seconds).alias("line"),
    )
    counts = (
        drop_nulls(errors, "log_ts")
        .groupBy(*URL_IP_KEY, *windows)
        .agg(F.sum("copies").alias("errors"))
    )
    for time_col, other_time_col in (("arrival", "line"), ("line", "arrival")):
        window = Window.partitionBy(*URL_IP_KEY, time_col)
        counts = counts.withColumns(
            {
                f"alerts_by_{time_col}": F.sum("errors").over(window) > threshold,
                f"opens_{time_col}": F.min(other_time_col).over(window)
                == F.col(other_time_col),
            }
        )
    has_arrival_alert = F.col("alerts_by_arrival")
    has_event_alert = F.col("alerts_by_line")
    return (
        counts.filter(has_arrival_alert | has_event_alert)
        .groupBy(*URL_IP_KEY)
        .agg(
            F.count_if(has_arrival_alert & F.col("opens_arrival")).alias(
                "arrival_alerts"
            ),
            F.count_if(has_event_alert & F.col("opens_line")).alias("line_time_alerts"),
            F.sum(F.when(has_event_alert, 0).otherwise(F.col("errors"))).alias(
                "false_errors"
            ),
            F.sum(F.when(has_arrival_alert, 0).otherwise(F.col("errors"))).alias(
                "missed_errors"
            ),
        )
    )


def build_alerts_with_context(
    requests: DataFrame, *, lookback_seconds: int = MINUTE, threshold: int = THRESHOLD
) -> DataFrame:
    """Build alerts enriched with the client's recent activity and the URL's last success before the alert window."""
    if lookback_seconds % WINDOW_SECONDS:
        raise ValueError(
            f"the lookback must be a whole number of {WINDOW_SECONDS}-second windows"
        )
    slot_stats = materialize(
        drop_nulls(requests, "log_ts", "status", *URL_IP_KEY)
        .groupBy(
            *URL_IP_KEY,
            floor_to_multiple(F.unix_seconds("log_ts"), WINDOW_SECONDS).alias("slot"),
        )
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(is_error()).alias("error_count"),
            F.max(F.when(~is_error(), F.col("log_ts"))).alias("ok_ts"),
        )
    )
    alerts = filter_above_threshold(slot_stats, threshold).select(
        *URL_IP_KEY, "slot", "error_count"
    )
    alerts = skew_safe_join(
        alerts,
        _aggregate_client_activity(slot_stats, alerts, lookback_seconds),
        ["ip", "slot"],
        "left",
    )
    alerts = skew_safe_join(
        alerts, _get_last_successes(slot_stats, threshold), ["url", "slot"]
    )
    return alerts.select(
        F.timestamp_seconds("slot").alias("window_start"),
        *URL_IP_KEY,
        "error_count",
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("prior_requests", "prior_errors", "prior_urls")
        ),
        "last_ok_ts",
    )


def _aggregate_client_activity(
    slot_stats: DataFrame, alerts: DataFrame, lookback: int
) -> DataFrame:
    """Aggregate each client's activity over the lookback period before each slot in which it has an alert.

    This is a bucketed range join. Each alert slot is assigned to the (at most two) lookback-sized blocks that
    its lookback overlaps, which bounds the fan-out per activity row regardless of the client's alert count.
    """
    alert_slot = F.col("alert_slot")
    blocks = F.sequence(
        floor_to_multiple(alert_slot - lookback, lookback),
        floor_to_multiple(alert_slot - 1, lookback),
        F.lit(lookback),
    )
    alert_blocks = (
        alerts.select("ip", F.col("slot").alias("alert_slot"))
        .distinct()
        .withColumn("block", F.explode(blocks))
    )
    activity = slot_stats.withColumn(
        "block", floor_to_multiple(F.col("slot"), lookback)
    )
    return (
        skew_safe_join(activity, alert_blocks, ["ip", "block"])
        .filter(F.col("slot").between(alert_slot - lookback, alert_slot - 1))
        .groupBy("ip", alert_slot.alias("slot"))
        .agg(
            F.sum("request_count").alias("prior_requests"),
            F.sum("error_count").alias("prior_errors"),
            F.count_distinct("url").alias("prior_urls"),
        )
    )


def _get_last_successes(slot_stats: DataFrame, threshold: int) -> DataFrame:
    """For each URL and slot with an alert, return the URL's latest success in any earlier slot."""
    is_alert = F.col("error_count") > threshold
    by_url = (
        slot_stats.filter(is_alert | F.col("ok_ts").isNotNull())
        .groupBy("url", "slot")
        .agg(F.max("ok_ts").alias("ok_ts"), F.bool_or(is_alert).alias("has_alert"))
    )
    day = floor_to_multiple(F.col("slot"), DAY)
    by_url = with_preceding_aggregate(
        by_url,
        "last_ok_ts",
        F.max,
        F.col("ok_ts"),
        keys=["url"],
        order=["slot"],
        block=day,
    )
    return by_url.filter("has_alert").select("url", "slot", "last_ok_ts")


def apply_cooldown(
    alerts: DataFrame,
    *,
    pause_seconds: int = MINUTE,
    window_seconds: int = WINDOW_SECONDS,
    stages: Stages | None = None,
) -> DataFrame:
    """Add ``notified_start``: the alert's own window start if it is sent, else that of the alert suppressing it.

    The first alert per URL and client is sent, as is each one that starts at least ``pause_seconds`` after the last
    sent alert. This is modelled as a token bucket that each notification empties and that refills over one cooldown.
    """
    cooldown_ticks = math.ceil(pause_seconds / window_seconds)
    demand = alerts.withColumns(
        {
            "tick": F.floor(F.unix_seconds("window_start") / window_seconds),
            "wanted": F.lit(1).cast("long"),
        }
    )
    decisions = TokenBucket(
        capacity=cooldown_ticks, refill=1, cost=cooldown_ticks
    ).serve(demand, URL_IP_KEY, stages=stages)
    notified_start = add_seconds("window_start", -F.col("level") * window_seconds)
    return decisions.select(*alerts.columns, notified_start.alias("notified_start"))


def summarize_notifications(decisions: DataFrame) -> DataFrame:
    """Return one row per notification from :func:`apply_cooldown`, counting its suppressed alerts in ``held_back``."""
    return decisions.groupBy(
        *URL_IP_KEY, F.col("notified_start").alias("window_start")
    ).agg(
        F.min_by("error_count", "window_start").alias("error_count"),
        (F.count("*") - 1).alias("held_back"),
    )
