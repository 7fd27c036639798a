"""Validate event time against arrival time to decide which errors a bounded-state monitor can count.

An event-time watermark alone trusts every host's clock: one line dated next year would close all windows until then.
The broker's clock is the only one shared by all messages, so each line is validated against it first. The result
depends on the message, not on its micro-batch, so the counts are exact and deterministic on replay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.clock import interval_micros, add_seconds
from faultline.functions.http import is_error
from faultline.operators.parsing import with_event_time

# Drop reasons: the event time is too old, is after the arrival time, or is missing or invalid.
LATE, FUTURE, UNTIMED = REASONS = ("late", "future", "untimed")

# Name of the observed metrics that hold the error counts in streaming query progress.
OBSERVATION_NAME = "timeliness"


def drop_reason(
    lateness: str,
    skew_seconds: int = 0,
    time: str = "log_ts",
    arrival: str = "broker_ts",
) -> Column:
    """Return the drop reason, or null if ``arrival - lateness <= time <= arrival + skew_seconds``."""
    return (
        F.when(F.col(time).isNull(), UNTIMED)
        .when(F.col(time) > add_seconds(arrival, skew_seconds), FUTURE)
        .when(
            F.unix_micros(arrival) - F.unix_micros(time) > interval_micros(lateness),
            LATE,
        )
    )


def sum_errors_by_reason(reasons: Sequence[str] = REASONS) -> list[Column]:
    """Build sums of ``copies``: ``kept_errors`` where ``reason`` is null, and ``<reason>_errors`` for each reason."""
    conditions = {"kept": F.col("reason").isNull()} | {
        reason: F.col("reason") == reason for reason in reasons
    }
    return [
        F.zeroifnull(F.sum(F.when(cond, F.col("copies")))).alias(f"{name}_errors")
        for name, cond in conditions.items()
    ]


def prepare_event_time_errors(
    errors: DataFrame, lateness: str | None, skew_seconds: int = 0
) -> DataFrame:
    """Return streaming errors as (log_ts, url, ip, copies), ready for event-time window aggregation.

    Without ``lateness``, all errors with a valid timestamp are kept. With it, errors with a :func:`drop_reason` are
    dropped and counted in the query progress, and a watermark closes windows that can no longer receive valid errors.
    The watermark itself drops nothing as long as messages are read in arrival order.
    """
    errors = with_event_time(errors)
    columns = ("log_ts", "url", "ip", "copies")
    if lateness is None:
        return errors.filter(F.col("log_ts").isNotNull()).select(*columns)
    classified = errors.select(
        *columns, drop_reason(lateness, skew_seconds).alias("reason")
    )
    return _observe_and_filter(classified).withWatermark(
        "log_ts", get_watermark_delay(lateness, skew_seconds)
    )


def drop_future_timestamps(
    requests: DataFrame, skew_seconds: int = 0, use_file_mtime: bool = False
) -> DataFrame:
    """Drop streaming requests whose event time is null or after their arrival, and count the errors among them.

    Request tables have no arrival time, so it is approximated by the batch timestamp, which is checkpointed and stable
    across retries. During a backlog that is long after the actual arrival, so ``use_file_mtime`` uses the source
    file's modification time instead. Both are only upper bounds, so late data is left to the watermark.
    """
    arrival_time = (
        F.col("_metadata.file_modification_time")
        if use_file_mtime
        else F.current_timestamp()
    )
    event_time = F.col("log_ts")
    reason = F.when(event_time.isNull(), UNTIMED).when(
        event_time > add_seconds(arrival_time, skew_seconds), FUTURE
    )
    classified = requests.select(
        F.struct("*").alias("row"),
        is_error().cast("int").alias("copies"),
        reason.alias("reason"),
    )
    return _observe_and_filter(classified).select("row.*")


def get_watermark_delay(lateness: str | None, skew_seconds: int) -> str | None:
    """Return the allowed lateness plus clock skew, so a fast host clock cannot close windows early for other hosts."""
    return None if lateness is None else f"{lateness} {skew_seconds} seconds"


def _observe_and_filter(classified: DataFrame) -> DataFrame:
    return (
        classified.observe(OBSERVATION_NAME, *sum_errors_by_reason())
        .filter(F.col("reason").isNull())
        .drop("reason")
    )
