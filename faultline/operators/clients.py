"""Per-client sessionization, error episodes and recovery detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.clock import HOUR, MICROS_PER_SECOND, MINUTE, add_seconds
from faultline.functions.http import is_error, is_server_error
from faultline.operators.ordered import merge_spans, with_bounded_window
from faultline.operators.scaling import skew_safe_join
from faultline.operators.selection import drop_nulls, deduplicate_requests

VISIT_GAP_SECONDS = 30 * MINUTE
EPISODE_GAP_SECONDS = 30
RECOVERY_SECONDS = MINUTE


def find_visits(
    requests: DataFrame, *, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Sessionize each client's requests into visits, which end after more than ``gap_seconds`` of inactivity."""
    valid_requests = drop_nulls(requests, "ip", "log_ts", "url", "status")
    deduplicated = deduplicate_requests(
        valid_requests, "ip", "log_ts", "url", is_error().alias("failed")
    )
    request = F.struct("log_ts", "request_id", "url", "failed")
    spans = deduplicated.select(
        "ip",
        F.col("log_ts").alias("visit_start"),
        F.col("log_ts").alias("visit_end"),
        request.alias("first"),
        request.alias("last"),
        F.lit(1).alias("request_count"),
        F.col("failed").cast("int").alias("error_count"),
    )
    visits = merge_spans(
        spans,
        keys=["ip"],
        start="visit_start",
        end="visit_end",
        gap_seconds=gap_seconds,
        totals={
            "first": F.min,
            "last": F.max,
            "request_count": F.sum,
            "error_count": F.sum,
        },
    )
    return visits.select(
        "ip",
        "visit_start",
        "visit_end",
        F.col("first.url").alias("entry_url"),
        F.col("last.url").alias("exit_url"),
        "request_count",
        "error_count",
        F.col("last.failed").alias("ended_in_error"),
    )


def errors_to_episodes(errors: DataFrame) -> DataFrame:
    """Convert each error with a non-null timestamp into its own episode, as input for :func:`merge_episodes`."""
    copies = F.col("copies").cast("long")
    return drop_nulls(errors, "log_ts").select(
        "ip",
        F.col("log_ts").alias("episode_start"),
        F.col("log_ts").alias("episode_end"),
        copies.alias("error_count"),
        F.when(is_server_error(), copies).otherwise(0).alias("server_error_count"),
    )


def merge_episodes(
    episodes: DataFrame,
    *,
    gap_seconds: int = EPISODE_GAP_SECONDS,
    keys: Sequence[str] = ("ip",),
) -> DataFrame:
    """Merge episodes that share the same ``keys`` (the client by default) and are at most ``gap_seconds`` apart."""
    return merge_spans(
        episodes,
        keys=keys,
        start="episode_start",
        end="episode_end",
        gap_seconds=gap_seconds,
        totals={"error_count": F.sum, "server_error_count": F.sum},
    )


def with_recovery(
    failures: DataFrame, successes: DataFrame, *, within_seconds: int = RECOVERY_SECONDS
) -> DataFrame:
    """Add ``recovered_ts``: the next success for the same client and URL, at most ``within_seconds`` after the failure.

    Both inputs are deduplicated by timestamp and scanned together, avoiding a many-to-many join between them.
    """
    keys = ("ip", "url", "log_ts")
    lookahead_micros = within_seconds * MICROS_PER_SECOND
    events = (
        failures.select(*keys, F.lit(True).alias("failed"))
        .unionByName(successes.select(*keys, F.lit(False).alias("failed")))
        .groupBy(*keys)
        .agg(
            F.bool_or("failed").alias("has_failure"),
            F.bool_or(~F.col("failed")).alias("has_success"),
        )
    )
    success_ts = F.when(F.col("has_success"), F.col("log_ts"))
    # The window is ordered by descending time, so the next success is a running minimum.
    outcomes = with_bounded_window(
        events,
        lambda window: {
            "recovered_ts": F.min(success_ts).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
        },
        keys=["ip", "url"],
        position=-F.unix_micros("log_ts"),
        block_size=max(HOUR * MICROS_PER_SECOND, lookahead_micros),
        before=lookahead_micros,
    )
    is_within_limit = F.col("recovered_ts") <= add_seconds("log_ts", within_seconds)
    recoveries = outcomes.filter(F.col("has_failure") & is_within_limit).select(
        *keys, "recovered_ts"
    )
    return skew_safe_join(failures, recoveries, keys, "left")
