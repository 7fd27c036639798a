"""Sliding-window detection of error bursts, independent of tumbling window boundaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from faultline.functions.clock import HOUR
from faultline.operators.alerts import URL_IP_KEY
from faultline.operators.ordered import with_bounded_window
from faultline.operators.selection import filter_errors, with_default_copies

# A burst is more than five errors in under five seconds.
BURST_SECONDS = 5
BURST_THRESHOLD = 5


def find_bursts(
    requests: DataFrame,
    *,
    seconds: int = BURST_SECONDS,
    threshold: int = BURST_THRESHOLD,
    keys: Sequence[str] = URL_IP_KEY,
) -> DataFrame:
    """Return one row per key and second with errors where the count over the last ``seconds`` exceeds the threshold."""
    rolling_counts = with_bounded_window(
        _count_errors_per_second(requests, keys),
        lambda window: {"error_count": _sum_errors_between(window, 1 - seconds, 0)},
        keys=keys,
        position=F.col("second"),
        block_size=max(HOUR, seconds),
        before=seconds - 1,
    )
    return rolling_counts.filter(F.col("error_count") > threshold).select(
        *keys, _log_ts(), "error_count"
    )


def find_bursts_split_by_windows(
    requests: DataFrame,
    *,
    seconds: int = BURST_SECONDS,
    threshold: int = BURST_THRESHOLD,
    keys: Sequence[str] = URL_IP_KEY,
) -> DataFrame:
    """Return the bursts that span two tumbling windows, neither of which exceeds the threshold on its own."""

    def compute_window_counts(window: WindowSpec) -> dict[str, Column]:
        # A burst ending `offset` seconds into a window starts in the previous one, unless it aligns with the window.
        max_count = _sum_errors_between(window, 1 - seconds, 0)
        for offset in range(seconds - 1):
            current = _sum_errors_between(window, -offset, seconds - 1 - offset)
            previous = _sum_errors_between(window, -offset - seconds, -offset - 1)
            max_count = F.when(
                F.pmod("second", F.lit(seconds)) == offset,
                F.greatest(current, previous),
            ).otherwise(max_count)
        return {
            "error_count": _sum_errors_between(window, 1 - seconds, 0),
            "best_window_count": max_count,
        }

    rolling_counts = with_bounded_window(
        _count_errors_per_second(requests, keys),
        compute_window_counts,
        keys=keys,
        position=F.col("second"),
        block_size=max(HOUR, 2 * seconds),
        before=2 * seconds - 2,
        after=seconds - 1,
    )
    missed_bursts = rolling_counts.filter(
        (F.col("error_count") > threshold) & (F.col("best_window_count") <= threshold)
    )
    return missed_bursts.select(*keys, _log_ts(), "error_count", "best_window_count")


def _count_errors_per_second(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    errors = with_default_copies(filter_errors(requests, "log_ts", *keys))
    return errors.groupBy(*keys, F.unix_seconds("log_ts").alias("second")).agg(
        F.sum("copies").alias("errors")
    )


def _sum_errors_between(window: WindowSpec, start: int, end: int) -> Column:
    return F.sum("errors").over(window.rangeBetween(start, end))


def _log_ts() -> Column:
    return F.timestamp_seconds("second").alias("log_ts")
