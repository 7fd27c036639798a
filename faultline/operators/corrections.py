"""Corrections for alerts that were missed or undercounted because errors were dropped to keep state bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.operators.alert_history import ALERT_KEY
from faultline.operators.alerts import THRESHOLD, filter_above_threshold
from faultline.operators.scaling import Stages
from faultline.operators.selection import drop_nulls, with_default_copies

CORRECTION_SCHEMA = (
    "window_start timestamp, url string, ip string, "
    "kept_errors long, dropped_errors long, error_count long, was_missed boolean"
)


def compute_alert_corrections(
    window_counts: DataFrame,
    dropped_rows: DataFrame,
    *,
    threshold: int = THRESHOLD,
    stages: Stages | None = None,
) -> DataFrame:
    """Return one row per window, URL and client that has dropped errors and a corrected count above the threshold.

    ``window_counts`` has one ``error_count`` of kept errors per key, including keys with no alert. ``dropped_rows``
    has the dropped errors, which are weighted by ``copies`` and ignored if their ``window_start`` is null.
    ``was_missed`` is true if the kept errors alone did not raise the alert; otherwise it was only undercounted.

    Both sides of the join have one row per key, so there is no skew. The dropped counts are first materialized in
    ``stages`` so the optimizer knows their size. If they are small, the window counts are filtered without a shuffle.
    """
    dropped_counts = (
        with_default_copies(drop_nulls(dropped_rows, *ALERT_KEY))
        .groupBy(*ALERT_KEY)
        .agg(F.sum("copies").alias("dropped_errors"))
    )
    dropped_counts = (stages or Stages()).materialize(dropped_counts)
    affected_windows = window_counts.select(*ALERT_KEY, "error_count").join(
        dropped_counts, list(ALERT_KEY), "left_semi"
    )
    grouped_counts = affected_windows.unionByName(
        dropped_counts, allowMissingColumns=True
    ).groupBy(*ALERT_KEY)
    kept_errors = F.zeroifnull(F.sum("error_count"))
    dropped_errors = F.sum("dropped_errors")
    totals = grouped_counts.agg(
        kept_errors.alias("kept_errors"),
        dropped_errors.alias("dropped_errors"),
        (kept_errors + dropped_errors).alias("error_count"),
        (kept_errors <= threshold).alias("was_missed"),
    )
    return filter_above_threshold(totals, threshold)
