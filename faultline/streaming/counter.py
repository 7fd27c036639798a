"""A running count of failed GET requests in a stream of log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultline.operators.frequency import count_errors
from faultline.operators.parsing import with_get_status
from faultline.session import streaming_defaults
from faultline.sinks.text import console_writer
from faultline.sources.folders import TempFolder
from faultline.streaming.job import start_query

_METRIC_NAME = "total"


def start_counter(lines: DataFrame, **trigger) -> StreamingQuery:
    """Start a query that prints the running count of failed GET requests after each batch.

    A socket source is not replayable, so each run uses a new checkpoint and counts from 0.
    Keyword arguments such as ``processingTime="10 seconds"`` configure the trigger.
    """
    total = count_errors(with_get_status(lines)).observe(
        _METRIC_NAME, F.max("error_count").alias("error_count")
    )
    with streaming_defaults(lines.sparkSession):
        return start_query(
            console_writer(total),
            TempFolder(lines.sparkSession, "counter").path,
            **trigger,
        )


def get_latest_total(query: StreamingQuery) -> int:
    """Return the latest total printed by a counter query, or 0 before its first batch."""
    observed_metrics = (progress.observedMetrics for progress in query.recentProgress)
    return max(
        (
            metrics[_METRIC_NAME].error_count
            for metrics in observed_metrics
            if _METRIC_NAME in metrics
        ),
        default=0,
    )
