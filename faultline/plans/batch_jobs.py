"""Batch jobs that write files. They take DataFrames and output folders, and are safe to rerun on the same folders."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.alert_lines import alert_line
from faultline.functions.clock import to_utc_date
from faultline.functions.http import MIN_ERROR_STATUS
from faultline.operators import (
    alert_history,
    alert_rules,
    alerts,
    delivery,
    folding,
    parsing,
    summaries,
)
from faultline.operators.scaling import Stages, cached, materialize, skew_safe_join
from faultline.sinks.partitions import (
    BATCH_ID_COLUMN,
    read_or_empty,
    overwrite_partitions,
)
from faultline.sinks.text import (
    AlertFileSink,
    read_written_lines,
    overwrite_alert_partitions,
    write_files_in_order,
)
from faultline.sources import folders
from faultline.sources.topics import FolderTopic

logger = logging.getLogger(__name__)


def replay_alerts(
    lines: DataFrame,
    output_dir: str,
    *,
    window_seconds: int = alerts.WINDOW_SECONDS,
    threshold: int = alerts.THRESHOLD,
) -> DataFrame:
    """Rebuild alerts by event time, overwrite their daily partitions in ``output_dir`` and return all stored alerts."""
    errors = parsing.parse_requests(lines, min_status=MIN_ERROR_STATUS, timed=True)
    counts = alerts.count_errors_by_window(errors, seconds=window_seconds)
    overwrite_alert_partitions(
        alerts.filter_above_threshold(counts, threshold), output_dir
    )
    return alert_history.extract_alerts(
        read_written_lines(lines.sparkSession, output_dir, "log_day", "date"),
        window_seconds,
    )


def compact_alerts(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write one row per alert to ``output_dir/alerts`` by day, and malformed lines to ``output_dir/quarantine``."""
    malformed = alert_history.get_malformed_alert_lines(lines).withColumn(
        "reason", F.lit("malformed")
    )
    _overwrite_and_read(malformed, f"{output_dir}/quarantine", "reason")
    compacted = alert_history.compact_history(lines).withColumn(
        "log_day", to_utc_date("window_start")
    )
    return _overwrite_and_read(
        compacted.hint("rebalance", "log_day"), f"{output_dir}/alerts", "log_day"
    ).drop("log_day")


def unify_feeds(feeds: dict[str, DataFrame], output_dir: str) -> DataFrame:
    """Union the named feeds, writing requests to ``output_dir/requests`` and the rest to ``output_dir/quarantine``."""
    tagged_feeds = [
        lines.select(F.lit(name).alias("feed"), "line_id", "line")
        for name, lines in feeds.items()
    ]
    fields = ("client", "user_name", "log_ts", "method", "url", "status", "copies")
    with cached(
        parsing.parse_any_format(reduce(DataFrame.union, tagged_feeds))
    ) as parsed:
        rejected = parsed.filter(~F.col("is_request")).select(
            "feed", "line_id", F.col("leftover").alias("line")
        )
        _overwrite_and_read(rejected, f"{output_dir}/quarantine", "feed")
        return _overwrite_and_read(
            parsed.filter("is_request").select("feed", "line_id", *fields),
            f"{output_dir}/requests",
            "feed",
        )


def fold_archive(lines: DataFrame, output_dir: str) -> DataFrame:
    """Collapse runs of identical lines, write them with one folder per archive file, and return the runs."""
    runs = materialize(folding.collapse_runs(lines))
    write_files_in_order(runs, output_dir, "file_name", "first_line_id")
    return runs


def sketch_affected_clients(requests: DataFrame, output_dir: str) -> DataFrame:
    """Write daily client sketches to ``output_dir``, and estimate distinct clients from all stored days."""
    sketches = summaries.build_client_sketches(requests)
    return summaries.estimate_clients(
        _overwrite_and_read(
            sketches.hint("rebalance", "log_day"), output_dir, "log_day"
        )
    )


def apply_rules(requests: DataFrame, rules: DataFrame, report_dir: str) -> DataFrame:
    """Return alerts for all valid rules. Invalid enabled rules are skipped and appended to the table at ``report_dir``.

    Each report row holds a rule, its validation errors and the ``checked_ts`` of the run that found them.
    """
    with cached(alert_rules.find_invalid_rules(rules)) as invalid_rules:
        invalid_rules.withColumn("checked_ts", F.current_timestamp()).write.mode(
            "append"
        ).parquet(report_dir)
        if count := invalid_rules.count():
            logger.warning(
                "skipping %d invalid alert rules; all are listed in %s",
                count,
                report_dir,
            )
    return alert_rules.evaluate_rules(requests, rules)


def recover_missing_lines(
    archive: DataFrame,
    messages: DataFrame,
    recovery_topic: FolderTopic,
    alert_sink: AlertFileSink,
) -> DataFrame:
    """Resend archived lines that are missing from ``messages``, and backfill the alerts missed as a result.

    Returns all event-time alerts with ``recovered_errors`` and ``was_missed`` columns. Reruns are idempotent: resent
    messages are deduplicated by ``line_id``, and alerts that have already been written are skipped.
    """
    spark = archive.sparkSession
    folders.make_folder(spark, recovery_topic.path)
    with Stages() as stages:
        delivered = stages.materialize(
            delivery.get_delivered_lines(messages).select("line")
        )
        missing = skew_safe_join(
            archive.select("line_id", "line"),
            delivered.distinct(),
            ["line"],
            "left_anti",
        )
        recovery_topic.publish(
            missing.join(
                recovery_topic.read(spark, "line_id long"), "line_id", "left_anti"
            )
        )

        resent = parsing.decode_payloads(recovery_topic.read(spark)).select(
            "line", F.lit(True).alias("resent")
        )
        lines = delivered.withColumn("resent", F.lit(False)).union(resent)
        errors = parsing.parse_requests(lines, min_status=MIN_ERROR_STATUS, timed=True)
        recovered_errors = F.sum(
            F.when(F.col("resent"), F.col("copies")).otherwise(0)
        ).alias("recovered_errors")
        all_alerts = alerts.filter_above_threshold(
            alerts.count_errors_by_window(errors, extra=[recovered_errors])
        )
        was_missed = (
            F.col("error_count") - F.col("recovered_errors") <= alerts.THRESHOLD
        )
        all_alerts = materialize(
            all_alerts.drop("window_end").withColumn("was_missed", was_missed)
        )

        existing_alerts = alert_sink.read(spark)
        new_alerts = stages.materialize(
            all_alerts.filter("was_missed").join(
                existing_alerts, alert_line() == F.col("line"), "left_anti"
            )
        )
        alert_sink.write(
            new_alerts,
            existing_alerts.agg(
                F.coalesce(F.max(BATCH_ID_COLUMN) + 1, F.lit(0))
            ).first()[0],
        )
    return all_alerts


def _overwrite_and_read(rows: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Overwrite the partitions present in ``rows``, then read back the whole table."""
    overwrite_partitions(rows, path, [partition_col])
    return read_or_empty(rows.sparkSession, path, rows.schema).select(*rows.columns)
