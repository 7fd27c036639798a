"""Log delivery health checks: offset gaps, lag, idle partitions, rejected lines and archive reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions import log_lines
from faultline.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    bucket_index,
    floor_to_multiple,
    to_utc_date,
)
from faultline.functions.http import MIN_ERROR_STATUS
from faultline.operators.ordered import (
    compute_exact_percentiles,
    merge_spans,
    with_preceding_aggregate,
)
from faultline.operators.parsing import (
    classify_messages,
    parse_requests,
    parse_topic_requests,
)
from faultline.operators.scaling import (
    materialize,
    skew_safe_join,
    with_balanced_blocks,
)
from faultline.operators.selection import drop_nulls

MESSAGE_KEY = ("partition_id", "msg_offset")
SILENCE_SECONDS = 15 * MINUTE

_OFFSETS_PER_BLOCK = 2**16


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return missing offset ranges per partition, with the broker timestamps before and after each gap."""
    offset = F.col("msg_offset")
    with_previous = with_preceding_aggregate(
        messages.select(*MESSAGE_KEY, "broker_ts").distinct(),
        "previous",
        F.max,
        F.struct("msg_offset", "broker_ts"),
        keys=["partition_id"],
        order=["msg_offset"],
        block=floor_to_multiple(offset, _OFFSETS_PER_BLOCK),
    )
    first_missing = F.col("previous.msg_offset") + 1
    return with_previous.filter(first_missing < offset).select(
        "partition_id",
        first_missing.alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - first_missing).alias("missing_count"),
        F.col("previous.broker_ts").alias("before_ts"),
        F.col("broker_ts").alias("after_ts"),
    )


def compute_delivery_lag(messages: DataFrame, *, late_ms: int = 10_000) -> DataFrame:
    """Summarize the lag from event time to broker arrival per partition and arrival day, with exact percentiles."""
    group_keys = ("partition_id", "arrival_day")
    lag_micros = F.unix_micros("broker_ts") - F.unix_micros("log_ts")
    lag_counts = materialize(
        parse_topic_requests(messages, timed=True)
        .select(
            *MESSAGE_KEY,
            to_utc_date("broker_ts").alias("arrival_day"),
            F.call_function(
                "div", floor_to_multiple(lag_micros, 1_000), F.lit(1_000)
            ).alias("lag_ms"),
        )
        .distinct()
        .groupBy(*group_keys, "lag_ms")
        .agg(F.count("*").alias("occurrences"))
    )
    lag = F.col("lag_ms")
    occurrences = F.col("occurrences")
    totals = lag_counts.groupBy(*group_keys).agg(
        F.sum(occurrences).alias("message_count"),
        F.sum(F.when(lag > late_ms, occurrences).otherwise(0)).alias("late_count"),
        F.sum(F.when(lag < 0, occurrences).otherwise(0)).alias("future_count"),
    )
    percentiles = {"p50_ms": 50, "p99_ms": 99, "max_ms": 100}
    return totals.join(
        compute_exact_percentiles(
            lag_counts, keys=group_keys, value="lag_ms", percents=percentiles
        ),
        list(group_keys),
    )


def get_activity_spans(
    messages: DataFrame, silence_seconds: int = SILENCE_SECONDS
) -> DataFrame:
    """Return each partition's activity span (first to last arrival) per time bucket of ``silence_seconds``.

    A gap within a bucket cannot exceed the threshold, so :func:`merge_activity_spans` only needs these aggregates.
    """
    buckets = messages.groupBy(
        "partition_id", bucket_index("broker_ts", silence_seconds).alias("cell")
    )
    return buckets.agg(
        F.min("broker_ts").alias("active_from"), F.max("broker_ts").alias("silent_from")
    ).drop("cell")


def merge_activity_spans(
    spans: DataFrame, silence_seconds: int = SILENCE_SECONDS
) -> DataFrame:
    """Merge activity spans and set ``is_silence`` on those followed by a gap longer than ``silence_seconds``.

    ``resumed_ts`` is the start of the next span. It is null for a partition's last span, whose gap is
    measured up to the latest arrival across all partitions.
    """
    merged_spans = merge_spans(
        spans,
        keys=["partition_id"],
        start="active_from",
        end="silent_from",
        gap_seconds=silence_seconds,
        totals={},
    )
    gaps = merged_spans.withColumn(
        "resumed_ts",
        F.lead("active_from").over(
            Window.partitionBy("partition_id").orderBy("active_from")
        ),
    )
    gap_end = F.coalesce("resumed_ts", spans.agg(F.max("silent_from")).scalar())
    gap_micros = F.unix_micros(gap_end) - F.unix_micros("silent_from")
    return gaps.withColumn(
        "is_silence", gap_micros > silence_seconds * MICROS_PER_SECOND
    )


def count_parser_outcomes(messages: DataFrame) -> DataFrame:
    """Count messages, the log lines they represent and failed GET requests per arrival day and parser outcome."""
    copies = F.col("copies")
    is_failed_get = (
        log_lines.parse_get_request_status(F.col("line")) >= MIN_ERROR_STATUS
    )
    return (
        classify_messages(messages)
        .groupBy(to_utc_date("broker_ts").alias("arrival_day"), "outcome")
        .agg(
            F.count("*").alias("row_count"),
            F.sum(copies).alias("line_count"),
            F.sum(F.when(is_failed_get, copies).otherwise(0)).alias("get_error_count"),
        )
    )


def get_delivered_lines(messages: DataFrame, *columns: str) -> DataFrame:
    """Decode and deduplicate messages with a non-null payload.

    Return the message key, the given columns and ``line`` with its line ending stripped.
    """
    line = log_lines.strip_line_ending(log_lines.decode_payload(F.col("payload")))
    return (
        drop_nulls(messages, "payload")
        .select(*MESSAGE_KEY, *columns, line.alias("line"))
        .distinct()
    )


def find_host_faults(
    archive: DataFrame,
    messages: DataFrame,
    *,
    min_messages: int = 5,
    late_seconds: int = 10,
) -> DataFrame:
    """Find runs of consecutive messages per host whose delivery lag is negative or exceeds ``late_seconds``.

    A message is attributed to a host only if no other host has the same line in the archive. A ``stalled`` host
    flushes its backlog at once, so arrival times vary less than lags; a ``wrong_clock`` produces a steady lag.
    """
    host = F.substring_index("file_name", "/", 1)
    order_columns = ("log_ts", *MESSAGE_KEY)
    line_hosts = archive.groupBy("line").agg(
        F.min(host).alias("host"), F.max(host).alias("last_host")
    )
    host_messages = skew_safe_join(
        get_delivered_lines(messages, "broker_ts"),
        line_hosts.filter("host = last_host"),
        ["line"],
    )
    lag = (F.unix_micros("broker_ts") - F.unix_micros("log_ts")).alias("lag")
    host_lags = parse_requests(host_messages, timed=True).select(
        "host", *order_columns, "broker_ts", lag
    )

    is_on_time = F.col("lag").between(0, late_seconds * MICROS_PER_SECOND)
    blocks = with_balanced_blocks(
        materialize(host_lags), ["host", *order_columns], "block"
    )
    last_on_time = F.when(is_on_time, F.struct(*order_columns))
    runs = with_preceding_aggregate(
        blocks,
        "run",
        F.max,
        last_on_time,
        keys=["host"],
        order=order_columns,
        block=F.col("block"),
    )
    arrival_range = F.unix_micros(F.max("broker_ts")) - F.unix_micros(
        F.min("broker_ts")
    )
    faults = (
        runs.filter(~is_on_time)
        .groupBy("host", "run")
        .agg(
            F.min("log_ts").alias("fault_start"),
            F.max("log_ts").alias("fault_end"),
            F.count("*").alias("message_count"),
            F.call_function(
                "div", floor_to_multiple(F.min("lag"), 1_000), F.lit(1_000)
            ).alias("min_lag_ms"),
            F.call_function(
                "div", floor_to_multiple(F.max("lag"), 1_000), F.lit(1_000)
            ).alias("max_lag_ms"),
            F.when(arrival_range < F.max("lag") - F.min("lag"), "stalled")
            .otherwise("wrong_clock")
            .alias("cause"),
        )
    )
    return faults.filter(F.col("message_count") >= min_messages).drop("run")


def reconcile(archive: DataFrame, messages: DataFrame) -> DataFrame:
    """Return lines whose counts differ between the archive and the topic. Redelivered messages count once."""
    all_lines = archive.select("line", F.lit(True).alias("archived")).unionByName(
        get_delivered_lines(messages).select("line", F.lit(False).alias("archived"))
    )
    counts = all_lines.groupBy("line").agg(
        F.count_if("archived").alias("archive_count"),
        F.count_if(~F.col("archived")).alias("topic_count"),
    )
    archive_count = F.col("archive_count")
    topic_count = F.col("topic_count")
    mismatch_type = (
        F.when(topic_count == 0, "archive_only")
        .when(archive_count == 0, "topic_only")
        .otherwise("count_differs")
    )
    return counts.filter(archive_count != topic_count).withColumn(
        "verdict", mismatch_type
    )
