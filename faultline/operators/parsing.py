"""Parse payloads and raw log lines into typed requests. All operators support batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions import log_lines
from faultline.functions.http import MIN_ERROR_STATUS
from faultline.operators.selection import drop_nulls
from faultline.session import SHUFFLE_PARTITIONS_KEY

# Maximum number of copies of a row that a task generates in a single explode.
COPIES_PER_CHUNK = 100_000

_LINE = "line"


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Decode ``payload`` into a ``line`` string column. Invalid bytes become U+FFFD; a null payload stays null."""
    return messages.withColumn(_LINE, log_lines.decode_payload(F.col("payload")))


def with_get_status(lines: DataFrame) -> DataFrame:
    """Add the ``status`` of each HTTP/1.1 GET request, or 0 for other lines. Supports short and combined formats."""
    return lines.withColumn("status", log_lines.parse_get_request_status(F.col(_LINE)))


def unwrap_repeats(lines: DataFrame, *, minus_one: bool = False) -> DataFrame:
    """Replace each repeat marker with the line it wraps, and add the repeat count as ``copies``.

    ``minus_one`` interprets "repeated N times" as N - 1 copies (minimum 1), for loggers whose count
    includes a line that they have already written.
    """
    raw_line = F.col("_raw")
    copies = F.when(
        F.col(_LINE) != raw_line, log_lines.repeat_count(raw_line)
    ).otherwise(1)
    if minus_one:
        copies = F.greatest(copies - 1, F.lit(1))
    unwrapped = _with_pushdown_barrier(
        lines.withColumnRenamed(_LINE, "_raw"),
        _LINE,
        log_lines.unwrap_repeat_marker(raw_line),
    )
    return unwrapped.withColumn("copies", copies).drop("_raw")


def expand_markers(lines: DataFrame) -> DataFrame:
    """Expand a batch DataFrame's repeat markers to one row per copy. Only lines with marker text are unwrapped twice."""
    markers = lines.filter(F.col(_LINE).contains(log_lines.REPEAT_MARKER_TEXT))
    return expand_copies(unwrap_repeats(lines), unwrap_repeats(markers))


def expand_copies(rows: DataFrame, repeated_rows: DataFrame | None = None) -> DataFrame:
    """Explode each row of a batch DataFrame into ``copies`` rows, numbered by a 1-based ``copy_no``.

    One marker can expand to two billion rows, so large counts are split into chunks and repartitioned;
    other rows are not shuffled. This requires a second scan of ``rows``, or of ``repeated_rows`` if given:
    a subset that is cheaper to compute and must contain every row with more than one copy.
    """
    copies = F.col("copies")
    chunk_start = F.col("_first")
    single_chunk_rows = rows.filter(copies <= COPIES_PER_CHUNK).withColumn(
        "_first", F.lit(1)
    )
    exploded_starts = F.explode(F.sequence(F.lit(1), copies, F.lit(COPIES_PER_CHUNK)))
    multi_chunk_rows = (
        (rows if repeated_rows is None else repeated_rows)
        .filter(copies > COPIES_PER_CHUNK)
        .withColumn("_first", exploded_starts)
    )
    chunks = single_chunk_rows.unionByName(
        multi_chunk_rows.repartition(
            int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
        )
    )
    chunk_end = chunk_start + F.least(copies - chunk_start, F.lit(COPIES_PER_CHUNK - 1))
    return chunks.withColumn(
        "copy_no", F.explode(F.sequence(chunk_start, chunk_end))
    ).drop("_first")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the combined log format fields to every line.

    Non-matching lines are kept, with an empty ip and url, status 0 and nulls in the other fields.
    """
    line = F.col(_LINE)
    fields = log_lines.parse_combined_fields(F.col("_fitting"))
    for name, default in (("ip", ""), ("url", ""), ("status", 0)):
        fields[name] = F.coalesce(fields[name], F.lit(default))
    return (
        lines.withColumn("_fitting", F.when(log_lines.is_combined(line), line))
        .withColumns(fields)
        .drop("_fitting")
    )


def parse_requests(
    lines: DataFrame,
    *,
    min_status: int = 0,
    timed: bool = False,
    minus_one: bool = False,
) -> DataFrame:
    """Parse combined-format lines, including those in repeat markers, into request fields and ``copies``.

    A cheap prefilter drops lines below ``min_status`` before the full format check.
    ``timed`` keeps only requests with a valid timestamp.
    """
    if not 0 <= min_status <= 999:
        raise ValueError("the status in a line has three digits")
    line = F.col(_LINE)
    predicate = log_lines.is_combined(line)
    if min_status:
        predicate = (
            log_lines.extract_status_digits(line) >= f"{min_status:03d}"
        ) & predicate
    requests = (
        unwrap_repeats(lines, minus_one=minus_one)
        .filter(predicate)
        .withColumns(log_lines.parse_combined_fields(line))
    )
    return drop_nulls(with_event_time(requests), "log_ts") if timed else requests


def with_event_time(requests: DataFrame) -> DataFrame:
    """Evaluate ``log_ts`` once so that downstream filters do not parse it again."""
    return _with_pushdown_barrier(requests, "log_ts", F.col("log_ts"))


def parse_topic_requests(messages: DataFrame, *, timed: bool = False) -> DataFrame:
    """Parse requests from topic messages, preserving the message columns."""
    return parse_requests(decode_payloads(messages), timed=timed)


def parse_topic_errors(
    messages: DataFrame, *, timed: bool = False, minus_one: bool = False
) -> DataFrame:
    """Parse failed requests from topic messages, preserving the message columns."""
    return parse_requests(
        decode_payloads(messages),
        min_status=MIN_ERROR_STATUS,
        timed=timed,
        minus_one=minus_one,
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Decode and unwrap every topic message, adding ``copies`` and the fields from :func:`parse_lines`."""
    return parse_lines(unwrap_repeats(decode_payloads(messages)))


def parse_any_format(lines: DataFrame) -> DataFrame:
    """Replace each line with its parsed fields and an ``is_request`` flag for whether it matches either log format.

    Unlike :func:`parse_requests`, this accepts IPv6, hostnames, usernames and leading whitespace. Non-matching lines
    get null fields and are preserved verbatim in ``leftover``, with repeat markers still wrapped.
    """
    line = F.col(_LINE)
    matched_line = F.col("_fitting")
    unwrapped = unwrap_repeats(lines.withColumn("leftover", line))
    matched = _with_pushdown_barrier(
        unwrapped, "_fitting", F.when(line.rlike(log_lines.REQUEST_LINE_PATTERN), line)
    )
    outcome_columns = {
        "is_request": matched_line.isNotNull(),
        "leftover": F.when(matched_line.isNull(), F.col("leftover")),
    }
    return matched.withColumns(
        {**log_lines.parse_request_fields(matched_line), **outcome_columns}
    ).drop(_LINE, "_fitting")


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add the unwrapped ``line``, its ``copies``, any parsed fields and the parse ``outcome``.

    The outcome is the first match among null_payload, blank, parsed, bad_time, short, unparsed_marker
    and other.
    """
    line = F.col(_LINE)
    decoded = decode_payloads(messages).withColumn(
        "_was_marker", log_lines.is_repeat_marker(line)
    )
    outcome = (
        F.when(line.isNull(), "null_payload")
        .when(F.trim(line) == "", "blank")
        .when(F.col("log_ts").isNotNull(), "parsed")
        .when(F.col("method").isNotNull(), "bad_time")
        .when(log_lines.is_short(line), "short")
        .when(F.col("_was_marker"), "unparsed_marker")
        .otherwise("other")
    )
    return (
        parse_lines(unwrap_repeats(decoded))
        .withColumn("outcome", outcome)
        .drop("_was_marker")
    )


def _with_pushdown_barrier(
    rows: DataFrame, column_name: str, expression: Column
) -> DataFrame:
    """Add an expensive column behind a predicate pushdown barrier so downstream filters do not recompute it.

    Spark inlines a column's expression into each filter it pushes down, but cannot push those through a generator.
    """
    return rows.withColumn(column_name, F.explode(F.array(expression)))
