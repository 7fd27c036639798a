"""Parsing and formatting of access-log lines.

Each line is validated against its regex once and then split on delimiters. This is about three times
as fast as one regex pass per field, and Spark prunes the field extractions that a query does not use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultline.functions.clock import format_utc_timestamp

# Log line formats, as Java regular expressions.
SHORT_LINE_PATTERN = (
    r'^[0-9]+(?:\.[0-9]+){3} - - \[[^\]]+\] "\w+ \S+ HTTP/[0-9.]+" [0-9]{3}\z'
)
COMBINED_LINE_PATTERN = r'^[0-9]+(?:\.[0-9]+){3} - - \[[^\]]+\] "\w+ \S+ HTTP/[0-9.]+" [0-9]{3} \S+ "[^"]*" "[^"]*"'
REQUEST_LINE_PATTERN = (
    r'^ *\S+ - \S+ \[[^\]]+\] "\w+ \S+ HTTP/[0-9.]+" [0-9]{3}(?: |\z)'
)
GET_STATUS_PATTERN = r'"GET [^\r\n]* HTTP/1\.1" ([0-9]{3})'
REPEAT_MARKER_PATTERN = r"^([^\r\n]+) message repeated ([0-9]+) times: \[ ([^\r\n]+)\]"
REPEAT_MARKER_TEXT = "message repeated"

# Log line timestamp, such as 07/Apr/2025:09:05:01 +0200.
LINE_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
LINE_TIME_PATTERN = r"^[0-9]{2}/[A-Z][a-z]{2}/(?!0000)[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z"
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

DEFAULT_HTTP_VERSION = "1.1"


def decode_payload(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing each maximal invalid sequence with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def strip_line_ending(text: Column) -> Column:
    """Strip trailing CR and LF characters."""
    return F.rtrim(text, F.lit("\r\n"))


def replace_line_breaks(text: Column) -> Column:
    """Replace each CR and LF with a space."""
    return F.replace(F.replace(text, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def is_combined(line: Column) -> Column:
    """Check whether a line starts with a combined-format entry: an IPv4 request with size, referrer and user agent."""
    return line.rlike(COMBINED_LINE_PATTERN)


def is_short(line: Column) -> Column:
    """Check whether a line is in short format: an IPv4 request that ends at the status code."""
    return line.rlike(SHORT_LINE_PATTERN)


def parse_get_request_status(line: Column) -> Column:
    """Return the status code of the line's HTTP/1.1 GET request, or 0 if there is none."""
    digits = F.regexp_extract(line, GET_STATUS_PATTERN, 1)
    return F.concat_ws("", F.lit("0"), digits).cast("int")


def is_repeat_marker(line: Column) -> Column:
    """Check whether a line is a syslog "message repeated N times" marker."""
    return line.contains(REPEAT_MARKER_TEXT) & line.rlike(REPEAT_MARKER_PATTERN)


def repeat_count(line: Column) -> Column:
    """Return a line's occurrence count: the repeat marker's count if it is a positive 32-bit integer, otherwise 1."""
    parsed_count = F.when(
        is_repeat_marker(line),
        F.regexp_extract(line, REPEAT_MARKER_PATTERN, 2).try_cast("int"),
    )
    return F.greatest(parsed_count, F.lit(1))


def unwrap_repeat_marker(line: Column) -> Column:
    """Reconstruct the original log line from a repeat marker. Other lines are unchanged."""
    prefix, body = (
        F.regexp_extract(line, REPEAT_MARKER_PATTERN, group) for group in (1, 3)
    )
    return F.when(is_repeat_marker(line), F.concat_ws(" ", prefix, body)).otherwise(
        line
    )


def format_repeat_marker(line: Column, count: Column) -> Column:
    """Format a repeat marker for ``count`` occurrences of a short- or combined-format line."""
    prefix = F.substring_index(line, "]", 1)
    body = _substring_after(line, prefix, "] ")
    return F.concat(
        prefix,
        F.lit(f"] {REPEAT_MARKER_TEXT} "),
        count.cast("string"),
        F.lit(" times: [ "),
        body,
        F.lit("]"),
    )


def extract_status_digits(line: Column) -> Column:
    """Extract the three-digit status from a short- or combined-format line. Other lines yield arbitrary text."""
    return _extract_word(_extract_request_part(line), 4)


def parse_combined_fields(line: Column) -> dict[str, Column]:
    """Parse a log line into typed columns. Assumes the line satisfies :func:`is_combined`."""
    request = _extract_request_part(line)
    size = _extract_word(request, 5)
    quoted_fields = _substring_after(request, F.substring_index(request, " ", 5), ' "')
    return {
        "ip": _extract_word(line, 1),
        "log_ts": _parse_line_time(line),
        "method": _extract_word(request, 1),
        "url": _extract_word(request, 2),
        "http_version": F.btrim(_extract_word(request, 3), F.lit('HTP/"')),
        "status": extract_status_digits(line).try_cast("int"),
        "size_bytes": F.when(size.rlike(r"^[0-9]{1,18}\z"), size.cast("long")),
        "referrer": F.substring_index(quoted_fields, '"', 1),
        "user_agent": F.substring_index(
            F.substring_index(quoted_fields, '"', 3), '"', -1
        ),
    }


def parse_request_fields(line: Column) -> dict[str, Column]:
    """Parse a log line into typed columns. Assumes the line matches :data:`REQUEST_LINE_PATTERN`."""
    trimmed_line = F.ltrim(line)
    timestamp_and_request = _substring_after(
        trimmed_line, F.substring_index(trimmed_line, " ", 3), " "
    )
    request = _extract_request_part(timestamp_and_request)
    return {
        "client": _extract_word(trimmed_line, 1),
        "user_name": F.nullif(_extract_word(trimmed_line, 3), F.lit("-")),
        "log_ts": _parse_line_time(timestamp_and_request),
        "method": _extract_word(request, 1),
        "url": _extract_word(request, 2),
        "status": _extract_word(request, 4).try_cast("int"),
    }


def format_short_line() -> Column:
    """Build a short-format log line from the ip, log_ts, method, url, http_version and status columns."""
    return replace_line_breaks(F.concat(*_build_short_line_parts()))


def format_combined_line() -> Column:
    """Build a combined-format log line from a request row. Null optional fields are written as a hyphen."""
    size, referrer, user_agent = (
        F.coalesce(F.col(name).cast("string"), F.lit("-"))
        for name in ("size_bytes", "referrer", "user_agent")
    )
    suffix_parts = (
        F.lit(" "),
        size,
        F.lit(' "'),
        referrer,
        F.lit('" "'),
        user_agent,
        F.lit('"'),
    )
    return replace_line_breaks(F.concat(*_build_short_line_parts(), *suffix_parts))


def _build_short_line_parts() -> list[Column]:
    version = F.coalesce("http_version", F.lit(DEFAULT_HTTP_VERSION))
    request = F.concat_ws(" ", "method", "url", F.concat(F.lit("HTTP/"), version))
    timestamp_str = _format_line_time(F.col("log_ts"))
    return [
        F.col("ip"),
        F.lit(" - - ["),
        timestamp_str,
        F.lit('] "'),
        request,
        F.lit('" '),
        F.col("status").cast("string"),
    ]


def _format_line_time(time: Column) -> Column:
    timestamp_str = format_utc_timestamp(time)
    month = F.elt(timestamp_str.substr(-14, 2).cast("int"), *map(F.lit, MONTHS))
    date = F.concat_ws(
        "/",
        timestamp_str.substr(-11, 2),
        month,
        F.substring_index(timestamp_str, "-", 1),
    )
    return F.concat(date, F.lit(":"), timestamp_str.substr(-8, 8), F.lit(" +0000"))


def _parse_line_time(line: Column) -> Column:
    timestamp_str = _substring_after(
        F.substring_index(line, "]", 1), F.substring_index(line, "[", 1), "["
    )
    return F.when(
        timestamp_str.rlike(LINE_TIME_PATTERN),
        F.try_to_timestamp(timestamp_str, F.lit(LINE_TIME_FORMAT)),
    )


def _extract_request_part(line: Column) -> Column:
    """Return the part of the line starting at the HTTP method."""
    return _substring_after(line, F.substring_index(line, "]", 1), '] "')


def _extract_word(text: Column, position: int) -> Column:
    prefix = F.substring_index(text, " ", position)
    return prefix if position == 1 else F.substring_index(prefix, " ", -1)


def _substring_after(text: Column, prefix: Column, separator: str) -> Column:
    """Return the text after ``prefix`` and ``separator``. Slicing by byte offset avoids scanning every character."""
    return F.substr(
        text.cast("binary"), F.octet_length(prefix) + len(separator) + 1
    ).cast("string")
