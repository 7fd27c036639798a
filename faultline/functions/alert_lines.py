"""Formatting and parsing of the single-line alert messages shown to operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultline.functions.clock import parse_utc_timestamp, format_utc_timestamp

# Alert message template (window start, error count, URL, client IP) and the regex that matches it.
ALERT_TEMPLATE = "[%s] ALERTE: %d erreurs pour %s par %s"
ALERT_LINE_PATTERN = (
    r"^\[[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\] "
    r"ALERTE: [0-9]{1,18} erreurs pour \S+ par [0-9]+(?:\.[0-9]+){3}\z"
)


def alert_line(template: str = ALERT_TEMPLATE) -> Column:
    """Format an alert message from the window_start, error_count, url and ip columns. The timestamp is in UTC."""
    return F.format_string(
        template, format_utc_timestamp("window_start"), "error_count", "url", "ip"
    )


def parse_alert_time(line: Column) -> Column:
    """Parse an alert line's window start; null if the line is truncated, has an invalid date or is not an alert."""
    return F.when(
        line.rlike(ALERT_LINE_PATTERN), parse_utc_timestamp(line.substr(2, 19))
    )


def parse_alert_fields(line: Column) -> dict[str, Column]:
    """Parse an alert line into typed columns. Assumes :func:`parse_alert_time` is not null for the line."""
    error_count, url, ip = (
        F.get(F.split(line, " "), position) for position in (3, 6, 8)
    )
    return {
        "window_start": parse_alert_time(line),
        "url": url,
        "ip": ip,
        "error_count": error_count.try_cast("long"),
    }
