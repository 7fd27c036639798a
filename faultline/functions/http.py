"""HTTP status predicates and URL parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_ERROR_STATUS = 400
MIN_SERVER_ERROR_STATUS = 500
NOT_FOUND_STATUS = 404
DENIED_STATUSES = (401, 403)


def is_error(status_col: str = "status") -> Column:
    """Check for status 400 or higher. There is no upper bound: unknown high status codes also count as errors."""
    return F.col(status_col) >= MIN_ERROR_STATUS


def is_server_error(status_col: str = "status") -> Column:
    """Check for status 500 or higher."""
    return F.col(status_col) >= MIN_SERVER_ERROR_STATUS


def is_not_found(status_col: str = "status") -> Column:
    """Check for status 404."""
    return F.col(status_col) == NOT_FOUND_STATUS


def is_denied(status_col: str = "status") -> Column:
    """Check for status 401 or 403."""
    return F.col(status_col).isin(*DENIED_STATUSES)


def is_success(status_col: str = "status") -> Column:
    """Check for status 200 to 399, meaning the request was served or redirected."""
    return F.col(status_col).between(200, MIN_ERROR_STATUS - 1)


def extract_path(url: Column | str = "url") -> Column:
    """Return the URL without its query string. The result is not URL-decoded."""
    return F.substring_index(url, "?", 1)


def extract_route(url: Column | str = "url") -> Column:
    """Return the URL path with every all-digit segment replaced by ``:id``."""
    return F.regexp_replace(extract_path(url), r"(?<![^/])[0-9]+(?![^/])", ":id")
