"""Table-driven alert rules, each with its own key, window, threshold, statuses and URL prefix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.clock import bucket_start
from faultline.functions.http import is_error
from faultline.operators.scaling import skew_safe_join
from faultline.operators.selection import drop_nulls

KEY_CHOICES = ("url", "ip", "url_ip")

# Sentinel status code for "any error". It is outside the 32-bit range, so it cannot collide with a real code.
_ANY_ERROR_STATUS = 2**40


def find_invalid_rules(rules: DataFrame) -> DataFrame:
    """Return the enabled rules that fail validation, with their error messages in ``problems``."""
    validation_results = rules.filter("is_enabled").select(
        "rule_id", "rule_name", _validation_errors().alias("problems")
    )
    return validation_results.filter(F.col("problems") != "")


def evaluate_rules(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the alerts for all enabled, valid rules in one pass over the requests.

    The status code is the join key, so each request is matched only with the rules that apply to its status.
    """
    rule_codes = F.coalesce(
        F.array_distinct(F.col("status_codes").cast("array<long>")),
        F.array(F.lit(_ANY_ERROR_STATUS)),
    )
    active_rules = rules.filter(
        F.col("is_enabled") & (_validation_errors() == "")
    ).select(
        "rule_id",
        "keyed_by",
        "window_seconds",
        "threshold",
        "url_prefix",
        F.explode(rule_codes).alias("code"),
    )
    status = F.col("status").cast("long")
    request_codes = F.when(
        is_error(), F.array(status, F.lit(_ANY_ERROR_STATUS))
    ).otherwise(F.array(status))
    valid_requests = drop_nulls(requests, "log_ts", "url", "ip", "status")
    keyed_requests = valid_requests.select(
        "log_ts", "url", "ip", F.explode(request_codes).alias("code")
    )
    matches = skew_safe_join(
        keyed_requests, drop_nulls(active_rules, "code"), ["code"]
    ).filter(F.col("url").startswith(F.coalesce("url_prefix", F.lit(""))))
    counts = matches.groupBy(
        "rule_id",
        bucket_start("log_ts", F.greatest("window_seconds", F.lit(1))).alias(
            "window_start"
        ),
        F.when(F.col("keyed_by") != "ip", F.col("url")).alias("url"),
        F.when(F.col("keyed_by") != "url", F.col("ip")).alias("ip"),
        "threshold",
    ).agg(F.count("*").alias("error_count"))
    return counts.filter(F.col("error_count") > F.col("threshold")).drop("threshold")


def _validation_errors() -> Column:
    checks = {
        f"keyed_by must be one of {', '.join(KEY_CHOICES)}": F.col("keyed_by").isin(
            *KEY_CHOICES
        ),
        "window_seconds must be positive": F.col("window_seconds") > 0,
        "threshold must be 0 or more": F.col("threshold") >= 0,
    }
    return F.concat_ws(
        "; ",
        *(
            F.when(is_valid, None).otherwise(F.lit(message))
            for message, is_valid in checks.items()
        ),
    )
