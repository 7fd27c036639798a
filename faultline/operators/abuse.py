"""Rule-based detection of brute-force sign-ins, request floods and path scanning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from faultline.functions.clock import HOUR, MICROS_PER_SECOND, MINUTE, bucket_start
from faultline.functions.http import is_denied, is_not_found, is_success, extract_path
from faultline.functions.ratios import is_ratio_at_least
from faultline.operators.ordered import with_bounded_window
from faultline.operators.scaling import materialize, skew_safe_join
from faultline.operators.selection import (
    drop_nulls,
    deduplicate_requests,
    with_default_copies,
)
from faultline.operators.token_bucket import TokenBucket


def find_brute_force_signins(
    requests: DataFrame,
    signin_path: str,
    *,
    lookback_seconds: int = 10 * MINUTE,
    min_denials: int = 5,
) -> DataFrame:
    """Return successful sign-ins that follow at least ``min_denials`` denied attempts from the same client.

    Attempts are aggregated by client and timestamp, and the lookback count is a difference of running totals, so
    its cost does not depend on the number of attempts in the window.
    """
    signins = drop_nulls(requests, "ip", "log_ts").filter(
        (F.col("method") == "POST")
        & (extract_path() == signin_path)
        & (is_denied() | is_success())
    )
    attempts = materialize(
        deduplicate_requests(signins, "ip", "log_ts", is_denied().alias("denied"))
    )
    denials_by_ts = attempts.groupBy("ip", "log_ts").agg(
        F.count_if("denied").alias("denials")
    )
    lookback_micros = lookback_seconds * MICROS_PER_SECOND

    def build_denial_columns(window: WindowSpec) -> dict[str, Column]:
        cumulative = window.rangeBetween(Window.unboundedPreceding, 0)
        before_lookback = window.rangeBetween(
            Window.unboundedPreceding, -lookback_micros - 1
        )
        following = window.orderBy(F.desc("log_ts")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        denied_ts = F.when(F.col("denials") > 0, F.col("log_ts"))
        return {
            "next_denied_ts": F.min(denied_ts).over(following),
            "denied_count": F.sum("denials").over(cumulative)
            - F.coalesce(F.sum("denials").over(before_lookback), F.lit(0)),
            "first_denied_ts": F.coalesce(
                F.max("next_denied_ts").over(before_lookback),
                F.min(denied_ts).over(cumulative),
            ),
        }

    rolling_counts = with_bounded_window(
        denials_by_ts,
        build_denial_columns,
        keys=["ip"],
        position=F.unix_micros("log_ts"),
        block_size=max(HOUR * MICROS_PER_SECOND, lookback_micros),
        before=lookback_micros,
    )
    suspicious = rolling_counts.filter(
        F.col("denied_count") >= max(min_denials, 1)
    ).drop("denials", "next_denied_ts")
    return skew_safe_join(
        attempts.filter(~F.col("denied")).drop("denied"), suspicious, ["ip", "log_ts"]
    )


def find_floods(
    requests: DataFrame, *, burst: int = 10, per_second: int = 2
) -> DataFrame:
    """Return clients that a token-bucket rate limit would throttle, with their rejection count and time range."""
    request_counts = materialize(
        deduplicate_requests(
            drop_nulls(requests, "ip", "log_ts"),
            "ip",
            F.unix_seconds("log_ts").alias("tick"),
        )
        .groupBy("ip", "tick")
        .agg(F.count("*").alias("wanted"))
    )
    refusals = TokenBucket(capacity=burst, refill=per_second).serve(
        request_counts, ["ip"], refusals_only=True
    )
    throttled_clients = refusals.groupBy("ip").agg(
        F.sum(F.col("wanted") - F.col("granted")).alias("refused_count"),
        F.timestamp_seconds(F.min("tick")).alias("first_refused_ts"),
        F.timestamp_seconds(F.max("tick")).alias("last_refused_ts"),
    )
    return (
        request_counts.groupBy("ip")
        .agg(F.sum("wanted").alias("request_count"))
        .join(throttled_clients, "ip")
    )


def find_path_scans(
    requests: DataFrame,
    *,
    window_seconds: int = 10 * MINUTE,
    min_paths: int = 10,
    min_not_found_share: float = 0.5,
) -> DataFrame:
    """Return windows in which a client requested many distinct missing paths and had a high not-found rate."""
    per_path = (
        with_default_copies(drop_nulls(requests, "log_ts"))
        .groupBy(
            "ip",
            bucket_start("log_ts", window_seconds).alias("window_start"),
            F.when(is_not_found(), extract_path()).alias("missing"),
        )
        .agg(F.sum("copies").alias("requests"))
    )
    per_window = per_path.groupBy("ip", "window_start").agg(
        F.sum("requests").alias("request_count"),
        F.sum(F.when(F.col("missing").isNotNull(), F.col("requests"))).alias(
            "not_found_count"
        ),
        F.count("missing").alias("missing_paths"),
        F.min("missing").alias("example_path"),
    )
    return per_window.filter(
        (F.col("missing_paths") >= min_paths)
        & is_ratio_at_least("not_found_count", "request_count", min_not_found_share)
    )
