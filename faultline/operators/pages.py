"""Page health analysis: newly failing paths, error spikes, outages, broken links and error attribution."""

from __future__ import annotations

import itertools
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from faultline.functions.clock import (
    DAY,
    HOUR,
    bucket_index,
    bucket_start,
    floor_to_multiple,
    to_utc_date,
)
from faultline.functions.http import (
    is_error,
    is_not_found,
    is_server_error,
    extract_path,
)
from faultline.functions.ratios import (
    is_ratio_at_least,
    is_ratio_at_most,
    to_wide_decimal,
)
from faultline.operators.alerts import WINDOW_SECONDS
from faultline.operators.frequency import count_requests, sum_columns
from faultline.operators.ordered import with_bounded_window, with_preceding_aggregate
from faultline.operators.scaling import (
    materialize,
    skew_safe_join,
    with_balanced_blocks,
)
from faultline.operators.selection import (
    filter_errors,
    drop_nulls,
    deduplicate_requests,
)

CAUSE_ATTRIBUTES = ("method", "path", "http_version", "user_agent")


def find_newly_failing_paths(
    requests: DataFrame,
    *,
    min_errors: int = 2,
    min_error_share: float = 0.5,
    min_earlier_requests: int = 5,
    max_earlier_error_share: float = 0.1,
) -> DataFrame:
    """Find days on which a previously healthy path had a high error rate, with its most frequent error status."""
    valid_requests = drop_nulls(requests, "log_ts", "url", "status")
    status_counts = count_requests(
        valid_requests,
        extract_path().alias("path"),
        to_utc_date("log_ts").alias("log_day"),
        "status",
    )
    daily_counts = status_counts.groupBy("path", "log_day").agg(
        *sum_columns("request_count", "error_count"),
        F.min_by("status", F.struct(-F.col("error_count"), "status")).alias(
            "top_status"
        ),
    )
    # The data is already aggregated to one row per path and day, so window partitions stay small.
    history_window = (
        Window.partitionBy("path")
        .orderBy("log_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_with_history = daily_counts.select(
        "path",
        "log_day",
        "request_count",
        "error_count",
        F.sum("request_count").over(history_window).alias("earlier_requests"),
        F.sum("error_count").over(history_window).alias("earlier_errors"),
        "top_status",
    )
    return daily_with_history.filter(
        (F.col("error_count") >= min_errors)
        & is_ratio_at_least("error_count", "request_count", min_error_share)
        & (F.col("earlier_requests") >= min_earlier_requests)
        & is_ratio_at_most(
            "earlier_errors", "earlier_requests", max_earlier_error_share
        )
    )


def find_error_spikes(
    requests: DataFrame,
    *,
    baseline_hours: int = 24,
    deviations: int = 3,
    min_errors: int = 5,
) -> DataFrame:
    """Find hours when a path's error count is more than ``deviations`` standard deviations above its rolling mean.

    Hours without errors count as 0 in the baseline. The comparison uses integer arithmetic to avoid rounding errors.
    """
    errors = filter_errors(requests, "log_ts", "url").withColumn(
        "hour", bucket_index("log_ts", HOUR)
    )
    hourly = materialize(
        errors.groupBy(extract_path().alias("path"), "hour").agg(
            F.count("*").alias("error_count")
        )
    )
    first_eligible_hour = hourly.agg(F.min("hour")).scalar() + baseline_hours
    error_count = to_wide_decimal("error_count")

    def build_baseline_sums(window: WindowSpec) -> dict[str, Column]:
        frame = window.rangeBetween(-baseline_hours, -1)
        terms = {"total": error_count, "squares": error_count * error_count}
        return {
            name: F.coalesce(F.sum(term).over(frame), F.lit(0))
            for name, term in terms.items()
        }

    hourly = with_bounded_window(
        hourly,
        build_baseline_sums,
        keys=["path"],
        position=F.col("hour"),
        block_size=30 * baseline_hours,
        before=baseline_hours,
    )
    # The excess over the mean is scaled by baseline_hours, and the variance by baseline_hours squared.
    scaled_excess = error_count * baseline_hours - F.col("total")
    scaled_variance = F.col("squares") * baseline_hours - F.col("total") * F.col(
        "total"
    )
    spikes = hourly.filter(
        (F.col("hour") >= first_eligible_hour)
        & (F.col("error_count") >= min_errors)
        & (scaled_excess > 0)
        & (scaled_excess * scaled_excess > scaled_variance * deviations**2)
    )
    return spikes.select(
        "path",
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
        "error_count",
        (F.col("total").cast("double") / baseline_hours).alias("baseline_mean"),
        (F.sqrt(scaled_variance.cast("double")) / baseline_hours).alias("baseline_sd"),
    )


def find_outages(requests: DataFrame, *, min_failures: int = 5) -> DataFrame:
    """Find runs of consecutive server errors per path, ordered by time and request_id, with their recovery times.

    This is a gaps-and-islands problem: each run is keyed by the next request that is not a server error.
    """
    order_columns = ("log_ts", "request_id")
    events = deduplicate_requests(
        drop_nulls(requests, "log_ts", "url", "status"),
        extract_path().alias("path"),
        "log_ts",
        is_server_error().alias("failed"),
        F.when(is_server_error(), F.col("ip")).alias("ip"),
    )
    events = with_preceding_aggregate(
        with_balanced_blocks(events, ["path", *order_columns], "block"),
        "ended_by",
        F.min,
        F.when(~F.col("failed"), F.struct(*order_columns)),
        keys=["path"],
        order=order_columns,
        block=F.col("block"),
        reverse=True,
    )
    failure_runs = (
        events.filter("failed")
        .groupBy(
            "path",
            F.col("ended_by.log_ts").alias("recovered_ts"),
            F.col("ended_by.request_id").alias("ender"),
        )
        .agg(
            F.min_by("request_id", F.struct(*order_columns)).alias("first_request_id"),
            F.min("log_ts").alias("outage_start"),
            F.max("log_ts").alias("last_failure"),
            F.count("*").alias("failed_count"),
            F.count_distinct("ip").alias("client_count"),
        )
    )
    return failure_runs.filter(F.col("failed_count") >= min_failures).select(
        "first_request_id",
        "path",
        "outage_start",
        "last_failure",
        "recovered_ts",
        "failed_count",
        "client_count",
    )


def with_first_alert(outages: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add ``first_alert``: the earliest alert window on any URL of the outage's path that overlaps the outage.

    The value is null if no alert fired. Alerts and outages are unioned and scanned in time order to avoid a range join.
    """
    keys = ["path", "slot"]
    outages = outages.withColumn(
        "slot", F.unix_seconds(bucket_start("outage_start", WINDOW_SECONDS))
    )
    alert_slots = alerts.select(
        extract_path().alias("path"),
        F.unix_seconds("window_start").alias("slot"),
        "window_start",
    )
    slots = alert_slots.unionByName(outages.select(*keys), allowMissingColumns=True)
    slots = slots.groupBy(*keys).agg(F.max("window_start").alias("own_alert"))
    day = floor_to_multiple(F.col("slot"), DAY)
    slots = with_preceding_aggregate(
        slots,
        "later_alert",
        F.min,
        F.col("own_alert"),
        keys=["path"],
        order=["slot"],
        block=day,
        reverse=True,
    )
    next_alerts = slots.select(
        *keys, F.coalesce("own_alert", "later_alert").alias("first_alert")
    )
    overlapping_alert = F.when(
        F.col("first_alert") <= F.col("last_failure"), F.col("first_alert")
    )
    return (
        skew_safe_join(outages, next_alerts, keys)
        .withColumn("first_alert", overlapping_alert)
        .drop("slot")
    )


def find_broken_links(requests: DataFrame) -> DataFrame:
    """Aggregate 404s by referrer and path: hit and client counts, first and last seen, and the path's last success."""
    valid_requests = drop_nulls(requests, "log_ts", "url", "status").withColumn(
        "path", extract_path()
    )
    from_page = F.substring_index(extract_path("referrer"), "#", 1)
    broken_links = (
        valid_requests.filter(is_not_found() & ~F.col("referrer").isin("", "-"))
        .groupBy(from_page.alias("from_page"), "path")
        .agg(
            F.count("*").alias("hit_count"),
            F.count_distinct("ip").alias("client_count"),
            F.min("log_ts").alias("first_seen"),
            F.max("log_ts").alias("last_seen"),
        )
    )
    last_served = (
        valid_requests.filter(~is_error())
        .groupBy("path")
        .agg(F.max("log_ts").alias("last_served"))
    )
    return skew_safe_join(broken_links, last_served, ["path"], "left")


def explain_errors(
    requests: DataFrame,
    *,
    min_error_share: float = 0.005,
    min_lift: float = 2,
    max_attributes: int = 3,
) -> DataFrame:
    """Find combinations of method, path, HTTP version and user agent with an error rate lift of at least ``min_lift``.

    A combination can account for ``min_error_share`` of the errors only if each of its values does. Infrequent values
    are set to null first, so the grouping sets run over at most ``1 / min_error_share`` values per attribute.
    """
    if not 0 < min_error_share <= 1:
        raise ValueError("min_error_share must be above 0 and at most 1")
    count_columns = ("request_count", "error_count")
    valid_requests = drop_nulls(requests, "status").withColumn("path", extract_path())
    combinations = materialize(count_requests(valid_requests, *CAUSE_ATTRIBUTES))
    total_requests, total_errors = combinations.agg(
        *sum_columns(*count_columns)
    ).first()
    total_requests = F.lit(total_requests or 0)
    total_errors = F.lit(total_errors or 0)
    is_frequent = (F.col("error_count") > 0) & is_ratio_at_least(
        "error_count", total_errors, min_error_share
    )

    frequent_values = (
        combinations.filter(F.col("error_count") > 0)
        .unpivot("error_count", list(CAUSE_ATTRIBUTES), "attribute", "value")
        .groupBy("attribute", "value")
        .agg(*sum_columns("error_count"))
        .filter(is_frequent)
        .collect()
    )
    pruned = combinations.withColumns(
        {
            name: F.when(
                F.col(name).isin(
                    [row.value for row in frequent_values if row.attribute == name]
                ),
                F.col(name),
            )
            for name in CAUSE_ATTRIBUTES
        }
    )
    pruned_counts = pruned.groupBy(*CAUSE_ATTRIBUTES).agg(*sum_columns(*count_columns))

    grouping_sets = [
        s
        for size in range(1, max_attributes + 1)
        for s in itertools.combinations(CAUSE_ATTRIBUTES, size)
    ]
    patterns = pruned_counts.groupingSets(grouping_sets, *CAUSE_ATTRIBUTES).agg(
        *sum_columns(*count_columns), F.bit_count(F.grouping_id()).alias("left_open")
    )
    null_count = sum(F.col(name).isNull().cast("int") for name in CAUSE_ATTRIBUTES)
    observed = to_wide_decimal("error_count") * total_requests
    expected = to_wide_decimal("request_count") * total_errors
    lift_threshold = Fraction(str(min_lift))
    high_lift_patterns = patterns.filter(
        (null_count == F.col("left_open"))
        & is_frequent
        & (observed * lift_threshold.denominator >= expected * lift_threshold.numerator)
    )
    return high_lift_patterns.select(
        *CAUSE_ATTRIBUTES,
        *count_columns,
        F.try_divide(observed.cast("double"), expected.cast("double")).alias("lift"),
    )
