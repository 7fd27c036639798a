"""Hourly traffic and error forecasts based on daily seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.clock import DAY, HOUR, bucket_index, floor_to_multiple
from faultline.operators.frequency import count_requests
from faultline.operators.scaling import materialize
from faultline.operators.selection import drop_nulls

_HOURS_PER_DAY = DAY // HOUR


def forecast_latest_day(requests: DataFrame) -> DataFrame:
    """Return actual and expected request and error counts for all 24 hours of the latest UTC day.

    The forecast is the mean for that hour over all earlier days, including empty hours, or 0 if there is no
    history. The latest day is held out so that its actual counts do not leak into the forecast.
    """
    valid_requests = drop_nulls(requests, "log_ts", "status")
    hourly_counts = materialize(
        count_requests(valid_requests, bucket_index("log_ts", HOUR).alias("hour"))
    )
    day_start = floor_to_multiple(F.col("hour"), _HOURS_PER_DAY)
    day_range = hourly_counts.agg(
        F.min(day_start).alias("first_midnight"),
        F.max(day_start).alias("last_midnight"),
    )
    is_latest_day = day_start == hourly_counts.agg(F.max(day_start)).scalar()

    def sum_for_period(column_name: str, on_latest_day: bool) -> Column:
        return F.sum(F.when(F.col("is_latest") == on_latest_day, F.col(column_name)))

    by_hour_of_day = (
        hourly_counts.withColumn("is_latest", is_latest_day)
        .groupBy(F.pmod("hour", _HOURS_PER_DAY).alias("hour_of_day"))
        .agg(
            sum_for_period("request_count", True).alias("request_count"),
            sum_for_period("error_count", True).alias("error_count"),
            sum_for_period("request_count", False).alias("earlier_requests"),
            sum_for_period("error_count", False).alias("earlier_errors"),
        )
    )
    hours_of_day = F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_DAY - 1)))
    hour_spine = drop_nulls(day_range, "last_midnight").withColumn(
        "hour_of_day", hours_of_day
    )
    history_days = F.greatest(
        (F.col("last_midnight") - F.col("first_midnight")) / _HOURS_PER_DAY, F.lit(1)
    )
    return (
        hour_spine.join(by_hour_of_day, "hour_of_day", "left")
        .fillna(0)
        .select(
            F.timestamp_seconds(
                (F.col("last_midnight") + F.col("hour_of_day")) * HOUR
            ).alias("hour_start"),
            "request_count",
            "error_count",
            (F.col("earlier_requests") / history_days).alias("expected_requests"),
            (F.col("earlier_errors") / history_days).alias("expected_errors"),
        )
    )
