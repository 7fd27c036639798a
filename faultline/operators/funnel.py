"""Funnel analysis: visit conversion through a sequence of pages and drop-off caused by errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.clock import MINUTE, add_seconds, to_utc_date
from faultline.functions.http import is_error, extract_path
from faultline.operators.ordered import with_preceding_aggregate
from faultline.operators.scaling import (
    Stages,
    materialize,
    skew_safe_join,
    with_balanced_blocks,
)
from faultline.operators.selection import drop_nulls, deduplicate_requests

# LIKE patterns for the checkout funnel paths, from article page to completed order.
CHECKOUT_STEPS = ("/article/%", "/basket", "/pay", "/pay/done")

_ORDER_COLUMNS = ("log_ts", "request_id")
_VISIT_KEY = ("ip", "visit_start")


def compute_funnel_losses(
    requests: DataFrame,
    steps: Sequence[str] = CHECKOUT_STEPS,
    *,
    gap_seconds: int = 30 * MINUTE,
) -> DataFrame:
    """Count the visits that ``entered``, ``passed`` or were ``blocked`` at each ``stage``, by visit start date.

    A visit enters a stage when it passes the previous one, and passes it with its next successful request for
    that stage. It is blocked if it requested the stage after entering but every attempt failed.
    """
    stage_cases = (
        F.when(extract_path().like(pattern), stage)
        for stage, pattern in enumerate(steps, 1)
    )
    valid_requests = drop_nulls(requests, "ip", "log_ts", "url", "status")
    events = deduplicate_requests(
        valid_requests,
        "ip",
        "log_ts",
        F.coalesce(*stage_cases).alias("stage"),
        is_error().alias("failed"),
    )
    sort_key = F.struct(*_ORDER_COLUMNS)
    with Stages() as intermediates:
        events = _sessionize(
            with_balanced_blocks(
                events, ["ip", *_ORDER_COLUMNS], "block", intermediates
            ),
            gap_seconds,
        )
        events = intermediates.materialize(
            events.filter(F.col("opens") | F.col("stage").isNotNull())
        )
        entered_visits = events.filter("opens").select(
            *_VISIT_KEY, F.lit(None).alias("entered_at")
        )
        outcomes = entered_visits.select(
            "visit_start", F.lit(0).alias("stage"), F.lit(True).alias("passed")
        )
        for stage in range(1, len(steps) + 1):
            attempts = events.filter(F.col("stage") == stage)
            if stage > 1:
                attempts = skew_safe_join(attempts, entered_visits, _VISIT_KEY).filter(
                    sort_key > F.col("entered_at")
                )
            first_success = F.min(F.when(~F.col("failed"), sort_key)).alias(
                "entered_at"
            )
            stage_results = intermediates.materialize(
                attempts.groupBy(*_VISIT_KEY).agg(first_success)
            )
            outcomes = outcomes.union(
                stage_results.select(
                    "visit_start", F.lit(stage), F.col("entered_at").isNotNull()
                )
            )
            entered_visits = drop_nulls(stage_results, "entered_at")
        return materialize(_aggregate_by_day(outcomes, len(steps)))


def _sessionize(rows: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessionize requests by IP, adding ``visit_start`` and an ``opens`` flag for each visit's first request."""

    def with_preceding_max(df: DataFrame, name: str, value: Column) -> DataFrame:
        return with_preceding_aggregate(
            df,
            name,
            F.max,
            value,
            keys=["ip"],
            order=_ORDER_COLUMNS,
            block=F.col("block"),
        )

    is_new_visit = F.coalesce(
        F.col("log_ts") > add_seconds("previous", gap_seconds), F.lit(True)
    )
    rows = with_preceding_max(rows, "previous", F.col("log_ts")).withColumn(
        "opens", is_new_visit
    )
    new_visit_start = F.when(F.col("opens"), F.col("log_ts"))
    return with_preceding_max(rows, "earlier_start", new_visit_start).withColumn(
        "visit_start", F.coalesce(new_visit_start, "earlier_start")
    )


def _aggregate_by_day(outcomes: DataFrame, n_stages: int) -> DataFrame:
    """Count entered, passed and blocked visits per day and stage.

    Every visit passes a synthetic stage 0, so ``entered`` always equals the previous stage's ``passed`` count.
    """

    def count_visits(stage: int, passed: bool) -> Column:
        return F.count_if((F.col("stage") == stage) & (F.col("passed") == passed))

    def build_stage_totals(stage: int) -> Column:
        counts = {
            "entered": count_visits(stage - 1, True),
            "passed": count_visits(stage, True),
            "blocked": count_visits(stage, False),
        }
        return F.struct(
            F.lit(stage).alias("stage"),
            *(column.alias(name) for name, column in counts.items()),
        )

    by_day = outcomes.groupBy(to_utc_date("visit_start").alias("visit_day"))
    return by_day.agg(
        F.array(*map(build_stage_totals, range(1, n_stages + 1))).alias("stages")
    ).select("visit_day", F.inline("stages"))
