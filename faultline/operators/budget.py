"""Burn-rate alerts on how fast server errors consume the error budget of an availability SLO."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.clock import MINUTE, add_seconds
from faultline.functions.http import MIN_SERVER_ERROR_STATUS
from faultline.functions.ratios import is_ratio_at_least
from faultline.operators.frequency import count_by_minute, with_moving_sums
from faultline.operators.ordered import merge_spans


class BurnRule(NamedTuple):
    """Multi-window rule that fires while the error budget burn rate is at least ``burn_rate`` in both windows.

    The long window confirms that the burn is significant, and the short window that it is ongoing.
    """

    name: str
    long_minutes: int
    short_minutes: int
    burn_rate: float


# Standard paging rules: 2% of a 30-day budget within an hour, or 5% within six hours.
BURN_RULES = (BurnRule("fast", 60, 5, 14.4), BurnRule("slow", 360, 30, 6))


def find_budget_burns(
    requests: DataFrame,
    *,
    objective: float = 0.99,
    rules: Sequence[BurnRule] = BURN_RULES,
) -> DataFrame:
    """Return the intervals in which each rule fires, with their server error count and peak long-window burn rate."""
    if not 0 < objective < 1:
        raise ValueError("the objective must lie between 0 and 1")
    error_budget = 1 - Decimal(str(objective))

    def evaluate_rule(rule: BurnRule) -> Column:
        def meets_burn_rate(minutes: int) -> Column:
            min_error_rate = error_budget * Decimal(str(rule.burn_rate))
            return (F.col(f"errors_{minutes}m") > 0) & is_ratio_at_least(
                f"errors_{minutes}m", f"requests_{minutes}m", min_error_rate
            )

        burn_rate = F.try_divide(
            f"errors_{rule.long_minutes}m", f"requests_{rule.long_minutes}m"
        ) / float(error_budget)
        is_firing = meets_burn_rate(rule.long_minutes) & meets_burn_rate(
            rule.short_minutes
        )
        return F.struct(
            F.lit(rule.name).alias("rule"),
            is_firing.alias("fires"),
            burn_rate.alias("peak_burn_rate"),
        )

    window_lengths = sorted(
        {
            minutes
            for rule in rules
            for minutes in (rule.long_minutes, rule.short_minutes)
        }
    )
    minute_counts = with_moving_sums(
        count_by_minute(requests, MIN_SERVER_ERROR_STATUS), window_lengths
    )
    firing_minutes = minute_counts.select(
        F.timestamp_seconds("minute").alias("burn_start"),
        F.timestamp_seconds("minute").alias("burn_end"),
        F.col("error_count").alias("server_error_count"),
        F.inline(F.array(*map(evaluate_rule, rules))),
    ).filter("fires")
    intervals = merge_spans(
        firing_minutes,
        keys=["rule"],
        start="burn_start",
        end="burn_end",
        gap_seconds=MINUTE,
        totals={"server_error_count": F.sum, "peak_burn_rate": F.max},
    )
    return intervals.withColumn("burn_end", add_seconds("burn_end", MINUTE))
