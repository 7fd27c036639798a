"""Sample a corpus to meet target token shares by source, language and topic simultaneously.

Documents are aggregated into cells, one per combination of values. Iterative proportional fitting (raking) then scales
the cells' sampling probabilities margin by margin until all margins meet their targets, and each document is sampled
with its cell's probability. Only built-in Spark functions are used, and neither cells nor margins are collected.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.columns import sanitize_text, with_struct_fields
from faultline.operators.scaling import Stages, materialize, skew_safe_join

logger = logging.getLogger(__name__)

# Up to this many cells are raked in a single task to avoid per-iteration shuffles and joins. The result is the same.
CELLS_PER_TASK = 100_000

# Fitting has stalled when an iteration changes no value by more than this fraction of the maximum relative error.
_STALL_THRESHOLD = 0.001


@dataclass(frozen=True)
class Margin:
    """The target distribution over the values of one attribute. Null is treated as a regular value.

    If given, ``shares`` holds the relative targets, and unlisted values get zero weight. Otherwise each value is
    weighted by its token count raised to ``power``: 1 preserves the corpus distribution, 0 makes it uniform.
    """

    value: Column | str
    shares: Mapping[str | None, float] | None = None
    power: float = 1.0

    def weight(self, value: Column, tokens: Column) -> Column:
        if self.shares is None:
            return F.when(tokens > 0, F.pow(tokens, self.power)).otherwise(0.0)
        share_exprs = (
            F.when(value.eqNullSafe(name), float(share))
            for name, share in self.shares.items()
        )
        return F.coalesce(*share_exprs, F.lit(0.0))


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, as a proxy for the token count. Null text counts as 0."""
    return F.regexp_count(sanitize_text(text), F.lit(r"\S+")).cast("long")


def calibrate(
    documents: DataFrame,
    margins: Sequence[Margin],
    tokens: Column | str,
    sample_fraction: float,
    *,
    tolerance: float = 0.001,
    max_iterations: int = 200,
    strict: bool = False,
) -> DataFrame:
    """Return one row per cell: value_i and target_i (in tokens) for each margin, tokens, probability and ``misfit``.

    Each margin's targets sum to ``sample_fraction`` of all tokens. Documents are never oversampled, so a value's
    target is capped at its available tokens, and the remainder is redistributed to the other values. Null and
    negative token counts are treated as 0, and duplicate rows are counted separately.

    Fitting converges when every value's relative error is within ``tolerance``; ``misfit`` is the maximum relative
    error. If fitting stalls because the margins conflict, or does not converge within ``max_iterations``, only the
    last margin is met. This raises ValueError if ``strict`` and logs a warning otherwise;
    :func:`build_margin_report` shows which targets are missed.
    """
    value_cols = _value_column_names(margins)
    with Stages() as stages:
        cells = (
            documents.select(
                *_margin_value_columns(margins), _clamp_token_count(tokens)
            )
            .groupBy(*value_cols)
            .agg(F.sum("tokens").alias("tokens"))
        )
        cells = stages.materialize(cells)
        totals = stages.materialize(_compute_margin_totals(cells, margins))
        for index, level in enumerate(
            _solve_water_filling(totals, len(margins), sample_fraction)
        ):
            target = F.least("available", F.col("weight") * level).alias(
                f"target_{index}"
            )
            targets_df = totals.filter(F.col("margin") == index).select(
                F.col("value").alias(value_cols[index]), target
            )
            cells = skew_safe_join(cells, targets_df, [value_cols[index]])
        cells = stages.materialize(
            cells.withColumn("probability", F.lit(float(sample_fraction)))
        )

        in_one_task = cells.count() <= CELLS_PER_TASK
        rake = partial(_rake, in_one_task=in_one_task)
        prev_expected = F.sum(F.col("tokens") * F.col("previous"))
        for _ in range(max_iterations):
            raked_df = reduce(
                rake,
                range(len(margins)),
                cells.withColumn("previous", F.col("probability")),
            )
            cells = stages.materialize(raked_df, replacing=cells)
            report = build_margin_report(
                cells.coalesce(1) if in_one_task else cells,
                prev_expected.alias("previous"),
            )
            metrics = F.abs("error"), F.abs(
                F.try_divide(F.col("expected") - F.col("previous"), "target")
            )
            max_error, max_change = report.agg(
                *(F.zeroifnull(F.max(metric)) for metric in metrics)
            ).first()
            if max_error <= tolerance or max_change <= max_error * _STALL_THRESHOLD:
                break
        if max_error > tolerance:
            message = f"the margins cannot all be met: one value is off its target by {max_error:.1%}"
            if strict:
                raise ValueError(message)
            logger.warning(message)
        return materialize(
            cells.drop("previous").withColumn("misfit", F.lit(max_error))
        )


def build_margin_report(cells: DataFrame, *extra: Column) -> DataFrame:
    """Aggregate calibrated cells to (margin, value, target, expected, error). Error is relative to target, or null."""
    n_margins = sum(name.startswith("value_") for name in cells.columns)
    margin_structs = (
        F.struct(
            F.lit(i).alias("margin"),
            F.col(f"value_{i}").alias("value"),
            F.col(f"target_{i}").alias("target"),
        )
        for i in range(n_margins)
    )
    grouped = cells.select("*", F.inline(F.array(*margin_structs))).groupBy(
        "margin", "value", "target"
    )
    report = grouped.agg(
        F.sum(F.col("tokens") * F.col("probability")).alias("expected"), *extra
    )
    return report.withColumn("error", F.try_divide("expected", "target") - 1)


def draw(
    documents: DataFrame,
    cells: DataFrame,
    margins: Sequence[Margin],
    key: Column | str,
    seed: int = 0,
) -> DataFrame:
    """Append each row's sampling ``probability`` from the calibrated ``cells``, and a ``selected`` flag.

    Sampling hashes ``key`` and ``seed``, so it is deterministic, and rows with the same key and cell are kept or
    dropped together. Rows with no matching cell get probability 0. Existing columns with these names are replaced.
    """
    value_cols = _value_column_names(margins)
    uniform_hash = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / float(2**53)
    packed = documents.select(
        F.struct("*").alias("row"),
        *_margin_value_columns(margins),
        uniform_hash.alias("lot"),
    )
    joined_df = skew_safe_join(
        packed, cells.select(*value_cols, "probability"), value_cols, "left"
    )
    probability = F.coalesce("probability", F.lit(0.0))
    return with_struct_fields(
        joined_df,
        F.struct(
            probability.alias("probability"),
            (F.col("lot") < probability).alias("selected"),
        ),
        "row",
    )


def mix(
    documents: DataFrame,
    margins: Sequence[Margin],
    tokens: Column | str,
    sample_fraction: float,
    key: Column | str,
    seed: int = 0,
) -> DataFrame:
    """Run ``calibrate`` and ``draw``, and return the selected rows unchanged. Empty input gives empty output."""
    cells = calibrate(documents, margins, tokens, sample_fraction)
    packed = documents.select(
        F.struct("*").alias("document"),
        *_margin_value_columns(margins),
        F.xxhash64(key).alias("key"),
    )
    flagged_df = draw(
        packed,
        cells,
        [Margin(name) for name in _value_column_names(margins)],
        "key",
        seed,
    )
    return flagged_df.filter("selected").select("document.*")


def _value_column_names(margins: Sequence[Margin]) -> list[str]:
    return [f"value_{index}" for index in range(len(margins))]


def _margin_value_columns(margins: Sequence[Margin]) -> list[Column]:
    columns = (
        F.col(margin.value) if isinstance(margin.value, str) else margin.value
        for margin in margins
    )
    return [
        column.cast("string").alias(name)
        for column, name in zip(columns, _value_column_names(margins))
    ]


def _clamp_token_count(tokens: Column | str) -> Column:
    return F.greatest(tokens, F.lit(0)).cast("long").alias("tokens")


def _compute_margin_totals(cells: DataFrame, margins: Sequence[Margin]) -> DataFrame:
    """Return (margin, value, available, weight) for every value of every margin."""
    exploded_df = cells.select(
        F.posexplode(F.array(*_value_column_names(margins))).alias("margin", "value"),
        "tokens",
    )
    totals = exploded_df.groupBy("margin", "value").agg(
        F.sum("tokens").cast("double").alias("available")
    )
    weights = F.array(
        *(margin.weight(F.col("value"), F.col("available")) for margin in margins)
    )
    return totals.withColumn("weight", weights[F.col("margin")])


def _solve_water_filling(
    totals: DataFrame, n_margins: int, sample_fraction: float
) -> list[float]:
    """For each margin, find the level at which min(available, level * weight) sums to the token budget.

    The sum is concave and piecewise linear in the level, so Newton's method converges from below in a few iterations.
    """
    levels = [0.0] * n_margins
    while True:
        has_capacity = (
            F.col("available") > F.col("weight") * F.lit(levels)[F.col("margin")]
        )
        sums = (
            totals.groupBy("margin")
            .agg(
                F.sum("available").alias("all"),
                F.sum(
                    F.when(F.col("weight") > 0, F.col("available")).otherwise(0)
                ).alias("wanted"),
                F.sum(F.when(has_capacity, 0).otherwise(F.col("available"))).alias(
                    "exhausted"
                ),
                F.sum(F.when(has_capacity, F.col("weight")).otherwise(0)).alias(
                    "open_weight"
                ),
            )
            .collect()
        )
        budget = min(
            (min(sample_fraction * row.all, row.wanted) for row in sums), default=0.0
        )
        new_levels = list(levels)
        for row in sums:
            if row.open_weight:
                new_levels[row.margin] = max(
                    levels[row.margin], (budget - row.exhausted) / row.open_weight
                )
        if all(new <= old * (1 + 1e-9) for new, old in zip(new_levels, levels)):
            return new_levels
        levels = new_levels


def _rake(cells: DataFrame, number: int, in_one_task: bool) -> DataFrame:
    """Scale probabilities to one margin's targets. When scaling up, those below 1 absorb the entire shortfall."""
    key = f"value_{number}"
    probability = F.col("probability")
    expected = probability * F.col("tokens")
    sums = {
        "total": F.sum(expected),
        "below_one": F.sum(F.when(probability < 1, expected).otherwise(0)),
    }
    if in_one_task:
        cells = cells.coalesce(1).withColumns(
            {name: expr.over(Window.partitionBy(key)) for name, expr in sums.items()}
        )
    else:
        totals = cells.groupBy(key).agg(
            *(expr.alias(name) for name, expr in sums.items())
        )
        cells = skew_safe_join(cells, totals, [key])
    target, total, below_one = map(F.col, (f"target_{number}", *sums))
    ratio = F.when(total >= target, F.try_divide(target, total)).otherwise(
        1 + F.try_divide(target - total, below_one)
    )
    return cells.withColumn(
        "probability", F.least(probability * F.coalesce(ratio, F.lit(1.0)), F.lit(1.0))
    ).drop(*sums)
