"""Skew-resistant, order-dependent calculations per key.

A plain window partitioned by client or URL sends all rows for a key to one task, and a single client may
account for a third of all requests. These functions split each key's rows into blocks, process the blocks
in parallel, and exchange only small summaries between blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from faultline.functions.clock import MICROS_PER_SECOND, bucket_index, floor_to_multiple

Aggregate = Callable[[Column | str], Column]


def with_preceding_aggregate(
    rows: DataFrame,
    output_column: str,
    aggregate: Aggregate,
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    reverse: bool = False,
) -> DataFrame:
    """Add ``aggregate(value)`` over all strictly preceding rows per key, or all following rows if ``reverse`` is set.

    ``aggregate`` must be able to merge its own partial results, like ``F.sum``, ``F.min`` and ``F.max``, and
    ``block`` must be non-decreasing in ``order``. The aggregate of all preceding blocks is prepended to each
    block as a carry row.
    """
    direction = F.desc if reverse else F.asc

    def aggregate_preceding(
        partition_by: Sequence[str], order_by: Sequence[Column]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return aggregate("_value").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    rows = rows.withColumns(
        {"_block": block, "_value": value, "_is_carry": F.lit(False)}
    )
    carry_rows = (
        rows.groupBy(*keys, "_block")
        .agg(aggregate("_value").alias("_value"))
        .withColumns(
            {
                "_value": aggregate_preceding(keys, [direction("_block")]),
                "_is_carry": F.lit(True),
            }
        )
        .filter(F.col("_value").isNotNull())
    )
    return (
        rows.unionByName(carry_rows, allowMissingColumns=True)
        .withColumn(
            output_column,
            aggregate_preceding(
                [*keys, "_block"], [F.desc("_is_carry"), *map(direction, order)]
            ),
        )
        .filter(~F.col("_is_carry"))
        .drop("_block", "_value", "_is_carry")
    )


def with_bounded_window(
    rows: DataFrame,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    keys: Sequence[str],
    position: Column,
    block_size: int,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window columns whose frames extend at most ``before`` back and ``after`` ahead of an integer ``position``.

    ``build_columns`` receives a window ordered by position and defines its own frames; each column may reference
    earlier ones. Rows near a boundary are replicated to adjacent blocks so each block can be computed independently.
    """
    row_position = F.col("_position")
    target_blocks = F.sequence(
        floor_to_multiple(row_position - after, block_size),
        floor_to_multiple(row_position + before, block_size),
        F.lit(block_size),
    )
    rows = rows.withColumn("_position", position).withColumn(
        "_block", F.explode(target_blocks)
    )
    for name, column in build_columns(
        Window.partitionBy(*keys, "_block").orderBy("_position")
    ).items():
        rows = rows.withColumn(name, column)
    return rows.filter(
        F.col("_block") == floor_to_multiple(row_position, block_size)
    ).drop("_position", "_block")


def merge_spans(
    spans: DataFrame,
    *,
    keys: Sequence[str],
    start: str,
    end: str,
    gap_seconds: int,
    totals: Mapping[str, Aggregate],
) -> DataFrame:
    """Merge time spans per key that overlap or are at most ``gap_seconds`` apart.

    ``totals`` maps additional columns to their aggregate functions. Spans that start in the same time bucket of
    ``gap_seconds`` always merge, so they are pre-aggregated before the shuffle. This leaves at most one row per
    key and bucket regardless of traffic, e.g. 48 per day for a 30-minute gap.
    """
    agg_exprs = [
        aggregate(name).alias(name)
        for name, aggregate in {start: F.min, end: F.max, **totals}.items()
    ]
    buckets = spans.groupBy(*keys, bucket_index(start, gap_seconds).alias("_cell")).agg(
        *agg_exprs
    )
    window = Window.partitionBy(*keys).orderBy("_cell")
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_after_gap = (
        F.unix_micros(start) - F.unix_micros(max_previous_end)
        > gap_seconds * MICROS_PER_SECOND
    )
    return (
        buckets.withColumn("_after_gap", is_after_gap)
        .withColumn(
            "_span",
            F.count_if("_after_gap").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, "_span")
        .agg(*agg_exprs)
        .drop("_span")
    )


def compute_exact_percentiles(
    counts: DataFrame,
    *,
    keys: Sequence[str],
    value: str,
    percents: Mapping[str, int],
    block_size: int = 2**16,
) -> DataFrame:
    """Compute exact nearest-rank percentiles per key: the integer ``value`` at rank ``ceil(n * percent / 100)``.

    ``counts`` has one row per key and value, with its frequency in ``occurrences``. A coarse histogram locates
    the blocks that contain the target ranks, and only those blocks are sorted.
    """
    counts = counts.withColumn("_block", floor_to_multiple(F.col(value), block_size))
    key_window = Window.partitionBy(*keys)
    blocks = counts.groupBy(*keys, "_block").agg(F.sum("occurrences").alias("_size"))
    blocks = blocks.withColumns(
        {
            "_skipped": F.sum("_size").over(key_window.orderBy("_block"))
            - F.col("_size"),
            "_total": F.sum("_size").over(key_window),
        }
    )

    def contains_percentile(
        percent: int, cumulative_count: Column, size_column: str
    ) -> Column:
        scaled_rank = F.col("_total") * percent
        return (cumulative_count * 100 >= scaled_rank) & (
            (cumulative_count - F.col(size_column)) * 100 < scaled_rank
        )

    block_end = F.col("_skipped") + F.col("_size")
    target_blocks = blocks.filter(
        F.greatest(
            F.lit(False),
            *(contains_percentile(p, block_end, "_size") for p in percents.values()),
        )
    )
    block_running_count = F.sum("occurrences").over(
        Window.partitionBy(*keys, "_block").orderBy(value)
    )
    ranked = counts.join(target_blocks, [*keys, "_block"]).withColumn(
        "_reached", F.col("_skipped") + block_running_count
    )
    return ranked.groupBy(*keys).agg(
        *(
            F.min(
                F.when(
                    contains_percentile(percent, F.col("_reached"), "occurrences"),
                    F.col(value),
                )
            ).alias(name)
            for name, percent in percents.items()
        )
    )
