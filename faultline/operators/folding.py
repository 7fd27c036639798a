"""Run-length encoding of identical request lines as repeat markers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions import log_lines
from faultline.functions.clock import floor_to_multiple

IDS_PER_BLOCK = 2**16


def collapse_runs(lines: DataFrame, *, ids_per_block: int = IDS_PER_BLOCK) -> DataFrame:
    """Collapse consecutive identical request lines in each file into one row with a repeat marker.

    Single lines keep their text. Files are split into ``line_id`` blocks that are collapsed in parallel. Only a
    block's first and last runs can cross its boundary, so only those are merged again: first within larger
    blocks, then across the larger blocks' boundaries per file. The intermediate pass keeps the final group
    small even when IDs are sparse, as byte offsets are.
    """
    first_id = F.col("first_line_id")
    run_length = F.col("run_length")
    line = F.col("line")
    fine_block = floor_to_multiple(first_id, ids_per_block)
    coarse_block = floor_to_multiple(first_id, ids_per_block**2)
    initial_runs = lines.withColumns(
        {"first_line_id": F.col("line_id"), "run_length": F.lit(1)}
    )

    runs = _merge_adjacent_runs(initial_runs, group=fine_block, folded_block=first_id)
    boundary_runs = _merge_adjacent_runs(
        runs.filter("at_border"), group=coarse_block, folded_block=fine_block
    )
    boundary_runs = _merge_adjacent_runs(
        boundary_runs,
        group=F.when(~F.col("at_border"), coarse_block),
        folded_block=coarse_block,
    )

    merged_runs = runs.filter(~F.col("at_border")).unionByName(boundary_runs)
    output_line = F.when(
        run_length > 1, log_lines.format_repeat_marker(line, run_length)
    ).otherwise(line)
    return merged_runs.select(
        "first_line_id", "file_name", "run_length", output_line.alias("line")
    )


def _merge_adjacent_runs(
    runs: DataFrame, *, group: Column, folded_block: Column
) -> DataFrame:
    """Merge adjacent runs of the same collapsible line within each file and group.

    Matching runs in the same ``folded_block`` cannot be adjacent, or an earlier pass would have merged them.
    ``at_border`` marks the first and last run of each group.
    """
    line = F.col("line")
    window = Window.partitionBy("file_name", "group").orderBy("first_line_id")
    is_collapsible = ~line.contains(log_lines.REPEAT_MARKER_TEXT) & (
        log_lines.is_combined(line) | log_lines.is_short(line)
    )
    previous_block = F.lag(folded_block).over(window)
    next_block = F.lead(folded_block).over(window)
    continues_run = (
        (line == F.lag(line).over(window))
        & (folded_block != previous_block)
        & is_collapsible
    )
    is_boundary = previous_block.isNull() | next_block.isNull()
    return (
        runs.withColumn("group", group)
        .withColumns(
            {
                "starts_run": ~F.coalesce(continues_run, F.lit(False)),
                "at_border": is_boundary,
            }
        )
        .withColumn(
            "run",
            F.count_if("starts_run").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("file_name", "group", "run", "line")
        .agg(
            F.min("first_line_id").alias("first_line_id"),
            F.sum("run_length").alias("run_length"),
            F.bool_or("at_border").alias("at_border"),
        )
        .drop("group", "run")
    )
