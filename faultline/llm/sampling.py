"""Deterministic, bounded-size sampling for model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.operators.scaling import Stages, materialize, skew_safe_join


def bounded_sample(rows: DataFrame, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` distinct rows with the lowest hashes, or all distinct rows if there are fewer.

    Only hashes are shuffled to find the cutoff; the rows themselves are filtered within their partitions.
    """
    row_hash = F.xxhash64(*rows.columns)
    cutoff = (
        rows.select(row_hash.alias("lot"))
        .distinct()
        .orderBy("lot")
        .limit(max_rows)
        .agg(F.max("lot"))
        .first()[0]
    )
    return rows.filter(row_hash <= F.lit(cutoff)).distinct()


def compute_hash_cutoffs(
    rows: DataFrame, group_col: str, hash_col: str, max_hashes: int
) -> DataFrame:
    """Materialize each group's inclusive cutoff ``cut``, which keeps at most ``max_hashes`` distinct 64-bit hashes.

    The hashes in ``hash_col`` are uniformly distributed, so the cutoff can be estimated from the group size. Only the
    lowest hashes are ranked, about twice ``max_hashes`` of them, regardless of group size.
    """
    with Stages() as stages:
        hashes = stages.materialize(rows.select(group_col, hash_col).distinct())
        group_sizes = stages.materialize(
            hashes.groupBy(group_col).agg(F.count("*").alias("size")).repartition(1)
        )
        candidates = skew_safe_join(hashes, group_sizes, [group_col]).filter(
            F.col(hash_col) / float(2**64) + 0.5
            <= (2 * max_hashes + 100) / F.col("size")
        )
        ranked_df = candidates.withColumn(
            "place",
            F.row_number().over(Window.partitionBy(group_col).orderBy(hash_col)),
        )
        cutoffs = (
            ranked_df.filter(F.col("place") <= max_hashes)
            .groupBy(group_col)
            .agg(F.max(hash_col).alias("cut"))
        )
        return materialize(cutoffs.repartition(1))
