"""Similarity self-join for sets of any size: MinHash LSH candidate generation followed by exact verification."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.ratios import is_ratio_at_least, to_wide_decimal
from faultline.operators.scaling import materialize, skew_safe_join

_BITMAP_WORDS = [f"bits_{word}" for word in range(4)]

# Target per-band collision probability for a pair at the similarity threshold. Determines the hashes per band.
_BAND_COLLISION_PROBABILITY = 1 / 32


def find_similar_sets(
    items: DataFrame,
    *,
    min_size: int,
    min_similarity: float,
    false_negative_rate: float = 0.002,
) -> DataFrame:
    """Find pairs of owners whose sets have at least the given Jaccard similarity.

    ``items`` must contain distinct (``owner``, ``item``) rows and is scanned more than once. The result has
    ``owner_a`` < ``owner_b`` with their exact ``overlap`` and ``similarity``. No set is collected into a single row.

    Identical sets are compared once, represented by their smallest owner, and their owner pairs are always reported.
    Any other pair is missed with probability at most ``false_negative_rate``. Sets are compared only if they collide
    in an LSH band, so the cost depends on their similarity rather than on how many sets share an item.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    owners = materialize(_summarize_sets(items, min_size))
    distinct_sets = owners.filter(F.col("owner") == F.col("set"))
    set_items = materialize(
        skew_safe_join(items, distinct_sets, ["owner"])
        .drop("owner")
        .hint("rebalance", "set")
    )

    overlaps = _count_overlaps(
        _find_candidate_pairs(set_items, min_similarity, false_negative_rate), set_items
    )
    self_pairs = distinct_sets.selectExpr(
        "set AS set_a",
        "set AS set_b",
        "size AS size_a",
        "size AS size_b",
        "size AS overlap",
    )
    union_size = F.col("size_a") + F.col("size_b") - F.col("overlap")
    pairs = overlaps.filter(
        is_ratio_at_least("overlap", union_size, min_similarity)
    ).unionByName(self_pairs)
    pairs = pairs.select(
        "set_a", "set_b", "overlap", (F.col("overlap") / union_size).alias("similarity")
    )

    for side in "ab":
        pairs = skew_safe_join(
            pairs, _alias_for_side(owners, side, "set", "owner"), [f"set_{side}"]
        )
    return pairs.filter(
        (F.col("set_a") != F.col("set_b")) | (F.col("owner_a") < F.col("owner_b"))
    ).select(
        F.least("owner_a", "owner_b").alias("owner_a"),
        F.greatest("owner_a", "owner_b").alias("owner_b"),
        "overlap",
        "similarity",
    )


def _summarize_sets(items: DataFrame, min_size: int) -> DataFrame:
    """Return the ``size``, bitmap and canonical ``set`` ID for each owner with at least ``min_size`` items.

    The ID is the smallest owner with the same items. Sets are fingerprinted by size and two sums of 64-bit hashes.
    Each item flips one bit in the bitmap.
    """
    hash_sums = [
        F.sum(to_wide_decimal(F.xxhash64(F.lit(salt), "item"))).alias(f"sum_{salt}")
        for salt in (1, 2)
    ]
    bit_index = F.pmod(F.hash("item"), 64 * len(_BITMAP_WORDS))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    bitmap = [
        F.bit_xor(
            F.when(F.floor(bit_index / 64) == word_index, mask).otherwise(0)
        ).alias(name)
        for word_index, name in enumerate(_BITMAP_WORDS)
    ]
    owners = (
        items.groupBy("owner")
        .agg(F.count("*").alias("size"), *hash_sums, *bitmap)
        .filter(F.col("size") >= min_size)
    )
    fingerprint_columns = ["size", "sum_1", "sum_2"]
    canonical_sets = owners.groupBy(*fingerprint_columns).agg(
        F.min("owner").alias("set")
    )
    return skew_safe_join(owners, canonical_sets, fingerprint_columns).select(
        "owner", "set", "size", *_BITMAP_WORDS
    )


def find_band_collisions(
    set_items: DataFrame, min_similarity: float, false_negative_rate: float
) -> DataFrame:
    """Return one row per set pair and LSH band with matching signatures. Only these pairs are ever compared."""
    threshold = min(min_similarity, 0.8)
    hashes_per_band = max(
        round(math.log(_BAND_COLLISION_PROBABILITY) / math.log(threshold)), 1
    )
    num_bands = math.ceil(
        math.log(false_negative_rate) / math.log1p(-(threshold**hashes_per_band))
    )
    columns = ("set", "size", *_BITMAP_WORDS)
    hashed_items = set_items.select(*columns, F.xxhash64("item").alias("item"))
    per_band = hashed_items.withColumn(
        "band", F.explode(F.sequence(F.lit(1), F.lit(num_bands)))
    ).groupBy(*columns, "band")
    signature = F.xxhash64(
        *(
            F.min(F.xxhash64("item", "band", F.lit(hash_index)))
            for hash_index in range(hashes_per_band)
        )
    )
    band_signatures = per_band.agg(signature.alias("signature"))
    left, right = (
        _alias_for_side(band_signatures, side, *columns, keep="signature")
        for side in "ab"
    )
    size_a, size_b = F.col("size_a"), F.col("size_b")
    is_smaller_first = (size_a < size_b) | (
        (size_a == size_b) & (F.col("set_a") < F.col("set_b"))
    )
    return skew_safe_join(left, right, ["signature"]).filter(is_smaller_first)


def _find_candidate_pairs(
    set_items: DataFrame, min_similarity: float, false_negative_rate: float
) -> DataFrame:
    """Return distinct pairs that collide in an LSH band and pass the bitmap filter.

    The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric difference
    (Sandes et al., 2020). This bound prunes most false positives inside the join.
    """
    total_size = F.col("size_a") + F.col("size_b")
    hamming_distance = sum(
        F.bit_count(F.col(f"{name}_a").bitwiseXOR(F.col(f"{name}_b")))
        for name in _BITMAP_WORDS
    )
    can_meet_threshold = is_ratio_at_least(
        total_size - hamming_distance, total_size + hamming_distance, min_similarity
    )
    collisions = find_band_collisions(
        set_items, min_similarity, false_negative_rate
    ).filter(can_meet_threshold)
    return collisions.select("set_a", "set_b", "size_a", "size_b").distinct()


def _count_overlaps(candidates: DataFrame, set_items: DataFrame) -> DataFrame:
    """Compute each candidate pair's intersection size by looking up the smaller set's items in the larger set."""
    items_a, items_b = (
        _alias_for_side(set_items, side, "set", keep="item") for side in "ab"
    )
    shared_items = skew_safe_join(
        skew_safe_join(candidates, items_a, ["set_a"]),
        items_b,
        ["set_b", "item"],
        "left_semi",
    )
    return shared_items.groupBy(*candidates.columns).agg(F.count("*").alias("overlap"))


def _alias_for_side(
    rows: DataFrame, side: str, *columns: str, keep: str | None = None
) -> DataFrame:
    """Select ``columns`` with a ``side`` suffix for a self-join, plus the optional ``keep`` column unchanged."""
    return rows.select(
        *(F.col(name).alias(f"{name}_{side}") for name in columns),
        *filter(None, [keep]),
    )
