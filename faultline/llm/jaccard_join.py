"""Exact grouping of near-duplicate texts using a pigeonhole join on parity sketches (see ``parity_sketch``).

The join has no false negatives and never expands a group into all of its pairs:

1. Deduplicate texts with identical shingle sets into one node.
2. Shuffle the sketch keys of all sets in packed form, and drop sets that share too few keys to have a match.
3. Join the remaining sets on their keys, pairing each with the key's leader rather than with every set that has the
   key. This connects a group with about one link per member.
4. A matching pair that is still disconnected must share one of its rarest *passages*, where a passage is a group of
   shingles that occur in exactly the same sets. Verify these candidate pairs. While there are too many, repeat step 3
   on different keys, using the most representative sets as leaders.
5. Split any remaining hot keys by the next shared passage, repeating while that reduces the number of comparisons.

Every candidate pair is filtered by the Hamming bound on its sketches and then verified on its shingles.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.blocks import (
    build_block_column,
    iter_blocks,
    build_list_array,
    lengths_to_offsets,
)
from faultline.llm.columns import sanitize_text, with_struct_fields
from faultline.llm.parity_sketch import (
    SPARE_KEY_DIVISOR,
    Similarity,
    get_size_band,
    fingerprint,
    compute_parity_sketch,
)
from faultline.operators.components import find_connected_components
from faultline.operators.scaling import (
    Stages,
    broadcast_if_few,
    materialize,
    skew_safe_join,
)
from faultline.session import SHUFFLE_PARTITIONS_KEY

# Approximate number of shingles whose keys one task counts at a time.
SHINGLES_PER_BUCKET = 2_000_000

# Number of keys sampled per set, and of leaders each set is compared with, in one leader round.
_KEYS_PER_ROUND = 32
_LEADERS_PER_ROUND = 2

# Another leader round is worthwhile while the final step would need more than this many comparisons per set.
_MEETINGS_PER_SET = 10

# A key's probes are extended if their ratio of comparisons to extensions exceeds this value.
_COMPARISONS_PER_EXTENSION = 2

# Sentinel owner id for a packed key that occurs in multiple sets of the same block.
_MULTIPLE_OWNERS = 0

# Rows are identified by id and text hash, since ids may be duplicated or null.
_ROW_KEYS = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class SimilarityGroups:
    """Result of the similarity join.

    ``members`` has one row per input row: doc_id, n_shingles, component_id, group_size, ``set_id`` (shared by identical
    sets) and ``text_hash``. ``links`` holds verified pairs of set ids with their intersection and union sizes, as
    (a, b, shared, combined). It contains enough pairs to connect every group, but not every matching pair.
    """

    members: DataFrame
    links: DataFrame


def group_similar(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text: str = "text",
) -> SimilarityGroups:
    """Group documents into connected components, linking those whose full texts meet the ``similarity`` threshold.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A null or blank text has no shingles and forms a
    singleton group. ``component_id`` is the smallest id in a group and is null only if all of its ids are null.
    Duplicate rows are treated as copies of each other, while rows that share only an id are separate documents.
    """
    rows = documents.select(
        F.col(id_column).alias("doc_id"), sanitize_text(text).alias("text")
    )
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    with Stages() as stages:
        members = stages.materialize(_add_set_metadata(rows, similarity))
        candidates = stages.materialize(_find_candidate_sets(rows, members, similarity))
        candidate_texts = skew_safe_join(
            rows, broadcast_if_few(candidates), _ROW_KEYS
        ).dropDuplicates(_ROW_KEYS)
        sets = stages.materialize(_build_sketches(candidate_texts, similarity))
        links, roots = _find_connected_components(sets, similarity, stages)
        return SimilarityGroups(
            materialize(_label_components(members, roots)), materialize(links)
        )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``group_similar`` group, with all columns unchanged.

    All rows with null or blank text are kept. Other rows with the same id and text are deduplicated.
    """
    members = group_similar(documents, similarity, id_column, text).members
    row_stats = members.groupBy(*_ROW_KEYS).agg(
        F.any_value("is_first").alias("is_first"), F.count("*").alias("copies")
    )
    duplicate_keys = broadcast_if_few(
        materialize(row_stats.filter(~F.col("is_first") | (F.col("copies") > 1)))
    )
    keyed_rows = documents.select(
        F.struct("*").alias("row"),
        F.col(id_column).alias("doc_id"),
        F.xxhash64(sanitize_text(text)).alias("text_hash"),
    )
    result = skew_safe_join(keyed_rows, duplicate_keys, _ROW_KEYS, "left_anti")
    repeated_first_keys = duplicate_keys.filter("is_first")
    if not repeated_first_keys.isEmpty():
        # Deduplicate exact copies separately so that a few of them do not force a shuffle of all texts.
        result = result.union(
            skew_safe_join(
                keyed_rows, repeated_first_keys, _ROW_KEYS, "left_semi"
            ).dropDuplicates(_ROW_KEYS)
        )
    return result.select("row.*")


def _add_set_metadata(rows: DataFrame, similarity: Similarity) -> DataFrame:
    def compute_metadata(
        blocks: Iterator[pa.StructArray],
    ) -> Iterator[dict[str, pa.Array]]:
        for block in blocks:
            sizes, set_ids = zip(
                *(
                    (len(shingles), fingerprint(shingles))
                    for shingles in similarity.shingle_sets(block.field("text"))
                )
            )
            yield {
                "n_shingles": pa.array(sizes, pa.int64()),
                "set_id": pa.array(
                    [set_id if size else None for set_id, size in zip(set_ids, sizes)],
                    pa.binary(),
                ),
                "owner": pa.array(map(_to_owner_id, set_ids), pa.int64()),
            }

    fields = build_block_column(
        compute_metadata,
        "n_shingles long, set_id binary, owner long",
        text=F.col("text"),
    )
    return with_struct_fields(rows, fields).drop("text")


def _to_owner_id(set_id: bytes) -> int:
    """Shorten a set id to a 64-bit owner id that never equals ``_MULTIPLE_OWNERS``."""
    return int.from_bytes(set_id[:8], signed=True) | 1


def _find_candidate_sets(
    rows: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return one row per set that shares enough keys to have a match. ``rank`` is its shared keys per shingle."""
    total_shingles = members.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = max(
        total_shingles // SHINGLES_PER_BUCKET,
        4 * int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)),
    )

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(
            (batch.to_struct_array() for batch in batches), 8 * 2**20
        ):
            sets = {
                _to_owner_id(fingerprint(shingles)): shingles
                for shingles in similarity.shingle_sets(block.field("text"))
                if len(shingles)
            }
            if sets:
                yield _pack_key_buckets(
                    {
                        owner: similarity.keys(shingles, spare=True)
                        for owner, shingles in sets.items()
                    },
                    n_buckets,
                )
            del sets, block

    packed_keys = rows.select("text").mapInArrow(
        partition_keys,
        "bucket int, keys array<int>, owners array<long>, known array<long>",
    )
    bucket_counts = packed_keys.groupBy("bucket").applyInArrow(
        _count_shared_keys, "owner long, shared long"
    )
    shared_counts = bucket_counts.groupBy("owner").agg(F.sum("shared").alias("shared"))
    representatives = (
        members.filter(F.col("n_shingles") > 0)
        .groupBy("owner", "set_id", "n_shingles")
        .agg(F.min(F.struct(*_ROW_KEYS)).alias("first"))
    )
    # Using the set size is safe, since it never exceeds the upper bound of the set's size band.
    has_enough_keys = F.col("shared") > F.floor(F.col("n_shingles") / SPARE_KEY_DIVISOR)
    return (
        representatives.join(shared_counts, "owner")
        .filter(has_enough_keys)
        .select("first.*", (F.col("shared") / F.col("n_shingles")).alias("rank"))
    )


def _pack_key_buckets(
    keys_by_owner: dict[int, np.ndarray], n_buckets: int
) -> pa.RecordBatch:
    """Pack keys and their owners into one row per bucket. Truncating keys to 32 bits can only add false positives.

    A key that occurs in multiple sets of this block is emitted once, so frequent keys do not skew a bucket. Its owners
    are already known to share it and are listed in the ``known`` column, which is spread across the output rows.
    """
    keys = np.concatenate(list(keys_by_owner.values()))
    owners = np.repeat(
        np.array(list(keys_by_owner), np.int64),
        [len(set_keys) for set_keys in keys_by_owner.values()],
    )
    _, first_idx, inverse, counts = np.unique(
        keys, return_index=True, return_inverse=True, return_counts=True
    )
    known_owners = owners[counts[inverse] > 1]
    owners[counts[inverse] > 1] = _MULTIPLE_OWNERS
    first_idx.sort()
    bucket_ids = ((keys[first_idx] >> np.uint64(32)) % np.uint64(n_buckets)).astype(
        np.int32
    )
    output_idx = first_idx[np.argsort(bucket_ids, kind="stable")]
    used_buckets, sizes = np.unique(bucket_ids, return_counts=True)
    offsets = lengths_to_offsets(sizes)
    columns = {
        "bucket": pa.array(used_buckets),
        "keys": build_list_array(
            offsets, keys[output_idx].astype(np.uint32).view(np.int32)
        ),
        "owners": build_list_array(offsets, owners[output_idx]),
        "known": build_list_array(
            np.arange(len(used_buckets) + 1) * len(known_owners) // len(used_buckets),
            known_owners,
        ),
    }
    return pa.record_batch(columns)


def _count_shared_keys(bucket: pa.Table) -> pa.Table:
    """Count the keys in this bucket that each owner shares with another owner."""
    keys, owners, known_owners = (
        bucket[name].combine_chunks().flatten().to_numpy()
        for name in ("keys", "owners", "known")
    )
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    is_run_start = np.append(True, keys[1:] != keys[:-1])
    run_starts = np.flatnonzero(is_run_start)
    is_shared = np.minimum.reduceat(owners, run_starts) != np.maximum.reduceat(
        owners, run_starts
    )
    matched_owners = owners[
        is_shared[np.cumsum(is_run_start) - 1] & (owners != _MULTIPLE_OWNERS)
    ]
    return pa.table(
        list(
            np.unique(
                np.concatenate([matched_owners, known_owners]), return_counts=True
            )
        ),
        ["owner", "shared"],
    )


def _build_sketches(rows: DataFrame, similarity: Similarity) -> DataFrame:
    """Return (set_id, size, band, shingles, keys, bits, rank) for each set.

    ``bits`` holds one parity sketch per size band, ascending from the set's own band.
    """

    def to_int64_lists(arrays: list[np.ndarray]) -> pa.ListArray:
        return build_list_array(
            lengths_to_offsets([len(array) for array in arrays]),
            np.concatenate(arrays).view(np.int64),
        )

    def compute_sketches(
        blocks: Iterator[pa.StructArray],
    ) -> Iterator[dict[str, pa.Array]]:
        for block in blocks:
            sets = list(similarity.shingle_sets(block.field("text")))
            bands_per_set = [similarity.bands(len(shingles)) for shingles in sets]
            sketches = [
                compute_parity_sketch(shingles, band)
                for shingles, bands in zip(sets, bands_per_set)
                for band in bands
            ]
            yield {
                "set_id": pa.array(map(fingerprint, sets), pa.binary()),
                "size": pa.array(map(len, sets), pa.int64()),
                "band": pa.array(
                    [get_size_band(len(shingles)) for shingles in sets], pa.int32()
                ),
                "shingles": to_int64_lists(sets),
                "keys": to_int64_lists(
                    [similarity.keys(shingles) for shingles in sets]
                ),
                "bits": build_list_array(
                    lengths_to_offsets([len(bands) for bands in bands_per_set]),
                    to_int64_lists(sketches),
                ),
            }

    schema = "set_id binary, size long, band int, shingles array<long>, keys array<long>, bits array<array<long>>"
    return with_struct_fields(
        rows, build_block_column(compute_sketches, schema, text=F.col("text"))
    ).drop("text", *_ROW_KEYS)


def _find_connected_components(
    sets: DataFrame, similarity: Similarity, stages: Stages
) -> tuple[DataFrame, DataFrame]:
    """Return verified links that connect every group, and each non-root set's root (its group's smallest set id)."""

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return _verified(stages.materialize(pairs), sets, similarity, stages)

    def find_roots(links: DataFrame) -> DataFrame:
        return broadcast_if_few(find_connected_components(links, stages, links.count()))

    active_sets, links, comparisons = (
        sets.withColumn("group", F.col("set_id")),
        None,
        math.inf,
    )
    for salt in itertools.count():
        new_links = verify_pairs(_generate_leader_pairs(active_sets, salt, similarity))
        links = links.union(new_links) if links else new_links
        roots = find_roots(links)
        profiles = stages.materialize(
            _build_profiles(_reassign_groups(active_sets, roots), similarity)
        )
        probes = _extend_probes(
            profiles.withColumns(dict.fromkeys(("key", "matched", "next"), F.lit(0))),
            similarity,
        )
        key_stats = stages.materialize(_compute_key_stats(probes))
        comparison_budget = _MEETINGS_PER_SET * profiles.count()
        prev_comparisons = comparisons
        comparisons = _count_comparisons(key_stats)
        if comparisons <= comparison_budget or comparisons > prev_comparisons / 2:
            break
        assignments = broadcast_if_few(profiles.select("set_id", "group", "rank"))
        active_sets = skew_safe_join(sets.drop("rank"), assignments, ["set_id"])

    new_links = verify_pairs(
        _generate_cross_group_pairs(
            _split_hot_keys(
                probes, key_stats, profiles, comparison_budget, similarity, stages
            ),
            similarity,
        )
    )
    if new_links.isEmpty():
        return links, roots
    return links.union(new_links), find_roots(
        roots.toDF("a", "b").union(new_links.select("a", "b"))
    )


def _generate_leader_pairs(
    sets: DataFrame, salt: int, similarity: Similarity
) -> DataFrame:
    """Pair each set with the most frequent leaders of its sampled keys, excluding those in its own group.

    A key's leader is the set with the highest ``rank``.
    """
    sampled_keys = F.slice(
        F.sort_array(F.transform("keys", lambda key: F.xxhash64(key, F.lit(salt)))),
        1,
        _KEYS_PER_ROUND,
    )
    postings = sets.select(
        "set_id", "group", "size", "rank", F.explode(sampled_keys).alias("key")
    )
    leaders = postings.groupBy("key").agg(
        F.max(F.struct("rank", "set_id", "group", "size")).alias("leader"),
        F.count("*").alias("n"),
    )
    candidates = skew_safe_join(
        postings, leaders.filter(F.col("n") > 1), ["key"]
    ).filter(
        (F.col("group") != F.col("leader.group"))
        & _passes_size_filter(F.col("size"), F.col("leader.size"), similarity)
    )
    leader_counts = candidates.groupBy(
        "set_id", F.col("leader.set_id").alias("leader")
    ).count()
    top_leaders = F.slice(
        F.sort_array(F.collect_list(F.struct("count", "leader")), asc=False),
        1,
        _LEADERS_PER_ROUND,
    )
    return (
        leader_counts.groupBy(F.col("set_id").alias("a"))
        .agg(top_leaders.alias("best"))
        .select("a", F.explode("best.leader").alias("b"))
    )


def _reassign_groups(sets: DataFrame, roots: DataFrame) -> DataFrame:
    joined = skew_safe_join(
        sets, roots.withColumnRenamed("node", "set_id"), ["set_id"], "left"
    )
    return joined.withColumn("group", F.coalesce("root", "set_id")).drop("root")


def _build_profiles(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return (set_id, group, size, rank, passages) for sets that share enough shingles with other groups to match.

    Passages are sorted rarest first. Each has a ``weight`` (its shingle count) and ``left`` (the total weight from that
    passage onward). The last is a zero-weight sentinel meaning no further overlap. ``rank`` is highest for the sets
    with the most frequent shingles.
    """
    size = F.col("size")
    set_hash = F.xxhash64("set_id")
    postings = sets.select(
        set_hash.alias("holder"),
        F.xxhash64("group").alias("group"),
        F.explode("shingles").alias("shingle"),
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.bit_xor("holder").alias("passage"),
        (F.min("group") != F.max("group")).alias("is_abroad"),
    )
    cross_group_postings = skew_safe_join(
        postings.drop("group"),
        shingle_stats.filter("is_abroad").drop("is_abroad"),
        ["shingle"],
    )
    passages = cross_group_postings.groupBy("holder", "holders", "passage").agg(
        F.count("*").alias("weight")
    )
    suffix_weight = F.sum("weight").over(
        Window.partitionBy("holder").orderBy(F.desc("holders"), F.desc("passage"))
    )
    cross_group_stats = (
        passages.withColumn("left", suffix_weight)
        .groupBy("holder")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("left", "weight", "passage")), asc=False
            ).alias("passages"),
            F.sum("weight").alias("abroad"),
            F.sum(F.col("weight") * F.col("holders")).alias("holders"),
        )
    )
    candidates = sets.select("set_id", "group", "size").join(
        cross_group_stats, set_hash == F.col("holder")
    )
    sentinel = F.struct(
        *(F.lit(0).cast("long").alias(name) for name in ("left", "weight", "passage"))
    )
    columns = (F.col("holders") / size).alias("rank"), F.array_append(
        "passages", sentinel
    ).alias("passages")
    return candidates.filter(100 * F.col("abroad") >= similarity.percent * size).select(
        "set_id", "group", "size", *columns
    )


def _extend_probes(probes: DataFrame, similarity: Similarity) -> DataFrame:
    """Extend each probe with every later passage that could be the next one shared with a matching set.

    A probe's ``key`` hashes a candidate prefix of shared passages with total weight ``matched``. If the prefix is
    correct, ``reach`` is an upper bound on the overlap (Xiao et al., WWW 2008). A probe is ``early`` if that bound can
    meet the threshold for the smaller set of a pair. ``fanout`` estimates how many extensions the probe has in turn.
    """
    size = F.col("size")
    matched = F.col("matched")
    step = F.col("step")
    suffix = F.slice("passages", F.col("next") + 1, F.size("passages"))
    steps = F.filter(
        suffix,
        lambda passage: 100 * (matched + passage["left"]) >= similarity.percent * size,
    )
    with_steps = probes.select(
        "set_id",
        "group",
        "size",
        "key",
        "matched",
        "next",
        F.explode(F.array(steps)).alias("steps"),
    )
    return (
        with_steps.withColumn("n_steps", F.size("steps"))
        .select("*", F.posexplode("steps").alias("i", "step"))
        .select(
            "set_id",
            "group",
            "size",
            F.xxhash64("key", step["passage"]).alias("key"),
            (matched + step["weight"]).alias("matched"),
            (F.col("next") + F.col("i") + 1).alias("next"),
            (matched + step["left"]).alias("reach"),
            _meets_overlap_threshold(
                matched + step["left"], 2 * size, similarity
            ).alias("early"),
            F.when(step["weight"] > 0, F.col("n_steps") - F.col("i") + 1).alias(
                "fanout"
            ),
        )
    )


def _compute_key_stats(probes: DataFrame) -> DataFrame:
    """Compute statistics for keys that span multiple groups and have at least one ``early`` probe.

    ``largest`` is the key's largest group, and ``meetings`` is an upper bound on its comparisons. ``is_crowded`` flags
    hot keys, whose probes can be extended and have far fewer extensions than comparisons.
    """
    per_group = probes.groupBy("key", "group").agg(
        F.count("*").alias("all"),
        F.count_if("early").alias("early"),
        F.sum("fanout").alias("fanout"),
    )
    per_key = per_group.groupBy("key").agg(
        F.max(F.struct("all", "early", "group")).alias("largest"),
        *(
            F.sum(name).cast("double").alias(name)
            for name in ("all", "early", "fanout")
        ),
        F.count("*").alias("groups"),
    )
    n_early_outside = F.col("early") - F.col("largest.early")
    n_outside = F.col("all") - F.col("largest.all")
    comparisons = n_early_outside * (F.col("all") - 1) + (
        n_outside - n_early_outside
    ) * F.col("early")
    is_hot_key = F.coalesce(
        comparisons > _COMPARISONS_PER_EXTENSION * F.col("fanout"), F.lit(False)
    )
    return per_key.filter((F.col("groups") > 1) & (F.col("early") > 0)).select(
        "key",
        F.col("largest.group").alias("largest"),
        comparisons.alias("meetings"),
        is_hot_key.alias("is_crowded"),
    )


def _count_comparisons(key_stats: DataFrame) -> float:
    return key_stats.agg(F.sum("meetings")).first()[0] or 0.0


def _split_hot_keys(
    probes: DataFrame,
    key_stats: DataFrame,
    profiles: DataFrame,
    comparison_budget: int,
    similarity: Similarity,
    stages: Stages,
) -> DataFrame:
    """Return cross-group probes with their key's largest group, splitting hot keys while that reduces comparisons."""
    finalized_probes = []
    while True:
        cross_group_probes = skew_safe_join(
            probes, broadcast_if_few(key_stats), ["key"]
        )
        if (
            comparisons := _count_comparisons(key_stats.filter("is_crowded"))
        ) <= comparison_budget:
            break
        hot_probes = skew_safe_join(
            cross_group_probes.filter("is_crowded"),
            profiles.select("set_id", "passages"),
            ["set_id"],
        )
        probes = stages.materialize(_extend_probes(hot_probes, similarity))
        key_stats = stages.materialize(_compute_key_stats(probes))
        if _count_comparisons(key_stats) >= comparisons:
            break
        finalized_probes.append(cross_group_probes.filter(~F.col("is_crowded")))
    return reduce(DataFrame.unionByName, finalized_probes, cross_group_probes)


def _generate_cross_group_pairs(probes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return cross-group pairs that share a key, ``early`` on at least one side, and can meet the overlap threshold.

    The probe side of the join excludes each key's largest group, so that group is never joined with itself.
    """
    is_outside_largest = F.col("group") != F.col("largest")
    payload = F.struct(
        "set_id", "group", "size", "reach", is_outside_largest.alias("outside")
    )
    probe_side = probes.filter(is_outside_largest).select(
        "key", "early", payload.alias("a")
    )
    compatible_flags = F.when(F.col("early"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    index_side = probes.select(
        "key", F.explode(compatible_flags).alias("early"), payload.alias("b")
    )
    candidates = skew_safe_join(probe_side, index_side, ["key", "early"]).filter(
        _meets_overlap_threshold(
            F.least("a.reach", "b.reach"), F.col("a.size") + F.col("b.size"), similarity
        )
        & (F.col("a.group") != F.col("b.group"))
        & (~F.col("b.outside") | (F.col("a.set_id") < F.col("b.set_id")))
    )
    return candidates.select(
        F.least("a.set_id", "b.set_id").alias("a"),
        F.greatest("a.set_id", "b.set_id").alias("b"),
    ).distinct()


def _meets_overlap_threshold(
    overlap: Column, size_sum: Column, similarity: Similarity
) -> Column:
    return (100 + similarity.percent) * overlap.cast(
        "long"
    ) >= similarity.percent * size_sum


def _passes_size_filter(one: Column, other: Column, similarity: Similarity) -> Column:
    return 100 * F.least(one, other) >= similarity.percent * F.greatest(one, other)


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: Similarity, stages: Stages
) -> DataFrame:
    """Verify materialized candidate pairs (a, b), and materialize the matches with intersection and union sizes."""

    def join_set_columns(materialized_pairs: DataFrame, *columns: str) -> DataFrame:
        sets_a, sets_b = (
            sets.select(
                F.col("set_id").alias(side),
                *(F.col(name).alias(f"{name}_{side}") for name in columns),
            )
            for side in "ab"
        )
        return skew_safe_join(
            skew_safe_join(sets_a, broadcast_if_few(materialized_pairs), ["a"]),
            sets_b,
            ["b"],
        )

    percent = similarity.percent
    size_sum = F.col("size_a") + F.col("size_b")
    band = F.greatest("band_a", "band_b")
    sketches = (F.get(f"bits_{side}", band - F.col(f"band_{side}")) for side in "ab")
    bit_diffs = F.zip_with(
        *sketches, lambda one, other: F.bit_count(one.bitwiseXOR(other))
    )
    hamming = F.aggregate(
        bit_diffs, F.lit(0).cast("long"), lambda acc, count: acc + count
    )
    candidates = join_set_columns(pairs, "size", "band", "bits").filter(
        (100 + percent) * hamming <= (100 - percent) * size_sum
    )
    candidates = stages.materialize(
        candidates.select("a", "b", size_sum.alias("sizes"))
    )

    overlap = F.size(F.array_intersect("shingles_a", "shingles_b")).cast("long")
    with_overlap = join_set_columns(candidates, "shingles").select(
        "a", "b", "sizes", F.explode(F.array(overlap)).alias("shared")
    )
    matches = with_overlap.filter(
        _meets_overlap_threshold(F.col("shared"), F.col("sizes"), similarity)
    )
    return stages.materialize(
        matches.select(
            "a", "b", "shared", (F.col("sizes") - F.col("shared")).alias("combined")
        )
    )


def _label_components(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Label each row with its group's smallest id and size, and flag the group's representative as ``is_first``."""
    roots = roots.withColumnRenamed("node", "set_id")
    non_blank = skew_safe_join(
        members.filter(F.col("set_id").isNotNull()), roots, ["set_id"], "left"
    )
    non_blank = non_blank.withColumn("root", F.coalesce("root", "set_id"))
    sort_key = F.struct(F.col("doc_id").isNull(), *_ROW_KEYS)
    group_stats = non_blank.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("group_size")
    )
    labelled = skew_safe_join(non_blank, group_stats, ["root"]).withColumns(
        {"component_id": F.col("first.doc_id"), "is_first": sort_key == F.col("first")}
    )
    singletons = members.filter(F.col("set_id").isNull()).withColumns(
        {
            "component_id": F.col("doc_id"),
            "group_size": F.lit(1).cast("long"),
            "is_first": F.lit(True),
        }
    )
    columns = [
        "doc_id",
        "n_shingles",
        "component_id",
        "group_size",
        "is_first",
        "set_id",
        "text_hash",
    ]
    return labelled.select(columns).union(singletons.select(columns))
