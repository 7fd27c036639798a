"""Shared helpers for both vector searches: validating vectors, pairing shards with query blocks, and ranking."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.operators.scaling import materialize

# Parallel arrays of query indices within a block, matched vector ids, and scores.
SearchResults = tuple[np.ndarray, np.ndarray, np.ndarray]

# Per-task limits: the approximate number of vector components in a query block, and the maximum shards to scan.
COMPONENTS_PER_BLOCK = 2**22
SHARDS_PER_TASK = 64

# Number of queries in a block that are searched and reduced to their top results at a time.
QUERY_BATCH_SIZE = 1024


def filter_valid_vectors(
    rows: DataFrame, id_column: str, vector: str, condition: Callable[[Column], Column]
) -> DataFrame:
    """Return (vec_id, vector) for rows with an id and a non-empty, all-finite vector that satisfies ``condition``.

    Rows are deduplicated on both id and vector, so different vectors with the same id are all kept.
    """
    vectors = rows.select(
        F.col(id_column).cast("long").alias("vec_id"), F.col(vector).alias("vector")
    )
    is_finite = F.forall(
        "vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull()
        & (F.size("vector") > 0)
        & F.when(is_finite, condition(F.col("vector")))
    )
    return valid_vectors.distinct()


def compute_num_partitions(n_rows: int, rows_per_partition: int) -> int:
    return max(-(-n_rows // rows_per_partition), 1)


def assign_partition(n_partitions: int) -> Column:
    """Hash both id and vector to a partition id, so that neither duplicate vectors nor repeated ids cause skew."""
    return F.pmod(F.xxhash64("vec_id", "vector"), n_partitions).cast("int")


def search_shards(
    shards: DataFrame,
    n_shards: int,
    order: Sequence[Column | str],
    queries: DataFrame,
    queries_per_block: int | None,
    search: Callable[[pa.Table, Iterator[pa.RecordBatch]], SearchResults],
    score_type: str,
) -> DataFrame:
    """Run ``search(block, rows)`` per query block and shard group, returning (query_no, query_id, vec_id, score).

    One task scans a shard group (the ``rack`` column) with a running top-k, so it emits one result list per query
    and holds only the query block in memory. Each vector is shuffled once per block, and each query once per shard
    group. ``shards`` has the columns shard, vec_id and vector, and is passed to ``search`` sorted by ``order``.
    Only vectors of the same dimension are compared.
    """
    queries = materialize(
        queries.withColumn("query_no", F.monotonically_increasing_id())
    )
    n_queries, n_components = queries.agg(
        F.count("*"), F.zeroifnull(F.sum(F.size("vector")))
    ).first()
    if queries_per_block:
        n_blocks = compute_num_partitions(n_queries, queries_per_block)
    else:
        n_blocks = compute_num_partitions(n_components, COMPONENTS_PER_BLOCK)
    min_shard_groups = min(
        n_shards,
        compute_num_partitions(
            shards.sparkSession.sparkContext.defaultParallelism, n_blocks
        ),
    )
    n_shard_groups = max(
        compute_num_partitions(n_shards, SHARDS_PER_TASK), min_shard_groups
    )

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    shard_rows = shards.withColumn("block", explode_range(n_blocks)).withColumn(
        "rack", F.col("shard") % n_shard_groups
    )
    query_rows = queries.withColumn("rack", explode_range(n_shard_groups)).withColumn(
        "block", assign_partition(n_blocks)
    )
    task_id = (F.col("rack") * n_blocks + F.col("block")).cast("int")
    rows = shard_rows.unionByName(query_rows, allowMissingColumns=True).withColumns(
        {
            "task": task_id,
            "length": F.size("vector"),
            "is_stored": F.col("query_no").isNull().cast("int"),
        }
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, block_key = None, None
        for (*key, is_stored), group in iter_key_groups(
            batches, "task", "length", "is_stored"
        ):
            if not is_stored:
                block = pa.Table.from_batches(group).combine_chunks()
                block_key = key
            elif key == block_key:
                query_indices, ids, scores = search(block, group)
                columns = [
                    block["query_no"].take(query_indices),
                    block["vec_id"].take(query_indices),
                    ids,
                    scores,
                ]
                yield from pa.table(
                    columns, ["query_no", "query_id", "vec_id", "score"]
                ).to_batches()

    partitioned = rows.repartitionById(
        n_shard_groups * n_blocks, "task"
    ).sortWithinPartitions("task", "length", "is_stored", *order)
    return partitioned.mapInArrow(
        search_partition,
        f"query_no long, query_id long, vec_id long, score {score_type}",
    )


def iter_key_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[list[int], Iterator[pa.RecordBatch]]]:
    """Yield (key, batches) for consecutive rows with equal integer ``keys``. Consume each group before advancing."""

    def iter_slices() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            values = np.column_stack([batch[key].to_numpy() for key in keys])
            offsets = [
                0,
                *(np.flatnonzero(np.diff(values, axis=0).any(axis=1)) + 1),
                len(batch),
            ]
            yield from (
                (values[start].tolist(), batch[start:stop])
                for start, stop in itertools.pairwise(offsets)
            )

    for key, group in itertools.groupby(iter_slices(), lambda pair: pair[0]):
        yield key, (rows for _, rows in group)


def scan_shards(
    n_queries: int,
    shards: Iterable,
    search: Callable[..., SearchResults],
    score_type: type,
) -> SearchResults:
    """Update each query batch's top-k with ``search(shard, queries, top_k)`` per shard, then concatenate the results."""
    empty_results = (
        np.zeros(0, np.int64),
        np.zeros(0, np.int64),
        np.zeros(0, score_type),
    )
    top_k_by_batch = dict.fromkeys(range(0, n_queries, QUERY_BATCH_SIZE), empty_results)
    for shard in shards:
        top_k_by_batch = {
            start: search(shard, slice(start, start + QUERY_BATCH_SIZE), top_k)
            for start, top_k in top_k_by_batch.items()
        }
    return joined(
        *(
            (query_indices + start, ids, scores)
            for start, (query_indices, ids, scores) in top_k_by_batch.items()
        )
    )


def joined(*results: SearchResults) -> SearchResults:
    return tuple(map(np.concatenate, zip(*results)))


def ranked(results: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` as (query_id, rank, vec_id, score). Spark applies the limit before the shuffle."""
    window = Window.partitionBy("query_no").orderBy(F.desc("score"), "vec_id")
    ranked_results = results.withColumn("rank", F.row_number().over(window))
    return ranked_results.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def to_matrix(table: pa.Table, dtype: type, column: str = "vector") -> np.ndarray:
    return (
        table[column]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(dtype)
        .reshape(len(table), -1)
    )


def rank_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Return the number of earlier identical rows for each row."""
    _, group_ids = np.unique(vectors, axis=0, return_inverse=True)
    order = np.argsort(group_ids.ravel(), kind="stable")
    ranks = np.empty(len(vectors), int)
    ranks[order] = get_group_positions(group_ids.ravel()[order])
    return ranks


def get_group_positions(keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based position within its group of equal keys. ``keys`` must be sorted."""
    return np.arange(len(keys)) - np.searchsorted(keys, keys)


def select_top_k(results: SearchResults, k: int) -> SearchResults:
    """Return the ``k`` highest-scoring results per query, ordered by query and rank. Ties go to the smaller id."""
    query_indices, ids, scores = results
    order = np.lexsort((ids, -scores, query_indices))
    order = order[get_group_positions(query_indices[order]) < k]
    return query_indices[order], ids[order], scores[order]


def inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner products of the given row pairs, summing in component order so that ties are exact."""
    chunk_size = max(2**19 // left.shape[1], 1)
    chunks = [
        np.cumsum(
            left[left_rows[start : start + chunk_size]]
            * right[right_rows[start : start + chunk_size]],
            axis=1,
        )[:, -1].copy()
        for start in range(0, len(left_rows), chunk_size)
    ]
    return np.concatenate([np.zeros(0, left.dtype), *chunks])
