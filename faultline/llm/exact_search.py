"""Exact search for the largest inner products, which skips what provably cannot reach the top.

A task visits its vectors from the longest down, shard after shard. A query stops once its length times theirs is
below its k-th best score so far. Until then, products are first summed over the leading components after an SVD
rotation, where most of their weight lies; the Cauchy-Schwarz inequality bounds the rest, and only pairs whose bound
still reaches the k-th best are scored in full (after Li et al., SIGMOD 2017).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from faultline.llm import vectors as shared
from faultline.operators.scaling import materialize

# Bounds are widened by this share of the two lengths' product, far more than rounding can take from them.
_ROUNDING = 1e-9
_VECTORS_AT_ONCE = 512
_LONG = np.iinfo(np.int64)


def top_inner_products(
    candidates: DataFrame,
    queries: DataFrame,
    id_column: str = "vec_id",
    vector: str = "embedding",
    *,
    k: int = 5,
    scale: int | None = None,
    skip_own_id: bool = True,
    head_energy: float = 0.85,
    shard_size: int = 16384,
    queries_per_block: int | None = None,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of each query, or all if there are fewer.

    With ``scale``, each component x is first turned into floor(scale * x). Then, or if both sides hold integers, scores
    are exact longs however long the vectors are; one that does not fit counts as the nearest long. Other scores are
    doubles. Ties go to the smaller id.

    Rows with a null id or a null, empty or non-finite vector take no part, nor do vectors of doubles whose squared
    length is not finite; zero vectors do. Repeated rows count once, different vectors of one id are separate candidates
    and queries, and only vectors of one length are compared. Other columns are ignored, and no rows give none. The
    leading components are as many as hold the share ``head_energy`` of a shard's squared lengths.
    """
    sides = [side.select(id_column, vector) for side in (candidates, queries)]
    if scale:
        sides = [side.withColumn(vector, quantize(vector, scale)) for side in sides]
    integral = all(
        isinstance(side.schema[1].dataType.elementType, IntegralType) for side in sides
    )
    dtype, score_type = (
        np.int64 if whole else np.float64 for whole in (integral, integral or scale)
    )

    def search_rack(block: pa.Table, rows: Iterator[pa.RecordBatch]) -> shared.Found:
        ids = block["vec_id"].to_numpy()
        wanted = shared.as_matrix(block, dtype)

        def search_shard(
            shard: NormSortedShard, own: slice, best: shared.Found
        ) -> shared.Found:
            return shard.search(ids[own], wanted[own], k, skip_own_id, best)[0]

        shards = (
            NormSortedShard.of(
                shard["vec_id"].to_numpy(),
                shared.as_matrix(pa.table(shard), dtype),
                k,
                head_energy,
            )
            for batch in rows
            for shard in pa.table(batch).to_batches(shard_size)
        )
        return shared.walk(len(block), shards, search_shard, score_type)

    usable, wanted = (
        shared.usable_vectors(
            side, id_column, vector, lambda own: _squared_length(own) < math.inf
        )
        for side in sides
    )
    usable = materialize(
        usable.withColumn("squared_length", _squared_length(F.col("vector")))
    )
    n_shards = shared.parts_needed(usable.count(), shard_size)
    dealt = usable.withColumn("shard", shared.part_of(n_shards))
    order = [F.desc("squared_length"), "vec_id"]
    kind = "long" if score_type is np.int64 else "double"
    return shared.ranked(
        shared.search_shards(
            dealt, n_shards, order, wanted, queries_per_block, search_rack, kind
        ),
        k,
    )


def quantize(vector: Column | str, scale: int) -> Column:
    """floor(scale * x) for each component, as a double so that any size fits. Null and non-finite ones stay so."""

    def whole(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(
            F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    return F.transform(vector, whole)


@dataclass(frozen=True)
class NormSortedShard:
    """Vectors by descending length. ``heads`` are the leading rotated components, ``tails`` the rest's length."""

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    rotation: np.ndarray
    heads: np.ndarray
    tails: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, vectors: np.ndarray, k: int, head_energy: float
    ) -> NormSortedShard:
        """Copies of a vector must come by rising id. Those after the first k + 1 lose every tie and are left out."""
        lengths = np.linalg.norm(vectors.astype(np.float64), axis=1)
        order = np.argsort(-lengths, kind="stable")
        order = order[shared.copy_numbers(vectors)[order] <= k]
        ids = ids[order]
        vectors = vectors[order]
        lengths = lengths[order]
        _, spread, axes = np.linalg.svd(
            vectors / (lengths[0] or 1.0), full_matrices=False
        )
        energy = np.cumsum(spread**2)
        rotation = axes[: np.searchsorted(energy, head_energy * energy[-1]) + 1].T
        return cls(ids, vectors, lengths, rotation, *_split(vectors, rotation))

    def search(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        skip_own_id: bool,
        best: shared.Found,
    ) -> tuple[shared.Found, int]:
        """The ``k`` best of each query, here or in its ``best`` so far, and how many pairs were scored in full."""
        lengths, (heads, tails) = np.linalg.norm(
            queries.astype(np.float64), axis=1
        ), _split(queries, self.rotation)
        floors = np.full(len(queries), -np.inf)
        is_whole = best[2].dtype == np.int64
        start = 0
        scored = 0
        while start < len(self.ids):
            # All scores below a long tie with the lowest one, which therefore prunes nothing.
            kth = (shared.places_in_runs(best[0]) == k - 1) & (best[2] != _LONG.min)
            floors[best[0][kth]] = best[2][kth]
            # The first steps are short, as nothing can be pruned before there is a k-th best.
            step = slice(start, start + min(max(start, k + 1), _VECTORS_AT_ONCE))
            reach = lengths * self.lengths[start]
            asking = np.flatnonzero(reach * (1 + _ROUNDING) >= floors)
            if not len(asking):
                break
            bounds = heads[asking] @ self.heads[step].T + np.outer(
                tails[asking], self.tails[step]
            )
            hopeful, rows = np.nonzero(
                bounds >= (floors - _ROUNDING * reach)[asking, None]
            )
            hopeful, rows = asking[hopeful], rows + start
            if is_whole:
                scores = _whole_products(
                    queries, hopeful, self.vectors, rows, reach[hopeful]
                )
            else:
                scores = shared.inner_products(queries, hopeful, self.vectors, rows)
            better = (scores >= floors[hopeful]) & (
                (ids[hopeful] != self.ids[rows]) | (not skip_own_id)
            )
            new = hopeful[better], self.ids[rows[better]], scores[better]
            best = shared.best_of(shared.joined(best, new), k)
            start = step.stop
            scored = scored + len(rows)
        return best, scored


def _whole_products(
    left: np.ndarray,
    left_rows: np.ndarray,
    right: np.ndarray,
    right_rows: np.ndarray,
    reach: np.ndarray,
) -> np.ndarray:
    """Exact products of whole numbers. Pairs whose sums may ``reach`` beyond a double take Python's integers."""
    scores = np.empty(len(left_rows), np.int64)
    safe = reach < 2.0**52
    scores[safe] = shared.inner_products(left, left_rows[safe], right, right_rows[safe])
    for pair in np.flatnonzero(~safe):
        exact = sum(
            int(x) * int(y)
            for x, y in zip(left[left_rows[pair]], right[right_rows[pair]])
        )
        scores[pair] = min(max(exact, _LONG.min), _LONG.max)
    return scores


def _squared_length(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda total, x: total + F.pow(x, 2))


def _split(vectors: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    heads = vectors @ rotation
    return heads, np.linalg.norm(vectors - heads @ rotation.T, axis=1)
