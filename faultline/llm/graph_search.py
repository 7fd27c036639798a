"""Approximate search for the largest inner products, on robust-pruned graphs.

The vectors are dealt into shards of bounded size. In each, greedy searches propose neighbours for every vector,
and pruning keeps a neighbour only if no nearer one already leads to it (Subramanya et al., NeurIPS 2019). A query
runs a beam search in every shard, and the shards' finds are scored exactly and merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm import vectors as shared
from faultline.llm.blocks import list_array
from faultline.operators.scaling import Stages, materialize

# So many searches or prunings advance together in one array operation.
_LANES = 256
_ENTRY_POINTS = 16
_NONE = -1
_VACANT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphIndex:
    """``nodes`` holds (shard, vec_id, vector, node, first_copy, neighbours) and can be stored like any table.

    ``node`` numbers a shard's rows in the order of their ids. Equal vectors share the edges of their ``first_copy``.
    """

    nodes: DataFrame
    n_shards: int


def build_index(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector: str = "embedding",
    *,
    shard_size: int = 8192,
    degree: int = 32,
    beam: int = 48,
    relaxation: float = 1.2,
) -> GraphIndex:
    """Index every usable row; nothing is sampled. Null, zero and non-finite vectors and null ids take no part.

    Each node keeps up to ``degree`` edges, found by searches of width ``beam``. An edge is pruned if a kept
    neighbour is nearer to its end by the factor ``relaxation``. Repeated rows count once, and different vectors
    of one id are all indexed. Other columns are ignored, and no rows give an empty index.
    """

    def build(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("vec_id", "ascending"), ("hash", "ascending")]).select(
            ["shard", "vec_id", "vector"]
        )
        shard = shard.append_column(
            "node", pa.array(np.arange(len(shard), dtype=np.int32))
        )
        points = shared.as_matrix(shard, np.float64)
        _, firsts, group = np.unique(
            points, axis=0, return_index=True, return_inverse=True
        )
        nodes = np.sort(firsts)
        edges = build_graph(points[nodes], degree, beam, relaxation)
        neighbours = np.full((len(points), edges.shape[1]), _NONE, np.int32)
        neighbours[nodes] = np.where(edges == _NONE, _NONE, nodes[edges])
        shard = shard.append_column(
            "first_copy", pa.array(firsts[group.ravel()], pa.int32())
        )
        return shard.append_column(
            "neighbours",
            list_array(np.arange(len(points) + 1) * edges.shape[1], neighbours.ravel()),
        )

    with Stages() as stages:
        usable = stages.materialize(_usable(embeddings, id_column, vector))
        n_shards = shared.parts_needed(usable.count(), shard_size)
        keys = {
            "shard": shared.part_of(n_shards),
            "length": F.size("vector"),
            "hash": F.xxhash64("vector"),
        }
        shards = (
            usable.withColumns(keys)
            .repartitionById(n_shards, "shard")
            .groupBy("shard", "length")
        )
        vector_type = usable.schema["vector"].dataType.simpleString()
        schema = f"shard int, vec_id long, vector {vector_type}, node int, first_copy int, neighbours array<int>"
        return GraphIndex(materialize(shards.applyInArrow(build, schema)), n_shards)


def search(
    index: GraphIndex,
    queries: DataFrame,
    id_column: str = "vec_id",
    vector: str = "embedding",
    *,
    k: int = 20,
    beam: int | None = None,
    skip_own_id: bool = True,
    queries_per_block: int | None = None,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found for each query, or all if there are fewer.

    The score is the inner product of the original vectors in double precision, and ties go to the smaller id.
    Queries are cleaned like indexed rows and meet only vectors of their own length. A wider ``beam`` finds more;
    by default it is ten times the root of the vectors' length, as more directions hide more, and 4 ``k`` at least.
    """

    def search_rack(block: pa.Table, rows: Iterator[pa.RecordBatch]) -> shared.Found:
        wanted = shared.as_matrix(block, np.float64)
        query_ids = block["vec_id"].to_numpy()
        width = beam or max(round(10 * math.sqrt(wanted.shape[1])), 4 * k)

        def search_shard(shard: _Shard, own: slice, best: shared.Found) -> shared.Found:
            asking, places = shard.nearest(wanted[own], k, width)
            keep = (query_ids[own][asking] != shard.ids[places]) | (not skip_own_id)
            asking, places = asking[keep], places[keep]
            scores = shared.inner_products(wanted[own], asking, shard.points, places)
            return shared.best_of(
                shared.joined(best, (asking, shard.ids[places], scores)), k
            )

        shards = (
            _Shard(pa.Table.from_batches(own)) for _, own in shared.runs(rows, "shard")
        )
        return shared.walk(len(block), shards, search_shard, np.float64)

    usable = _usable(queries, id_column, vector)
    order = ["shard", "node"]
    found = shared.search_shards(
        index.nodes,
        index.n_shards,
        order,
        usable,
        queries_per_block,
        search_rack,
        "double",
    )
    return shared.ranked(found, k)


class _Shard:
    """The graph of one shard, from its rows in the order of their nodes."""

    def __init__(self, nodes: pa.Table) -> None:
        self.points = shared.as_matrix(nodes, np.float64)
        self.ids = nodes["vec_id"].to_numpy()
        self._first_copy = nodes["first_copy"].to_numpy()
        self._edges = shared.as_matrix(nodes, np.int32, "neighbours")
        self._entries = _entry_points(self.points, np.unique(self._first_copy))
        self._rows_per_id = int(np.unique(self.ids, return_counts=True)[1].max())

    def nearest(
        self, queries: np.ndarray, k: int, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a row: enough for ``k`` to remain without the rows of any one id."""
        enough = k + self._rows_per_id
        nodes = _beam_search(
            self.points, self._edges, self._entries, queries, max(beam, enough)
        )
        return _with_copies(nodes[:, :enough], self._first_copy, k + 1)


def recall(found: DataFrame, exact: DataFrame) -> float:
    """The share of the exact (query_id, vec_id) pairs that were found; 1 if there are none."""
    hits = exact.join(
        found.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(F.coalesce(F.avg(F.coalesce("hit", F.lit(0))), F.lit(1.0))).first()[
        0
    ]


def build_graph(
    points: np.ndarray, degree: int, beam: int, relaxation: float
) -> np.ndarray:
    """The out-edges of distinct points, padded with -1. The last joins all in a ring, so that each is reachable."""
    count = len(points)
    everyone = np.arange(len(points), dtype=np.int32)
    entries = _entry_points(points, everyone)
    inverted = _inverted(points)
    # The product of a target and a query with these last components rises as their distance falls.
    targets = np.column_stack([inverted, (inverted**2).sum(axis=1) / -2])
    queries = np.column_stack([inverted, np.ones(count, np.float32)])
    edges = np.random.default_rng(0).integers(
        count, size=(count, degree), dtype=np.int32
    )
    for factor in (1.0, relaxation):
        proposed = _beam_search(targets, edges, entries, queries, beam)
        edges = _robust_prune(inverted, np.hstack([proposed, edges]), degree, factor)
        edges = _robust_prune(
            inverted, np.hstack([edges, _reversed(edges)]), degree, factor
        )
    return np.column_stack([edges, np.roll(everyone, -1)])


def _usable(rows: DataFrame, id_column: str, vector: str) -> DataFrame:
    return shared.usable_vectors(
        rows, id_column, vector, lambda own: F.exists(own, lambda x: x != 0)
    )


def _inverted(points: np.ndarray) -> np.ndarray:
    """Each point divided by its squared length, after scaling the longest to 1 (Zhou et al., NeurIPS 2019).

    That brings the long vectors, which win most inner products, close together, so that they become neighbours.
    """
    scaled = points / np.abs(points).max()
    squares = (scaled**2).sum(axis=1, keepdims=True)
    return (scaled * np.sqrt(squares.max()) / np.maximum(squares, 1e-12)).astype(
        np.float32
    )


def _entry_points(points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Where searches start: the longest vectors, and as many others spread over the shard."""
    longest = nodes[
        np.argsort(-np.linalg.norm(points[nodes], axis=1), kind="stable")[
            :_ENTRY_POINTS
        ]
    ]
    return np.union1d(longest, nodes[:: -(-len(nodes) // _ENTRY_POINTS)])


def _beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entries: np.ndarray,
    queries: np.ndarray,
    width: int,
) -> np.ndarray:
    """For each query the ``width`` nodes met with the largest products, best first and padded with -1."""
    # Repeated edges would put a node into a beam twice.
    edges = _without_repeats(edges)
    starts = range(0, len(queries), _LANES)
    return np.vstack(
        [
            _search_lanes(
                points, edges, entries, queries[start : start + _LANES], width
            )
            for start in starts
        ]
    )


def _search_lanes(
    points: np.ndarray,
    edges: np.ndarray,
    entries: np.ndarray,
    queries: np.ndarray,
    width: int,
) -> np.ndarray:
    """A place in a beam is one integer, so that one plain sort merges in a step's finds; ties go to the lower node.

    Its upper bits fall as the product rises, the next hold the node, and the last is set once the node is expanded.
    """
    lanes, node_mask = np.arange(len(queries)), 2 ** (len(points).bit_length() + 1) - 1
    finished, beams = np.full((2, len(lanes), width), _VACANT)
    # The last column stands for the padding, which thus always counts as seen.
    seen = np.zeros((len(lanes), len(points) + 1), bool)
    seen[:, _NONE] = True
    offered = np.tile(entries, (len(lanes), 1))
    while len(lanes):
        cells = offered + seen.shape[1] * lanes[:, None]
        finds = (
            _falling(points.take(offered, axis=0) @ queries[:, :, None])[:, :, 0]
            & ~node_mask
            | offered << 1
        )
        beams = np.hstack([beams, np.where(seen.take(cells), _VACANT, finds)])
        seen.put(cells, True)
        beams.sort(axis=1)
        beams = beams[:, :width]

        best_waiting = np.arange(len(lanes)), (beams & 1).argmin(axis=1)
        expanded = beams[best_waiting]
        beams[best_waiting] = expanded | 1
        if (is_over := expanded & 1 == 1).any():
            finished[lanes[is_over]] = beams[is_over]
            lanes, beams, queries, expanded = (
                own[~is_over] for own in (lanes, beams, queries, expanded)
            )
        offered = edges.take((expanded & node_mask) >> 1, axis=0)
    return np.where(finished == _VACANT, _NONE, (finished & node_mask) >> 1).astype(
        np.int32
    )


def _falling(scores: np.ndarray) -> np.ndarray:
    """Integers in the opposite order of the scores."""
    bits = np.subtract(0.0, scores, dtype=np.float64).view(np.int64)
    return bits ^ (bits >> 63 & _VACANT)


def _robust_prune(
    points: np.ndarray, candidates: np.ndarray, degree: int, factor: float
) -> np.ndarray:
    """For each point, keep the nearest open candidate and close all that lie ``factor`` times nearer to that one."""
    candidates = _without_repeats(
        np.where(candidates == np.arange(len(points))[:, None], _NONE, candidates)
    )
    edges = np.full((len(points), degree), _NONE, np.int32)
    for start in range(0, len(points), _LANES):
        own = candidates[start : start + _LANES]
        lanes = np.arange(len(own))
        offsets = points.take(own, axis=0)
        offsets -= points[start : start + _LANES, None]
        products = offsets @ offsets.transpose(0, 2, 1)
        squares = np.diagonal(products, axis1=1, axis2=2).copy()
        still_open = np.where(own == _NONE, np.inf, squares)
        for slot in range(degree):
            nearest = lanes, still_open.argmin(axis=1)
            is_found = still_open[nearest] < np.inf
            if not is_found.any():
                break
            edges[start : start + _LANES, slot] = np.where(
                is_found, own[nearest], _NONE
            )
            between = squares + squares[nearest][:, None] - 2 * products[nearest]
            np.putmask(still_open, factor**2 * between <= squares, np.inf)
            still_open[nearest] = np.inf
    return edges


def _reversed(edges: np.ndarray) -> np.ndarray:
    """For each node, as many of the nodes that point to it as it has slots; those that rank it highest first."""
    targets = edges.T.ravel()
    order = np.argsort(targets, kind="stable")
    places = shared.places_in_runs(targets[order])
    keep = (targets[order] != _NONE) & (places < edges.shape[1])
    incoming = np.full(edges.shape, _NONE, np.int32)
    incoming[targets[order][keep], places[keep]] = order[keep] % len(edges)
    return incoming


def _without_repeats(edges: np.ndarray) -> np.ndarray:
    edges = np.sort(edges, axis=1)
    edges[:, 1:][edges[:, 1:] == edges[:, :-1]] = _NONE
    return edges


def _with_copies(
    nodes: np.ndarray, first_copy: np.ndarray, most: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a row: for each of its nodes the first ``most`` copies, as later ones lose every tie."""
    asking, slots = np.nonzero(nodes != _NONE)
    order = np.argsort(first_copy, kind="stable")
    starts = np.searchsorted(first_copy[order], nodes[asking, slots])
    copies = np.minimum(np.bincount(first_copy)[nodes[asking, slots]], most)
    pairs = np.repeat(np.arange(len(asking)), copies)
    return asking[pairs], order[starts[pairs] + shared.places_in_runs(pairs)]
