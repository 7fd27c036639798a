"""Tests for graph-based and exact vector search against a brute-force baseline."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from faultline.llm import exact_search, graph_search
from faultline.llm import vectors as shared
from tests.llm.corpus import create_embeddings_df
from tests.support import assert_same_rows, collect_sorted_rows

INVALID_EMBEDDINGS = [
    (90, None),
    (91, []),
    (92, [1.0, None]),
    (93, [float("nan"), 1.0]),
    (94, [1.0, float("inf")]),
    (None, [9.0, 9.0]),
]


def brute_force_knn(vectors: np.ndarray, query_stride: int, k: int) -> list[tuple]:
    rows = []
    for query_id in range(0, len(vectors), query_stride):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id].item())
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def random_vectors(kind: str, count: int) -> np.ndarray:
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(count, 32)) / 6
    if kind == "uneven":
        vectors *= rng.lognormal(0, 0.5, (count, 1)) * np.linspace(2, 0.1, 32)
    if kind == "copies":
        vectors[::3] = vectors[0]
    if kind == "near copies":
        vectors[::3] = vectors[0] + vectors[::3] / 100
    return vectors.astype(np.float32).astype(np.float64)


@pytest.mark.parametrize("kind", ["even", "uneven", "copies", "near copies"])
def test_graph_search_reaches_90_percent_recall_with_exact_scores(spark, kind):
    vectors = random_vectors(kind, 3_000)
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    index = graph_search.build_index(embeddings_df, shard_size=1_500)
    result_df = graph_search.search(
        index, embeddings_df.filter("vec_id % 20 = 0"), queries_per_block=15
    ).cache()
    expected_df = spark.createDataFrame(
        brute_force_knn(vectors, 20, 20), result_df.schema
    )
    assert (
        index.nodes.count() == len(vectors) and result_df.count() == expected_df.count()
    )
    assert graph_search.compute_recall(result_df, expected_df) >= 0.9
    assert all(
        score == np.cumsum(vectors[query_id] * vectors[vec_id])[-1]
        for query_id, _, vec_id, score in result_df.collect()
    )
    result_df.unpersist()


@pytest.mark.parametrize("width", [64, 384])
def test_graph_search_maintains_recall_on_full_shard_across_dimensions(spark, width):
    vectors = np.random.default_rng(23).normal(size=(8_192, width)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    )
    result_df = graph_search.search(
        graph_search.build_index(embeddings_df),
        embeddings_df.filter("vec_id % 100 = 0"),
    )
    recall = graph_search.compute_recall(
        result_df,
        spark.createDataFrame(brute_force_knn(vectors, 100, 20), result_df.schema),
    )
    print("recall:", recall)
    assert recall >= 0.9


def test_pruning_keeps_edges_in_different_directions():
    points = np.array([[0.0, 0.0], [1.0, 0.0], [1.1, 0.0], [0.0, 1.5], [-2.0, 0.0]])
    edges = graph_search._robust_prune(points, np.tile(np.arange(5), (5, 1)), 4, 1.2)
    assert edges[0].tolist() == [1, 3, 4, -1]


def test_wide_beam_ranks_mixed_sign_scores_and_breaks_ties_by_lowest_index():
    points = np.array([[-2.0], [3.0], [0.0], [-2.0], [1e300], [3.0], [-0.0], [-1e-300]])
    ring_edges = np.roll(np.arange(8), -1)[:, None]
    beams = graph_search._beam_search(
        points, ring_edges, np.array([5]), np.array([[1.0], [-1.0]]), 9
    )
    assert beams.tolist() == [
        [4, 1, 5, 2, 6, 7, 0, 3, -1],
        [0, 3, 7, 2, 6, 1, 5, 4, -1],
    ]


def test_graph_search_handles_edge_case_embeddings(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (3, [-1.0, 0.0]),
        (4, [7.0, 7.0, 7.0]),
    ]
    embeddings_df = create_embeddings_df(
        spark, [*valid_rows, *INVALID_EMBEDDINGS, (5, [0.0, 0.0])]
    ).withColumns({"vector": F.lit(1), "shard": F.lit(1)})
    result_df = graph_search.search(
        graph_search.build_index(embeddings_df),
        embeddings_df.filter("vec_id not in (1, 2, 3)"),
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]


@pytest.mark.parametrize(
    "kind, scale", [("even", 256), ("even", 4), ("copies", 256), ("uneven", None)]
)
def test_exact_search_with_pruning_matches_brute_force(spark, kind, scale):
    vectors = random_vectors(kind, 2_000)
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    if scale:
        vectors = np.floor(vectors * scale).astype(int)
    queries_df = embeddings_df.filter("vec_id % 25 = 0")
    result_df = exact_search.top_inner_products(
        embeddings_df, queries_df, scale=scale, shard_size=100, queries_per_block=50
    )
    assert dict(result_df.dtypes)["score"] == ("bigint" if scale else "double")
    assert_same_rows(result_df.collect(), brute_force_knn(vectors, 25, 5))


@pytest.mark.parametrize("kind, share", [("even", 0.15), ("uneven", 0.02)])
def test_exact_search_prunes_most_pairs_before_full_scoring(kind, share):
    vectors = random_vectors(kind, 5_000)
    ids = np.arange(5_000)
    shard = exact_search.NormSortedShard.of(ids, vectors, 5, 0.85)
    _, scored_count = shard.search(
        ids[:100], vectors[:100], 5, True, (ids[:0], ids[:0], np.zeros(0))
    )
    assert scored_count < share * 100 * len(vectors)


def test_exact_search_handles_edge_case_embeddings(spark):
    valid_rows = [
        (0, [0.0, 0.0]),
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, [0.0, 1.0]),
        (3, [7.0]),
    ]
    embeddings_df = create_embeddings_df(
        spark, [*valid_rows, *INVALID_EMBEDDINGS]
    ).withColumn("score", F.lit("clash"))
    result_df = exact_search.top_inner_products(
        embeddings_df, embeddings_df.filter("vec_id != 2"), scale=256
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 1, 0),
        (0, 2, 2, 0),
        (1, 1, 0, 0),
        (1, 2, 2, -256),
    ]


def test_large_magnitude_vectors_get_exact_scores_clamped_to_int64(spark):
    vectors = [
        [1.0, 1.0, 1.0],
        [2e7, 0.0, 0.0],
        [3e38, 0.5, -3e38],
        [2.0**45, 1 / 256, 0.0],
        [3e38] * 3,
        [-3e38] * 3,
    ]
    embeddings_df = create_embeddings_df(spark, enumerate(vectors))
    result_df = exact_search.top_inner_products(
        embeddings_df, embeddings_df.filter("vec_id = 0"), scale=256
    )
    expected = [
        (4, 2**63 - 1),
        (3, 2**61 + 256),
        (1, 20_000_000 * 2**16),
        (2, 2**15),
        (5, -(2**63)),
    ]
    assert [row[2:] for row in collect_sorted_rows(result_df)] == expected


def test_distinct_vectors_with_same_id_are_separate_candidates_and_queries(spark):
    embeddings_df = create_embeddings_df(
        spark, [(0, [1.0, 0.0]), (0, [-1.0, 0.0]), (3, [0.25, 0.0]), (3, [9.0, 0.0])]
    )
    queries_df = embeddings_df.filter("vec_id = 0")
    expected = [(0, 1, 3, -0.25), (0, 1, 3, 9), (0, 2, 3, -9), (0, 2, 3, 0.25)]
    assert (
        collect_sorted_rows(exact_search.top_inner_products(embeddings_df, queries_df))
        == expected
    )
    assert (
        collect_sorted_rows(
            graph_search.search(graph_search.build_index(embeddings_df), queries_df)
        )
        == expected
    )


def test_each_task_emits_k_rows_per_query_regardless_of_shard_count(spark, monkeypatch):
    monkeypatch.setattr(
        shared, "ranked", lambda df, k: df.withColumn("task", F.spark_partition_id())
    )
    embeddings_df = create_embeddings_df(
        spark, enumerate(random_vectors("even", 2_000).tolist())
    )
    result_df = exact_search.top_inner_products(
        embeddings_df, embeddings_df.filter("vec_id < 10"), shard_size=10
    )
    assert collect_sorted_rows(
        result_df.groupBy("task", "query_id").count().select("count").distinct()
    ) == [(5,)]


def test_empty_input_returns_no_rows(spark):
    empty_df = create_embeddings_df(spark, [])
    assert (
        graph_search.search(graph_search.build_index(empty_df), empty_df).count() == 0
    )
    assert exact_search.top_inner_products(empty_df, empty_df).count() == 0
