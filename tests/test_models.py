"""Tests for the ML jobs against held-out labels, brute-force results and synthetic ground truth."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from faultline.operators import clustering, scanners, scoring, similarity, templates
from faultline.plans import clients
from faultline.sources.tables import CLIENT_LABELS, HTTP_REQUESTS
from tests.builders import (
    make_repeat_marker,
    timestamp_at,
    make_combined_line,
    create_df,
    create_lines_df,
    make_request,
    create_requests_df,
)
from tests.support import assert_same_rows, collect_sorted_rows, get_stored_tables_dir


def compute_auc(labeled_scores: list[tuple[float, bool]]) -> float:
    """Return the ROC AUC: the fraction of (abusive, benign) pairs ranked correctly, counting ties as half."""
    abusive, benign = (
        np.array([score for score, label in labeled_scores if label == target])
        for target in (True, False)
    )
    assert min(len(abusive), len(benign)) >= 20
    return float(np.mean(np.sign(abusive[:, None] - benign[None, :]) + 1) / 2)


def test_abuse_scores_rank_held_out_clients_without_label_leakage(spark):
    data_dir = get_stored_tables_dir("sf0.1")
    requests_df = HTTP_REQUESTS.read(spark, data_dir)
    labels_df = CLIENT_LABELS.read(spark, data_dir)
    scores_df = clients.abusive_client_scores(spark, data_dir)
    held_out_df = scores_df.filter("label_role = 'test'").join(
        scoring.get_latest_labels(labels_df), "ip"
    )
    assert compute_auc(collect_sorted_rows(held_out_df, "score", "is_abusive")) >= 0.9

    is_held_out = F.col("labelled_ts") >= F.lit(clients.HELD_OUT_FROM)
    flipped_labels_df = labels_df.withColumn(
        "is_abusive", F.col("is_abusive") != is_held_out
    )
    assert collect_sorted_rows(
        scoring.score_abuse(requests_df, flipped_labels_df, clients.HELD_OUT_FROM)
    ) == collect_sorted_rows(scores_df)


def test_assigns_label_roles_and_neutral_scores_with_one_training_class(spark):
    label_events = [
        ("a", False, 0),
        ("a", True, 0),
        ("a", None, 99),
        ("b", False, 0),
        ("b", False, 50),
        ("gone", False, 0),
    ]
    labels = [
        {
            "label_id": label_id,
            "ip": ip,
            "is_abusive": is_abusive,
            "labelled_ts": timestamp_at(second),
        }
        for label_id, (ip, is_abusive, second) in enumerate(label_events)
    ]
    requests_df = create_requests_df(
        spark,
        (make_request(0, None, None, ip=ip, url=None) for ip in ("a", "b", "c", None)),
    )
    scores_df = scoring.score_abuse(
        requests_df, create_df(spark, CLIENT_LABELS, labels), timestamp_at(50)
    )
    assert collect_sorted_rows(scores_df) == [
        ("a", "train", 0.5),
        ("b", "test", 0.5),
        ("c", "unlabelled", 0.5),
    ]


def test_anomaly_scores_detect_abusive_clients_without_labels(spark):
    data_dir = get_stored_tables_dir("sf0.1")
    max_scores_df = (
        clients.client_anomaly_scores(spark, data_dir)
        .groupBy("ip")
        .agg(F.max("score").alias("score"))
    )
    labeled_df = max_scores_df.join(
        scoring.get_latest_labels(CLIENT_LABELS.read(spark, data_dir)), "ip"
    )
    assert compute_auc(collect_sorted_rows(labeled_df, "score", "is_abusive")) >= 0.8


def test_anomaly_is_attributed_to_rarest_signal(spark):
    rows = [
        make_request(0, i * 70, 200, ip=f"c{client}")
        for client in range(99)
        for i in range(8)
    ]
    rows += [make_request(0, i * 70, 401, ip="guesser") for i in range(8)] + [
        make_request(0, None, ip=None)
    ]
    scores_df = scoring.score_anomalies(create_requests_df(spark, rows))
    assert_same_rows(
        collect_sorted_rows(scores_df.filter("score > 0")),
        [("guesser", timestamp_at(0), 8, 2.0, "denied")],
    )
    assert scores_df.count() == 100


def generate_client_requests(
    rng: random.Random, status_weights, size: int
) -> list[dict]:
    """Generate `size` requests per client, sampling statuses 200, 404, 401 and 500 with that client's weights."""
    return [
        make_request(0, 0, status, ip=f"c{client}", url=f"/{rng.randrange(size)}")
        for client, weights in enumerate(status_weights)
        for status in rng.choices((200, 404, 401, 500), weights, k=size)
    ]


def squared_error(points: np.ndarray, cluster_ids: np.ndarray) -> float:
    return sum(
        ((points[cluster_ids == k] - points[cluster_ids == k].mean(axis=0)) ** 2).sum()
        for k in set(cluster_ids)
    )


def collect_points_and_clusters(df) -> tuple[np.ndarray, np.ndarray]:
    matrix = np.array(
        [
            row[1:]
            for row in collect_sorted_rows(
                df, "ip", *clustering.FEATURE_COLUMNS, "group_id"
            )
        ]
    )
    return matrix[:, :-1], matrix[:, -1]


def test_clustering_matches_brute_force_optimum(spark):
    rng = random.Random(8)
    rows = generate_client_requests(
        rng, [[rng.random() for _ in range(4)] for _ in range(8)], size=12
    )
    rows += [
        make_request(0, 0, None),
        make_request(0, 0, ip=None),
        make_request(0, 0, url=None),
    ]
    points, cluster_ids = collect_points_and_clusters(
        clustering.cluster_clients(create_requests_df(spark, rows), groups=3)
    )
    min_error = min(
        squared_error(points, np.array(assignment))
        for assignment in itertools.product(range(3), repeat=len(points))
    )
    assert len(points) == 8
    assert squared_error(points, cluster_ids) == pytest.approx(min_error)


def test_clustering_converges_on_synthetic_clusters_regardless_of_row_order(spark):
    rng = random.Random(9)
    status_weights = [
        (9, 1, 0, 0),
        (1, 9, 0, 0),
        (1, 0, 9, 0),
        (1, 0, 0, 9),
        (5, 0, 0, 5),
        (5, 5, 0, 0),
    ]
    true_labels = [0] * 200 + [label for label in range(6) for _ in range(20)]
    rows = generate_client_requests(
        rng, [status_weights[label] for label in true_labels], size=60
    )
    result_df = clustering.cluster_clients(create_requests_df(spark, rows))
    reordered_df = clustering.cluster_clients(
        create_requests_df(spark, rows[::-1]).repartition(5)
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(reordered_df)

    points, cluster_ids = collect_points_and_clusters(result_df)
    labels_in_ip_order = np.array(
        [true_labels[client] for client in sorted(range(len(true_labels)), key=str)]
    )
    centroids = np.array([points[cluster_ids == k].mean(axis=0) for k in range(6)])
    assert (
        squared_error(points, cluster_ids)
        <= squared_error(points, labels_in_ip_order) * 1.001
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == cluster_ids
    ).all()


def test_clustering_handles_many_distinct_points(spark):
    rng = np.random.default_rng(3)
    true_centroids = rng.uniform(0.2, 0.8, (6, 4))
    true_labels = rng.choice(6, 25_000, p=[0.7, 0.1, 0.1, 0.05, 0.04, 0.01])
    points = true_centroids[true_labels] + rng.normal(0, 0.04, (len(true_labels), 4))
    points_df = spark.createDataFrame(
        pa.table(
            [np.arange(len(points)), *points.T], ["row", *clustering.FEATURE_COLUMNS]
        )
    )
    cluster_ids = np.array(
        [
            cluster_id
            for _, cluster_id in collect_sorted_rows(
                clustering.cluster_points(points_df), "row", "group_id"
            )
        ]
    )
    centroids = np.array([points[cluster_ids == k].mean(axis=0) for k in range(6)])
    assert squared_error(points, cluster_ids) <= 1.05 * squared_error(
        points, true_labels
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == cluster_ids
    ).mean() >= 0.995
    assert [
        row[1]
        for row in collect_sorted_rows(
            clustering.cluster_points(points_df.repartition(7)), "row", "group_id"
        )
    ] == list(cluster_ids)


def test_lsh_limits_candidate_pairs_for_scanners_sharing_a_wordlist(spark):
    rng = random.Random(11)
    item_sets = [frozenset(rng.sample(range(400), 40)) for _ in range(400)]
    item_sets += [
        frozenset([*sorted(items)[:27], *range(400 + 13 * n, 413 + 13 * n)])
        for n, items in enumerate(item_sets[:100])
    ]
    item_sets += item_sets[:5]
    items_df = spark.createDataFrame(
        [(owner, item) for owner, items in enumerate(item_sets) for item in items],
        "owner int, item int",
    )
    pairs = itertools.combinations(enumerate(item_sets), 2)
    expected = {
        (a, b, len(set_a & set_b))
        for (a, set_a), (b, set_b) in pairs
        if 2 * len(set_a & set_b) >= len(set_a | set_b)
    }
    actual = set(
        collect_sorted_rows(
            similarity.find_similar_sets(items_df, min_size=10, min_similarity=0.5),
            "owner_a",
            "owner_b",
            "overlap",
        )
    )
    assert {(n, 500 + n, 40) for n in range(5)} <= actual <= expected and len(
        actual
    ) >= 0.95 * len(expected)

    set_items_df = items_df.selectExpr(
        "owner AS set",
        "item",
        "40 AS size",
        *(f"0 AS bits_{word}" for word in range(4)),
    )
    assert similarity.find_band_collisions(set_items_df, 0.5, 0.002).select(
        "set_a", "set_b"
    ).distinct().count() < 2 * len(expected)


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    rows = [
        make_request(0, 0, status, ip=ip)
        for ip, status in (("a", 200), ("b", 200), ("c", 404))
    ]
    assert collect_sorted_rows(
        clustering.cluster_clients(create_requests_df(spark, rows)), "ip", "group_id"
    ) == [
        ("a", 0),
        ("b", 0),
        ("c", 1),
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.75])
def test_similar_scanners_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(10)
    path_sets = {
        f"c{client:02d}": set(rng.sample(range(24), rng.randint(3, 20)))
        for client in range(60)
    }
    path_sets |= {f"twin{i}": path_sets["c00"] | set(range(30, 36)) for i in range(3)}
    rows = [
        make_request(0, 0, ip=ip, url=f"/{path}?{ip}")
        for ip, paths in path_sets.items()
        for path in paths
    ]
    expected = [
        (
            a,
            b,
            len(path_sets[a] & path_sets[b]),
            len(path_sets[a] & path_sets[b]) / len(path_sets[a] | path_sets[b]),
        )
        for a, b in itertools.combinations(
            sorted(ip for ip in path_sets if len(path_sets[ip]) >= 5), 2
        )
    ]
    result_df = scanners.find_similar_scanners(
        create_requests_df(spark, rows), min_paths=5, min_similarity=threshold
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [pair for pair in expected if pair[3] >= threshold],
    )


def test_extracts_expected_templates_and_covers_all_rejected_lines(spark):
    # Synthetic server messages and log lines in formats the parser rejects.
    rng = random.Random(11)
    names = ["".join(rng.choices("abcdefgh", k=8)) for _ in range(40)]
    lines_by_template = {
        "[warn] upstream pool-<n> slow: <n> ms": [
            f"[warn] upstream pool-{n % 3} slow: {n}7 ms" for n in range(25)
        ],
        "session closed for <*> by peer": [
            f"session closed for {name} {name} by peer" for name in names
        ],
        "<address> - - [<time>] <request> <status>": [
            make_combined_line(n).split(' 12 "')[0] for n in range(7)
        ],
        "<long-address> - - [<time>] <request> <status> <size> <quoted> <quoted>": [
            make_combined_line(n, ip=f"2001:db8::{n:x}") for n in range(20)
        ],
        "": ["", ""],
        "<*>": ["seen once", "x"],
    }
    valid_lines = [make_combined_line(0), make_repeat_marker(make_combined_line(0), 2)]
    lines_df = create_lines_df(
        spark, [*itertools.chain(*lines_by_template.values()), *valid_lines]
    )
    actual = collect_sorted_rows(
        templates.extract_rejected_templates(lines_df),
        "template",
        "line_count",
        "example_line",
        "share",
    )
    assert [row[:3] for row in actual] == sorted(
        (template, len(lines), lines[0])
        for template, lines in lines_by_template.items()
    )
    assert sum(row[3] for row in actual) == pytest.approx(1)
