"""K-means clustering of clients by behaviour. Only centroids are collected to the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faultline.functions.http import is_denied, is_not_found, is_server_error
from faultline.operators.scaling import Stages, materialize
from faultline.operators.selection import drop_nulls

FEATURE_COLUMNS = (
    "not_found_share",
    "denied_share",
    "server_error_share",
    "url_variety",
)

# Features and squared distances are summed as fixed-point integers in these units, so that the sums do not
# depend on row order.
_COORDINATE_UNIT = 2.0**-30
_DISTANCE_UNIT = 2.0**-40

# The values have up to 42 bits. Splitting them into high and low halves keeps sums over a trillion clients in 64 bits.
_HALF = 2**21

# Runs are compared once an iteration reassigns at most this fraction of the clients.
_COARSE_TOLERANCE = 0.03


def build_client_features(requests: DataFrame) -> DataFrame:
    """Compute each client's ``request_count`` and the four :data:`FEATURE_COLUMNS`, which range from 0 to 1."""
    conditions = {
        "not_found_share": is_not_found(),
        "denied_share": is_denied(),
        "server_error_share": is_server_error(),
    }
    url_counts = (
        drop_nulls(requests, "ip", "url", "status")
        .groupBy("ip", "url")
        .agg(
            F.count("*").alias("requests"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )
    request_count = F.sum("requests")
    return url_counts.groupBy("ip").agg(
        request_count.alias("request_count"),
        *((F.sum(name) / request_count).alias(name) for name in conditions),
        (F.count("*") / request_count).alias("url_variety"),
    )


def cluster_clients(
    requests: DataFrame, *, groups: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster the output of :func:`build_client_features` and add ``group_id``. The result is deterministic."""
    return cluster_points(
        materialize(build_client_features(requests)), groups=groups, seed=seed
    )


def cluster_points(
    points: DataFrame,
    *,
    groups: int = 6,
    n_runs: int = 16,
    tolerance: float = 0.002,
    seed: int = 0,
) -> DataFrame:
    """Cluster rows by :data:`FEATURE_COLUMNS` and add ``group_id``, independently of row order and partitioning.

    A single k-means run often ends in a poor local optimum, and MLlib's initialization depends on partitioning. Instead,
    ``n_runs`` runs start from hash-sampled centroids and share each pass over the data until their costs can be compared.
    The best run continues until at most a ``tolerance`` fraction of rows is closer to another cluster's mean.
    """
    with Stages() as stages:
        weighted_points = stages.materialize(
            points.groupBy(*FEATURE_COLUMNS).agg(F.count("*").alias("clients"))
        )
        initial_centroids = _init_centroids(weighted_points, groups, n_runs, seed)
        if not initial_centroids.size:
            return points.withColumn("group_id", F.lit(0))
        best_run = _converge_and_select_best(
            weighted_points,
            _run_lloyd_steps(weighted_points, initial_centroids, initial_centroids),
            max(_COARSE_TOLERANCE, tolerance),
        )
        centroids = _converge_and_select_best(
            weighted_points, [best_run], tolerance
        ).centres
    return points.withColumn(
        "group_id", _nearest_centroid(centroids[np.lexsort(centroids.T)])
    )


@dataclass(frozen=True)
class _LloydStep:
    """Result of one Lloyd iteration: the sum of squared distances to ``centres`` and the updated cluster ``means``."""

    error: int
    centres: np.ndarray
    means: np.ndarray
    moved_share: float


def _converge_and_select_best(
    points: DataFrame, steps: Sequence[_LloydStep], tolerance: float
) -> _LloydStep:
    """Iterate each run until its next step would reassign at most ``tolerance`` of the clients, and return the best."""
    converged = []
    while steps:
        next_steps = _run_lloyd_steps(
            points, [step.means for step in steps], [step.centres for step in steps]
        )
        converged += [
            step
            for step, next_step in zip(steps, next_steps)
            if next_step.moved_share <= tolerance
        ]
        steps = [
            next_step for next_step in next_steps if next_step.moved_share > tolerance
        ]
    return min(converged, key=lambda step: step.error)


def _init_centroids(
    points: DataFrame, groups: int, n_runs: int, seed: int
) -> np.ndarray:
    """Initialize all runs at once with k-means++, using the minimum exponential key for weighted sampling."""
    initial_centroids = np.zeros((n_runs, 0, len(FEATURE_COLUMNS)))

    def sample_candidates(
        features: np.ndarray, batch: pa.RecordBatch, distance_fn: Callable
    ) -> Iterator[dict]:
        variates = batch["lots"].flatten().to_numpy().reshape(-1, n_runs)
        for run, centroids in enumerate(initial_centroids):
            weights = batch["clients"].to_numpy() * distance_fn(centroids).min(
                axis=1, initial=len(FEATURE_COLUMNS)
            )
            sample_keys = np.divide(
                variates[:, run],
                weights,
                out=np.full(len(weights), np.inf),
                where=weights > 0,
            )
            if weights.any():
                yield {
                    "run": run,
                    "time": sample_keys.min(),
                    "point": features[sample_keys.argmin()],
                }

    for centroid_index in range(groups):
        hash_expr = f"shiftrightunsigned(xxhash64({', '.join(FEATURE_COLUMNS)}, run, {centroid_index}, {seed}), 11)"
        variates = F.expr(
            f"transform(sequence(1, {n_runs}), run -> -ln(({hash_expr} + 1) / pow(2, 53)))"
        )
        candidates = _summarize_batches(
            points.withColumn("lots", variates),
            sample_candidates,
            "run long, time double, point array<double>",
        )
        samples = sorted(
            candidates.groupBy("run")
            .agg(F.min(F.struct("time", "point"))["point"])
            .collect()
        )
        if not samples:
            break
        initial_centroids = np.concatenate(
            [initial_centroids, [[point] for _, point in samples]], axis=1
        )
    return initial_centroids


def _run_lloyd_steps(
    points: DataFrame,
    centroids: Sequence[np.ndarray],
    previous_centroids: Sequence[np.ndarray],
) -> list[_LloydStep]:
    """Perform one Lloyd iteration per run, tracking how many clients changed cluster since ``previous_centroids``."""
    stat_columns = ("clients", "moved", "error", *FEATURE_COLUMNS)
    units = np.array([1, 1, _DISTANCE_UNIT, *[_COORDINATE_UNIT] * len(FEATURE_COLUMNS)])

    def compute_partial_sums(
        features: np.ndarray, batch: pa.RecordBatch, distance_fn: Callable
    ) -> Iterator[dict]:
        weights = batch["clients"].to_numpy()
        for run, (current, previous) in enumerate(zip(centroids, previous_centroids)):
            squared_distances = distance_fn(current)
            labels = squared_distances.argmin(axis=1)
            is_reassigned = labels != distance_fn(previous).argmin(axis=1)
            scaled_stats = (
                np.column_stack(
                    [
                        np.ones(len(is_reassigned)),
                        is_reassigned,
                        squared_distances.min(axis=1),
                        features,
                    ]
                )
                / units
            )
            halves = np.divmod(scaled_stats.astype(np.int64), _HALF)
            for cluster in np.unique(labels):
                member_indices = np.flatnonzero(labels == cluster)
                high, low = (
                    (weights[member_indices] @ half[member_indices]).astype(object)
                    for half in halves
                )
                yield {
                    "run": run,
                    "group": cluster,
                    **dict(zip(stat_columns, high * _HALF + low)),
                }

    schema = "run long, group long, " + ", ".join(
        f"{name} decimal(38, 0)" for name in stat_columns
    )
    totals = np.zeros((len(centroids), len(centroids[0]), len(stat_columns)), object)
    for run, cluster, *sums in (
        _summarize_batches(points, compute_partial_sums, schema)
        .groupBy("run", "group")
        .agg(*map(F.sum, stat_columns))
        .collect()
    ):
        totals[run, cluster] = [int(value) for value in sums]

    def build_step(run_centroids: np.ndarray, sums: np.ndarray) -> _LloydStep:
        sizes, n_reassigned, costs = sums[:, :3].T
        means = (sums[:, 3:] / np.maximum(sizes, 1)[:, None]).astype(
            float
        ) * _COORDINATE_UNIT
        return _LloydStep(
            costs.sum(),
            run_centroids,
            np.where((sizes > 0)[:, None], means, run_centroids),
            n_reassigned.sum() / sizes.sum(),
        )

    return list(map(build_step, centroids, totals))


def _summarize_batches(
    points: DataFrame, summarize: Callable[..., Iterator[dict]], schema: str
) -> DataFrame:
    """Reduce each Arrow batch with ``summarize``, passing the features, the batch and a squared-distance function."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    # This function is nested so it is pickled by value and executors don't need this package installed.
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.column_stack(
                [batch[name].to_numpy() for name in FEATURE_COLUMNS]
            )
            rows = summarize(
                features,
                batch,
                lambda centroids: ((features[:, None] - centroids) ** 2).sum(axis=2),
            )
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    return points.mapInArrow(process_batches, schema)


def _nearest_centroid(centroids: np.ndarray) -> Column:
    def squared_distance(centroid: np.ndarray) -> Column:
        deltas = [
            F.col(name) - float(value) for name, value in zip(FEATURE_COLUMNS, centroid)
        ]
        return sum(delta * delta for delta in deltas)

    distances = F.array(*map(squared_distance, centroids))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
