"""Score client behaviour using supervised abuse classification and unsupervised anomaly detection."""

from __future__ import annotations

import datetime
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.clock import HOUR, MINUTE, bucket_index, bucket_start
from faultline.functions.http import (
    is_denied,
    is_not_found,
    is_server_error,
    extract_path,
)
from faultline.operators.scaling import materialize
from faultline.operators.selection import drop_nulls

THROTTLED_STATUS = 429

# Count signals count requests by category; spread signals describe their distribution over paths and time.
COUNT_SIGNALS = (
    "not_found",
    "denied",
    "throttled",
    "server_errors",
    "posts",
    "without_referrer",
)
SPREAD_SIGNALS = ("missing_paths", "requests_per_second", "requests_per_minute")
SIGNALS = ("requests", *COUNT_SIGNALS, *SPREAD_SIGNALS)

_APPROX_DISTINCT_RSD = 0.1
_BINS_PER_DOUBLING = 4


def aggregate_signals(requests: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute :data:`SIGNALS` in a single aggregation with fixed-size state per key.

    The two request rates are averaged over the seconds and minutes in which the key was active.
    """

    def approx_distinct(value: Column) -> Column:
        return F.approx_count_distinct(value, _APPROX_DISTINCT_RSD)

    def request_rate(bucket_seconds: int) -> Column:
        return F.count("log_ts") / F.greatest(
            approx_distinct(bucket_index("log_ts", bucket_seconds)), F.lit(1)
        )

    return requests.groupBy(*keys).agg(
        F.count("*").alias("requests"),
        F.count_if(is_not_found()).alias("not_found"),
        F.count_if(is_denied()).alias("denied"),
        F.count_if(F.col("status") == THROTTLED_STATUS).alias("throttled"),
        F.count_if(is_server_error()).alias("server_errors"),
        F.count_if(F.upper("method") == "POST").alias("posts"),
        F.count_if(F.coalesce("referrer", F.lit("")).isin("", "-")).alias(
            "without_referrer"
        ),
        approx_distinct(F.when(is_not_found(), extract_path())).alias("missing_paths"),
        request_rate(1).alias("requests_per_second"),
        request_rate(MINUTE).alias("requests_per_minute"),
    )


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return each client's latest non-null ``is_abusive`` label and its ``labelled_ts``."""
    latest_label = F.max(F.struct("labelled_ts", "label_id", "is_abusive")).alias(
        "verdict"
    )
    client_labels = drop_nulls(labels, "is_abusive").groupBy("ip").agg(latest_label)
    return client_labels.select("ip", "verdict.is_abusive", "verdict.labelled_ts")


def score_abuse(
    requests: DataFrame,
    labels: DataFrame,
    holdout_start: datetime.datetime,
    *,
    regularization: float = 0.02,
) -> DataFrame:
    """Predict each client's abuse probability using logistic regression on its behavioural signals.

    The model is trained only on labels assigned before ``holdout_start``; later labels are held out for testing.
    ``label_role`` identifies each client's split. If either class is absent from the training set, all scores are 0.5.
    """
    label_role = (
        F.when(F.col("labelled_ts").isNull(), "unlabelled")
        .when(F.col("labelled_ts") < F.lit(holdout_start), "train")
        .otherwise("test")
    )
    features = [F.log1p(name) for name in SIGNALS] + [
        F.col(name) / F.col("requests") for name in COUNT_SIGNALS
    ]
    clients = materialize(
        aggregate_signals(drop_nulls(requests, "ip"), "ip")
        .join(get_latest_labels(labels), "ip", "left")
        .select(
            "ip",
            label_role.alias("label_role"),
            F.array(*features).alias("features"),
            F.when(label_role == "train", F.col("is_abusive").cast("double")).alias(
                "label"
            ),
        )
    )
    training = drop_nulls(clients, "label")
    if training.select("label").distinct().count() < 2:
        return clients.select("ip", "label_role", F.lit(0.5).alias("score"))

    estimator = LogisticRegression(regParam=regularization, maxIter=30, tol=1e-4)
    model = estimator.fit(training.withColumn("features", array_to_vector("features")))
    # The coefficients' low-order bits depend on task completion order, so round them for reproducible scores.
    intercept, *weights = (
        round(float(value), 6) for value in (model.intercept, *model.coefficients)
    )
    margin = intercept + sum(
        F.col("features")[i] * weight for i, weight in enumerate(weights)
    )
    return clients.select("ip", "label_role", (1 / (1 + F.exp(-margin))).alias("score"))


def score_anomalies(requests: DataFrame, *, period_seconds: int = HOUR) -> DataFrame:
    """Compute an anomaly score for each client and hour, relative to all client-hours.

    A signal's surprisal is -log10 of the fraction of client-hours at or above its level, so 2 means one in
    a hundred. ``score`` is the sum of the surprisals, as in ECOD (Li et al., 2022), and ``main_signal`` is the
    largest contributor. The method is unsupervised and non-parametric. Levels are logarithmic bins, so the
    histograms have a few hundred entries regardless of traffic volume.
    """
    client_hours = materialize(
        aggregate_signals(
            drop_nulls(requests, "ip", "log_ts"),
            "ip",
            bucket_start("log_ts", period_seconds).alias("hour_start"),
        )
    )
    levels = {
        name: F.floor(F.log2(F.col(name) + 1) * _BINS_PER_DOUBLING).cast("int")
        for name in SIGNALS
    }
    binned_signals = client_hours.withColumns(levels).unpivot(
        [], list(SIGNALS), "signal", "level"
    )
    histograms: dict[str, dict[int, int]] = {name: {} for name in SIGNALS}
    for signal, level, count in (
        binned_signals.groupBy("signal", "level").count().collect()
    ):
        histograms[signal][level] = count

    surprisals = {
        name: F.get(F.lit(_compute_surprisal_by_level(histograms[name])), levels[name])
        for name in SIGNALS
    }
    top_signal = F.greatest(
        *(
            F.struct(F.col(name).alias("value"), F.lit(name).alias("name"))
            for name in SIGNALS
        )
    )
    return client_hours.withColumns(
        {"request_count": F.col("requests"), **surprisals}
    ).select(
        "ip",
        "hour_start",
        "request_count",
        sum(map(F.col, SIGNALS)).alias("score"),
        F.when(top_signal["value"] > 0, top_signal["name"]).alias("main_signal"),
    )


def _compute_surprisal_by_level(histogram: dict[int, int]) -> list[float]:
    """Return -log10 of the upper-tail probability for each level from 0 to the highest observed."""
    total = tail_count = sum(histogram.values())
    surprisals = [0.0]
    for level in range(max(histogram, default=0)):
        tail_count -= histogram.get(level, 0)
        surprisals.append(math.log10(total / tail_count))
    return surprisals
