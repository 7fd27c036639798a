"""Jobs for sessionization, abuse detection and client behaviour modelling."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from faultline.operators import abuse, clients, clustering, funnel, scanners, scoring
from faultline.operators.parsing import parse_requests
from faultline.sources.tables import ARCHIVED_LINES, CLIENT_LABELS, HTTP_REQUESTS

SIGNIN_PATH = "/signin"

# Labels at or after this timestamp are held out from training as the test set.
HELD_OUT_FROM = datetime.datetime(2025, 4, 14, tzinfo=datetime.timezone.utc)


def client_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests into visits, to measure how many contain errors and how many end with one."""
    return clients.find_visits(HTTP_REQUESTS.read(spark, data_dir))


def credential_guessing(
    spark: SparkSession, data_dir: str, signin_path: str = SIGNIN_PATH
) -> DataFrame:
    """Flag sign-ins that succeed within ten minutes of five or more denied attempts from the same client."""
    return abuse.find_brute_force_signins(
        HTTP_REQUESTS.read(spark, data_dir), signin_path
    )


def request_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients that would be throttled by a rate limit of two requests per second with a burst size of ten."""
    return abuse.find_floods(HTTP_REQUESTS.read(spark, data_dir))


def path_scanners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect clients that probe many missing paths once each, which never triggers the (URL, client) alert rule."""
    return abuse.find_path_scans(
        parse_requests(ARCHIVED_LINES.read(spark, data_dir), timed=True)
    )


def similar_scanners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of clients that probe nearly the same missing paths, suggesting a shared tool or operator."""
    return scanners.find_similar_scanners(HTTP_REQUESTS.read(spark, data_dir))


def scanner_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group scanners into connected components by shared rare paths, so they can be blocked together."""
    return scanners.find_campaigns(HTTP_REQUESTS.read(spark, data_dir))


def abusive_client_scores(
    spark: SparkSession, data_dir: str, held_out_from: datetime.datetime = HELD_OUT_FROM
) -> DataFrame:
    """Train an abuse classifier on analyst labels, and score every client based on its requests."""
    return scoring.score_abuse(
        HTTP_REQUESTS.read(spark, data_dir),
        CLIENT_LABELS.read(spark, data_dir),
        held_out_from,
    )


def client_behaviour_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients by behaviour into up to six groups, such as shoppers, scanners and retrying apps."""
    return clustering.cluster_clients(HTTP_REQUESTS.read(spark, data_dir))


def client_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per client and hour, to detect abuse not covered by rules or labels."""
    return scoring.score_anomalies(HTTP_REQUESTS.read(spark, data_dir))


def checkout_funnel_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily visits that drop off after an error at each funnel stage, from product page to completed order."""
    return funnel.compute_funnel_losses(HTTP_REQUESTS.read(spark, data_dir))
