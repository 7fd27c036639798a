"""Tests for physical plan properties that matter at scale but are not visible in results on small data."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.operators.scaling import skew_safe_join
from faultline.plans import alerting, clients, delivery, lines, pages, traffic

# Batch jobs whose joins and windows appear in the plan of the returned DataFrame.
PLANNED_JOBS = [
    lines.decode_topic_payloads,
    lines.extract_get_status,
    lines.parse_combined_lines,
    lines.expand_repeat_markers,
    alerting.windowed_error_counts,
    alerting.error_bursts,
    alerting.bursts_missed_by_fixed_windows,
    alerting.alert_threshold_backtest,
    alerting.evaluate_alert_rules,
    alerting.compare_alert_clocks,
    alerting.alert_incidents,
    alerting.repeat_offenders,
    traffic.error_frequency_by_ip,
    traffic.error_frequency_by_network,
    traffic.error_heavy_prefixes,
    traffic.error_rate_timeline,
    traffic.hourly_error_forecast,
    traffic.status_rollup,
    pages.error_count_spikes,
    pages.broken_links,
    clients.client_visits,
    clients.credential_guessing,
    delivery.topic_offset_gaps,
    delivery.rejected_lines_report,
    delivery.reconcile_archive_with_topic,
]


def get_explain_output(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@pytest.mark.parametrize("job", PLANNED_JOBS, ids=lambda job: job.__name__)
def test_plan_has_no_python_udf_cartesian_product_or_forced_broadcast(
    spark, settings, awkward_dir, job
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_explain_output(job(spark, awkward_dir))
    assert not [
        node for node in ("EvalPython", "CartesianProduct", "Broadcast") if node in plan
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = get_explain_output(
        alerting.windowed_error_counts(spark, awkward_dir), "formatted"
    )
    assert "GreaterThanOrEqual(status,400)" in plan
    assert (
        "ReadSchema: struct<ip:string,log_ts:timestamp,url:string,status:int>" in plan
    )


def test_payload_is_decoded_and_validated_once(spark, awkward_dir):
    plan = get_explain_output(
        traffic.error_frequency_by_ip(spark, awkward_dir), "formatted"
    )
    assert (
        plan.count("makeValid"),
        plan.count(" HTTP/[0-9.]+"),
        plan.count("Exchange hashpartitioning"),
    ) <= (1, 1, 1)


@pytest.mark.parametrize(
    "job", [traffic.top_error_sources_hourly, traffic.sample_errors_for_review]
)
def test_window_group_limit_is_applied_before_shuffle(spark, awkward_dir, job):
    limit_nodes = [
        line
        for line in get_explain_output(job(spark, awkward_dir)).splitlines()
        if "WindowGroupLimit" in line
    ]
    assert any(line.endswith("Partial") for line in limit_nodes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, settings, how
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "20",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    join_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5_000)
    skewed_df = spark.range(90_000, numPartitions=6).select(
        join_key.alias("key"), F.xxhash64("id").alias("value")
    )
    joined_df = skew_safe_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], how
    )
    result_df = joined_df.groupBy("key").agg(F.max(F.xxhash64(*joined_df.columns)))
    assert len(result_df.collect()) == 5_001
    assert "skew=true" in get_explain_output(result_df)
