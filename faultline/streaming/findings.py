"""Streaming jobs whose findings can be updated or retracted by late data.

Each job writes a batch's changes to a ``ChangeLog``. Where Spark's built-in streaming operators cannot revise a
result, the log also serves as the job's state: a batch reads back only the days and keys its rows can affect.
As a result, late rows are not dropped and no per-key history is held in memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from faultline.functions.clock import (
    DAY,
    MINUTE,
    bucket_index,
    bucket_start,
    add_seconds,
    to_utc_date,
)
from faultline.functions.http import is_server_error, is_success, extract_path
from faultline.functions.ratios import is_ratio_at_least
from faultline.operators import alerts, clients, delivery
from faultline.operators.alert_history import ALERT_KEY
from faultline.operators.frequency import sum_columns
from faultline.operators.parsing import parse_topic_errors
from faultline.operators.scaling import (
    Stages,
    cached,
    deduplicate_stream,
    skew_safe_join,
)
from faultline.operators.selection import filter_errors, drop_nulls
from faultline.operators.timeliness import get_watermark_delay, drop_future_timestamps
from faultline.sinks.change_log import TOMBSTONE_COLUMN, ChangeLog, PartitionedChangeLog
from faultline.sinks.partitions import (
    BATCH_ID_COLUMN,
    DayPartitionedBatchTable,
    create_empty_df,
    read_or_empty,
    write_batch,
)
from faultline.streaming.job import StreamJob, foreach_batch
from faultline.streaming.monitor import with_optional_watermark

_ACTIVITY_SPAN_SCHEMA = (
    "partition_id long, active_from timestamp, silent_from timestamp"
)


@dataclass(frozen=True)
class _WindowedRequestJob(StreamJob):
    """Base class for jobs that count a stream of requests in event-time windows.

    Without ``lateness``, all requests count and state is never evicted. With it, ``drop_future_timestamps`` removes
    future-dated requests before they can advance the watermark, and :meth:`progress` counts their errors.
    """

    _: KW_ONLY
    lateness: str | None = None
    skew_seconds: int = 0
    file_times: bool = False

    @property
    def _delay(self) -> str | None:
        return get_watermark_delay(self.lateness, self.skew_seconds)

    def _trusted(self, stream: DataFrame) -> DataFrame:
        return (
            stream
            if self.lateness is None
            else drop_future_timestamps(stream, self.skew_seconds, self.file_times)
        )


@dataclass(frozen=True)
class WidespreadFailures(_WindowedRequestJob):
    """Detects minutes in which a path returns server errors to multiple clients, from a stream of requests.

    Streaming aggregations do not support distinct counts, so failures are deduplicated by client and then counted.
    """

    min_clients: int = 3
    min_error_share: float = 0.5

    @property
    def log(self) -> ChangeLog:
        count_schema = (
            "request_count long, server_error_count long, affected_clients long"
        )
        schema = f"path string, minute_start timestamp, {count_schema}"
        return ChangeLog(self.path("findings"), schema, ("path", "minute_start"))

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        group_keys = ("path", "minute_start")
        requests = drop_nulls(
            self._trusted(stream), "log_ts", "url", "ip", "status"
        ).withColumns(
            {"path": extract_path(), "minute_start": bucket_start("log_ts", MINUTE)}
        )
        traffic = with_optional_watermark(requests, "minute_start", self._delay).select(
            *group_keys,
            F.lit(1).alias("request_count"),
            is_server_error().cast("int").alias("server_error_count"),
        )
        failures = requests.filter(is_server_error()).select(*group_keys, "ip")
        affected_clients = deduplicate_stream(
            failures, [*group_keys, "ip"], "minute_start", self._delay
        )
        totals = (
            traffic.unionByName(
                affected_clients.select(
                    *group_keys, F.lit(1).alias("affected_clients")
                ),
                allowMissingColumns=True,
            )
            .groupBy(*group_keys)
            .agg(
                *sum_columns("request_count", "server_error_count", "affected_clients")
            )
        )
        # The client count never decreases, so a minute below min_clients was never emitted and needs no tombstone.
        candidates = totals.filter(F.col("affected_clients") >= self.min_clients)
        meets_error_share = is_ratio_at_least(
            "server_error_count", "request_count", self.min_error_share
        )
        return foreach_batch(
            candidates.withColumn(TOMBSTONE_COLUMN, ~meets_error_share),
            self.log.append,
            "update",
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.log.current(spark)


@dataclass(frozen=True)
class SilentPartitions(StreamJob):
    """Reports partitions that go idle while others are active, and records when they resume.

    State is each partition's latest activity span, stored in ``spells/batch_id=N``. Earlier idle periods are read back
    only for a partition with a message that predates that span. Idle time is measured against the latest arrival, so
    detecting a fully stalled topic requires an external check.
    """

    silence_seconds: int = delivery.SILENCE_SECONDS

    @property
    def log(self) -> ChangeLog:
        return ChangeLog(
            self.path("silences"),
            f"{_ACTIVITY_SPAN_SCHEMA}, resumed_ts timestamp",
            ("partition_id", "silent_from"),
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return foreach_batch(stream.select("partition_id", "broker_ts"), self.warn)

    def warn(self, messages: DataFrame, batch_id: int) -> None:
        """Record the idle periods that started, ended or were invalidated since the previous batch."""
        spark = messages.sparkSession
        previous_state = read_or_empty(
            spark,
            self.path(f"spells/{BATCH_ID_COLUMN}={batch_id - 1}"),
            f"{_ACTIVITY_SPAN_SCHEMA}, is_silence boolean",
        )
        existing = (
            previous_state.filter("is_silence")
            .drop("is_silence")
            .withColumn("resumed_ts", F.lit(None).cast("timestamp"))
        )
        with cached(
            delivery.get_activity_spans(messages, self.silence_seconds)
        ) as batch_spans:
            previous_starts = previous_state.select(
                "partition_id", F.col("active_from").alias("known_from")
            )
            late_spans = batch_spans.join(previous_starts, "partition_id").filter(
                F.col("active_from") < F.col("known_from")
            )
            if not late_spans.isEmpty():
                closed_gaps = self.log.current(spark, before_batch=batch_id).filter(
                    F.col("resumed_ts").isNotNull()
                )
                existing = existing.unionByName(
                    _filter_to_batch_keys(closed_gaps, late_spans, ["partition_id"])
                )
            spans = batch_spans.unionByName(
                previous_state.drop("is_silence")
            ).unionByName(existing.drop("resumed_ts"))
            with cached(
                delivery.merge_activity_spans(spans, self.silence_seconds)
            ) as merged_spans:
                self.log.revise(
                    existing,
                    merged_spans.filter("is_silence").drop("is_silence"),
                    batch_id,
                )
                latest_spans = merged_spans.filter(F.col("resumed_ts").isNull()).drop(
                    "resumed_ts"
                )
                write_batch(
                    latest_spans.hint("rebalance"), self.path("spells"), batch_id
                )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.log.current(spark).drop("active_from")


@dataclass(frozen=True)
class ErrorEpisodes(StreamJob):
    """Sessionizes each client's errors from topic messages into episodes, by event time.

    The log also stores single errors, since a later error may extend them or merge two episodes. An episode that
    crosses midnight is stored as one segment per day, so a batch only needs to read the days of its own rows.
    """

    gap_seconds: int = clients.EPISODE_GAP_SECONDS

    @property
    def log(self) -> PartitionedChangeLog:
        schema = "ip string, episode_start timestamp, episode_end timestamp, error_count long, server_error_count long"
        return PartitionedChangeLog(
            self.path("episodes"), schema, ("ip", "episode_start"), "episode_end"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return foreach_batch(
            clients.errors_to_episodes(parse_topic_errors(stream, timed=True)),
            self.extend,
        )

    def extend(self, errors: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the existing episodes within its lookback ranges."""
        with cached(errors):
            lookback_ranges = _compute_lookback_ranges(
                errors, ["ip"], "episode_start", self.gap_seconds
            )
            lookback_ranges = lookback_ranges.filter(
                F.col("log_day") == F.col("own_day")
            )
            since, days = _get_lookback_bounds(lookback_ranges)
            if since is None:
                return
            history_filter = partial(
                _filter_to_lookback,
                reach=lookback_ranges,
                keys=["ip"],
                time="episode_end",
            )
            existing = self.log.recent(
                errors.sparkSession, since, batch_id, days, history_filter
            ).drop("since")
            segments = existing.unionByName(errors).withColumn(
                "log_day", to_utc_date("episode_start")
            )
            updated = clients.merge_episodes(
                segments, gap_seconds=self.gap_seconds, keys=["ip", "log_day"]
            )
            self.log.revise(existing, updated.drop("log_day"), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the episodes with more than one error, including those still open."""
        episodes = clients.merge_episodes(
            self.log.current(spark), gap_seconds=self.gap_seconds
        )
        return episodes.filter(F.col("error_count") > 1)


@dataclass(frozen=True)
class AlertCooldown(_WindowedRequestJob):
    """Emits at most one notification per URL and client in each cooldown period, from a stream of requests.

    The log stores a decision for every alert: it triggers a notification if ``notified_start`` equals its window start.
    """

    pause_seconds: int = MINUTE
    window_seconds: int = alerts.WINDOW_SECONDS
    threshold: int = alerts.THRESHOLD

    @property
    def log(self) -> PartitionedChangeLog:
        schema = "window_start timestamp, url string, ip string, error_count long, notified_start timestamp"
        return PartitionedChangeLog(
            self.path("decisions"), schema, ALERT_KEY, "window_start"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        errors = with_optional_watermark(
            filter_errors(self._trusted(stream), "log_ts", *alerts.URL_IP_KEY),
            "log_ts",
            self._delay,
        )
        changed_alerts = alerts.filter_above_threshold(
            alerts.count_errors_by_window(errors, seconds=self.window_seconds),
            self.threshold,
        )
        return foreach_batch(
            changed_alerts.select(*ALERT_KEY, "error_count"), self.decide, "update"
        )

    def decide(self, changed_alerts: DataFrame, batch_id: int) -> None:
        """Recompute decisions per (url, ip), from the last notification whose cooldown can cover a changed alert."""
        with cached(changed_alerts), Stages() as stages:
            existing = self._affected(changed_alerts, batch_id, stages)
            alert_versions = existing.drop("notified_start").unionByName(changed_alerts)
            latest_alerts = alert_versions.groupBy(*ALERT_KEY).agg(
                F.max("error_count").alias("error_count")
            )
            updated = alerts.apply_cooldown(
                latest_alerts,
                pause_seconds=self.pause_seconds,
                window_seconds=self.window_seconds,
                stages=stages,
            )
            self.log.revise(existing, updated, batch_id)

    def _affected(
        self, changed_alerts: DataFrame, batch_id: int, stages: Stages
    ) -> DataFrame:
        """Return existing decisions that may change. A key's next day is read only if a cooldown can extend into it."""
        spark = changed_alerts.sparkSession
        lookback_seconds = self.pause_seconds - 1
        if not self.log.days(spark) or changed_alerts.isEmpty():
            return create_empty_df(spark, self.log.schema)
        day_keys = [*alerts.URL_IP_KEY, "log_day"]
        lookback_ranges = _compute_lookback_ranges(
            changed_alerts, alerts.URL_IP_KEY, "window_start", lookback_seconds
        )
        lookback_ranges = lookback_ranges.groupBy(*day_keys).agg(
            F.min("since").alias("since")
        )
        while True:
            lookback_ranges = stages.materialize(lookback_ranges)
            since, days = _get_lookback_bounds(lookback_ranges)
            history_filter = partial(
                _filter_to_lookback,
                reach=lookback_ranges,
                keys=alerts.URL_IP_KEY,
                time="window_start",
            )
            recent = self.log.recent(spark, since, batch_id, days, history_filter)
            existing = stages.materialize(
                recent.filter(F.col("notified_start") >= F.col("since")).drop("since")
            )

            alert_starts = existing.unionByName(
                changed_alerts, allowMissingColumns=True
            ).select(*ALERT_KEY)
            start_day = to_utc_date("window_start")
            end_day = to_utc_date(add_seconds("window_start", lookback_seconds))
            cross_day_alerts = alert_starts.filter(end_day > start_day).withColumns(
                {"log_day": start_day, "last_day": end_day}
            )
            candidate_ranges = skew_safe_join(
                cross_day_alerts, lookback_ranges, day_keys
            ).select(
                *alerts.URL_IP_KEY,
                "since",
                F.explode(F.sequence(F.date_add("log_day", 1), "last_day")).alias(
                    "log_day"
                ),
            )
            joined_ranges = skew_safe_join(
                candidate_ranges,
                lookback_ranges.withColumnRenamed("since", "known"),
                day_keys,
                "left",
            )
            new_ranges = joined_ranges.filter(
                F.col("known").isNull() | (F.col("since") < F.col("known"))
            )
            if new_ranges.isEmpty():
                return existing
            lookback_ranges = (
                lookback_ranges.unionByName(new_ranges.drop("known"))
                .groupBy(*day_keys)
                .agg(F.min("since").alias("since"))
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the notified alerts, each with the number of later alerts it suppressed in ``held_back``."""
        return alerts.summarize_notifications(self.log.current(spark))


@dataclass(frozen=True)
class FailureRecovery(StreamJob):
    """Matches each server error in a stream of requests to the next success for the same client and URL.

    A failure is recorded immediately and updated when a matching success arrives. Successes are stored in
    ``successes`` because a failure may arrive out of order, after the success that follows it.
    """

    within_seconds: int = clients.RECOVERY_SECONDS

    @property
    def log(self) -> PartitionedChangeLog:
        schema = "request_id long, ip string, url string, log_ts timestamp, recovered_ts timestamp"
        return PartitionedChangeLog(
            self.path("failures"), schema, ("request_id",), "log_ts"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        requests = drop_nulls(stream, "ip", "url", "log_ts").filter(
            is_server_error() | is_success()
        )
        outcomes = requests.select(
            "request_id", "ip", "url", "log_ts", is_server_error().alias("failed")
        )
        return foreach_batch(outcomes, self.follow_up)

    def follow_up(self, outcomes: DataFrame, batch_id: int) -> None:
        """Store a batch's successes and compute recovery times for its failures and any earlier ones it can affect.

        Only the days around the batch's own rows are read, so one very late row does not cause a full history scan.
        """
        spark = outcomes.sparkSession
        margin_seconds = 2 * self.within_seconds
        success_table = DayPartitionedBatchTable(
            self.path("successes"), "ip string, url string, log_ts timestamp"
        )
        with cached(outcomes):
            earliest_second, days = _get_batch_bounds(
                outcomes, "log_ts", margin_seconds
            )
            if earliest_second is None:
                return
            batch_successes = outcomes.filter(~F.col("failed")).select(
                "ip", "url", "log_ts", to_utc_date("log_ts").alias("log_day")
            )
            success_table.write(batch_successes, batch_id)
            history_filter = partial(self._next_to, rows=outcomes, side=-1)
            existing = self.log.recent(
                spark, earliest_second - margin_seconds, batch_id, days, history_filter
            )
            failures = (
                existing.drop("recovered_ts")
                .unionByName(outcomes.filter("failed").drop("failed"))
                .distinct()
            )
            candidate_successes = self._next_to(
                success_table.read_since(
                    spark, "log_ts", earliest_second - margin_seconds, days
                ),
                failures,
                side=+1,
            )
            updated = clients.with_recovery(
                failures, candidate_successes, within_seconds=self.within_seconds
            )
            self.log.revise(existing, updated, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.log.current(spark)

    def _next_to(self, history: DataFrame, rows: DataFrame, *, side: int) -> DataFrame:
        """Filter history to the (ip, url) keys of ``rows``, in the same time bucket or the one offset by ``side``."""
        time_bucket = bucket_index("log_ts", self.within_seconds)
        lookup_rows = rows.withColumn(
            "stretch", F.explode(F.array(time_bucket, time_bucket + side))
        )
        return _filter_to_batch_keys(
            history.withColumn("stretch", time_bucket),
            lookup_rows,
            ["ip", "url", "stretch"],
        ).drop("stretch")


def _compute_lookback_ranges(
    batch: DataFrame, keys: Sequence[str], time: str, lookback_seconds: int
) -> DataFrame:
    """Return the lookback start (``since``) for each key and ``own_day`` in a batch, with one row per day covered."""
    ranges = batch.groupBy(*keys, to_utc_date(time).alias("own_day")).agg(
        F.min(time).alias("since")
    )
    ranges = ranges.withColumn("since", add_seconds("since", -lookback_seconds))
    return ranges.withColumn(
        "log_day", F.explode(F.sequence(to_utc_date("since"), "own_day"))
    )


def _get_lookback_bounds(reach: DataFrame) -> tuple[int | None, list[str]]:
    """Return the earliest epoch second of the lookback ranges (None if empty) and the ISO dates they cover."""
    return tuple(
        reach.agg(
            F.min(F.unix_seconds("since")),
            F.collect_set(F.col("log_day").cast("string")),
        ).first()
    )


def _filter_to_lookback(
    history: DataFrame, reach: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Filter history to the lookback range for each key and day, adding that range's ``since`` column."""
    ranges = reach.select(*keys, "log_day", "since")
    return skew_safe_join(history, ranges, [*keys, "log_day"]).filter(
        F.col(time) >= F.col("since")
    )


def _get_batch_bounds(
    batch: DataFrame, time: str, reach: int
) -> tuple[int | None, list[str]]:
    """Return the batch's earliest epoch second and the ISO dates within ``reach`` seconds of any of its rows."""
    epoch_days = F.sequence(
        *(
            bucket_index(add_seconds(time, offset), DAY).cast("int")
            for offset in (-reach, reach)
        )
    )
    dates = F.transform(
        F.collect_set("day"),
        lambda epoch_day: F.date_from_unix_date(epoch_day).cast("string"),
    )
    return tuple(
        batch.withColumn("day", F.explode(epoch_days))
        .agg(F.min(F.unix_seconds(time)), dates)
        .first()
    )


def _filter_to_batch_keys(
    history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return skew_safe_join(history, batch.select(*keys).distinct(), keys, "left_semi")
