"""A streaming deny list that turns per-client error bursts into bans a front end can enforce."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from faultline.operators.bans import (
    BAN_COLUMNS,
    MIN_EPOCH_SECOND,
    BanRule,
    find_client_bursts,
    join_active_bans,
    issue_bans,
)
from faultline.operators.delivery import MESSAGE_KEY
from faultline.operators.frequency import count_requests
from faultline.operators.parsing import parse_messages
from faultline.operators.scaling import Stages, cached
from faultline.sinks.partitions import BatchTable
from faultline.streaming.job import StreamJob, foreach_batch

_REQUEST_SCHEMA = (
    "partition_id long, msg_offset long, second long, ip string, status int, copies int"
)
_BAN_SCHEMA = "ip string, ban_no int, ban_start long, ban_end long, blocked_errors long, blocked_ok long"


@dataclass(frozen=True)
class DenyList(StreamJob):
    """Bans clients after error bursts, based on arrival time, and counts the requests each ban would block.

    After each batch, ``deny_list/batch_id=N`` holds the ip and ban_end of all bans that end after the latest arrival.

    Partitions are consumed at different rates, so a second is final (*settled*) only once it is behind the watermark,
    which trails the latest arrival by ``lateness_seconds``. Newer messages are buffered, deduplicated and re-evaluated
    in every batch, so their order does not matter. Messages that arrive behind the watermark go to ``overdue``. State
    is therefore limited to the buffered messages, the active bans, and one row per expired ban.
    """

    rule: BanRule = BanRule()
    lateness_seconds: int = 60

    @property
    def overdue(self) -> BatchTable:
        return BatchTable(self.path("overdue"), _REQUEST_SCHEMA)

    @property
    def lists(self) -> BatchTable:
        return BatchTable(self.path("deny_list"), "ip string, ban_end timestamp")

    @property
    def _ended(self) -> BatchTable:
        """Expired bans, each written once by the batch whose watermark reached its end."""
        return BatchTable(self.path("history/ended"), _BAN_SCHEMA)

    @property
    def _running(self) -> BatchTable:
        """Per-batch snapshot of the bans that end after the watermark, with their settled blocked-request counts."""
        return BatchTable(
            self.path("history/running"),
            f"{_BAN_SCHEMA}, settled_errors long, settled_ok long",
        )

    @property
    def _recent(self) -> BatchTable:
        return BatchTable(self.path("recent"), _REQUEST_SCHEMA)

    @property
    def _finished(self) -> BatchTable:
        """The latest arrival time after each batch, in epoch seconds. Written last, as the commit marker."""
        return BatchTable(self.path("finished"), "second long")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        arrival_second = F.unix_seconds("broker_ts").alias("second")
        return foreach_batch(
            parse_messages(stream).select(
                *MESSAGE_KEY, arrival_second, "ip", "status", "copies"
            ),
            self.decide,
        )

    def decide(self, messages: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Retries are idempotent because state comes only from earlier batches."""
        spark = messages.sparkSession
        arrival_second = F.col("second")
        with cached(messages), Stages() as stages:
            previous_latest_second = _latest(
                self._finished.of_batch(spark, batch_id - 1)
            )
            latest_second = max(previous_latest_second, _latest(messages))
            previous_watermark = previous_latest_second - self.lateness_seconds
            watermark = latest_second - self.lateness_seconds

            new_requests = messages.filter(F.col("ip") != "")
            self.overdue.write(
                new_requests.filter(arrival_second < previous_watermark), batch_id
            )
            requests = (
                new_requests.filter(arrival_second >= previous_watermark)
                .union(self._recent.of_batch(spark, batch_id - 1))
                .distinct()
            )
            self._recent.write(
                requests.filter(arrival_second > watermark - self.rule.seconds),
                batch_id,
            )

            activity = stages.materialize(count_requests(requests, "ip", "second"))
            bans = stages.materialize(
                self._bans(activity, previous_watermark, batch_id)
            )
            bans = stages.materialize(
                _with_blocked_counts(
                    bans,
                    activity.filter(arrival_second >= previous_watermark),
                    watermark,
                )
            )
            self._ended.write(bans.filter(F.col("ban_end") <= watermark), batch_id)
            self._running.write(bans.filter(F.col("ban_end") > watermark), batch_id)
            self.lists.write(
                _with_ban_timestamps(bans.filter(F.col("ban_end") > latest_second)),
                batch_id,
            )
        self._finished.write(
            spark.range(latest_second, latest_second + 1, numPartitions=1).toDF(
                "second"
            ),
            batch_id,
        )

    def current(self, spark: SparkSession) -> DataFrame:
        """Return the deny list (ip, ban_end) as of the last committed batch."""
        return self.lists.of_batch(spark, self._finished.last_batch(spark))

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all bans so far, with their counts of blocked error and non-error requests."""
        last_batch_id = self._finished.last_batch(spark)
        active_bans = self._running.of_batch(spark, last_batch_id).drop(
            "settled_errors", "settled_ok"
        )
        return _with_ban_timestamps(
            active_bans.union(
                self._ended.read(spark, before_batch=last_batch_id + 1).select(
                    active_bans.columns
                )
            )
        )

    def _bans(
        self, activity: DataFrame, previous_watermark: int, batch_id: int
    ) -> DataFrame:
        """Return the active bans triggered before ``previous_watermark``, plus bans recomputed from then on."""
        spark = activity.sparkSession
        active_bans = self._running.of_batch(spark, batch_id - 1).filter(
            F.col("ban_start") <= previous_watermark
        )
        previous_bans = active_bans.select(*BAN_COLUMNS).union(
            self._ended.read(spark, before_batch=batch_id).select(*BAN_COLUMNS)
        )
        new_bans = issue_bans(
            find_client_bursts(activity, self.rule).filter(
                F.col("second") >= previous_watermark
            ),
            previous_bans,
            self.rule,
        )
        return active_bans.select(
            *BAN_COLUMNS, "settled_errors", "settled_ok"
        ).unionByName(new_bans, allowMissingColumns=True)


def _with_blocked_counts(
    bans: DataFrame, activity: DataFrame, watermark: int
) -> DataFrame:
    """Add blocked requests to each ban's previously settled counts, both in total and up to the watermark."""
    ok_count = F.col("request_count") - F.col("error_count")
    new_counts = join_active_bans(activity, bans).select(
        *BAN_COLUMNS, "error_count", ok_count, F.col("second") < watermark
    )
    previous_counts = bans.select(
        *BAN_COLUMNS,
        F.zeroifnull("settled_errors"),
        F.zeroifnull("settled_ok"),
        F.lit(True),
    )
    outcomes = ("errors", "ok")
    return (
        previous_counts.union(new_counts)
        .toDF(*BAN_COLUMNS, *outcomes, "is_settled")
        .groupBy(*BAN_COLUMNS)
        .agg(
            *(F.sum(outcome).alias(f"blocked_{outcome}") for outcome in outcomes),
            *(
                F.sum(F.when(F.col("is_settled"), F.col(outcome))).alias(
                    f"settled_{outcome}"
                )
                for outcome in outcomes
            ),
        )
    )


def _with_ban_timestamps(bans: DataFrame) -> DataFrame:
    return bans.withColumns(
        {name: F.timestamp_seconds(name) for name in ("ban_start", "ban_end")}
    )


def _latest(rows: DataFrame) -> int:
    return rows.agg(F.coalesce(F.max("second"), F.lit(MIN_EPOCH_SECOND))).first()[0]
