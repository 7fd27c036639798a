"""A day-partitioned Parquet table that supports streaming upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.sinks.partitions import (
    BATCH_ID_COLUMN,
    DayPartitionedBatchTable,
    read_day_partitions,
    overwrite_partitions,
    list_day_partitions,
)
from faultline.sources import folders

DAY_COLUMN = "log_day"

# Table readers ignore files whose names start with an underscore.
_LAST_BATCH_FILE = "_last_batch"


@dataclass(frozen=True)
class DayPartitionedTable:
    """A merge-on-read table with one compacted partition per ``log_day`` and a journal of later changes.

    Each batch writes only its own changes. A day is compacted once its pending changes are at least as large as its
    compacted partition or span ``max_waiting`` batches. Compacted rows store the last included ``batch_id``, which
    makes merges idempotent. If a batch is already in the journal, the previous attempt may have failed at any point,
    so the affected days are rebuilt from the journal alone.

    A marker file in each partition also records its last ``batch_id``, so a batch scans only the days it compacts.
    Overwriting a partition deletes its marker; if the marker is missing, the batch ID is read from the data.

    ``combine`` reduces existing and new rows to one row per key. It receives each row's ``batch_id``, which is
    lower for existing rows than for new ones. ``derive`` adds computed columns.
    """

    path: str
    journal_path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    derive: Callable[[DataFrame], DataFrame] = lambda df: df
    max_waiting: int = 100

    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert one batch of changes, which must include the ``log_day`` column."""
        spark = changes_df.sparkSession
        is_retry = bool(self._journal.days(spark, batch_id))
        self._journal.write(changes_df, batch_id)
        days = self._journal.days(spark, batch_id)
        if is_retry:
            self._compact(
                self._journal.read(spark, days), self._journal.batches(spark, days)
            )
            return
        pending_batches = self._waiting(spark, days)
        to_compact = {
            day: batch_ids
            for day, batch_ids in pending_batches.items()
            if self._is_due(spark, day, batch_ids)
        }
        if to_compact:
            self._compact(
                self._versions(spark, list(to_compact), to_compact), to_compact
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the full table, merging compacted rows with pending changes."""
        days = self._journal.days(spark)
        return self.derive(
            self.combine(self._versions(spark, days, self._waiting(spark, days)))
        )

    @property
    def _journal(self) -> DayPartitionedBatchTable:
        return DayPartitionedBatchTable(self.journal_path, self.schema, DAY_COLUMN)

    def _compacted(self, spark: SparkSession, days: Sequence[str]) -> DataFrame:
        return read_day_partitions(
            spark,
            self.path,
            f"{self.schema}, {BATCH_ID_COLUMN} long, {DAY_COLUMN} date",
            DAY_COLUMN,
            days,
        )

    def _waiting(
        self, spark: SparkSession, days: Sequence[str]
    ) -> dict[str, list[int]]:
        """Return the batch IDs pending compaction for each day."""
        last_batch_ids = self._last_batches(spark, days)
        return {
            day: [
                batch_id
                for batch_id in batch_ids
                if day not in last_batch_ids or batch_id > last_batch_ids[day]
            ]
            for day, batch_ids in self._journal.batches(spark, days).items()
        }

    def _last_batches(self, spark: SparkSession, days: Sequence[str]) -> dict[str, int]:
        """Return the last compacted batch ID for each given day that has a compacted partition."""
        compacted_days = set(days).intersection(
            list_day_partitions(spark, self.path, DAY_COLUMN)
        )
        marker_paths = {
            day: f"{self._folder(day)}/{_LAST_BATCH_FILE}" for day in compacted_days
        }
        last_batch_ids = {
            day: int(folders.read_file(spark, path))
            for day, path in marker_paths.items()
            if folders.exists(spark, path)
        }
        if days_without_marker := sorted(compacted_days - last_batch_ids.keys()):
            compacted_df = self._compacted(spark, days_without_marker)
            last_batch_ids.update(
                compacted_df.groupBy(F.col(DAY_COLUMN).cast("string"))
                .max(BATCH_ID_COLUMN)
                .collect()
            )
        return last_batch_ids

    def _folder(self, day: str) -> str:
        return f"{self.path}/{DAY_COLUMN}={day}"

    def _is_due(self, spark: SparkSession, day: str, batch_ids: Sequence[int]) -> bool:
        partition_path = self._folder(day)
        if len(batch_ids) >= self.max_waiting or not folders.exists(
            spark, partition_path
        ):
            return True
        pending_bytes = sum(
            folders.size_in_bytes(spark, self._journal.folder(day, batch_id))
            for batch_id in batch_ids
        )
        return pending_bytes >= folders.size_in_bytes(spark, partition_path)

    def _versions(
        self,
        spark: SparkSession,
        days: Sequence[str],
        pending_batches: dict[str, list[int]],
    ) -> DataFrame:
        return self._compacted(spark, days).unionByName(
            self._journal.read_batches(spark, pending_batches)
        )

    def _compact(
        self, versions_df: DataFrame, batches_by_day: dict[str, list[int]]
    ) -> None:
        last_batch_map = F.create_map(
            *(
                F.lit(value)
                for day, batch_ids in batches_by_day.items()
                for value in (day, max(batch_ids))
            )
        )
        merged_df = self.combine(versions_df).withColumn(
            BATCH_ID_COLUMN,
            last_batch_map[F.col(DAY_COLUMN).cast("string")].cast("long"),
        )
        overwrite_partitions(
            merged_df.hint("rebalance", DAY_COLUMN), self.path, [DAY_COLUMN]
        )
        for day, batch_ids in batches_by_day.items():
            folders.create_file(
                versions_df.sparkSession,
                f"{self._folder(day)}/{_LAST_BATCH_FILE}",
                str(max(batch_ids)),
            )
