"""Change logs that store a keyed streaming result as per-batch upserts and deletes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.clock import to_utc_date
from faultline.sinks.partitions import (
    BATCH_ID_COLUMN,
    DayPartitionedBatchTable,
    read_or_empty,
    write_batch,
)

TOMBSTONE_COLUMN = "is_withdrawn"


@dataclass(frozen=True)
class ChangeLog:
    """Upserts and tombstones stored in ``<path>/batch_id=N``. The latest change per key defines its current state.

    Consumers can read the batch partitions as a change feed, or call :meth:`current` for a snapshot.
    """

    path: str
    schema: str
    key: Sequence[str]

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append upserts to the log. Rows with ``is_withdrawn`` set to true are tombstones that delete their key."""
        self._write(
            (
                rows
                if TOMBSTONE_COLUMN in rows.columns
                else rows.withColumn(TOMBSTONE_COLUMN, F.lit(False))
            ),
            batch_id,
        )

    def revise(self, before_df: DataFrame, after_df: DataFrame, batch_id: int) -> None:
        """Write the diff from ``before_df`` to ``after_df`` as upserts and tombstones."""
        value_struct = F.struct(
            *(name for name in after_df.columns if name not in self.key)
        )
        versions_df = before_df.select(
            *self.key, value_struct.alias("old")
        ).unionByName(
            after_df.select(*self.key, value_struct.alias("new")),
            allowMissingColumns=True,
        )
        changes_df = (
            versions_df.groupBy(*self.key)
            .agg(F.max("old").alias("old"), F.max("new").alias("new"))
            .filter(~F.col("old").eqNullSafe(F.col("new")))
            .select(
                *self.key,
                F.coalesce("new", "old").alias("row"),
                F.col("new").isNull().alias(TOMBSTONE_COLUMN),
            )
        )
        self._write(changes_df.select(*self.key, "row.*", TOMBSTONE_COLUMN), batch_id)

    def changes(self, spark: SparkSession) -> DataFrame:
        """Read the full change history, including ``is_withdrawn`` and ``batch_id``."""
        return read_or_empty(
            spark,
            self.path,
            f"{self.schema}, {TOMBSTONE_COLUMN} boolean, {BATCH_ID_COLUMN} long",
        )

    def current(
        self, spark: SparkSession, *, before_batch: int | None = None
    ) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys.

        Pass ``before_batch`` to get the snapshot preceding that batch, which is the state a retry must start from.
        """
        return self._latest(self.changes(spark), before_batch)

    def _write(self, changes_df: DataFrame, batch_id: int) -> None:
        write_batch(changes_df.hint("rebalance"), self.path, batch_id)

    def _latest(self, changes_df: DataFrame, before_batch: int | None) -> DataFrame:
        if before_batch is not None:
            changes_df = changes_df.filter(F.col(BATCH_ID_COLUMN) < before_batch)
        columns = [name for name in changes_df.columns if name != BATCH_ID_COLUMN]
        agg_exprs = [
            F.max_by(name, BATCH_ID_COLUMN).alias(name)
            for name in columns
            if name not in self.key
        ]
        return (
            changes_df.groupBy(*self.key)
            .agg(*agg_exprs)
            .filter(~F.col(TOMBSTONE_COLUMN))
            .select(*columns)
            .drop(TOMBSTONE_COLUMN)
        )


@dataclass(frozen=True)
class PartitionedChangeLog(ChangeLog):
    """A day-partitioned change log. Recent changes can be read without a full scan, so it can serve as job state.

    Changes are partitioned by the UTC date of the ``time`` column. For each key, that timestamp must be
    non-decreasing and stay within the same day.
    """

    time: str

    def changes(self, spark: SparkSession) -> DataFrame:
        return self._folder.read(spark).drop("log_day")

    def recent(
        self,
        spark: SparkSession,
        since: int,
        before_batch: int,
        days: Iterable[str],
        filter_changes: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return the snapshot preceding a batch, for the given ISO dates and from ``since`` (epoch seconds) onward.

        ``filter_changes`` selects the changes for the relevant keys before aggregation. It must not drop a change
        while keeping an earlier one for the same key.
        """
        changes_df = filter_changes(
            self._folder.read_since(spark, self.time, since, days)
        )
        return self._latest(changes_df.drop("log_day"), before_batch)

    def days(self, spark: SparkSession) -> list[str]:
        """List the ISO dates that have changes."""
        return self._folder.days(spark)

    def _write(self, changes_df: DataFrame, batch_id: int) -> None:
        self._folder.write(
            changes_df.withColumn("log_day", to_utc_date(self.time)), batch_id
        )

    @property
    def _folder(self) -> DayPartitionedBatchTable:
        return DayPartitionedBatchTable(
            self.path, f"{self.schema}, {TOMBSTONE_COLUMN} boolean"
        )
