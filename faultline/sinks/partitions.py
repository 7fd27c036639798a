"""Partitioned tables written with dynamic partition overwrite."""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultline.functions.clock import DAY
from faultline.sources import folders

BATCH_ID_COLUMN = "batch_id"


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    file_format: str = "parquet",
) -> None:
    """Write ``rows`` to ``path``, overwriting only the partitions present in ``rows``."""
    writer = (
        rows.write.format(file_format)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy(*partition_cols).save(path)


def write_batch(
    rows: DataFrame, path: str, batch_id: int, file_format: str = "parquet"
) -> None:
    """Write a micro-batch to ``<path>/batch_id=N``. A retry overwrites it; an empty batch creates no partition."""
    overwrite_partitions(
        rows.withColumn(BATCH_ID_COLUMN, F.lit(batch_id)),
        path,
        [BATCH_ID_COLUMN],
        file_format,
    )


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read Parquet data from ``path``, or return an empty DataFrame if the path does not exist."""
    if not folders.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer detect that it is empty and prune downstream work."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class BatchTable:
    """Micro-batch output or state in ``<path>/batch_id=N``. Every batch gets a partition, which a retry overwrites."""

    path: str
    schema: str

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch, projected to the table schema, and read it back."""
        spark = rows.sparkSession
        write_batch(
            rows.select(StructType.fromDDL(self.schema).names).hint("rebalance"),
            self.path,
            batch_id,
        )
        folders.make_folder(spark, self._folder(batch_id))
        return self.of_batch(spark, batch_id)

    def of_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read a single batch without scanning other partitions."""
        return read_or_empty(spark, self._folder(batch_id), self.schema)

    def read(
        self, spark: SparkSession, *, before_batch: int | None = None
    ) -> DataFrame:
        """Read all batches, or only those preceding ``before_batch``, including the ``batch_id`` column."""
        df = read_or_empty(spark, self.path, f"{self.schema}, {BATCH_ID_COLUMN} long")
        return (
            df
            if before_batch is None
            else df.filter(F.col(BATCH_ID_COLUMN) < before_batch)
        )

    def last_batch(self, spark: SparkSession) -> int:
        """Return the latest stored batch ID, or -1 if there are no batches."""
        return max(
            (
                int(_parse_partition_value(path))
                for path in folders.glob_paths(spark, self._folder("*"))
            ),
            default=-1,
        )

    def _folder(self, batch_id: int | str) -> str:
        return f"{self.path}/{BATCH_ID_COLUMN}={batch_id}"


@dataclass(frozen=True)
class DayPartitionedBatchTable:
    """Micro-batch output in ``<path>/<day column>=D/batch_id=N``.

    A retried batch overwrites its own partitions. Readers can prune by day to avoid listing or opening
    files in other partitions.
    """

    path: str
    schema: str
    day: str = "log_day"

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch. ``rows`` must include the day partition column."""
        batch_df = rows.hint("rebalance", self.day).withColumn(
            BATCH_ID_COLUMN, F.lit(batch_id)
        )
        overwrite_partitions(batch_df, self.path, [self.day, BATCH_ID_COLUMN])

    def days(self, spark: SparkSession, batch_id: int | None = None) -> list[str]:
        """List day partitions as ISO dates, optionally only those written by ``batch_id``."""
        if batch_id is None:
            return list_day_partitions(spark, self.path, self.day)
        batch_paths = folders.glob_paths(spark, self.folder("*", batch_id))
        return [_parse_partition_value(path.rsplit("/", 1)[0]) for path in batch_paths]

    def read(self, spark: SparkSession, days: Iterable[str] | None = None) -> DataFrame:
        """Read all days, or only the given ISO dates, including the day and ``batch_id`` columns."""
        return read_day_partitions(spark, self.path, self._full_schema, self.day, days)

    def folder(self, day: str, batch_id: int | str) -> str:
        return f"{self.path}/{self.day}={day}/{BATCH_ID_COLUMN}={batch_id}"

    def batches(self, spark: SparkSession, days: Iterable[str]) -> dict[str, list[int]]:
        """List the stored batch IDs for each of the given ISO dates."""
        paths_by_day = {
            day: folders.glob_paths(spark, self.folder(day, "*")) for day in days
        }
        return {
            day: [int(_parse_partition_value(path)) for path in paths]
            for day, paths in paths_by_day.items()
        }

    def read_batches(
        self, spark: SparkSession, batches_by_day: Mapping[str, Iterable[int]]
    ) -> DataFrame:
        """Read a subset of the batch partitions listed by :meth:`batches`."""
        paths = [
            self.folder(day, batch_id)
            for day, batch_ids in batches_by_day.items()
            for batch_id in batch_ids
        ]
        if not paths:
            return create_empty_df(spark, self._full_schema)
        return (
            spark.read.schema(self._full_schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def read_since(
        self,
        spark: SparkSession,
        time: str,
        since: int,
        days: Iterable[str] | None = None,
    ) -> DataFrame:
        """Read rows whose ``time`` column is at or after ``since`` (epoch seconds).

        The table must be partitioned by the UTC date of ``time``. Pass ``days`` to read only specific ISO dates.
        """
        ordinal = datetime.date(1970, 1, 1).toordinal() + since // DAY
        first_day = datetime.date.fromordinal(max(ordinal, 1)).isoformat()
        df = self.read(
            spark,
            [
                day
                for day in (self.days(spark) if days is None else days)
                if day >= first_day
            ],
        )
        return df.filter(F.col(time) >= F.timestamp_seconds(F.lit(since)))

    @property
    def _full_schema(self) -> str:
        return f"{self.schema}, {self.day} date, {BATCH_ID_COLUMN} long"


def list_day_partitions(spark: SparkSession, path: str, day_col: str) -> list[str]:
    """List the ``day_col`` partition values under ``path`` as ISO dates."""
    return [
        _parse_partition_value(partition_path)
        for partition_path in folders.glob_paths(spark, f"{path}/{day_col}=*")
    ]


def read_day_partitions(
    spark: SparkSession,
    path: str,
    schema: str,
    day_col: str,
    days: Iterable[str] | None,
) -> DataFrame:
    """Read the partitions for the given ISO dates, or all partitions if ``days`` is None."""
    if days is None:
        return read_or_empty(spark, path, schema)
    paths = [
        f"{path}/{day_col}={day}"
        for day in sorted(
            set(days).intersection(list_day_partitions(spark, path, day_col))
        )
    ]
    if not paths:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*paths)


def _parse_partition_value(partition_path: str) -> str:
    return partition_path.rsplit("=", 1)[1]
