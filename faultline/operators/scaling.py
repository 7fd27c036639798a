"""Utilities for building query plans that tolerate data skew and executor loss."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.session import temporary_defaults
from faultline.sources.folders import TempFolder

# Shuffle files are not read again once a result is materialized, so cleanup need not wait for garbage collection.
_EAGER_SHUFFLE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared temporary storage and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size
    statistics for choosing broadcast joins. The files are kept until the application ends;
    use ``Stages`` for results that can be cleaned up earlier.
    """
    return Stages().materialize(rows)


class Stages:
    """Context manager that tracks materialized intermediate results and deletes them on release or exit."""

    def __init__(self) -> None:
        self._stored: list[tuple[DataFrame, TempFolder]] = []

    def __enter__(self) -> Stages:
        return self

    def __exit__(self, *exc_info) -> None:
        self.release(*(result for result, _ in self._stored))

    def materialize(
        self, rows: DataFrame, *, replacing: DataFrame | None = None
    ) -> DataFrame:
        """Write ``rows`` to temporary Parquet files and read them back, then release ``replacing`` if given."""
        spark = rows.sparkSession
        folder = TempFolder(spark, "stage")
        with temporary_defaults(spark, _EAGER_SHUFFLE_CLEANUP):
            rows.write.parquet(f"{folder.path}/rows")
        result = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
        self._stored.append((result, folder))
        self.release(replacing)
        return result

    def release(self, *results: DataFrame | None) -> None:
        """Delete the files backing the given results. DataFrames not materialized by this instance are ignored."""
        for index, (result, folder) in reversed(list(enumerate(self._stored))):
            if any(result is released for released in results):
                folder.remove()
                del self._stored[index]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def skew_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on non-null ``keys`` so that adaptive query execution (AQE) can split a hot key across tasks.

    Spark splits skewed join partitions only if both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning. A join adjacent to an aggregation on the same key fails both conditions.
    Packing the join keys into a struct satisfies them and still allows a small side to be broadcast.
    """
    join_key = F.struct(*keys)
    right = right.select(
        join_key.alias("_key"), *(name for name in right.columns if name not in keys)
    )
    return left.withColumn("_key", join_key).join(right, "_key", how).drop("_key")


def broadcast_if_few(rows: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Add a broadcast hint if the row count is at most ``max_rows``. Expects materialized, narrow, fixed-width rows."""
    return F.broadcast(rows) if rows.count() <= max_rows else rows


def with_balanced_blocks(
    rows: DataFrame,
    order_columns: Sequence[str],
    block_column: str,
    intermediates: Stages | None = None,
) -> DataFrame:
    """Range-partition rows into ordered blocks of roughly equal size, even under skew, and add the block ID.

    Range boundaries are sampled, so the result is materialized to give every reader the same block IDs.
    """
    return (intermediates or Stages()).materialize(
        rows.repartitionByRange(*order_columns).withColumn(
            block_column, F.spark_partition_id()
        )
    )


def deduplicate_stream(
    stream: DataFrame,
    keys: Sequence[str],
    time: str,
    watermark_delay: str | None = None,
) -> DataFrame:
    """Keep the first row per key in a stream, assuming rows with the same key are exact duplicates.

    Streaming deduplication shuffles every row by key, so each Arrow batch is deduplicated map-side first.
    State is retained indefinitely unless ``watermark_delay`` sets a watermark on the ``time`` column.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            distinct = table.group_by(table.column_names, use_threads=False).aggregate(
                []
            )
            yield from distinct.cast(table.schema).to_batches()

    locally_deduplicated = stream.mapInArrow(deduplicate_batches, stream.schema)
    if watermark_delay is None:
        return locally_deduplicated.dropDuplicates(list(keys))
    return locally_deduplicated.withWatermark(time, watermark_delay).dropDuplicates(
        list(dict.fromkeys([*keys, time]))
    )
