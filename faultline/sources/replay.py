"""Replay a stored table as a stream of time-ordered slices."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.sources import folders
from faultline.sources.tables import BATCH_BYTES, TOPIC_MESSAGES, Table


@dataclass(frozen=True)
class TableReplay:
    """An iterable that feeds a table to a file stream slice by slice, yielding the same stream after each slice.

    Slices are roughly equal in size and ordered by the ``time`` column, with a target size of ``BATCH_BYTES``.
    A job that processes all available data after each yield receives one slice per micro-batch and resumes
    from its checkpoint between slices.
    """

    spark: SparkSession
    data_dir: str
    table: Table = TOPIC_MESSAGES
    time: str = "broker_ts"
    min_slices: int = 2

    def __iter__(self) -> Iterator[DataFrame]:
        spark, table = self.spark, self.table
        num_slices = max(
            self.min_slices,
            math.ceil(
                folders.size_in_bytes(spark, table.path(self.data_dir)) / BATCH_BYTES
            ),
        )
        temp_dir = folders.TempFolder(spark, f"replay-{table.name}").path
        staging_dir = f"{temp_dir}/waiting"
        input_dir = f"{temp_dir}/inbox"
        _with_slice(
            table.read(spark, self.data_dir), self.time, num_slices
        ).write.partitionBy("slice").parquet(staging_dir)

        folders.make_folder(spark, input_dir)
        stream_df = spark.readStream.schema(table.schema).parquet(f"{input_dir}/*")
        for slice_id in range(num_slices):
            if folders.exists(spark, f"{staging_dir}/slice={slice_id}"):
                folders.move(
                    spark, f"{staging_dir}/slice={slice_id}", f"{input_dir}/{slice_id}"
                )
            yield stream_df


def _with_slice(rows: DataFrame, time: str, num_slices: int) -> DataFrame:
    epoch_micros = F.unix_micros(time)
    if num_slices == 1:
        return rows.withColumn("slice", F.lit(0))
    quantiles = [slice_id / num_slices for slice_id in range(1, num_slices)]
    boundaries = rows.agg(F.percentile_approx(epoch_micros, quantiles)).first()[0] or [
        0
    ]
    return rows.withColumn(
        "slice",
        F.size(F.filter(F.lit(boundaries), lambda boundary: epoch_micros > boundary)),
    )
