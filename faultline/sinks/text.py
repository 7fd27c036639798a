"""Text sinks for log archives, alert files and the console."""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from faultline.functions.alert_lines import alert_line
from faultline.functions.clock import to_utc_date
from faultline.sinks.partitions import (
    BATCH_ID_COLUMN,
    create_empty_df,
    overwrite_partitions,
    write_batch,
)
from faultline.sources import folders


def append_lines(lines_df: DataFrame, path: str) -> None:
    """Append the ``line`` column to a directory of UTF-8 text files."""
    lines_df.select("line").write.mode("append").text(path)


def write_files_in_order(
    lines_df: DataFrame, path: str, file_name_col: str, position_col: str
) -> None:
    """Write text partitioned by ``file_name_col``. Reading the part files in name order gives the lines in order.

    Rows are range-partitioned by (file, position), so very large files are written in parallel.
    """
    sorted_df = lines_df.repartitionByRange(
        file_name_col, position_col
    ).sortWithinPartitions(file_name_col, position_col)
    overwrite_partitions(
        sorted_df.select(file_name_col, "line"), path, [file_name_col], "text"
    )


def overwrite_alert_partitions(alerts_df: DataFrame, path: str) -> None:
    """Write alert lines partitioned by the UTC date of ``window_start``, overwriting the affected partitions."""
    lines_df = alerts_df.select(
        to_utc_date("window_start").alias("log_day"), alert_line().alias("line")
    )
    overwrite_partitions(
        lines_df.hint("rebalance", "log_day"), path, ["log_day"], "text"
    )


def read_written_lines(
    spark: SparkSession, path: str, partition_col: str, partition_type: str
) -> DataFrame:
    """Read text output as (partition column, ``line``), or return an empty DataFrame if there is no output yet."""
    if folders.exists(spark, path):
        text_df = spark.read.text(path)
        if partition_col in text_df.columns:
            return text_df.select(
                F.col(partition_col).cast(partition_type), F.col("value").alias("line")
            )
    return create_empty_df(spark, f"{partition_col} {partition_type}, line string")


def console_writer(
    stream_df: DataFrame, output_mode: str = "complete"
) -> DataStreamWriter:
    """Return a stream writer that prints the result to the console after each batch."""
    return (
        stream_df.writeStream.format("console")
        .outputMode(output_mode)
        .option("truncate", False)
    )


@dataclass(frozen=True)
class AlertFileSink:
    """A sink that writes alert lines to ``<path>/batch_id=N`` and, if ``echo`` is set, prints them to stdout."""

    path: str
    echo: bool = True

    def write(self, alerts_df: DataFrame, batch_id: int) -> None:
        """Write one batch of alerts. An empty batch writes nothing, and a retry overwrites its own partition."""
        write_batch(
            alerts_df.select(alert_line()).hint("rebalance"),
            self.path,
            batch_id,
            "text",
        )
        if self.echo:
            self._print(
                alerts_df.sparkSession, f"{self.path}/{BATCH_ID_COLUMN}={batch_id}"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read every written ``line`` with its ``batch_id``."""
        return read_written_lines(spark, self.path, BATCH_ID_COLUMN, "long")

    @staticmethod
    def _print(spark: SparkSession, batch_path: str) -> None:
        """Print alert lines one partition at a time, so a large batch does not have to fit in driver memory."""
        if folders.exists(spark, batch_path):
            for row in spark.read.text(batch_path).toLocalIterator():
                print(row.value)
            sys.stdout.flush()
