"""Plain text sources. Each returns a ``line`` column of valid UTF-8."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.sources.tables import BATCH_BYTES

DEFAULT_HOST = "localhost"
DEFAULT_PORT = 9999


def read_socket(
    spark: SparkSession, host: str = DEFAULT_HOST, port: int = DEFAULT_PORT
) -> DataFrame:
    """Stream lines from a TCP socket. The source is not replayable: lines sent while the job is down are lost."""
    return _to_lines(
        spark.readStream.format("socket").options(host=host, port=port).load()
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read lines from all text files under ``path``."""
    return _to_lines(spark.read.text(path, recursiveFileLookup=True))


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from existing and new text files under ``path``."""
    reader = spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)
    return _to_lines(reader.text(path, recursiveFileLookup=True))


def _to_lines(text_df: DataFrame) -> DataFrame:
    return text_df.select(F.make_valid_utf8("value").alias("line"))
