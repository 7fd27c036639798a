"""Builders for test rows, tables and streams. All log content is synthetic."""

from __future__ import annotations

import datetime
import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from faultline.sources.tables import ALL_TABLES, HTTP_REQUESTS, TOPIC_MESSAGES, Table

UTC = datetime.timezone.utc

# Midnight UTC, one hour before a DST transition in the test session's time zone.
START = datetime.datetime(2025, 3, 30, tzinfo=UTC)

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
}


def timestamp_at(seconds: float) -> datetime.datetime:
    """Return the timestamp ``seconds`` after :data:`START`."""
    return START + datetime.timedelta(seconds=seconds)


def format_log_time(seconds: float, offset_minutes: int = 0) -> str:
    tz = datetime.timezone(datetime.timedelta(minutes=offset_minutes))
    return timestamp_at(seconds).astimezone(tz).strftime("%d/%b/%Y:%H:%M:%S %z")


def make_combined_line(
    seconds: float,
    status: int = 404,
    url: str = "/a",
    ip: str = "10.0.0.1",
    offset_minutes: int = 0,
) -> str:
    return f'{ip} - - [{format_log_time(seconds, offset_minutes)}] "GET {url} HTTP/1.1" {status} 12 "-" "agent"'


def make_repeat_marker(line: str, count: int | str) -> str:
    prefix, body = line.split("] ", 1)
    return f"{prefix}] message repeated {count} times: [ {body}]"


def make_message(
    offset: int, seconds: float, payload: str | bytes | None, partition: int = 0
) -> dict:
    """Build a topic message with a broker timestamp ``seconds`` after :data:`START`."""
    return {
        "partition_id": partition,
        "msg_offset": offset,
        "topic": "logs",
        "payload": payload.encode() if isinstance(payload, str) else payload,
        "broker_ts": timestamp_at(seconds),
        "ts_type": 1,
    }


def make_request(
    request_id: int, seconds: float | None, status: int | None = 404, **fields
) -> dict:
    defaults = {"ip": "10.0.0.1", "url": "/a", "method": "GET", "http_version": "1.1"}
    log_ts = None if seconds is None else timestamp_at(seconds)
    return {
        "request_id": request_id,
        "log_ts": log_ts,
        "status": status,
        **defaults,
        **fields,
    }


def create_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    columns = (column.split() for column in table.schema.split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns]),
    )


def create_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows))


def create_requests_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_df(spark, HTTP_REQUESTS, rows)


def create_lines_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of lines, using each line's index as ``line_id``."""
    lines = list(lines)
    return spark.createDataFrame(
        pa.table({"line_id": range(len(lines)), "line": pa.array(lines, pa.string())})
    )


def write_tables(folder: Path, rows: Mapping[str, list[dict]]) -> str:
    """Write every table as Parquet. Tables missing from ``rows`` are empty, and large ones are split into two files."""
    for table in ALL_TABLES:
        arrow_table = create_arrow_table(table, rows.get(table.name, ()))
        path = Path(table.path(str(folder)))
        if arrow_table.num_rows < 1000:
            pq.write_table(arrow_table, path)
            continue
        path.mkdir()
        midpoint = arrow_table.num_rows // 2
        pq.write_table(arrow_table.slice(0, midpoint), path / "first.parquet")
        pq.write_table(arrow_table.slice(midpoint), path / "second.parquet")
    return str(folder)


class FileStreamSource:
    """A streaming source backed by a directory, read one file per micro-batch."""

    def __init__(
        self, spark: SparkSession, folder: Path, table: Table = TOPIC_MESSAGES
    ):
        folder.mkdir()
        self.folder = folder
        self.table = table
        self.deliveries = 0
        self.stream = (
            spark.readStream.schema(table.schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(folder))
        )

    def deliver(self, *batches: Iterable[Mapping]) -> DataFrame:
        """Write one file per batch, with increasing modification times, and return the stream."""
        for rows in batches:
            path = self.folder / f"{self.deliveries}.parquet"
            pq.write_table(create_arrow_table(self.table, rows), path)
            mtime = START.timestamp() + self.deliveries
            os.utime(path, (mtime, mtime))
            self.deliveries += 1
        return self.stream


def delete_last_commit(job_folder: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(job_folder, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
