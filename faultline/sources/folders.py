"""Utilities for Hadoop-compatible file systems and shared job working directories."""

from __future__ import annotations

import logging
import tempfile
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

from faultline.session import is_local

logger = logging.getLogger(__name__)

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths matching a glob pattern, in sorted order."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within the same file system."""
    file_system, hadoop_path = _get_fs_and_path(spark, source)
    if not file_system.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by renaming a temporary file. Parent directories are created as needed."""
    parent_dir, file_name = path.rsplit("/", 1)
    temp_path = f"{parent_dir}/.{file_name}.{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_fs_and_path(spark, temp_path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_work_folder(spark: SparkSession, prefix: str) -> str:
    """Create a unique output directory on storage shared by all executors."""
    path = _make_unique_path(spark, prefix)
    make_folder(spark, path)
    logger.info("writing to %s", path)
    return path


class TempFolder:
    """A temporary directory on shared storage, deleted when ``remove`` is called or the application exits."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self.path = _make_unique_path(spark, prefix)
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)


def _make_unique_path(spark: SparkSession, prefix: str) -> str:
    return f"{_get_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="faultline-"))
    return sc.getCheckpointDir()


def _get_fs_and_path(spark: SparkSession, path: str):
    """Get the Hadoop ``FileSystem`` and ``Path`` through the JVM gateway, as PySpark has no public API for them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
