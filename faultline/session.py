"""SparkSession builders and overridable default settings for streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Read once when the application starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# RocksDB stores state on disk rather than on the heap, so state size can exceed executor memory.
CLUSTER_STREAMING_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Without Hadoop's native library, each checkpoint file spawns several subprocesses, so write fewer files.
# The local file system already maintains its own checksums.
LOCAL_STREAMING_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def build_session(
    app_name: str = "faultline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. SQL settings passed to ``spark-submit`` override the defaults here."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = builder.getOrCreate()
    _set_defaults(
        spark,
        {"spark.sql.session.timeZone": "UTC", **_get_local_shuffle_settings(spark)},
    )
    return spark


def local_session(cores: int | str = "*", memory: str = "8g") -> SparkSession:
    """Get or create a local-mode session for testing and development."""
    return build_session(
        settings={"spark.master": f"local[{cores}]", "spark.driver.memory": memory}
    )


def streaming_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply streaming defaults while a query starts. The query retains its own copy of the config."""
    defaults = (
        LOCAL_STREAMING_SETTINGS if is_local(spark) else CLUSTER_STREAMING_SETTINGS
    )
    return temporary_defaults(spark, {**defaults, **_get_local_shuffle_settings(spark)})


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any settings that are not already configured, and unset them on exit."""
    applied_keys = _set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _get_local_shuffle_settings(spark: SparkSession) -> dict[str, str]:
    return (
        {SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )


def _set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
