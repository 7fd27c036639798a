"""Shared fixtures: a Spark session and small generated datasets."""

from __future__ import annotations

import pytest

from faultline.session import build_session
from faultline.sources.folders import CHECKPOINT_DIR_SETTING
from tests import awkward_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local session in a non-UTC time zone with a DST transition inside the test data's time range."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # The suite runs hundreds of tiny jobs that don't benefit from the optimizing JIT and spawn many small processes.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
        "-Djdk.lang.Process.launchMechanism=vfork",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Europe/Paris",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("faultline-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(CHECKPOINT_DIR_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_rows():
    return awkward_tables.build_tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward_rows, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def settings(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, original_value in original_conf.items():
        if original_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, original_value)
