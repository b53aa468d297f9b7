"""Shared Spark session and data directory fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fleetlens.operators.joins import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from fleetlens.session import session_settings
from tests import awkward


@pytest.fixture(scope="session")
def spark():
    # A time zone with DST exposes any accidental use of the session time zone on TIMESTAMP_NTZ values.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample data folders, such as sf0.01.",
            returncode=2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["sample", "awkward"])
def filled_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def as_if_huge(spark):
    """Force large-data code paths by lowering broadcast and hot-key thresholds and disabling partition coalescing."""
    overrides = {
        BROADCAST_BYTES_SETTING: "300",
        HOT_KEY_ROWS_SETTING: "50",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, overrides):
        yield
