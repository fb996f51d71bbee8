"""Shared fixtures for Spark sessions and test data folders."""

import os
from pathlib import Path

import pytest

from lapworks.operators.groups import MAX_GROUP_ROWS_SETTING
from lapworks.session import build_session
from lapworks.sources.lake import Lake
from tests.awkward import write_edge_case_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session. Its time zone is far from UTC to expose time-zone-dependent results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """A session with a very low large-group threshold and automatic broadcast joins disabled,
    so that small tables exercise the code paths meant for large ones."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, "5")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """A folder of realistic tables with about 13,000 laps."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """A folder of small edge-case tables."""
    return write_edge_case_inputs(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request):
    """A data folder, parametrized over the realistic and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path):
    """An empty lake."""
    return Lake(spark, str(tmp_path / "lake"))
