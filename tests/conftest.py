"""Fixtures for the shared Spark session and the test data directories."""

import os
import sys
from pathlib import Path

import pytest

from phaseband.session import build_session
from tests.awkward_tables import write_edge_case_tables

# Thousands of tiny jobs run about twice as fast on a JVM tuned for fast startup.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    *(["-Djdk.lang.Process.launchMechanism=vfork"] if sys.platform == "linux" else []),
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.python.unix.domain.socket.enabled": str(
                sys.platform == "linux"
            ).lower(),
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # An unusual UTC offset exposes any result that depends on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(f"Set TEST_DATA_DIR to the folder that holds {name}.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_folder():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_folder():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory, small_folder):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, models_from=Path(small_folder))
    return str(data_dir)


@pytest.fixture(params=["medium_folder", "awkward_folder"])
def folder(request):
    """Parametrize a test over the supplied tables and the generated edge-case tables."""
    return request.getfixturevalue(request.param)
