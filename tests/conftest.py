"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from sheetmart.session import build_session
from tests.support import tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Use all cores and retry a failed task once.
        "spark.master": os.environ.get("TEST_SPARK_MASTER", "local[*,2]"),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark settings for one test and restore them afterwards."""
    originals = {}

    def set_conf(name, value):
        originals.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in originals.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Disable broadcast joins and partition coalescing to exercise the large-table code paths."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test against both the broadcast and the shuffle code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return tables.write_tables(
        tmp_path_factory.mktemp("odd"), tables.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return tables.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(tables.SCHEMAS, [])
    )
