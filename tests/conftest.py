"""Shared pytest fixtures for Spark sessions and test data."""

import os

import pytest

from pastward.operators.skew import HOT_KEY_ROWS
from pastward.session import CHECKPOINT_DIR, create_session
from pastward.sources.tables import Table
from tests.streams import Sandbox
from tests.support import InjectedFailure


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    # The tests run thousands of tiny jobs, which are faster with only the JVM's C1 JIT compiler.
    jit_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{jit_options} -Dderby.stream.error.file={folder}/derby.log",
        "spark.sql.shuffle.partitions": "8",
        # Without checksum files, each small write creates half as many files.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # Use a zone with daylight saving time to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": f"{folder}/warehouse",
        CHECKPOINT_DIR: f"{folder}/shared",
    }
    session = create_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def slicing_spark(spark):
    """Return a session with a low hot-key threshold, so a key with a few dozen rows triggers skew handling."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS, "20")
    return session


@pytest.fixture(params=["plain", "sliced"])
def either_spark(request, spark, slicing_spark):
    return spark if request.param == "plain" else slicing_spark


@pytest.fixture(scope="session")
def data_folder():
    """Return the directory containing the asset dataset at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def box(spark, tmp_path):
    return Sandbox(spark, tmp_path)


@pytest.fixture
def fail_next_commit(monkeypatch):
    """Return a function that takes a table path and simulates a crash in its next commit, after files are written."""
    original_publish = Table._publish
    paths_to_fail = set()

    def publish_or_fail(table, layer):
        if table.path in paths_to_fail:
            paths_to_fail.remove(table.path)
            raise InjectedFailure(table.path)
        original_publish(table, layer)

    monkeypatch.setattr(Table, "_publish", publish_or_fail)
    return paths_to_fail.add
