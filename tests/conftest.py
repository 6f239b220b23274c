import os
from pathlib import Path

import pytest

from reelpulse.session import build_session
from tests.helpers import HOT_KEY_SPLIT_SETTINGS, create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
    os.environ.setdefault(
        "_JAVA_OPTIONS", "-Xmx6g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    session = build_session("reelpulse tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def splitting(spark):
    """Return a session with a very low hot-key threshold and automatic broadcast joins disabled."""
    return create_session(spark, HOT_KEY_SPLIT_SETTINGS)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])
