import os
import tempfile
import time

import pytest
from pyspark.sql import SparkSession

# Collected timestamps are compared as UTC wall-clock values.
os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def table_folder(name: str) -> str:
    """A folder of tables under the data root; skips the test if it is absent.

    Besides the scale factors, an ``odd`` folder (nulls, repeated rows and
    keys) is used when present.
    """
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables under {data_root()}")
    return path


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tagstream-tests-")
    session = (
        SparkSession.builder.master("local[4,2]")
        .appName("tagstream-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.conf.set("spark.checkpoint.dir", checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")
