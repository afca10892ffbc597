import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
DATA = os.environ["TEST_DATA_DIR"]

# Python workers import the package, and the tests' helper modules, from here.
TESTS = os.path.join(REPO, "tests")
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (REPO, TESTS, os.environ.get("PYTHONPATH", "")) if p)
if REPO not in sys.path:
    sys.path.insert(0, REPO)


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(DATA, scale)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("gustline-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
