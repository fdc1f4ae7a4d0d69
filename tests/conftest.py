import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession
    builder = (SparkSession.builder.master("local[8]").appName("ledgerlane-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true"))
    s = builder.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir() and not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlane-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def root():
    from tests.oracle import data_root
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def con(root):
    from tests.oracle import duck
    return duck(root)


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="ledgerlane-run-")
