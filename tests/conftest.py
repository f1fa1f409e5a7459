import os
import tempfile

import pytest
from pyspark.sql import SparkSession

# Folder holding sf0.001, sf0.01, sf0.1 (and odd, a small copy with nulls and repeated keys).
DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("medledger-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Tables and stream state of this test session go to a fresh folder, so every run recomputes them.
    session.conf.set("spark.medledger.root", tempfile.mkdtemp(prefix="medledger-out-"))
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="medledger-test-"))
    # The reporting database of this test session is inside its process.
    session.conf.set("spark.medledger.jdbc.url", "jdbc:derby:memory:reports;create=true")
    session.conf.set("spark.medledger.jdbc.driver", "org.apache.derby.jdbc.EmbeddedDriver")
    yield session
    session.stop()
