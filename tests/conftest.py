import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_dir() -> str:
    """Folder holding the sample table folders (sf0.001, sf0.01, sf0.1, odd)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.master("local[4]")
        .appName("contrail-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.sparkContext.getCheckpointDir() or session.conf.get("spark.checkpoint.dir", None)):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="contrail-ckpt-"))
    yield session


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
