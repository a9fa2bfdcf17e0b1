import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="marketlake-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("marketlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.conf.set("marketlake.lake.root", os.path.join(scratch, "lake"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
