import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from partnerpay.session import SESSION_SETTINGS


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="partnerpay-tests-", dir="/tmp")
    builder = (SparkSession.builder.master("local[*]").appName("partnerpay-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.warehouse.dir", scratch + "/warehouse")
               .config("spark.checkpoint.dir", scratch + "/checkpoints"))
    for k, v in SESSION_SETTINGS.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")
