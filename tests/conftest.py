import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tuneframe.session import configure


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tuneframe-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Use the cluster's checkpoint folder when the session names one; set a
    # scratch folder only when it is unset.
    if not session.sparkContext.getCheckpointDir():
        conf = session.conf.get("spark.checkpoint.dir", None)
        session.sparkContext.setCheckpointDir(conf or tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    configure(session)
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]
