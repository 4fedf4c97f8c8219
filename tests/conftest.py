import os
import tempfile

import pytest

from retail_layers.session import build_session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session("retail_layers_tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="retail-layers-tests-"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
