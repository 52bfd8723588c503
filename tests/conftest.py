import os
import tempfile

import pytest

from barwise.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="barwise-tests", shuffle_partitions=8,
                            extra_conf={"spark.ui.enabled": "false"})
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not sc.getCheckpointDir() and not sc.getConf().get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="barwise-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="barwise-test-out-")
