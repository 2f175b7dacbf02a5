import os
import tempfile

import pytest

from actionlog.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session("actionlog-tests", cores="*", partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        base = tempfile.mkdtemp(prefix="actionlog-tests-")
        s.conf.set("spark.checkpoint.dir", base)
        s.sparkContext.setCheckpointDir(base)
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="actionlog-run-")
