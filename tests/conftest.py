import os
import tempfile

import pytest

from crmframe.session import NAMESPACE_CONF, build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="crmframe-test-")
    session = build_session("crmframe-tests", master="local[4]", shuffle_partitions=8,
                            conf={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    # Each test run starts from empty job state.
    session.conf.set(NAMESPACE_CONF, "test-" + os.path.basename(work))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
