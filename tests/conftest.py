import os
import tempfile

import pytest

from fleetscope.session import build_session


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    extra = {}
    checkpoint = tempfile.mkdtemp(prefix="fleetscope-tests-")
    extra["spark.checkpoint.dir"] = checkpoint
    session = build_session("local[4]", "fleetscope-tests", shuffle_partitions=8, extra=extra)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
