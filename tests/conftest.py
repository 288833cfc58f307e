import os
import tempfile

import pytest

from sellerlens.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app="sellerlens-tests", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sellerlens-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def root_small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture()
def scratch():
    """A fresh folder per test for written outputs."""
    return tempfile.mkdtemp(prefix="sellerlens-test-")
