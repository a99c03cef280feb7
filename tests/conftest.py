import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from logweave.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session("logweave-tests", cores="4", shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")
