import os
import tempfile

import pytest

from strata.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder that holds the scale-factor table folders", 2)
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "strata-tests", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"})
    configured = session.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strata-tests-"))
    yield session


@pytest.fixture(scope="session")
def small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def large():
    return os.path.join(data_root(), "sf0.1")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")
