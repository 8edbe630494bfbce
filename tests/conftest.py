import os
from pathlib import Path

import pytest

from gridtally.session import build_session


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", "gridtally-tests",
                            {"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoint")))
    yield session


@pytest.fixture(scope="session")
def smoke_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)
