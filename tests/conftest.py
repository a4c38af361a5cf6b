import os
from pathlib import Path

import pytest

from rosterflow.session import build_session
from tests.odd_data import make_edge_case_tables
from tests.support import DataSet


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "rosterflow-tests",
        {
            # Allow two attempts per task so that tests can inject a task failure.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            # UTC+05:45, to catch any date or hour computed in the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> DataSet:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return DataSet(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> DataSet:
    return DataSet.write(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> DataSet:
    return DataSet.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_data", "odd_data", "empty_data"])
def data(request) -> DataSet:
    return request.getfixturevalue(request.param)
