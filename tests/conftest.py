import os

import pytest

from flatledger.operators.keyed import MAX_GROUP_ROWS
from flatledger.plans.lake import Lake
from flatledger.session import build_session
from tests.awkward_tables import make_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with DST, far from the host's, to expose unintended timestamp conversions.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Return a session that treats groups of over eight rows as large, so small tests exercise skew handling."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, "8")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def sample_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)
