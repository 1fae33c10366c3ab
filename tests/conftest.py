"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tests.support.awkward_tables import write_edge_case_tables
from tests.support.sessions import create_local_session
from tests.support.streams import Inbox
from tradeloom.sources.data_folder import DataFolder
from tradeloom.sources.warehouse import Warehouse
from tradeloom.streaming.runner import Runner


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic sample tables with typical data quality issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small edge-case tables covering ties, nulls, boundary values and malformed text."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def runner(spark, tmp_path):
    return Runner(spark, str(tmp_path / "checkpoint"))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")
