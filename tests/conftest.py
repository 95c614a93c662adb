"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.made_up import write_tables

pytest.register_assert_rewrite("tests.compare")

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


def pytest_addoption(parser):
    parser.addoption(
        "--sample", default="sf0.01", help="the folder of TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark():
    """Create a session whose time zone has a DST change in the test week, to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def scattered(spark):
    """Disable AQE coalescing so small data spans several shuffle partitions, like large data."""
    spark.conf.set(COALESCE_PARTITIONS_KEY, "false")
    yield
    spark.conf.unset(COALESCE_PARTITIONS_KEY)


@pytest.fixture(autouse=True)
def scatter_made_up_tables(request):
    """Disable partition coalescing for synthetic tables; sample tables use Spark's default."""
    callspec = getattr(request.node, "callspec", None)
    if callspec and callspec.params.get("data_dir") == "made_up":
        request.getfixturevalue("scattered")


@pytest.fixture(scope="session")
def sample_dir(request):
    root_dir = os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR is not set"
    )
    return os.path.join(root_dir, request.config.getoption("--sample"))


@pytest.fixture(scope="session")
def made_up_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("made-up"))


@pytest.fixture(scope="session", params=["made_up", "sample"])
def data_dir(request):
    """Parametrize a test over the small synthetic edge-case tables and the sample tables."""
    return request.getfixturevalue(f"{request.param}_dir")
