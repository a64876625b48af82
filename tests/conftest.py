"""Shared Spark session and table fixtures."""

import os

import pytest
from pyspark.sql import SparkSession

from evenkeel import sizing
from evenkeel.sources.tables import SCHEMAS
from tests import awkward
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with one task retry and a non-UTC zone to expose time zone bugs."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", str(scratch_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(scratch_dir / "warehouse"))
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting(spark):
    """Create a session that treats all inputs as large and keys with six or more rows as hot."""
    session = spark.newSession()
    session.conf.set(sizing.SMALL_INPUT_ROWS_CONF, "0")
    session.conf.set(sizing.HOT_KEY_ROWS_CONF, "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


@pytest.fixture(scope="session", params=["spark", "splitting"])
def session(request):
    """Parametrize over both sessions to cover the small-input and large-input plans."""
    return request.getfixturevalue(request.param)


def _sample_tables_path(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables():
    return _sample_tables_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return _sample_tables_path("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return _sample_tables_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    """Write tables that are all empty, except for the laptop catalog and the word list."""
    rows = {name: [] for name in SCHEMAS} | {
        "laptop_models": [("A", "X")],
        "word_list": [("a",)],
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **rows)
