import os

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.sessions import LARGE_SCALE_CONF, new_session_with_conf
from tests.support.tables import write_input_tables
from turnout.session import build_session


@pytest.fixture(scope="session")
def spark():
    """A session in a daylight saving time zone, to expose any dependence on the session zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Brussels",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.driver.memory": "4g",
        # Skip the optimising JIT compiler and checksum files: neither pays off on tiny inputs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("turnout tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_spark(spark):
    """A session that treats small tables as if they were large and skewed."""
    return new_session_with_conf(spark, LARGE_SCALE_CONF)


@pytest.fixture(scope="session")
def samples():
    """The sample data directory, read from the required ``TEST_DATA_DIR`` environment variable."""
    data_dir = os.environ.get("TEST_DATA_DIR")
    if not data_dir:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return data_dir


@pytest.fixture(scope="session")
def small_season(samples):
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def medium_season(samples):
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def awkward_season(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_season(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty"))
