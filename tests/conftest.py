import os

import pytest
from pyspark.sql import SparkSession

from cutline.operators.waves import MAX_SHIPPED_VALUES
from tests.awkward_tables import write_edge_case_tables
from tests.support import session_setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Use a large UTC offset with DST to verify that results are time zone independent.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        message = "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.fail(message, pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def tiny_waves(spark):
    """Lower the size limit so that even a few models are sent to executors in multiple batches."""
    with session_setting(spark, MAX_SHIPPED_VALUES, 21):
        yield
