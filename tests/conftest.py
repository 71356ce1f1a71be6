import os

import pytest
from pyspark.sql import SparkSession

from termsieve.session import SPARK_DEFAULTS
from tests.warehouse import write_edge_case_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SPARK_DEFAULTS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with a large UTC offset and daylight saving time to check that neither shifts any date.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def typical_dir():
    """Return the path to a dataset with a few thousand reviews."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the tables sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return the path to a small edge-case dataset with nulls, duplicates, hot keys and unusual characters."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_warehouse(data_dir)
    return str(data_dir)
