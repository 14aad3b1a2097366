"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from riskloom.session import get_session
from tests import odd_data
from tests.support import large_data_paths


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session whose time zone has daylight saving and a half-hour offset. Results must not depend on either.

    Failed tasks are retried, as on a cluster.
    """
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = get_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium() -> str:
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory, tiny) -> str:
    return odd_data.write_edge_case_data(tmp_path_factory.mktemp("odd"), tiny)


@pytest.fixture(scope="session")
def empty(tmp_path_factory, tiny) -> str:
    return odd_data.write_edge_case_data(
        tmp_path_factory.mktemp("empty"), tiny, empty=True
    )


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with large_data_paths(spark):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")
