from __future__ import annotations

import os

import pytest

from opinionflow.session import build_session, session_settings
from tests.support import NO_AUTO_BROADCAST

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # Enlarge the code cache: thousands of small queries run codegen in a single JVM.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return sample_folder("sf0.01")


@pytest.fixture(params=["data_dir", "odd_dir"])
def either_dir(request):
    """Parametrize a test over the sample dataset and the edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins to force the query plans used for large inputs."""
    with session_settings(spark, NO_AUTO_BROADCAST):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Parametrize a test over the query plans for small and large inputs."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
