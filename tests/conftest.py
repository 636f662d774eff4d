"""Shared fixtures. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from functools import partial

import pytest

from labstrata.lake.config import LakeConfig
from labstrata.session import local_session
from tests import awkward_tables
from tests.worked_examples import run_query

pytest.register_assert_rewrite("tests.comparison")

# The tests run thousands of tiny jobs, so compilation overhead outweighs execution time.
SMALL_JOB_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.shuffle.partitions": "4",
    "spark.default.parallelism": "2",
}


def sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def spark():
    return local_session(settings=SMALL_JOB_SETTINGS)


@pytest.fixture(scope="session")
def small_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the realistic and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(tmp_path):
    return LakeConfig.under(str(tmp_path / "a lake"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark session setting for the duration of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcast joins so small tables use the same join strategies as large ones."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a predefined query on rows supplied by the test."""
    return partial(run_query, spark, tmp_path)
