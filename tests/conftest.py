"""Shared fixtures for the local Spark session and input data directories."""

import os

import pytest

from regionlift.runtime import build_session
from tests import awkward_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        # On inputs this small, the optimising JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
    }
    session = build_session(4, spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic generated tables."""
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Return the sample directory with ten times as many visitors, for model accuracy tests."""
    return get_sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Write a few hundred rows covering every edge case the input tables allow."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables.build())


@pytest.fixture(scope="session")
def no_traffic_dir(spark, tmp_path_factory):
    """Write the same reference tables as `awkward_dir`, with empty event and raw file tables."""
    empty_tables = dict.fromkeys(
        ("web_events", "restated_events", "export_lines", "flight_files"), []
    )
    return write_tables(
        tmp_path_factory.mktemp("no-traffic"), **(awkward_tables.build() | empty_tables)
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
