"""Shared fixtures for the Spark session, warehouses and test data directories."""

import os
from pathlib import Path

import pytest

from quotemill import Warehouse, build_session
from tests.support.awkward import write_edge_case_tables
from tests.support.sessions import CLUSTER_LIKE_CONF

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark():
    """A Spark session with a non-UTC time zone, to expose time zone dependencies."""
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        }
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path))


@pytest.fixture(scope="session")
def sample_dir():
    """Sample tables with about a hundred symbols."""
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Sample tables with about a thousand symbols."""
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Small edge-case tables with orphaned rows, ties, nulls and unusual symbols."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def like_a_cluster(spark):
    """Configure Spark to plan queries as it would for large data, for the duration of one test."""
    for key, value in CLUSTER_LIKE_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in CLUSTER_LIKE_CONF:
        spark.conf.unset(key)


def _get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder of sample tables to run this test."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)
