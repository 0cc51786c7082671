import os
from pathlib import Path

import pytest

from fitloom.session import build_session
from fitloom.sources.warehouse import Warehouse
from tests.support.awkward import make_edge_case_rows
from tests.support.tables import Tables


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.01", help="the folder under TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def given(request):
    """Sample tables at the selected scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Tables(
        Path(os.environ["TEST_DATA_DIR"], request.config.getoption("--scale", "sf0.01"))
    )


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Small edge-case tables with nulls, duplicates, skewed keys and extreme values."""
    return Tables.write(tmp_path_factory.mktemp("awkward"), **make_edge_case_rows())


@pytest.fixture(params=["given", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "output"))


@pytest.fixture
def configure(spark):
    """Override the Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
