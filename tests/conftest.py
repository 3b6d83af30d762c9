import os
from dataclasses import replace
from pathlib import Path

import pytest

from lodgelens import DEFAULT_SETTINGS, build_session
from tests import markets
from tests.support import LARGE_DATA_CONF


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "3000",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = build_session("lodgelens tests", "local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    for key, value in LARGE_DATA_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_DATA_CONF:
        spark.conf.unset(key)


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request):
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def sample_market():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_market(tmp_path_factory):
    return markets.write_market(
        tmp_path_factory.mktemp("odd_market"), **markets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_market(tmp_path_factory):
    return markets.write_market(tmp_path_factory.mktemp("empty_market"))


@pytest.fixture(params=["sample_market", "odd_market"])
def market(request):
    """Return the sample snapshot (default config) or the edge-case snapshot (large-data config)."""
    if request.param == "odd_market":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(tmp_path):
    return replace(DEFAULT_SETTINGS, output_dir=str(tmp_path / "warehouse"))
