"""Shared fixtures: a Spark session and edge-case source tables."""

import pytest

from loanloom.operators.skew import HOT_KEY_ROWS_SETTING
from loanloom.session import create_session
from tests.sources import make_edge_case_tables, write_sources

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run many plans once each on a few rows, so the optimising JIT compiler never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with daylight saving to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def setting(spark):
    """Override Spark session settings for the duration of a test."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def split_hot_keys(setting):
    """Lower the hot key threshold so that small tables exercise the skew-handling code paths."""
    setting(HOT_KEY_ROWS_SETTING, 6)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1)
    )
