import os
from pathlib import Path

import pytest

from shelfwright.session import start_session
from tests.support.awkward_shop import make_edge_case_shop
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes any date or hour computed in local time.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = start_session("shelfwright-tests", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""
    original_values = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_values.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small inputs span several partitions, as large ones do."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path of the sample tables, at a scale factor that includes every kind of data quality issue."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small synthetic tables with ties, duplicates, nulls and malformed HTML, and return their folder."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_shop())
