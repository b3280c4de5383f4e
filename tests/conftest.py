import pytest

from tastetape.session import build_session
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import get_data_dir, read_table_rows, write_tables

DEFAULT_SCALE = "sf0.01"


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default=DEFAULT_SCALE,
        help="the data folder that models are trained and tested on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        # The suite compiles thousands of query plans, which overflow the JVM's default code cache.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # A large UTC offset and daylight saving time expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(pytestconfig):
    """Return the directory of a dataset large enough to train the models."""
    return get_data_dir(pytestconfig.getoption("scale", DEFAULT_SCALE))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write the smallest dataset with edge-case rows appended and return its directory."""
    tables = {
        name: read_table_rows(get_data_dir("sf0.001"), name) + rows
        for name, rows in EDGE_CASE_ROWS.items()
    }
    return write_tables(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture
def settings(spark):
    """Override Spark SQL settings for one test and restore them afterwards."""
    previous_values = []

    def apply_overrides(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            previous_values.append((name, spark.conf.get(name, None)))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in reversed(previous_values):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(settings):
    """Make small tables behave like large ones: many partitions, small batches and no automatic broadcasts."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
