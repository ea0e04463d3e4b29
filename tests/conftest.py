import pytest
from pyspark.sql import SparkSession

from orderloom.plans.warehouse import Warehouse
from tests.samples import make_malformed_lines, make_edge_case_rows, write_exports
from tests.support import data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.ui.explainMode", "simple")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def interpreted(configure):
    """Disable codegen for control-flow tests, where compilation would dominate the tiny jobs."""
    configure(
        {
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.codegen.factoryMode": "NO_CODEGEN",
        }
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def sample():
    """Realistic sample exports."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Small edge-case exports with many nulls, blanks, ties, duplicates and malformed values."""
    return write_exports(
        tmp_path_factory.mktemp("awkward"),
        make_edge_case_rows(seed=1),
        make_malformed_lines(),
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Exports with no rows."""
    return write_exports(tmp_path_factory.mktemp("empty"), {})
