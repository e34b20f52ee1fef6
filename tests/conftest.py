"""Shared pytest fixtures."""

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from keytally.session import session_builder
from keytally.sources.feed import FeedFolder
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session", autouse=True)
def spark() -> SparkSession:
    """Create a local session in a DST time zone to catch results that depend on the time zone."""
    session = (
        session_builder("keytally tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "2")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def feed(spark: SparkSession, tmp_path: Path) -> FeedFolder:
    """Create an empty feed that is read one file per micro-batch."""
    return FeedFolder(spark, str(tmp_path / "feed"), files_per_batch=1)


@pytest.fixture
def output(tmp_path: Path) -> str:
    """Return a temporary path for a job's output directory."""
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables of edge-case rows and return their data directory."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )
