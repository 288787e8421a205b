"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from frostline.sources import scratch
from frostline.sources.database import Database
from frostline.sources.settings import settings_applied
from frostline.sources.topics import FileTopic
from frostline.streaming.feed import Feed
from tests.odd_rows import copy_with_edge_cases

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local session with a DST transition in the test week, which must not affect any result."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        # The inputs are tiny, so full JIT compilation and call-site tracing aren't worth the cost.
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def database(spark: SparkSession) -> Database:
    """A new, empty database."""
    return Database.scratch(spark)


@pytest.fixture
def feed(database: Database, tmp_path: Path) -> Feed:
    """A feed from a new, empty topic into the test database."""
    return Feed(
        FileTopic(str(tmp_path / "topic")), database, str(tmp_path / "progress")
    )


@pytest.fixture
def two_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Uses two state store partitions instead of eight, to speed up tests with many batches."""
    with settings_applied(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disables automatic broadcasts, so joins shuffle as they would with a large lookup table."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def stored_tables(
    monkeypatch: pytest.MonkeyPatch, tmp_path: Path
) -> Callable[[], list[str]]:
    """Isolates the shared scratch directory; returns a function listing its table name prefixes."""
    shared_dir = tmp_path / "shared"
    monkeypatch.setattr(scratch, "shared_folder", lambda _spark: str(shared_dir))
    return lambda: sorted(
        table.name.rsplit("-", 1)[0] for table in shared_dir.glob("frostline/*")
    )


@pytest.fixture(scope="session")
def sample_dirs() -> Path:
    """The directory that holds the sample datasets at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(sample_dirs: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The smallest sample dataset, with edge-case rows added to every table."""
    data_dir = tmp_path_factory.mktemp("odd")
    copy_with_edge_cases(sample_dirs / "sf0.001", data_dir)
    return str(data_dir)
