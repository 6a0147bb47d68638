import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession

from revtally.schemas import (
    BILLING_EVENTS,
    BILLING_FEED,
    CUSTOMER_SNAPSHOT,
    PLAN_PRICES,
)
from revtally.session import build_session
from revtally.sources import stored
from revtally.sources.stored import StoredTable
from tests.building import PRICE_BOOK, Record, make_dataframe

# Tests run each plan once on a few rows, so the optimizing JIT compiler would only add overhead.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=1g",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
)

settings.register_profile(
    "spark",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Far from UTC, and DST skips midnight: results must not depend on the time zone.
            "spark.sql.session.timeZone": "America/Asuncion",
            # Listing a hundred local directories on the driver is faster than launching a job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture
def billing(spark: SparkSession) -> Callable[..., DataFrame]:
    return lambda *records: make_dataframe(spark, BILLING_EVENTS, records)


@pytest.fixture
def snapshot(spark: SparkSession) -> Callable[..., DataFrame]:
    return lambda *records: make_dataframe(spark, CUSTOMER_SNAPSHOT, records)


@pytest.fixture
def feed(spark: SparkSession) -> Callable[..., DataFrame]:
    return lambda *records: make_dataframe(spark, BILLING_FEED, records)


@pytest.fixture
def prices(spark: SparkSession) -> DataFrame:
    return make_dataframe(spark, PLAN_PRICES, PRICE_BOOK)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Record], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: Record) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def stop_before_commit(monkeypatch: pytest.MonkeyPatch) -> Callable[[str], None]:
    """Make the next write to the named table fail after writing its files, before the commit."""
    return _make_failure_injector(monkeypatch, "_write")


@pytest.fixture
def stop_after_commit(monkeypatch: pytest.MonkeyPatch) -> Callable[[str], None]:
    """Make the next write to the named table fail immediately after the commit."""
    return _make_failure_injector(monkeypatch, "_publish")


@pytest.fixture
def next_run() -> Callable[[], None]:
    """Simulate a process restart by clearing the record of files written by this process."""
    return stored._own_files.clear


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            f"set TEST_DATA_DIR to the folder that holds the sample data folder {name}"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def _make_failure_injector(
    monkeypatch: pytest.MonkeyPatch, method_name: str
) -> Callable[[str], None]:
    original_method = getattr(StoredTable, method_name)
    tables_to_fail = set()

    def call_then_fail(table: StoredTable, *args: object) -> object:
        result = original_method(table, *args)
        if (table_name := Path(table.path).name) in tables_to_fail:
            tables_to_fail.remove(table_name)
            raise RuntimeError("stopped on purpose")
        return result

    monkeypatch.setattr(StoredTable, method_name, call_then_fail)
    return tables_to_fail.add
