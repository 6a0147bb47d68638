"""Pipeline steps shared by multiple jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from revtally.operators import csv_load, data_tests
from revtally.operators.constraints import get_non_conflicting_rows
from revtally.operators.ledger_store import get_ledger_table
from revtally.operators.merging import BillingStore
from revtally.plans.dataset import Dataset
from revtally.schemas import TableSpec
from revtally.sources.stored import StoredTable
from revtally.sources.workspace import scratch

Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 6


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle.

    The steps inherit the caller's job group. All steps finish before any error is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def write_tables_concurrently(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite each named table in ``folder`` and return the tables read back from storage."""

    def write_table(name: str) -> DataFrame:
        return StoredTable(spark, f"{folder}/{name}").replace(tables[name]).read()

    stored_dfs = run_concurrently(
        spark, (partial(write_table, name) for name in tables)
    )
    return dict(zip(tables, stored_dfs, strict=True))


def store_test_results(ledger: DataFrame, folder: str) -> DataFrame:
    """Write the failing rows and results of the seven ledger data tests, and return the results."""
    spark = ledger.sparkSession
    failures = {
        "duplicate_new": data_tests.find_duplicate_signups(ledger),
        "row_failures": data_tests.row_failures(ledger),
        "duplicate_ids": data_tests.duplicate_ids(ledger),
    }
    stored_failures = write_tables_concurrently(spark, f"{folder}/checks", failures)
    test_results = data_tests.summarize_test_results(*stored_failures.values())
    return StoredTable(spark, f"{folder}/checks/verdicts").replace(test_results).read()


def load_export(
    spark: SparkSession,
    data_dir: str,
    lines_table: TableSpec,
    spec: TableSpec,
    folder: str,
) -> DataFrame:
    """Overwrite a stored table and its quarantine from a CSV export, and return the table."""
    table = StoredTable(spark, f"{folder}/{spec.name}")
    quarantine = StoredTable(spark, f"{folder}/quarantine/{spec.name}")
    with scratch(spark) as checkpoint:
        lines = Dataset(spark, data_dir).export_lines(lines_table, checkpoint)
        parsed = checkpoint(csv_load.build_parse_results(lines, spec))
        deduplicated = checkpoint(csv_load.deduplicate_valid_lines(parsed, spec))

        def write_rejected_lines() -> None:
            conflicts = checkpoint(
                csv_load.get_conflicting_lines(parsed, deduplicated, spec)
            )
            quarantine.replace(csv_load.get_rejected_lines(lines, parsed, conflicts))

        run_concurrently(
            spark,
            [
                lambda: table.replace(get_non_conflicting_rows(deduplicated, spec)),
                write_rejected_lines,
            ],
        )
    return table.read()


def compact_folder(spark: SparkSession, folder: str) -> list[str]:
    """Compact the small files of a folder's billing log and ledger without changing any rows.

    Returns the hidden folders that retain files from earlier runs and are no longer read.
    """
    billing = BillingStore(spark, folder)
    ledger = get_ledger_table(spark, folder)
    steps = {billing.table: billing.compact, ledger: ledger.compact}
    if not run_concurrently(
        spark, (step for table, step in steps.items() if table.exists())
    ):
        raise FileNotFoundError(f"{folder} holds no stored billing log or ledger")
    return [
        path for table in (*steps, billing.changes) for path in table.unused_folders()
    ]
