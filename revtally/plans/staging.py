"""Jobs that stage both sources into the ledger and validate the load with row counts."""

from pyspark.sql import DataFrame, SparkSession

from revtally.operators import data_tests, ledger_store, profiling, staging
from revtally.operators.constraints import require_no_violations
from revtally.plans.dataset import Dataset
from revtally.plans.steps import write_tables_concurrently
from revtally.settings import DEFAULTS, Settings
from revtally.sources.stored import StoredTable
from revtally.sources.workspace import resolve_output_folder


def stage_billing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each billing event as an MRR movement, dropping renewals with no MRR change."""
    return staging.classify_billing_events(Dataset(spark, data_dir).billing)


def snapshot_new_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive a signup event for every paying snapshot customer."""
    return staging.snapshot_new_events(Dataset(spark, data_dir).snapshot, settings)


def snapshot_churn_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive a cancellation event at the end of each churned snapshot customer's tenure."""
    return staging.snapshot_churn_events(Dataset(spark, data_dir).snapshot, settings)


def stage_snapshot_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Convert the undated snapshot to signup and cancellation events and overwrite their table.

    Cancellations without a date are quarantined, and event ids that are duplicates after trimming
    are reported alongside the load counts. With ``strict``, either problem raises
    ``ConstraintError`` before anything is written.
    """
    snapshot = Dataset(spark, data_dir).snapshot
    folder = resolve_output_folder(spark, out_dir)
    movements = staging.snapshot_events(snapshot, settings)
    undated_cancellations = staging.find_undated_cancellations(snapshot, settings)
    if strict:
        require_no_violations(undated_cancellations, "cancellations have no date")
        require_no_violations(data_tests.duplicate_ids(movements), "event ids repeat")
    events = StoredTable(spark, f"{folder}/snapshot_events").replace(movements).read()
    audit_tables = {
        "quarantine/undated_cancellations": undated_cancellations,
        "checks/snapshot_repeated_ids": data_tests.duplicate_ids(events),
        "checks/snapshot_load_counts": profiling.load_counts(events),
    }
    write_tables_concurrently(spark, folder, audit_tables)
    return events


def unified_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the ledger of all MRR movements, and replace its stored table, divided by month.

    With ``strict``, a row that breaks a declared rule raises ``ConstraintError`` before anything
    is written.
    """
    table = ledger_store.get_ledger_table(spark, resolve_output_folder(spark, out_dir))
    staged_ledger = Dataset(spark, data_dir, settings).staged_ledger
    return ledger_store.materialize_events(staged_ledger, table, strict)


def snapshot_load_count(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the signup events derived from the snapshot."""
    return profiling.count_signups(
        Dataset(spark, data_dir, settings).snapshot_movements
    )


def snapshot_event_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the staged snapshot events per movement type."""
    return profiling.count_events_by_type(
        Dataset(spark, data_dir, settings).snapshot_movements
    )


def snapshot_load_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return both snapshot load checks in one table: the signup count, then row counts by type."""
    return profiling.load_counts(Dataset(spark, data_dir, settings).snapshot_movements)
