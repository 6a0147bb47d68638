"""Ingestion and export jobs: typed reads, validated CSV loads and the CSV export."""

from pyspark.sql import DataFrame, SparkSession

from revtally.operators import csv_load, staging
from revtally.operators.ledger_store import get_ledger_table, replace_source_rows
from revtally.plans.dataset import Dataset
from revtally.plans.steps import load_export
from revtally.schemas import (
    BILLING_CSV_LINES,
    BILLING_EVENTS,
    CUSTOMER_SNAPSHOT,
    SNAPSHOT_CSV_LINES,
)
from revtally.settings import DEFAULTS, Settings
from revtally.sources.csv_files import export_csv
from revtally.sources.workspace import materialize, resolve_output_folder, scratch
from revtally.vocabulary import BILLING_SOURCE, SNAPSHOT_SOURCE


def read_billing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the billing log with its declared nine-column schema."""
    return Dataset(spark, data_dir).billing


def read_customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer snapshot with its declared 21-column schema."""
    return Dataset(spark, data_dir).snapshot


def load_billing_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the billing CSV exports into a typed table, enforcing its declared constraints.

    Lines with identical values are deduplicated. Invalid lines, and all lines for an id with
    conflicting values, are written to ``quarantine/billing_events`` with the rejection reason.
    The load overwrites previously merged changes, including those in a ledger stored in the same
    folder.
    """
    folder = resolve_output_folder(spark, out_dir)
    billing = load_export(spark, data_dir, BILLING_CSV_LINES, BILLING_EVENTS, folder)
    replace_source_rows(
        get_ledger_table(spark, folder),
        BILLING_SOURCE,
        staging.classify_billing_events(billing),
    )
    return billing


def load_snapshot_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the snapshot CSV exports into a typed table, enforcing its declared constraints.

    Rejected lines are written to ``quarantine/customer_snapshot``, as in ``load_billing_csv``.
    """
    folder = resolve_output_folder(spark, out_dir)
    snapshot = load_export(
        spark, data_dir, SNAPSHOT_CSV_LINES, CUSTOMER_SNAPSHOT, folder
    )
    movements = staging.snapshot_events(snapshot, settings)
    replace_source_rows(get_ledger_table(spark, folder), SNAPSHOT_SOURCE, movements)
    return snapshot


def billing_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each billing export's lines by outcome: header, rejected (with reason) or accepted."""
    with scratch(spark) as checkpoint:
        lines = Dataset(spark, data_dir).export_lines(BILLING_CSV_LINES, checkpoint)
        parsed = checkpoint(
            csv_load.parse_lines(lines, BILLING_EVENTS).drop("raw_line")
        )
        return materialize(csv_load.audit_lines(parsed, BILLING_EVENTS))


def export_billing_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the billing log to CSV and return the rows read back from the exported files."""
    path = f"{resolve_output_folder(spark, out_dir)}/billing_export"
    return export_csv(Dataset(spark, data_dir).billing, BILLING_EVENTS, path)
