"""Data quality checks. The ledger tests also cover manual entries."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from revtally import schemas
from revtally.operators import data_tests, forecast, lifecycle, profiling
from revtally.operators.constraints import count_violations
from revtally.plans.dataset import Dataset
from revtally.plans.steps import store_test_results
from revtally.settings import DEFAULTS, Settings
from revtally.sources.workspace import resolve_output_folder


def ledger_data_tests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the seven ledger tests, store the failing rows, and return each test's status."""
    ledger = Dataset(spark, data_dir, settings).ledger_with_manual_entries
    return store_test_results(ledger, resolve_output_folder(spark, out_dir))


def check_duplicate_new(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find customers who signed up more than once."""
    ledger = Dataset(spark, data_dir, settings).ledger_with_manual_entries
    return data_tests.find_duplicate_signups(ledger)


def check_duplicate_ids(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate event ids in the ledger."""
    ledger = Dataset(spark, data_dir, settings).ledger_with_manual_entries
    return data_tests.duplicate_ids(ledger)


def check_ledger_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List all failures of the five row-level tests on sign, amount and end date."""
    ledger = Dataset(spark, data_dir, settings).ledger_with_manual_entries
    return data_tests.row_failures(ledger)


def check_churn_sign(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find cancellations that do not decrease MRR."""
    return _get_failing_rows(spark, data_dir, "churn_sign", settings)


def check_new_has_previous(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find signups that have a previous MRR amount."""
    return _get_failing_rows(spark, data_dir, "new_has_previous", settings)


def check_nonpositive_mrr(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find rows whose amount is zero or negative."""
    return _get_failing_rows(spark, data_dir, "nonpositive_mrr", settings)


def check_expansion_sign(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find upgrades that do not increase MRR."""
    return _get_failing_rows(spark, data_dir, "expansion_sign", settings)


def check_cancelled_end_date(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find cancellations without an end date."""
    return _get_failing_rows(spark, data_dir, "cancelled_end_date", settings)


def check_schema_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key, not-null and string length constraint violations in the unvalidated inputs."""
    dataset = Dataset(spark, data_dir)
    inputs = {
        schemas.BILLING_FEED.name: (
            dataset.feed.filter("NOT is_delete"),
            schemas.BILLING_EVENTS,
        ),
        schemas.SNAPSHOT_UPDATES.name: (dataset.updates, schemas.CUSTOMER_SNAPSHOT),
        schemas.MANUAL_LEDGER.name: (dataset.manual_entries, schemas.LEDGER),
    }
    violation_counts = (
        count_violations(df, spec).select(lit(name).alias("table_name"), "*")
        for name, (df, spec) in inputs.items()
    )
    return reduce(lambda left, right: left.union(right), violation_counts)


def billing_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw billing events by type, with the log's total row count and date range."""
    return profiling.billing_event_profile(Dataset(spark, data_dir).billing)


def snapshot_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank, whitespace-padded and distinct values in each snapshot column."""
    return profiling.profile_columns(Dataset(spark, data_dir).snapshot)


def billing_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that contradict the previous one, suggesting lost, duplicate or misdated rows."""
    return lifecycle.find_chain_breaks(Dataset(spark, data_dir).billing)


def billing_double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movements duplicated under different ids, which the primary key and data tests miss."""
    return lifecycle.find_duplicate_postings(Dataset(spark, data_dir).billing_movements)


def run_rate_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile three measures of current MRR and count the customers with discrepancies."""
    return forecast.run_rate_reconciliation(Dataset(spark, data_dir, settings).ledger)


def _get_failing_rows(
    spark: SparkSession, data_dir: str, test_name: str, settings: Settings
) -> DataFrame:
    ledger = Dataset(spark, data_dir, settings).ledger_with_manual_entries
    return data_tests.find_failing_rows(ledger, test_name)
