"""Jobs that merge late, corrected and deleted records and report the resulting changes.

Merges seed the target table from the data folder only if ``out_dir`` has no stored table yet. If
``out_dir`` contains a stored ledger, they keep it in sync.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from revtally.operators import feed, ledger_store, profiling, staging
from revtally.operators import snapshot_history as history
from revtally.operators.merging import BillingStore, SnapshotStore
from revtally.plans.dataset import Dataset
from revtally.plans.steps import compact_folder
from revtally.settings import DEFAULTS, Settings
from revtally.sources.stored import StoredTable
from revtally.sources.workspace import materialize, resolve_output_folder
from revtally.vocabulary import SNAPSHOT_SOURCE


def merge_billing_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into the stored billing log."""
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    store = BillingStore(spark, folder)
    store.seed(dataset.billing)
    ledger_store.merge_deliveries(
        store, ledger_store.get_ledger_table(spark, folder), dataset.feed
    )
    return store.events()


def merge_snapshot_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge later extracts into the stored customer snapshot."""
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    store = SnapshotStore(spark, folder)
    store.seed(dataset.snapshot)
    store.merge(dataset.updates)
    movements = staging.snapshot_events(store.customers(), settings)
    ledger_store.replace_source_rows(
        ledger_store.get_ledger_table(spark, folder), SNAPSHOT_SOURCE, movements
    )
    return store.customers()


def refresh_ledger_months(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply the feed to the stored ledger, rewriting only the affected months."""
    dataset = Dataset(spark, data_dir, settings)
    ledger = ledger_store.get_ledger_table(spark, resolve_output_folder(spark, out_dir))
    if not ledger.exists():
        ledger.replace(dataset.ledger)
    counts_before = materialize(ledger_store.count_rows_by_month(ledger.read()))
    changed_months = ledger_store.apply_feed(ledger, dataset.feed)
    return ledger_store.compare_months(counts_before, ledger.read(), changed_months)


def append_ledger_entries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append manual entries that satisfy the ledger's constraints and return the appended rows.

    Invalid entries are written to ``quarantine/manual_ledger``. With ``strict``, they raise
    ``ConstraintError`` instead, before anything is written.
    """
    dataset = Dataset(spark, data_dir, settings)
    folder = resolve_output_folder(spark, out_dir)
    quarantine = StoredTable(spark, f"{folder}/quarantine/manual_ledger")
    ledger = ledger_store.get_ledger_table(spark, folder)
    return ledger_store.append_entries(
        ledger, dataset.manual_entries, quarantine, strict, dataset.ledger
    )


def compact_stored_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = 2,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge the feed in batches, compact the billing log and ledger, and return monthly counts.

    The counts come from reading each table directory directly as Parquet. To run only the
    compaction, use ``revtally compact``.
    """
    dataset = Dataset(spark, data_dir, settings)
    folder = resolve_output_folder(spark, out_dir)
    billing = BillingStore(spark, folder)
    ledger = ledger_store.get_ledger_table(spark, folder)
    billing.seed(dataset.billing)
    if not ledger.exists():
        ledger.replace(dataset.ledger)
    batch_col = pmod("delivery_id", lit(batches))
    for batch_id in range(batches):
        ledger_store.merge_deliveries(
            billing, ledger, dataset.feed.filter(batch_col == batch_id)
        )
    compact_folder(spark, folder)
    billing_profile, ledger_profile = (
        profiling.profile_by_month(
            spark.read.schema(table.read().schema).parquet(table.path), name
        )
        for name, table in (("billing_events", billing.table), ("ledger", ledger))
    )
    return billing_profile.union(ledger_profile)


def waterfall_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much the feed restates each month's MRR movements."""
    dataset = Dataset(spark, data_dir)
    return feed.waterfall_restatement(dataset.billing, dataset.feed)


def mrr_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the point-in-time billing MRR series as of each Monday, before later corrections."""
    dataset = Dataset(spark, data_dir)
    return feed.mrr_as_reported(dataset.billing, dataset.feed)


def snapshot_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each snapshot customer's contract, charges and churn flag."""
    dataset = Dataset(spark, data_dir)
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/snapshot_history"
    )
    return table.replace(
        history.snapshot_history(dataset.snapshot, dataset.updates)
    ).read()


def snapshot_change_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive signups, upgrades, downgrades, churn and reactivations from successive extracts."""
    dataset = Dataset(spark, data_dir)
    return history.derive_change_movements(dataset.snapshot, dataset.updates)
