"""Write operations on the stored ledger: feed corrections and manual entries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from revtally.functions.money import sum_money
from revtally.operators.constraints import (
    PRIMARY_KEY,
    get_non_conflicting_rows,
    count_violations,
    first_violation,
    deduplicate_by_key,
    mark_rejected_keys,
    require_no_violations,
    build_row_rules,
)
from revtally.operators.feed import extract_billing_events, get_latest_deliveries
from revtally.operators.hot_keys import (
    semi_join_keys,
    add_salt,
    split_by_candidate_keys,
)
from revtally.operators.merging import BillingStore, get_partition_values
from revtally.operators.staging import classify_billing_events
from revtally.schemas import BILLING_FEED, LEDGER
from revtally.sources.stored import StoredTable
from revtally.sources.workspace import scratch
from revtally.vocabulary import BILLING_SOURCE

_KEY = LEDGER.key


def get_ledger_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """The ledger of an output folder, divided by month."""
    return StoredTable(spark, f"{output_dir}/ledger", partition_by="event_month")


def materialize_events(
    events: DataFrame, table: StoredTable, strict: bool = True
) -> DataFrame:
    """Overwrite ``table`` with ledger rows, validating constraints first if ``strict`` is set."""
    if strict:
        require_no_violations(
            count_violations(events, LEDGER), "the events break the ledger's rules"
        )
    return table.replace(events).read()


def replace_source_rows(ledger: StoredTable, source: str, movements: DataFrame) -> None:
    """Replace one source's rows if the ledger exists. Manual entries are preserved."""
    if ledger.exists():
        ledger.replace(
            ledger.read().filter(col("data_source") != source).unionByName(movements)
        )


def merge_deliveries(
    billing_store: BillingStore, ledger: StoredTable, deliveries: DataFrame
) -> None:
    """Merge any subset of the feed into the billing log, and into the ledger if it exists."""
    billing_store.merge(deliveries)
    billing_store.settle()
    if ledger.exists():
        # Apply the change log, which may contain newer versions than these deliveries.
        apply_feed(ledger, billing_store.changes.read().select(*BILLING_FEED.columns))


def apply_feed(ledger: StoredTable, feed: DataFrame) -> list[str]:
    """Sync the ledger's billing rows with the full feed and return the rewritten months.

    Only months whose rows actually change are rewritten, all in a single commit. Rows from other
    sources are preserved, even if they share an id with a billing event.
    """
    is_billing = col("data_source") == BILLING_SOURCE
    with scratch(ledger.spark) as checkpoint:
        latest_deliveries = checkpoint(get_latest_deliveries(feed))
        affected_ids = latest_deliveries.select(col(_KEY).alias("touched_id"))
        is_affected = col(_KEY) == col("touched_id")
        incoming = classify_billing_events(extract_billing_events(latest_deliveries))
        existing = checkpoint(
            semi_join_keys(ledger.read().filter(is_billing), latest_deliveries, _KEY)
        )
        months = _find_changed_months(incoming, existing)
        if months:
            candidates, unaffected = split_by_candidate_keys(
                ledger.read(months), latest_deliveries, _KEY
            )
            retained = candidates.join(
                affected_ids, is_affected & is_billing, "left_anti"
            )
            merged = retained.unionByName(incoming.filter(_in_months(months)))
            ledger.replace_files(merged, ledger.files(months), kept=unaffected)
    return months


def _find_changed_months(incoming: DataFrame, existing: DataFrame) -> list[str]:
    """Return the months that differ, comparing full rows only where the row counts match."""

    def find_mismatched_months(df: DataFrame, *group_cols: str) -> list[str]:
        count_diffs = df.groupBy(*group_cols).agg(F.sum("copies").alias("copies"))
        return get_partition_values(
            count_diffs.filter(col("copies") != 0), "event_month"
        )

    combined = incoming.withColumn("copies", lit(1)).unionByName(
        existing.withColumn("copies", lit(-1))
    )
    count_mismatches = find_mismatched_months(combined, "event_month")
    return count_mismatches + find_mismatched_months(
        combined.filter(~_in_months(count_mismatches)), *LEDGER.columns
    )


def _in_months(months: list[str]) -> Column:
    return col("event_month").cast("string").isin(months)


def count_rows_by_month(ledger: DataFrame) -> DataFrame:
    """Return the row ``count`` for each month."""
    return ledger.groupBy("event_month").count()


def compare_months(
    counts_before: DataFrame, ledger_after: DataFrame, changed_months: list[str]
) -> DataFrame:
    """Compare earlier ``count_rows_by_month`` output with current monthly counts and net MRR."""
    baseline = counts_before.selectExpr(
        "event_month", "NULL AS mrr_delta", "count", "false AS is_after"
    )
    combined = baseline.union(
        ledger_after.selectExpr("event_month", "mrr_delta", "0", "true")
    )
    return combined.groupBy("event_month").agg(
        F.sum("count").alias("rows_before"),
        count_if("is_after").alias("rows_after"),
        sum_money("mrr_delta").alias("net_mrr_after"),
        col("event_month").cast("string").isin(changed_months).alias("changed"),
    )


def append_entries(
    ledger: StoredTable,
    entries: DataFrame,
    quarantine: StoredTable,
    strict: bool = False,
    seed_rows: DataFrame | None = None,
) -> DataFrame:
    """Append the entries that satisfy the ledger's constraints and return them as stored.

    Identical entries are deduplicated. An entry is rejected if a required value is missing, a
    string is too long, or its id is already in the ledger or used by a different valid entry.
    Rejected entries overwrite ``quarantine``; with ``strict`` they raise ``ConstraintError``
    instead, before anything is written. A missing ledger is created from ``seed_rows``.
    """
    should_create = seed_rows is not None and not ledger.exists()
    reason = first_violation(build_row_rules(LEDGER.fields))
    validated = add_salt(entries.withColumn("reason", reason), *LEDGER.columns)
    with scratch(ledger.spark) as checkpoint:
        keys = checkpoint(
            _validate_entry_keys(
                validated, seed_rows if should_create else ledger.read()
            )
        )
        rejected_keys = keys.filter("key_reason IS NOT NULL").select(
            _KEY, "salts", "key_reason"
        )
        rejected = mark_rejected_keys(
            validated.distinct(), rejected_keys, LEDGER
        ).filter("reason IS NOT NULL")
        if strict:
            require_no_violations(rejected, "entries were refused")
        if should_create:
            ledger.replace(seed_rows)
        quarantine.replace(rejected)
        return ledger.append(
            get_non_conflicting_rows(keys.filter("key_reason IS NULL"), LEDGER)
        ).read_added()


def _validate_entry_keys(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Deduplicate valid entries by key and set ``key_reason`` for existing or conflicting ids."""
    ids = entries.select(_KEY)
    candidates, _ = split_by_candidate_keys(ledger, ids, _KEY)
    existing_keys = candidates.join(ids.distinct(), _KEY, "left_semi")
    existing_keys = existing_keys.select(_KEY, lit(True).alias("is_taken")).distinct()
    key_reason = when(col("is_taken"), f"{_KEY}: already_in_ledger").when(
        col("in_conflict"), f"{_KEY}: {PRIMARY_KEY}"
    )
    keys = deduplicate_by_key(entries.filter("reason IS NULL"), LEDGER)
    return keys.join(existing_keys, _KEY, "left").withColumn("key_reason", key_reason)
