"""Stored source tables, overwritten by full loads and updated by incremental merges.

Merges are idempotent and independent of batching and order. The version of every changed row is
tracked, including deleted rows, so late-arriving stale versions and replayed batches have no
effect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from revtally.operators import feed, snapshot_history
from revtally.operators.hot_keys import (
    prefilter_by_keys,
    latest,
    semi_join_keys,
    anti_join_keys,
)
from revtally.schemas import (
    BILLING_EVENTS,
    BILLING_FEED,
    CUSTOMER_SNAPSHOT,
    SNAPSHOT_UPDATES,
)
from revtally.sources.stored import StoredTable
from revtally.sources.workspace import scratch

_EVENT_ID = BILLING_EVENTS.key


class BillingStore:
    """Merge-on-read store for the billing log, with its feed's change log and quarantine.

    A merge only appends to ``changes``, so it never writes more rows than it receives. Each change
    is a delivery plus the event it ``replaced`` and the ``sequence`` number of its commit.
    ``events`` applies changes at read time, and ``settle`` writes them to ``table`` for all other
    readers. The table's progress is the last applied sequence, and is unset after a full load.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = StoredTable(spark, f"{output_dir}/{BILLING_EVENTS.name}")
        self.changes = StoredTable(spark, f"{output_dir}/billing_changes")
        self.quarantine = StoredTable(spark, f"{output_dir}/quarantine/billing_feed")

    def seed(self, billing: DataFrame) -> None:
        """Write the initial log unless the table exists. Any delivery supersedes these rows."""
        if not self.table.exists():
            self.table.replace(billing)

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert and delete events, and quarantine invalid deliveries."""
        append_missing(
            self.quarantine, feed.get_invalid_deliveries(deliveries), BILLING_FEED.key
        )
        last_commit = self.changes.latest()
        sequence = last_commit.number + 1 if last_commit else 1
        # Not checkpointed, so the joins can reuse the shuffle from deduplication.
        latest_deliveries = feed.get_latest_deliveries(deliveries)
        ids = deliveries.select(_EVENT_ID).dropna()
        if self._settled() is None:
            # Discard changes that predate the last full load.
            self.changes.replace(self._as_changes(latest_deliveries, ids, sequence))
            self.table.advance(sequence - 1)
            return
        with scratch(self.table.spark) as checkpoint:
            changes = checkpoint(
                self._as_changes(self._newer(latest_deliveries, ids), ids, sequence)
            )
            if not changes.isEmpty():
                self.changes.append(changes)

    def events(self) -> DataFrame:
        """Return the current billing log, including pending changes."""
        stored = self.table.read()
        return stored if self.is_settled() else self._with_changes(stored)

    def changes_after(self, sequence: int) -> DataFrame:
        """Return the changes committed after ``sequence``."""
        return self.changes.read().filter(col("sequence") > sequence)

    def is_settled(self) -> bool:
        """Return whether the table's files are up to date with the change log."""
        applied_sequence = self._settled()
        return (
            applied_sequence is None or applied_sequence == self.changes.latest().number
        )

    def settle(self, min_change_ratio: float = 0) -> None:
        """Rewrite the affected files once pending changes reach ``min_change_ratio`` of the log."""
        if self.is_settled():
            return
        pending = self.changes_after(self._settled())
        stored = self.table.read()
        if min_change_ratio and pending.count() < min_change_ratio * stored.count():
            return
        event_files = stored.select(_EVENT_ID, "_metadata.file_name")
        affected_files = (
            semi_join_keys(event_files, pending, _EVENT_ID)
            .select("file_name")
            .distinct()
        )
        file_names = [name for (name,) in affected_files.collect()]
        merged = self._with_changes(self.table.read_files(file_names))
        self.table.replace_files(merged, file_names, self.changes.latest().number)

    def compact(self) -> None:
        """Apply pending changes, compact small files, and keep only each event's latest change."""
        if self._settled() is not None:
            self.settle()
            self.changes.replace(latest(self.changes.read(), [_EVENT_ID], ["sequence"]))
            self.table.advance(self.changes.latest().number)
        self.table.compact()

    def _settled(self) -> int | None:
        return self.table.latest().progress

    def _newer(self, latest_deliveries: DataFrame, ids: DataFrame) -> DataFrame:
        version = struct(*feed.VERSION_COLUMNS)
        existing_changes = prefilter_by_keys(self.changes.read(), ids, _EVENT_ID)
        stored_versions = existing_changes.groupBy(_EVENT_ID).agg(
            F.max(version).alias("held")
        )
        is_newer = col("held").isNull() | (version > col("held"))
        return (
            latest_deliveries.join(stored_versions, _EVENT_ID, "left")
            .filter(is_newer)
            .drop("held")
        )

    def _as_changes(
        self, latest_deliveries: DataFrame, ids: DataFrame, sequence: int
    ) -> DataFrame:
        current = prefilter_by_keys(self.events(), ids, _EVENT_ID)
        replaced = current.select(
            _EVENT_ID, struct(*BILLING_EVENTS.columns).alias("replaced")
        )
        return latest_deliveries.join(replaced, _EVENT_ID, "left").select(
            *BILLING_FEED.columns,
            "replaced",
            lit(sequence).cast("long").alias("sequence"),
        )

    def _with_changes(self, stored: DataFrame) -> DataFrame:
        pending = self.changes_after(self._settled())
        latest_changes = latest(pending.drop("replaced"), [_EVENT_ID], ["sequence"])
        upserts = feed.extract_billing_events(latest_changes)
        return anti_join_keys(stored, pending, _EVENT_ID).unionByName(upserts)


class SnapshotStore:
    """Store for the customer snapshot, with a quarantine table for invalid updates.

    After a merge, each row also has the ``update_id`` and ``extracted_on`` of its source update.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = StoredTable(spark, f"{output_dir}/{CUSTOMER_SNAPSHOT.name}")
        self.quarantine = StoredTable(
            spark, f"{output_dir}/quarantine/snapshot_updates"
        )

    def seed(self, snapshot: DataFrame) -> None:
        """Write the initial snapshot unless the table exists. Any update supersedes these rows."""
        if not self.table.exists():
            self.table.replace(snapshot)

    def merge(self, updates: DataFrame) -> None:
        """Upsert customers and quarantine invalid updates."""
        invalid_updates = snapshot_history.get_invalid_updates(updates)
        append_missing(self.quarantine, invalid_updates, SNAPSHOT_UPDATES.key)
        # An extract updates customers across the whole table, so rewrite it in one pass.
        valid_updates = snapshot_history.get_valid_updates(updates)
        versions = self.table.read().unionByName(
            valid_updates, allowMissingColumns=True
        )
        self.table.replace(
            latest(versions, [CUSTOMER_SNAPSHOT.key], snapshot_history.VERSION)
        )

    def customers(self) -> DataFrame:
        """Return the current snapshot."""
        return self.table.read().select(*CUSTOMER_SNAPSHOT.columns)


def flag_new_rows(table: StoredTable, df: DataFrame, *key_cols: str) -> DataFrame:
    """Add ``is_new``, true for rows whose key is not in ``table``. Table keys must be unique.

    A key must always map to the same partition, as only the partitions present in ``df`` are read.
    """
    if not table.exists():
        return df.withColumn("is_new", lit(True))
    partitions = (
        get_partition_values(df, table.partition_by) if table.partition_by else None
    )
    existing = table.read(partitions).join(df, list(key_cols), "left_semi")
    flags = existing.select(*key_cols, lit(False).alias("is_new"))
    return df.join(flags, list(key_cols), "left").fillna({"is_new": True})


def append_missing(table: StoredTable, df: DataFrame, *key_cols: str) -> None:
    """Append the rows that ``flag_new_rows`` flags as new. ``df`` must already be deduplicated."""
    with scratch(table.spark) as checkpoint:
        if table.exists():
            df = (
                flag_new_rows(table, checkpoint(df), *key_cols)
                .filter("is_new")
                .select(*df.columns)
            )
        table.append(df)


def get_partition_values(df: DataFrame, partition_col: str) -> list[str]:
    """Collect the distinct partition values. They are calendar periods, so cardinality is low."""
    values = df.select(partition_col).dropna().distinct()
    return [
        value for (value,) in values.selectExpr(f"string({partition_col})").collect()
    ]
