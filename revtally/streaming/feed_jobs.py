"""Streaming jobs over the billing feed.

Deliveries are deduplicated against a stored table. Streaming ``dropDuplicates`` would keep every
id in state indefinitely and shuffle all duplicates of a delivery to one task. Duplicates share the
same ``sent_at``, so each batch reads only the month partitions that its deliveries fall in.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from revtally.functions.dates import month_start, utc_date
from revtally.functions.money import sum_money
from revtally.operators.feed import (
    extract_billing_events,
    delivery_rejection_reason,
    get_invalid_deliveries,
    build_journal_entries,
)
from revtally.operators.merging import BillingStore, append_missing, flag_new_rows
from revtally.operators.staging import classify_billing_events
from revtally.operators.waterfall import movement_summary
from revtally.sources.stored import StoredTable
from revtally.sources.workspace import scratch
from revtally.streaming.job import StreamJob


class LedgerIngest(StreamJob):
    """Journal each valid delivery and its movement exactly once, and quarantine invalid ones."""

    name = "feed_journal"
    partition_by = "sent_month"

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.quarantine = StoredTable(spark, f"{self.folder}/quarantine")

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch(self.spark) as checkpoint:
            deliveries = checkpoint(batch_df)
            append_missing(
                self.quarantine, get_invalid_deliveries(deliveries), "delivery_id"
            )
            entries = build_journal_entries(deliveries)
            sent_month = month_start(utc_date("sent_at"))
            append_missing(
                self.table, entries.withColumn("sent_month", sent_month), "delivery_id"
            )

    def result(self) -> DataFrame:
        return self.table.read().drop("sent_month")


class FeedUpsert(StreamJob):
    """Upsert the feed into a stored billing log and maintain its monthly movement summary."""

    name = "feed_upsert"

    # Compact the log once pending changes reach this fraction of its size, so the amortized write
    # cost stays proportional to the number of deliveries.
    _SETTLE_SHARE = 0.05

    def __init__(self, spark: SparkSession, out_dir: str, billing: DataFrame):
        """``billing`` is the initial billing log; it is read only if no log is stored yet."""
        super().__init__(spark, out_dir)
        self.billing = BillingStore(spark, self.folder)
        self._starting_log = billing

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.billing.seed(self._starting_log)
        with scratch(self.spark) as checkpoint:
            self.billing.merge(checkpoint(batch_df))
        self._refresh_summary()
        self.billing.settle(self._SETTLE_SHARE)

    def _refresh_summary(self) -> None:
        """Apply pending changes to the summary: add new events and retract the ones they replaced.

        Resuming from the summary's own offset rather than the current batch also recovers from a
        failure between the two commits. If the log was compacted past that offset, the summary is
        fully recomputed.
        """
        changelog_version = self.billing.changes.latest().number
        summary_commit = self.table.latest()
        if self.table.has_reached(changelog_version):
            return
        if summary_commit is None or self.billing.table.has_reached(
            summary_commit.progress + 1
        ):
            self.table.replace(
                _summarize_events(self.billing.events()), changelog_version
            )
            return
        changes = self.billing.changes_after(summary_commit.progress)
        retractions = _summarize_events(
            changes.filter("replaced IS NOT NULL").select("replaced.*")
        )
        summary = (
            self.table.read()
            .union(_summarize_events(extract_billing_events(changes)))
            .union(
                retractions.selectExpr(
                    "event_month", "mrr_type", "-events", "-movement_mrr"
                )
            )
            .groupBy("event_month", "mrr_type")
            .agg(
                F.sum("events").alias("events"),
                sum_money("movement_mrr").alias("movement_mrr"),
            )
        )
        self.table.replace(summary.filter("events > 0"), changelog_version)


class FeedHealth(StreamJob):
    """Count the feed's duplicates, invalid deliveries, deletes and backdated events per UTC day."""

    name = "feed_health"

    # Maps each daily metric to the SQL predicate for the distinct deliveries it counts.
    _COUNTS = {
        "deliveries": "true",
        "invalid_deliveries": "NOT is_valid",
        "deletes": "is_valid AND is_delete",
        "backdated": "event_date < sent_month",
    }

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self._seen = StoredTable(spark, f"{self.folder}/seen_deliveries", "sent_month")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn(
            "is_valid", delivery_rejection_reason().isNull()
        ).select(
            "delivery_id",
            utc_date("sent_at").alias("sent_day"),
            month_start(utc_date("sent_at")).alias("sent_month"),
            "is_valid",
            "is_delete",
            expr("if(is_valid AND NOT is_delete, start_date, NULL) AS event_date"),
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Commit the deduplication state last, so a replay flags the same deliveries as new.
        if self._seen.has_reached(batch_id):
            return
        with scratch(self.spark) as checkpoint:
            delivery_counts = checkpoint(
                batch_df.groupBy(*batch_df.columns).agg(count("*").alias("received"))
            )
            deliveries = flag_new_rows(self._seen, delivery_counts, "delivery_id")
            if not self.table.has_reached(batch_id):
                self.table.replace(self._days_with(deliveries), batch_id)
            new_deliveries = deliveries.filter("is_new").select(
                "delivery_id", "sent_month"
            )
            self._seen.append(new_deliveries, batch_id)

    def _days_with(self, deliveries: DataFrame) -> DataFrame:
        metrics = deliveries.selectExpr(
            "sent_day",
            "received",
            *(
                f"if(is_new AND {predicate}, 1L, 0L) AS {name}"
                for name, predicate in self._COUNTS.items()
            ),
            "datediff(sent_day, event_date) AS max_lag_days",
        )
        if self.table.exists():
            metrics = metrics.unionByName(self.table.read())
        return metrics.groupBy("sent_day").agg(
            *(F.sum(name).alias(name) for name in ("received", *self._COUNTS)),
            F.max("max_lag_days").alias("max_lag_days"),
        )


def _summarize_events(events: DataFrame) -> DataFrame:
    return movement_summary(classify_billing_events(events))
