"""Streaming jobs over billing events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from revtally.functions.money import to_money
from revtally.operators import monitoring, waterfall
from revtally.operators.merging import flag_new_rows
from revtally.operators.staging import classify_billing_events
from revtally.sources.stored import StoredTable
from revtally.sources.workspace import scratch
from revtally.streaming import keyed
from revtally.streaming.job import INITIAL_BATCH_ID, StreamJob


class LiveWaterfall(StreamJob):
    """Maintain the MRR waterfall. Any event, however late, restates its month and all later ones.

    Each batch adds its sums to the stored monthly totals. Customers are deduplicated against a
    state table so that each is counted once per month and movement type.
    """

    name = "live_waterfall"

    _COUNTED_KEY = ("event_month", "mrr_type", "customer_id")

    def __init__(self, spark: SparkSession, out_dir: str, static_events: DataFrame):
        """``static_events`` are ledger rows from other sources; they are added exactly once."""
        super().__init__(spark, out_dir)
        self._counted = StoredTable(
            spark, f"{self.folder}/counted_customers", "event_month"
        )
        self._static_events = static_events

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return classify_billing_events(stream_df)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._add(self._static_events, INITIAL_BATCH_ID)
        self._add(batch_df, batch_id)

    def _add(self, events: DataFrame, batch_id: int) -> None:
        # Commit the deduplication state last, so a replay flags the same customers as new.
        if self._counted.has_reached(batch_id):
            return
        with scratch(self.spark) as checkpoint:
            movements = checkpoint(waterfall.preaggregate_movements(events))
            movements = flag_new_rows(
                self._counted, movements, *self._COUNTED_KEY
            ).withColumn("customer_id", when(col("is_new"), col("customer_id")))
            if not self.table.has_reached(batch_id):
                self.table.replace(
                    waterfall.mrr_waterfall(self._months_with(movements)), batch_id
                )
            newly_counted = movements.filter(col("customer_id").isNotNull())
            self._counted.append(newly_counted.select(*self._COUNTED_KEY), batch_id)

    def _months_with(self, movements: DataFrame) -> DataFrame:
        monthly_totals = waterfall.sum_by_month(movements)
        if not self.table.exists():
            return monthly_totals
        return (
            monthly_totals.unionByName(
                self.table.read().select(*monthly_totals.columns)
            )
            .groupBy("event_month")
            .agg(
                *(
                    to_money(F.sum(name)).alias(name)
                    for name in waterfall.AMOUNT_COLUMNS
                ),
                *(F.sum(name).alias(name) for name in waterfall.CUSTOMER_COUNTS),
            )
        )


class _KeyedJob(StreamJob):
    """Base class for jobs that upsert each micro-batch by key."""

    key: tuple[str, ...]

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        keyed.upsert_batch(self.table, batch_df, self.key, batch_id)

    def result(self) -> DataFrame:
        return keyed.read_current_rows(self.table, self.key)


class _AggregateJob(_KeyedJob):
    """A streaming aggregation. Each task partially aggregates rows ahead of the state store."""

    output_mode = "update"

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_reached(batch_id):
            # A replayed batch must still be evaluated to commit its state store updates.
            batch_df.write.format("noop").mode("append").save()
        super().store_batch(batch_df, batch_id)


class CustomerState(_AggregateJob):
    """Maintain each billing customer's current plan, status and MRR."""

    name = "customer_state"
    key = ("customer_id",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return monitoring.get_latest_customer_states(stream_df)


class RollingChurn(_AggregateJob):
    """Aggregate cancellations and downgrades per plan over sliding four-week windows."""

    name = "rolling_churn"
    key = ("window_start", "plan_name")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return monitoring.compute_rolling_losses(classify_billing_events(stream_df))


class ChangeBursts(_KeyedJob):
    """Sessionize each customer's movements and report sessions that reach the burst threshold.

    Built-in session windows require a watermark or complete output mode. Instead, each batch merges
    its events into its customers' stored sessions, so a late event can still bridge two sessions.
    """

    name = "change_bursts"
    key = ("customer_id",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return classify_billing_events(stream_df)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch(self.spark) as checkpoint:
            sessions = monitoring.build_daily_sessions(batch_df)
            if self.table.exists():
                sessions = checkpoint(sessions)
                sessions = sessions.unionByName(
                    keyed.read_current_rows(self.table, self.key, among=sessions)
                )
            super().store_batch(monitoring.merge_sessions(sessions), batch_id)

    def result(self) -> DataFrame:
        return super().result().filter(col("events") >= monitoring.BURST_MIN_EVENTS)


class DiscountWatch(StreamJob):
    """Append every event that is billed below its plan's list price."""

    name = "discount_watch"

    def __init__(self, spark: SparkSession, out_dir: str, prices: DataFrame):
        super().__init__(spark, out_dir)
        self._prices = prices

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return monitoring.find_discounted_events(stream_df, self._prices)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.has_reached(batch_id):
            self.table.append(batch_df, batch_id)
