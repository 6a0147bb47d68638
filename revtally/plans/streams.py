"""Streaming jobs that process all available files in the data folder and then stop.

Runs that share an ``out_dir`` are incremental: each processes only files added since the last run.
To run a job continuously instead, call ``start`` on its class in ``revtally.streaming``.
"""

from pyspark.sql import DataFrame, SparkSession

from revtally.plans.dataset import Dataset
from revtally.schemas import BILLING_EVENTS, BILLING_FEED
from revtally.settings import DEFAULTS, Settings
from revtally.sources.inputs import read_stream
from revtally.sources.workspace import resolve_output_folder
from revtally.streaming import billing_jobs, feed_jobs


def stream_ledger_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each valid feed delivery and its MRR movement to the journal exactly once."""
    job = feed_jobs.LedgerIngest(spark, resolve_output_folder(spark, out_dir))
    return job.catch_up(read_stream(spark, data_dir, BILLING_FEED))


def stream_feed_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming feed deliveries into the billing log and update the monthly movements."""
    billing = Dataset(spark, data_dir).billing
    job = feed_jobs.FeedUpsert(spark, resolve_output_folder(spark, out_dir), billing)
    return job.catch_up(read_stream(spark, data_dir, BILLING_FEED))


def stream_feed_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the feed per day for duplicates, invalid deliveries, deletes and backdated events."""
    job = feed_jobs.FeedHealth(spark, resolve_output_folder(spark, out_dir))
    return job.catch_up(read_stream(spark, data_dir, BILLING_FEED))


def stream_mrr_waterfall(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update the stored MRR waterfall as billing events arrive, including arbitrarily late ones."""
    snapshot_movements = Dataset(spark, data_dir, settings).snapshot_movements
    job = billing_jobs.LiveWaterfall(
        spark, resolve_output_folder(spark, out_dir), snapshot_movements
    )
    return job.catch_up(read_stream(spark, data_dir, BILLING_EVENTS)).orderBy(
        "event_month"
    )


def stream_customer_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each billing customer's current plan, status and MRR."""
    job = billing_jobs.CustomerState(spark, resolve_output_folder(spark, out_dir))
    return job.catch_up(read_stream(spark, data_dir, BILLING_EVENTS))


def stream_rolling_churn(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate cancellations and downgrades per plan in four-week windows starting each Monday."""
    job = billing_jobs.RollingChurn(spark, resolve_output_folder(spark, out_dir))
    return job.catch_up(read_stream(spark, data_dir, BILLING_EVENTS))


def stream_change_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect accounts with three or more movements, each within 30 days of the previous one."""
    job = billing_jobs.ChangeBursts(spark, resolve_output_folder(spark, out_dir))
    return job.catch_up(read_stream(spark, data_dir, BILLING_EVENTS))


def stream_discount_watch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each incoming event that is billed below its plan's list price."""
    prices = Dataset(spark, data_dir).prices
    job = billing_jobs.DiscountWatch(
        spark, resolve_output_folder(spark, out_dir), prices
    )
    return job.catch_up(read_stream(spark, data_dir, BILLING_EVENTS))
