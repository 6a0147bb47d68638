"""Data marts: monthly MRR, the run-rate forecast and cohort retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from revtally.functions.dates import in_months
from revtally.operators import cohorts, forecast, waterfall
from revtally.plans.dataset import Dataset
from revtally.settings import DEFAULTS, Settings


def monthly_movements(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    first_month: date | None = None,
    last_month: date | None = None,
) -> DataFrame:
    """Aggregate the five MRR movement types by month, with new and churned customer counts.

    If ``first_month`` or ``last_month`` is set, only months in that range are read from a stored
    ledger.
    """
    month_filter = in_months("event_month", first_month, last_month)
    return waterfall.monthly_movements(
        Dataset(spark, data_dir, settings).ledger.filter(month_filter)
    )


def mrr_waterfall(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the monthly MRR waterfall, with cumulative MRR and logo churn."""
    return waterfall.mrr_waterfall(monthly_movements(spark, data_dir, settings))


def executive_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each month's movements with the annual run rate, growth and expansion rate."""
    return waterfall.executive_summary(monthly_movements(spark, data_dir, settings))


def arr_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project the annual run rate of all open ledger rows 90 days ahead using recent net growth."""
    return forecast.arr_forecast(Dataset(spark, data_dir, settings).ledger, settings)


def customer_cohorts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's first signup date and cohort month."""
    return cohorts.assign_customer_cohorts(Dataset(spark, data_dir, settings).ledger)


def billing_active_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the months in which each billing customer had an event that left them subscribed."""
    return cohorts.get_billing_active_months(Dataset(spark, data_dir).billing)


def snapshot_active_months(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explode each paying snapshot customer's tenure into one row per calendar month."""
    return cohorts.snapshot_active_months(
        Dataset(spark, data_dir).snapshot, settings.anchor
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the retention rate of each monthly signup cohort by months since signup."""
    return Dataset(spark, data_dir, settings).cohort_retention()
