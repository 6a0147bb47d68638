"""Revenue-over-time jobs, based on the amounts customers actually pay."""

from pyspark.sql import DataFrame, SparkSession

from revtally.operators import (
    balances,
    forecast,
    rankings,
    rollup,
    span_revenue,
    waterfall,
)
from revtally.plans.dataset import Dataset
from revtally.settings import DEFAULTS, Settings


def customer_monthly_mrr(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's opening and closing MRR per month, including months with no events."""
    return balances.compute_customer_monthly_mrr(
        Dataset(spark, data_dir, settings).ledger
    )


def customer_lifetime_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's months paid, revenue to date, and peak and current MRR."""
    return balances.customer_lifetime_revenue(Dataset(spark, data_dir, settings).ledger)


def daily_mrr(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return MRR and the paying customer count for every calendar day."""
    return balances.compute_daily_mrr(Dataset(spark, data_dir, settings).ledger)


def paying_base_churn(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the monthly roll-forward of paying customers and the churn rate on that base."""
    return balances.compute_paying_base_churn(Dataset(spark, data_dir, settings).ledger)


def paying_cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute customer and revenue retention per cohort, counting all customers still paying."""
    return balances.compute_paying_cohort_retention(
        Dataset(spark, data_dir, settings).ledger
    )


def annual_revenue_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute net and gross revenue retention for customers who were paying a year earlier."""
    return balances.compute_annual_revenue_retention(
        Dataset(spark, data_dir, settings).ledger
    )


def run_rate_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast the annual run rate 90 days ahead from actual MRR (the sum of all movements)."""
    return forecast.run_rate_forecast(
        Dataset(spark, data_dir, settings).ledger, settings
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the 90-day forecast from each historical month and return its error."""
    return forecast.forecast_backtest(
        Dataset(spark, data_dir, settings).ledger, settings
    )


def yearly_expansion_share(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each year's share of growth from expansion and its ratio of MRR gains to losses."""
    return waterfall.yearly_expansion_share(Dataset(spark, data_dir, settings).ledger)


def movement_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate MRR movements at every dashboard drill-down level of time, source and plan."""
    return rollup.movement_rollup(Dataset(spark, data_dir, settings).ledger)


def top_mrr_movers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each month's top ten customers by MRR gained and top ten by MRR lost."""
    return rankings.top_mrr_movers(Dataset(spark, data_dir, settings).ledger)


def revenue_concentration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distribution of year-end MRR across percentiles of paying customers."""
    return rankings.revenue_concentration(Dataset(spark, data_dir, settings).ledger)


def prorated_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per plan, prorated from the effective date of each change.

    Assumes one active subscription per account, so only a reseller's latest subscription counts.
    """
    return span_revenue.prorated_revenue(Dataset(spark, data_dir).billing)


def discount_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MRR lost to discounts from list price, per month and plan.

    Assumes one active subscription per account, so only a reseller's latest subscription counts.
    """
    dataset = Dataset(spark, data_dir)
    return span_revenue.discount_leakage(dataset.billing, dataset.prices)
