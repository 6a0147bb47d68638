"""Standard reports on data sources, plans, churn and retention."""

from pyspark.sql import DataFrame, SparkSession

from revtally.operators import insights, profiling, snapshot_churn, waterfall
from revtally.plans.dataset import Dataset
from revtally.settings import DEFAULTS, Settings


def ledger_census(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count ledger rows in total, by source, by movement type and with an unknown MRR change."""
    return profiling.ledger_census(Dataset(spark, data_dir, settings).ledger)


def source_contribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report customer counts and MRR by data source."""
    return insights.source_contribution(Dataset(spark, data_dir, settings).ledger)


def plan_revenue_mix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down new MRR by plan and data source."""
    return insights.plan_revenue_mix(Dataset(spark, data_dir, settings).ledger)


def logo_churn_by_source(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of each data source's customers who have ever cancelled."""
    return insights.logo_churn_by_source(Dataset(spark, data_dir, settings).ledger)


def churn_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare logo churn and MRR churn across data sources."""
    return insights.churn_comparison(Dataset(spark, data_dir, settings).ledger)


def contract_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank contract types by churn, with their average charges and tenure."""
    return snapshot_churn.contract_churn(Dataset(spark, data_dir).snapshot)


def net_revenue_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of each month's opening MRR retained after upgrades, downgrades and churn."""
    return waterfall.net_revenue_retention(Dataset(spark, data_dir, settings).ledger)


def upgrade_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upgrades between each pair of plans, with the average MRR increase."""
    return insights.upgrade_paths(Dataset(spark, data_dir).billing_movements)


def churn_timing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Bucket cancellations by time since the customer's first signup."""
    return insights.churn_timing(Dataset(spark, data_dir, settings).ledger)


def recent_cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute retention for recent signup cohorts, by default from 2022 onwards."""
    return Dataset(spark, data_dir, settings).cohort_retention(
        settings.recent_cohorts_from
    )
