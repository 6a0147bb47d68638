"""Jobs for approximate aggregates, distributions and sampling."""

from pyspark.sql import DataFrame, SparkSession

from revtally.operators import estimates
from revtally.plans.dataset import Dataset
from revtally.settings import DEFAULTS, Settings
from revtally.sources.stored import StoredTable
from revtally.sources.workspace import resolve_output_folder


def approx_customer_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store a sketch per month and movement type, and estimate distinct customers from them."""
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/customer_sketches"
    )
    table.replace(
        estimates.build_customer_sketches(Dataset(spark, data_dir, settings).ledger)
    )
    return estimates.estimate_customer_counts(table.read())


def approx_movement_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate six percentiles of movement size for each source and movement type."""
    return estimates.estimate_movement_quantiles(
        Dataset(spark, data_dir, settings).ledger
    )


def approx_price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent price points: (plan, amount) pairs in at least 0.05% of billed events."""
    price_points = estimates.find_frequent_price_points(
        Dataset(spark, data_dir).billing
    )
    return price_points.withColumnRenamed("events", "approx_events")


def approx_cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cohort retention matrix for consumers that tolerate a 5% error in the counts.

    The counts are actually exact. Assigning cohorts already requires a shuffle by customer,
    after which exact counts are simple sums and cheaper than sketches.
    """
    measures = ("cohort_size", "active_customers", "retention_pct")
    retention = Dataset(spark, data_dir, settings).cohort_retention()
    return retention.withColumnsRenamed({name: f"approx_{name}" for name in measures})


def billing_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible, stratified audit sample of 20 movements per month and movement type."""
    return estimates.audit_sample(Dataset(spark, data_dir).billing_movements)
