"""Customer behaviour jobs: subscription history, churn, reactivation and account linking."""

from pyspark.sql import DataFrame, SparkSession

from revtally.operators import (
    lifecycle,
    linking,
    plan_moves,
    snapshot_churn,
    survival,
    trials,
)
from revtally.plans.dataset import Dataset


def subscription_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the billing log to intervals of constant plan and price for point-in-time lookups."""
    return lifecycle.subscription_spans(Dataset(spark, data_dir).billing)


def plan_mrr_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a month-over-month MRR bridge for each plan, including transfers between plans."""
    return plan_moves.plan_mrr_bridge(Dataset(spark, data_dir).billing)


def plan_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly transition probabilities between plans, including churn and reactivation."""
    dataset = Dataset(spark, data_dir)
    return plan_moves.plan_transition_matrix(dataset.billing, dataset.prices)


def churn_spike_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months in which a plan's churn is far above its trailing 12-month baseline."""
    dataset = Dataset(spark, data_dir)
    return plan_moves.churn_spike_months(dataset.billing, dataset.prices)


def winback_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report win-back counts and time to reactivation by cancellation month."""
    return lifecycle.winback_gaps(Dataset(spark, data_dir).billing)


def churn_after_plan_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 90-day churn rate after each type of plan change."""
    return lifecycle.churn_after_plan_change(Dataset(spark, data_dir).billing_movements)


def churn_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate and lift for each value of each customer attribute."""
    return snapshot_churn.churn_by_attribute(Dataset(spark, data_dir).snapshot)


def contract_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a survival curve over months of tenure for each contract type."""
    return survival.contract_survival_curves(Dataset(spark, data_dir).snapshot)


def signup_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves for billing customers' time to first churn, by signup year."""
    return survival.signup_survival_curves(Dataset(spark, data_dir).billing_movements)


def contract_trial_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the churn reduction from each longer contract in the randomized trial."""
    return trials.trial_effects(Dataset(spark, data_dir).trial)


def high_churn_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all attribute combinations with at least 1% support and a churn lift of at least 1.5."""
    return snapshot_churn.high_churn_segments(Dataset(spark, data_dir).snapshot)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are transitively linked by a current or former company name."""
    return linking.linked_accounts(Dataset(spark, data_dir).billing)


def company_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each month's new MRR comes from companies with a previous signup."""
    dataset = Dataset(spark, data_dir)
    return linking.company_signups(
        dataset.billing_movements, linking.linked_accounts(dataset.billing)
    )
