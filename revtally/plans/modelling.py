"""Model training, scoring and forecasting jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from revtally.models import (
    anomalies,
    churn_effects,
    classifier,
    next_move,
    plan_chain,
    pricing,
    propensity,
    seasonal,
    segments,
    switch_effect,
)
from revtally.plans.dataset import Dataset
from revtally.plans.steps import run_concurrently
from revtally.sources.stored import StoredTable
from revtally.sources.workspace import resolve_output_folder, scratch


def churn_propensity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a churn model on the snapshot and score every paying customer with the saved model.

    The model, scores and holdout metrics are written to ``churn_propensity``.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/churn_propensity"
    model_table, scores_table, metrics_table = (
        StoredTable(spark, f"{folder}/{name}")
        for name in ("model", "scores", "quality")
    )
    features = propensity.build_customer_features(Dataset(spark, data_dir).snapshot)
    propensity.train(features).save(model_table)
    scores_table.replace(
        propensity.score(features, classifier.Classifier.load(model_table))
    )
    metrics_table.replace(propensity.evaluate_holdout(scores_table.read()))
    return scores_table.read()


def billing_next_move_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict cancellations and upgrades within 180 days, backtesting on the log's last 180 days.

    Both models, the scores and the backtest metrics are written to ``next_move``.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/next_move"
    scores_table = StoredTable(spark, f"{folder}/scores")
    with scratch(spark) as checkpoint:
        examples = checkpoint(
            next_move.build_customer_examples(Dataset(spark, data_dir).billing)
        )

        def train_and_save(target: str) -> tuple[str, classifier.Classifier]:
            model = next_move.train(examples, target)
            model.save(StoredTable(spark, f"{folder}/models/{target}"))
            return target, model

        models = run_concurrently(
            spark, (partial(train_and_save, target) for target in next_move.TARGETS)
        )
        scores_table.replace(next_move.score(examples, dict(models)))
    StoredTable(spark, f"{folder}/quality").replace(
        next_move.evaluate_scores(scores_table.read())
    )
    return scores_table.read()


def churn_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate adjusted churn odds ratios for contract type and other customer attributes."""
    return churn_effects.estimate_churn_odds_ratios(Dataset(spark, data_dir).snapshot)


def churn_hazard_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer attribute's hazard ratio for churn over tenure."""
    return churn_effects.estimate_churn_hazard_ratios(Dataset(spark, data_dir).snapshot)


def contract_switch_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the churn and MRR that a longer contract would save per month-to-month customer."""
    return switch_effect.estimate_contract_switch_effect(
        Dataset(spark, data_dir).snapshot
    )


def service_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each paying customer's charge from their services to detect underbilling."""
    return pricing.expected_charges(Dataset(spark, data_dir).snapshot)


def service_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly price of each service from observed charges."""
    return pricing.estimate_service_prices(Dataset(spark, data_dir).snapshot)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the snapshot's customers into six segments by tenure, spend and services."""
    return segments.assign_customer_segments(Dataset(spark, data_dir).snapshot)


def plan_mix_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project current billing customers and MRR 24 months ahead using observed plan transitions."""
    dataset = Dataset(spark, data_dir)
    return plan_chain.project_plan_mix(
        spark, plan_chain.fit_markov_chain(dataset.billing, dataset.prices)
    )


def plan_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer lifetime value per plan as expected discounted revenue over transitions."""
    dataset = Dataset(spark, data_dir)
    return plan_chain.compute_lifetime_values(
        spark, plan_chain.fit_markov_chain(dataset.billing, dataset.prices)
    )


def seasonal_movement_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each plan's movements for the next 12 months from trend and seasonality."""
    dataset = Dataset(spark, data_dir)
    return seasonal.forecast_seasonal_movements(
        dataset.billing_movements, dataset.prices
    )


def unusual_billing_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all billing customers by how anomalous their plans, amounts and event timing are."""
    dataset = Dataset(spark, data_dir)
    return anomalies.rank_anomalous_customers(dataset.billing, dataset.prices)
