"""Predict cancellations and upgrades over the next 180 days from billing history.

The last 180 days of the billing log are the test period. Models are trained on the preceding 180
days, with features as of the start of that period, so no data leaks from after the cutoff.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, expr, lit

from revtally.functions.billing import has_known_status, movement_type
from revtally.models import classifier
from revtally.operators.hot_keys import repartition_histories
from revtally.vocabulary import CHURN, CONTRACTION, EXPANSION

HORIZON_DAYS = 180

# Maps each label column to its predicted probability column.
TARGETS = {
    "cancelled_later": "churn_probability",
    "upgraded_later": "upgrade_probability",
}

# Point-in-time categorical features. Durations and amounts are bucketed on a log2 scale.
FEATURES = {
    "plan": "last.plan_name",
    "last_move": "last.move",
    "price_band": "floor(2 * log2(greatest(last.mrr_amount, 1)))",
    "quiet_band": "floor(log2(1 + datediff(as_of, last.start_date) / 30))",
    "age_band": "floor(log2(1 + datediff(as_of, first_date) / 30))",
    "upgrades": "least(upgrades, 3)",
    "downgrades": "least(downgrades, 2)",
    "cancellations": "least(cancellations, 2)",
}


def build_customer_examples(billing: DataFrame) -> DataFrame:
    """Build examples for customers paying at the cutoff (``is_test``) or one horizon earlier.

    Each row has ``FEATURES`` as of that date and labels from the following horizon.
    """
    events = billing.filter(has_known_status())
    cutoff = events.agg(date_sub(F.max("start_date"), HORIZON_DAYS)).scalar()
    order_cols = ["start_date", "subscription_id"]
    movements = events.select(
        "customer_id",
        *order_cols,
        movement_type().alias("move"),
        "plan_name",
        "mrr_amount",
    )
    # Repartition first: finding the latest event sorts both the train and test copies of each
    # task's rows, which is too much data for a scan task.
    split_events = (
        repartition_histories(movements, "customer_id", order_cols)
        .withColumn("cutoff", cutoff)
        .selectExpr(
            "*",
            f"stack(2, true, cutoff, false, date_sub(cutoff, {HORIZON_DAYS})) AS (is_test, as_of)",
        )
        .filter(f"start_date <= date_add(as_of, {HORIZON_DAYS})")
        .withColumn("known", col("start_date") <= col("as_of"))
    )
    event_struct = "struct(start_date, subscription_id, move, plan_name, mrr_amount)"
    histories = split_events.groupBy("customer_id", "is_test", "as_of").agg(
        expr(f"max(if(known, {event_struct}, NULL)) AS last"),
        expr("min(start_date) AS first_date"),
        expr(f"count_if(known AND move = '{EXPANSION}') AS upgrades"),
        expr(f"count_if(known AND move = '{CONTRACTION}') AS downgrades"),
        expr(f"count_if(known AND move = '{CHURN}') AS cancellations"),
        expr(f"bool_or(NOT known AND move = '{CHURN}') AS cancelled_later"),
        expr(f"bool_or(NOT known AND move = '{EXPANSION}') AS upgraded_later"),
    )
    return histories.filter(col("last.move") != CHURN).selectExpr(
        "customer_id",
        "is_test",
        *TARGETS,
        *(f"{sql} AS {name}" for name, sql in FEATURES.items()),
    )


def train(examples: DataFrame, target: str) -> classifier.Classifier:
    """Train a classifier for one of ``TARGETS`` on examples whose outcomes precede the cutoff."""
    return classifier.fit_labelled(
        examples.filter("NOT is_test"), list(FEATURES), target
    )


def score(
    examples: DataFrame, models: Mapping[str, classifier.Classifier]
) -> DataFrame:
    """Return actual outcomes and predicted probabilities for customers paying at the cutoff."""
    predictions = (
        classifier.sigmoid(models[target].log_odds()).alias(probability_col)
        for target, probability_col in TARGETS.items()
    )
    return examples.filter("is_test").select("customer_id", *TARGETS, *predictions)


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Return evaluation metrics per ``target``, measured against outcomes after the cutoff."""
    churn_metrics, upgrade_metrics = (
        classifier.evaluate_predictions(scores, target, probability_col).withColumn(
            "target", lit(target)
        )
        for target, probability_col in TARGETS.items()
    )
    return churn_metrics.union(upgrade_metrics)
