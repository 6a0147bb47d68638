"""Churn propensity model based on customer attributes and charges in the snapshot.

Tenure and total charges stop growing when a customer churns, so they are excluded from the
features to avoid target leakage.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, floor, log2

from revtally.functions.snapshot import churn_label, normalize_text, is_paying
from revtally.models import classifier
from revtally.schemas import SNAPSHOT_ATTRIBUTES

FEATURES = (*SNAPSHOT_ATTRIBUTES, "charge_band")

# Customers are hashed by ID into this many folds, one of which is held out from training.
_HOLDOUT_FOLDS = 5

# Charges are bucketed on a log scale, with each band spanning a factor of 2 ** (1 / 3).
_BANDS_PER_DOUBLING = 3


def build_customer_features(snapshot: DataFrame) -> DataFrame:
    """Build ``FEATURES``, the ``churned`` label and ``is_holdout`` for each paying customer."""
    return snapshot.filter(is_paying()).select(
        "customer_id",
        "tenure",
        "monthly_charges",
        churn_label().alias("churned"),
        (crc32(col("customer_id").cast("binary")) % _HOLDOUT_FOLDS == 0).alias(
            "is_holdout"
        ),
        *(normalize_text(name).alias(name) for name in SNAPSHOT_ATTRIBUTES),
        floor(log2("monthly_charges") * _BANDS_PER_DOUBLING).alias("charge_band"),
    )


def train(customers: DataFrame) -> classifier.Classifier:
    """Train on the labelled, non-holdout rows from ``build_customer_features``."""
    return classifier.fit_labelled(
        customers.filter("NOT is_holdout"), FEATURES, "churned"
    )


def score(customers: DataFrame, model: classifier.Classifier) -> DataFrame:
    """Predict the churn probability for each row from ``build_customer_features``."""
    churn_probability = classifier.sigmoid(model.log_odds()).alias("churn_probability")
    return customers.select("customer_id", "churned", "is_holdout", churn_probability)


def evaluate_holdout(scores: DataFrame) -> DataFrame:
    """Return evaluation metrics for the holdout set."""
    return classifier.evaluate_predictions(
        scores.filter("is_holdout"), "churned", "churn_probability"
    )
