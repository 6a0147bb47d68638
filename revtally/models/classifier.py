"""Logistic regression on categorical features: training, persistence, scoring and evaluation.

The model is trained with MLlib and represented as a table of log-odds coefficients per feature and
value. Analysts can read the table directly, and scoring takes a few lookups in generated code.

Feature hashing bounds the model size without dropping values, regardless of cardinality. Each
feature has its own hash buckets, and the few values that collide share a coefficient.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self
from zlib import crc32

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    floor,
    from_json,
    get,
    inline,
    lit,
    try_element_at,
)

from revtally.functions import Expression, as_column
from revtally.operators.series import cumulative_window
from revtally.sources.inputs import create_small_dataframe
from revtally.sources.stored import StoredTable
from revtally.sources.workspace import scratch

# Hash buckets per feature. Nulls go to an extra bucket with this index.
_NUM_HASH_BUCKETS = 2**16

# Spark map lookups are linear scans, so coefficients are sharded into maps of about this size.
_MAP_SIZE = 16

# Probabilities that match to this many decimal places are treated as ties when computing ROC AUC.
_AUC_DIGITS = 5


@dataclass(frozen=True)
class Classifier:
    """A logistic model with an intercept and a coefficient per feature value, including null.

    When values collide in a hash bucket, the minimum value represents the bucket.
    """

    intercept: float
    effects: dict[tuple[str, str | None], float]

    @cached_property
    def _by_slot(self) -> dict[str, dict[int, float]]:
        coefficients = {feature: {} for feature, _ in self.effects}
        for (feature, value), coef in self.effects.items():
            coefficients[feature][_hash_bucket(value)] = coef
        return coefficients

    def effect(self, feature: str, value: object) -> float:
        """Return the log-odds coefficient for a feature value, or 0 if its bucket is unseen."""
        return self._by_slot.get(feature, {}).get(_hash_bucket(value), 0.0)

    def log_odds(self, without: Sequence[str] = ()) -> Column:
        """Return the log-odds of the positive class, excluding the features in ``without``."""
        logit = lit(self.intercept)
        for feature in sorted(set(self._by_slot) - set(without)):
            shards = [{} for _ in range(len(self._by_slot[feature]) // _MAP_SIZE + 1)]
            for bucket, coef in self._by_slot[feature].items():
                shards[bucket % len(shards)][bucket] = coef
            lookup = from_json(lit(json.dumps(shards)), "array<map<string,double>>")
            bucket_col = expr(_hash_bucket_sql(feature))
            coef_col = try_element_at(
                get(lookup, bucket_col % len(shards)), bucket_col.cast("string")
            )
            logit += coalesce(coef_col, lit(0.0))
        return logit

    def save(self, table: StoredTable) -> None:
        """Overwrite ``table`` with the model. The row with a null feature holds the intercept."""
        rows = [
            (None, None, self.intercept),
            *((*key, coef) for key, coef in self.effects.items()),
        ]
        table.replace(
            create_small_dataframe(
                table.spark, rows, "feature string, value string, effect double"
            )
        )

    @classmethod
    def load(cls, table: StoredTable) -> Self:
        """Load a model written by ``save``. The table has at most one row per hash bucket."""
        effects = {
            (row.feature, row.value): row.effect for row in table.read().collect()
        }
        return cls(effects.pop((None, None)), effects)


def fit(
    df: DataFrame, features: Sequence[str], positives: Column, negatives: Column
) -> Classifier:
    """Fit a logistic model on rows that hold counts of positive and negative outcomes.

    Rows are pre-aggregated by their features, so the solver iterates over distinct combinations
    only. One pseudo-observation, half positive and half negative, is added as a prior to keep the
    model well defined when the data is small or contains a single class.
    """
    counts = (
        df.groupBy(*features)
        .agg(F.sum(positives).alias("yes"), F.sum(negatives).alias("no"))
        .filter("yes + no > 0")
    )
    prior = df.sparkSession.range(1, numPartitions=1).selectExpr(
        "0.5D AS yes", "0.5D AS no"
    )
    terms_sql = ", ".join(
        f"struct('{name}=' || {_hash_bucket_sql(name)} AS token, '{name}' AS feature,"
        f" string({name}) AS value)"
        for name in features
    )
    with scratch(df.sparkSession) as materialize:
        examples = materialize(counts.unionByName(prior, allowMissingColumns=True))
        examples = examples.selectExpr(f"array({terms_sql}) AS terms", "yes", "no")
        terms_by_token = examples.select(inline("terms")).groupBy("token", "feature")
        buckets = sorted(terms_by_token.agg(F.min("value").alias("value")).collect())
        tokens = [bucket.token for bucket in buckets]
        encoder = CountVectorizerModel.from_vocabulary(tokens, "token", "features")
        weighted_df = examples.selectExpr(
            "terms.token", "stack(2, 1D, yes, 0D, no) AS (label, weight)"
        )
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=1 / examples.agg(expr("sum(yes + no)")).first()[0],
            standardization=False,
        )
        model = estimator.fit(
            materialize(
                encoder.transform(weighted_df.filter("weight > 0")).drop("token")
            )
        )
    keys = [(bucket.feature, bucket.value) for bucket in buckets]
    return Classifier(
        model.intercept, dict(zip(keys, model.coefficients.toArray().tolist()))
    )


def fit_labelled(df: DataFrame, features: Sequence[str], label_col: str) -> Classifier:
    """Fit a logistic model on a boolean label column, ignoring rows with a null label."""
    return fit(df, features, expr(f"int({label_col})"), expr(f"int(NOT {label_col})"))


def sigmoid(log_odds: Expression) -> Column:
    """Convert log-odds to a probability with the logistic function."""
    return 1 / (1 + exp(-as_column(log_odds)))


def evaluate_predictions(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row with the labelled row count, observed and predicted positive rate, and AUC."""
    bins = (
        predictions.filter(col(label_col).isNotNull())
        .groupBy(floor(col(probability_col) * 10**_AUC_DIGITS).alias("bin"))
        .agg(
            expr(f"double(count_if({label_col})) AS positives"),
            expr(f"double(count_if(NOT {label_col})) AS negatives"),
            F.sum(probability_col).alias("expected"),
        )
        .withColumn(
            "outranked",
            F.sum("negatives").over(cumulative_window("bin")) - col("negatives") / 2,
        )
    )
    return bins.selectExpr(
        "bigint(coalesce(sum(positives + negatives), 0)) AS examples",
        "sum(positives) / sum(positives + negatives) AS observed_share",
        "sum(expected) / sum(positives + negatives) AS predicted_share",
        "try_divide(sum(positives * outranked), sum(positives) * sum(negatives)) AS auc",
    )


def _hash_bucket(value: object) -> int:
    return (
        _NUM_HASH_BUCKETS
        if value is None
        else crc32(str(value).encode()) % _NUM_HASH_BUCKETS
    )


def _hash_bucket_sql(feature: str) -> str:
    return f"int(coalesce(crc32(string({feature})) % {_NUM_HASH_BUCKETS}, {_NUM_HASH_BUCKETS}))"
