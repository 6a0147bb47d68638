"""Estimates of each covariate's association with churn, controlling for the other covariates.

Both regressions run on customer counts grouped by covariate values, with one aggregation over those
counts per Newton step. A unit ridge penalty keeps the estimates finite under perfect separation.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr

from revtally.functions.snapshot import (
    churn_label,
    has_valid_tenure,
    is_paying,
    normalized_equals,
)
from revtally.models.newton import (
    LikelihoodEvaluation,
    first_moments,
    maximize,
    second_moments,
    to_symmetric_matrix,
)
from revtally.sources.inputs import create_small_dataframe
from revtally.sources.workspace import scratch
from revtally.vocabulary import ONE_YEAR, TWO_YEAR

_BINARY_COVARIATES = (
    "dependents",
    "online_security",
    "tech_support",
    "paperless_billing",
)
COVARIATES = (
    "one_year",
    "two_year",
    "senior_citizen",
    *_BINARY_COVARIATES,
    "charges_100",
)

_TERMS_WITH_INTERCEPT = ("1D", *COVARIATES)
_NUM_MOMENTS = len(_TERMS_WITH_INTERCEPT) * (len(_TERMS_WITH_INTERCEPT) + 1) // 2

# Risk scores are summed in log-risk buckets of this width to avoid overflow in ``exp``.
_LOG_RISK_STEP = 200


def estimate_churn_odds_ratios(snapshot: DataFrame) -> DataFrame:
    """Estimate churn odds ratios using logistic regression with an unpenalized intercept."""
    schema = "term string, odds_ratio double, customers bigint"
    with scratch(snapshot.sparkSession) as checkpoint:
        counts = checkpoint(_count_by_covariates(snapshot))
        num_customers, num_churned = _collect_totals(counts)
        if num_churned in (0, num_customers):
            return create_small_dataframe(snapshot.sparkSession, [], schema)
        ridge_penalty = np.array([0.0] + [1.0] * len(COVARIATES))
        coefficients = maximize(
            lambda beta: _logistic_log_likelihood(counts, beta), ridge_penalty
        )
    odds_ratios = zip(("intercept", *COVARIATES), np.exp(coefficients), strict=True)
    return create_small_dataframe(
        snapshot.sparkSession, [(*pair, num_customers) for pair in odds_ratios], schema
    )


def estimate_churn_hazard_ratios(snapshot: DataFrame) -> DataFrame:
    """Estimate churn hazard ratios using Cox regression of tenure, with Breslow tie handling."""
    schema = "term string, hazard_ratio double, customers bigint, churned bigint"
    with scratch(snapshot.sparkSession) as checkpoint:
        counts = checkpoint(
            _count_by_covariates(snapshot.filter(has_valid_tenure()), "tenure")
        )
        num_customers, num_churned = _collect_totals(counts)
        if num_churned == 0:
            return create_small_dataframe(snapshot.sparkSession, [], schema)
        coefficients = maximize(
            lambda beta: _cox_partial_log_likelihood(counts, beta),
            np.ones(len(COVARIATES)),
        )
    rows = [
        (*pair, num_customers, num_churned)
        for pair in zip(COVARIATES, np.exp(coefficients), strict=True)
    ]
    return create_small_dataframe(snapshot.sparkSession, rows, schema)


def _covariate_columns() -> dict[str, Column]:
    return {
        "one_year": normalized_equals("contract", ONE_YEAR),
        "two_year": normalized_equals("contract", TWO_YEAR),
        "senior_citizen": col("senior_citizen").eqNullSafe(1),
        **{name: normalized_equals(name) for name in _BINARY_COVARIATES},
        "charges_100": col("monthly_charges").cast("double") / 100,
    }


def _count_by_covariates(snapshot: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Count paying customers with a known outcome, and those who churned, per covariate pattern."""
    return (
        snapshot.filter(is_paying() & churn_label().isNotNull())
        .groupBy(
            *extra_group_cols,
            *(column.alias(name) for name, column in _covariate_columns().items()),
        )
        .agg(
            count("*").alias("customers"),
            count_if(normalized_equals("churn")).alias("churned"),
        )
        .selectExpr(
            *extra_group_cols,
            "customers",
            "churned",
            *(f"double({name}) AS {name}" for name in COVARIATES),
        )
    )


def _collect_totals(counts: DataFrame) -> Row:
    return (
        counts.agg(F.sum("customers").alias("n"), F.sum("churned").alias("d"))
        .fillna(0)
        .first()
    )


def _with_linear_score(
    counts: DataFrame, terms: Sequence[str], beta: np.ndarray
) -> DataFrame:
    """Add the linear predictor ``score``, passing ``beta`` as data so steps share generated code."""
    coefficients = create_small_dataframe(
        counts.sparkSession, [(beta,)], "beta array<double>"
    ).scalar()
    score_expr = " + ".join(f"{term} * beta[{i}]" for i, term in enumerate(terms))
    return counts.withColumn("beta", coefficients).selectExpr(
        "*", f"{score_expr} AS score"
    )


def _logistic_log_likelihood(
    counts: DataFrame, beta: np.ndarray
) -> LikelihoodEvaluation:
    scored = _with_linear_score(counts, _TERMS_WITH_INTERCEPT, beta)
    log_likelihood, gradient, information = (
        scored.selectExpr("*", "1 / (1 + exp(-score)) AS p")
        .agg(
            expr(
                "sum(churned * score - customers * (greatest(score, 0) + log1p(exp(-abs(score)))))"
            ),
            first_moments("churned - customers * p", _TERMS_WITH_INTERCEPT).alias(
                "gradient"
            ),
            second_moments("customers * p * (1 - p)", _TERMS_WITH_INTERCEPT).alias(
                "information"
            ),
        )
        .first()
    )
    return LikelihoodEvaluation(
        log_likelihood, np.array(gradient), to_symmetric_matrix(information, len(beta))
    )


def _cox_partial_log_likelihood(
    counts: DataFrame, beta: np.ndarray
) -> LikelihoodEvaluation:
    num_covariates = len(beta)
    means = [f"at_risk[{i + 1}] / at_risk[0]" for i in range(num_covariates)]
    normalized_moments = [f"at_risk[{i}] / at_risk[0]" for i in range(_NUM_MOMENTS)]
    log_risk, observed, expected, squared_means = (
        _build_risk_sets(counts, beta)
        .agg(
            expr("sum(leavers[0] * (ln(at_risk[0]) + scale))"),
            first_moments(
                "1", [f"leavers[{i + 1}]" for i in range(num_covariates)]
            ).alias("traits"),
            first_moments("leavers[0]", normalized_moments).alias("expected"),
            second_moments("leavers[0]", means).alias("squared_means"),
        )
        .first()
    )
    expected = to_symmetric_matrix(expected, num_covariates + 1)
    information = expected[1:, 1:] - to_symmetric_matrix(squared_means, num_covariates)
    return LikelihoodEvaluation(
        observed @ beta - log_risk, observed - expected[0, 1:], information
    )


def _build_risk_sets(counts: DataFrame, beta: np.ndarray) -> DataFrame:
    """Return each tenure's churn sums (``leavers``) and ``at_risk`` moments over ``exp(scale)``.

    Each risk set is summed at its largest scale. Only that scale and the one below it contribute
    at double precision, so each log-risk bucket is emitted at two scales.
    """
    tenure_desc_window = Window.orderBy(desc("tenure"))
    stack_expr = (
        f"stack(3, log_scale, 1D, log_scale + {_LOG_RISK_STEP}, exp(-{_LOG_RISK_STEP}), top, 0D)"
        " AS (scale, share)"
    )
    running_sums = ", ".join(
        f"sum(share * moments[{i}]) OVER (PARTITION BY scale ORDER BY tenure DESC)"
        for i in range(_NUM_MOMENTS)
    )
    return (
        _with_linear_score(counts, COVARIATES, beta)
        .selectExpr(
            "*", f"rint(score / {_LOG_RISK_STEP}) * {_LOG_RISK_STEP} AS log_scale"
        )
        .selectExpr("*", "customers * exp(score - log_scale) AS risk")
        .groupBy("tenure", "log_scale")
        .agg(
            first_moments("churned", _TERMS_WITH_INTERCEPT).alias("leavers"),
            second_moments("risk", _TERMS_WITH_INTERCEPT).alias("moments"),
        )
        .withColumn("top", F.max("log_scale").over(tenure_desc_window))
        .selectExpr("tenure", "leavers", "moments", stack_expr)
        .selectExpr("leavers", "scale", "share", f"array({running_sums}) AS at_risk")
        .filter("share = 0")
    )
