"""What a longer contract would save on each month-to-month customer who is still there.

A discrete-time hazard model gives the monthly chance of leaving from the contract, the stage of
tenure and all other recorded attributes. Customers who haven't left count for the months they have
stayed. Each customer's next twelve months are then predicted under each contract.

The estimate is causal only as far as the recorded attributes explain who picks which contract. If
loyal customers prefer long contracts for unrecorded reasons, it is an upper bound.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr

from revtally.functions.money import to_money
from revtally.functions.snapshot import has_valid_tenure
from revtally.models import classifier, propensity
from revtally.vocabulary import MONTH_TO_MONTH, ONE_YEAR, TWO_YEAR

HORIZON_MONTHS = 12

# Longer contract types, keyed by output column prefix.
OFFERS = {"one_year": ONE_YEAR, "two_year": TWO_YEAR}

# Tenure bands with a constant hazard, mapping start month (inclusive) to end month (exclusive).
_TENURE_BANDS = {0: 4, 4: 7, 7: 13, 13: 25, 25: 1 << 32}

_FEATURES = (*propensity.FEATURES, "stage")


def estimate_contract_switch_effect(snapshot: DataFrame) -> DataFrame:
    """Estimate each customer's twelve-month churn risk, and the risk and MRR saved by each offer."""
    customers = propensity.build_customer_features(snapshot)
    model = _fit_hazard_model(customers)
    candidates = customers.filter(
        f"contract = '{MONTH_TO_MONTH}' AND churned IS NOT TRUE"
    ).select(
        "customer_id",
        "tenure",
        "monthly_charges",
        expr("greatest(bigint(tenure), 0) AS now"),
        exp(model.log_odds(without=("contract", "stage"))).alias("own_odds"),
    )
    churn_saved = {
        f"{offer}_churn_saved": col("churn_risk") - _churn_risk(model, contract)
        for offer, contract in OFFERS.items()
    }
    mrr_saved = {
        f"{offer}_mrr_saved": to_money(f"{offer}_churn_saved * monthly_charges")
        for offer in OFFERS
    }
    return (
        candidates.withColumn("churn_risk", _churn_risk(model, MONTH_TO_MONTH))
        .withColumns(churn_saved)
        .withColumns(mrr_saved)
        .drop("now", "own_odds")
    )


def _churn_risk(model: classifier.Classifier, contract: str) -> Column:
    """Return the churn probability under ``contract`` over the horizon from tenure month ``now``."""
    bands_sql = ", ".join(
        f"struct({start}L AS first, {end}L AS end,"
        f" exp({model.effect('contract', contract) + model.effect('stage', start)!r}D) AS factor)"
        for start, end in _TENURE_BANDS.items()
    )
    months_in_band = f"greatest(least(now + {HORIZON_MONTHS}, stage.end) - greatest(now, stage.first), 0)"
    accumulate_hazard = (
        f"(hazard, stage) -> hazard + {months_in_band} * log1p(own_odds * stage.factor)"
    )
    return expr(f"1 - exp(-aggregate(array({bands_sql}), 0D, {accumulate_hazard}))")


def _fit_hazard_model(customers: DataFrame) -> classifier.Classifier:
    """Fit the hazard model, with retained months as negatives and the churn month as a positive."""
    bands_sql = ", ".join(f"{start}, {end}L" for start, end in _TENURE_BANDS.items())
    exposures = (
        customers.filter(has_valid_tenure() & col("churned").isNotNull())
        .selectExpr(
            "*", f"stack({len(_TENURE_BANDS)}, {bands_sql}) AS (stage, stage_end)"
        )
        .filter("tenure >= stage")
    )
    churned_in_band = expr("int(churned AND tenure < stage_end)")
    months_retained = expr("least(tenure, stage_end) - stage")
    return classifier.fit(exposures, _FEATURES, churned_in_band, months_retained)
