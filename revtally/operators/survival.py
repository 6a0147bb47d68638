"""Kaplan-Meier survival curves of customer tenure, accounting for right-censoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    product,
    year,
)

from revtally.functions.billing import type_is
from revtally.functions.dates import full_months_between
from revtally.functions.snapshot import (
    normalize_text,
    has_valid_tenure,
    is_paying,
    normalized_equals,
)
from revtally.operators.cohorts import assign_customer_cohorts
from revtally.operators.series import cumulative_window
from revtally.vocabulary import CHURN


def kaplan_meier(
    customers: DataFrame, group_col: str, has_churned: Column
) -> DataFrame:
    """Estimate the probability of surviving past each month of ``tenure``, per ``group_col``.

    Customers for whom ``has_churned`` is false are right-censored at their tenure.
    """
    conditional_survival = 1 - col("churned") / col("at_risk")
    return (
        customers.groupBy(group_col, "tenure")
        .agg(count("*").alias("ended"), count_if(has_churned).alias("churned"))
        .withColumn(
            "at_risk",
            F.sum("ended").over(cumulative_window(desc("tenure"), by=[group_col])),
        )
        .withColumn(
            "survival",
            product(conditional_survival).over(
                cumulative_window("tenure", by=[group_col])
            ),
        )
        .select(group_col, "tenure", "at_risk", "churned", "survival")
    )


def contract_survival_curves(snapshot: DataFrame) -> DataFrame:
    """Compute a survival curve per contract for the snapshot's paying customers."""
    customers = snapshot.filter(is_paying() & has_valid_tenure())
    customers = customers.withColumn("contract", normalize_text("contract"))
    return kaplan_meier(customers, "contract", normalized_equals("churn"))


def signup_survival_curves(movements: DataFrame) -> DataFrame:
    """Compute a survival curve per first-signup year, in full months until the next cancellation.

    Customers who never cancelled are right-censored at the last date in the log.
    """
    churn_events = (
        movements.filter(type_is(CHURN)).select("customer_id", "start_date").distinct()
    )
    censor_date = movements.agg(F.max("start_date")).scalar()
    customers = (
        assign_customer_cohorts(movements)
        .join(churn_events, "customer_id", "left")
        .groupBy("customer_id", "first_date")
        .agg(expr("min(if(start_date >= first_date, start_date, NULL)) AS left_on"))
        .withColumn("seen_until", coalesce("left_on", censor_date))
        .withColumn("tenure", full_months_between("first_date", "seen_until"))
        .withColumn("signup_year", year("first_date"))
    )
    return kaplan_meier(customers, "signup_year", col("left_on").isNotNull())
