"""Treatment effect estimates from a randomized trial of longer contracts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, when

from revtally.functions.snapshot import normalize_text
from revtally.vocabulary import MONTH_TO_MONTH


def trial_effects(trial: DataFrame) -> DataFrame:
    """Per contract drawn: its churn, and how much less that is than on month-to-month terms.

    Contracts were drawn by lot, so ``churn_saved`` is their causal effect. Every enrolment with a
    known outcome counts. The month-to-month row has no effect of its own, and neither has any
    other if nobody on those terms was followed up.
    """
    is_control = col("contract") == MONTH_TO_MONTH
    rate = col("churn_rate")
    variance = try_divide(rate * (1 - rate), "followed_up")

    def get_control_value(metric: Column) -> Column:
        return when(
            ~is_control, F.max(when(is_control, metric)).over(Window.partitionBy())
        )

    arms = trial.groupBy(normalize_text("assigned_contract").alias("contract")).agg(
        count("*").alias("enrolments"),
        count("churned").alias("followed_up"),
        avg(col("churned").cast("int")).alias("churn_rate"),
    )
    return arms.withColumns(
        {
            "churn_saved": get_control_value(rate) - rate,
            "standard_error": sqrt(get_control_value(variance) + variance),
        }
    )
