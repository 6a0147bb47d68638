"""Month-over-month transitions of customers and MRR between plans, based on month-end state."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    nullifzero,
    sequence,
    signum,
    sqrt,
    struct,
    when,
)

from revtally.functions.billing import status_is
from revtally.functions.dates import month_from_index, month_index
from revtally.functions.money import from_cents, to_cents
from revtally.operators.hot_keys import broadcast_if_small
from revtally.operators.lifecycle import get_period_end_states, last_month
from revtally.operators.series import (
    CUSTOMER_KEY,
    fill_gaps,
    customer_window,
    cumulative_window,
)
from revtally.vocabulary import CANCELLED

# States for customers who are not on a plan in the price book.
CHURNED_STATE = "churned"
OTHER_STATE = "other"

# Z-score above which a month is a spike, and the number of preceding months in the baseline.
SPIKE_DEVIATIONS = 3
BASELINE_MONTHS = 12

# SQL expression for each bridge column. Every change is unpivoted into two rows: the old plan
# with the negated old amount, and the new plan with the new amount.
_BRIDGE_EXPRESSIONS = {
    "joined_mrr": "if(was_held, 0, cents)",
    "moved_in_mrr": "if(moved AND holders > 0, cents, 0)",
    "repriced_mrr": "if(was_held AND is_held AND NOT moved, cents, 0)",
    "moved_out_mrr": "if(moved AND holders < 0, cents, 0)",
    "left_mrr": "if(is_held, 0, cents)",
}


def plan_mrr_bridge(billing: DataFrame) -> DataFrame:
    """Build a monthly MRR waterfall for each plan with subscribers at month start or end."""
    active_plan = when(
        ~col("cancelled"), struct("plan_name", to_cents("mrr_amount").alias("cents"))
    )
    plan_deltas = (
        get_period_end_states(billing, month_index("start_date"))
        .select(
            "period",
            active_plan.alias("new"),
            lag(active_plan).over(_customer_month_window()).alias("old"),
        )
        .selectExpr(
            "period",
            "old IS NOT NULL AS was_held",
            "new IS NOT NULL AS is_held",
            "old IS NOT NULL AND new IS NOT NULL AND NOT old.plan_name <=> new.plan_name AS moved",
            "stack(2, old.plan_name, -old.cents, -1, new.plan_name, new.cents, 1)"
            " AS (plan_name, cents, holders)",
        )
        .filter(col("cents").isNotNull())
    )
    monthly_changes = plan_deltas.groupBy("plan_name", "period").agg(
        F.sum("holders").alias("holders"),
        *(
            F.expr(f"sum({expr}) AS {name}")
            for name, expr in _BRIDGE_EXPRESSIONS.items()
        ),
    )
    net_change = F.expr(" + ".join(_BRIDGE_EXPRESSIONS))
    plan_window = cumulative_window("period", by=["plan_name"])
    return (
        fill_gaps(
            monthly_changes,
            "period",
            by=["plan_name"],
            through=last_month(billing).scalar(),
        )
        .withColumns(
            {
                "closing": F.sum(net_change).over(plan_window),
                "held_by": F.sum("holders").over(plan_window),
            }
        )
        .filter("held_by > 0 OR held_by - holders > 0")
        .select(
            month_from_index("period").alias("mrr_month"),
            "plan_name",
            from_cents(col("closing") - net_change).alias("opening_mrr"),
            *(from_cents(name).alias(name) for name in _BRIDGE_EXPRESSIONS),
            from_cents("closing").alias("closing_mrr"),
        )
    )


def plan_state(is_cancelled: Column) -> Column:
    """Return the customer's state after an event. Expects events joined with the price book."""
    return (
        when(is_cancelled, CHURNED_STATE)
        .when(col("list_price").isNotNull(), col("plan_name"))
        .otherwise(OTHER_STATE)
    )


def count_state_transitions(billing: DataFrame, prices: DataFrame) -> DataFrame:
    """Count customer-months by ``from_state`` and the next month's ``to_state``.

    ``to_state`` is null for the last month. The result has at most one row per pair of states,
    and the states are the price book's plans, 'churned' and 'other'. Months without events are
    counted by subtracting month indexes rather than by generating rows.
    """
    state_end_month = coalesce(
        lead("period").over(_customer_month_window()) - 1, last_month(billing).scalar()
    )
    return (
        get_period_end_states(billing, month_index("start_date"))
        .join(broadcast_if_small(prices), "plan_name", "left")
        .select(
            *CUSTOMER_KEY, "period", plan_state(col("cancelled")).alias("from_state")
        )
        .withColumns(
            {
                "next_state": lead("from_state").over(_customer_month_window()),
                "quiet_months": state_end_month - col("period"),
            }
        )
        .selectExpr(
            "from_state",
            "stack(2, from_state, quiet_months, next_state, 1) AS (to_state, n)",
        )
        .filter(col("n") > 0)
        .groupBy("from_state", "to_state")
        .agg(F.sum("n").alias("transitions"))
    )


def plan_transition_matrix(billing: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute observed monthly transition probabilities, including self-transitions."""
    from_state_total = F.sum("transitions").over(Window.partitionBy("from_state"))
    transitions = count_state_transitions(billing, prices).filter(
        col("to_state").isNotNull()
    )
    return transitions.withColumn("probability", col("transitions") / from_state_total)


def churn_spike_months(billing: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the z-score of each listed plan's monthly cancellations against the prior year."""
    month = month_index("start_date")
    month_range = billing.agg(sequence(F.min(month), F.max(month))).scalar()
    month_spine = prices.withColumn("months", month_range).select(
        "plan_name", explode("months").alias("month")
    )
    counts = (
        billing.filter(status_is(CANCELLED))
        .groupBy("plan_name", month.alias("month"))
        .count()
    )
    series = month_spine.join(counts, ["plan_name", "month"], "left").fillna(
        {"count": 0}
    )

    # The squared z-score is a ratio of integers, so the threshold check has no rounding error.
    n = BASELINE_MONTHS
    baseline_window = (
        Window.partitionBy("plan_name").orderBy("month").rowsBetween(-n, -1)
    )
    decimal_count = col("count").cast("decimal(18,0)")
    scaled_deviation = decimal_count * n - col("total")
    numerator = scaled_deviation * scaled_deviation * (n - 1)
    denominator = nullifzero((col("squares") * n - col("total") * col("total")) * n)
    z_score = signum(scaled_deviation) * sqrt(
        numerator.cast("double") / denominator.cast("double")
    )
    is_spike = (scaled_deviation > 0) & (numerator > denominator * SPIKE_DEVIATIONS**2)
    return (
        series.withColumns(
            {
                "known": count("*").over(baseline_window),
                "total": F.sum(decimal_count).over(baseline_window),
                "squares": F.sum(decimal_count * decimal_count).over(baseline_window),
            }
        )
        .filter(col("known") == n)
        .select(
            "plan_name",
            month_from_index("month").alias("event_month"),
            col("count").alias("cancellations"),
            (col("total").cast("double") / n).alias("baseline_mean"),
            z_score.alias("z_score"),
            is_spike.eqNullSafe(True).alias("is_spike"),
        )
    )


def _customer_month_window() -> WindowSpec:
    return customer_window().orderBy("period")
