"""MRR movement rollups at every drill-down level, with exact distinct customer counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, inline, lag

from revtally.functions.billing import delta_cents, sum_by_movement_types
from revtally.functions.dates import (
    ALL_TIME,
    month_from_index,
    month_index,
    period_label,
)
from revtally.functions.money import from_cents
from revtally.operators.series import CUSTOMER_KEY, customer_timelines
from revtally.vocabulary import GAIN_TYPES, LOSS_TYPES

ALL_SOURCES = "all"

# Length of each period level in months; None for all time.
_PERIOD_LEVELS = {"month": 1, "quarter": 3, "year": 12, ALL_TIME: None}

# Every combination of the drill-down dimensions.
_GROUPING_SETS = {
    "both": ("data_source", "plan_name"),
    "source": ("data_source",),
    "plan": ("plan_name",),
    "neither": (),
}


def movement_rollup(ledger: DataFrame) -> DataFrame:
    """Aggregate events, customers and MRR for each combination of period level, source and plan.

    Native grouping sets would shuffle every customer 16 times for the distinct counts. Instead, a
    customer is counted only on their earliest row in each group, which makes the count additive.
    The 16 groupings are then rolled up from one pre-aggregated row per month, source and plan.
    """
    grain = ["month", "data_source", "plan_name"]
    customers = (
        ledger.withColumns(
            {"month": month_index("event_month"), "cents": delta_cents()}
        )
        .groupBy("customer_id", *grain)
        .agg(
            count("*").alias("events"),
            sum_by_movement_types(*GAIN_TYPES, amount="cents").alias("gained"),
            sum_by_movement_types(*LOSS_TYPES, amount="cents").alias("lost"),
        )
        .transform(customer_timelines)
        .withColumns(
            {
                f"seen_{scope}": _previous_month(by)
                for scope, by in _GROUPING_SETS.items()
            }
        )
    )
    groups = [(scope, level) for scope in _GROUPING_SETS for level in _PERIOD_LEVELS]
    preaggregated = customers.groupBy(*grain).agg(
        *(F.sum(name).alias(name) for name in ("events", "gained", "lost")),
        *(_count_first_seen_customers(scope, level) for scope, level in groups),
    )
    labels = {
        f"{level}_label": period_label(month_from_index("month"), level)
        for level in _PERIOD_LEVELS
    }
    return (
        preaggregated.withColumns(labels)
        .select(
            "events",
            "gained",
            "lost",
            inline(array(*(_rollup_group(*key) for key in groups))),
        )
        .groupBy("period", "data_source", "all_plans", "plan_name")
        .agg(
            F.sum("events").alias("events"),
            F.sum("newcomers").alias("customers"),
            from_cents(F.sum("gained")).alias("gained_mrr"),
            from_cents(F.sum("lost")).alias("lost_mrr"),
            from_cents(F.sum("gained") + F.sum("lost")).alias("net_new_mrr"),
        )
    )


def _previous_month(by: tuple[str, ...]) -> Column:
    return lag("month").over(Window.partitionBy(*CUSTOMER_KEY, *by).orderBy("month"))


def _count_first_seen_customers(scope: str, level: str) -> Column:
    """Count the rows that are a customer's first occurrence in the grouping set and period."""
    is_first = f"seen_{scope} IS NULL"
    if period_months := _PERIOD_LEVELS[level]:
        is_first += f" OR seen_{scope} < month - pmod(month, {period_months})"
    return expr(f"count_if({is_first}) AS new_in_{scope}_{level}")


def _rollup_group(scope: str, level: str) -> Column:
    """Build a struct of one rollup group's keys and the row's first-seen customer count for it."""
    by = _GROUPING_SETS[scope]
    source = "data_source" if "data_source" in by else f"'{ALL_SOURCES}'"
    plan = "plan_name" if "plan_name" in by else "CAST(NULL AS string)"
    return expr(
        f"struct({level}_label AS period, {source} AS data_source,"
        f" {'plan_name' not in by} AS all_plans, {plan} AS plan_name,"
        f" new_in_{scope}_{level} AS newcomers)"
    )
