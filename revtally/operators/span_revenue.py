"""Revenue per plan and month from ``lifecycle.subscription_spans``.

Each span adds its amount on its start date and subtracts it on its end date. These deltas are
summed per month and accumulated, so the compute cost of a span is independent of its duration.
Every plan is filled through the log's last month, even if no span starts or ends in that month.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, last_day

from revtally.functions.dates import month_from_index, month_index
from revtally.functions.money import to_money, percent, ratio
from revtally.operators.hot_keys import broadcast_if_small
from revtally.operators.lifecycle import last_month, subscription_spans
from revtally.operators.series import fill_gaps, cumulative_window


def prorated_revenue(billing: DataFrame) -> DataFrame:
    """Compute earned revenue per plan and month, prorating each span by day."""
    # Closing MRR assumes a full month, so adjust for the days before each span boundary.
    monthly = _sum_by_month(
        _get_span_boundaries(billing),
        billing,
        change="direction * mrr_amount",
        unearned="direction * mrr_amount * (day(edge_date) - 1)",
    )
    days_in_month = dayofmonth(last_day("mrr_month"))
    earned_revenue = ratio(
        col("closing_mrr") * days_in_month - col("unearned"), days_in_month, 2
    )
    closing_mrr = to_money(
        F.sum("change").over(cumulative_window("month", by=["plan_name"]))
    )
    return monthly.withColumn("closing_mrr", closing_mrr).select(
        "mrr_month", "plan_name", "closing_mrr", earned_revenue.alias("earned_revenue")
    )


def discount_leakage(billing: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the month-end list-price MRR lost to discounts for each plan in ``prices``."""
    measures = {
        "customers": "direction",
        "discounted_customers": "if(mrr_amount < list_price, direction, 0)",
        "list_mrr": "direction * list_price",
        "discount_mrr": "direction * greatest(list_price - mrr_amount, 0)",
    }
    priced_boundaries = _get_span_boundaries(billing).join(
        broadcast_if_small(prices), "plan_name"
    )
    monthly = _sum_by_month(priced_boundaries, billing, **measures)
    running_totals = {
        name: F.sum(name).over(cumulative_window("month", by=["plan_name"]))
        for name in measures
    }
    return monthly.withColumns(running_totals).select(
        "mrr_month",
        "plan_name",
        "customers",
        "discounted_customers",
        to_money("list_mrr").alias("list_mrr"),
        to_money("discount_mrr").alias("discount_mrr"),
        percent("discount_mrr", "list_mrr", 2).alias("leakage_pct"),
    )


def _get_span_boundaries(billing: DataFrame) -> DataFrame:
    spans = subscription_spans(billing)
    stack_expr = "stack(2, valid_from, 1, valid_to, -1) AS (edge_date, direction)"
    return spans.selectExpr("plan_name", "mrr_amount", stack_expr).filter(
        "edge_date IS NOT NULL"
    )


def _sum_by_month(
    boundaries: DataFrame, billing: DataFrame, **measures: str
) -> DataFrame:
    """Sum the SQL ``measures`` per plan and month, filling gaps through the log's last month."""
    monthly = boundaries.groupBy(
        "plan_name", month_index("edge_date").alias("month")
    ).agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in measures.items()))
    filled = fill_gaps(
        monthly, "month", by=["plan_name"], through=last_month(billing).scalar()
    )
    return filled.withColumn("mrr_month", month_from_index("month"))
