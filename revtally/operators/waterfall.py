"""Monthly MRR movements and the cumulative marts built from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, year

from revtally.functions.billing import (
    customer_id_if_type,
    sum_by_movement_types,
    type_is,
)
from revtally.functions.money import (
    MONTHS_PER_YEAR,
    from_cents,
    to_money,
    percent,
    ratio,
    to_cents,
    sum_money,
)
from revtally.operators.series import preceding_window, cumulative_window
from revtally.vocabulary import (
    CHURN,
    CONTRACTION,
    EXPANSION,
    GAIN_TYPES,
    LOSS_TYPES,
    NEW,
    REACTIVATION,
)

# Waterfall columns in report order, each mapped to the movement type it sums or counts.
COMPONENTS = {
    "new_mrr": NEW,
    "expansion_mrr": EXPANSION,
    "reactivation_mrr": REACTIVATION,
    "contraction_mrr": CONTRACTION,
    "churned_mrr": CHURN,
}
CUSTOMER_COUNTS = {"new_customers": NEW, "churned_customers": CHURN}
AMOUNT_COLUMNS = (*COMPONENTS, "net_new_mrr")


def preaggregate_movements(ledger: DataFrame) -> DataFrame:
    """Pre-aggregate the ledger to ``event_month, mrr_type, customer_id, cents``.

    Only signups and cancellations keep their customer ID, since only they need distinct counts.
    Each other movement type collapses to one row per month before the shuffle.
    """
    counted_customer_id = customer_id_if_type(*CUSTOMER_COUNTS.values())
    return ledger.groupBy(
        "event_month", "mrr_type", counted_customer_id.alias("customer_id")
    ).agg(F.sum(to_cents("mrr_delta")).alias("cents"))


def sum_by_month(movements: DataFrame) -> DataFrame:
    """Aggregate the output of ``preaggregate_movements`` to the ``monthly_movements`` schema."""
    return movements.groupBy("event_month").agg(
        *(
            from_cents(sum_by_movement_types(mrr_type, amount="cents")).alias(name)
            for name, mrr_type in COMPONENTS.items()
        ),
        from_cents(F.sum("cents")).alias("net_new_mrr"),
        *(
            count(customer_id_if_type(mrr_type)).alias(name)
            for name, mrr_type in CUSTOMER_COUNTS.items()
        ),
    )


def monthly_movements(ledger: DataFrame) -> DataFrame:
    """Return signed MRR components, net new MRR and distinct customer counts per month with data."""
    return sum_by_month(preaggregate_movements(ledger))


def mrr_waterfall(monthly: DataFrame) -> DataFrame:
    """Add cumulative MRR and logo churn to ``monthly_movements``.

    The logo churn denominator is all prior signups, including customers who have since churned.
    ``balances.compute_paying_base_churn`` uses the paying customer base instead.
    """
    prior_signups = F.sum("new_customers").over(preceding_window("event_month"))
    return monthly.select(
        "event_month",
        *AMOUNT_COLUMNS,
        _closing_mrr().alias("cumulative_mrr"),
        *CUSTOMER_COUNTS,
        percent("churned_customers", prior_signups, 2).alias("logo_churn_pct"),
    ).orderBy("event_month")


def executive_summary(monthly: DataFrame) -> DataFrame:
    """Add cumulative MRR, ARR and rates relative to opening MRR to ``monthly_movements``."""
    with_balances = monthly.withColumns(
        {"opening": _opening_mrr(), "cumulative_mrr": _closing_mrr()}
    )
    return with_balances.select(
        "event_month",
        *AMOUNT_COLUMNS,
        "cumulative_mrr",
        to_money(col("cumulative_mrr") * MONTHS_PER_YEAR).alias("arr_run_rate"),
        *CUSTOMER_COUNTS,
        percent("net_new_mrr", "opening", 1).alias("mrr_growth_pct"),
        percent("expansion_mrr", "opening", 1).alias("expansion_rate_pct"),
    ).orderBy("event_month")


def net_revenue_retention(ledger: DataFrame) -> DataFrame:
    """Compute the share of each month's opening MRR retained after expansion, contraction and churn.

    Signups and reactivations are excluded, but changes by customers who joined during the month
    are included.
    """
    nrr_components = {
        "expansion_mrr": EXPANSION,
        "contraction_mrr": CONTRACTION,
        "churn_mrr": CHURN,
    }
    monthly = ledger.groupBy("event_month").agg(
        F.sum("mrr_delta").alias("net_new_mrr"),
        *(
            to_money(sum_by_movement_types(mrr_type)).alias(name)
            for name, mrr_type in nrr_components.items()
        ),
    )
    retained_mrr = sum(map(col, nrr_components), col("starting_mrr"))
    return (
        monthly.select(
            "event_month", _opening_mrr().alias("starting_mrr"), *nrr_components
        )
        .filter(col("starting_mrr").isNotNull())
        .withColumn("nrr_pct", percent(retained_mrr, "starting_mrr", 1))
        .orderBy("event_month")
    )


def yearly_expansion_share(ledger: DataFrame) -> DataFrame:
    """Compute each year's expansion share of net new MRR and quick ratio (gains / losses)."""

    def sum_mrr_delta(*movement_types: str) -> Column:
        return sum_money(when(type_is(*movement_types), col("mrr_delta")))

    expansion_mrr = sum_mrr_delta(EXPANSION)
    net_new_mrr = sum_money("mrr_delta")
    return (
        ledger.groupBy(year("event_month").alias("event_year"))
        .agg(
            sum_mrr_delta(NEW).alias("new_mrr"),
            expansion_mrr.alias("expansion_mrr"),
            net_new_mrr.alias("net_new_mrr"),
            percent(expansion_mrr, net_new_mrr, 1).alias("expansion_share_pct"),
            ratio(sum_mrr_delta(*GAIN_TYPES), -sum_mrr_delta(*LOSS_TYPES), 2).alias(
                "quick_ratio"
            ),
        )
        .orderBy("event_year")
    )


def movement_summary(ledger: DataFrame) -> DataFrame:
    """Count events and sum MRR deltas per month and movement type."""
    return ledger.groupBy("event_month", "mrr_type").agg(
        count("*").alias("events"), sum_money("mrr_delta").alias("movement_mrr")
    )


def _opening_mrr() -> Column:
    return to_money(F.sum("net_new_mrr").over(preceding_window("event_month")))


def _closing_mrr() -> Column:
    return to_money(F.sum("net_new_mrr").over(cumulative_window("event_month")))
