"""Metrics based on customer balances, the running total of each customer's ledger movements.

A balance changes only when the customer has a movement. These operators aggregate metric *deltas*
per period and then take a cumulative sum, so their cost scales with the number of movements
rather than customers times periods.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    first,
    greatest,
    lead,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from revtally.functions.billing import delta_cents, type_is
from revtally.functions.dates import month_from_index, month_index
from revtally.functions.money import MONTHS_PER_YEAR, from_cents, percent, ratio
from revtally.operators.series import (
    CUSTOMER_KEY,
    customer_timelines,
    fill_gaps,
    customer_window,
    cumulative_window,
)
from revtally.vocabulary import CHURN, NEW


def compute_balance_changes(
    ledger: DataFrame, period: Column, *extra_aggs: Column
) -> DataFrame:
    """Compute ``opening`` and ``closing`` balances in cents per customer and integer ``period``.

    Only periods with ledger rows are returned. ``extra_aggs`` are additional aggregates over those
    rows. The window processes at most one row per period, however many events a customer has.
    """
    return (
        ledger.groupBy("customer_id", period.alias("period"))
        .agg(F.sum(delta_cents()).alias("change"), *extra_aggs)
        .transform(customer_timelines)
        .withColumn(
            "closing",
            F.sum("change").over(cumulative_window("period", by=CUSTOMER_KEY)),
        )
        .withColumn("opening", col("closing") - col("change"))
    )


def compute_balance_spans(
    ledger: DataFrame, period: Column, *extra_aggs: Column
) -> DataFrame:
    """Extend ``compute_balance_changes`` with ``through``, the last period ``closing`` is valid for."""
    next_period = lead("period").over(customer_window().orderBy("period"))
    last_period = ledger.agg(F.max(period)).scalar()
    changes = compute_balance_changes(ledger, period, *extra_aggs)
    return changes.withColumn("through", coalesce(next_period - 1, last_period))


def compute_customer_monthly_mrr(ledger: DataFrame) -> DataFrame:
    """Compute MRR per customer and month, through the end of the ledger.

    Months with a zero opening and closing balance are omitted.
    """
    # Emit a zero closing balance only for the month in which it is reached.
    span_end = when(col("closing") == 0, col("period")).otherwise(col("through"))
    is_movement_month = col("month") == col("period")
    return (
        compute_balance_spans(ledger, month_index("event_month"))
        .filter("opening != 0 OR closing != 0")
        .withColumn("through", span_end)
        .withColumns(
            {name: from_cents(name) for name in ("opening", "change", "closing")}
        )
        .withColumn("month", explode(sequence("period", "through")))
        .select(
            "customer_id",
            month_from_index("month").alias("mrr_month"),
            when(is_movement_month, col("opening"))
            .otherwise(col("closing"))
            .alias("opening_mrr"),
            when(is_movement_month, col("change")).otherwise(0).alias("net_change"),
            col("closing").alias("closing_mrr"),
        )
    )


def customer_lifetime_revenue(ledger: DataFrame) -> DataFrame:
    """Compute paying months, revenue to date, and peak and current MRR per customer."""
    churn_count = count_if(type_is(CHURN)).alias("churns")
    months_paid = expr("if(closing > 0, through - period + 1, 0)")
    return (
        compute_balance_spans(ledger, month_index("event_month"), churn_count)
        .groupBy("customer_id")
        .agg(
            month_from_index(F.min("period")).alias("first_month"),
            F.sum("churns").alias("churn_events"),
            F.sum(months_paid).cast("int").alias("paying_months"),
            from_cents(F.sum(months_paid * col("closing"))).alias("lifetime_revenue"),
            from_cents(F.max("closing")).alias("peak_mrr"),
            from_cents(F.sum("change")).alias("current_mrr"),
        )
    )


def compute_daily_mrr(ledger: DataFrame) -> DataFrame:
    """Compute daily net new MRR, its rolling 30-day sum, total MRR and paying customer count."""
    changes = (
        compute_balance_changes(ledger, unix_date("start_date"))
        .groupBy("period")
        .agg(
            F.sum("change").alias("change"), F.sum(_payer_count_delta()).alias("payers")
        )
    )
    last_30_days = Window.orderBy("period").rowsBetween(-29, Window.currentRow)
    return (
        fill_gaps(changes, "period")
        .select(
            date_from_unix_date("period").alias("mrr_date"),
            from_cents("change").alias("net_new_mrr"),
            from_cents(F.sum("change").over(cumulative_window("period"))).alias(
                "closing_mrr"
            ),
            from_cents(F.sum("change").over(last_30_days)).alias("net_new_mrr_30d"),
            F.sum("payers").over(cumulative_window("period")).alias("paying_customers"),
        )
        .orderBy("mrr_date")
    )


def compute_paying_base_churn(ledger: DataFrame) -> DataFrame:
    """Compute the monthly paying customer bridge, with logo churn and average MRR per customer."""
    changes = (
        compute_balance_changes(ledger, month_index("event_month"))
        .groupBy("period")
        .agg(
            count_if(_payer_count_delta() > 0).alias("gained_customers"),
            count_if(_payer_count_delta() < 0).alias("lost_customers"),
            F.sum(_paid_amount_delta()).alias("paid"),
        )
    )
    net_gain = col("gained_customers") - col("lost_customers")
    opening_customers = col("closing_customers") - net_gain
    return (
        fill_gaps(changes, "period")
        .withColumns(
            {
                "closing_customers": F.sum(net_gain).over(cumulative_window("period")),
                "paid": from_cents(F.sum("paid").over(cumulative_window("period"))),
            }
        )
        .select(
            month_from_index("period").alias("mrr_month"),
            opening_customers.alias("opening_customers"),
            "gained_customers",
            "lost_customers",
            "closing_customers",
            percent("lost_customers", opening_customers, 2).alias("logo_churn_pct"),
            ratio("paid", "closing_customers", 2).alias("avg_mrr_per_customer"),
        )
        .orderBy("mrr_month")
    )


def compute_paying_cohort_retention(ledger: DataFrame) -> DataFrame:
    """Compute paying customer and MRR retention by signup cohort and months since signup."""
    signed_up = bool_or(type_is(NEW)).alias("signed_up")
    cohort = F.min(when(col("signed_up"), col("period")))
    # Movements dated before signup are attributed to the signup month. Customers without a signup
    # are filtered out only after the ledger's last month has been derived from the aggregate.
    changes = (
        compute_balance_changes(ledger, month_index("event_month"), signed_up)
        .withColumn("cohort", cohort.over(customer_window()))
        .groupBy("cohort", greatest("period", "cohort").alias("month"))
        .agg(
            count_if(col("period") == col("cohort")).alias("members"),
            F.sum(_payer_count_delta()).alias("payers"),
            F.sum(_paid_amount_delta()).alias("paid"),
        )
    )
    last_month = F.max("month").over(Window.partitionBy())
    cohort_window = cumulative_window("month", by=["cohort"])
    retention_curves = (
        fill_gaps(changes, "month", by=["cohort"], through=last_month)
        .filter(col("cohort").isNotNull())
        .select(
            month_from_index("cohort").alias("cohort_month"),
            (col("month") - col("cohort")).alias("month_number"),
            F.sum("members").over(cohort_window).alias("cohort_size"),
            F.sum("payers").over(cohort_window).alias("paying_customers"),
            from_cents(F.sum("paid").over(cohort_window)).alias("cohort_mrr"),
            from_cents(first("paid").over(cohort_window)).alias("first_mrr"),
        )
    )
    return (
        retention_curves.withColumn(
            "retention_pct", percent("paying_customers", "cohort_size", 1)
        )
        .withColumn("revenue_retention_pct", percent("cohort_mrr", "first_mrr", 1))
        .drop("first_mrr")
        .orderBy("cohort_month", "month_number")
    )


def compute_annual_revenue_retention(ledger: DataFrame) -> DataFrame:
    """Compute monthly net and gross revenue retention for customers paying twelve months earlier.

    Each monthly delta is applied twice: to the current balance, and twelve months later to the
    prior-year balance. The metrics can only change at those two points.
    """
    deltas = (
        ledger.groupBy("customer_id", month_index("event_month").alias("moved"))
        .agg(F.sum(delta_cents()).alias("change"))
        .transform(customer_timelines)
        .selectExpr(
            *CUSTOMER_KEY,
            "moved",
            f"stack(2, moved, change, 0L, moved + {MONTHS_PER_YEAR}, 0L, change)"
            " AS (month, now_step, then_step)",
        )
    )
    balance_window = cumulative_window("month", by=CUSTOMER_KEY)
    balances = deltas.withColumns(
        {
            "now": F.sum("now_step").over(balance_window),
            "then": F.sum("then_step").over(balance_window),
        }
    )
    terms_after = _retention_terms(col("then"), col("now"))
    terms_before = _retention_terms(
        col("then") - col("then_step"), col("now") - col("now_step")
    )
    changes = balances.groupBy("month").agg(
        count_if(col("month") == col("moved")).alias("movers"),
        *(
            F.sum(terms_after[name] - terms_before[name]).alias(name)
            for name in terms_after
        ),
    )
    last_month = F.max(when(col("movers") > 0, col("month"))).over(Window.partitionBy())
    return (
        fill_gaps(changes, "month")
        .withColumns(
            {name: F.sum(name).over(cumulative_window("month")) for name in terms_after}
        )
        .withColumn("last_month", last_month)
        .filter("month <= last_month AND base_customers > 0")
        .select(
            month_from_index("month").alias("mrr_month"),
            "base_customers",
            from_cents("starting").alias("starting_mrr"),
            from_cents("ending").alias("ending_mrr"),
            from_cents("retained").alias("retained_mrr"),
            percent("ending", "starting", 1).alias("nrr_pct"),
            percent("retained", "starting", 1).alias("grr_pct"),
        )
        .orderBy("mrr_month")
    )


def _payer_count_delta() -> Column:
    """Return 1 if the customer starts paying in the period, -1 if they stop, and 0 otherwise."""
    return expr("CAST(closing > 0 AS int) - CAST(opening > 0 AS int)")


def _paid_amount_delta() -> Column:
    """Return the change in the amount the customer pays, treating negative balances as 0."""
    return expr("greatest(closing, 0) - greatest(opening, 0)")


def _retention_terms(
    prior_balance: Column, current_balance: Column
) -> dict[str, Column]:
    """Return a customer's contribution to each retention total."""
    starting = greatest(prior_balance, lit(0))
    ending = when(prior_balance > 0, greatest(current_balance, lit(0))).otherwise(0)
    return {
        "base_customers": (prior_balance > 0).cast("int"),
        "starting": starting,
        "ending": ending,
        "retained": least(starting, ending),
    }
