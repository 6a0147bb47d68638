"""Standard reports on revenue sources and churn."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    get,
    lit,
    when,
)

from revtally.functions.billing import (
    DELTA_CENTS_SQL,
    customer_id_if_type,
    event_count,
    sum_by_movement_types,
    type_is,
)
from revtally.functions.dates import full_months_between
from revtally.functions.money import from_cents, percent, ratio, to_cents
from revtally.operators.series import customer_timelines, customer_window
from revtally.vocabulary import BILLING_SOURCE, CHURN, EXPANSION, NEW

# Maps the list price paid before an upgrade to the plan that was upgraded from.
PLAN_BY_PRICE = {99: "starter", 299: "pro", 499: "growth", 799: "enterprise"}
UNLISTED_PLAN = "other"

# Tenure bucket labels keyed by inclusive upper bound in full months, plus the overflow bucket.
TENURE_BUCKETS = {3: "0-3 months", 6: "4-6 months", 12: "7-12 months"}
LONGEST_TENURE_BUCKET = "12+ months"


def source_contribution(ledger: DataFrame) -> DataFrame:
    """Aggregate customers, events and MRR by source. A customer in both sources counts in each."""
    return ledger.groupBy("data_source").agg(
        count_distinct("customer_id").alias("unique_customers"),
        count("*").alias("total_events"),
        from_cents(sum_by_movement_types(NEW, amount=DELTA_CENTS_SQL)).alias("new_mrr"),
        from_cents(sum_by_movement_types(CHURN, amount=DELTA_CENTS_SQL)).alias(
            "churned_mrr"
        ),
        from_cents(f"sum({DELTA_CENTS_SQL})").alias("net_mrr_contribution"),
    )


def plan_revenue_mix(ledger: DataFrame) -> DataFrame:
    """Aggregate signups by plan and source, sorted by new MRR descending."""
    signup_count = F.sum(event_count(ledger))
    return (
        ledger.filter(type_is(NEW))
        .groupBy("plan_name", "data_source")
        .agg(
            count_distinct("customer_id").alias("customers"),
            ratio(from_cents(F.sum(to_cents("mrr_amount"))), signup_count, 2).alias(
                "avg_mrr"
            ),
            from_cents(f"sum({DELTA_CENTS_SQL})").alias("total_new_mrr"),
        )
        .orderBy(desc("total_new_mrr"), "plan_name", "data_source")
    )


def churn_comparison(ledger: DataFrame) -> DataFrame:
    """Return signed-up customers, customers who ever cancelled, and churned MRR per source."""
    customer_id = customer_id_if_type(NEW, CHURN).alias("customer_id")
    customers = ledger.groupBy("data_source", "mrr_type", customer_id).agg(
        sum_by_movement_types(CHURN, amount=DELTA_CENTS_SQL).alias("lost")
    )
    signup_count = count(customer_id_if_type(NEW))
    churn_count = count(customer_id_if_type(CHURN))
    return (
        customers.groupBy("data_source")
        .agg(
            signup_count.alias("total_customers"),
            churn_count.alias("churned_customers"),
            percent(churn_count, signup_count, 1).alias("logo_churn_pct"),
            from_cents(F.abs(F.sum("lost"))).alias("total_churned_mrr"),
        )
        .orderBy("data_source")
    )


def logo_churn_by_source(ledger: DataFrame) -> DataFrame:
    """Return ``churn_comparison`` without MRR. Used as the final check of a staging run."""
    return churn_comparison(ledger).drop("total_churned_mrr")


def upgrade_paths(
    ledger: DataFrame, plan_by_price: Mapping[int, str] = PLAN_BY_PRICE
) -> DataFrame:
    """Return the count and mean uplift of billing upgrades per plan pair, most frequent first."""
    previous_mrr = col("previous_mrr")
    plan_matches = (
        when(previous_mrr == price, plan) for price, plan in plan_by_price.items()
    )
    upgrade_count = F.sum(event_count(ledger))
    avg_uplift = ratio(F.sum("mrr_delta"), upgrade_count, 2)
    return (
        ledger.filter(type_is(EXPANSION) & (col("data_source") == BILLING_SOURCE))
        .groupBy(
            coalesce(*plan_matches, lit(UNLISTED_PLAN)).alias("from_plan"),
            col("plan_name").alias("to_plan"),
        )
        .agg(upgrade_count.alias("upgrade_count"), avg_uplift.alias("avg_mrr_uplift"))
        .orderBy(desc("upgrade_count"), "from_plan", "to_plan")
    )


def churn_timing(ledger: DataFrame) -> DataFrame:
    """Bucket cancellations by full months since the customer's first signup.

    Repeat cancellations by the same customer all count. A cancellation dated before the signup
    falls in the first bucket, and customers without a signup are excluded.
    """
    signup_date, churn_date = (
        when(type_is(mrr_type), col("start_date")) for mrr_type in (NEW, CHURN)
    )
    tenure = full_months_between("first_date", "left_on")
    bucket = sum((tenure > upper_bound).cast("int") for upper_bound in TENURE_BUCKETS)
    bucket_counts = (
        ledger.filter(type_is(NEW, CHURN))
        .groupBy("customer_id", churn_date.alias("left_on"))
        .agg(
            F.min(signup_date).alias("first_date"),
            F.sum(event_count(ledger)).alias("count"),
        )
        .transform(customer_timelines)
        .withColumn("first_date", F.min("first_date").over(customer_window()))
        .filter("first_date IS NOT NULL AND left_on IS NOT NULL")
        .groupBy(bucket.alias("bucket"))
        .agg(F.sum("count").alias("churned_customers"))
    )
    label = get(lit([*TENURE_BUCKETS.values(), LONGEST_TENURE_BUCKET]), "bucket")
    total_churned = F.sum("churned_customers").over(Window.partitionBy())
    return (
        bucket_counts.withColumn(
            "pct_of_all_churned", percent("churned_customers", total_churned, 1)
        )
        .orderBy("bucket")
        .select(
            label.alias("tenure_at_churn"), "churned_customers", "pct_of_all_churned"
        )
    )
