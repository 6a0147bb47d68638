"""Signup cohorts and activity-based retention."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    least,
    lit,
    sequence,
    trim,
    when,
)

from revtally.functions.billing import is_billed, movement_type, type_is
from revtally.functions.dates import (
    date_literal,
    month_from_index,
    month_index,
    month_start,
)
from revtally.functions.money import percent
from revtally.functions.snapshot import is_paying
from revtally.operators.staging import SNAPSHOT_CUSTOMER_PREFIX
from revtally.settings import DEFAULTS
from revtally.vocabulary import NEW

# Snapshot tenure is capped at this many months from the anchor date.
MAX_TENURE_MONTHS = 73


def assign_customer_cohorts(ledger: DataFrame) -> DataFrame:
    """Return each customer's first signup date and month, excluding customers with no signup."""
    return (
        ledger.filter(type_is(NEW))
        .groupBy("customer_id")
        .agg(F.min("start_date").alias("first_date"))
        .withColumn("cohort_month", month_start("first_date"))
    )


def get_billing_active_months(billing: DataFrame) -> DataFrame:
    """Return the distinct months in which each customer has a billed event, including no-ops."""
    billed_df = billing.filter(is_billed())
    return billed_df.select(
        "customer_id", month_start("start_date").alias("active_month")
    ).distinct()


def snapshot_active_months(
    snapshot: DataFrame,
    anchor: date = DEFAULTS.anchor,
    max_months: int = MAX_TENURE_MONTHS,
) -> DataFrame:
    """Return one row per month of tenure for each paying snapshot customer."""
    first_month = month_start(date_literal(anchor))
    months = sequence(
        first_month, add_months(first_month, max_months - 1), expr("INTERVAL 1 MONTH")
    )
    return _get_tenures(snapshot, max_months).select(
        "customer_id", explode(F.slice(months, 1, col("tenure"))).alias("active_month")
    )


def cohort_retention(
    billing: DataFrame,
    snapshot: DataFrame,
    since: date | None = None,
    anchor: date = DEFAULTS.anchor,
    max_months: int = MAX_TENURE_MONTHS,
    ledger: DataFrame | None = None,
) -> DataFrame:
    """Compute the active share of each cohort by month since signup, for cohorts from ``since`` on.

    Cohorts match ``assign_customer_cohorts``, and activity is the union of
    ``get_billing_active_months`` and ``snapshot_active_months``. A billing customer who pays
    without generating an event does not count as active; use
    ``balances.compute_paying_cohort_retention`` to include them. Signups come from ``ledger`` if
    provided, and are otherwise derived from the two sources using the staging rules.

    The inputs are shuffled once, to one row per customer. Tenures are exploded into months only
    after customers have been aggregated by cohort and tenure.
    """
    activity_df = _build_customer_activity(
        billing, snapshot, anchor, max_months, ledger
    )
    if since is not None:
        activity_df = activity_df.filter(
            month_from_index("cohort") >= expr(date_literal(since))
        )
    cohort_size = F.max(when(col("month").isNull(), col("active_customers")))
    return (
        _count_active_customers(activity_df, month_index(date_literal(anchor)))
        .withColumn("cohort_size", cohort_size.over(Window.partitionBy("cohort")))
        .filter(col("month") >= col("cohort"))
        .select(
            month_from_index("cohort").alias("cohort_month"),
            (col("month") - col("cohort")).alias("month_number"),
            "cohort_size",
            "active_customers",
            percent("active_customers", "cohort_size", 1).alias("retention_pct"),
        )
        .orderBy("cohort_month", "month_number")
    )


def _get_tenures(snapshot: DataFrame, max_months: int) -> DataFrame:
    """Return the capped tenure of each paying snapshot customer with a positive tenure.

    IDs are not trimmed here, so a padded ID belongs to its cohort but never counts as active.
    """
    return snapshot.filter(is_paying() & (col("tenure") > 0)).select(
        concat(lit(SNAPSHOT_CUSTOMER_PREFIX), "customer_id").alias("customer_id"),
        least("tenure", lit(max_months)).alias("tenure"),
    )


def _get_signups_and_tenures(
    snapshot: DataFrame, anchor: date, max_months: int
) -> DataFrame:
    """Return the tenures from ``_get_tenures`` and each customer's ``cohort`` in a single scan.

    A padded ID produces two rows: the raw ID with the tenure and the trimmed ID with the cohort.
    """
    raw_id = col("customer_id")
    trimmed_id = trim("customer_id")
    id_variants = when(raw_id == trimmed_id, array(raw_id)).otherwise(
        array(raw_id, trimmed_id)
    )
    has_tenure = (col("id") == raw_id) & (col("tenure") > 0)
    return (
        snapshot.filter(is_paying())
        .withColumn("id", explode(id_variants))
        .select(
            concat(lit(SNAPSHOT_CUSTOMER_PREFIX), "id").alias("customer_id"),
            when(col("id") == trimmed_id, month_index(date_literal(anchor))).alias(
                "cohort"
            ),
            when(has_tenure, least("tenure", lit(max_months))).alias("tenure"),
        )
    )


def _build_customer_activity(
    billing: DataFrame,
    snapshot: DataFrame,
    anchor: date,
    max_months: int,
    ledger: DataFrame | None,
) -> DataFrame:
    """Return the ``cohort``, snapshot ``tenure`` and billed months of each signed-up customer."""
    month = month_index("start_date")
    billed_df = billing.filter(is_billed()).select(
        "customer_id",
        when(movement_type() == NEW, month).alias("cohort"),
        month.alias("month"),
    )
    if ledger is None:
        source_dfs = [billed_df, _get_signups_and_tenures(snapshot, anchor, max_months)]
    else:
        signups_df = ledger.filter(type_is(NEW)).select(
            "customer_id", month.alias("cohort")
        )
        source_dfs = [
            billed_df.drop("cohort"),
            _get_tenures(snapshot, max_months),
            signups_df,
        ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs)
        .groupBy("customer_id")
        .agg(
            F.min("cohort").alias("cohort"),
            coalesce(F.max("tenure"), lit(0)).alias("tenure"),
            collect_set("month").alias("months"),
        )
        .filter(col("cohort").isNotNull())
    )


def _count_active_customers(activity_df: DataFrame, first_month: Column) -> DataFrame:
    """Count active customers by ``cohort`` and ``month``. The null month holds the cohort total.

    Each customer's null-month row carries their tenure. Billed months within that tenure are
    excluded to avoid double counting.
    """
    month = col("month")
    tenure_end = first_month + col("tenure") - 1
    tenure_months = when(col("tenure") > 0, sequence(first_month, tenure_end))
    return (
        activity_df.withColumn("month", expr("explode(array_append(months, NULL))"))
        .filter(month.isNull() | ~month.between(first_month, tenure_end))
        .groupBy("cohort", "month", expr("if(month IS NULL, tenure, 0) AS tenure"))
        .count()
        .withColumn(
            "month", explode(array_append(tenure_months.otherwise(array()), month))
        )
        .groupBy("cohort", "month")
        .agg(F.sum("count").alias("active_customers"))
    )
