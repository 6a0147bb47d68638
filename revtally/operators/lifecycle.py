"""Event sequence analysis over each customer's billing history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    date_diff,
    date_sub,
    expr,
    lag,
    lead,
    lower,
    struct,
    unix_date,
    when,
)

from revtally.functions.billing import delta_cents, has_known_status, status_is, type_is
from revtally.functions.dates import month_index, month_start
from revtally.functions.money import from_cents, percent
from revtally.operators.hot_keys import (
    join_skewed,
    join_salted,
    latest,
    add_salt,
    collect_salts,
    with_previous_row,
)
from revtally.operators.series import CUSTOMER_KEY, customer_timelines, customer_window
from revtally.vocabulary import ACTIVE, CANCELLED, CHURN, NEW, REACTIVATED, UNCHANGED

# Attribution window for a win-back after a cancellation, or for churn after a plan change.
FOLLOW_UP_DAYS = 90


def last_month(billing: DataFrame) -> DataFrame:
    """Return a single row with the ``month_index`` of the latest event with a known status."""
    return billing.filter(has_known_status()).agg(month_index("max(start_date)"))


def get_period_end_states(billing: DataFrame, period: Column) -> DataFrame:
    """Return timelines of the latest event with a known status per customer and ``period``."""
    events = billing.filter(has_known_status()).select(
        F.hash("customer_id").alias("customer_hash"),
        "customer_id",
        period.alias("period"),
        "start_date",
        "subscription_id",
        status_is(CANCELLED).alias("cancelled"),
        "plan_name",
        "mrr_amount",
    )
    order_cols = ["start_date", "subscription_id"]
    return customer_timelines(
        latest(events, [*CUSTOMER_KEY, "period"], order_cols).drop(*order_cols)
    )


def subscription_spans(billing: DataFrame) -> DataFrame:
    """Build spans of constant plan and price. ``valid_to`` is exclusive, and null for open spans.

    Only the last event of each day is used, so a customer's spans never overlap.
    """
    day_window = customer_window().orderBy("period")
    active_plan = when(~col("cancelled"), struct("plan_name", "mrr_amount"))
    end_reason = when(col("cancelled"), "churn").otherwise("change")
    return (
        get_period_end_states(billing, col("start_date"))
        .withColumn(
            "continues", active_plan.eqNullSafe(lag(active_plan).over(day_window))
        )
        .filter(~col("continues"))
        .withColumns(
            {
                "valid_to": lead("period").over(day_window),
                "end_reason": lead(end_reason).over(day_window),
            }
        )
        .filter(~col("cancelled"))
        .withColumnRenamed("period", "valid_from")
        .select(
            "customer_id",
            "valid_from",
            "valid_to",
            "plan_name",
            "mrr_amount",
            "end_reason",
        )
    )


def find_chain_breaks(billing: DataFrame) -> DataFrame:
    """Find events inconsistent with the customer's previous event, with the first ``problem``."""
    events = billing.filter(has_known_status()).select(
        "customer_id",
        "start_date",
        "subscription_id",
        lower("status").alias("status"),
        "mrr_amount",
        "previous_mrr",
    )
    is_signup = (col("status") == ACTIVE) & col("previous_mrr").isNull()
    was_cancelled = col("preceding.status") == CANCELLED
    problem = (
        when(col("preceding").isNull(), when(~is_signup, "no_signup"))
        .when(is_signup, "repeated_signup")
        .when(
            col("status") == REACTIVATED,
            when(~was_cancelled, "reactivated_while_paying"),
        )
        .when(was_cancelled, "changed_after_cancellation")
        .when(
            ~col("previous_mrr").eqNullSafe(col("preceding.mrr_amount")), "amount_gap"
        )
    )
    return (
        with_previous_row(events, "customer_id", ["start_date", "subscription_id"])
        .select(
            "subscription_id",
            "customer_id",
            "start_date",
            problem.alias("problem"),
            col("preceding.subscription_id").alias("preceding_id"),
        )
        .filter(col("problem").isNotNull())
    )


def find_duplicate_postings(movements: DataFrame) -> DataFrame:
    """Find postings that duplicate one with a lower id, and the ``surplus_mrr`` each adds.

    Postings are duplicates if customer, day, type, plan and both amounts match. An account with
    several distinct signups has concurrent subscriptions, whose movements can match by
    coincidence. Its duplicates are still reported, but with ``is_certain`` set to false.
    """
    dedup_cols = [
        "customer_id",
        "start_date",
        "mrr_type",
        "plan_name",
        "mrr_amount",
        "previous_mrr",
    ]
    postings = movements.select(
        "subscription_id",
        struct(*dedup_cols).alias("posting"),
        from_cents(delta_cents()).alias("surplus_mrr"),
    )
    postings = add_salt(postings, "subscription_id")
    min_id = F.min("subscription_id").alias("first_id")
    max_id = F.max("subscription_id").alias("last")
    duplicate_groups = (
        postings.groupBy("posting")
        .agg(min_id, max_id, collect_salts())
        .filter("first_id < last")
    )
    duplicates = (
        join_salted(postings, duplicate_groups, "posting")
        .filter("subscription_id != first_id")
        .select("subscription_id", "first_id", "posting.*", "surplus_mrr")
    )
    signup = struct("start_date", "plan_name", "mrr_amount")
    accounts = (
        movements.filter(type_is(NEW))
        .groupBy("customer_id")
        .agg((F.min(signup) == F.max(signup)).alias("is_certain"))
    )
    flagged = join_skewed(
        duplicates, accounts, "customer_id", "subscription_id", "left"
    )
    return flagged.fillna({"is_certain": True})


def winback_gaps(billing: DataFrame) -> DataFrame:
    """Return win-back counts and median days to reactivation per cancellation month.

    The median is exact. It keeps one counter per distinct gap, so memory use is bounded by the
    number of days in the date range.
    """
    daily_events = (
        billing.filter(status_is(CANCELLED, REACTIVATED))
        .groupBy("customer_id", "start_date")
        .agg(
            count_if(status_is(CANCELLED)).alias("cancelled"),
            bool_or(status_is(REACTIVATED)).alias("returned"),
        )
    )
    return (
        customer_timelines(daily_events)
        .withColumn("gap", _days_until_next(col("returned")))
        .filter(col("cancelled") > 0)
        .groupBy(month_start("start_date").alias("cancel_month"))
        .agg(
            expr("sum(cancelled) AS cancellations"),
            expr("sum(if(gap IS NULL, 0, cancelled)) AS won_back"),
            expr(f"sum(if(gap <= {FOLLOW_UP_DAYS}, cancelled, 0)) AS won_back_90d"),
            expr("percentile(gap, 0.5, cancelled) AS median_gap_days"),
        )
    )


def churn_after_plan_change(movements: DataFrame) -> DataFrame:
    """Compute the 90-day churn rate following each movement type and plan.

    Movements in the last 90 days are excluded because their outcome is not yet known.
    """
    cutoff_date = movements.agg(date_sub(F.max("start_date"), FOLLOW_UP_DAYS)).scalar()
    churn_count = F.sum(when(col("gap") <= FOLLOW_UP_DAYS, col("count")).otherwise(0))
    return (
        movements.filter(~type_is(UNCHANGED))
        .groupBy("customer_id", "start_date", "mrr_type", "plan_name")
        .count()
        .transform(customer_timelines)
        .withColumn("gap", _days_until_next(type_is(CHURN)))
        .filter(~type_is(CHURN) & (col("start_date") <= cutoff_date))
        .groupBy("mrr_type", "plan_name")
        .agg(F.sum("count").alias("events"), churn_count.alias("followed_by_churn"))
        .withColumn("churn_90d_pct", percent("followed_by_churn", "events", 1))
    )


def _days_until_next(condition: Column) -> Column:
    """Return days to the customer's next strictly later date matching ``condition``, or null."""
    # Sorting descending gives an expanding window frame, which Spark evaluates in linear time.
    descending_window = customer_window().orderBy(unix_date("start_date").desc())
    future_window = descending_window.rangeBetween(Window.unboundedPreceding, -1)
    return date_diff(
        F.min(when(condition, col("start_date"))).over(future_window), "start_date"
    )
