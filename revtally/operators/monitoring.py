"""Account monitors, maintained by the streaming jobs and also usable in batch on a static log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_diff,
    lit,
    pmod,
    struct,
    when,
    window,
)

from revtally.functions.billing import (
    delta_cents,
    has_known_status,
    is_billed,
    status_is,
    type_is,
)
from revtally.functions.money import from_cents, to_money, percent
from revtally.operators.hot_keys import broadcast_if_small
from revtally.operators.partitioning import repartition_by_size, estimate_num_partitions
from revtally.operators.series import (
    CUSTOMER_KEY,
    customer_timelines,
    preceding_window,
    customer_window,
)
from revtally.schemas import AMOUNT_TYPE
from revtally.vocabulary import CANCELLED, CHURN, CONTRACTION, LOSS_TYPES, UNCHANGED

# Minimum number of movements in a burst, and maximum gap in days between consecutive movements.
BURST_MIN_EVENTS = 3
BURST_MAX_GAP_DAYS = 30

# Maximum salt buckets per customer-day, since all of a customer's sessions later merge in one task.
_MAX_PARTS_PER_DAY = 32


def get_latest_customer_states(billing: DataFrame) -> DataFrame:
    """Return each customer's latest event with a known status, by date and id, and event counts."""
    is_cancelled = status_is(CANCELLED)
    event = struct(
        "start_date",
        "subscription_id",
        "plan_name",
        "mrr_amount",
        is_cancelled.alias("cancelled"),
    )
    return (
        billing.filter(has_known_status())
        .groupBy("customer_id")
        .agg(
            F.max(event).alias("last"),
            count("*").alias("events"),
            count_if(is_cancelled).alias("cancellations"),
        )
        .selectExpr(
            "customer_id",
            "last.subscription_id AS last_event_id",
            "last.start_date AS last_date",
            "last.plan_name",
            "NOT last.cancelled AS is_active",
            f"CAST(if(last.cancelled, 0, last.mrr_amount) AS {AMOUNT_TYPE.simpleString()}) current_mrr",
            "events",
            "cancellations",
        )
    )


def compute_rolling_losses(movements: DataFrame) -> DataFrame:
    """Sum cancellations, downgrades and lost MRR per plan over 28-day windows starting Mondays."""
    # Windows are aligned to the Unix epoch, a Thursday, hence the offset of four days.
    sliding_window = window(
        col("start_date").cast("timestamp_ntz"), "28 days", "7 days", "4 days"
    )
    return (
        movements.filter(type_is(*LOSS_TYPES))
        .withColumn("window", sliding_window)
        .groupBy(col("window.start").cast("date").alias("window_start"), "plan_name")
        .agg(
            count_if(type_is(CHURN)).alias("cancellations"),
            count_if(type_is(CONTRACTION)).alias("downgrades"),
            from_cents(-F.sum(delta_cents())).alias("lost_mrr"),
        )
    )


def find_discounted_events(billing: DataFrame, prices: DataFrame) -> DataFrame:
    """Find events billed below their plan's list price."""
    shortfall = col("list_price") - col("mrr_amount")
    return (
        billing.filter(is_billed())
        .join(broadcast_if_small(prices), "plan_name")
        .filter(col("mrr_amount") < col("list_price"))
        .select(
            "subscription_id",
            "customer_id",
            "start_date",
            "plan_name",
            "mrr_amount",
            shortfall.alias("shortfall"),
            percent(shortfall, "list_price", 1).alias("discount_pct"),
        )
    )


def build_daily_sessions(movements: DataFrame) -> DataFrame:
    """Aggregate each customer's movements into single-day sessions for ``merge_sessions``.

    Map-side aggregation would hold every customer-day of a file split in memory, so movements are
    first repartitioned into bounded-size tasks. Large inputs are salted so that one customer's
    busy day cannot skew a task, which means a day may produce several sessions.
    """
    num_salts = min(estimate_num_partitions(movements), _MAX_PARTS_PER_DAY)
    key_cols = ("customer_id", "first_date", "part")
    changes = movements.filter(~type_is(UNCHANGED)).select(
        "customer_id",
        col("start_date").alias("first_date"),
        pmod(F.hash("subscription_id"), lit(num_salts)).alias("part"),
        delta_cents().alias("cents"),
        type_is(CHURN).alias("is_churn"),
    )
    return (
        repartition_by_size(changes, *key_cols)
        .groupBy(*key_cols)
        .agg(
            col("first_date").alias("last_date"),
            count("*").alias("events"),
            from_cents(F.sum("cents")).alias("net_change"),
            bool_or("is_churn").alias("has_churn"),
        )
        .drop("part")
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge a customer's sessions that overlap or are at most ``BURST_MAX_GAP_DAYS`` apart."""
    # Sessions that start on the same day need no tiebreaker because they are always merged.
    max_previous_end = F.max("last_date").over(
        preceding_window("first_date", by=CUSTOMER_KEY)
    )
    is_within_gap = date_diff("first_date", max_previous_end) <= BURST_MAX_GAP_DAYS
    session_start = F.max(when(~col("continues"), col("first_date")))
    return (
        customer_timelines(sessions)
        .withColumn("continues", is_within_gap.eqNullSafe(True))
        .withColumn(
            "opened", session_start.over(customer_window().orderBy("first_date"))
        )
        .groupBy("customer_id", col("opened").alias("first_date"))
        .agg(
            F.max("last_date").alias("last_date"),
            F.sum("events").alias("events"),
            to_money(F.sum("net_change")).alias("net_change"),
            bool_or("has_churn").alias("has_churn"),
        )
    )
