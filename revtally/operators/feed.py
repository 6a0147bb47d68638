"""Validation and deduplication of the billing change feed, and the MRR restatements it causes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    lead,
    lit,
    unix_date,
    when,
)

from revtally.functions.billing import (
    delta_cents,
    is_no_op,
    movement_delta,
    movement_type,
)
from revtally.functions.dates import month_start, utc_date
from revtally.functions.money import from_cents, to_money, sum_money
from revtally.operators.constraints import first_violation, build_row_rules
from revtally.operators.hot_keys import latest
from revtally.operators.series import fill_gaps, cumulative_window
from revtally.operators.staging import classify_billing_events
from revtally.schemas import BILLING_EVENTS

# Sort key for the versions of an event; the greatest value is the latest version.
VERSION_COLUMNS = ("sent_at", "delivery_id")

_KEY = BILLING_EVENTS.key

# Days from the Unix epoch to the first Monday.
_EPOCH_MONDAY_OFFSET = 4


def delivery_rejection_reason() -> Column:
    """Return a delivery's rejection reason, or null if valid. Deletes only need a valid event ID."""
    key_rules = build_row_rules(
        field for field in BILLING_EVENTS.fields if field.name == _KEY
    )
    return when(col("is_delete"), first_violation(key_rules)).otherwise(
        first_violation(build_row_rules(BILLING_EVENTS.fields))
    )


def get_valid_deliveries(feed: DataFrame) -> DataFrame:
    """Return the deliveries that pass validation, including duplicates."""
    return feed.filter(delivery_rejection_reason().isNull())


def get_invalid_deliveries(feed: DataFrame) -> DataFrame:
    """Return the distinct invalid deliveries with their rejection ``reason``."""
    return (
        feed.withColumn("reason", delivery_rejection_reason())
        .filter("reason IS NOT NULL")
        .distinct()
    )


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the latest valid delivery for each event."""
    return latest(get_valid_deliveries(feed), [_KEY], VERSION_COLUMNS)


def extract_billing_events(deliveries: DataFrame) -> DataFrame:
    """Extract the billing events from deliveries, skipping deletes."""
    return deliveries.filter(~col("is_delete")).select(*BILLING_EVENTS.columns)


def build_journal_entries(feed: DataFrame) -> DataFrame:
    """Return the distinct valid deliveries with their MRR movements.

    Deletes and no-ops have no movement but are retained because they may retract an earlier one.
    """
    has_movement = ~col("is_delete") & ~is_no_op()
    entries_df = get_valid_deliveries(feed).select(
        "delivery_id",
        "sent_at",
        "is_delete",
        "subscription_id",
        "customer_id",
        when(has_movement, month_start("start_date")).alias("event_month"),
        when(has_movement, movement_type()).alias("mrr_type"),
        when(has_movement, movement_delta()).alias("mrr_delta"),
    )
    return entries_df.distinct()


def waterfall_restatement(billing: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare event counts and MRR before and after applying the feed, by month and movement type.

    Only groups that changed are returned. The billing log is scanned once: every row counts toward
    the before totals, and rows unaffected by the feed also count toward the after totals.
    """
    latest_df = get_latest_deliveries(feed)
    existing_df = billing.join(
        latest_df.select(_KEY, "is_delete"), _KEY, "left"
    ).withColumns({"before": lit(True), "after": col("is_delete").isNull()})
    upserts_df = extract_billing_events(latest_df).selectExpr(
        "*", "false AS before", "true AS after"
    )
    return (
        classify_billing_events(existing_df.drop("is_delete").unionByName(upserts_df))
        .groupBy("event_month", "mrr_type")
        .agg(
            count_if("before").alias("events_before"),
            count_if("after").alias("events_after"),
            sum_money(when(col("before"), col("mrr_delta"))).alias("mrr_before"),
            sum_money(when(col("after"), col("mrr_delta"))).alias("mrr_after"),
        )
        .filter("events_before != events_after OR mrr_before != mrr_after")
        .withColumn("restated_mrr", to_money(col("mrr_after") - col("mrr_before")))
    )


def mrr_as_reported(billing: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute the monthly MRR series as of the Monday after each UTC week with deliveries.

    To avoid merging the log once per week, each event version contributes a positive delta in the
    week it arrives and an offsetting delta in the week it is superseded. A running sum over the
    weeks then gives the point-in-time values.
    """
    feed = feed.withColumn("week", _week_index(utc_date("sent_at")))
    weeks_df = feed.select("week").distinct()
    first_week, last_week = (
        feed.agg(agg_fn("week")).scalar() for agg_fn in (F.min, F.max)
    )

    valid_df = get_valid_deliveries(feed)
    weekly_latest_df = latest(valid_df, [_KEY, "week"], VERSION_COLUMNS).withColumn(
        "superseded", lead("week").over(Window.partitionBy(_KEY).orderBy("week"))
    )
    first_delivery_df = valid_df.groupBy(_KEY).agg(F.min("week").alias("superseded"))
    versions_df = billing.join(first_delivery_df, _KEY, "left").unionByName(
        weekly_latest_df.filter(~col("is_delete")), allowMissingColumns=True
    )
    deltas_df = (
        classify_billing_events(versions_df)
        .groupBy("event_month", "week", "superseded")
        .agg(count("*").alias("n"), F.sum(delta_cents()).alias("sum"))
        .withColumn("arrived", coalesce("week", first_week))
        .selectExpr(
            "event_month",
            "stack(2, arrived, n, sum, superseded, -n, -sum) AS (week, events, cents)",
        )
        .filter(col("week").isNotNull())
        .groupBy("event_month", "week")
        .agg(F.sum("events").alias("events"), F.sum("cents").alias("cents"))
    )
    week_window = cumulative_window("week", by=["event_month"])
    month_window = cumulative_window("event_month", by=["week"])
    return (
        fill_gaps(deltas_df, "week", by=["event_month"], through=last_week)
        .withColumns(
            {name: F.sum(name).over(week_window) for name in ("events", "cents")}
        )
        .filter(col("events") > 0)
        .join(weeks_df, "week", "left_semi")
        .select(
            date_from_unix_date((col("week") + 1) * 7 + _EPOCH_MONDAY_OFFSET).alias(
                "report_date"
            ),
            "event_month",
            "events",
            from_cents("cents").alias("net_new_mrr"),
            from_cents(F.sum("cents").over(month_window)).alias("cumulative_mrr"),
        )
    )


def _week_index(day: Column) -> Column:
    """Return the index of the Monday-to-Sunday week that contains ``day``."""
    return floor((unix_date(day) - _EPOCH_MONDAY_OFFSET) / 7).cast("int")
