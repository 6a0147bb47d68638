"""Data profiling metrics for tables before and after loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    struct,
    zeroifnull,
)

from revtally.functions.billing import event_count, event_kind
from revtally.functions.dates import month_start
from revtally.functions.money import from_cents, to_cents
from revtally.vocabulary import (
    BILLING_SOURCE,
    CHURN,
    CONTRACTION,
    EXPANSION,
    NEW,
    REACTIVATION,
    SNAPSHOT_SOURCE,
)

# Profile metrics in report order, each mapped to the SQL predicate for the ledger rows it counts.
PROFILE_METRICS = {
    "total_events": "true",
    "telco_events": f"data_source = '{SNAPSHOT_SOURCE}'",
    "stripe_events": f"data_source = '{BILLING_SOURCE}'",
    "new_subs": f"mrr_type = '{NEW}'",
    "expansions": f"mrr_type = '{EXPANSION}'",
    "contractions": f"mrr_type = '{CONTRACTION}'",
    "churns": f"mrr_type = '{CHURN}'",
    "reactivations": f"mrr_type = '{REACTIVATION}'",
    "null_mrr_deltas": "mrr_delta IS NULL",
}


def ledger_census(ledger: DataFrame) -> DataFrame:
    """Return one row per profile metric, including zero counts, in a single ledger scan."""
    counts = (
        expr(f"coalesce(sum(if({predicate}, events, 0)), 0) AS {metric}")
        for metric, predicate in PROFILE_METRICS.items()
    )
    totals = ledger.withColumn("events", event_count(ledger)).agg(*counts)
    return totals.unpivot([], list(PROFILE_METRICS), "metric", "value")


def profile_by_month(events: DataFrame, table_name: str) -> DataFrame:
    """Return the row count, distinct event ID count and total amount per ``start_date`` month."""
    month = month_start("start_date").alias("event_month")
    return events.groupBy(lit(table_name).alias("table_name"), month).agg(
        count("*").alias("stored_rows"),
        count_distinct("subscription_id").alias("event_ids"),
        from_cents(zeroifnull(F.sum(to_cents("mrr_amount")))).alias("total_amount"),
    )


def count_signups(events: DataFrame) -> DataFrame:
    """Return a single row with the number of staged signups."""
    signups = events.filter(col("mrr_type") == NEW)
    return signups.agg(lit("NEW rows").alias("event_type"), count("*").alias("total"))


def count_events_by_type(events: DataFrame) -> DataFrame:
    """Count staged rows per movement type."""
    return events.groupBy("mrr_type").agg(count("*").alias("total"))


def load_counts(events: DataFrame) -> DataFrame:
    """Union ``count_signups`` and ``count_events_by_type``, labeled by ``load_check``."""
    signup_counts = count_signups(events).select(
        lit("after_signups").alias("load_check"), "*"
    )
    return signup_counts.union(
        count_events_by_type(events).select(lit("after_churns"), "*")
    )


def billing_event_profile(billing: DataFrame) -> DataFrame:
    """Count raw events per kind, adding the log's overall counts and date range to each row.

    Active events are classified by price change and all others by status. The two aggregations
    read different columns, so no column is scanned twice.
    """
    overall_stats = billing.agg(
        struct(
            count("*").alias("total_events"),
            count_distinct("customer_id").alias("unique_customers"),
            F.min("start_date").alias("first_date"),
            F.max("start_date").alias("last_date"),
        )
    )
    return (
        billing.groupBy(event_kind().alias("kind"))
        .agg(count("*").alias("events"))
        .withColumn("whole_log", overall_stats.scalar())
        .select("kind", "events", "whole_log.*")
        .orderBy("kind")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return null, blank, padded and distinct counts and the mode of each column, cast to string."""
    string_values = df.selectExpr(*(f"CAST(`{name}` AS string)" for name in df.columns))
    frequencies = (
        string_values.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("n"))
    )
    # Placeholder rows ensure every column is reported even when the table is empty.
    placeholder_rows = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)), lit(None), lit(0)
    )
    return (
        frequencies.union(placeholder_rows)
        .groupBy("column_name")
        .agg(
            expr("sum(if(value IS NULL, n, 0)) AS null_values"),
            expr("sum(if(trim(value) = '', n, 0)) AS blank_values"),
            expr("sum(if(trim(value) NOT IN ('', value), n, 0)) AS padded_values"),
            expr("count(value) AS distinct_values"),
            expr("min(if(value IS NULL, NULL, struct(-n, value))).value AS top_value"),
            expr("max(if(value IS NULL, 0, n)) AS top_value_rows"),
        )
    )
