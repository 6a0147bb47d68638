"""Customer rankings that avoid sorting an entire month or year in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    row_number,
    sequence,
    when,
    year,
)

from revtally.functions.billing import delta_cents
from revtally.functions.money import from_cents, percent
from revtally.operators.balances import compute_balance_spans
from revtally.operators.series import cumulative_window

NUM_BANDS = 100

# Bucket width in cents for ranking distinct balances, which bounds the rows per bucket. The bucket
# count also stays small: k non-empty buckets require a total balance above k * k / 2 widths.
_BUCKET_CENTS = 1 << 16


def top_mrr_movers(ledger: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top customers by net MRR gain and loss, with their share of the total.

    Spark applies the limit on ``place`` within each task before shuffling by month, and the totals
    reuse the shuffle by customer.
    """
    group_keys = ["event_month", "direction"]
    net_changes = (
        ledger.groupBy("event_month", "customer_id")
        .agg(F.sum(delta_cents()).alias("cents"))
        .filter(col("cents") != 0)
        .withColumn("direction", when(col("cents") > 0, "gain").otherwise("loss"))
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.abs("cents").desc(), "customer_id"
    )
    ranked = net_changes.withColumn("place", row_number().over(rank_window))
    totals = net_changes.groupBy(*group_keys).agg(F.sum("cents").alias("all_cents"))
    return (
        ranked.filter(col("place") <= top_n)
        .join(totals, group_keys)
        .select(
            *group_keys,
            "place",
            "customer_id",
            from_cents("cents").alias("net_change"),
            percent("cents", "all_cents", 2).alias("share_pct"),
        )
    )


def revenue_concentration(ledger: DataFrame) -> DataFrame:
    """Split each year-end's paying customers into 100 percentile bands by descending balance.

    Customers with tied balances are grouped into one range of consecutive ranks, which is then
    allocated across the bands it overlaps.
    """
    balance_counts = (
        compute_balance_spans(ledger, year("event_month"))
        .filter(col("closing") > 0)
        .select(explode(sequence("period", "through")).alias("mrr_year"), "closing")
        .groupBy("mrr_year", "closing")
        .agg(count("*").alias("tied"))
    )

    def band_sql(rank: str) -> str:
        return f"CAST((({rank}) * {NUM_BANDS} + payers - 1) div payers AS int)"

    bands = expr(
        f"sequence({band_sql('last_rank - tied + 1')}, {band_sql('last_rank')})"
    )
    customers_in_band = expr(
        f"least(last_rank, band * payers div {NUM_BANDS})"
        f" - greatest(last_rank - tied, (band - 1) * payers div {NUM_BANDS})"
    )
    band_totals = (
        _add_rank_ranges(balance_counts)
        .withColumn("band", explode(bands))
        .filter(customers_in_band > 0)
        .groupBy("mrr_year", "band")
        .agg(
            F.sum(customers_in_band).alias("customers"),
            from_cents(F.sum(customers_in_band * col("closing"))).alias("band_mrr"),
        )
    )
    cumulative_mrr = F.sum("band_mrr").over(cumulative_window("band", by=["mrr_year"]))
    total_mrr = F.sum("band_mrr").over(Window.partitionBy("mrr_year"))
    return band_totals.withColumn(
        "cumulative_share_pct", percent(cumulative_mrr, total_mrr, 2)
    )


def _add_rank_ranges(balance_counts: DataFrame) -> DataFrame:
    """Add each balance's ``last_rank`` and the year's ``payers`` using a two-level prefix sum."""
    bucket_keys = ["mrr_year", "bucket"]
    # A nullable join key would add a filter to only one side, so the input would be computed twice.
    balance_counts = balance_counts.withColumn(
        "bucket", expr(f"coalesce(closing div {_BUCKET_CENTS}, 0)")
    )
    cumulative_size = F.sum("size").over(
        cumulative_window(desc("bucket"), by=["mrr_year"])
    )
    offsets = (
        balance_counts.groupBy(*bucket_keys)
        .agg(F.sum("tied").alias("size"))
        .select(
            *bucket_keys,
            (cumulative_size - col("size")).alias("ahead"),
            F.sum("size").over(Window.partitionBy("mrr_year")).alias("payers"),
        )
    )
    rank_in_bucket = F.sum("tied").over(
        cumulative_window(desc("closing"), by=bucket_keys)
    )
    return balance_counts.join(offsets, bucket_keys).withColumn(
        "last_rank", col("ahead") + rank_in_bucket
    )
