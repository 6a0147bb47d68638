"""Approximate distinct counts and quantiles, frequent values and stratified sampling."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    sha2,
    xxhash64,
)

from revtally.functions.billing import is_billed, type_is
from revtally.functions.dates import ALL_TIME, period_label
from revtally.functions.money import from_cents, to_cents
from revtally.schemas import DELTA_TYPE
from revtally.vocabulary import UNCHANGED

ALL_TYPES = "all"
PERCENTILES = (10, 25, 50, 75, 90, 99)

# 2 ** 14 registers take 16 KB and have a standard error of 0.8%.
_SKETCH_LOG2_REGISTERS = 14

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def build_customer_sketches(ledger: DataFrame) -> DataFrame:
    """Build an event count and a HyperLogLog sketch of customers per month and movement type."""
    # Sketches ignore empty strings, so hash the ID to a number first.
    sketch = hll_sketch_agg(xxhash64("customer_id"), _SKETCH_LOG2_REGISTERS)
    return ledger.groupBy("event_month", "mrr_type").agg(
        count("*").alias("events"), sketch.alias("customers")
    )


def estimate_customer_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct customers by month, year and all time, per type and across all types.

    Merges the sketches produced by ``build_customer_sketches``.
    """
    periods = array(
        *(period_label("event_month", grain) for grain in ("month", "year", ALL_TIME))
    )
    return (
        sketches_df.withColumn("period", explode(periods))
        .withColumn("mrr_type", explode(array("mrr_type", lit(ALL_TYPES))))
        .groupBy("period", "mrr_type")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def estimate_movement_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate percentiles of the absolute MRR delta per source and movement type."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = percentile_approx(
        F.abs(to_cents("mrr_delta")), probabilities, _QUANTILE_ACCURACY
    )
    return (
        ledger.filter(col("mrr_delta").isNotNull() & ~type_is(UNCHANGED))
        .groupBy("data_source", "mrr_type")
        .agg(count("*").alias("events"), quantiles.alias("sizes"))
        .select("*", posexplode("sizes").alias("place", "cents"))
        .select(
            "data_source",
            "mrr_type",
            get(lit(list(PERCENTILES)), "place").alias("percentile"),
            "events",
            from_cents("cents").cast(DELTA_TYPE).alias("approx_size"),
        )
    )


def find_frequent_price_points(
    billing: DataFrame, min_share: Decimal = Decimal("0.0005")
) -> DataFrame:
    """Return the (plan, amount) pairs that account for at least ``min_share`` of billed events.

    The counts are exact: prices have low cardinality, so partial aggregation already keeps each
    task's output small.
    """
    billed_df = billing.filter(is_billed() & col("plan_name").isNotNull())
    threshold = billed_df.agg(count("*") * min_share).scalar()
    counts_df = billed_df.groupBy("plan_name", "mrr_amount").agg(
        count("*").alias("events")
    )
    return counts_df.filter(col("events") >= threshold)


def audit_sample(movements: DataFrame, per_stratum: int = 20) -> DataFrame:
    """Draw a sample stratified by month and type, taking the IDs with the lowest SHA-256 hashes.

    The sample is reproducible without a seed. Spark applies the limit within each task before
    shuffling by stratum.
    """
    stratum_columns = ["event_month", "mrr_type"]
    hash_window = Window.partitionBy(*stratum_columns).orderBy(
        sha2("subscription_id", 256)
    )
    stratum_sizes_df = movements.groupBy(*stratum_columns).agg(
        count("*").alias("stratum_events")
    )
    return (
        movements.withColumn("draw", row_number().over(hash_window))
        .filter(col("draw") <= per_stratum)
        .join(stratum_sizes_df, stratum_columns)
        .select(
            "subscription_id",
            "customer_id",
            *stratum_columns,
            "mrr_delta",
            "stratum_events",
        )
        .withColumn("sampled_events", least("stratum_events", lit(per_stratum)))
    )
