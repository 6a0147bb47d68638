"""Churn analysis by the contract and attributes in the customer snapshot."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    lower,
    nullif,
    size,
    struct,
    when,
)

from revtally.functions.money import from_cents, mean, percent, ratio, to_cents
from revtally.functions.snapshot import normalize_text, is_paying, normalized_equals
from revtally.schemas import SNAPSHOT_ATTRIBUTES
from revtally.sources.workspace import materialize

# The attributes whose combinations are searched for high churn.
SEGMENT_ATTRIBUTES = (
    "contract",
    "dependents",
    "internet_service",
    "online_security",
    "paperless_billing",
    "partner",
    "payment_method",
    "senior_citizen",
    "tech_support",
)

# Expanding an attribute can double the row count, so re-aggregate after this many attributes.
_ATTRIBUTES_PER_MERGE = 3


def contract_churn(snapshot: DataFrame) -> DataFrame:
    """Summarize churn, charges and tenure of paying customers per contract, highest churn first.

    Values are not trimmed, so malformed contract values appear as separate rows.
    """
    churned_count = count_if(lower("churn") == "yes")
    return (
        snapshot.filter(is_paying())
        .groupBy("contract")
        .agg(
            count("*").alias("total_customers"),
            churned_count.alias("churned"),
            percent(churned_count, count("*"), 1).alias("churn_rate_pct"),
            mean("monthly_charges", 2).alias("avg_monthly_charges"),
            mean("tenure", 1).alias("avg_tenure_months"),
        )
        .orderBy(desc("churn_rate_pct"), "contract")
    )


def churn_by_attribute(
    snapshot: DataFrame, attributes: Sequence[str] = SNAPSHOT_ATTRIBUTES
) -> DataFrame:
    """Compute churn for each value of each attribute, with its lift over the overall rate."""
    customers = snapshot.filter(is_paying()).select(
        normalized_equals("churn").alias("left"),
        to_cents("monthly_charges").alias("cents"),
        *(normalize_text(name).alias(name) for name in attributes),
    )
    return (
        customers.unpivot(
            ["left", "cents"], list(attributes), "attribute_name", "attribute_value"
        )
        .groupBy("attribute_name", "attribute_value")
        .agg(
            count("*").alias("customers"),
            count_if("left").alias("churned"),
            from_cents("sum(if(left, cents, 0))").alias("churned_mrr"),
        )
        .withColumn("overall", _overall_totals(customers, count("*"), count_if("left")))
        .withColumn("churn_rate_pct", percent("churned", "customers", 1))
        .withColumn("lift", ratio(*_lift_terms(), 2))
        .drop("overall")
    )


def high_churn_segments(
    snapshot: DataFrame,
    attributes: Sequence[str] = SEGMENT_ATTRIBUTES,
    min_support: Decimal = Decimal("0.01"),
    min_lift: Decimal = Decimal("1.5"),
) -> DataFrame:
    """Find all combinations of attribute values that meet the minimum support and churn lift.

    Customers with identical values are pre-aggregated. Values below ``min_support`` cannot appear
    in any result and are pruned, and combinations are expanded a few attributes at a time, so the
    size of the search does not grow with the number of customers.
    """
    attributes = sorted(attributes)

    def aggregate_segments(df: DataFrame) -> DataFrame:
        return df.groupBy(*attributes).agg(
            F.sum("customers").alias("customers"), F.sum("churned").alias("churned")
        )

    customers = snapshot.filter(is_paying()).select(
        *(_attribute_condition(name).alias(name) for name in attributes),
        lit(1).alias("customers"),
        normalized_equals("churn").cast("int").alias("churned"),
    )
    base_segments = materialize(aggregate_segments(customers))
    overall = _overall_totals(base_segments, F.sum("customers"), F.sum("churned"))
    has_min_support = col("customers") >= col("overall.customers") * min_support
    # Safe to collect: at most 1 / min_support values per attribute can meet the threshold.
    frequent_conditions = (
        base_segments.withColumn("condition", explode(array(*attributes)))
        .groupBy("condition")
        .agg(F.sum("customers").alias("customers"))
        .withColumn("overall", overall)
        .filter(has_min_support)
        .agg(collect_list("condition"))
        .first()[0]
    )
    segments = base_segments
    for num_expanded, name in enumerate(attributes, start=1):
        is_frequent = col(name).isin(
            [cond for cond in frequent_conditions if cond.startswith(f"{name}=")]
        )
        value_and_wildcard = when(is_frequent, expr(f"array({name}, NULL)"))
        segments = segments.withColumn(name, explode_outer(value_and_wildcard))
        if num_expanded % _ATTRIBUTES_PER_MERGE == 0 or num_expanded == len(attributes):
            segments = aggregate_segments(segments)

    observed, expected = _lift_terms()
    return (
        segments.withColumn("overall", overall)
        .filter(
            has_min_support & (col("churned") > 0) & (observed >= expected * min_lift)
        )
        .select(
            concat_ws(";", *attributes).alias("segment"),
            size(array_compact(array(*attributes))).alias("conditions"),
            "customers",
            "churned",
            percent("churned", "customers", 1).alias("churn_rate_pct"),
        )
        .filter(col("conditions") > 0)
    )


def _attribute_condition(name: str) -> Column:
    """Return 'column=value', or null if the value is null or empty."""
    return concat(lit(f"{name}="), nullif(normalize_text(name), lit("")))


def _overall_totals(
    df: DataFrame, customer_count: Column, churned_count: Column
) -> Column:
    """Return a scalar subquery with a struct of the total ``customers`` and ``churned`` counts."""
    return df.agg(
        struct(customer_count.alias("customers"), churned_count.alias("churned"))
    ).scalar()


def _lift_terms() -> tuple[Column, Column]:
    """Return the group and overall churn rates, cross-multiplied to whole numbers."""
    return (
        expr("CAST(churned AS decimal(18,0)) * overall.customers"),
        expr("CAST(customers AS decimal(18,0)) * overall.churned"),
    )
