"""Ledger pre-aggregates (digests) that serve several reports without rescanning the ledger.

A digest uses the ledger's column names, so report operators accept it in place of the ledger. Each
row aggregates ``events`` movements: amounts are summed, and columns that no report needs for that
movement type are null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from revtally.functions.billing import event_count, is_billed, type_is
from revtally.operators.insights import PLAN_BY_PRICE
from revtally.vocabulary import ACTIVE, CHURN, EXPANSION, NEW


def aggregate_by_customer(ledger: DataFrame) -> DataFrame:
    """Aggregate signups and cancellations by customer and day, and other movements by month."""
    extra_group_columns = (
        _null_unless_type(name, NEW, CHURN) for name in ("customer_id", "start_date")
    )
    return _aggregate_ledger(ledger, *extra_group_columns)


def aggregate_by_month(ledger: DataFrame) -> DataFrame:
    """Aggregate all movements by month, for reports that don't count customers.

    The input can be the ledger or an existing digest.
    """
    return _aggregate_ledger(ledger)


def _null_unless_type(column_name: str, *movement_types: str) -> Column:
    return when(type_is(*movement_types), col(column_name)).alias(column_name)


def _aggregate_ledger(ledger: DataFrame, *extra_group_columns: Column) -> DataFrame:
    is_expansion_from_list_price = type_is(EXPANSION) & col("previous_mrr").isin(
        *PLAN_BY_PRICE
    )
    return (
        ledger.groupBy(
            "event_month",
            "data_source",
            "mrr_type",
            *extra_group_columns,
            _null_unless_type("plan_name", NEW, EXPANSION),
            when(is_expansion_from_list_price, col("previous_mrr")).alias(
                "previous_mrr"
            ),
            when(is_billed(), ACTIVE).alias("status"),
            isnull("end_date").alias("is_open"),
            isnull("mrr_delta").alias("is_unknown"),
        )
        .agg(
            F.sum(event_count(ledger)).alias("events"),
            F.max("end_date").alias("end_date"),
            F.sum("mrr_amount").alias("mrr_amount"),
            F.sum("mrr_delta").alias("mrr_delta"),
        )
        .drop("is_open", "is_unknown")
    )
