"""SCD Type 2 history of customer snapshot extracts, and the MRR movements derived from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, lag, lead, row_number, struct, when

from revtally.functions.snapshot import is_paying, normalized_equals
from revtally.operators.constraints import first_violation, build_row_rules
from revtally.operators.hot_keys import latest
from revtally.operators.series import (
    CUSTOMER_KEY,
    customer_timelines,
    preceding_window,
    customer_window,
)
from revtally.schemas import AMOUNT_TYPE, CUSTOMER_SNAPSHOT
from revtally.vocabulary import CHURN, CONTRACTION, EXPANSION, NEW, REACTIVATION

# Columns that order a customer's versions; greater values are newer.
VERSION = ("extracted_on", "update_id")

# A change in any of these columns creates a new version in the history.
TRACKED_COLUMNS = ("contract", "monthly_charges", "churn")


def update_rejection_reason() -> Column:
    """Return the first validation rule that an update violates, or null if it is valid."""
    return first_violation(build_row_rules(CUSTOMER_SNAPSHOT.fields))


def get_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that pass validation, including duplicates."""
    return updates.filter(update_rejection_reason().isNull())


def get_invalid_updates(updates: DataFrame) -> DataFrame:
    """Return the deduplicated invalid updates, each with its rejection ``reason``."""
    return (
        updates.withColumn("reason", update_rejection_reason())
        .filter("reason IS NOT NULL")
        .distinct()
    )


def snapshot_history(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per version of a customer's tracked columns, effective from its extract date.

    ``valid_from`` is null for the undated initial snapshot. ``valid_to`` is exclusive, and null for
    the current version. If an extract has several updates for a customer, the last received is used.
    """
    version_window = customer_window().orderBy("valid_from")
    return _build_versions(snapshot, updates).select(
        "customer_id",
        row_number().over(version_window).alias("version_no"),
        *TRACKED_COLUMNS,
        "valid_from",
        lead("valid_from").over(version_window).alias("valid_to"),
    )


def derive_change_movements(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Derive the MRR movements between consecutive versions of ``snapshot_history``."""
    version_window = customer_window().orderBy("valid_from")
    billed_mrr = when(
        is_paying() & ~normalized_equals("churn"), col("monthly_charges")
    ).otherwise(0)
    current_mrr = col("mrr_amount")
    previous_mrr = col("previous_mrr")
    movement_type = (
        when(current_mrr == 0, CHURN)
        .when(previous_mrr == 0, when(col("was_charged"), REACTIVATION).otherwise(NEW))
        .when(current_mrr > previous_mrr, EXPANSION)
        .otherwise(CONTRACTION)
    )
    return (
        _build_versions(snapshot, updates)
        .withColumn("mrr_amount", billed_mrr.cast(AMOUNT_TYPE))
        .withColumns(
            {
                "previous_mrr": lag("mrr_amount", default=0).over(version_window),
                "was_charged": bool_or(is_paying()).over(
                    preceding_window("valid_from", by=CUSTOMER_KEY)
                ),
            }
        )
        .filter(col("valid_from").isNotNull() & (current_mrr != previous_mrr))
        .select(
            "customer_id",
            col("valid_from").alias("extracted_on"),
            movement_type.alias("mrr_type"),
            "mrr_amount",
            "previous_mrr",
            (current_mrr - previous_mrr).alias("mrr_delta"),
        )
    )


def _build_versions(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Build customer timelines, dropping rows whose tracked columns match the previous row."""
    latest_updates = latest(
        get_valid_updates(updates).select("customer_id", *VERSION, *TRACKED_COLUMNS),
        key=["customer_id", "extracted_on"],
        order=["update_id"],
    )
    states = snapshot.select("customer_id", *TRACKED_COLUMNS).unionByName(
        latest_updates.withColumnRenamed("extracted_on", "valid_from"),
        allowMissingColumns=True,
    )
    state = struct(*TRACKED_COLUMNS)
    is_unchanged = state.eqNullSafe(
        lag(state).over(customer_window().orderBy("valid_from"))
    )
    return (
        customer_timelines(states)
        .withColumn("repeats", is_unchanged)
        .filter("NOT repeats")
    )
