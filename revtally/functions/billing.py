"""Rules for deriving an MRR movement from a billing event's status and amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from revtally.schemas import DELTA_TYPE
from revtally.vocabulary import (
    ACTIVE,
    CANCELLED,
    CHURN,
    CONTRACTION,
    EXPANSION,
    NEW,
    REACTIVATED,
    REACTIVATION,
    UNCHANGED,
)

# A ledger row's MRR delta in integer cents, or null if unknown.
DELTA_CENTS_SQL = "bigint(mrr_delta * 100)"

# Movement type of an active event, based only on its current and previous MRR.
_PRICE_MOVEMENT_SQL = f"""
    CASE WHEN previous_mrr IS NULL THEN '{NEW}'
         WHEN mrr_amount = previous_mrr THEN '{UNCHANGED}'
         ELSE if(mrr_amount > previous_mrr, '{EXPANSION}', '{CONTRACTION}') END"""


def status_is(*statuses: str) -> Column:
    """Match the status case-insensitively, without trimming: a padded status counts as unknown."""
    return F.expr(_in_list_sql("lower(status)", statuses))


def type_is(*movement_types: str) -> Column:
    """Match the movement type of a staged row."""
    return F.expr(_in_list_sql("mrr_type", movement_types))


def is_billed() -> Column:
    """Return whether the event's status is active or reactivated."""
    return status_is(ACTIVE, REACTIVATED)


def has_known_status() -> Column:
    """Return whether the event has a recognized subscription status."""
    return status_is(ACTIVE, CANCELLED, REACTIVATED)


def is_no_op() -> Column:
    """Return whether the event is a same-price renewal, which is excluded from the ledger."""
    return F.expr(f"mrr_amount <=> previous_mrr AND lower(status) = '{ACTIVE}'")


def event_kind() -> Column:
    """Return the price movement type for active events, otherwise the lowercased status."""
    return F.expr(
        _status_case_sql({ACTIVE: _PRICE_MOVEMENT_SQL}, otherwise="lower(status)")
    )


def movement_type() -> Column:
    """Return the ledger's ``mrr_type`` for a billing event."""
    type_by_status = {
        ACTIVE: _PRICE_MOVEMENT_SQL,
        CANCELLED: f"'{CHURN}'",
        REACTIVATED: f"'{REACTIVATION}'",
    }
    return F.expr(_status_case_sql(type_by_status, otherwise=f"'{UNCHANGED}'"))


def movement_delta() -> Column:
    """Return the signed MRR delta, or null for a cancellation with no ``previous_mrr``."""
    delta_by_status = {
        ACTIVE: "coalesce(mrr_amount - previous_mrr, mrr_amount)",
        CANCELLED: "-previous_mrr",
        REACTIVATED: "mrr_amount",
    }
    return F.expr(
        f"CAST({_status_case_sql(delta_by_status, otherwise='0.00')} AS {DELTA_TYPE.simpleString()})"
    )


def delta_cents() -> Column:
    """Return a ledger row's MRR delta in cents, treating null as 0."""
    return F.expr(f"coalesce({DELTA_CENTS_SQL}, 0)")


def event_count(ledger: DataFrame) -> Column:
    """Return the number of movements per row: ``events`` in a pre-aggregated ledger, otherwise 1."""
    return col("events") if "events" in ledger.columns else lit(1)


def sum_by_movement_types(*movement_types: str, amount: str = "mrr_delta") -> Column:
    """Sum ``amount`` over rows of the given movement types; other rows contribute 0."""
    return F.expr(f"sum(if({_in_list_sql('mrr_type', movement_types)}, {amount}, 0))")


def customer_id_if_type(*movement_types: str) -> Column:
    """Return ``customer_id`` for rows of the given movement types, otherwise null."""
    return F.expr(f"if({_in_list_sql('mrr_type', movement_types)}, customer_id, NULL)")


def _in_list_sql(expr: str, values: tuple[str, ...]) -> str:
    return f"{expr} IN ({', '.join(map(repr, values))})"


def _status_case_sql(expr_by_status: dict[str, str], otherwise: str) -> str:
    when_clauses = " ".join(
        f"WHEN '{status}' THEN {expr}" for status, expr in expr_by_status.items()
    )
    return f"CASE lower(status) {when_clauses} ELSE {otherwise} END"
