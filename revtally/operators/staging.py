"""Staging: both sources become rows of one ledger. Every step is row by row, with no shuffle."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, lit, when

from revtally.functions.billing import is_no_op, movement_delta, movement_type
from revtally.functions.dates import date_literal, month_start
from revtally.functions.snapshot import normalize_text, is_paying, normalized_equals
from revtally.schemas import LEDGER
from revtally.settings import DEFAULTS, Settings
from revtally.vocabulary import (
    ACTIVE,
    BILLING_SOURCE,
    CANCELLED,
    CHURN,
    NEW,
    SNAPSHOT_SOURCE,
)

# How ledger ids and names are formed from a snapshot customer's id.
SNAPSHOT_CUSTOMER_PREFIX = "tel_"
_NAME_PREFIX = "Telco_"
_EVENT_PREFIX = "t_"
_SIGNUP_SUFFIX = "_m001"
_CANCELLATION_SUFFIX = "_churn"

# A derived cancellation date must fall within these years.
_FIRST_YEAR, _LAST_YEAR = 1900, 9999


def classify_billing_events(billing: DataFrame) -> DataFrame:
    """Drop no-ops and add each event's month, movement type, signed change and source.

    Other columns pass through, and the input may be a stream.
    """
    return billing.filter(~is_no_op()).withColumns(
        {
            "event_month": month_start("start_date"),
            "mrr_type": movement_type(),
            "mrr_delta": movement_delta(),
            "data_source": lit(BILLING_SOURCE),
        }
    )


def snapshot_new_events(
    snapshot: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """One signup on the anchor date for every paying customer."""
    return _to_ledger_rows(snapshot, lit(False), settings)


def snapshot_churn_events(
    snapshot: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """One cancellation, ``tenure`` months after the anchor, for every paying customer who left.

    Those whose tenure gives no date are left to ``undated_cancellations``.
    """
    leavers = snapshot.filter(
        normalized_equals("churn") & _has_valid_churn_date(settings.anchor)
    )
    return _to_ledger_rows(leavers, lit(True), settings)


def find_undated_cancellations(
    snapshot: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Paying customers who left but whose tenure gives no date, with the ``reason``."""
    has_date = _has_valid_churn_date(settings.anchor).eqNullSafe(True)
    undated = snapshot.filter(is_paying() & normalized_equals("churn") & ~has_date)
    reason = "if(tenure IS NULL, 'tenure: not_null', 'tenure: out_of_range') AS reason"
    return undated.selectExpr("customer_id", "tenure", "monthly_charges", reason)


def snapshot_events(snapshot: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The snapshot's signups and dated cancellations, from one scan."""
    has_left = normalized_equals("churn") & _has_valid_churn_date(settings.anchor)
    events = when(has_left, lit([False, True])).otherwise(lit([False]))
    return _to_ledger_rows(snapshot, explode(events), settings)


def build_ledger(
    billing: DataFrame, snapshot: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """All movements of both sources. Nothing is deduplicated; the data tests report repeats."""
    return classify_billing_events(billing).unionByName(
        snapshot_events(snapshot, settings)
    )


def _has_valid_churn_date(anchor: date) -> Column:
    earliest = (_FIRST_YEAR - anchor.year) * 12 + 1 - anchor.month
    furthest = (_LAST_YEAR - anchor.year) * 12 + 12 - anchor.month
    return expr(f"tenure >= {earliest} AND tenure <= {furthest}")


def _plan_from_contract(settings: Settings) -> Column:
    plans = settings.contract_plans.items()
    mapped = (
        when(normalize_text("contract") == name.strip(" ").lower(), plan)
        for name, plan in plans
    )
    return coalesce(*mapped, lit(settings.other_plan))


def _to_ledger_rows(
    snapshot: DataFrame, leaves: Column, settings: Settings
) -> DataFrame:
    """Each paying customer's cancellation where ``leaves`` is true, and else their signup."""
    # The months have their own guard, since a filter on the date may be evaluated ahead of others.
    months = when(_has_valid_churn_date(settings.anchor), col("tenure"))
    day = f"add_months({date_literal(settings.anchor)}, if(leaves, months, 0))"
    suffix = f"if(leaves, '{_CANCELLATION_SUFFIX}', '{_SIGNUP_SUFFIX}')"
    values = {
        "subscription_id": f"'{_EVENT_PREFIX}' || trim(customer_id) || {suffix}",
        "customer_id": f"'{SNAPSHOT_CUSTOMER_PREFIX}' || trim(customer_id)",
        "customer_name": f"'{_NAME_PREFIX}' || trim(customer_id)",
        "plan_name": "plan",
        "mrr_amount": "monthly_charges",
        "previous_mrr": "if(leaves, monthly_charges, NULL)",
        "status": f"if(leaves, '{CANCELLED}', '{ACTIVE}')",
        "start_date": day,
        "end_date": f"if(leaves, {day}, NULL)",
        "event_month": f"trunc({day}, 'month')",
        "mrr_type": f"if(leaves, '{CHURN}', '{NEW}')",
        "mrr_delta": "if(leaves, -monthly_charges, monthly_charges)",
        "data_source": repr(SNAPSHOT_SOURCE),
    }
    return (
        snapshot.filter(is_paying())
        .withColumns(
            {"plan": _plan_from_contract(settings), "months": months, "leaves": leaves}
        )
        .selectExpr(
            *(
                f"CAST({values[f.name]} AS {f.sql_type}) AS {f.name}"
                for f in LEDGER.fields
            )
        )
    )
