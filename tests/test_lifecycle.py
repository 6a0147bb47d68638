"""Subscription lifecycle tests using short synthetic histories with hand-calculated results."""

from datetime import date, timedelta

import pytest

from revtally.operators import (
    balances,
    feed,
    lifecycle,
    plan_moves,
    span_revenue,
    survival,
)
from revtally.operators.staging import classify_billing_events
from revtally.schemas import BILLING_FEED
from tests.building import (
    make_delivery,
    make_event,
    make_dataframe,
    format_rows,
    format_sorted_rows,
    make_delete_delivery,
)


@pytest.fixture
def history(billing):
    """Return a signup, a renewal, a mistaken upgrade corrected that day to a discounted one, and churn."""
    return billing(
        make_event("1", "a", "2020-01-01", 99),
        make_event("2", "a", "2020-02-01", 99, 99),
        make_event("3", "a", "2020-02-20", 499, 99, plan="growth"),
        make_event("4", "a", "2020-02-20", 290, 99, plan="pro"),
        make_event("5", "a", "2020-03-05", 1, 290, "paused"),
        make_event("6", "a", "2020-04-16", 290, 290, "cancelled", "pro"),
    )


def test_spans_end_at_changes_and_cancellations(history):
    assert format_sorted_rows(lifecycle.subscription_spans(history)) == [
        "a 2020-01-01 2020-02-20 starter 99.00 change",
        "a 2020-02-20 2020-04-16 pro 290.00 churn",
    ]


def test_revenue_is_prorated_daily(history):
    revenue_df = span_revenue.prorated_revenue(history)
    assert format_sorted_rows(revenue_df.filter("earned_revenue > 0")) == [
        "2020-01-01 starter 99.00 99.00",
        "2020-02-01 pro 290.00 100.00",
        "2020-02-01 starter 0.00 64.86",
        "2020-03-01 pro 290.00 290.00",
        "2020-04-01 pro 0.00 145.00",
    ]


def test_discount_leakage_is_reported_while_discount_is_active(history, prices):
    leakage_df = span_revenue.discount_leakage(history, prices)
    assert format_sorted_rows(leakage_df.filter("discount_mrr > 0")) == [
        "2020-02-01 pro 1 1 299.00 9.00 3.01",
        "2020-03-01 pro 1 1 299.00 9.00 3.01",
    ]


def test_revenue_and_discounts_extend_to_last_event_month(billing, prices):
    billing_df = billing(
        make_event("1", "a", "2020-01-01", 90),
        make_event("2", "a", "2020-06-01", 90, 90),
    )
    assert (
        format_rows(span_revenue.prorated_revenue(billing_df), "earned_revenue")
        == ["90.00"] * 6
    )
    assert (
        format_rows(span_revenue.discount_leakage(billing_df, prices), "discount_mrr")
        == ["9.00"] * 6
    )


def test_duplicate_postings_report_ids_and_are_uncertain_for_resellers(billing):
    billing_df = billing(
        *(make_event(event_id, "a", "2020-01-01", 99) for event_id in "123"),
        make_event("4", "a", "2020-01-01", 299, 99),
        *(
            make_event(event_id, "no signup", "2020-02-01", 5, None, "cancelled")
            for event_id in "56"
        ),
        *(make_event(event_id, "reseller", "2020-01-01", 99) for event_id in "78"),
        make_event("9", "reseller", "2020-01-02", 99),
    )
    duplicates_df = lifecycle.find_duplicate_postings(
        classify_billing_events(billing_df)
    )
    assert format_sorted_rows(
        duplicates_df, "subscription_id", "first_id", "surplus_mrr", "is_certain"
    ) == [
        "2 1 99.00 True",
        "3 1 99.00 True",
        "6 5 0.00 True",
        "8 7 99.00 False",
    ]


def test_mrr_bridge_records_plan_change_on_both_plans(history):
    assert format_sorted_rows(plan_moves.plan_mrr_bridge(history)) == [
        "2020-01-01 starter 0.00 99.00 0.00 0.00 0.00 0.00 99.00",
        "2020-02-01 pro 0.00 0.00 290.00 0.00 0.00 0.00 290.00",
        "2020-02-01 starter 99.00 0.00 0.00 0.00 -99.00 0.00 0.00",
        "2020-03-01 pro 290.00 0.00 0.00 0.00 0.00 0.00 290.00",
        "2020-04-01 pro 290.00 0.00 0.00 0.00 0.00 -290.00 0.00",
    ]


def test_unchanged_month_counts_as_self_transition(history, prices):
    assert format_sorted_rows(plan_moves.plan_transition_matrix(history, prices)) == [
        "pro churned 1 0.5",
        "pro pro 1 0.5",
        "starter pro 1 1.0",
    ]


def test_same_day_correction_is_reported_as_chain_break(history):
    assert format_rows(lifecycle.find_chain_breaks(history)) == [
        "4 a 2020-02-20 amount_gap 3"
    ]


def test_survival_curves_right_censor_active_customers(history, billing):
    active_customers_df = billing(
        make_event("7", "b", "2020-03-20", 5), make_event("8", "c", "2020-01-16", 5)
    )
    curves_df = survival.signup_survival_curves(
        classify_billing_events(history.union(active_customers_df))
    )
    assert format_sorted_rows(curves_df) == ["2020 0 3 0 1.0", "2020 3 2 1 0.5"]


def test_only_strictly_later_events_within_ninety_days_count(billing):
    start_date = date(2020, 1, 1)
    events = [make_event("last", "z", "2021-01-01", 1)]
    for gap_days in (0, 1, 90, 91):
        churn_date = start_date + timedelta(gap_days)
        events += [
            make_event(f"{gap_days}a", str(gap_days), start_date, 5),
            make_event(f"{gap_days}b", str(gap_days), churn_date, 5, 5, "cancelled"),
            make_event(
                f"{gap_days}c",
                str(gap_days),
                churn_date + timedelta(gap_days),
                5,
                None,
                "reactivation",
            ),
        ]
    churn_rates_df = lifecycle.churn_after_plan_change(
        classify_billing_events(billing(*events))
    )
    assert format_sorted_rows(churn_rates_df) == [
        "new starter 4 2 50.0",
        "reactivation starter 4 0 0.0",
    ]
    assert format_sorted_rows(lifecycle.winback_gaps(billing(*events))) == [
        "2020-01-01 2 1 1 1.0",
        "2020-03-01 1 1 1 90.0",
        "2020-04-01 1 1 0 91.0",
    ]


@pytest.mark.parametrize(
    ("cancellations", "verdict"), [(8, "3.0 False"), (9, "3.5 True")]
)
def test_churn_spike_requires_z_score_above_three(
    billing, prices, cancellations, verdict
):
    # The first twelve counts have a mean of 2 and a standard deviation of 2.
    monthly_counts = [7, 5, 0, 1, 1, 1, 1, 1, 1, 2, 2, 2, cancellations]
    events = (
        make_event(
            f"{month}-{n}",
            "a",
            date(2020 + month // 12, month % 12 + 1, 9),
            5,
            5,
            "cancelled",
        )
        for month, count in enumerate(monthly_counts)
        for n in range(count)
    )
    spikes_df = plan_moves.churn_spike_months(billing(*events), prices)
    assert format_sorted_rows(spikes_df, "plan_name", "z_score", "is_spike") == [
        "growth - False",
        "pro - False",
        f"starter {verdict}",
    ]


def test_expansion_does_not_offset_churn_in_gross_retention(billing):
    events_df = billing(
        make_event("1", "grows", "2020-01-05", 100),
        make_event("2", "leaves", "2020-01-05", 100),
        make_event("3", "grows", "2020-06-05", 250, 100),
        make_event("4", "leaves", "2020-09-05", 100, 130, "cancelled"),
        make_event("5", "newcomer", "2021-01-05", 900),
    )
    retention_df = balances.compute_annual_revenue_retention(
        classify_billing_events(events_df)
    )
    assert format_rows(retention_df) == ["2021-01-01 2 200.00 250.00 100.00 125.0 50.0"]


def test_weekly_report_includes_only_deliveries_sent_before_monday(spark, billing):
    deliveries = [
        make_delivery(
            1, "2025-03-02 23:59:59.999999", make_event("e", "c", "2025-02-10", 20)
        ),
        make_delivery(2, "2025-03-03 00:00:00", make_event("e", "c", "2025-02-10", 30)),
        make_delete_delivery(3, "2025-03-18 12:00:00", "e"),
    ]
    billing_df = billing(
        make_event("e", "c", "2025-01-10", 10), make_event("f", "d", "2024-12-10", 1)
    )
    reported_df = feed.mrr_as_reported(
        billing_df, make_dataframe(spark, BILLING_FEED, deliveries)
    )
    assert format_sorted_rows(
        reported_df, "report_date", "event_month", "cumulative_mrr"
    ) == [
        "2025-03-03 2024-12-01 1.00",
        "2025-03-03 2025-02-01 21.00",
        "2025-03-10 2024-12-01 1.00",
        "2025-03-10 2025-02-01 31.00",
        "2025-03-24 2024-12-01 1.00",
    ]
