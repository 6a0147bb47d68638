"""Job tests on a small synthetic dataset, with expected rows calculated by hand."""

from hashlib import sha256

import pytest

from revtally.plans import (
    changes,
    customers,
    estimates,
    marts,
    quality,
    revenue,
    streams,
)
from tests.building import (
    PRICE_BOOK,
    make_customer,
    make_delivery,
    make_event,
    format_sorted_rows,
    make_delete_delivery,
    write_dataset,
)

# Month-end balances from January to May are 100 300 300 300 250 for a, and 50 0 0 40 40 for b.
# March has only a renewal, and c signs up and cancels on the same day, a Monday.
EVENTS = [
    make_event("1", "a", "2020-01-30", 100, customer_name="Alder"),
    make_event("2", "b", "2020-01-31", 50, customer_name="Birch"),
    make_event("3", "a", "2020-02-29", 300, 100, plan="pro"),
    make_event("4", "b", "2020-02-29", 50, 50, "cancelled"),
    make_event("5", "a", "2020-03-10", 300, 300, plan="pro"),
    make_event("6", "b", "2020-04-05", 40, None, "reactivation"),
    make_event("7", "a", "2020-05-03", 250, 300, plan="pro"),
    make_event("8", "c", "2020-05-04", 99, 99, "cancelled"),
    make_event("9", "c", "2020-05-04", 99, customer_name=" ALDER "),
]

# A duplicated correction just before midnight, an upsert with no changes, and two no-op deletes.
FEED = [
    *[make_delivery(1, "2020-05-31 23:59:59", EVENTS[5] | {"start_date": "2020-06-01"})]
    * 2,
    make_delivery(2, "2020-06-01 00:00:00", EVENTS[0]),
    make_delete_delivery(3, "2020-06-01 12:00:00", "unknown"),
    make_delete_delivery(4, "2020-06-02 12:00:00", None),
]

# Two of the six paying customers have churned.
CUSTOMERS = [
    make_customer("p", 1, 10, "Yes", partner="Yes"),
    make_customer("q", 1, 20, "No", " month-to-month"),
    make_customer("r", 3, 30, " YES"),
    make_customer("s", 0, 40, None, None),
    make_customer("t", None, 50, "No", ""),
    make_customer("u", 2, 0, "Yes", "One year"),
    make_customer("v", 2, 60, "No", "One year", partner="yes"),
]


@pytest.fixture
def on_log(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, billing_events=EVENTS, billing_feed=FEED, plan_prices=PRICE_BOOK
    )
    return lambda job: job(spark, data_dir)


@pytest.fixture
def on_snapshot(spark, tmp_path):
    data_dir = write_dataset(tmp_path, customer_snapshot=CUSTOMERS)
    return lambda job: job(spark, data_dir)


def test_daily_mrr_rolling_sum_covers_thirty_days(on_log):
    daily_rows = format_sorted_rows(on_log(revenue.daily_mrr))
    assert daily_rows[29:32] == [
        "2020-02-28 0.00 150.00 150.00 2",
        "2020-02-29 150.00 300.00 200.00 1",
        "2020-03-01 0.00 300.00 150.00 1",
    ]
    assert daily_rows[95:] == ["2020-05-04 0.00 290.00 -10.00 2"]


def test_paying_base_reconciles_opening_and_closing_counts_each_month(on_log):
    assert format_sorted_rows(on_log(revenue.paying_base_churn)) == [
        "2020-01-01 0 2 0 2 - 75.00",
        "2020-02-01 2 0 1 1 50.00 300.00",
        "2020-03-01 1 0 0 1 0.00 300.00",
        "2020-04-01 1 1 0 2 0.00 170.00",
        "2020-05-01 2 0 0 2 0.00 145.00",
    ]


def test_cohort_retention_handles_reactivations_and_non_paying_cohorts(on_log):
    assert format_sorted_rows(on_log(revenue.paying_cohort_retention)) == [
        "2020-01-01 0 2 2 150.00 100.0 100.0",
        "2020-01-01 1 2 1 300.00 50.0 200.0",
        "2020-01-01 2 2 1 300.00 50.0 200.0",
        "2020-01-01 3 2 2 340.00 100.0 226.7",
        "2020-01-01 4 2 2 290.00 100.0 193.3",
        "2020-05-01 0 1 0 0.00 0.0 -",
    ]


def test_offsetting_movements_yield_zero_lifetime_revenue(on_log):
    assert format_sorted_rows(on_log(revenue.customer_lifetime_revenue)) == [
        "a 2020-01-01 0 5 1250.00 300.00 250.00",
        "b 2020-01-01 1 3 130.00 50.00 40.00",
        "c 2020-05-01 1 0 0.00 0.00 0.00",
    ]


def test_last_backtest_starts_three_months_before_final_month(on_log):
    assert format_sorted_rows(on_log(revenue.forecast_backtest)) == [
        "2020-01-01 150.00 150.00 7200.00 4080.00 76.47",
        "2020-02-01 300.00 150.00 9000.00 3480.00 158.62",
    ]


def test_quick_ratio_is_null_for_year_without_losses(spark, tmp_path):
    events = [*EVENTS, make_event("10", "d", "2021-01-01", 7)]
    yearly_df = revenue.yearly_expansion_share(
        spark, write_dataset(tmp_path, billing_events=events)
    )
    assert format_sorted_rows(yearly_df) == [
        "2020 249.00 200.00 290.00 69.0 2.46",
        "2021 7.00 0.00 7.00 0.0 -",
    ]


def test_rollup_totals_are_additive_except_distinct_customers(on_log):
    totals_df = (
        on_log(revenue.movement_rollup)
        .filter("data_source = 'all'")
        .drop("data_source")
    )
    assert format_sorted_rows(
        totals_df.filter("period = 'all' OR all_plans AND period LIKE '%Q%'")
    ) == [
        "2020-Q1 True - 4 2 350.00 -50.00 300.00",
        "2020-Q2 True - 4 3 139.00 -149.00 -10.00",
        "all False pro 2 1 200.00 -50.00 150.00",
        "all False starter 6 3 289.00 -149.00 140.00",
        "all True - 8 3 489.00 -199.00 290.00",
    ]


def test_waterfall_restatement_ignores_no_op_changes(on_log):
    assert format_sorted_rows(on_log(changes.waterfall_restatement)) == [
        "2020-04-01 reactivation 1 0 40.00 0.00 -40.00",
        "2020-06-01 reactivation 0 1 0.00 40.00 40.00",
    ]


def test_active_months_include_renewals_and_exclude_cancellations(on_log):
    months = [
        "a 2020-01",
        "a 2020-02",
        "a 2020-03",
        "a 2020-05",
        "b 2020-01",
        "b 2020-04",
    ]
    expected = [f"{month}-01" for month in [*months, "c 2020-05"]]
    assert format_sorted_rows(on_log(marts.billing_active_months)) == expected


def test_second_account_is_not_counted_as_new_company(on_log):
    assert format_sorted_rows(on_log(customers.company_signups)) == [
        "2020-01-01 2 150.00 0 0.00",
        "2020-05-01 0 0.00 1 99.00",
    ]


def test_same_day_cancellation_takes_precedence_and_causes_no_drift(on_log):
    reconciled_df = on_log(quality.run_rate_reconciliation)
    assert format_sorted_rows(reconciled_df) == ["stripe 3 839.00 290.00 290.00 0"]


def test_feed_health_counts_by_utc_day(on_log):
    assert format_sorted_rows(on_log(streams.stream_feed_health)) == [
        "2020-05-31 2 1 0 0 0 -1",
        "2020-06-01 2 2 0 1 1 123",
        "2020-06-02 1 1 1 0 0 -",
    ]


def test_rolling_windows_start_on_monday_and_end_on_sunday(on_log):
    assert format_sorted_rows(on_log(streams.stream_rolling_churn)) == sorted(
        [f"2020-02-{day} starter 1 0 50.00" for day in ("03", "10", "17", "24")]
        + [f"2020-04-{day} pro 0 1 50.00" for day in ("06", "13", "20", "27")]
        + [
            f"2020-{day} starter 1 0 99.00"
            for day in ("04-13", "04-20", "04-27", "05-04")
        ]
    )


def test_list_price_is_not_flagged_as_discount(on_log):
    assert format_sorted_rows(on_log(streams.stream_discount_watch)) == [
        "2 b 2020-01-31 starter 50.00 49.00 49.5",
        "6 b 2020-04-05 starter 40.00 59.00 59.6",
        "7 a 2020-05-03 pro 250.00 49.00 16.4",
    ]


def test_null_and_empty_attributes_form_separate_groups(on_snapshot):
    groups_df = on_snapshot(customers.churn_by_attribute)
    assert format_sorted_rows(groups_df.filter("attribute_name = 'contract'")) == [
        "contract  1 0 0.00 0.0 0.00",
        "contract - 1 0 0.00 0.0 0.00",
        "contract month-to-month 3 2 40.00 66.7 2.00",
        "contract one year 1 0 0.00 0.0 0.00",
    ]
    totals_df = (
        groups_df.groupBy("attribute_name").sum("customers").drop("attribute_name")
    )
    assert format_sorted_rows(totals_df) == ["6"] * 16


def test_censored_customers_stay_in_risk_set_through_their_tenure(on_snapshot):
    curves = on_snapshot(customers.contract_survival_curves).collect()
    assert {row[:4]: row.survival for row in curves} == pytest.approx(
        {
            ("month-to-month", 1, 3, 1): 2 / 3,
            ("month-to-month", 3, 1, 1): 0,
            ("one year", 2, 1, 0): 1,
            (None, 0, 1, 0): 1,
        }
    )


def test_high_churn_segment_lift_threshold_is_inclusive(on_snapshot):
    assert format_sorted_rows(on_snapshot(customers.high_churn_segments)) == [
        "contract=month-to-month 1 3 2 66.7",
        "contract=month-to-month;partner=yes 2 1 1 100.0",
        "partner=yes 1 2 1 50.0",
    ]


def test_column_profile_breaks_top_value_ties_lexicographically(on_snapshot):
    profile = format_sorted_rows(on_snapshot(quality.snapshot_column_profile))
    assert len(profile) == 21
    assert set(profile) >= {
        "contract 1 1 1 4 Month-to-month 2",
        "gender 7 0 0 0 - 0",
        "monthly_charges 0 0 0 7 0.00 1",
    }


@pytest.mark.parametrize(("usual", "rare"), [(1999, ["starter 5.00 1"]), (2500, [])])
def test_price_points_require_minimum_support_of_one_in_two_thousand(
    spark, tmp_path, usual, rare
):
    events = [
        make_event(str(n), "a", "2020-01-01", 99 if n else 5) for n in range(usual + 1)
    ]
    price_points_df = estimates.approx_price_points(
        spark, write_dataset(tmp_path, billing_events=events)
    )
    assert format_sorted_rows(price_points_df) == [*rare, f"starter 99.00 {usual}"]


def test_audit_sample_keeps_twenty_lowest_hashes_per_stratum(spark, tmp_path):
    ids = sorted(
        map(str, range(21)), key=lambda text: sha256(text.encode()).hexdigest()
    )
    events = [make_event(event_id, "a", "2020-01-31", 1) for event_id in ids]
    events.append(make_event("alone", "a", "2020-02-01", 1, None, "cancelled"))
    sample_df = estimates.billing_audit_sample(
        spark, write_dataset(tmp_path, billing_events=events)
    )
    expected_rows = [f"{event_id} a 2020-01-01 new 1.00 21 20" for event_id in ids[:20]]
    assert format_sorted_rows(sample_df) == [
        *sorted(expected_rows),
        "alone a 2020-02-01 churn - 1 1",
    ]


def test_trial_effects_compare_observed_outcomes_with_month_to_month_arm(
    spark, tmp_path
):
    arms = {
        "Month-to-month": [True, True, False, False],
        "One year": [False, None],
        "Two": [None],
    }
    assignments = [
        (contract, churned)
        for contract, outcomes in arms.items()
        for churned in outcomes
    ]
    trial_rows = [
        {"assigned_contract": contract, "churned": churned}
        for contract, churned in assignments
    ]
    effects_df = customers.contract_trial_effects(
        spark, write_dataset(tmp_path, contract_trial=trial_rows)
    )
    assert format_sorted_rows(effects_df) == [
        "month-to-month 4 4 0.5 - -",
        "one year 2 1 0.0 0.5 0.25",
        "two 1 0 - - -",
    ]
