"""Check reports against hand-calculated results for fifteen synthetic input rows."""

from datetime import date

import pytest

from revtally.operators import cohorts
from revtally.plans import marts, quality, reports, revenue, staging
from revtally.plans.dataset import Dataset
from tests.building import (
    make_customer,
    make_event,
    format_rows,
    format_sorted_rows,
    write_dataset,
)


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("example"),
        billing_events=[
            make_event("sub_01", "A", "2019-01-31", 99),
            make_event("sub_02", "B", "2019-01-10", 799, plan="enterprise"),
            make_event("sub_03", "A", "2019-02-15", 299, 99, plan="pro"),
            make_event("sub_04", "B", "2019-02-20", 499, 799, plan="growth"),
            make_event("sub_05", "C", "2019-02-05", 299, plan="pro"),
            make_event("sub_06", "B", "2019-04-20", 499, 499, plan="growth"),
            make_event("sub_07", "A", "2019-05-30", 299, 299, "cancelled", "pro"),
            make_event("sub_08", "A", "2019-07-04", 99, None, "reactivation"),
            make_event("sub_09", "C", "2019-08-09", 499, 299, plan="growth"),
            make_event("sub_10", "A", "2020-02-29", 99, 99, "cancelled"),
        ],
        customer_snapshot=[
            make_customer("P1", 2, "70.00", "Yes"),
            make_customer("P2", 3, "50.50", "No", "One year"),
            make_customer("P3", 0, "20.25", "No", "Two year"),
            make_customer("P4", 5, "0.00", "Yes"),
            make_customer("P5", 4, "80.00", "Yes", "One year"),
        ],
    )


def test_waterfall_skips_months_without_movements(spark, example):
    assert format_rows(marts.mrr_waterfall(spark, example)) == [
        "2019-01-01 1118.75 0.00 0.00 0.00 0.00 1118.75 1118.75 6 0 -",
        "2019-02-01 299.00 200.00 0.00 -300.00 0.00 199.00 1317.75 1 0 0.00",
        "2019-03-01 0.00 0.00 0.00 0.00 -70.00 -70.00 1247.75 0 1 14.29",
        "2019-05-01 0.00 0.00 0.00 0.00 -379.00 -379.00 868.75 0 2 28.57",
        "2019-07-01 0.00 0.00 99.00 0.00 0.00 99.00 967.75 0 0 0.00",
        "2019-08-01 0.00 200.00 0.00 0.00 0.00 200.00 1167.75 0 0 0.00",
        "2020-02-01 0.00 0.00 0.00 0.00 -99.00 -99.00 1068.75 0 1 14.29",
    ]


def test_executive_summary_rates_use_opening_mrr(spark, example):
    summary_df = marts.executive_summary(spark, example)
    assert format_rows(
        summary_df, "arr_run_rate", "mrr_growth_pct", "expansion_rate_pct"
    ) == [
        "13425.00 - -",
        "15813.00 17.8 17.9",
        "14973.00 -5.3 0.0",
        "10425.00 -30.4 0.0",
        "11613.00 11.4 0.0",
        "14013.00 20.7 20.7",
        "12825.00 -8.5 0.0",
    ]


def test_net_revenue_retention_excludes_signups_and_reactivations(spark, example):
    retention_df = reports.net_revenue_retention(spark, example)
    assert format_rows(retention_df, "event_month", "starting_mrr", "nrr_pct") == [
        "2019-02-01 1118.75 91.1",
        "2019-03-01 1317.75 94.7",
        "2019-05-01 1247.75 69.6",
        "2019-07-01 868.75 100.0",
        "2019-08-01 967.75 120.7",
        "2020-02-01 1167.75 91.5",
    ]


def test_cohort_retention_counts_events_including_no_ops(spark, example):
    assert format_rows(marts.cohort_retention(spark, example)) == [
        "2019-01-01 0 6 5 83.3",
        "2019-01-01 1 6 5 83.3",
        "2019-01-01 2 6 2 33.3",
        "2019-01-01 3 6 2 33.3",
        "2019-01-01 6 6 1 16.7",
        "2019-02-01 0 1 1 100.0",
        "2019-02-01 6 1 1 100.0",
    ]


def test_recent_cohorts_start_at_the_given_month(spark, example):
    dataset = Dataset(spark, example)
    recent_df = cohorts.cohort_retention(
        dataset.billing, dataset.snapshot, since=date(2019, 2, 1)
    )
    assert format_rows(recent_df) == [
        "2019-02-01 0 1 1 100.0",
        "2019-02-01 6 1 1 100.0",
    ]
    assert reports.recent_cohort_retention(spark, example).isEmpty()


def test_arr_forecast_overstates_run_rate_by_summing_open_rows(spark, example):
    assert format_rows(marts.arr_forecast(spark, example)) == [
        "2813.75 33765.00 -8.33 33465.12 -0.3"
    ]
    run_rate_df = revenue.run_rate_forecast(spark, example)
    assert format_rows(run_rate_df) == ["1068.75 12825.00 -8.33 12525.12 -9.4"]


def test_source_reports(spark, example):
    assert format_sorted_rows(reports.source_contribution(spark, example)) == [
        "stripe 3 9 1197.00 -398.00 998.00",
        "telco 4 6 220.75 -150.00 70.75",
    ]
    assert format_rows(reports.churn_comparison(spark, example)) == [
        "stripe 3 1 33.3 398.00",
        "telco 4 2 50.0 150.00",
    ]


def test_plan_mix_is_sorted_by_new_mrr(spark, example):
    assert format_rows(reports.plan_revenue_mix(spark, example)) == [
        "enterprise stripe 1 799.00 799.00",
        "pro stripe 1 299.00 299.00",
        "pro telco 2 65.25 130.50",
        "starter stripe 1 99.00 99.00",
        "starter telco 1 70.00 70.00",
        "enterprise telco 1 20.25 20.25",
    ]


def test_contracts_are_sorted_by_churn(spark, example):
    assert format_rows(reports.contract_churn(spark, example)) == [
        "Month-to-month 1 1 100.0 70.00 2.0",
        "One year 2 1 50.0 65.25 3.5",
        "Two year 1 0 0.0 20.25 0.0",
    ]


def test_upgrade_paths(spark, example):
    paths_df = reports.upgrade_paths(spark, example)
    assert format_rows(paths_df) == ["pro growth 1 200.00", "starter pro 1 200.00"]


def test_churn_timing_counts_complete_months(spark, example):
    assert format_rows(reports.churn_timing(spark, example)) == [
        "0-3 months 2 50.0",
        "4-6 months 1 25.0",
        "7-12 months 1 25.0",
    ]


def test_ledger_profile_and_snapshot_load_counts(spark, example):
    profile_df = reports.ledger_census(spark, example)
    assert format_rows(profile_df, "value") == [
        "15",
        "6",
        "9",
        "7",
        "2",
        "1",
        "4",
        "1",
        "0",
    ]
    assert format_sorted_rows(staging.snapshot_load_counts(spark, example)) == [
        "after_churns churn 2",
        "after_churns new 4",
        "after_signups NEW rows 4",
    ]


def test_event_profile_is_sorted_by_event_type(spark, example):
    overall_stats = "10 3 2019-01-10 2020-02-29"
    assert format_rows(quality.billing_event_profile(spark, example)) == [
        f"cancelled 2 {overall_stats}",
        f"contraction 1 {overall_stats}",
        f"expansion 2 {overall_stats}",
        f"new 3 {overall_stats}",
        f"reactivation 1 {overall_stats}",
        f"unchanged 1 {overall_stats}",
    ]


def test_clean_data_passes_all_seven_quality_checks(spark, example):
    results_df = quality.ledger_data_tests(spark, example)
    assert format_sorted_rows(results_df) == [
        f"{check_id} 0 True" for check_id in range(1, 8)
    ]
