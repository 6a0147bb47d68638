"""Check the effect of each business setting. Expected values were calculated by hand."""

from datetime import date

import pytest

from revtally import cli
from revtally.plans import marts, publishing, reports
from revtally.settings import Settings
from tests.building import (
    make_customer,
    make_event,
    format_rows,
    format_sorted_rows,
    write_dataset,
)


@pytest.fixture
def data(tmp_path) -> str:
    return write_dataset(
        tmp_path / "in",
        billing_events=[
            make_event("1", "a", "2019-03-31", 30),
            make_event("2", "b", "2019-04-01", 60),
        ],
        customer_snapshot=[
            make_customer("p", 2, 10, "Yes", " ONE year"),
            make_customer("q", 1, 20, "No", None),
        ],
    )


def test_anchor_date_shifts_signups_cancellations_and_activity(spark, data):
    settings = Settings(anchor=date(2020, 12, 31))
    months = format_rows(
        marts.mrr_waterfall(spark, data, settings), "event_month", "net_new_mrr"
    )
    assert months[2:] == ["2020-12-01 30.00", "2021-02-01 -10.00"]
    cohorts = format_rows(marts.cohort_retention(spark, data, settings))
    assert cohorts[2:] == ["2020-12-01 0 2 2 100.0", "2020-12-01 1 2 1 50.0"]


def test_contracts_map_to_arbitrary_plan_names(spark, data):
    settings = Settings(
        contract_plans={"One Year ": "it's \\ gold"}, other_plan="basic"
    )
    mix = reports.plan_revenue_mix(spark, data, settings)
    assert format_rows(mix, "plan_name") == ["starter", "basic", "it's \\ gold"]


def test_forecast_uses_configured_window_and_horizon(spark, data):
    forecast = marts.arr_forecast(
        spark, data, Settings(trailing_months=2, horizon_months=1)
    )
    assert format_rows(forecast, "avg_monthly_growth", "projected_arr_90d") == [
        "40.00 1920.00"
    ]


def test_cohort_cutoff_is_inclusive(spark, data):
    settings = Settings(recent_cohorts_from=date(2019, 4, 1))
    assert format_rows(reports.recent_cohort_retention(spark, data, settings)) == [
        "2019-04-01 0 1 1 100.0"
    ]


def test_rerun_with_different_settings_overwrites_reports(spark, data, tmp_path):
    publishing.key_figures(spark, data, str(tmp_path))
    assert format_sorted_rows(
        publishing.reports_with_settings(spark, data, str(tmp_path))
    ) == [
        "arr_forecast - - - - 3420.00",
        "mrr_waterfall 2019-03-01 - - - 30.00",
        "mrr_waterfall 2019-04-01 - - - 90.00",
        "mrr_waterfall 2019-07-01 - - - 120.00",
        "mrr_waterfall 2019-09-01 - - - 110.00",
        "plan_revenue_mix - - growth telco 10.00",
        "plan_revenue_mix - - starter stripe 90.00",
        "plan_revenue_mix - - starter telco 20.00",
        "recent_cohort_retention 2019-04-01 0 - - 100.00",
        "recent_cohort_retention 2019-07-01 0 - - 100.00",
        "recent_cohort_retention 2019-07-01 1 - - 50.00",
    ]


def test_cli_forwards_settings(spark, data, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    options = [
        "--data",
        data,
        "--anchor",
        "2021-05-01",
        "--contract-plans",
        "One year=gold",
    ]
    for command in (
        ["run", "snapshot_churn_events"],
        ["sql", "SELECT * FROM stg_telco_events"],
    ):
        assert cli.main([*command, *options]) == 0
        output = capsys.readouterr().out
        assert "gold" in output and "2021-07-01" in output
