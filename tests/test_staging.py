from datetime import date

import pytest

from revtally.operators import staging
from revtally.operators.constraints import ConstraintError
from revtally.plans.staging import stage_snapshot_events, unified_ledger
from revtally.schemas import LEDGER
from revtally.sources.stored import StoredTable
from revtally.settings import Settings
from tests.building import make_customer, make_event, format_sorted_rows, write_dataset

DAY = "2021-03-15"


def test_classifies_mrr_movement_by_status(billing):
    events = billing(
        make_event("a", "c", DAY, 99),
        make_event("b", "c", DAY, 299, 99, "ACTIVE"),
        make_event("c", "c", DAY, 0, 99),
        make_event("d", "c", DAY, 99, 99),
        make_event("e", "c", DAY, 50, 99, "Cancelled"),
        make_event("f", "c", DAY, 99, None, "cancelled"),
        make_event("g", "c", DAY, 99, 99, "reactivation"),
        make_event("h", "c", DAY, 99, 99, "paused"),
        make_event("i", "c", DAY, 99, None, " active"),
    )
    staged = staging.classify_billing_events(events)
    assert format_sorted_rows(staged, "subscription_id", "mrr_type", "mrr_delta") == [
        "a new 99.00",
        "b expansion 200.00",
        "c contraction -99.00",
        "e churn -99.00",
        "f churn -",
        "g reactivation 99.00",
        "h unchanged 0.00",
        "i unchanged 0.00",
    ]


def test_snapshot_values_are_trimmed_and_matched_case_insensitively(snapshot):
    events = staging.snapshot_events(
        snapshot(make_customer(" P ", -2, 10, " yes", "ONE YEAR "))
    )
    assert format_sorted_rows(events) == [
        "t_P_churn tel_P Telco_P pro 10.00 10.00 cancelled 2018-11-01 2018-11-01 2018-11-01"
        " churn -10.00 telco",
        "t_P_m001 tel_P Telco_P pro 10.00 - active 2019-01-01 - 2019-01-01 new 10.00 telco",
    ]


def test_cancellations_with_null_or_out_of_range_dates_are_quarantined(snapshot):
    tenures = [None, -1429, -1428, 95771, 95772]
    customers = snapshot(
        *(make_customer(str(tenure), tenure, 10, "Yes") for tenure in tenures)
    )
    churn_events = staging.snapshot_churn_events(customers)
    assert format_sorted_rows(churn_events, "start_date") == [
        "1900-01-01",
        "9999-12-01",
    ]
    assert format_sorted_rows(
        staging.find_undated_cancellations(customers), "tenure", "reason"
    ) == [
        "- tenure: not_null",
        "-1429 tenure: out_of_range",
        "95772 tenure: out_of_range",
    ]


def test_anchor_date_is_configurable(snapshot):
    settings = Settings(anchor=date(2024, 1, 31))
    events = staging.snapshot_events(
        snapshot(make_customer("P", 1, 10, "Yes")), settings
    )
    assert format_sorted_rows(events, "start_date", "event_month") == [
        "2024-01-31 2024-01-01",
        "2024-02-29 2024-02-01",
    ]


def test_staging_writes_quarantine_and_check_tables(spark, tmp_path):
    customers = [
        make_customer("P", 3, 10),
        make_customer("P ", 3, 20),
        make_customer("Q", None, 30, "Yes"),
    ]
    data = write_dataset(tmp_path / "in", customer_snapshot=customers)
    assert stage_snapshot_events(spark, data, str(tmp_path)).count() == 3

    def read_rows(name: str) -> list[str]:
        return format_sorted_rows(StoredTable(spark, f"{tmp_path}/{name}").read())

    assert read_rows("quarantine/undated_cancellations") == [
        "Q - 30.00 tenure: not_null"
    ]
    assert read_rows("checks/snapshot_repeated_ids") == ["t_P_m001 2"]
    counts = read_rows("checks/snapshot_load_counts")
    assert counts == ["after_churns new 3", "after_signups NEW rows 3"]


@pytest.mark.parametrize(
    ("customers", "problem"),
    [
        ([make_customer("Q", None, 30, "Yes")], "no date"),
        ([make_customer("P", 3, 10), make_customer("P ", 3, 20)], "ids repeat"),
    ],
)
def test_strict_staging_fails_before_writing(spark, tmp_path, customers, problem):
    data = write_dataset(tmp_path / "in", customer_snapshot=customers)
    with pytest.raises(ConstraintError, match=problem):
        stage_snapshot_events(spark, data, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_strict_staging_accepts_clean_data(spark, tmp_path):
    data = write_dataset(
        tmp_path / "in", customer_snapshot=[make_customer("P", 3, 10, "Yes")]
    )
    assert (
        stage_snapshot_events(spark, data, str(tmp_path / "out"), strict=True).count()
        == 2
    )


def test_rerun_overwrites_entire_ledger(spark, tmp_path):
    first_dir = write_dataset(
        tmp_path / "first", billing_events=[make_event("old", "c", "2020-01-05", 1)]
    )
    second_dir = write_dataset(
        tmp_path / "second", billing_events=[make_event("new", "c", DAY, 2)]
    )
    unified_ledger(spark, first_dir, str(tmp_path))
    ledger = unified_ledger(spark, second_dir, str(tmp_path))
    assert ledger.schema == LEDGER.schema
    assert format_sorted_rows(ledger, "subscription_id", "event_month") == [
        "new 2021-03-01"
    ]
    assert all("/event_month=2021-03-01/" in file for file in ledger.inputFiles())
