"""Integration tests for jobs sharing an output directory, checked via reports and direct file reads."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from revtally import cli
from revtally.operators.constraints import ConstraintError
from revtally.plans import changes, loading, marts, publishing, reports, staging
from revtally.plans.steps import compact_folder
from revtally.schemas import BILLING_EVENTS, LEDGER
from tests.awkward import generate_edge_case_tables
from tests.building import (
    make_customer,
    make_delivery,
    make_ledger_entry,
    make_event,
    export_lines,
    format_rows,
    format_sorted_rows,
    make_delete_delivery,
    write_dataset,
)
from tests.comparing import assert_matches_reference

CENSUS_COLUMNS = ["metric", "value"]


@pytest.fixture
def data(tmp_path) -> str:
    return write_dataset(
        tmp_path / "in",
        billing_events=[
            make_event("e", "a", "2020-01-05", 1),
            make_event("gone", "b", "2020-02-05", 2),
        ],
        billing_feed=[
            make_delivery(1, "2025-03-01", make_event("e", "a", "2020-03-05", 4)),
            make_delivery(2, "2025-03-01", make_event("gone", "b", "2020-02-05", 8)),
            make_delete_delivery(3, "2025-03-02", "gone"),
        ],
        billing_csv_lines=export_lines({"f": ["loaded,c,,,100,,active,2020-01-01,"]}),
        customer_snapshot=[make_customer("p", 1, 10)],
        snapshot_updates=[
            make_customer("p", 1, 20, update_id=1, extracted_on="2025-03-01")
        ],
        manual_ledger=[
            make_ledger_entry("gone", mrr_type="NEW", mrr_delta=1000),
            make_ledger_entry("e"),
        ],
    )


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


def get_closing_mrr(spark, folder: str) -> int:
    return marts.mrr_waterfall(spark, folder).tail(1)[0].cumulative_mrr


def test_reports_reflect_each_load_and_merge(spark, data, out):
    changes.merge_snapshot_updates(spark, data, out)
    steps = [
        (changes.merge_billing_feed, 20 + 4),
        (publishing.refresh_from_files, 100),
        (changes.merge_billing_feed, 100 + 4),
        (changes.merge_snapshot_updates, 100 + 4 + 20),
        (loading.load_billing_csv, 100 + 20),
    ]
    for job, expected_mrr in steps:
        job(spark, data, out)
        assert get_closing_mrr(spark, out) == expected_mrr
    assert format_rows(loading.read_billing_events(spark, out), "subscription_id") == [
        "loaded"
    ]


def test_reports_reflect_refreshed_ledger_partitions(spark, data, out, capsys):
    staging.unified_ledger(spark, data, out)
    assert get_closing_mrr(spark, out) == 13
    changes.refresh_ledger_months(spark, data, out)
    assert get_closing_mrr(spark, out) == 14
    march_df = marts.monthly_movements(spark, out, first_month=date(2020, 3, 31))
    assert format_rows(march_df, "event_month", "new_mrr") == ["2020-03-01 4.00"]
    march_df.explain()
    assert "PartitionFilters: [isnotnull(event_month" in capsys.readouterr().out


def test_strict_ledger_write_raises_on_constraint_violation(spark, tmp_path, out):
    null_delta_events = [make_event("e", "a", "2020-01-05", 1, None, "cancelled")]
    data = write_dataset(tmp_path, billing_events=null_delta_events)
    with pytest.raises(ConstraintError, match="mrr_delta"):
        staging.unified_ledger(spark, data, out, strict=True)


def test_interrupted_close_can_be_rerun_and_queried(
    spark, data, out, stop_before_commit
):
    stop_before_commit("arr_forecast")
    with pytest.raises(RuntimeError, match="stopped"):
        publishing.close_from_stored_ledger(spark, data, out)
    waterfall_df = publishing.close_from_stored_ledger(spark, data, out)
    assert format_rows(waterfall_df, "new_mrr") == ["10.00", "4.00", "1000.00"]
    quarantined_df = spark.read.parquet(f"{out}/quarantine/manual_ledger")
    assert format_rows(quarantined_df, "subscription_id") == ["e"]
    publishing.publish_sql_views(spark, out)
    assert spark.table("mrr_waterfall").collect() == waterfall_df.collect()
    cohorts_df = spark.read.parquet(f"{out}/marts/cohort_retention")
    assert format_sorted_rows(cohorts_df) == [
        "2019-01-01 0 1 1 100.0",
        "2020-03-01 0 1 1 100.0",
    ]


@pytest.mark.parametrize(
    ("job", "table", "file_format", "rows", "columns"),
    [
        (
            loading.export_billing_csv,
            "billing_export",
            "csv",
            2,
            BILLING_EVENTS.columns,
        ),
        (staging.unified_ledger, "ledger", "parquet", 3, LEDGER.columns),
        (
            publishing.insights_report_pack,
            "reports/ledger_census",
            "parquet",
            9,
            CENSUS_COLUMNS,
        ),
    ],
)
def test_direct_read_has_no_duplicates_after_failure_and_retry(
    spark,
    data,
    out,
    next_run,
    stop_before_commit,
    job,
    table,
    file_format,
    rows,
    columns,
):
    def read_count_and_columns() -> tuple[int, set[str]]:
        df = spark.read.load(f"{out}/{table}", file_format, header=True)
        return df.count(), set(df.columns)

    job(spark, data, out)
    next_run()
    stop_before_commit(table.split("/")[-1])
    with pytest.raises(RuntimeError, match="stopped"):
        job(spark, data, out)
    assert read_count_and_columns() == (rows, set(columns))
    next_run()
    job(spark, data, out)
    assert read_count_and_columns() == (rows, set(columns))


def test_compaction_and_replays_preserve_rows(
    spark, data, out, next_run, stop_after_commit, monkeypatch, capsys
):
    changes.compact_stored_tables(spark, data, out)
    next_run()
    stop_after_commit("billing_changes")
    with pytest.raises(RuntimeError, match="stopped"):
        compact_folder(spark, out)
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    assert cli.main(["compact", "--data", out]) == 0
    assert "ledger/_superseded" in capsys.readouterr().out
    changes.merge_billing_feed(spark, data, out)
    assert format_rows(spark.read.parquet(f"{out}/billing_events"), "mrr_amount") == [
        "4.00"
    ]
    assert format_sorted_rows(spark.read.parquet(f"{out}/ledger"), "mrr_delta") == [
        "10.00",
        "4.00",
    ]


def test_report_pack_scans_billing_events_three_times_and_matches_reference(
    spark, tmp_path, out
):
    data = write_dataset(tmp_path / "in", **generate_edge_case_tables(seed=6))
    scans = []

    def track_scans(write):
        def record_and_write(writer, *args, **kwargs):
            scans.extend(
                file for file in writer._df.inputFiles() if "billing_events" in file
            )
            write(writer, *args, **kwargs)

        return record_and_write

    with pytest.MonkeyPatch.context() as patch:
        for method in ("save", "parquet"):
            patch.setattr(
                DataFrameWriter, method, track_scans(getattr(DataFrameWriter, method))
            )
        manifest_df = publishing.insights_report_pack(spark, data, out)
    assert len(scans) == 3
    for report_name in format_rows(manifest_df, "report_name"):
        assert_matches_reference(
            spark.read.parquet(f"{out}/reports/{report_name}"), report_name, data
        )


def test_reports_from_stored_ledger_match_reports_from_sources(spark, tmp_path):
    data = write_dataset(tmp_path, **generate_edge_case_tables(seed=7))
    staging.unified_ledger(spark, data, data)
    for job in (marts.cohort_retention, marts.arr_forecast, reports.upgrade_paths):
        assert_matches_reference(job(spark, data), job.__name__, data)
