import os

import pytest

from revtally.plans import marts, publishing, reports
from revtally.plans.dataset import Dataset
from revtally.plans.views import register_views
from revtally.sources.catalog_tables import publish_table
from revtally.sources.stored import StoredTable
from tests.building import make_customer, make_event, format_rows, write_dataset

# Synthetic exports with a duplicate row, a malformed row and a zero amount.
BILLING_CSV = """header
s1,a,Alder,starter,99,,active,2019-01-31,
s1,a,Alder,starter,99.00,,active,2019-01-31,
s2,b,"Birch, Inc.",pro,0,,active,2019-02-01,
s3,c,cut off
"""
SNAPSHOT_CSV = f"header\np,,0,,,1,{',' * 12}70.00,,Yes\n"


@pytest.fixture
def data(tmp_path) -> str:
    return write_dataset(
        tmp_path / "in",
        billing_events=[
            make_event("1", "a", "2020-01-05", 99),
            make_event("2", "a", "2020-02-05", 299, 99),
        ],
        customer_snapshot=[make_customer("p", None, 10, "Yes")],
    )


def test_interrupted_csv_refresh_can_be_rerun(spark, tmp_path, stop_before_commit):
    for folder, text in {
        "billing_csv": BILLING_CSV,
        "snapshot_csv": SNAPSHOT_CSV,
    }.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "export.csv").write_text(text)
    out_dir = str(tmp_path / "out")
    stop_before_commit("cohort_retention")
    with pytest.raises(RuntimeError, match="stopped"):
        publishing.refresh_from_files(spark, str(tmp_path), out_dir)

    summary = publishing.refresh_from_files(spark, str(tmp_path), out_dir)
    assert format_rows(summary, "event_month", "cumulative_mrr") == [
        "2019-01-01 169.00",
        "2019-02-01 99.00",
    ]
    expected_counts = {
        "billing_events": 2,
        "customer_snapshot": 1,
        "quarantine/billing_events": 1,
        "quarantine/customer_snapshot": 0,
        "ledger": 4,
        "checks/row_failures": 1,
        "checks/verdicts": 7,
        "marts/mrr_waterfall": 2,
        "marts/cohort_retention": 2,
        "marts/arr_forecast": 1,
    }
    actual_counts = {
        name: StoredTable(spark, f"{out_dir}/{name}").read().count()
        for name in expected_counts
    }
    assert actual_counts == expected_counts
    assert marts.executive_summary(spark, out_dir).collect() == summary.collect()


def test_interrupted_report_pack_can_be_rerun(
    spark, data, tmp_path, stop_before_commit
):
    stop_before_commit("upgrade_paths")
    with pytest.raises(RuntimeError, match="stopped"):
        publishing.insights_report_pack(spark, data, str(tmp_path))
    manifest = publishing.insights_report_pack(spark, data, str(tmp_path))
    assert [row.row_count for row in manifest.collect()] == [
        9,
        2,
        3,
        2,
        2,
        1,
        2,
        1,
        0,
        1,
        0,
    ]
    stored_df = StoredTable(spark, f"{tmp_path}/reports/upgrade_paths").read()
    assert stored_df.collect() == reports.upgrade_paths(spark, data).collect()


def test_republishing_replaces_views(spark, data, small_data):
    publishing.publish_sql_views(spark, small_data)
    publishing.publish_sql_views(spark, data)
    assert format_rows(
        spark.sql("SELECT max(arr_run_rate) FROM executive_mrr_summary")
    ) == ["3708.00"]


def test_publishes_catalog_tables_without_copying_parquet_sources(
    spark, data, tmp_path
):
    register_views(Dataset(spark, data))
    for _ in range(2):
        counts = dict(
            publishing.publish_sql_views(spark, data, str(tmp_path / "out")).collect()
        )
    tables = {
        name: counts[name]
        for name in counts
        if not spark.catalog.getTable(name).isTemporary
    }
    assert tables == {
        "raw_stripe_events": 2,
        "raw_telco_customers": 1,
        "stg_telco_events": 1,
    }
    assert all(
        spark.newSession().table(name).count() == row_count
        for name, row_count in tables.items()
    )
    assert [path.name for path in (tmp_path / "out/published").iterdir()] == [
        "stg_telco_events"
    ]


@pytest.mark.parametrize(
    "earlier", ["VIEW taken", "TABLE taken USING parquet", "TEMP VIEW taken"]
)
def test_publish_table_replaces_existing_relation_without_deleting_files(
    spark, tmp_path, earlier
):
    spark.sql(f"CREATE {earlier} AS SELECT 'old' AS word")
    old_files = spark.table("taken").inputFiles()
    df = spark.range(3)
    path = str(tmp_path / "new rows")
    df.write.parquet(path)
    assert publish_table(spark, "taken", os.path.relpath(path), df.schema).count() == 3
    assert all(spark.read.parquet(file).columns == ["word"] for file in old_files)
    spark.catalog.dropTempView("taken")
    spark.sql("DROP TABLE taken")
    assert spark.read.parquet(path).count() == 3
