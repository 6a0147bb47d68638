"""End-to-end pipelines: full refresh, monthly close, report packs and views for ad-hoc SQL."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from revtally.operators import (
    digests,
    forecast,
    insights,
    ledger_store,
    profiling,
    snapshot_churn,
    staging,
    waterfall,
)
from revtally.operators.merging import BillingStore
from revtally.plans.dataset import Dataset
from revtally.plans.steps import (
    load_export,
    run_concurrently,
    store_test_results,
    write_tables_concurrently,
)
from revtally.plans.views import register_tables_and_views
from revtally.schemas import (
    BILLING_CSV_LINES,
    BILLING_EVENTS,
    CUSTOMER_SNAPSHOT,
    SNAPSHOT_CSV_LINES,
)
from revtally.settings import DEFAULTS, Settings
from revtally.sources.inputs import create_small_dataframe
from revtally.sources.stored import StoredTable
from revtally.sources.workspace import resolve_output_folder, scratch
from revtally.vocabulary import MONTH_TO_MONTH, ONE_YEAR, TWO_YEAR

# Anchors the snapshot six months later, maps contracts one tier higher and extends the forecast.
LATER_START_SCENARIO = Settings(
    anchor=date(2019, 7, 1),
    contract_plans={
        MONTH_TO_MONTH: "pro",
        ONE_YEAR: "growth",
        TWO_YEAR: "enterprise_plus",
    },
    trailing_months=12,
    horizon_months=6,
    recent_cohorts_from=date(2019, 4, 1),
)

# The key columns and the metric that ``key_figures`` selects from each report.
_KEY_FIGURE_EXPRESSIONS = {
    "mrr_waterfall": ("event_month AS report_month", "cumulative_mrr AS figure"),
    "plan_revenue_mix": ("plan_name", "data_source", "total_new_mrr AS figure"),
    "arr_forecast": ("projected_arr_90d AS figure",),
    "recent_cohort_retention": (
        "cohort_month AS report_month",
        "month_number",
        "retention_pct AS figure",
    ),
}
_KEY_FIGURE_SCHEMA = (
    "report_name string, report_month date, month_number int, plan_name string, "
    "data_source string, figure decimal(18,2)"
)


def refresh_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run a full refresh from the two CSV exports and return the stored executive summary.

    The raw tables, quarantine tables, ledger, test results and four marts are each overwritten in
    a single commit, so an interrupted run is safe to retry. Test failures are recorded but do not
    abort the run or drop rows.
    """
    folder = resolve_output_folder(spark, out_dir)
    exports = (
        (BILLING_CSV_LINES, BILLING_EVENTS),
        (SNAPSHOT_CSV_LINES, CUSTOMER_SNAPSHOT),
    )
    billing, snapshot = run_concurrently(
        spark,
        (partial(load_export, spark, data_dir, *export, folder) for export in exports),
    )
    _stage_ledger(billing, snapshot, folder, settings)
    return _write_test_results_and_marts(spark, folder, settings)[
        "executive_summary"
    ].orderBy("event_month")


def close_from_stored_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the monthly close: apply the feed and manual entries, and return the stored waterfall.

    Both sources and the ledger are overwritten, so an interrupted run is safe to retry. Rejected
    deliveries and entries are quarantined. The seven tests and the four marts then read the
    stored ledger, as does any later report that uses ``out_dir`` as its data folder.
    """
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    sources = {
        BILLING_EVENTS.name: dataset.billing,
        CUSTOMER_SNAPSHOT.name: dataset.snapshot,
    }
    ledger = _stage_ledger(
        *write_tables_concurrently(spark, folder, sources).values(), folder, settings
    )
    ledger_store.merge_deliveries(BillingStore(spark, folder), ledger, dataset.feed)
    quarantine = StoredTable(spark, f"{folder}/quarantine/manual_ledger")
    ledger_store.append_entries(ledger, dataset.manual_entries, quarantine)
    return _write_test_results_and_marts(spark, folder, settings)[
        "mrr_waterfall"
    ].orderBy("event_month")


def insights_report_pack(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the ledger profile and ten standard reports, one folder each, and return the manifest.

    Eight of the reports share a single ledger scan. The manifest is written last, so a new
    manifest means that all eleven reports were replaced.
    """
    dataset = Dataset(spark, data_dir, settings)
    folder = f"{resolve_output_folder(spark, out_dir)}/reports"
    with scratch(spark) as checkpoint:
        by_customer = checkpoint(digests.aggregate_by_customer(dataset.ledger))
        by_month = checkpoint(digests.aggregate_by_month(by_customer))
        reports = {
            "ledger_census": profiling.ledger_census(by_month),
            "source_contribution": insights.source_contribution(dataset.ledger),
            "mrr_waterfall": waterfall.mrr_waterfall(
                waterfall.monthly_movements(by_customer)
            ),
            "plan_revenue_mix": insights.plan_revenue_mix(by_customer),
            "churn_comparison": insights.churn_comparison(by_customer),
            "contract_churn": snapshot_churn.contract_churn(dataset.snapshot),
            "net_revenue_retention": waterfall.net_revenue_retention(by_month),
            "upgrade_paths": insights.upgrade_paths(by_month),
            "churn_timing": insights.churn_timing(by_customer),
            "arr_forecast": forecast.arr_forecast(by_month, settings),
            "recent_cohort_retention": dataset.cohort_retention(
                settings.recent_cohorts_from
            ),
        }
        stored_reports = write_tables_concurrently(spark, folder, reports)
    row_counts = run_concurrently(
        spark, (report.count for report in stored_reports.values())
    )
    manifest_rows = list(
        zip(range(len(stored_reports)), stored_reports, row_counts, strict=True)
    )
    manifest = create_small_dataframe(
        spark, manifest_rows, "report_no int, report_name string, row_count bigint"
    )
    StoredTable(spark, f"{folder}/manifest").replace(manifest)
    return manifest


def key_figures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild and write the four settings-dependent reports, and return one metric per report row.

    The reports overwrite those in ``scenario``. A stored ledger is neither read nor modified.
    """
    dataset = Dataset(spark, data_dir, settings, restage=True)
    with scratch(spark) as checkpoint:
        by_customer = checkpoint(digests.aggregate_by_customer(dataset.ledger))
        reports = {
            "mrr_waterfall": waterfall.mrr_waterfall(
                waterfall.monthly_movements(by_customer)
            ),
            "plan_revenue_mix": insights.plan_revenue_mix(by_customer),
            "arr_forecast": forecast.arr_forecast(by_customer, settings),
            "recent_cohort_retention": dataset.cohort_retention(
                settings.recent_cohorts_from
            ),
        }
        stored_reports = write_tables_concurrently(
            spark, f"{resolve_output_folder(spark, out_dir)}/scenario", reports
        )
    schema = StructType.fromDDL(_KEY_FIGURE_SCHEMA)
    figure_dfs = (
        report.selectExpr(*_KEY_FIGURE_EXPRESSIONS[name])
        .withColumn("report_name", lit(name))
        .to(schema)
        for name, report in stored_reports.items()
    )
    return reduce(DataFrame.union, figure_dfs)


def reports_with_settings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = LATER_START_SCENARIO,
) -> DataFrame:
    """Run ``key_figures`` for a scenario, by default a later snapshot anchor and higher tiers."""
    return key_figures(spark, data_dir, out_dir, settings)


def publish_sql_views(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Register three tables and six views for SQL queries, and return their row counts.

    The tables are the two sources and the staged snapshot. Any that need their own data files are
    written to ``published``. The views are the remaining staging relations and the marts.
    """
    dataset = Dataset(spark, data_dir, settings)
    folder = resolve_output_folder(spark, out_dir)
    relation_names = register_tables_and_views(spark, dataset, f"{folder}/published")
    count_queries = (
        f"SELECT '{name}' AS relation_name, count(*) AS row_count FROM {name}"
        for name in relation_names
    )
    return spark.sql(" UNION ALL ".join(count_queries))


def _stage_ledger(
    billing: DataFrame, snapshot: DataFrame, folder: str, settings: Settings
) -> StoredTable:
    spark = billing.sparkSession
    ledger = ledger_store.get_ledger_table(spark, folder)
    quarantine = StoredTable(spark, f"{folder}/quarantine/undated_cancellations")
    write_tasks = [
        partial(ledger.replace, staging.build_ledger(billing, snapshot, settings)),
        partial(
            quarantine.replace, staging.find_undated_cancellations(snapshot, settings)
        ),
    ]
    run_concurrently(spark, write_tasks)
    return ledger


def _write_test_results_and_marts(
    spark: SparkSession, folder: str, settings: Settings
) -> dict[str, DataFrame]:
    """Write the test results and four marts for a folder's stored ledger, and return the marts."""
    dataset = Dataset(spark, folder, settings)

    def write_marts() -> dict[str, DataFrame]:
        with scratch(spark) as checkpoint:
            monthly_movements = checkpoint(waterfall.monthly_movements(dataset.ledger))
            marts = {
                "mrr_waterfall": waterfall.mrr_waterfall(monthly_movements),
                "executive_summary": waterfall.executive_summary(monthly_movements),
                "cohort_retention": dataset.cohort_retention(),
                "arr_forecast": forecast.arr_forecast(dataset.ledger, settings),
            }
            return write_tables_concurrently(spark, f"{folder}/marts", marts)

    return run_concurrently(
        spark, [write_marts, partial(store_test_results, dataset.ledger, folder)]
    )[0]
