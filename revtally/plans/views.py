"""Registration of the tables and marts that analysts query in SQL."""

from pyspark.sql import DataFrame, SparkSession

from revtally.operators import forecast, waterfall
from revtally.plans.dataset import Dataset
from revtally.plans.steps import write_tables_concurrently
from revtally.schemas import BILLING_EVENTS, CUSTOMER_SNAPSHOT
from revtally.sources.catalog_tables import publish_table


def register_views(dataset: Dataset) -> list[str]:
    """Create or replace the nine temporary views and return their names.

    Nothing is written, and predicate pushdown and column pruning apply to the input files.
    """
    relations = _get_view_dataframes(dataset)
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
    return list(relations)


def register_tables_and_views(
    spark: SparkSession, dataset: Dataset, folder: str
) -> list[str]:
    """Like ``register_views``, but register both sources and the staged snapshot as catalog tables.

    These three tables are visible to every session that shares the catalog. Plain Parquet sources
    are registered in place. Other sources and the staged snapshot are first written to ``folder``.
    """
    relations = _get_view_dataframes(dataset)
    paths = {
        "raw_stripe_events": dataset.plain_parquet(BILLING_EVENTS),
        "raw_telco_customers": dataset.plain_parquet(CUSTOMER_SNAPSHOT),
        "stg_telco_events": None,
    }
    write_tables_concurrently(
        spark, folder, {name: relations[name] for name in paths if not paths[name]}
    )
    for name, df in relations.items():
        if name in paths:
            publish_table(spark, name, paths[name] or f"{folder}/{name}", df.schema)
        else:
            df.createOrReplaceTempView(name)
    return list(relations)


def _get_view_dataframes(dataset: Dataset) -> dict[str, DataFrame]:
    monthly_movements = waterfall.monthly_movements(dataset.ledger)
    # Existing SQL queries and dashboards depend on these relation names.
    return {
        "raw_stripe_events": dataset.billing,
        "raw_telco_customers": dataset.snapshot,
        "stg_stripe_mrr_events": dataset.billing_movements,
        "stg_telco_events": dataset.snapshot_movements,
        "stg_mrr_unified": dataset.ledger,
        "mrr_waterfall": waterfall.mrr_waterfall(monthly_movements),
        "executive_mrr_summary": waterfall.executive_summary(monthly_movements),
        "cohort_retention": dataset.cohort_retention(),
        "arr_forecast": forecast.arr_forecast(dataset.ledger, dataset.settings),
    }
