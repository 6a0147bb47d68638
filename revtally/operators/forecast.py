"""Linear forecasts of the annual run rate, with backtesting and MRR reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, row_number, struct, when

from revtally.functions.billing import delta_cents, is_billed, type_is
from revtally.functions.dates import month_index
from revtally.functions.money import (
    MONTHS_PER_YEAR,
    from_cents,
    mean,
    to_money,
    percent,
    ratio,
    to_cents,
    sum_money,
)
from revtally.settings import DEFAULTS, Settings
from revtally.vocabulary import CHURN, UNCHANGED


def arr_forecast(ledger: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return a single-row ARR forecast from billed rows with no end date and recent growth.

    A plan change doesn't close the row it supersedes, so this method overstates MRR. Also,
    ``implied_annual_growth_pct`` is actually a monthly rate. Both behaviors are kept for
    comparability with past reports; ``run_rate_forecast`` corrects them.
    """
    open_amount = when(is_billed() & col("end_date").isNull(), col("mrr_amount"))
    return _build_forecast(ledger, open_amount, settings).withColumn(
        "implied_annual_growth_pct", percent("avg_monthly_growth", "current_mrr", 1)
    )


def run_rate_forecast(ledger: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return a single-row ARR forecast from summed movements, with uncompounded annual growth."""
    annual_growth = col("avg_monthly_growth") * MONTHS_PER_YEAR
    return _build_forecast(ledger, col("mrr_delta"), settings).withColumn(
        "annual_growth_pct", percent(annual_growth, "current_mrr", 1)
    )


def forecast_backtest(ledger: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Backtest ``run_rate_forecast`` from every month with a known outcome and report the error."""
    trailing_months = settings.trailing_months
    horizon_months = settings.horizon_months
    monthly_df = (
        ledger.groupBy(col("event_month").alias("origin_month"))
        .agg(sum_money("mrr_delta").alias("net"))
        .withColumn("month", month_index("origin_month"))
    )
    month_window = Window.orderBy("month")
    trailing_window = month_window.rowsBetween(1 - trailing_months, Window.currentRow)
    horizon_window = month_window.rangeBetween(
        Window.unboundedPreceding, horizon_months
    )
    backtest_df = monthly_df.withColumns(
        {
            "origin_mrr": to_money(F.sum("net").over(month_window)),
            "avg_monthly_growth": ratio(
                F.sum("net").over(trailing_window), count("*").over(trailing_window), 2
            ),
            "actual_arr": to_money(F.sum("net").over(horizon_window) * MONTHS_PER_YEAR),
            "last_month": F.max("month").over(Window.partitionBy()),
        }
    )
    projected_arr = _projected_arr("origin_mrr", horizon_months)
    return (
        backtest_df.filter(col("month") + horizon_months <= col("last_month"))
        .select(
            "origin_month",
            "origin_mrr",
            "avg_monthly_growth",
            projected_arr.alias("projected_arr"),
            "actual_arr",
            percent(projected_arr - col("actual_arr"), "actual_arr", 2).alias(
                "error_pct"
            ),
        )
        .orderBy("origin_month")
    )


def run_rate_reconciliation(ledger: DataFrame) -> DataFrame:
    """Reconcile three measures of current MRR for each source.

    The measures are rows with no end date, summed movements, and each customer's latest amount.
    ``drifting_customers`` counts the customers for whom the last two differ. When dates tie, a
    cancellation is treated as the later row.
    """
    is_churn = type_is(CHURN)
    amount_cents = to_cents("mrr_amount")
    sortable_state = struct(
        "start_date",
        is_churn.alias("left"),
        "subscription_id",
        amount_cents.alias("cents"),
    )
    # Taking the max of a struct uses a sort-based aggregate; a leading hash key speeds up the sort.
    customers_df = (
        ledger.filter(~type_is(UNCHANGED))
        .groupBy(F.hash("customer_id"), "customer_id", "data_source")
        .agg(
            F.sum(
                when(~is_churn & col("end_date").isNull(), amount_cents).otherwise(0)
            ).alias("open"),
            F.sum(delta_cents()).alias("moved"),
            F.max(sortable_state).alias("last"),
        )
    )
    latest_cents = when(col("last.left"), 0).otherwise(col("last.cents"))
    return customers_df.groupBy("data_source").agg(
        count("*").alias("customers"),
        from_cents(F.sum("open")).alias("open_row_mrr"),
        from_cents(F.sum("moved")).alias("ledger_mrr"),
        from_cents(F.sum(latest_cents)).alias("latest_state_mrr"),
        count_if(col("moved") != latest_cents).alias("drifting_customers"),
    )


def _build_forecast(
    ledger: DataFrame, mrr_expr: Column, settings: Settings
) -> DataFrame:
    """Compute current MRR (the sum of ``mrr_expr``) and its trend in one pass, then project ARR."""
    trailing_months = settings.trailing_months
    horizon_months = settings.horizon_months
    monthly_df = (
        ledger.groupBy("event_month")
        .agg(F.sum(mrr_expr).alias("counted"), F.sum("mrr_delta").alias("net"))
        .withColumn("recency", row_number().over(Window.orderBy(desc("event_month"))))
    )
    return monthly_df.agg(
        to_money(F.sum("counted")).alias("current_mrr"),
        to_money(F.sum("counted") * MONTHS_PER_YEAR).alias("current_arr"),
        mean(when(col("recency") <= trailing_months, col("net")), 2).alias(
            "avg_monthly_growth"
        ),
    ).withColumn("projected_arr_90d", _projected_arr("current_mrr", horizon_months))


def _projected_arr(mrr_column: str, horizon_months: int) -> Column:
    return to_money(
        (col(mrr_column) + col("avg_monthly_growth") * horizon_months) * MONTHS_PER_YEAR
    )
