"""Forecast MRR movements per plan with a linear trend and monthly seasonality, in closed form."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, struct

from revtally.functions.billing import delta_cents, type_is
from revtally.functions.dates import month_from_index, month_index
from revtally.operators.series import fill_gaps
from revtally.vocabulary import UNCHANGED

# Two full years are needed to separate trend from seasonality in every calendar month.
MIN_HISTORY_MONTHS = 24


def forecast_seasonal_movements(movements: DataFrame, prices: DataFrame) -> DataFrame:
    """Forecast monthly MRR movements by listed plan and movement type for the next twelve months.

    With one intercept per calendar month, least squares fits the slope to the deviations from
    each calendar month's means. This only requires sums, so all series are fitted in one query plan.
    """
    series_keys = ["plan_name", "mrr_type"]
    month = month_index("event_month")
    month_range = movements.agg(
        struct(F.min(month).alias("first"), F.max(month).alias("last"))
    )
    monthly_totals = (
        movements.filter(~type_is(UNCHANGED))
        .groupBy(*series_keys, month.alias("month"))
        .agg((F.sum(delta_cents()) / 100).alias("mrr"))
        .join(prices, "plan_name", "left_semi")
    )
    # Zero-fill through the forecast year so every calendar month has a row; sums are unaffected.
    seasonal_stats = (
        fill_gaps(
            monthly_totals,
            "month",
            by=series_keys,
            through=month_range.scalar()["last"] + 12,
        )
        .groupBy(*series_keys, pmod("month", lit(12)))
        .agg(
            F.max("month").alias("target"),
            F.sum("mrr").alias("total"),
            expr("sum(mrr * month) AS weighted"),
        )
        .withColumn("history", month_range.scalar())
        .filter(f"history.last - history.first + 1 >= {MIN_HISTORY_MONTHS}")
        .withColumn("years", expr("(target - history.first) div 12"))
        .withColumn("lead", expr("6 * (years + 1)"))
    )
    # Observations of a calendar month are 12 months apart, centred ``lead`` months before the target.
    series_window = Window.partitionBy(*series_keys)
    sum_cross_products = expr("sum(weighted - total * (target - lead))").over(
        series_window
    )
    sum_squares = expr("sum(12 * years * (years * years - 1))").over(series_window)
    forecast = col("total") / col("years") + sum_cross_products / sum_squares * col(
        "lead"
    )
    return seasonal_stats.select(
        *series_keys,
        month_from_index("target").alias("forecast_month"),
        forecast.alias("forecast_mrr"),
    )
