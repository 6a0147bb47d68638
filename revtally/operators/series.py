"""Helpers for time series that have one row per period, or per group and period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import coalesce, col, explode, lead, sequence, when, xxhash64

from revtally.functions import Expression
from revtally.operators.partitioning import repartition_by_size

# Partition key for windows over ``customer_timelines``.
CUSTOMER_KEY = ("customer_hash", "customer_id")


def customer_timelines(rows: DataFrame) -> DataFrame:
    """Repartition by customer and add a hash sort key for window functions.

    The input should already be reduced to a few rows per customer and day. IDs often share their
    first eight bytes, the prefix that Spark's sort compares without fetching the row, so customers
    are sorted by hash first. Repartitioning here keeps the hash and any window-only columns out of
    the shuffle.
    """
    repartitioned = repartition_by_size(rows, "customer_id")
    return repartitioned.withColumn("customer_hash", xxhash64("customer_id"))


def customer_window() -> WindowSpec:
    """Return a window over all of a customer's rows in ``customer_timelines``."""
    return Window.partitionBy(*CUSTOMER_KEY)


def cumulative_window(period: Expression, by: Sequence[str] = ()) -> WindowSpec:
    """Return a window over a group's rows up to and including the current row."""
    window = Window.partitionBy(*by).orderBy(period)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_window(period: Expression, by: Sequence[str] = ()) -> WindowSpec:
    """Return a window over a group's rows before the current row."""
    return (
        Window.partitionBy(*by)
        .orderBy(period)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def fill_gaps(
    series: DataFrame,
    period: str,
    by: Sequence[str] = (),
    through: Column | None = None,
) -> DataFrame:
    """Add a zero-filled row for each missing value of the integer column ``period``.

    Each group is filled from its first period to ``through``, which defaults to its last period.
    All other columns must be additive measures, for which a missing period means 0.
    """
    measure_cols = [name for name in series.columns if name not in (*by, period)]
    next_period = lead(period).over(Window.partitionBy(*by).orderBy(period))
    end_period = col(period) if through is None else through
    exploded = series.withColumn(
        "quiet_until", coalesce(next_period - 1, end_period)
    ).withColumn("filled", explode(sequence(period, "quiet_until")))
    is_original_row = col("filled") == col(period)
    return exploded.select(
        *by,
        col("filled").alias(period),
        *(
            when(is_original_row, col(name)).otherwise(0).alias(name)
            for name in measure_cols
        ),
    )
