"""Seven data quality tests for the ledger. Each returns its failures, so an empty result passes.

Manually entered rows are also tested, so types and statuses are matched case-insensitively.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    when,
)

DUPLICATE_NEW = "duplicate_new"
DUPLICATE_IDS = "duplicate_ids"

# Row-level tests, mapped to their failure predicates. A null amount does not fail any test.
ROW_TESTS = {
    "churn_sign": "mrr_delta >= 0 AND lower(mrr_type) = 'churn'",
    "new_has_previous": "previous_mrr IS NOT NULL AND lower(mrr_type) = 'new'",
    "nonpositive_mrr": "mrr_amount <= 0",
    "expansion_sign": "mrr_delta <= 0 AND lower(mrr_type) = 'expansion'",
    "cancelled_end_date": "end_date IS NULL AND lower(status) = 'cancelled'",
}

# All tests, ordered by test number.
TEST_NAMES = (DUPLICATE_NEW, *ROW_TESTS, DUPLICATE_IDS)


def find_duplicate_signups(ledger: DataFrame) -> DataFrame:
    """Return customers with more than one signup across all sources."""
    return _find_duplicate_keys(
        ledger.filter("lower(mrr_type) = 'new'"), "customer_id", "new_count"
    )


def duplicate_ids(ledger: DataFrame) -> DataFrame:
    """Return event IDs that appear in multiple rows, whether or not the rows are identical."""
    return _find_duplicate_keys(ledger, "subscription_id", "cnt")


def find_failing_rows(ledger: DataFrame, test_name: str) -> DataFrame:
    """Return the rows that fail the given test in ``ROW_TESTS``."""
    return ledger.filter(ROW_TESTS[test_name])


def row_failures(ledger: DataFrame) -> DataFrame:
    """Run all row-level tests in one pass, returning one row per failure, ``test_name`` first."""
    fails_any = " OR ".join(f"({condition})" for condition in ROW_TESTS.values())
    failed_tests = array(
        *(when(expr(condition), name) for name, condition in ROW_TESTS.items())
    )
    exploded_df = ledger.filter(fails_any).select(
        explode(failed_tests).alias("test_name"), "*"
    )
    return exploded_df.filter(col("test_name").isNotNull())


def summarize_test_results(
    duplicate_signups_df: DataFrame,
    row_failures_df: DataFrame,
    duplicate_ids_df: DataFrame,
) -> DataFrame:
    """Return one row per test with its failure count and whether it passed.

    Takes the outputs of ``find_duplicate_signups``, ``row_failures`` and
    ``duplicate_ids``.
    """
    all_failures_df = (
        row_failures_df.select("test_name")
        .union(duplicate_signups_df.select(lit(DUPLICATE_NEW)))
        .union(duplicate_ids_df.select(lit(DUPLICATE_IDS)))
    )
    failure_counts = array(*(count_if(col("test_name") == name) for name in TEST_NAMES))
    return (
        all_failures_df.agg(failure_counts.alias("counts"))
        .select(posexplode("counts").alias("place", "failures"))
        .selectExpr("place + 1 AS test_no", "failures", "failures = 0 AS passed")
    )


def _find_duplicate_keys(df: DataFrame, key: str, count_column: str) -> DataFrame:
    counts_df = (
        df.filter(col(key).isNotNull()).groupBy(key).agg(count("*").alias(count_column))
    )
    return counts_df.filter(col(count_column) > 1)
