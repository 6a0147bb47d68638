"""Expressions for parsing the loosely typed columns of the customer snapshot."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def normalize_text(col_name: str) -> Column:
    """Cast a column to string, trim spaces and lowercase it."""
    return expr(_normalize_text_sql(col_name))


def normalized_equals(col_name: str, value: str = "yes") -> Column:
    """Compare the normalized column to ``value``. Null-safe: a null input returns false."""
    return expr(f"{_normalize_text_sql(col_name)} <=> {value!r}")


def is_paying() -> Column:
    """Return whether the customer has recurring revenue, meaning a positive monthly charge."""
    return expr("monthly_charges > 0")


def has_valid_tenure() -> Column:
    """Return whether tenure is non-negative and therefore usable as a duration."""
    return expr("tenure >= 0")


def churn_label() -> Column:
    """Parse ``churn`` as a boolean: true for 'Yes', false for 'No' and null otherwise."""
    return expr(
        f"CASE {_normalize_text_sql('churn')} WHEN 'yes' THEN true WHEN 'no' THEN false END"
    )


def _normalize_text_sql(col_name: str) -> str:
    return f"lower(trim(CAST(`{col_name}` AS string)))"
