"""Exact arithmetic for money, rates and means, without floating point."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, count, expr, lit, nullifzero

from revtally.functions import Expression, as_column

MONTHS_PER_YEAR = 12


def to_money(amount: Expression) -> Column:
    """Cast an amount to the money type used in reports, ``decimal(18,2)``."""
    return as_column(amount).cast("decimal(18,2)")


def to_cents(amount: str) -> Column:
    """Convert to integer cents, whose partial sums take a quarter of a decimal's shuffle space."""
    return expr(f"bigint({amount} * 100)")


def from_cents(cents: Expression) -> Column:
    """Convert integer cents to the money type."""
    return to_money(as_column(cents) * Decimal("0.01"))


def sum_money(amount: Expression) -> Column:
    """Sum amounts and cast to the money type, returning 0 if there are no non-null values."""
    return to_money(coalesce(F.sum(as_column(amount)), lit(0)))


def ratio(numerator: Expression, denominator: Expression, scale: int) -> Column:
    """Divide and round once, half away from zero. Return null if the denominator is 0 or null."""
    return _rounded_divide(numerator, denominator, scale, factor=1)


def percent(part: Expression, total: Expression, scale: int) -> Column:
    """Return ``100 * part / total``, with the same rounding and null handling as ``ratio``."""
    return _rounded_divide(part, total, scale, factor=100)


def mean(value: Expression, scale: int) -> Column:
    """Average the non-null values and round once, half away from zero."""
    return ratio(F.sum(value), count(value), scale)


def _rounded_divide(
    numerator: Expression, denominator: Expression, scale: int, factor: int
) -> Column:
    # Avoid double rounding: decimal division and avg round to their own scale, which can turn
    # 0.00499975 into a tie. Integer division truncates one digit past the target scale instead.
    scaled = as_column(numerator).cast("decimal(28,2)") * (factor * 10 ** (scale + 1))
    quotient = call_function("div", scaled, nullifzero(as_column(denominator)))
    return (quotient * Decimal(1).scaleb(-scale - 1)).cast(f"decimal(18,{scale})")
