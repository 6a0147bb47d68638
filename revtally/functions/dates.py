"""Date arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    expr,
    format_string,
    lit,
    month,
    quarter,
    trunc,
    year,
)

from revtally.functions import Expression, as_column

ALL_TIME = "all"

_EPOCH = date(1970, 1, 1)
_SECONDS_PER_DAY = 86_400


def date_literal(day: date) -> str:
    """Format a date as a SQL literal, bypassing the JVM's default time zone and calendar."""
    return f"DATE '{day.isoformat()}'"


def month_start(date_col: Expression) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(as_column(date_col), "month")


def in_months(
    date_col: str, first_month: date | None, last_month: date | None
) -> Column:
    """Return whether a date is in the inclusive month range. A ``None`` bound is open-ended."""
    lower_bound = (
        f"{date_col} >= trunc({date_literal(first_month)}, 'month')"
        if first_month
        else "true"
    )
    upper_bound = (
        f"{date_col} <= last_day({date_literal(last_month)})" if last_month else "true"
    )
    return expr(f"{lower_bound} AND {upper_bound}")


def month_index(date_col: str) -> Column:
    """Return the number of months since January 1970, for month differences and sequences."""
    return expr(
        f"year({date_col}) * 12 + month({date_col}) - {_EPOCH.year * 12 + _EPOCH.month}"
    )


def month_from_index(index: Expression) -> Column:
    """Convert a ``month_index`` value to the first day of that month."""
    return add_months(expr(date_literal(_EPOCH)), as_column(index))


def full_months_between(start: str, end: str) -> Column:
    """Count calendar months between two dates, minus one if ``end`` has an earlier day of month."""
    return (
        month_index(end) - month_index(start) - expr(f"int(day({end}) < day({start}))")
    )


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / {_SECONDS_PER_DAY})))"
    )


def period_label(date_col: Expression, granularity: str) -> Column:
    """Label a date by month ('2021-07'), quarter ('2021-Q3'), year ('2021') or all time ('all')."""
    if granularity == "month":
        return format_string("%04d-%02d", year(date_col), month(date_col))
    if granularity == "quarter":
        return format_string("%04d-Q%d", year(date_col), quarter(date_col))
    if granularity == "year":
        return format_string("%04d", year(date_col))
    if granularity == ALL_TIME:
        return lit(ALL_TIME)
    raise ValueError(f"unknown period level: {granularity!r}")
