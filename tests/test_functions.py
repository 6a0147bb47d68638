from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from revtally.functions import dates, money
from revtally.sources.inputs import create_small_dataframe
from tests.building import format_rows

AMOUNTS = st.decimals(min_value=-(10**10), max_value=10**10, places=2)


def exact_percent(numerator: Decimal, denominator: Decimal) -> Decimal | None:
    if denominator == 0:
        return None
    basis_points = Fraction(numerator) / Fraction(denominator) * 10_000
    return Decimal(int(abs(basis_points) + Fraction(1, 2))) / (
        100 if basis_points >= 0 else -100
    )


@settings(max_examples=10)
@given(st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=20, max_size=200))
@example([(Decimal(201), Decimal(20_000)), (Decimal(-201), Decimal(20_000))])
@example([(Decimal("499999.99"), Decimal(10**10)), (Decimal(1), Decimal(0))])
def test_percent_is_rounded_once_half_away_from_zero(spark, pairs):
    df = create_small_dataframe(spark, pairs, "part decimal(18,2), whole decimal(18,2)")
    result = df.select(money.percent("part", "whole", 2)).collect()
    assert [row[0] for row in result] == [exact_percent(*pair) for pair in pairs]


def test_mean_just_below_midpoint_rounds_down(spark):
    amounts_df = spark.range(20_001).selectExpr("if(id < 10000, 0.01, 0.00) AS amount")
    assert format_rows(amounts_df.agg(money.mean("amount", 2))) == ["0.00"]


def test_full_months_between_excludes_partial_months(spark):
    start_date = date(2019, 1, 31)
    end_dates = [
        date(2019, 2, 28),
        date(2019, 3, 31),
        date(2020, 2, 29),
        date(2020, 3, 1),
    ]
    df = create_small_dataframe(
        spark,
        [(start_date, end_date) for end_date in end_dates],
        "start date, end date",
    )
    assert format_rows(df.select(dates.full_months_between("start", "end"))) == [
        "0",
        "2",
        "12",
        "13",
    ]


def test_month_index_round_trips_to_month_start(spark):
    days = [date(1900, 1, 31), date(1969, 12, 2), date(2023, 10, 1), date(9999, 12, 31)]
    df = create_small_dataframe(spark, [(day,) for day in days], "day date")
    months_df = df.select(dates.month_from_index(dates.month_index("day")))
    assert format_rows(months_df) == [str(day.replace(day=1)) for day in days]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps_df = spark.range(-1, 1).selectExpr("timestamp_micros(id) AS instant")
    assert format_rows(timestamps_df.select(dates.utc_date("instant"))) == [
        "1969-12-31",
        "1970-01-01",
    ]


def test_period_labels(spark):
    df = create_small_dataframe(spark, [(date(2021, 7, 9),)], "day date")
    labels = (
        dates.period_label("day", level)
        for level in ("month", "quarter", "year", "all")
    )
    assert format_rows(df.select(*labels)) == ["2021-07 2021-Q3 2021 all"]
    with pytest.raises(ValueError, match="fortnight"):
        dates.period_label("day", "fortnight")
