"""Test column expressions on individual values."""

import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col

from runrate.functions import billing, hashing, money, parsing, periods
from runrate.sources.literals import create_literal_df


def evaluate(spark, expression, schema, rows):
    return [
        value
        for (value,) in create_literal_df(spark, rows, schema)
        .select(expression)
        .collect()
    ]


# The unparseable values are synthetic and deliberately malformed.
@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            parsing.parse_text,
            {" a ": " a ", "NA": "NA", "NULL": "NULL", "\t": "\t"},
            [],
        ),
        (
            parsing.parse_price,
            {
                " 12 ": Decimal("12.00"),
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "0.004" + "9" * 60: 0,
            },
            ["TBD", "1,250.00", "1e3", "+5", ".5", "5.", "5\n", "\t5", "١٢", "1" * 13],
        ),
        (
            parsing.parse_whole_number,
            {" 7 ": 7, "-1": -1},
            ["unlimited", "7.0", "1" * 10],
        ),
        (
            parsing.parse_date,
            {" 2020-02-29 ": date(2020, 2, 29), "9999-12-31": date.max},
            ["2023-02-29", "2024-1-5", "2024", "2024-01-05 00:00:00", "0000-01-01"],
        ),
        (
            parsing.parse_time,
            {" 2024-01-05 11:00:00": datetime(2024, 1, 5, 11)},
            [
                "2024-01-05",
                "2024-01-05T11:00:00",
                "2024-01-05 24:00:00",
                "2024-01-05 11:00:00Z",
            ],
        ),
    ],
)
def test_values_are_parsed_strictly(spark, parse, readable, unreadable):
    expected = readable | dict.fromkeys([None, "", "   ", *unreadable])
    actual = evaluate(
        spark, parse("cell"), "cell string", [(raw_value,) for raw_value in expected]
    )
    assert dict(zip(expected, actual, strict=True)) == expected


def test_float_amounts_round_half_up_from_decimal_representation(spark):
    rng = Random(1)
    amounts = [
        1.005,
        2.675,
        -0.005,
        100 / 12,
        *(rng.randrange(-(10**14), 10**14) / 1000 for _ in range(500)),
    ]
    expected = [
        Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount in amounts
    ]
    assert (
        evaluate(spark, money.round_to_cents("amount"), "amount double", zip(amounts))
        == expected
    )


def test_non_finite_and_out_of_range_amounts_become_null(spark):
    amounts = [None, math.nan, math.inf, -math.inf, 1e12, -1e12]
    assert set(
        evaluate(spark, money.round_to_cents("amount"), "amount double", zip(amounts))
    ) == {None}


def test_division_rounds_half_away_from_zero_and_returns_null_for_zero_divisor(spark):
    rows = [(Decimal("0.05"), 2), (Decimal("-0.05"), 2), (Decimal("1.00"), 0)]
    quotients = evaluate(
        spark,
        money.divide_to_cents("amount", "n"),
        f"amount {money.TOTAL}, n bigint",
        rows,
    )
    assert quotients == [Decimal("0.03"), Decimal("-0.03"), None]


def test_annual_price_is_used_only_when_billing_cycle_is_exactly_annual(spark):
    rows = [
        (cycle, Decimal("49.00"), Decimal("490.00"))
        for cycle in ("annual", "Annual", "monthly", None)
    ]
    schema = f"billing_cycle string, monthly_price_usd {money.MONEY}, annual_price_usd {money.MONEY}"
    assert evaluate(spark, billing.monthly_revenue(), schema, rows) == [
        Decimal("40.83"),
        49,
        49,
        49,
    ]
    assert evaluate(spark, billing.contracted_arr(), schema, rows) == [
        490,
        None,
        None,
        None,
    ]


def test_leap_day_anniversary_is_february_28_in_non_leap_years(spark):
    days = [date(2021, 2, 27), date(2021, 2, 28), date(2024, 2, 28), date(2024, 2, 29)]
    rows = [(date(2020, 2, 29), day) for day in days]
    assert evaluate(
        spark, billing.full_years(col("day")), "start_date date, day date", rows
    ) == [0, 1, 3, 4]


def test_hash_diff_omits_nulls_and_their_separators(spark):
    rows = [("active", None, Decimal("10000000"))]
    actual = evaluate(
        spark,
        hashing.hash_diff("a", "b", "c"),
        f"a string, b string, c {money.MONEY}",
        rows,
    )
    assert actual == [sha256(b"active|10000000.00").hexdigest()]


def test_month_number_round_trips_to_same_month(spark):
    rows = zip([date(1969, 12, 31), date(1970, 1, 1), date(2024, 2, 29)])
    month_key = periods.month_key(periods.month_start(periods.month_number("day")))
    assert evaluate(spark, month_key, "day date", rows) == [
        "1969-12",
        "1970-01",
        "2024-02",
    ]


def test_period_is_closed_on_its_last_day():
    assert [periods.last_closed_month(date(1970, 2, day)) for day in (27, 28)] == [0, 1]
    assert [periods.last_closed_year(date(2024, 12, day)) for day in (30, 31)] == [
        2023,
        2024,
    ]
