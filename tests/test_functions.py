"""Test column expressions against pure Python reference implementations."""

import re
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, transform

from tallystar.functions import csv
from tallystar.functions.dates import CALENDAR_ATTRIBUTES, date_key_to_date
from tallystar.functions.money import rounded_ratio
from tallystar.operators.frames import create_local_df
from tallystar.retail import ORDER_LINES

AMOUNTS = st.decimals(-(10**9), 10**9, places=4)


def reference_rounded_ratio(numerator: Decimal, denominator: Decimal) -> Decimal | None:
    if denominator == 0:
        return None
    quotient = Fraction(numerator) / Fraction(denominator)
    return Decimal(
        int(abs(quotient) * 10000 + Fraction(1, 2)) * (-1 if quotient < 0 else 1)
    ).scaleb(-4)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=30, max_size=60))
@example(
    [
        (Decimal(n), Decimal(d))
        for n, d in [(1, 20001), (1, 20000), (-1, 20000), (1, -20000), (5, 0)]
    ]
)
@example([(Decimal(10**12), Decimal("20000000000000000.0001"))])
def test_rounded_ratio_avoids_double_rounding(spark, pairs):
    input_df = create_local_df(spark, pairs, "n decimal(22,4), d decimal(22,4)")
    ratios_df = input_df.select(rounded_ratio(col("n"), col("d"), 4))
    assert [row[0] for row in ratios_df.collect()] == [
        reference_rounded_ratio(*pair) for pair in pairs
    ]


def test_date_key_to_date_parses_only_valid_keys(spark):
    def parse_date_key(key):
        try:
            return (
                date(key // 10000, key // 100 % 100, key % 100)
                if key >= 10**7
                else None
            )
        except ValueError:
            return None

    keys = [
        year * 10000 + month_day
        for year in (999, 1000, 1900, 2000, 2012, 2014, 9999)
        for month_day in range(1400)
    ]
    keys += [-20140101, 2**31 - 1, -(2**31), 20149999]
    dates_df = create_local_df(spark, [(key,) for key in keys], "key int").select(
        "key", date_key_to_date("key")
    )
    assert dict(dates_df.collect()) == {key: parse_date_key(key) for key in keys}


def test_calendar_attributes_for_sunday_and_null_date(spark):
    dates_df = (
        create_local_df(spark, [(date(2014, 3, 9),), (None,)], "day date")
        .repartition(1)
        .orderBy(desc("day"))
    )
    sunday_row, null_row = dates_df.select(
        *(attribute(col("day")) for attribute in CALENDAR_ATTRIBUTES.values())
    ).collect()
    assert tuple(sunday_row) == (
        20140309,
        2014,
        1,
        3,
        "Março",
        date(2014, 3, 1),
        "2014-03",
        7,
        "Domingo",
    )
    assert set(null_row) == {None}


def reference_parse_fields(line: str) -> list[str] | None:
    fields, pending = [], None
    for token in line.split(","):
        pending = token if pending is None else f"{pending},{token}"
        if pending.count('"') % 2 == 0:
            if '"' in pending and not re.fullmatch(r'"([^"]|"")*"', pending):
                return None
            fields.append(
                pending[1:-1].replace('""', '"') if '"' in pending else pending
            )
            pending = None
    return fields if pending is None else None


def test_split_fields_follows_rfc_4180_for_all_short_lines(spark):
    lines = [
        "".join(chars) for length in range(9) for chars in product('a,"', repeat=length)
    ]
    fields = transform(csv.split_fields(col("line")), csv.unescape)
    parsed_df = create_local_df(
        spark, [(line,) for line in lines], "line string"
    ).select("line", fields)
    assert dict(parsed_df.collect()) == {
        line: reference_parse_fields(line) for line in lines
    }


@pytest.mark.parametrize(
    "column, expected",
    [
        (
            "quantity",
            {
                "-007": -7,
                "2147483648": None,
                "+1": None,
                " 1": None,
                "1\n": None,
                "1.0": None,
                "": None,
            },
        ),
        (
            "discount",
            {
                "-0.00005": Decimal("-0.0001"),
                "9.99995": None,
                ".5": None,
                "1e0": None,
                "NaN": None,
            },
        ),
        (
            "order_date",
            {
                "0001-01-01": date.min,
                "0000-01-01": None,
                "2013-02-30": None,
                "2013-2-3": None,
            },
        ),
        (
            "order_id",
            {
                " a ": " a ",
                "📦" * 20: "📦" * 20,
                "a" * 21: None,
                '""' * 20: '"' * 20,
                "": None,
            },
        ),
    ],
)
def test_parse_value_casts_to_declared_type_or_returns_null(spark, column, expected):
    input_df = create_local_df(spark, [(text,) for text in expected], "text string")
    assert (
        dict(
            input_df.select(
                "text", csv.parse_value(col("text"), *ORDER_LINES.pick(column))
            ).collect()
        )
        == expected
    )
