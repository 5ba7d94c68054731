"""Tests for parsing raw strings into typed columns. The malformed values are synthetic."""

from __future__ import annotations

import csv
import itertools
import math
import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from loanstrata.functions.numbers import rounded_ratio
from loanstrata.functions.parsing import (
    decimal_number,
    is_blank,
    iso_date,
    mixed_date,
    whole_number,
)
from loanstrata.functions.periods import shift_months
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.folders import create_df

INVALID_DATES = [
    None,
    "",
    "2025-2-3",
    "2025-02-30",
    "2023-02-29",
    " 2025-03-01",
    "2025-03-01 ",
    "2025-03-01\n",
    "2025-03-01 10:00",
    "0000-01-01",
    "31/02/2025",
    "1/5/2025",
    "05/14/2025",
    "2025",
    "soon",
]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "1250,00",
    "64.0%",
    "1d",
    "0x10",
    "\t5",
    "5\n",
    "1 2",
    "nan",
    "inf",
    "+Infinity",
    "-",
]
INT32 = st.integers(-(2**31), 2**31 - 1)

CASES = {
    iso_date: dict.fromkeys([*INVALID_DATES, "14/05/2025"])
    | {"2024-02-29": date(2024, 2, 29), "0001-01-01": date.min},
    mixed_date: dict.fromkeys(INVALID_DATES)
    | {"2025-05-04": date(2025, 5, 4), "04/05/2025": date(2025, 5, 4)},
    decimal_number: dict.fromkeys([*INVALID_NUMBERS, "1e", "."])
    | {
        " 75.25 ": 75.25,
        "1.250E+04": 12500.0,
        "-.5": -0.5,
        "+5.": 5.0,
        "NaN": math.nan,
        "-Infinity": -math.inf,
    },
    whole_number: dict.fromkeys([*INVALID_NUMBERS, "12.7", "12.0", "1e1", "2147483648"])
    | {" 12 ": 12, "+6": 6, "007": 7, "-2147483648": -(2**31)},
    is_blank: {
        None: True,
        "": True,
        "   ": True,
        "\t": False,
        "\N{NO-BREAK SPACE}": False,
        " a ": False,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parse", CASES, ids=lambda parse: parse.__name__)
def test_parsing_is_strict_regardless_of_ansi_mode(spark, parse, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    raw_df = create_df(session, [(text,) for text in CASES[parse]], "text STRING")
    assert_rows_equal(raw_df.select("text", parse(col("text"))), CASES[parse].items())


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    values=st.lists(
        st.tuples(st.dates(), st.floats(allow_nan=False, allow_infinity=False), INT32),
        min_size=20,
    )
)
def test_dates_and_numbers_round_trip_through_strings(spark, values):
    records = [
        (str(day), f"{day:%d/%m}/{day.year:04d}", f" {double!r}", f"{integer:+d} ")
        for day, double, integer in values
    ]
    raw_df = create_df(
        spark, records, "iso STRING, day_first STRING, real STRING, whole STRING"
    )
    parsers = (iso_date, mixed_date, decimal_number, whole_number)
    parsed_df = raw_df.select(
        *[
            parse(raw_df[name]).alias(name)
            for parse, name in zip(parsers, raw_df.columns)
        ]
    )
    assert collect_rows(parsed_df) == [
        (day, day, double, integer) for day, double, integer in values
    ]


def test_rounded_ratio_rounds_half_away_from_zero_and_handles_zero_divisor(spark):
    cases = [
        (1, 32, 0.0313),
        (-1, 32, -0.0313),
        (3, 20000, 0.0002),
        (2, 3, 0.6667),
        (1, 0, None),
        (None, 5, None),
    ]
    ratios_df = create_df(spark, cases, "hits BIGINT, base BIGINT").withColumn(
        "ratio", rounded_ratio("hits", "base")
    )
    assert_rows_equal(ratios_df, cases)


def test_shift_months_clamps_to_month_end():
    assert shift_months(date(2024, 3, 31), -1) == date(2024, 2, 29)
    assert shift_months(date(2026, 1, 15), -47) == date(2022, 2, 15)
