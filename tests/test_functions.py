"""Tests for type conversion and text cleaning, using examples and Python reference results for generated strings."""

from __future__ import annotations

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from tests.awkward import DST_GAP_TIMESTAMP
from tests.builders import generate_all_strings
from tillhouse.functions import convert, dates, measures, text


@pytest.fixture
def apply(spark):
    def evaluate(column: Column, inputs) -> dict:
        df = spark.createDataFrame([(value,) for value in inputs], "value string")
        return dict(df.select("value", column).collect())

    return evaluate


def test_to_integer_accepts_only_optionally_signed_digits(apply):
    inputs = generate_all_strings("07+-. e\t", 4)
    expected = {
        value: int(value) if re.fullmatch(r"[+-]?\d+", value.strip(" ")) else None
        for value in inputs
    }
    assert apply(convert.to_integer("value"), inputs) == expected


def test_to_integer_returns_null_on_overflow_or_invalid_input(apply):
    expected = {
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    } | dict.fromkeys([str(2**63), "7\n", "٧", None])
    assert apply(convert.to_integer("value"), expected) == expected
    assert apply(convert.to_integer("value", "int"), [str(2**31)]) == {str(2**31): None}


def test_to_decimal_requires_plain_notation_and_rounds_half_away_from_zero(apply):
    def parse_decimal(value: str) -> Decimal | None:
        digits = re.sub("^[+-]", "", value.strip(" ")).replace(".", "", 1)
        return (
            Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if digits.isdigit()
            else None
        )

    inputs = generate_all_strings("45-. e,", 5)
    assert apply(convert.to_decimal("value"), inputs) == {
        value: parse_decimal(value) for value in inputs
    }


def test_to_decimal_checks_overflow_after_rounding(apply):
    expected = {
        "999.994": Decimal("999.99"),
        "999.995": None,
        "0." + "4" * 60: Decimal("0.44"),
        "0" * 60 + "1": 1,
    }
    assert apply(convert.to_decimal("value", "decimal(5,2)"), expected) == expected


@pytest.mark.parametrize(
    ("day_first", "style"), [(False, "%m/%d/%Y"), (True, "%d/%m/%Y")]
)
def test_to_date_accepts_only_valid_calendar_dates(apply, day_first, style):
    def parse_date(value: str) -> date | None:
        try:
            return datetime.strptime(value, style).date()
        except ValueError:
            return None

    parts = [*map(str, range(33)), "00", "02", "09"]
    inputs = [
        "/".join(fields)
        for fields in product(
            parts, parts, ["0000", "0001", "1582", "1900", "2000", "2023", "2024"]
        )
    ]
    assert apply(convert.to_date("value", day_first), inputs) == {
        value: parse_date(value) for value in inputs
    }


def test_to_date_returns_null_for_unsupported_formats(apply):
    invalid_dates = [
        "99/99/2025",
        "2016-11-08",
        "11/8/16",
        "11/8/2016 10:00",
        "11/8/02016",
        "11/8/2016\n",
        "",
        None,
    ]
    expected = {" 11/8/2016 ": date(2016, 11, 8), **dict.fromkeys(invalid_dates)}
    assert apply(convert.to_date("value"), expected) == expected


def test_is_negative_decimal_checks_raw_string_not_rounded_value(apply):
    expected = {
        "-0.001": True,
        " -5 ": True,
        "-" + "9" * 50: True,
        "-0.00": False,
        "-1e3": False,
        None: False,
    }
    assert apply(convert.is_negative_decimal("value"), expected) == expected


def test_clean_text_trims_only_spaces(apply):
    expected = {
        " a b ": "a b",
        "\ta": "\ta",
        "\u00a0": "\u00a0",
        "   ": "UNKNOWN",
        "": "UNKNOWN",
        None: "UNKNOWN",
    }
    assert apply(text.clean_text("value"), expected) == expected


def test_upper_casing_keeps_accents_and_folding_removes_them(apply):
    assert apply(text.clean_upper("value"), [" São Paulo "]) == {
        " São Paulo ": "SÃO PAULO"
    }
    expected = {
        " São Paulo ": "SAO PAULO",
        "Sa\u0303o": "SAO",
        "çñ": "CN",
        "Ørn": "ØRN",
        " \u0301 ": "UNKNOWN",
    }
    assert apply(text.fold_accents("value"), expected) == expected


def test_timestamps_ignore_session_time_zone(spark):
    timestamp = dates.timestamp_ntz_literal(DST_GAP_TIMESTAMP)
    row = (
        spark.range(1)
        .select(
            dates.hour_start(timestamp).cast("string"), dates.epoch_micros(timestamp)
        )
        .first()
    )
    assert tuple(row) == (
        "2024-03-10 02:00:00",
        (DST_GAP_TIMESTAMP - dates.EPOCH) // dates.MICROSECOND,
    )


def test_safe_divide_returns_null_for_zero_or_null_divisor(spark):
    ratios = (
        measures.safe_divide(F.lit(1), F.lit(divisor)) for divisor in (4, 0, None)
    )
    assert tuple(spark.range(1).select(*ratios).first()) == (0.25, None, None)
