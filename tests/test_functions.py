"""Tests for column expressions: type parsing, rounding and timestamp arithmetic."""

import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from barmill.functions import clock, indicators, parsing, rounding


def evaluate(spark, expression, *columns) -> list:
    table = pa.table({f"c{i}": values for i, values in enumerate(columns)})
    return (
        spark.createDataFrame(table)
        .select(expression(*map(col, table.column_names)))
        .toArrow()[0]
        .to_pylist()
    )


def assert_maps(spark, expression, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, expression, list(cases)))) == cases


def test_to_day_requires_valid_complete_dates(spark):
    leap_day = date(2024, 2, 29)
    valid = dict.fromkeys(
        ["2024-02-29", " 2024-02-29 ", "2024-02-29T23:00-05:00", "2024-02-29 x"],
        leap_day,
    )
    invalid = dict.fromkeys(
        ["2023-02-29", "2024-2-9", "2024", "02/29/2024", "2024-02-291", "", None]
    )
    assert_maps(spark, parsing.to_day, valid | invalid)


def test_to_price_accepts_only_finite_numbers_or_nan(spark):
    valid = {"1.5": 1.5, " -2 ": -2.0, "1.2e+02": 120.0, ".5": 0.5, "+3.": 3.0}
    invalid = dict.fromkeys(
        ["1,5", "inf", "Infinity", "1e999", "nan", "1d", "0x10", "1 2", "", None]
    )
    assert_maps(spark, parsing.to_price, valid | invalid)
    assert math.isnan(evaluate(spark, parsing.to_price, [" NaN"])[0])


def test_to_volume_truncates_without_losing_integer_precision(spark):
    valid = {
        "100.0": 100,
        "7.75": 7,
        "-0.5": 0,
        "-7.75": -7,
        "1.677e+04": 16770,
        "1e-999999999": 0,
        " 8 ": 8,
    }
    high_precision = {
        "9007199254740993.0": 2**53 + 1,
        str(2**63 - 1): 2**63 - 1,
        "0.99999999999999999999999": 0,
    }
    invalid = dict.fromkeys(
        [str(2**63), "1e30", "1e999999999", "NaN", "1,000", "1.0.75", "", None]
    )
    assert_maps(spark, parsing.to_volume, valid | high_precision | invalid)


def test_timestamps_in_dst_gap_are_preserved(spark):
    timestamps = [
        "2024-03-10T02:30:00",
        "2024-03-10T02:30:00.120000",
        "1969-12-31T23:59:59.000001",
    ]

    def round_trip(text):
        return clock.format_iso_timestamp(
            clock.from_micros(clock.to_micros(parsing.parse_fetch_time(text)))
        )

    def floor_to_hour(text):
        return clock.from_micros(
            clock.floor_to_interval(
                clock.to_micros(parsing.parse_fetch_time(text)), clock.HOUR
            )
        )

    assert evaluate(spark, round_trip, timestamps) == timestamps
    assert evaluate(spark, floor_to_hour, timestamps[1:]) == [
        datetime(2024, 3, 10, 2),
        datetime(1969, 12, 31, 23),
    ]


def round_with_decimal(value: float, places: int) -> float:
    with localcontext(prec=400):
        return float(
            Decimal(repr(value)).quantize(Decimal(10) ** -places, ROUND_HALF_UP)
        )


@pytest.mark.parametrize("places", [2, 4, 6])
def test_rounding_matches_decimal_at_and_near_ties(spark, places):
    rng = random.Random(places)
    prefixes = [
        rng.randrange(-(10**num_digits), 10**num_digits)
        for num_digits in range(1, 14)
        for _ in range(300)
    ]
    ties = [float(f"{prefix}5e-{places + 1}") for prefix in prefixes]
    values = [
        *ties,
        *(
            math.nextafter(tie, direction)
            for tie in ties
            for direction in (-math.inf, math.inf)
        ),
    ]
    expected = [round_with_decimal(value, places) for value in values]
    assert (
        evaluate(spark, lambda value: rounding.round_half_up(value, places), values)
        == expected
    )
    fixed_point_values = evaluate(
        spark, lambda value: rounding.fixed_point(value, places), values
    )
    assert fixed_point_values == [
        int(Decimal(repr(value)).scaleb(places)) for value in expected
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=50))
def test_rounding_matches_decimal_for_any_finite_double(spark, values):
    rounded = evaluate(spark, lambda value: rounding.round_half_up(value, 4), values)
    assert rounded == [round_with_decimal(value, 4) for value in values]


def test_rounding_preserves_nan_and_null_and_avoids_negative_zero(spark):
    rounded = evaluate(
        spark,
        lambda value: rounding.round_half_up(value, 4),
        [math.nan, None, -1e-9, math.inf],
    )
    assert list(map(repr, rounded)) == ["nan", "None", "0.0", "inf"]


def test_volume_ratio_is_exact(spark):
    ratios = evaluate(
        spark, indicators.volume_ratio, [201, 5, 2**63 - 1], [200, 0, 2**61]
    )
    assert ratios == [1.01, None, 4.0]


def test_trend_signal_is_neutral_for_equal_or_null_averages(spark):
    signals = evaluate(
        spark,
        indicators.trend_signal,
        [2.0, 1.0, 1.0, None, 1.0],
        [1.0, 2.0, 1.0, 1.0, None],
    )
    assert signals == ["bullish", "bearish", "neutral", "neutral", "neutral"]
