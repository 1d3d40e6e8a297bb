"""Tests for the Gold KPIs against hand-computed values and exact fractions."""

import math
import random
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barmill import schemas
from barmill.operators.bars import current_bars
from barmill.operators.incremental import (
    bars_since,
    recompute_affected_bars,
    recompute_for_run,
)
from barmill.operators.kpis import gold_rows
from tests.building import (
    make_silver_row,
    column,
    day,
    make_dataframe,
    make_silver_series,
)
from tests.comparing import assert_same_rows


def gold(spark, rows) -> list:
    return (
        gold_rows(current_bars(make_dataframe(spark, schemas.SILVER, rows)))
        .orderBy("ticker", "date")
        .collect()
    )


def test_lookbacks_are_row_based_and_start_with_partial_windows(spark):
    rows = gold(spark, [make_silver_row("A", 3 * i, close=i + 1) for i in range(201)])
    assert [row.daily_return_pct for row in rows[:3]] == [None, 100.0, 50.0]
    assert [row.monthly_return_pct for row in rows[29:31]] == [None, 3000.0]
    assert [rows[i].ma_50 for i in (0, 1, 49, 50)] == [1.0, 1.5, 25.5, 26.5]
    assert [rows[i].ma_200 for i in (50, 199, 200)] == [26.0, 100.5, 101.5]
    assert [row.ma_signal for row in rows[:51]] == ["neutral"] * 50 + ["bullish"]


def test_signal_compares_rounded_moving_averages(spark):
    assert [
        row.ma_signal
        for row in gold(spark, make_silver_series("A", [10.2] + [10.0] * 50))
    ][-1] == "neutral"
    assert [
        row.ma_signal
        for row in gold(spark, make_silver_series("A", [10.3] + [10.0] * 50))
    ][-1] == "bearish"


def test_volume_spike_must_exceed_twice_the_average_including_current_bar(spark):
    volumes = {"AT": [1, 1, 4], "OVER": [1, 1, 5], "ZERO": [0, 0, 0]}
    silver_rows = [
        make_silver_row(ticker, day_offset, volume=volume)
        for ticker in volumes
        for day_offset, volume in enumerate(volumes[ticker])
    ]
    rows = gold(spark, silver_rows)
    assert [(row.avg_volume_30d, row.volume_spike) for row in rows[2::3]] == [
        (2, False),
        (2, True),
        (0, False),
    ]


def test_high_low_range_with_invalid_prices(spark):
    high_low_pairs = [
        (11.0, 10.0),
        (11.0, 0.0),
        (None, 10.0),
        (9.0, 10.0),
        (math.nan, 10.0),
        (math.nan, 0.0),
    ]
    rows = gold(
        spark,
        [
            make_silver_row("A", day_offset, high=high, low=low)
            for day_offset, (high, low) in enumerate(high_low_pairs)
        ],
    )
    assert [repr(row.high_low_range_pct) for row in rows] == [
        "10.0",
        "None",
        "None",
        "-10.0",
        "nan",
        "None",
    ]


def test_deduplication_keeps_entire_row_from_latest_run(spark):
    silver_rows = [
        make_silver_row("A", 5, 1),
        make_silver_row("A", 5, 2, run=9, open=None),
        make_silver_row("A", 5, 3, run=7),
    ]
    silver_rows += [make_silver_row("B", 5, 4, run=1), make_silver_row("B", 5, 5)]
    assert [(row.close, row.open) for row in gold(spark, silver_rows)] == [
        (2.0, None),
        (5.0, 5.0),
    ]


def test_outlier_close_affects_only_windows_containing_it(spark):
    rows = gold(spark, make_silver_series("A", [1e30] + [1.25] * 200))
    assert rows[49].ma_50 == 1e30 / 50
    assert (rows[50].ma_50, rows[200].ma_200) == (1.25, 1.25)


def round_half_up(value: Fraction) -> int:
    return math.floor(value + Fraction(1, 2))


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 10**15), st.integers(0, 2**63 - 1)),
        min_size=55,
        max_size=220,
    )
)
def test_moving_averages_are_exact_for_any_price_and_volume(spark, values):
    rows = gold(
        spark,
        [
            make_silver_row("A", day_offset, price / 10**6, volume)
            for day_offset, (price, volume) in enumerate(values)
        ],
    )
    for end, row in enumerate(rows, start=1):
        prices, volumes = zip(*values[:end])
        assert (
            row.ma_50
            == round_half_up(Fraction(sum(prices[-50:]), min(end, 50) * 10**4)) / 100
        )
        assert (
            row.ma_200
            == round_half_up(Fraction(sum(prices[-200:]), min(end, 200) * 10**4)) / 100
        )
        assert row.avg_volume_30d == round_half_up(
            Fraction(sum(volumes[-30:]), min(end, 30))
        )


def test_incremental_recompute_matches_full_computation(spark):
    rng = random.Random(1)
    silver_rows = [
        row
        for ticker in "ABCD"
        for row in make_silver_series(ticker, [rng.uniform(1, 900) for _ in range(260)])
    ]
    bars_df = current_bars(
        make_dataframe(spark, schemas.SILVER, silver_rows).repartition(5)
    )
    incoming_df = make_dataframe(
        spark,
        schemas.SILVER,
        [
            make_silver_row("A", 255),
            make_silver_row("A", 240),
            make_silver_row("B", 0),
            make_silver_row("C", 259),
        ],
    )
    recomputed_df = recompute_affected_bars(bars_df, incoming_df).select(
        *schemas.GOLD.columns
    )
    affected_predicate = f"ticker = 'B' OR ticker = 'A' AND date >= '{day(240)}' OR ticker = 'C' AND date = '{day(259)}'"
    assert_same_rows(recomputed_df, gold_rows(bars_df).filter(affected_predicate))
    assert "D" not in column(recomputed_df, "ticker")


@pytest.mark.parametrize("few_tickers", [True, False])
def test_recompute_reads_sufficient_lookback_per_ticker(
    spark, monkeypatch, few_tickers
):
    monkeypatch.setattr(
        "barmill.operators.incremental.BROADCAST_ROWS", 100 if few_tickers else 0
    )
    rng = random.Random(2)
    days_by_ticker = {
        "DAILY": range(700),
        "SPARSE": range(0, 700, 3),
        "ENOUGH": [*range(50), *range(501, 700)],
        "ONE_SHORT": [*range(50), *range(502, 700)],
    }
    silver_rows = [
        make_silver_row(ticker, day_offset, rng.uniform(1, 900))
        for ticker in days_by_ticker
        for day_offset in (*days_by_ticker[ticker], 700)
    ]
    restated_rows = [
        make_silver_row("ONE_SHORT", day_offset, rng.uniform(1, 900), run=699)
        for day_offset in (49, *range(600, 690))
    ]
    history_df = make_dataframe(
        spark,
        schemas.SILVER,
        [
            *silver_rows,
            *restated_rows,
            make_silver_row("DAILY", 701, run=700),
            make_silver_row("IDLE", 699),
        ],
    )
    recomputed_df = recompute_for_run(history_df, day(700)).select(
        *schemas.GOLD.columns
    )
    assert_same_rows(
        recomputed_df,
        gold_rows(current_bars(history_df)).filter(f"date = '{day(700)}'"),
    )


@pytest.mark.parametrize("named_tickers", [0, 10])
def test_bars_since_prunes_old_rows_unless_needed_for_lookback(
    spark, monkeypatch, named_tickers
):
    monkeypatch.setattr(
        "barmill.operators.incremental._MAX_NAMED_TICKERS", named_tickers
    )
    days_by_ticker = {
        "DAILY": range(701),
        "SPARSE": range(0, 701, 10),
        "RETURNED": [1, 2, 700],
        "CLOSED": range(100),
    }
    history_df = make_dataframe(
        spark,
        schemas.SILVER,
        [
            make_silver_row(ticker, day_offset, 1 + day_offset)
            for ticker in days_by_ticker
            for day_offset in days_by_ticker[ticker]
        ],
    )
    recent_df = bars_since(history_df, day(700), look_back_bars=30)
    assert dict(recent_df.groupBy("ticker").count().collect()) == {
        "DAILY": 61,
        "SPARSE": 71,
        "RETURNED": 3,
    }
    latest_df = (
        gold_rows(recent_df)
        .filter(f"date = '{day(700)}'")
        .select("ticker", "daily_return_pct", "monthly_return_pct")
    )
    expected = [
        ("DAILY", 0.1429, 4.4709),
        ("RETURNED", 23266.6667, None),
        ("SPARSE", 1.4472, 74.813),
    ]
    assert sorted(latest_df.collect()) == expected


def test_moving_average_with_outlier_close_is_rounded_to_cents(spark):
    assert (
        gold(spark, make_silver_series("A", [1e13, 1, 1]))[-1].ma_50 == 3333333333334.0
    )
