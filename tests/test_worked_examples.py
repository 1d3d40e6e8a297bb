"""Test queries on small inputs against results calculated by hand from each query's intended behaviour."""

import math
from datetime import date, datetime

import pytest

from barmill.catalog import QUERIES
from tests.building import (
    make_silver_row,
    day,
    make_quote_body,
    make_bronze_row,
    make_response,
    make_silver_series,
    write_dataset,
)

JANUARY, FEBRUARY, MARCH = (date(2023, month, 1) for month in (1, 2, 3))
HEADER_ONLY = "Date,Close,Volume\n"


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name: str, columns: str = "*", **tables) -> list[tuple]:
        result = (
            QUERIES[query_name](spark, write_dataset(tmp_path, **tables))
            .select(*columns.split())
            .collect()
        )
        return sorted(
            (
                tuple(round(x, 6) if isinstance(x, float) else x for x in row)
                for row in result
            ),
            key=str,
        )

    return run_query


def funds(*tickers: str, **extra_fields) -> list[dict]:
    return [{"ticker": ticker, **extra_fields} for ticker in tickers]


def make_trading_calendar(num_days: int) -> list[dict]:
    return [
        {"date": day(day_offset), "is_open": day_offset % 7 < 5}
        for day_offset in range(num_days)
    ]


def make_corporate_action(
    action_id: int, day_offset: int, factor: float, kind: str = "split"
) -> dict:
    return {
        "action_id": action_id,
        "ticker": "A",
        "ex_date": day(day_offset),
        "kind": kind,
        "price_factor": factor,
    }


RESPONSES = [
    make_response(1, "A", 0, None, error="timeout after 30 s"),
    make_response(2, "A", 0, make_quote_body(0, 10) + f"{day(-1)},9,100", attempt=2),
    make_response(3, "B", 0, None, error="timeout after 45 s"),
    make_response(4, "B", 0, HEADER_ONLY, attempt=2),
    make_response(5, "C", 0, None, error="timeout after 5 s"),
    make_response(6, "C", 0, make_quote_body(0, 10), error="", attempt=2),
]


def test_retry_without_data_is_not_counted_as_recovered(run):
    actual = run(
        "provider_error_patterns",
        "pattern failures recovered empty lost",
        provider_responses=RESPONSES,
    )
    assert actual == [("", 1, 0, 0, 1), ("timeout after # s", 3, 1, 1, 1)]


def test_ingest_outcomes_cover_every_fund_and_retain_last_error(run):
    assert run(
        "ingest_ticker_outcomes",
        provider_responses=RESPONSES,
        funds=funds("A", "B", "C", "D"),
    ) == [
        (day(0), "A", "uploaded", 2, 2, "timeout after 30 s"),
        (day(0), "B", "skipped", 2, 0, "timeout after 45 s"),
        (day(0), "C", "failed", 2, 0, ""),
        (day(0), "D", "not_asked", 0, 0, None),
    ]


def test_settling_times_ignore_duplicates_and_count_corrections_to_initial_load(run):
    corrected_after_initial_load = [
        make_silver_row("A", 0, 10, run=5),
        make_silver_row("A", 0, 11, run=7),
        make_silver_row("A", 0, 11, run=30),
    ]
    duplicate_bars = [make_silver_row("A", 6), make_silver_row("A", 6, run=9)]
    late_bar = make_silver_row("B", 6, run=8)
    on_time_bar = make_silver_row("C", 6)
    actual = run(
        "bar_settling_times",
        silver_bars=[
            *corrected_after_initial_load,
            *duplicate_bars,
            late_bar,
            on_time_bar,
        ],
    )
    assert actual == [(0, 3, 2, 0.75, 0.5), (2, 1, 1, 1.0, 0.75), (7, 0, 1, 1.0, 1.0)]


FEED_TABLES = {
    "bronze_bars": [
        make_bronze_row("A", 0),
        make_bronze_row("B", 0),
        make_bronze_row("A", 1),
        make_bronze_row("B", 1, "0"),
        make_bronze_row("A", 2, run=3),
        make_bronze_row("A", 8),
    ],
    "funds": [*funds("A"), *funds("B", delisted_on=day(2))],
    "market_days": make_trading_calendar(9),
}


def test_run_completeness_classifies_complete_partial_and_missing_runs(run):
    actual = run(
        "run_completeness", "date expected landed_share verdict", **FEED_TABLES
    )
    assert sorted(actual)[:3] == [
        (day(0), 2, 1.0, "full"),
        (day(1), 2, 0.5, "thin"),
        (day(2), 2, 0.0, "lost"),
    ]


def test_refetch_plan_uses_one_request_for_gap_spanning_weekend(run):
    assert run("refetch_plan", **FEED_TABLES) == [
        ("A", day(3), day(7), 3, 0),
        ("B", day(1), day(2), 2, 1),
    ]


def test_stale_quote_requires_five_consecutive_equal_closes(run):
    bars = make_silver_series("A", [1, 2, 2, 2, 2, 2, 3, 3, 3, 3]) + [
        make_silver_row("B", day_offset, 7, volume=0) for day_offset in range(5)
    ]
    expected = [
        ("A", day(1), day(5), 2.0, 5, 5, False),
        ("B", day(0), day(4), 7.0, 5, 0, True),
    ]
    assert run("frozen_quotes", silver_bars=bars) == expected


def test_misspelt_ticker_recovers_only_days_missing_from_matched_fund(run):
    bars = [
        make_silver_row("AB", 0),
        make_silver_row("ab ", 0),
        make_silver_row("ab ", 1),
        make_silver_row("Cd", 0),
        make_silver_row("ZZ", 2),
    ]
    assert run(
        "unknown_ticker_matches", silver_bars=bars, funds=funds("AB", "CD", "cd")
    ) == [
        ("Cd", None, 1, day(0), day(0), 0),
        ("ZZ", None, 1, day(2), day(2), 0),
        ("ab ", "AB", 2, day(0), day(1), 1),
    ]


def test_split_adjustment_prevents_false_loss_and_volume_spike(run):
    bars = [
        make_silver_row("A", 0, 40, 100),
        make_silver_row("A", 1, 40, 100),
        make_silver_row("A", 2, 11, 400),
    ]
    columns = "date close daily_return_pct avg_volume_30d volume_spike"
    actual = run(
        "adjusted_kpis",
        columns,
        silver_bars=bars,
        fund_actions=[make_corporate_action(1, 2, 0.25)],
    )
    assert actual == [
        (day(0), 10, None, 400, False),
        (day(1), 10, 0, 400, False),
        (day(2), 11, 10, 400, False),
    ]


def test_trailing_returns_use_latest_close_as_of_period_start(run):
    bars = [
        make_silver_row("A", day_offset, close)
        for day_offset, close in (
            (-3, 40),
            (8, 50),
            (68, 80),
            (93, 100),
            (94, 1),
            (100, 120),
        )
    ]
    assert run(
        "trailing_returns", silver_bars=[*bars, make_silver_row("IDLE", 99)]
    ) == [("A", 120, 20, 50, 140, 200, None)]


def test_risk_adjusted_returns_compute_volatility_sharpe_and_sortino(run):
    # The returns of 30% and -10% have a mean of 0.1, a variance of 0.08 and a mean squared loss of 0.005.
    expected_metrics = [
        100 * math.sqrt(0.08 * 252),
        0.1 * math.sqrt(252 / 0.08),
        0.1 * math.sqrt(252 / 0.005),
    ]
    actual = run(
        "risk_adjusted_returns",
        silver_bars=make_silver_series("A", [100, 130, 117])
        + make_silver_series("FLAT", [5, 5, 5]),
    )
    assert actual == [
        ("A", 2023, 2, 17, *(round(x, 6) for x in expected_metrics)),
        ("FLAT", 2023, 2, 0, 0, None, None),
    ]


def test_momentum_deciles_report_next_month_returns(run):
    closes = {"A": 90, "B": 110, "C": 120}
    bars = [
        make_silver_row(ticker, day_offset, 100 if day_offset < 29 else closes[ticker])
        for ticker in closes
        for day_offset in range(-1, 30)
    ]
    actual = run(
        "momentum_deciles",
        silver_bars=[*bars, make_silver_row("A", 40, 99), make_silver_row("C", 40, 60)],
    )
    expected = [
        (1, 1, -10, -10, 1, 10),
        (4, 1, 10, 10, 0, None),
        (7, 1, 20, 20, 1, -50),
    ]
    assert [row[1:] for row in actual if row[0] == JANUARY] == expected


def test_sector_rotation_tracks_rank_changes(run):
    closes = {"A": (100, 110, 110), "B": (100, 130, 117), "C": (100, 105, 126)}
    bars = [
        make_silver_row(ticker, 30 * month, closes[ticker][month])
        for ticker in closes
        for month in range(3)
    ]
    assert run(
        "sector_rotation",
        silver_bars=bars,
        funds=funds("A", "B", sector="S") + funds("C", sector="T"),
    ) == [
        ("S", FEBRUARY, 2, 20, 1, None),
        ("S", MARCH, 2, -5, 2, 1),
        ("T", FEBRUARY, 1, 5, 2, None),
        ("T", MARCH, 1, 20, 1, 2),
    ]


def test_reverting_to_earlier_values_creates_new_version(run):
    fetches = [(10, "5"), (11, "5"), (12, "6"), (12, "4"), (13, "5")]
    rows = [
        make_bronze_row("A", 0, close, ingest_ts=f"{day(0)}T{hour}:00:00")
        for hour, close in fetches
    ]
    ten_am, noon, one_pm = (datetime(2023, 1, 2, hour) for hour in (10, 12, 13))
    actual = run(
        "fetch_revisions", "version close valid_from valid_to", bronze_bars=rows
    )
    assert actual == [(1, 5, ten_am, noon), (2, 6, noon, one_pm), (3, 5, one_pm, None)]


def test_bronze_silver_reconciliation_reports_status_per_run(run):
    null_prices = {"open": None, "high": None, "low": None}
    bronze = [
        make_bronze_row("A", 0),
        make_bronze_row("A", 1, "11"),
        make_bronze_row("B", 1),
        make_bronze_row("A", 2, "n/a"),
    ]
    silver = [
        make_silver_row("A", 0, **null_prices),
        make_silver_row("A", 1, **null_prices),
        make_silver_row("C", 1),
        make_silver_row("A", 3),
    ]
    assert run("bronze_silver_reconcile", bronze_bars=bronze, silver_bars=silver) == [
        (day(0), 0, 0, 1, 0, "in_step"),
        (day(1), 1, 1, 0, 1, "out_of_step"),
        (day(2), 0, 0, 0, 0, "not_promoted"),
        (day(3), 0, 1, 0, 0, "no_bronze"),
    ]


def test_adjustment_applies_only_latest_version_of_actions_after_bar_run_date(run):
    bars = [
        make_silver_row("A", 0, 100),
        make_silver_row("A", 1, 50, run=2),
        make_silver_row("A", 4, 45),
    ]
    actions = [
        make_corporate_action(1, 2, 0.1),
        make_corporate_action(2, 2, 0.5),
        make_corporate_action(3, 4, 0.9, "dividend"),
        make_corporate_action(4, 5, 0.2),
    ]
    actual = run(
        "readjusted_history",
        "date factor close volume",
        silver_bars=bars,
        fund_actions=actions,
    )
    assert actual == [
        (day(0), 0.45, 45, 200),
        (day(1), 0.9, 45, 100),
        (day(4), 1, 45, 100),
    ]


def test_max_drawdown_reports_peak_trough_and_recovery(run):
    bars = (
        make_silver_series("A", [10, 20, 20, 5, 19, 20, 5])
        + make_silver_series("DOWN", [8, 6])
        + make_silver_series("UP", [1, 2])
    )
    assert run("max_drawdown", silver_bars=bars) == [
        ("A", 75, day(2), day(3), day(5)),
        ("DOWN", 25, day(0), day(1), None),
        ("UP", 0, None, None, None),
    ]


def test_gold_serving_reconciliation_ignores_rounding_but_flags_edits(run):
    gold = [
        make_silver_row("SAME", 0, 1.00005, ma_50=math.nan),
        make_silver_row("EDIT", 0, 2, ma_signal="a"),
        make_silver_row("LOST", 0),
        make_silver_row("X", 0, 1e6),
    ]
    serving = [
        make_silver_row("SAME", 0, 1.0001),
        make_silver_row("EDIT", 0, 2.0001, ma_signal="A"),
        make_silver_row("HAND", 0, 3),
    ]
    assert run("gold_serving_reconcile", stored_gold=gold, stored_serving=serving) == [
        (day(0), "EDIT", "different", "close,ma_signal", 2, 2.0001),
        (day(0), "HAND", "extra", None, None, 3),
        (day(0), "LOST", "missing", None, 10, None),
        (day(0), "X", "refused", None, 1e6, None),
    ]
