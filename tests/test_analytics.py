"""Tests for indicators and estimates with no SQL definition, against reference implementations and exact counts."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from barmill.analytics import queries
from barmill.analytics.risk_parity import equal_risk_weights
from barmill.analytics.sectors import QUANTILES
from barmill.dataset import Dataset
from barmill.operators.recursion import map_closes, apply_recurrence
from barmill.quality.queries import approx_bronze_coverage, approx_heavy_tickers
from tests import by_hand
from tests.comparing import assert_same_rows, run_sql_definition
from tests.test_functions import round_with_decimal


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_indicator_per_ticker(data_dir, indicator) -> pa.Table:
    bars_by_ticker = by_hand.bars(data_dir).groupby("ticker")
    parts = [
        rows[["ticker", "date"]].assign(**indicator(rows["close"].tolist()))
        for _, rows in bars_by_ticker
    ]
    return pa.Table.from_pandas(pd.concat(parts), preserve_index=False)


def exponential_moving_average(values, span):
    averages = [values[0]]
    for value in values[1:]:
        averages.append(averages[-1] + 2 / (span + 1) * (value - averages[-1]))
    return averages


def test_macd_matches_reference(spark, data_dir):
    def compute_macd(closes):
        fast = exponential_moving_average(closes, 12)
        slow = exponential_moving_average(closes, 26)
        raw_macd = [a - b for a, b in zip(fast, slow)]
        macd, signal = (
            [round_with_decimal(value, 6) for value in line]
            for line in (raw_macd, exponential_moving_average(raw_macd, 9))
        )
        return {"ema_12": fast, "ema_26": slow, "macd": macd, "macd_signal": signal}

    assert_same_rows(
        queries.ema_macd(spark, data_dir),
        compute_indicator_per_ticker(data_dir, compute_macd),
    )


def test_rsi_matches_reference(spark, data_dir):
    def compute_rsi(closes):
        deltas = np.diff(closes)
        rsi = [np.nan] * len(closes)
        gain = deltas[:14].clip(min=0).sum() / 14
        loss = -deltas[:14].clip(max=0).sum() / 14
        for i in range(14, len(closes)):
            if i > 14:
                gain = (13 * gain + max(deltas[i - 1], 0)) / 14
                loss = (13 * loss + max(-deltas[i - 1], 0)) / 14
            if gain or loss:
                rsi[i] = 100 * gain / (gain + loss)
        return {"rsi": rsi}

    assert_same_rows(
        queries.relative_strength_index(spark, data_dir),
        compute_indicator_per_ticker(data_dir, compute_rsi),
    )


def test_ticker_history_is_preserved_across_arrow_batches(spark, awkward_dir):
    def compute_running_total(closes, age):
        return {
            "total": apply_recurrence(
                closes, age, lambda total, close, _: total + close
            )
        }

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        totals = map_closes(
            Dataset(spark, awkward_dir).bars,
            compute_running_total,
            ["total"],
            rows_per_chunk=50,
        ).toArrow()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert_same_rows(
        totals,
        compute_indicator_per_ticker(
            awkward_dir, lambda closes: {"total": np.cumsum(closes)}
        ),
    )


def test_sectors_have_equal_risk_contributions(spark, data_dir):
    returns = (
        by_hand.bars(data_dir)
        .merge(by_hand.table(data_dir, "funds"))
        .dropna(subset=["sector", "bar_return"])
    )
    daily_returns = returns.pivot_table(
        index="date", columns="sector", values="bar_return"
    ).fillna(0.0)
    result = (
        queries.sector_risk_parity(spark, data_dir)
        .toPandas()
        .set_index(["year", "sector"])
        .sort_index()
    )
    for year, series in daily_returns.groupby(lambda dt: dt.year):
        series = series.loc[:, series.nunique() > 1]
        weights = result.loc[year, "weight"]
        risk_contributions = weights * (series.cov() @ weights)
        assert weights.min() > 0 and weights.sum() == pytest.approx(1)
        assert risk_contributions.to_numpy() == pytest.approx(
            risk_contributions.mean(), rel=1e-9, abs=0
        )
        assert result.loc[year, "portfolio_volatility_pct"].to_numpy() == pytest.approx(
            100 * (series @ weights).std()
        )


def test_equal_risk_weights_raises_on_non_convergence():
    with pytest.raises(ArithmeticError):
        equal_risk_weights(np.array([[1.0, 0.5], [0.5, 1.0]]), max_steps=1)


def test_equal_risk_weights_returns_none_for_perfectly_anticorrelated_series():
    first, second = np.random.default_rng(1).normal(size=(2, 40))
    assert equal_risk_weights(np.cov([first, -2 * first, second])) is None
    assert equal_risk_weights(np.cov([first, 3 * first])) == pytest.approx([0.75, 0.25])
    assert equal_risk_weights(np.array([[4.0]])) == pytest.approx([1.0])


@pytest.fixture(params=["large_dir", "awkward_dir"])
def estimated_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error_bound(spark, estimated_dir):
    sector_bars = run_sql_definition(
        estimated_dir, "tracked_bars_with_sector"
    ).to_pandas()
    returns = sector_bars.dropna(subset=["sector", "daily_return_pct"])
    groups = returns.groupby(
        ["sector", returns["date"].map(lambda dt: dt.replace(day=1))]
    )["daily_return_pct"]
    estimates = queries.approx_return_quantiles(spark, estimated_dir).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        values = np.sort(groups.get_group((row.sector, row.month)))
        assert row.returns == len(values)
        for name, quantile in QUANTILES.items():
            ranks = np.flatnonzero(values == row[name]) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1
            )


def test_coverage_estimates_are_within_five_percent(spark, estimated_dir):
    valid = run_sql_definition(estimated_dir, "valid_bronze").to_pandas()
    months = valid["run_date"].map(lambda dt: dt.replace(day=1))
    estimates = approx_bronze_coverage(spark, estimated_dir).collect()
    assert {
        row.month: row.valid_rows for row in estimates
    } == months.value_counts().to_dict()
    for row in estimates:
        for suffix, rows in (
            ("", valid[months == row.month]),
            ("_so_far", valid[months <= row.month]),
        ):
            for name, key in (("tickers", ["ticker"]), ("bars", ["ticker", "date"])):
                assert row[name + suffix] == pytest.approx(
                    len(rows.drop_duplicates(key)), rel=0.05, abs=2
                )


def test_finds_all_heavy_hitter_tickers(spark, estimated_dir):
    rows = by_hand.table(estimated_dir, "bronze_bars").query("ticker > ''")
    estimates = approx_heavy_tickers(spark, estimated_dir).toPandas()
    for month, tickers in rows.groupby(
        rows["run_date"].map(lambda dt: dt.replace(day=1))
    )["ticker"]:
        actual = estimates[estimates["month"] == month].set_index("ticker")
        frequencies = tickers.value_counts(normalize=True)
        assert (
            set(frequencies.index[frequencies >= 0.01])
            <= set(actual.index)
            <= set(frequencies.index[frequencies >= 0.005])
        )
        assert (actual["month_rows"] == len(tickers)).all()
        assert (
            actual["estimated_rows"] / len(tickers) - frequencies[actual.index]
        ).abs().max() <= 0.005
