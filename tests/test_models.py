"""Tests for model accuracy on held-out data and for data leakage into predictions."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from barmill import schemas
from barmill.dataset import Dataset
from barmill.models import forecasts, queries
from barmill.models.anomalies import score_bars
from barmill.models.regimes import label_regimes
from barmill.models.sector_labels import infer_sectors
from barmill.models.two_states import high_state_probability
from barmill.operators.kpis import gold_rows
from barmill.operators.trading_calendar import TradingCalendar
from tests import by_hand
from tests.building import (
    make_silver_row,
    column,
    day,
    make_dataframe,
    make_silver_series,
)
from tests.comparing import assert_same_rows, run_sql_definition


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.toPandas().sort_values(["ticker", "date"]).reset_index(drop=True)


def filter_last_90_days(bars_pdf: pd.DataFrame, data_dir: str) -> pd.DataFrame:
    start_date = by_hand.table(data_dir, "silver_bars")["date"].max() - timedelta(90)
    return bars_pdf[
        (bars_pdf["date"] >= start_date) & bars_pdf.duplicated("ticker")
    ].reset_index(drop=True)


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_volume_forecast(spark, data_dir, large_dir):
    bars_pdf = by_hand.bars(data_dir)
    bars_pdf["baseline"] = bars_pdf.groupby("ticker")["volume"].transform(
        lambda v: v.shift().rolling(30, 1).apply(np.nanmean)
    )
    expected = filter_last_90_days(bars_pdf, data_dir)
    actual = to_sorted_pandas(queries.volume_forecast(spark, data_dir))
    pd.testing.assert_frame_equal(
        actual.drop(columns="predicted"),
        expected[["ticker", "date", "volume", "baseline"]],
    )
    assert np.isfinite(actual["predicted"]).all() and actual["predicted"].min() >= 0
    errors = (
        np.log1p(actual[["predicted", "baseline"]])
        .sub(np.log1p(actual["volume"]), axis=0)
        .abs()
        .mean()
    )
    assert data_dir != large_dir or errors["predicted"] <= 0.85 * errors["baseline"]


def test_range_forecast(spark, data_dir, large_dir):
    bars_pdf = (
        by_hand.bars(data_dir)
        .query("0 < low <= high <= 2 * low")
        .eval("range_pct = (high - low) / low * 100")
    )
    bars_pdf["baseline"] = bars_pdf.groupby("ticker")["range_pct"].shift()
    expected = filter_last_90_days(bars_pdf, data_dir)
    actual = to_sorted_pandas(queries.range_forecast(spark, data_dir))
    expected_columns = ["ticker", "date", "range_pct", "baseline"]
    pd.testing.assert_frame_equal(
        actual.drop(columns="predicted"), expected[expected_columns]
    )
    assert np.isfinite(actual["predicted"]).all() and actual["predicted"].min() >= 0
    errors = (
        actual[["predicted", "baseline"]].sub(actual["range_pct"], axis=0).abs().mean()
    )
    assert data_dir != large_dir or errors["predicted"] <= 0.85 * errors["baseline"]


def test_spike_forecast_covers_test_set(spark, awkward_dir):
    gold_pdf = (
        run_sql_definition(awkward_dir, "all_kpis")
        .to_pandas()
        .sort_values(["ticker", "date"])
    )
    expected = filter_last_90_days(gold_pdf, awkward_dir)
    actual = to_sorted_pandas(queries.spike_forecast(spark, awkward_dir))
    pd.testing.assert_frame_equal(
        actual.drop(columns="probability"), expected[["ticker", "date", "volume_spike"]]
    )
    assert actual["probability"].between(0, 1).all()


def test_spike_forecast_beats_the_base_rate(spark, large_dir):
    dataset = Dataset(spark, large_dir)
    result = forecasts.forecast_spikes(dataset.gold, dataset.latest_day - timedelta(90))
    predictions_pdf = result.rows.toPandas()
    is_spike = predictions_pdf["volume_spike"]
    roc_auc = (
        predictions_pdf["probability"].rank()[is_spike].mean()
        - (is_spike.sum() + 1) / 2
    ) / (~is_spike).sum()
    assert (
        result.scores["area_under_roc"] == pytest.approx(roc_auc, abs=0.005)
        and roc_auc >= 0.7
    )
    assert result.scores["error"] == pytest.approx(
        ((predictions_pdf["probability"] - is_spike) ** 2).mean()
    )
    assert result.scores["error"] < result.scores["baseline_error"]


FORECASTS = [
    forecasts.forecast_volume,
    forecasts.forecast_spikes,
    forecasts.forecast_range,
]


@pytest.mark.parametrize("forecast", FORECASTS)
def test_forecast_has_no_leakage_from_current_or_future_bars(
    spark, awkward_dir, forecast
):
    bars_df = Dataset(spark, awkward_dir).bars
    cutoff_date = day(400)
    factor = when(col("date") >= cutoff_date, 0.7).otherwise(1)
    perturbed_df = bars_df.withColumns(
        {
            "volume": when(factor < 1, 12345).otherwise(col("volume")),
            "high": when(
                factor < 1, col("low") + (col("high") - col("low")) * factor
            ).otherwise(col("high")),
        }
    )
    results = [
        forecast(gold_rows(df), day(350)).rows.where(col("date") <= cutoff_date)
        for df in (bars_df, perturbed_df)
    ]
    original_predictions, perturbed_predictions = (
        sorted(df.select("ticker", "date", df.columns[-1]).collect()) for df in results
    )
    assert original_predictions and original_predictions == perturbed_predictions


@pytest.mark.parametrize("test_from", [0, 3])
@pytest.mark.parametrize("forecast", FORECASTS)
def test_forecast_handles_empty_or_constant_training_data(spark, forecast, test_from):
    result_df = forecast(
        gold_rows(
            make_dataframe(spark, schemas.SILVER, make_silver_series("A", [5] * 5))
        ),
        day(test_from),
    ).rows
    predictions = column(result_df, result_df.columns[-1])
    assert len(predictions) == 5 - max(test_from, 1) and all(
        0 <= prediction < 101 for prediction in predictions
    )


def test_sector_inference_meets_accuracy_threshold(spark, large_dir):
    dataset = Dataset(spark, large_dir)
    result = infer_sectors(dataset.bars, dataset.funds)
    predictions_pdf = result.rows.toPandas()
    bar_counts = (
        by_hand.bars(large_dir)
        .merge(by_hand.table(large_dir, "funds"))["ticker"]
        .value_counts()
    )
    labelled_pdf = predictions_pdf.dropna(subset="sector")
    assert sorted(predictions_pdf["ticker"]) == sorted(
        bar_counts.index[bar_counts > 60]
    )
    assert (
        predictions_pdf["predicted_sector"].isin(labelled_pdf["sector"]).all()
        and predictions_pdf["confidence"].between(0, 1).all()
    )
    is_correct = labelled_pdf["sector"] == labelled_pdf["predicted_sector"]
    assert (
        result.scores["accuracy"] == pytest.approx(is_correct.mean())
        and is_correct.mean() >= 0.9
    )
    assert (
        labelled_pdf["confidence"][is_correct].mean()
        > labelled_pdf["confidence"][~is_correct].mean()
    )


def test_sector_label_does_not_leak_into_own_prediction(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)

    def predict_sectors(funds_df):
        return {
            row.ticker: row[2:]
            for row in infer_sectors(dataset.bars, funds_df).rows.collect()
        }

    original_predictions = predict_sectors(dataset.funds)
    for ticker in ("TWIN1", "FLAT"):
        relabelled_sector = when(col("ticker") == ticker, "Its Own").otherwise(
            col("sector")
        )
        assert (
            predict_sectors(dataset.funds.withColumn("sector", relabelled_sector))[
                ticker
            ]
            == original_predictions[ticker]
        )


def test_sole_labelled_fund_gets_no_prediction(spark):
    bars_df = make_dataframe(
        spark,
        schemas.SILVER,
        [
            *make_silver_series("A", [1, 2] * 31),
            *make_silver_series("B", [3] * 61),
            *make_silver_series("C", [1, 2] * 30),
        ],
    )
    sectors = {"A": "S", "B": None, "C": "T"}
    funds_df = make_dataframe(
        spark,
        schemas.FUNDS,
        [{"ticker": ticker, "sector": sector} for ticker, sector in sectors.items()],
    )
    assert column(
        infer_sectors(bars_df, funds_df).rows, "predicted_sector", "ticker"
    ) == [None, "S"]


def generate_market_bars(volatile_days=()) -> list[dict]:
    """Generate 200 days of bars for 12 funds sharing a market factor, with triple volatility on ``volatile_days``."""
    rng = np.random.default_rng(6)
    volatility = np.where(np.isin(np.arange(200), list(volatile_days)), 0.03, 0.01)
    closes = 50 * np.cumprod(
        1 + volatility * (rng.normal(size=200) + 0.5 * rng.normal(size=(12, 200))),
        axis=1,
    )
    rows = []
    for (fund, day_offset), close in np.ndenumerate(closes):
        open_price = closes[fund, max(day_offset - 1, 0)] * rng.normal(1, 0.002)
        range_factor = 1 + volatility[day_offset] * rng.uniform(0.2, 1)
        prices = {
            "open": open_price,
            "high": max(open_price, close) * range_factor,
            "low": min(open_price, close) / range_factor,
        }
        rows.append(
            make_silver_row(
                f"F{fund}",
                day_offset,
                close,
                int(rng.lognormal(9, 0.2) * volatility[day_offset] * 100),
                **prices,
            )
        )
    return rows


def test_regimes_detect_volatile_period_and_label_days_without_bars(spark):
    bars_df = make_dataframe(
        spark, schemas.SILVER, generate_market_bars(range(80, 130))
    ).where(col("date") != day(100))
    regimes_pdf = (
        label_regimes(bars_df, TradingCalendar(map(day, range(-9, 300))))
        .orderBy("date")
        .toPandas()
    )
    assert list(regimes_pdf["date"]) == list(map(day, range(200)))
    assert set(regimes_pdf["regime"][83:130]) == {"stressed"}
    assert (
        set(regimes_pdf["regime"][10:80])
        == set(regimes_pdf["regime"][137:])
        == {"calm"}
    )
    assert regimes_pdf["phase"][10:].nunique() == 3 and regimes_pdf["tickers"][100] == 0


def test_single_day_outliers_do_not_start_stressed_phase():
    observations = np.random.default_rng(8).normal(size=(300, 3))
    observations[100:150] += 3
    observations[20], observations[220], observations[120] = -9, 9, np.nan
    assert list(np.flatnonzero(high_state_probability(observations) > 0.5)) == list(
        range(100, 150)
    )


def test_regimes_fit_short_history_and_are_null_for_single_day(spark):
    bars_df = make_dataframe(spark, schemas.SILVER, generate_market_bars(range(10, 20)))
    calendar = TradingCalendar.from_table(
        make_dataframe(
            spark,
            schemas.MARKET_DAYS,
            [{"date": day(day_offset), "is_open": True} for day_offset in range(20)],
        )
    )
    regimes = column(
        label_regimes(bars_df.where(col("date") < day(20)), calendar), "regime", "date"
    )
    assert (set(regimes[:9]), set(regimes[11:])) == ({"calm"}, {"stressed"})
    assert label_regimes(bars_df.where(col("date") == day(0)), calendar).first()[
        1:4
    ] == (None, None, None)


def test_fit_warns_when_not_converged():
    with pytest.warns(RuntimeWarning, match="haven't settled"):
        high_state_probability(
            np.random.default_rng(8).normal(size=(50, 3)), max_passes=2
        )


def test_regimes_handle_edge_case_bars(spark, awkward_dir):
    regimes_pdf = queries.market_regimes(spark, awkward_dir).toPandas()
    assert (
        regimes_pdf["date"].is_unique
        and regimes_pdf["stress_probability"].between(0, 1).all()
    )


def test_injected_anomalies_get_highest_scores(spark):
    rows = generate_market_bars()
    rows[250]["volume"] *= 200
    rows[700]["high"] *= 1.5
    rows[1199]["close"] *= 10
    funds_df = make_dataframe(
        spark,
        schemas.FUNDS,
        [{"ticker": f"F{fund}", "sector": "S"} for fund in range(10)],
    )
    flagged_df = score_bars(
        make_dataframe(spark, schemas.SILVER, rows), funds_df
    ).where("flagged")
    actual = {(row.ticker, row.date): row.main_cause for row in flagged_df.collect()}
    assert actual == {
        ("F1", day(50)): "volume",
        ("F3", day(100)): "range",
        ("F5", day(199)): "outside_range",
    }


def test_every_edge_case_bar_gets_finite_anomaly_score(spark, awkward_dir):
    scores_df = queries.bar_anomaly_scores(spark, awkward_dir).where(
        "score >= 0 AND score < double('inf')"
    )
    assert_same_rows(
        scores_df.select("ticker", "date"),
        run_sql_definition(awkward_dir, "current_bars").select(["ticker", "date"]),
    )
