"""Unsupervised detection of calm and stressed market regimes from the full cross-section of bars."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    lag,
    log1p,
    when,
)

from barmill.functions.indicators import clip, plausible_range_pct
from barmill.models.two_states import high_state_probability
from barmill.operators.bars import with_returns
from barmill.operators.kpis import VOLUME_BARS
from barmill.operators.rolling import rolling_mean, lagged_sum_by_bars
from barmill.operators.trading_calendar import TradingCalendar
from barmill.session import materialize

CALM, STRESSED = "calm", "stressed"

_STRESS_FEATURES = ["mean_move_pct", "mean_range_pct", "relative_volume"]
_RETURN_LIMIT_PCT = 20.0
_LOG_VOLUME_LIMIT = 2.0

# Partial sums are merged in nondeterministic order, adding floating-point noise. Rounding makes the fit reproducible.
_FEATURE_PLACES = 9


def daily_conditions(bars: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Compute market-wide means for each trading day in the bars' date range, limiting the influence of outliers."""
    log_df = with_returns(bars).withColumn("log_volume", log1p("volume"))
    df = log_df.withColumn(
        "excess",
        col("log_volume") - rolling_mean(lagged_sum_by_bars(VOLUME_BARS), "log_volume"),
    )
    return_pct = clip(col("bar_return") * 100, _RETURN_LIMIT_PCT)
    daily_df = materialize(
        df.groupBy("date").agg(
            count("*").alias("tickers"),
            avg(return_pct).alias("mean_return_pct"),
            avg(F.abs(return_pct)).alias("mean_move_pct"),
            avg(plausible_range_pct(col("high"), col("low"))).alias("mean_range_pct"),
            exp(avg(clip(col("excess"), _LOG_VOLUME_LIMIT))).alias("relative_volume"),
        )
    )
    bounds_df = daily_df.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    trading_days_df = bounds_df.select(
        explode(calendar.days_between(col("first"), col("last"))).alias("date")
    )
    return trading_days_df.join(daily_df, "date", "left").fillna({"tickers": 0})


def _stress_probabilities(conditions_df: DataFrame) -> DataFrame:
    """Return each date's probability of the hidden state with higher absolute returns, ranges and volumes."""
    pdf = conditions_df.select("date", *_STRESS_FEATURES).toPandas().sort_values("date")
    features = np.log1p(pdf[_STRESS_FEATURES].astype(float)).round(_FEATURE_PLACES)
    can_fit = len(features.dropna().drop_duplicates()) > 1
    probability = (
        high_state_probability(features.to_numpy()) if can_fit else [None] * len(pdf)
    )
    columns = {
        "date": pa.array(pdf["date"], pa.date32()),
        "stress_probability": pa.array(probability, pa.float64()),
    }
    return conditions_df.sparkSession.createDataFrame(pa.table(columns))


def label_regimes(bars: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Return each trading day's ``regime``, ``stress_probability``, ``phase`` number and market conditions.

    All work that scales with the ticker count is in ``daily_conditions``; the model sees one row per day. With fewer
    than two distinct observations the model can't be fitted, so the regime, probability and phase are null.
    """
    conditions_df = daily_conditions(bars, calendar)
    scored_df = conditions_df.join(_stress_probabilities(conditions_df), "date")
    date_window = Window.orderBy("date")
    stress_prob = col("stress_probability")
    labelled_df = (
        scored_df.withColumn(
            "regime", when(stress_prob > 0.5, STRESSED).when(stress_prob <= 0.5, CALM)
        )
        .withColumn("turns", ~lag("regime").over(date_window).eqNullSafe(col("regime")))
        .withColumn(
            "phase", when(stress_prob.isNotNull(), count_if("turns").over(date_window))
        )
    )
    return labelled_df.select(
        "date",
        "regime",
        "stress_probability",
        "phase",
        *conditions_df.drop("date").columns
    )
