"""Anomaly scoring to flag the few suspicious bars for manual review.

Each bar is described by a few features, standardized per ticker. Their joint mean and covariance are
estimated over all bars with outliers clipped, and the score is the Mahalanobis distance from that mean.
A large move on heavy volume is therefore less anomalous than the same move on no volume.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile,
    sqrt,
    try_divide,
    when,
)

from barmill.functions.indicators import clip, positive_or_null
from barmill.operators.bars import lag_bars
from barmill.operators.kpis import VOLUME_BARS
from barmill.operators.rolling import rolling_mean, lagged_sum_by_bars
from barmill.operators.skew import broadcast_if_small
from barmill.schemas import BAR_KEY
from barmill.session import materialize

ANOMALY_THRESHOLD = 8.0

# Minimum scale for standardizing each feature (all are log differences). Without a floor,
# the first tick of a dormant fund would get an infinite score.
FEATURE_SCALE_FLOORS = {
    "return": 0.001,
    "peer_gap": 0.001,
    "opening_gap": 0.001,
    "range": 0.001,
    "outside_range": 0.001,
    "volume": 0.1,
}

_PEER_RETURN_LIMIT = 0.2
_TRAINING_LIMIT = 5.0
_RIDGE = 0.1
_MAD_TO_STDDEV = 1.4826


def _build_raw_features(bars: DataFrame, funds: DataFrame) -> DataFrame:
    log_open, log_high, log_low = (
        log(positive_or_null(col(name))) for name in ("open", "high", "low")
    )
    log_close = log("close")
    prev_log_close = col("previous")
    log_return = col("return")
    enriched = (
        bars.withColumn("volume", log1p("volume"))
        .withColumns(
            {
                "previous": lag_bars(log_close),
                "usual_volume": rolling_mean(lagged_sum_by_bars(VOLUME_BARS), "volume"),
            }
        )
        .withColumn("return", log_close - prev_log_close)
        .join(funds.select("ticker", "sector"), "ticker", "left")
        .withColumn("peer_group", coalesce("sector", lit("")))
    )
    clipped_return = clip(log_return, _PEER_RETURN_LIMIT)
    peer_stats = enriched.groupBy("peer_group", "date").agg(
        F.sum(clipped_return).alias("total"), count(clipped_return).alias("members")
    )
    features = {
        "peer_gap": log_return
        - try_divide(col("total") - clipped_return, col("members") - 1),
        "opening_gap": log_open - prev_log_close,
        "range": log_high - log_low,
        "outside_range": greatest(
            lit(0.0),
            greatest(log_open, log_close) - log_high,
            log_low - least(log_open, log_close),
        ),
        "volume": col("volume") - col("usual_volume"),
    }
    with_peers = enriched.join(broadcast_if_small(peer_stats), ["peer_group", "date"])
    return with_peers.withColumns(features).select(
        *BAR_KEY, "sector", *FEATURE_SCALE_FLOORS
    )


def _standardize_features(features: DataFrame) -> DataFrame:
    """Convert each feature to a robust z-score using the ticker's median and IQR. Nulls become 0."""
    ticker_window = Window.partitionBy("ticker")
    quartiles = {
        f"{name}_quartiles": percentile(name, [0.25, 0.5, 0.75]).over(ticker_window)
        for name in FEATURE_SCALE_FLOORS
    }

    def standardize(name: str, floor: float) -> Column:
        q1, median, q3 = (col(f"{name}_quartiles")[i] for i in range(3))
        scale = greatest((q3 - q1) / 2 * _MAD_TO_STDDEV, lit(floor))
        return coalesce((col(name) - median) / scale, lit(0.0))

    z_scores = {
        name: standardize(name, floor) for name, floor in FEATURE_SCALE_FLOORS.items()
    }
    return features.withColumns(quartiles).withColumns(z_scores).drop(*quartiles)


def _fit_whitening(features: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the feature means and the whitening matrix that decorrelates features and scales to unit variance."""
    clipped = features.select(
        *(clip(col(name), _TRAINING_LIMIT).alias(name) for name in FEATURE_SCALE_FLOORS)
    )
    names = list(FEATURE_SCALE_FLOORS)
    moments = [f"`{a}`" for a in names] + [
        f"`{a}` * `{b}`" for a in names for b in names
    ]
    estimates = np.round(
        clipped.selectExpr(
            *(f"coalesce(avg({moment}), 0D)" for moment in moments)
        ).first(),
        8,
    )
    mean = estimates[: len(names)]
    second_moments = estimates[len(names) :].reshape(len(names), -1)
    covariance = second_moments - np.outer(mean, mean) + _RIDGE * np.eye(len(names))
    return mean, np.linalg.inv(np.linalg.cholesky(covariance))


def score_bars(
    bars: DataFrame, funds: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each bar's anomaly ``score``, its most extreme feature as ``main_cause``, and whether it is ``flagged``."""
    features = materialize(_standardize_features(_build_raw_features(bars, funds)))
    mean, whitening = _fit_whitening(features)
    centred = [
        col(name) - float(centre) for name, centre in zip(FEATURE_SCALE_FLOORS, mean)
    ]
    whitened = (
        sum(
            feature * float(weight)
            for feature, weight in zip(centred, weights)
            if weight
        )
        for weights in whitening
    )
    score = sqrt(sum(component * component for component in whitened))
    max_deviation = greatest(*map(F.abs, FEATURE_SCALE_FLOORS))
    cause = coalesce(
        *(when(F.abs(name) == max_deviation, name) for name in FEATURE_SCALE_FLOORS)
    )
    scored = features.select(
        *BAR_KEY, "sector", score.alias("score"), cause.alias("main_cause")
    )
    return scored.withColumn("flagged", col("score") > threshold)
