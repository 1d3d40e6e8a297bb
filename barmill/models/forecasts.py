"""Forecasts for a ticker's next bar: its volume, the probability of a volume spike, and its range.

Each model is pooled across all tickers, with features relative to the ticker's own recent level.
Features use only the bar's date and earlier bars. Bars before ``test_from`` form the training set;
the rest are forecast and evaluated.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    exp,
    expm1,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    month,
    weekday,
    when,
)

from barmill.functions.exact_mean import integer_sums, integer_total
from barmill.functions.indicators import clip, plausible_range_pct
from barmill.models.evaluated import EvaluationResult, area_under_roc, report
from barmill.models.linear import fit_least_squares, fit_logistic
from barmill.operators.bars import lag_bars
from barmill.operators.filters import Day
from barmill.operators.kpis import VOLUME_BARS
from barmill.operators.rolling import rolling_mean, lagged_sum_by_bars
from barmill.schemas import BAR_KEY
from barmill.session import materialize

TEST_DAYS = 90

_WEEK_BARS, _MONTH_BARS, _YEAR_BARS = 5, 20, 250

# Clip log differences to this magnitude, so that a misplaced decimal point can't distort a fit.
_LOG_LIMIT = 2.0

# Added to a range in percent before its logarithm is taken, as flat bars have a range of 0.
_RANGE_FLOOR = 0.1


def _is_last_weekday_of_month() -> Column:
    """Flag the last weekday of the month, when fund rebalancing increases volumes."""
    next_weekday = date_add("date", when(weekday("date") == 4, 3).otherwise(1))
    return (month(next_weekday) != month("date")).cast("double")


def _with_level_features(
    df: DataFrame, extra_features: Mapping[str, Column]
) -> tuple[DataFrame, list[str]]:
    """Add ``level`` (the trailing mean of ``log``), features measured as deviations from it, and a month-end flag."""
    features = {
        "last_bar": lag_bars("log"),
        "bar_before": lag_bars("log", 2),
        "last_week": rolling_mean(lagged_sum_by_bars(_WEEK_BARS), "log"),
        "last_year": rolling_mean(lagged_sum_by_bars(_YEAR_BARS), "log"),
        **extra_features,
    }
    deviations = {
        name: coalesce(clip(col(name) - col("level"), _LOG_LIMIT), lit(0.0))
        for name in features
    }
    level_df = df.withColumns(
        {"level": rolling_mean(lagged_sum_by_bars(_MONTH_BARS), "log"), **features}
    )
    features_df = level_df.withColumns(
        {**deviations, "month_end": _is_last_weekday_of_month()}
    )
    return features_df.filter(isnotnull("level")), [*features, "month_end"]


def _volume_features(bars: DataFrame) -> tuple[DataFrame, list[str]]:
    sums_df = bars.withColumn(
        "sums", integer_sums(col("volume"), lagged_sum_by_bars(VOLUME_BARS))
    )
    df = sums_df.withColumns(
        {"baseline": integer_total("sums") / col("sums.count"), "log": log1p("volume")}
    )
    return _with_level_features(df, {"spike_base": log1p("baseline")})


def _train_test_split(
    df: DataFrame, columns: list[str], test_from: Day
) -> tuple[DataFrame, DataFrame]:
    """Materialize the examples once and split them into training and test sets at ``test_from``."""
    examples_df = materialize(
        df.select(*BAR_KEY, *columns, (col("date") >= test_from).alias("is_test"))
    )
    return examples_df.filter("NOT is_test"), examples_df.filter("is_test")


def _forecast_log(train_df: DataFrame, feature_cols: list[str]) -> Column:
    """Fit the deviation of ``log`` from ``level`` and return an expression that predicts ``log``."""
    model = fit_least_squares(
        train_df, feature_cols, clip(col("log") - col("level"), _LOG_LIMIT)
    )
    return col("level") + model.score()


def _mean_errors(
    df: DataFrame, prediction_col: str, loss_fn: Callable[[Column], Column]
) -> dict[str, float | None]:
    """Return the mean loss of ``prediction_col`` and of the ``baseline`` column."""
    means = {
        "error": avg(loss_fn(col(prediction_col))),
        "baseline_error": avg(loss_fn(col("baseline"))),
    }
    return df.agg(*(mean.alias(name) for name, mean in means.items())).first().asDict()


def forecast_volume(bars: DataFrame, test_from: Day) -> EvaluationResult:
    """Forecast volumes. Scores are mean absolute errors of ``ln(1 + volume)``, with the 30-bar mean as baseline."""
    df, feature_cols = _volume_features(bars)
    train_df, test_df = _train_test_split(
        df, ["volume", "baseline", "log", "level", *feature_cols], test_from
    )
    predicted = greatest(expm1(_forecast_log(train_df, feature_cols)), lit(0.0))
    forecasts_df = test_df.select(
        *BAR_KEY, "volume", "baseline", predicted.alias("predicted")
    )
    scores = _mean_errors(
        forecasts_df, "predicted", lambda pred: F.abs(log1p(pred) - log1p("volume"))
    )
    return report("volume forecast", forecasts_df, scores)


def forecast_spikes(gold: DataFrame, test_from: Day) -> EvaluationResult:
    """Estimate the probability of a volume spike.

    Scores are the area under the ROC curve and the mean squared error (Brier score). The baseline always
    predicts the spike rate of the training set.
    """
    df, feature_cols = _volume_features(gold)
    train_df, test_df = _train_test_split(
        df, ["volume_spike", *feature_cols], test_from
    )
    label = col("volume_spike").cast("double")
    model = fit_logistic(train_df, feature_cols, label)
    forecasts_df = test_df.select(
        *BAR_KEY, "volume_spike", model.probability().alias("probability")
    )
    evaluation_df = forecasts_df.withColumn(
        "baseline", train_df.select(avg(label)).scalar()
    )
    scores = _mean_errors(
        evaluation_df, "probability", lambda pred: (pred - label) ** 2
    )
    scores["area_under_roc"] = area_under_roc(
        forecasts_df, "probability", "volume_spike"
    )
    return report("spike forecast", forecasts_df, scores)


def forecast_range(bars: DataFrame, test_from: Day) -> EvaluationResult:
    """Forecast ranges, skipping implausible ones. Scores are mean absolute errors; the baseline is the prior range."""
    range_df = bars.withColumn(
        "range_pct", plausible_range_pct(col("high"), col("low"))
    ).dropna(subset="range_pct")
    log_df = range_df.withColumns(
        {"baseline": lag_bars("range_pct"), "log": log(col("range_pct") + _RANGE_FLOOR)}
    )
    df, feature_cols = _with_level_features(log_df, {})
    train_df, test_df = _train_test_split(
        df, ["range_pct", "baseline", "log", "level", *feature_cols], test_from
    )
    predicted = greatest(
        exp(_forecast_log(train_df, feature_cols)) - _RANGE_FLOOR, lit(0.0)
    )
    forecasts_df = test_df.select(
        *BAR_KEY, "range_pct", "baseline", predicted.alias("predicted")
    )
    scores = _mean_errors(
        forecasts_df, "predicted", lambda pred: F.abs(pred - col("range_pct"))
    )
    return report("range forecast", forecasts_df, scores)
