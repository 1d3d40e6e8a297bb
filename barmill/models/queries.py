"""Queries that run the models on a dataset. Forecasts are tested on its last 90 days; all scores are logged."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import date_sub

from barmill.dataset import Dataset
from barmill.models import anomalies, forecasts, regimes, sector_labels


def _test_start_date(data: Dataset) -> Column:
    return date_sub(data.today, forecasts.TEST_DAYS)


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted volume, actual volume and 30-bar mean for each test bar.

    A linear model pooled across all tickers predicts how the next volume deviates from the ticker's recent
    level. It is trained only on bars before the test period.
    """
    data = Dataset(spark, data_dir)
    return forecasts.forecast_volume(data.bars, _test_start_date(data)).rows


def spike_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test bar's probability of a volume spike, predicted one bar ahead.

    High-volume days cluster together and at month ends, which lets a logistic model warn one day ahead of the
    alert.
    """
    data = Dataset(spark, data_dir)
    return forecasts.forecast_spikes(data.gold, _test_start_date(data)).rows


def range_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted, actual and previous high-low range for each test bar.

    The range is forecast from the ticker's recent ranges. Bars whose high and low are implausible are excluded
    from both training and evaluation.
    """
    data = Dataset(spark, data_dir)
    return forecasts.forecast_range(data.bars, _test_start_date(data)).rows


def sector_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sector inferred from each fund's prices, alongside its labelled sector.

    A fund is matched to the sector whose other funds have the most similar returns, regardless of its own label.
    This suggests a sector for unlabelled funds, and a high-confidence mismatch indicates a possible labelling error.
    """
    data = Dataset(spark, data_dir)
    return sector_labels.infer_sectors(data.bars, data.funds).rows


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each trading day as calm or stressed.

    A two-state hidden Markov model is fitted to the market's mean absolute return, range and volume. Each row has
    the day's ``regime``, ``stress_probability``, ``phase`` number and market conditions.
    """
    data = Dataset(spark, data_dir)
    return regimes.label_regimes(data.bars, data.calendar)


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's anomaly score and its main cause.

    ``score`` is the distance from a normal bar across return, deviation from the sector, opening gap, range and volume.
    ``flagged`` bars should be reviewed, starting with their ``main_cause``.
    """
    data = Dataset(spark, data_dir)
    return anomalies.score_bars(data.bars, data.funds)
