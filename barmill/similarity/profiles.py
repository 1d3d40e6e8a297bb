"""Per-ticker return vectors: the full return series, or the trailing year normalized to unit length."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, collect_list, struct, unix_date

from barmill.operators.bars import bar_returns
from barmill.operators.trading_calendar import TradingCalendar
from barmill.session import materialize
from barmill.similarity.matrices import flat, to_lists

MIN_RETURNS = 60
PROFILE_DAYS = 365


@dataclass(frozen=True)
class Profiles:
    """A materialized DataFrame with ``count`` rows of ``ticker`` and ``profile``, an array of ``width`` doubles.

    Profiles have zero mean and unit norm, so the dot product of two profiles is their Pearson correlation.
    """

    rows: DataFrame
    count: int
    width: int


def collect_return_series(returns_df: DataFrame) -> DataFrame:
    """Build aligned ``days`` (since the Unix epoch) and ``returns`` arrays for each ticker with at least 60 returns."""
    point = struct(unix_date("date").alias("day"), "bar_return")
    return (
        returns_df.groupBy("ticker")
        .agg(collect_list(point).alias("points"))
        .filter(array_size("points") >= MIN_RETURNS)
        .selectExpr("ticker", "points.day AS days", "points.bar_return AS returns")
    )


def series_to_matrix(
    series: pa.Table | pa.RecordBatch, days: np.ndarray, fill_value: float
) -> np.ndarray:
    """Pivot returns into a series-by-day matrix. ``days`` must be sorted and include every day in ``series``."""
    matrix = np.full((len(series), len(days)), fill_value)
    row_indices = np.repeat(
        np.arange(len(series)), pc.list_value_length(series["days"]).to_numpy()
    )
    matrix[row_indices, np.searchsorted(days, flat(series["days"]))] = flat(
        series["returns"]
    )
    return matrix


def year_profiles(
    bars_df: DataFrame, calendar: TradingCalendar, end_date: date
) -> Profiles:
    """Build mean-centred, unit-norm return profiles over the trading days of the year ending on ``end_date``.

    Missing returns are filled with 0. Tickers with fewer than 60 returns on those days or a constant profile are excluded.
    """
    start_date = end_date - timedelta(PROFILE_DAYS)
    days = np.array(
        [day for day in calendar.open_days if start_date <= day <= end_date],
        "datetime64[D]",
    ).astype(int)

    def standardize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = series_to_matrix(batch, days, 0.0)
            has_variance = np.ptp(matrix, axis=1) > 0
            centred = matrix[has_variance] - matrix[has_variance].mean(
                axis=1, keepdims=True
            )
            normalized = centred / np.linalg.norm(centred, axis=1, keepdims=True)
            yield pa.record_batch(
                {
                    "ticker": batch["ticker"].filter(has_variance),
                    "profile": to_lists(normalized),
                }
            )

    returns_df = bar_returns(bars_df).filter(
        col("date").between(start_date, end_date) & calendar.is_open(col("date"))
    )
    profiles_df = materialize(
        collect_return_series(returns_df).mapInArrow(
            standardize, "ticker string, profile array<double>"
        )
    )
    return Profiles(profiles_df, profiles_df.count(), len(days))
