"""Exponentially smoothed indicators over each ticker's full history."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barmill.functions.rounding import round_half_up
from barmill.operators.recursion import map_closes, apply_recurrence

# Standard indicator periods, in bars.
FAST_SPAN, SLOW_SPAN, SIGNAL_SPAN = 12, 26, 9
RSI_PERIOD = 14


def _exponential_average(values: np.ndarray, age: np.ndarray, span: int) -> np.ndarray:
    alpha = 2 / (span + 1)
    return apply_recurrence(
        values, age, lambda average, value, _: average + alpha * (value - average)
    )


def _macd_lines(closes: np.ndarray, age: np.ndarray) -> dict[str, np.ndarray]:
    fast_ema, slow_ema = (
        _exponential_average(closes, age, span) for span in (FAST_SPAN, SLOW_SPAN)
    )
    signal = _exponential_average(fast_ema - slow_ema, age, SIGNAL_SPAN)
    return {
        "ema_12": fast_ema,
        "ema_26": slow_ema,
        "macd": fast_ema - slow_ema,
        "macd_signal": signal,
    }


def macd(bars: DataFrame) -> DataFrame:
    """Compute the 12- and 26-bar EMAs of the close, their difference (MACD) and its 9-bar signal line."""
    macd_lines = map_closes(
        bars, _macd_lines, ("ema_12", "ema_26", "macd", "macd_signal")
    )
    return macd_lines.withColumns(
        {name: round_half_up(col(name), 6) for name in ("macd", "macd_signal")}
    )


def _wilder_step(average: np.ndarray, move: np.ndarray, bar: int) -> np.ndarray:
    """Apply one Wilder smoothing step: seed with the mean of the first 14 changes, then weight new ones by 1/14."""
    if bar <= RSI_PERIOD:
        return average + move / RSI_PERIOD
    return ((RSI_PERIOD - 1) * average + move) / RSI_PERIOD


def _compute_rsi(closes: np.ndarray, age: np.ndarray) -> dict[str, np.ndarray]:
    deltas = np.where(age > 0, np.diff(closes, prepend=0.0), 0.0)
    gain, loss = (
        apply_recurrence(np.maximum(values, 0.0), age, _wilder_step)
        for values in (deltas, -deltas)
    )
    is_defined = (age >= RSI_PERIOD) & (gain + loss > 0)
    return {
        "rsi": 100
        * np.divide(gain, gain + loss, out=np.full(len(age), np.nan), where=is_defined)
    }


def relative_strength(bars: DataFrame) -> DataFrame:
    """Compute Wilder's 14-bar RSI, which is null for the first 14 bars and until the close first changes."""
    return map_closes(bars, _compute_rsi, ("rsi",))
