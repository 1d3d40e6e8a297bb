"""The row-level formulas of the KPIs."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, isnan, try_divide, when

BULLISH = "bullish"
BEARISH = "bearish"
NEUTRAL = "neutral"


def relative_change(value: Column, base: Column) -> Column:
    """Relative change from ``base`` to ``value``; null if the base is null or zero."""
    return try_divide(value - base, base)


def change_pct(value: Column, base: Column) -> Column:
    """Change from ``base`` to ``value`` in percent, unrounded."""
    return relative_change(value, base) * 100


def trend_signal(fast_mean: Column, slow_mean: Column) -> Column:
    """Bullish while the fast mean lies above the slow one, bearish while below, else neutral."""
    return (
        when(fast_mean > slow_mean, BULLISH)
        .when(fast_mean < slow_mean, BEARISH)
        .otherwise(NEUTRAL)
    )


def is_spike(volume: Column, average: Column) -> Column:
    """Whether the volume is strictly above twice its average, written so that it can't overflow."""
    return volume - average > average


def volume_ratio(volume: Column, average: Column) -> Column:
    """The exact quotient to two decimals, halves up; null if the average is zero."""
    divisor = when(average != 0, average).cast("decimal(20,0)")
    hundredths = call_function(
        "div", volume.cast("decimal(20,0)") * 200 + divisor, divisor * 2
    )
    return hundredths / 100.0


def nan_to_null(price: Column) -> Column:
    """The price, with NaN as null, so that comparisons don't take it for the greatest number."""
    return when(~isnan(price), price)


def positive_or_null(price: Column) -> Column:
    """The price if it is a number above zero, else null."""
    return when(nan_to_null(price) > 0, price)


def plausible_range_pct(high: Column, low: Column) -> Column:
    """The high-low range in percent if the high lies from the low to twice the low, else null."""
    return when(
        (positive_or_null(low) <= high) & (high - low <= low), change_pct(high, low)
    )


def clip(value: Column, limit: float) -> Column:
    """``value`` held between ``-limit`` and ``limit``; null stays null."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
