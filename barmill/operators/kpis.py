"""Gold KPIs. Look-back windows count bars, not calendar days, and are partial at the start of a ticker's history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from barmill import schemas
from barmill.functions.evaluation import built_once
from barmill.functions.exact_mean import (
    to_millionths,
    price_mean,
    price_sums,
    integer_mean,
    integer_sums,
)
from barmill.functions.indicators import change_pct, is_spike, trend_signal
from barmill.functions.rounding import round_half_up
from barmill.operators.bars import lag_bars
from barmill.operators.rolling import rolling_sum_by_bars

# Look-back window sizes, in bars.
MONTH_BARS = 30
VOLUME_BARS = 30
FAST_BARS = 50
SLOW_BARS = 200

PERCENT_PLACES = 4


def rounded_change_pct(value: Column, base: Column) -> Column:
    """Return the percent change at Gold's precision: four decimal places, with ties rounded away from zero."""
    return round_half_up(change_pct(value, base), PERCENT_PLACES)


@built_once
def _kpi_steps() -> tuple[dict[str, Column], ...]:
    """Return the KPI column expressions in dependency order. Columns with a leading underscore are temporary."""
    close = col("close")
    volume = col("volume")
    millionths = col("_millionths")
    window_columns = {
        "_day_base": lag_bars(close),
        "_month_base": lag_bars(close, MONTH_BARS),
        "_fast": price_sums(close, millionths, rolling_sum_by_bars(FAST_BARS)),
        "_slow": price_sums(close, millionths, rolling_sum_by_bars(SLOW_BARS)),
        "_volume": integer_sums(volume, rolling_sum_by_bars(VOLUME_BARS)),
    }
    means = {
        "ma_50": price_mean("_fast"),
        "ma_200": price_mean("_slow"),
        "avg_volume_30d": integer_mean("_volume"),
    }
    pct_changes = {
        "daily_return_pct": change_pct(close, col("_day_base")),
        "monthly_return_pct": change_pct(close, col("_month_base")),
        "high_low_range_pct": change_pct(col("high"), col("low")),
    }
    final_columns = {
        **{name: round_half_up(col(name), PERCENT_PLACES) for name in pct_changes},
        "ma_signal": trend_signal(col("ma_50"), col("ma_200")),
        "volume_spike": is_spike(volume, col("avg_volume_30d")),
    }
    return (
        {"_millionths": to_millionths(close)},
        window_columns,
        means | pct_changes,
        final_columns,
    )


def with_kpis(bars: DataFrame) -> DataFrame:
    """Add all KPI columns to ``bars``, which must be unique by ticker and date.

    All KPIs share one partitioning and one sort. Those that the caller doesn't select are pruned
    from the plan.
    """
    for step in _kpi_steps():
        bars = bars.withColumns(step)
    return bars.drop(
        *(name for step in _kpi_steps() for name in step if name.startswith("_"))
    )


def gold_rows(bars: DataFrame) -> DataFrame:
    """Compute the KPIs for ``bars`` and select the columns of the Gold schema."""
    return with_kpis(bars).select(*schemas.GOLD.columns)
