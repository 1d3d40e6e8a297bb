"""Rolling sums in constant time per bar.

Spark re-aggregates a sliding frame for every row, so a 200-bar mean costs 200 steps per bar. An
expanding frame is updated incrementally, and the difference of two prefix sums gives the rolling sum.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, try_divide

from barmill.functions.exact_mean import SumAggregator
from barmill.operators.bars import ticker_window


def _prefix_sum_difference(
    cumulative_window: WindowSpec, excluded_window: WindowSpec
) -> SumAggregator:
    zero = lit(0)

    def rolling_sum(column: Column) -> Column:
        sum_expr = F.sum(column)
        return sum_expr.over(cumulative_window) - coalesce(
            sum_expr.over(excluded_window), zero
        )

    return rolling_sum


def rolling_sum_by_bars(num_bars: int) -> SumAggregator:
    """Return a sum aggregator over a ticker's last ``num_bars`` bars (fewer at first), including the current bar."""
    window = ticker_window()
    return _prefix_sum_difference(
        *(window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -num_bars))
    )


def lagged_sum_by_bars(num_bars: int) -> SumAggregator:
    """Return a sum aggregator over a ticker's preceding ``num_bars`` bars. The sum is null on its first bar."""
    window = ticker_window()
    return _prefix_sum_difference(
        *(
            window.rowsBetween(Window.unboundedPreceding, end)
            for end in (-1, -num_bars - 1)
        )
    )


def rolling_sum_by_days(num_days: int, day_number_column: str) -> SumAggregator:
    """Return a sum aggregator over a ticker's last ``num_days`` calendar days, including the current day."""
    window = Window.partitionBy("ticker").orderBy(day_number_column)
    return _prefix_sum_difference(
        *(window.rangeBetween(Window.unboundedPreceding, end) for end in (0, -num_days))
    )


def rolling_mean(rolling_sum: SumAggregator, column: str) -> Column:
    """Return the floating-point mean of non-null values. Intended for moderate magnitudes, such as logarithms."""
    return try_divide(
        rolling_sum(col(column)), rolling_sum(isnotnull(column).cast("int"))
    )
