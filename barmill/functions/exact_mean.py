"""Exactly rounded means using 64-bit integer arithmetic.

The last digit of a floating-point mean depends on summation order, which can flip a trend signal.
High-precision decimals are exact but take twice as long. Instead, values are converted to integers, summed
as separate high and low 32-bit halves to avoid overflow, and divided using long division.

Compute a mean in two steps: select the sums as a named column, then pass that name to the mean function.
``total`` supplies the sum aggregate, so the same code works for window and grouped aggregations.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, shiftright, struct, when

from barmill.functions.rounding import fixed_point

SumAggregator = Callable[[Column], Column]

_HALF_BITS = 32


def integer_sums(value: Column, total: SumAggregator, **extra: Column) -> Column:
    """Build the struct of sums needed to average ``value``, which must be a non-null, non-negative bigint."""
    parts = {
        "upper": shiftright(value, _HALF_BITS),
        "lower": value.bitwiseAND(2**_HALF_BITS - 1),
        "count": lit(1),
    }
    return struct(*(total(part).alias(name) for name, part in (parts | extra).items()))


def integer_mean(sums_col: str, unit: int = 1) -> Column:
    """Compute the mean in multiples of ``unit``, rounded half up to an integer."""
    divisor = f"({sums_col}.count * {unit})"
    upper_quotient = f"shiftleft({sums_col}.upper div {divisor}, {_HALF_BITS})"
    remainder = (
        f"(shiftleft({sums_col}.upper % {divisor}, {_HALF_BITS}) + {sums_col}.lower)"
    )
    return expr(f"{upper_quotient} + (2 * {remainder} + {divisor}) div (2 * {divisor})")


def integer_total(sums_col: str) -> Column:
    """Combine the upper and lower partial sums into a double."""
    return expr(f"{sums_col}.upper * {2**_HALF_BITS}D + {sums_col}.lower")


def to_millionths(price: Column) -> Column:
    """Convert a price to a fixed-point bigint with six decimal places, or null on overflow (above about 9e12)."""
    return fixed_point(price, 6)


def price_sums(price: Column, price_millionths: Column, total: SumAggregator) -> Column:
    """Build the struct of sums needed to average a positive price.

    Prices that overflow ``to_millionths`` are summed separately as doubles, so they neither fail the job nor
    affect means that don't include them.
    """
    overflow_price = when(price_millionths.isNull(), price).otherwise(0.0)
    return integer_sums(
        coalesce(price_millionths, lit(0)), total, oversize=overflow_price
    )


def price_mean(sums_col: str) -> Column:
    """Compute the mean price, rounded half up to two decimal places."""
    overflow_sum = col(f"{sums_col}.oversize")
    double_mean = F.round(
        (overflow_sum + integer_total(sums_col) / 1e6) / col(f"{sums_col}.count"), 2
    )
    return when(
        overflow_sum == 0, integer_mean(sums_col, unit=10_000) / 100.0
    ).otherwise(double_mean)
