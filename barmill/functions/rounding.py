"""Half-up decimal rounding of doubles (ties round away from zero).

Spark rounds a double by converting it to a string and parsing that, which gives the expected result
(1.005 becomes 1.01) but costs more than the rest of a KPI row combined. Floating-point scaling gives the same
result unless the value is very large or close to a tie, so only those values take the slow path.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, when


def _scale_and_round(value: Column, scale: int) -> tuple[Column, Column]:
    """Return ``value * 10**scale`` rounded to the nearest integer, and whether it is safe from floating-point error."""
    scaled = value * 10.0**scale
    rounded = rint(scaled)
    return rounded, (F.abs(scaled - rounded) < 0.499) & (F.abs(scaled) < 1e12)


def round_half_up(value: Column, scale: int) -> Column:
    """Round a double to ``scale`` decimal places, matching Spark's ``round(value, scale)``."""
    rounded, is_safe = _scale_and_round(value, scale)
    # Adding zero normalizes -0.0 to 0.0.
    return when(is_safe, rounded / 10.0**scale + 0.0).otherwise(F.round(value, scale))


def fixed_point(value: Column, scale: int) -> Column:
    """Convert ``value`` to a fixed-point bigint in units of ``10**-scale``, or null on overflow."""
    rounded, is_safe = _scale_and_round(value, scale)
    exact_value = value.try_cast(f"decimal(19,{scale})") * 10**scale
    return when(is_safe, rounded.cast("bigint")).otherwise(
        exact_value.try_cast("bigint")
    )
