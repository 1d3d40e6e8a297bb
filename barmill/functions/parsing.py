"""Safe casts for raw strings: malformed values become null instead of failing the job.

Spark's casts accept formats that are invalid in a feed (``2024-3``, ``1d``, ``inf``), so every cast
is guarded by a regex.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, regexp_replace, trim, when

_DATE_PATTERN = r"^ *(?!0000)\d{4}-\d\d-\d\d(?![^ T])"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?\z"
# A character class is enough: within it, the cast to double accepts exactly the valid numeric literals.
_NUMBER_PATTERN = r"[\d.eE+-]++"


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def to_day(text: Column) -> Column:
    """Parse a valid ``yyyy-mm-dd`` date, ignoring surrounding spaces and any suffix starting with a space or ``T``."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def to_price(text: Column) -> Column:
    """Parse ``NaN`` or a finite number in integer, decimal or scientific notation as a double."""
    number = when(
        text.rlike(rf"^ *(?:{_NUMBER_PATTERN}|NaN) *\z"), text.try_cast("double")
    )
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def to_volume(text: Column) -> Column:
    """Parse a number as a bigint, truncating any fractional part. Return null on overflow."""
    # Doubles lose precision above 2**53, so this one is only used to detect exponents outside the decimal range.
    magnitude = F.abs(text.try_cast("double"))
    exact_value = (
        regexp_replace(trim(text), r"\.\d*\z", ".0")
        .try_cast("decimal(38,19)")
        .try_cast("bigint")
    )
    return when(text.rlike(r"^\d+\z"), text.try_cast("bigint")).when(
        text.rlike(rf"^ *{_NUMBER_PATTERN} *\z"),
        when(magnitude < 1, 0).when(magnitude < 1e19, exact_value),
    )


def parse_fetch_time(text: Column) -> Column:
    """Parse ``yyyy-mm-ddThh:mm:ss`` with optional fractional seconds as a ``TIMESTAMP_NTZ``."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
