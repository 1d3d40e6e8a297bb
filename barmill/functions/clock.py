"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc``, ``date_format`` and ``timestampdiff`` first convert these timestamps to the session time
zone, which shifts the hours around daylight saving transitions. These expressions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    pmod,
    rpad,
    timestamp_add,
    translate,
    when,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return call_function(
        "div", timestamp - expr(_EPOCH), expr("INTERVAL '0.000001' SECOND")
    )


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_add("MICROSECOND", micros, expr(_EPOCH))


def floor_to_interval(micros: Column, interval_micros: int) -> Column:
    """Round ``micros`` down to a multiple of ``interval_micros``."""
    return micros - pmod(micros, lit(interval_micros))


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-mm-ddThh:mm:ss.ffffff``, omitting fractional seconds when they are zero."""
    text = translate(timestamp.cast("string"), " ", "T")
    return when(
        text.contains("."), rpad(text, len("yyyy-mm-ddThh:mm:ss.ffffff"), "0")
    ).otherwise(text)
