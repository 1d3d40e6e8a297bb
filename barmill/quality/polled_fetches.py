"""Skew-safe ordering of fetches for tickers that are polled too often to fit in one task.

No window covers all the fetches of a ticker or bar. Fetches are sorted within one-minute buckets, and
the buckets are then linked using only one summary row each.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    first,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    row_number,
    struct,
    when,
)

from barmill.functions.clock import MINUTE, floor_to_interval, to_micros
from barmill.operators.ordering import with_position
from barmill.schemas import BAR_KEY
from barmill.session import materialize


def _changes_within_minutes(fetches: DataFrame) -> DataFrame:
    """Keep the first fetch per bar and minute, plus each fetch that changes the quote, numbered by ``step``."""
    quotes = fetches.groupBy(*BAR_KEY, "time").agg(
        F.max(struct("close", "volume")).alias("quote")
    )
    minute_window = Window.partitionBy(*BAR_KEY, "minute").orderBy("time")
    full_minute_window = minute_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        quotes.withColumn("minute", floor_to_interval(to_micros(col("time")), MINUTE))
        .withColumn("previous", lag("quote").over(minute_window))
        .filter("NOT previous <=> quote")
        .drop("previous")
        .withColumns(
            {
                "step": row_number().over(minute_window),
                "next_time": lead("time").over(minute_window),
                "steps": count("*").over(full_minute_window),
                "last_quote": last("quote").over(full_minute_window),
            }
        )
    )


def _link_minute_versions(first_rows: DataFrame) -> DataFrame:
    """Given the first row of each minute bucket, keep the buckets that start a version and link them per bar.

    ``repeats`` is 1 if the bucket's first quote equals the previous bucket's last, in which case its
    first row does not start a version. ``shift`` is the offset from step to version number, and ``next_start``
    is the start time of the first version in a later bucket.
    """
    bar_window = Window.partitionBy(*BAR_KEY).orderBy("minute")
    version_count = col("steps") - col("repeats")
    first_version_start = when(col("repeats") == 1, col("next_time")).otherwise(
        col("time")
    )
    return (
        first_rows.withColumn(
            "repeats",
            lag("last_quote").over(bar_window).eqNullSafe(col("quote")).cast("int"),
        )
        .filter(version_count > 0)
        .withColumns(
            {
                "shift": F.sum(version_count).over(bar_window) - col("steps"),
                "next_start": lead(first_version_start).over(bar_window),
            }
        )
    )


def versions(fetches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each bar's close and volume, with a validity interval per version."""
    changes = materialize(_changes_within_minutes(fetches))
    linked_minutes = _link_minute_versions(changes.filter("step = 1"))
    minute_key = [*BAR_KEY, "minute"]
    minute_offsets = linked_minutes.filter("steps > 1").select(
        *minute_key, "repeats", "shift", "next_start"
    )
    version_starts = linked_minutes.filter("repeats = 0").unionByName(
        changes.filter("step > 1").join(minute_offsets, minute_key)
    )
    return version_starts.select(
        *BAR_KEY,
        (col("step") + col("shift")).alias("version"),
        "quote.*",
        col("time").alias("valid_from"),
        coalesce("next_time", "next_start").alias("valid_to"),
    )


def _fetch_intervals(fetches: DataFrame) -> DataFrame:
    """Return each ticker's distinct fetch times (``start``) and the interval to the next (``wait``) in microseconds."""
    fetch_times = fetches.select(
        "ticker", to_micros(col("time")).alias("start")
    ).distinct()
    minute_window = Window.partitionBy(
        "ticker", floor_to_interval(col("start"), MINUTE)
    ).orderBy("start")
    within_minute = fetch_times.withColumns(
        {
            "end": lead("start").over(minute_window),
            "opened": first("start").over(minute_window),
        }
    )
    next_bucket_first_fetch = lead("opened").over(
        Window.partitionBy("ticker").orderBy("start")
    )
    across_minutes = within_minute.filter(isnull("end")).withColumn(
        "end", next_bucket_first_fetch
    )
    intervals = within_minute.filter(isnotnull("end")).unionByName(across_minutes)
    return intervals.select(
        "ticker", "start", (col("end") - col("start")).alias("wait")
    )


def rank_fetch_intervals(fetches: DataFrame) -> DataFrame:
    """Rank each ticker's fetch intervals by length, adding ``position`` and the interval count as ``group_size``."""
    ranked = with_position(
        _fetch_intervals(fetches), [asc_nulls_last("wait"), "start"], within=["ticker"]
    )
    # A ticker's last fetch has a null interval and sorts last, so exclude it from the count.
    return ranked.withColumn("group_size", col("group_size") - 1)
