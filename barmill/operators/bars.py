"""The current bar for each ticker and date, which is the input to nearly every calculation.

A ticker has at most one current bar per calendar day, however skewed the feed is. That bound
makes windows over a ticker's history safe at any table size.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lead,
    max_by,
    shiftleft,
    trunc,
    unix_date,
)

from barmill.functions.indicators import relative_change
from barmill.operators.skew import find_hot_keys, repartition_by_row_count
from barmill.schemas import BAR_KEY


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("date")


def expanding_ticker_window() -> WindowSpec:
    """Return a window from a ticker's first bar through the current one."""
    return ticker_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_ticker_window() -> WindowSpec:
    """Return a window over all of a ticker's bars, sharing its sort order with the other ticker windows."""
    return ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def lag_bars(column: str | Column, offset: int = 1) -> Column:
    """Return the ticker's value ``offset`` bars earlier, or null if there is no such bar."""
    return lag(column, offset).over(ticker_window())


def lead_bars(column: str | Column, offset: int = 1) -> Column:
    """Return the ticker's value ``offset`` bars later, or null if there is no such bar."""
    return lead(column, offset).over(ticker_window())


def _partition_and_sort_by_ticker(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition about ``row_count`` rows by ticker, with each ticker's rows contiguous and in date order.

    A single bigint sort key enables Spark's radix sort. A subsequent window sort then sees long presorted runs,
    and the two sorts together are faster than the window sort alone.
    """
    sort_key = shiftleft(F.hash("ticker").cast("bigint"), 16) + unix_date("date")
    return repartition_by_row_count(df, "ticker", row_count).sortWithinPartitions(
        sort_key
    )


def latest_versions(
    silver: DataFrame, key_cols: Sequence[str] = ("date",)
) -> DataFrame:
    """Return the latest run's row per ticker and ``key_cols``. Uses an aggregation, so it handles skewed tickers."""
    latest = (
        max_by(name, "run_date").alias(name)
        for name in silver.columns
        if name not in ("ticker", *key_cols)
    )
    return silver.groupBy("ticker", *key_cols).agg(*latest)


def _deduplicate_hot_tickers(
    silver: DataFrame, key_cols: list[str], hot: Sequence[str]
) -> DataFrame:
    """Keep only the latest row per key for the ``hot`` tickers, leaving other tickers unchanged."""
    if not hot:
        return silver
    is_hot = col("ticker").isin(list(hot))
    return silver.filter(~is_hot).unionByName(
        latest_versions(silver.filter(is_hot), key_cols)
    )


def current_bars(
    silver: DataFrame,
    per: str | None = None,
    hot: Sequence[str] | None = None,
    fan_out: int = 1,
) -> DataFrame:
    """Return the latest run's Silver row per ticker and date, partitioned by ticker and sorted by date.

    Superseded rows are usually few, and are dropped after a single shuffle by ticker. The ``hot`` tickers, which have
    many duplicates, are deduplicated before that shuffle. If ``hot`` is not given, rows are counted to detect them and
    to size the partitions.

    ``per`` adds a column to the deduplication key. It must increase with the run date, as the run's month does.
    ``fan_out`` estimates how many rows the caller will derive from each bar and then sort; partitions are sized for it.
    """
    key_cols = ["date", *([per] if per else [])]
    hot, row_count = (
        (find_hot_keys(silver, "ticker"), silver.count()) if hot is None else (hot, 0)
    )
    candidates_df = _partition_and_sort_by_ticker(
        _deduplicate_hot_tickers(silver, key_cols, hot), row_count * fan_out
    )
    run_window = Window.partitionBy("ticker").orderBy("date", "run_date")
    superseded = reduce(
        operator.and_,
        (lead(name).over(run_window).eqNullSafe(col(name)) for name in key_cols),
    )
    return (
        candidates_df.withColumn("_superseded", superseded)
        .filter("NOT _superseded")
        .select(*silver.columns)
    )


def with_returns(bars: DataFrame) -> DataFrame:
    """Add ``bar_return``, the unrounded relative change of the close; null on a ticker's first bar."""
    lagged_df = bars.withColumn("_previous", lag_bars("close"))
    return lagged_df.withColumn(
        "bar_return", relative_change(col("close"), col("_previous"))
    ).drop("_previous")


def bar_returns(bars: DataFrame) -> DataFrame:
    """Select ``ticker``, ``date`` and ``bar_return`` for every bar with a non-null return."""
    return (
        with_returns(bars)
        .filter(isnotnull("bar_return"))
        .select(*BAR_KEY, "bar_return")
    )


def month_end_bars(bars: DataFrame) -> DataFrame:
    """Return each ticker's last bar of every calendar month, with the month's first day as ``month``."""
    monthly_df = bars.withColumn("month", trunc("date", "month")).withColumn(
        "_next", lead_bars("month")
    )
    return monthly_df.filter("NOT _next <=> month").drop("_next")


def aggregate_streaks(bars: DataFrame, column: str, **aggregates: Column) -> DataFrame:
    """Return one row per streak of a ticker's consecutive bars with the same ``column`` value (gaps and islands).

    Each row has ``ticker``, ``start_date``, ``end_date``, the column, the number of ``bars``, the given
    aggregates, and whether the streak is still ``ongoing``.
    """
    flags = {
        "_turns": ~lag_bars(column).eqNullSafe(col(column)),
        "_is_last": lead_bars("date").isNull(),
    }
    numbered_df = bars.withColumns(flags).withColumn(
        "_spell", count_if("_turns").over(expanding_ticker_window())
    )
    streaks_df = numbered_df.groupBy("ticker", "_spell", column).agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        count("*").alias("bars"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        bool_or("_is_last").alias("ongoing"),
    )
    return streaks_df.select(
        "ticker", "start_date", "end_date", column, "bars", *aggregates, "ongoing"
    )
