"""Filter bars by date and by the tracked ticker universe."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, date_sub, isnotnull, lit

Day = date | Column


def latest_date(df: DataFrame) -> Column:
    """Return the maximum ``date`` in ``df`` as a scalar subquery."""
    return df.select(F.max("date")).scalar()


def filter_on_date(df: DataFrame, day: Day) -> DataFrame:
    """Keep rows dated ``day``."""
    return df.filter(col("date") == day)


def filter_through_date(df: DataFrame, day: Day) -> DataFrame:
    """Keep rows dated on or before ``day``."""
    return df.filter(col("date") <= day)


def filter_lookback(
    df: DataFrame, as_of_date: Day, *, months: int = 0, days: int = 0
) -> DataFrame:
    """Keep rows dated on or after ``as_of_date`` minus the given calendar months and days."""
    return df.filter(
        col("date") >= date_sub(add_months(lit(as_of_date), -months), days)
    )


def filter_tickers_and_dates(
    df: DataFrame,
    tickers: Collection[str] | None = None,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Keep rows for the given tickers from ``start`` to ``end`` inclusive. Filters set to None are skipped."""
    if tickers is not None:
        df = df.filter(col("ticker").isin(list(tickers)))
    if start is not None:
        df = df.filter(col("date") >= start)
    return df if end is None else filter_through_date(df, end)


def filter_tracked_tickers(df: DataFrame, funds: DataFrame) -> DataFrame:
    """Keep rows whose ticker exactly matches one in ``funds``."""
    return df.join(funds, "ticker", "left_semi")


def with_sector(df: DataFrame, funds: DataFrame) -> DataFrame:
    """Add the fund's ``sector``, dropping tickers that have none."""
    return df.join(
        funds.filter(isnotnull("sector")).select("ticker", "sector"), "ticker"
    )
