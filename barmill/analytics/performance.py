"""Fact-sheet performance metrics per fund. Pass adjusted bars, otherwise splits count as losses."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    date_sub,
    isnotnull,
    least,
    lit,
    max_by,
    product,
    sqrt,
    stddev,
    trunc,
    try_divide,
    when,
    year,
)

from barmill.analytics.risk import TRADING_DAYS_PER_YEAR
from barmill.functions.indicators import change_pct
from barmill.operators.bars import bar_returns
from barmill.operators.filters import Day


def trailing_returns(bars: DataFrame, as_of_date: Day) -> DataFrame:
    """Compute trailing week, month, quarter, year-to-date and year returns for tickers with a bar on ``as_of_date``.

    Each return is based on the last close on or before its start date, and is null if the ticker has none.
    """
    start_dates = {
        "week_pct": date_sub("today", 7),
        "month_pct": add_months("today", -1),
        "quarter_pct": add_months("today", -3),
        "year_to_date_pct": date_sub(trunc("today", "year"), 1),
        "year_pct": add_months("today", -12),
    }
    date = col("date")
    closes = (
        bars.withColumn("today", lit(as_of_date))
        .groupBy("ticker")
        .agg(
            F.max(when(date == col("today"), col("close"))).alias("close"),
            *(
                max_by("close", when(date <= start, date)).alias(name)
                for name, start in start_dates.items()
            ),
        )
    )
    return_cols = {name: change_pct(col("close"), col(name)) for name in start_dates}
    return closes.filter(isnotnull("close")).withColumns(return_cols)


def risk_adjusted_returns(bars: DataFrame) -> DataFrame:
    """Compute the return, annualized volatility, and Sharpe and Sortino ratios per ticker and year.

    The ratios assume a zero risk-free rate and are null when their denominator is zero or undefined.
    """
    bar_return = col("bar_return")
    annualization_factor = math.sqrt(TRADING_DAYS_PER_YEAR)
    downside_deviation = sqrt(avg(least(bar_return, lit(0.0)) ** 2))
    return (
        bar_returns(bars)
        .groupBy("ticker", year("date").alias("year"))
        .agg(
            count("*").alias("returns"),
            ((product(1 + bar_return) - 1) * 100).alias("return_pct"),
            (stddev(bar_return) * annualization_factor * 100).alias("volatility_pct"),
            try_divide(
                avg(bar_return) * annualization_factor, stddev(bar_return)
            ).alias("sharpe_ratio"),
            try_divide(
                avg(bar_return) * annualization_factor, downside_deviation
            ).alias("sortino_ratio"),
        )
    )
