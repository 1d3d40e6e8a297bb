"""Statistics by sector. One sector can hold most funds, so rows are pre-aggregated to limit skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    grouping,
    isnotnull,
    lag,
    month,
    percentile_approx,
    product,
    row_number,
    stddev_pop,
    trunc,
    try_divide,
    when,
    year,
)

from barmill.functions.indicators import change_pct
from barmill.operators.bars import bar_returns, lag_bars, month_end_bars
from barmill.operators.filters import with_sector
from barmill.operators.ordering import median_from_positions, with_position

UNASSIGNED = "unassigned"
QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def join_fund_labels(gold: DataFrame, funds: DataFrame) -> DataFrame:
    """Return the bars of the tracked universe, enriched with each fund's sector and name."""
    return gold.join(funds, "ticker").select(
        "date", "ticker", "sector", "fund_name", "close", "volume", "daily_return_pct"
    )


def daily_returns(bars: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute the number of ``tickers`` with a return and their ``mean_return`` per sector and date."""
    return (
        with_sector(bar_returns(bars), funds)
        .groupBy("sector", "date")
        .agg(count("*").alias("tickers"), avg("bar_return").alias("mean_return"))
    )


def daily_index(bars: DataFrame, funds: DataFrame) -> DataFrame:
    """Compound each sector's equal-weighted daily returns into an index with a base of 100."""
    mean_return = col("mean_return")
    growth = product(1 + mean_return).over(Window.partitionBy("sector").orderBy("date"))
    return daily_returns(bars, funds).select(
        "sector",
        "date",
        "tickers",
        (mean_return * 100).alias("mean_return_pct"),
        (growth * 100).alias("index_level"),
    )


def rotation(bars: DataFrame, funds: DataFrame) -> DataFrame:
    """Rank sectors each month by their funds' median return, and include the previous month's rank."""
    previous_month = add_months("month", -1)
    monthly_return = when(
        lag_bars("month") == previous_month, change_pct(col("close"), lag_bars("close"))
    )
    returns = month_end_bars(bars).select(
        "ticker", "month", monthly_return.alias("return_pct")
    )
    enriched = with_sector(returns.filter(isnotnull("return_pct")), funds)
    medians = (
        with_position(enriched, ["return_pct", "ticker"], within=["sector", "month"])
        .groupBy("sector", "month")
        .agg(
            count("*").alias("tickers"),
            median_from_positions("return_pct").alias("median_return_pct"),
        )
    )
    ranked = medians.withColumn(
        "position",
        row_number().over(
            Window.partitionBy("month").orderBy(desc("median_return_pct"), "sector")
        ),
    )
    sector_window = Window.partitionBy("sector").orderBy("month")
    previous_rank = when(
        lag("month").over(sector_window) == previous_month,
        lag("position").over(sector_window),
    )
    return ranked.withColumn("previous_position", previous_rank)


def correlations(bars: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute the correlation of daily returns per year and sector pair, over their common dates."""
    sector_returns = daily_returns(bars, funds)
    left = sector_returns.selectExpr("date", "sector AS sector_a", "mean_return AS a")
    right = sector_returns.selectExpr("date", "sector AS sector_b", "mean_return AS b")
    # Each side has one row per sector and day, so the self-join doesn't grow with the number of funds.
    return (
        left.join(right, "date")
        .filter("sector_a < sector_b")
        .groupBy(year("date").alias("year"), "sector_a", "sector_b")
        .agg(
            count("*").alias("days"),
            try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b")).alias(
                "correlation"
            ),
        )
    )


def return_quantiles(gold: DataFrame, funds: DataFrame) -> DataFrame:
    """Approximate the median and tail quantiles (historical value at risk) of daily returns per sector and month."""
    estimates = percentile_approx(
        "daily_return_pct", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    monthly = (
        with_sector(gold, funds)
        .groupBy("sector", trunc("date", "month").alias("month"))
        .agg(count("daily_return_pct").alias("returns"), estimates.alias("estimates"))
    )
    quantile_cols = (
        col("estimates")[i].alias(name) for i, name in enumerate(QUANTILES)
    )
    return monthly.filter("returns > 0").select(
        "sector", "month", "returns", *quantile_cols
    )


def traded_value_rollup(bars: DataFrame, funds: DataFrame) -> DataFrame:
    """Roll up bar counts, ticker counts, volume and traded value by sector, year and month, with all subtotals.

    A volume total that overflows a bigint is null.
    """
    monthly = bars.groupBy(
        "ticker", year("date").alias("year"), month("date").alias("month")
    ).agg(
        count("*").alias("bars"),
        F.sum(col("volume").cast("decimal(28,0)")).alias("volume"),
        F.sum(col("close") * col("volume")).alias("traded_value"),
    )
    # A ticker has one sector, so counting only its first month in a period gives a distinct count at each level.
    previous_year = lag("year").over(
        Window.partitionBy("ticker").orderBy("year", "month")
    )
    flagged = monthly.withColumns(
        {
            "first_ever": previous_year.isNull(),
            "first_in_year": ~previous_year.eqNullSafe(col("year")),
        }
    )
    enriched = flagged.join(funds.select("ticker", "sector"), "ticker", "left").fillna(
        {"sector": UNASSIGNED}
    )
    by_month, by_year, by_sector = (
        grouping(name) == 0 for name in ("month", "year", "sector")
    )
    level = (
        when(by_month, "month")
        .when(by_year, "year")
        .when(by_sector, "sector")
        .otherwise("all")
    )
    ticker_count = when(by_month, count("*")).when(by_year, count_if("first_in_year"))
    totals = enriched.rollup("sector", "year", "month").agg(
        level.alias("level"),
        F.sum("bars").alias("bars"),
        ticker_count.otherwise(count_if("first_ever")).alias("tickers"),
        F.sum("volume").try_cast("bigint").alias("volume"),
        F.sum("traded_value").alias("traded_value"),
    )
    return totals.select(
        "level", "sector", "year", "month", "bars", "tickers", "volume", "traded_value"
    )
