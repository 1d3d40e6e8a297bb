"""Per-ticker risk metrics: volatility, drawdowns, 52-week highs and lows, beta and return outliers."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    exists,
    greatest,
    isnotnull,
    least,
    lit,
    percentile,
    row_number,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from barmill.operators.bars import (
    bar_returns,
    lag_bars,
    ticker_window,
    expanding_ticker_window,
    full_ticker_window,
    with_returns,
)
from barmill.operators.sliding import with_prior_extremes, with_trailing_moments
from barmill.schemas import BAR_KEY

TRADING_DAYS_PER_YEAR = 252
VOLATILITY_BARS = 30
BAND_BARS = 50
BETA_BARS = 60
YEAR_DAYS = 364
OUTLIER_MIN_RETURNS = 30
OUTLIER_SCORE = 10


def rolling_volatility(bars: DataFrame) -> DataFrame:
    """Compute annualized volatility over 30 returns, and 50-bar Bollinger Bands at two standard deviations."""
    df = with_returns(bars.select(*BAR_KEY, "close")).withColumn(
        "bar", row_number().over(ticker_window())
    )
    df = with_trailing_moments(df, ["bar_return"], "bar", VOLATILITY_BARS, "returns")
    count = col("returns.count")
    sample_variance = when(
        count > 1, col("returns.cov_bar_return_bar_return") * count / (count - 1)
    )
    volatility = sqrt(sample_variance) * math.sqrt(TRADING_DAYS_PER_YEAR) * 100
    df = with_trailing_moments(
        df.withColumn("volatility_pct", volatility),
        ["close"],
        "bar",
        BAND_BARS,
        "closes",
    )
    mean = col("closes.mean_close")
    offset = 2 * sqrt("closes.cov_close_close")
    return df.select(
        *BAR_KEY,
        "volatility_pct",
        (mean - offset).alias("band_low"),
        (mean + offset).alias("band_high"),
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery dates."""
    close = col("close")
    date = col("date")
    peak = col("peak")
    worst = col("worst")
    drawdown_pct = (peak.close - close) / peak.close * 100
    drawdown = struct(
        drawdown_pct.alias("depth"), (-unix_date(date)).alias("earliness"), date, peak
    )
    with_drawdown = bars.withColumn(
        "peak", F.max(struct(close, date)).over(expanding_ticker_window())
    ).withColumn(
        "worst", F.max(when(drawdown_pct > 0, drawdown)).over(full_ticker_window())
    )
    return with_drawdown.groupBy("ticker").agg(
        coalesce(F.max(worst.depth), lit(0.0)).alias("max_drawdown_pct"),
        F.max(worst.peak.date).alias("peak_date"),
        F.max(worst.date).alias("trough_date"),
        F.min(when((date > worst.date) & (close >= worst.peak.close), date)).alias(
            "recovery_date"
        ),
    )


def rolling_52_week_extremes(bars: DataFrame) -> DataFrame:
    """Compute each bar's 52-week closing high and low, and flag new highs and lows."""
    close = col("close")
    high = greatest(close, "earlier_high")
    return with_prior_extremes(
        bars.select(*BAR_KEY, "close"), "close", YEAR_DAYS
    ).select(
        *BAR_KEY,
        high.alias("high_52w"),
        least(close, "earlier_low").alias("low_52w"),
        ((high - close) / high * 100).alias("below_high_pct"),
        (close > col("earlier_high")).eqNullSafe(True).alias("new_high"),
        (close < col("earlier_low")).eqNullSafe(True).alias("new_low"),
    )


def benchmark_beta(bars: DataFrame, benchmark: str) -> DataFrame:
    """Compute beta and correlation against ``benchmark`` for all other tickers over the last 60 paired returns."""
    returns = bar_returns(bars)
    is_benchmark = col("ticker") == benchmark
    # Safe to broadcast: the benchmark has at most one return per date, regardless of universe size.
    benchmark_returns = broadcast(
        returns.filter(is_benchmark).selectExpr("date", "bar_return AS market")
    )
    paired_returns = (
        returns.filter(~is_benchmark)
        .withColumnRenamed("bar_return", "own")
        .join(benchmark_returns, "date")
        .withColumn("pair", row_number().over(ticker_window()))
    )
    moments = with_trailing_moments(
        paired_returns, ["own", "market"], "pair", BETA_BARS, "moments"
    )
    cov, ticker_var, market_var = (
        col(f"moments.cov_{pair}")
        for pair in ("own_market", "own_own", "market_market")
    )
    return moments.filter(col("pair") >= BETA_BARS).select(
        *BAR_KEY,
        try_divide(cov, market_var).alias("beta"),
        try_divide(cov, sqrt(ticker_var * market_var)).alias("correlation"),
    )


def return_outliers(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Find returns over ten median absolute deviations from the ticker's median, flagging those spanning a split."""
    returns = (
        with_returns(bars)
        .withColumn("previous_date", lag_bars("date"))
        .filter(isnotnull("bar_return"))
    )
    window = full_ticker_window()
    scored = returns.withColumns(
        {
            "returns": F.count("*").over(window),
            "gap": col("bar_return") - percentile("bar_return", 0.5).over(window),
        }
    ).withColumn("score", try_divide("gap", percentile(F.abs("gap"), 0.5).over(window)))
    outliers = scored.filter(
        (col("returns") >= OUTLIER_MIN_RETURNS) & (F.abs("score") > OUTLIER_SCORE)
    )
    split_dates = (
        actions.filter("kind = 'split'")
        .groupBy("ticker")
        .agg(collect_set("ex_date").alias("split_days"))
    )
    has_split = exists(
        "split_days",
        lambda ex_date: (ex_date > col("previous_date")) & (ex_date <= col("date")),
    )
    return outliers.join(split_dates, "ticker", "left").select(
        *BAR_KEY,
        (col("bar_return") * 100).alias("return_pct"),
        "score",
        has_split.eqNullSafe(True).alias("split_announced"),
    )
