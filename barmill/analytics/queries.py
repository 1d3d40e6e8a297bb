"""Indicator and market statistics queries over a dataset."""

from pyspark.sql import DataFrame, SparkSession

from barmill.analytics import (
    adjusted,
    calendar_views,
    market,
    performance,
    risk,
    risk_parity,
    sectors,
    signals,
    smoothing,
    snapshots,
)
from barmill.dataset import Dataset
from barmill.operators.kpis import gold_rows

DEFAULT_BENCHMARK = "UQZEXO"


def ma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the golden and death crosses of every ticker.

    Gold stores the signal as a state; these are its transitions between bearish and bullish. Neutral bars
    are skipped, so a ticker's crosses alternate.
    """
    return signals.crossovers(Dataset(spark, data_dir).gold)


def signal_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each ticker's history into regimes of consecutive bars with the same trend signal.

    Each row is a regime with its dates, length and price change, which shows how long trends last. Every bar
    belongs to exactly one regime, and a ticker's latest regime is flagged ``ongoing``.
    """
    return signals.signal_runs(Dataset(spark, data_dir).gold)


def signal_strategy_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the bullish-signal strategy against buy-and-hold for each ticker.

    The strategy holds a position only if the previous bar was bullish, which avoids look-ahead bias. Both
    results are growth factors before transaction costs.
    """
    return signals.strategy_returns(Dataset(spark, data_dir).gold)


def spike_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns after each volume spike.

    Each row is a spike with the returns over the next 1, 5 and 30 bars, null where the history ends first. It
    shows whether the alerts are worth acting on.
    """
    return signals.spike_forward_returns(Dataset(spark, data_dir).gold)


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and the MACD lines for every bar.

    These react faster than Gold's simple moving averages. They cover the ticker's full history with the
    standard spans of 12, 26 and 9 bars.
    """
    return smoothing.macd(Dataset(spark, data_dir).bars)


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) for every bar.

    RSI compares smoothed gains with losses on a scale from 0 to 100. High values are read as overbought
    and low ones as oversold.
    """
    return smoothing.relative_strength(Dataset(spark, data_dir).bars)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling annualized volatility and Bollinger Bands for every bar.

    Volatility uses the last 30 returns. The bands are two standard deviations above and below the mean of the
    last 50 closes, so a close outside them is unusual.
    """
    return risk.rolling_volatility(Dataset(spark, data_dir).sliding_bars)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and recovery date.

    This is the largest peak-to-trough loss. ``recovery_date`` is null while the close is still below that
    peak, and all dates are null for a ticker with no drawdown.
    """
    return risk.max_drawdown(Dataset(spark, data_dir).bars)


def year_highs_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 52-week high and low for every bar.

    The window is in calendar days, so gaps don't extend it. ``new_high`` and ``new_low`` flag closes that
    break out of the prior range.
    """
    return risk.rolling_52_week_extremes(Dataset(spark, data_dir).sliding_bars)


def rolling_benchmark_beta(
    spark: SparkSession, data_dir: str, benchmark: str = DEFAULT_BENCHMARK
) -> DataFrame:
    """Compute each ticker's rolling beta and correlation against the benchmark fund.

    The window covers the last 60 dates on which both have a return, so a ticker's rows start at its
    60th such date.
    """
    return risk.benchmark_beta(Dataset(spark, data_dir).sliding_bars, benchmark)


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's outlier returns and flag those that coincide with an announced split.

    The score is measured in median absolute deviations, which are robust to the outliers themselves. An
    outlier without an announced split may be a bad price and should be reviewed.
    """
    dataset = Dataset(spark, data_dir)
    return risk.return_outliers(dataset.bars, dataset.actions)


def stale_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active funds with no bar on the latest date.

    Single-day charts silently omit these funds. Each row has the fund's last known close and the number
    of trading days it has missed.
    """
    dataset = Dataset(spark, data_dir)
    return calendar_views.stale_funds(dataset.silver, dataset.funds, dataset.calendar)


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trading days missing within each ticker's history.

    Gold's windows are row-based, so each gap extends its lookbacks beyond their nominal length. Each row has
    the closes before and after the gap.
    """
    dataset = Dataset(spark, data_dir)
    return calendar_views.trading_gaps(dataset.bars, dataset.calendar)


def filled_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align every ticker to the trading calendar, forward-filling the close on missing days.

    Aligned series can be compared day by day. A ``filled`` row has zero volume, identifies its source bar in
    ``source_date``, and never uses a later bar.
    """
    dataset = Dataset(spark, data_dir)
    return calendar_views.forward_fill_bars(dataset.bars, dataset.calendar)


def calendar_window_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly return and rolling means over calendar-day windows.

    Unlike the corresponding Gold KPIs, these cover the same time span for all tickers, however many bars are
    missing. Values are not rounded.
    """
    return calendar_views.calendar_kpis(Dataset(spark, data_dir).bars)


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars with their returns.

    This keeps charts of long histories small. Weeks start on Monday, partial periods are included, and returns
    are measured from the ticker's previous non-empty period.
    """
    return calendar_views.period_bars(Dataset(spark, data_dir).bars)


def month_end_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's point-in-time KPIs at every month end.

    Only rows stored by that date are used, so a snapshot never changes afterwards. Use it for audits, and
    for backtests that must not see later corrections.
    """
    return snapshots.month_end_snapshots(Dataset(spark, data_dir).silver)


def readjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust all bars for later splits and dividends.

    The provider adjusts prices only up to the fetch date, so stored history has a discontinuity at every later
    split. ``factor`` is the multiplier applied to a bar's prices to correct for that.
    """
    dataset = Dataset(spark, data_dir)
    return adjusted.readjusted_history(dataset.silver, dataset.actions)


def adjusted_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute Gold from adjusted bars, removing the spurious returns, crosses and spikes caused by splits.

    The result has Gold's schema, so it is a drop-in replacement in any chart or analysis of Gold.
    """
    dataset = Dataset(spark, data_dir)
    return gold_rows(adjusted.adjusted_bars(dataset.silver, dataset.actions))


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's latest adjusted trailing returns over standard periods, from a week to a year.

    This is the performance table of a fund's fact sheet. Periods are in calendar days, and a return is null if
    its period starts before the ticker's first bar.
    """
    dataset = Dataset(spark, data_dir)
    return performance.trailing_returns(
        adjusted.adjusted_bars(dataset.silver, dataset.actions), dataset.today
    )


def risk_adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk-adjusted returns per ticker and year from adjusted bars.

    The Sharpe ratio divides the mean daily return by the standard deviation, the Sortino ratio by the downside
    deviation. They make funds with different volatility comparable.
    """
    dataset = Dataset(spark, data_dir)
    return performance.risk_adjusted_returns(
        adjusted.adjusted_bars(dataset.silver, dataset.actions)
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancers, decliners, trend signals and volume spikes per day.

    Breadth shows whether a move is driven by many funds or few. The advance-decline line is the cumulative sum
    of advancers minus decliners since the first day.
    """
    return market.breadth(Dataset(spark, data_dir).gold)


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers.

    ``position`` ranks by descending absolute return within a date and side, with ties broken by ticker.
    Unchanged tickers are excluded.
    """
    return market.top_movers(Dataset(spark, data_dir).gold)


def momentum_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether a month's ranking by return persists through the next month.

    Each row is a decile of one month's tickers by 30-bar return, from 1 (weakest) to 10 (strongest). If the
    ranking is predictive, ``median_next_pct`` rises with the decile.
    """
    return market.momentum_deciles(Dataset(spark, data_dir).gold)


def tracked_bars_with_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the bars of tracked funds with their sector and name.

    This table feeds the sector charts. Tickers outside the universe are dropped, while funds without a
    sector are kept.
    """
    dataset = Dataset(spark, data_dir)
    return sectors.join_fund_labels(dataset.gold, dataset.funds)


def sector_daily_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted index for each sector.

    Each row has a sector's mean return for one day and the index level compounded from a base of 100. It is the
    benchmark for the sector's funds.
    """
    dataset = Dataset(spark, data_dir)
    return sectors.daily_index(dataset.bars, dataset.funds)


def sector_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track sector rankings from month to month.

    Sectors are ranked by the median monthly return of their funds, which is robust to a single bad price.
    ``previous_position`` shows which sectors are gaining or losing rank.
    """
    dataset = Dataset(spark, data_dir)
    return sectors.rotation(dataset.bars, dataset.funds)


def sector_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise sector correlations for each year.

    Each row is a pair of sectors with the correlation of their mean daily returns. Pairs with low correlation
    offer the most diversification.
    """
    dataset = Dataset(spark, data_dir)
    return sectors.correlations(dataset.bars, dataset.funds)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily returns per sector and month.

    ``p01`` and ``p05`` are the historical value at risk. Each estimate is an observed return with a relative
    rank error of at most 1/10,000.
    """
    dataset = Dataset(spark, data_dir)
    return sectors.return_quantiles(dataset.gold, dataset.funds)


def traded_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume and traded value by sector, year and month, with subtotals.

    ``level`` is 'month', 'year', 'sector' or 'all', and grouping columns unused at a level are null. Tickers
    without a sector are grouped as 'unassigned', so the totals are complete.
    """
    dataset = Dataset(spark, data_dir)
    return sectors.traded_value_rollup(dataset.bars, dataset.funds)


def sector_risk_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk parity sector weights for each year.

    Every sector contributes equally to portfolio risk, so less volatile sectors get larger weights. The weights
    are null for a year with no solution.
    """
    dataset = Dataset(spark, data_dir)
    return risk_parity.risk_parity(dataset.bars, dataset.funds)
