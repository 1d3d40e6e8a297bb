"""Dashboard chart datasets, each built from a stored or computed Gold DataFrame.

Single-day charts use ``day``, which defaults to the latest date in Gold, and exclude tickers with no bar on
that date. Lookback windows are relative to ``today``, which defaults to the current date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    current_date,
    datediff,
    desc,
    desc_nulls_first,
    explode,
    expr,
    lit,
)

from barmill.functions.indicators import volume_ratio
from barmill.operators.filters import Day, latest_date, filter_lookback, filter_on_date
from barmill.operators.ordering import shuffle_and_sort, with_position
from barmill.operators.skew import fan_out_join

# Chart lookback periods.
HISTORY_MONTHS = 12
HEATMAP_DAYS = 30
ALERT_DAYS = 30
RANGE_DAYS = 90

_PRICE_LINES = ("close", "ma_50", "ma_200")


def _filter_to_day(gold: DataFrame, day: Day | None) -> DataFrame:
    return filter_on_date(gold, latest_date(gold) if day is None else day)


def _resolve_today(today: Day | None) -> Day:
    return current_date() if today is None else today


def latest_prices(gold: DataFrame, day: Day | None = None) -> DataFrame:
    """Return each ticker's close, daily change and trend signal, sorted by ticker."""
    columns = (
        "ticker",
        "close AS latest_close",
        "daily_return_pct AS day_change_pct",
        "ma_signal",
    )
    return shuffle_and_sort(_filter_to_day(gold, day).selectExpr(*columns), "ticker")


def signal_summary(gold: DataFrame, day: Day | None = None) -> DataFrame:
    """Return each ticker's trend signal, close and moving averages, sorted by ticker."""
    return shuffle_and_sort(
        _filter_to_day(gold, day).select("ticker", "ma_signal", *_PRICE_LINES), "ticker"
    )


def signal_split(gold: DataFrame, day: Day | None = None) -> DataFrame:
    """Return the count and share of tickers per trend signal."""
    counts = (
        _filter_to_day(gold, day).groupBy("ma_signal").agg(count("*").alias("tickers"))
    )
    return counts.withColumn(
        "share", col("tickers") / F.sum("tickers").over(Window.partitionBy())
    )


def monthly_return_ranking(gold: DataFrame, day: Day | None = None) -> DataFrame:
    """Rank tickers by 30-bar return, descending. Null returns (insufficient history) sort first."""
    returns = _filter_to_day(gold, day).select("ticker", "monthly_return_pct")
    ranked = with_position(returns, [desc_nulls_first("monthly_return_pct"), "ticker"])
    return ranked.drop("group_size").orderBy("position")


def price_history(gold: DataFrame, today: Day | None = None) -> DataFrame:
    """Return closes and moving averages for the last year, sorted by ticker and date."""
    recent_df = filter_lookback(gold, _resolve_today(today), months=HISTORY_MONTHS)
    return shuffle_and_sort(
        recent_df.select("date", "ticker", *_PRICE_LINES), "ticker", "date"
    )


def return_heatmap(gold: DataFrame, today: Day | None = None) -> DataFrame:
    """Select daily returns for the last 30 days, sorted by date and ticker."""
    recent_df = filter_lookback(gold, _resolve_today(today), days=HEATMAP_DAYS)
    return shuffle_and_sort(
        recent_df.select("date", "ticker", "daily_return_pct"), "date", "ticker"
    )


def return_matrix(gold: DataFrame, today: Day | None = None) -> DataFrame:
    """Pivot the heatmap to one row per ticker, where ``dNN`` is the return from NN calendar days ago."""
    today = _resolve_today(today)
    recent_df = filter_lookback(gold, today, days=HEATMAP_DAYS).withColumn(
        "age", datediff(lit(today), "date")
    )
    pivot_exprs = (
        f"max(IF(age = {age}, daily_return_pct, NULL)) AS d{age:02}"
        for age in range(HEATMAP_DAYS + 1)
    )
    return recent_df.groupBy("ticker").agg(*map(expr, pivot_exprs))


def volume_spike_alerts(gold: DataFrame, today: Day | None = None) -> DataFrame:
    """Return volume spikes for the last 30 days, sorted by date and volume ratio, both descending."""
    spikes = filter_lookback(gold, _resolve_today(today), days=ALERT_DAYS).filter(
        "volume_spike"
    )
    ratio = volume_ratio(col("volume"), col("avg_volume_30d")).alias("volume_ratio")
    alerts = spikes.select(
        "date", "ticker", "volume", "avg_volume_30d", ratio, "volume_spike"
    )
    ranked = with_position(
        alerts, [desc("date"), desc_nulls_first("volume_ratio"), "ticker"]
    )
    return ranked.drop("group_size").orderBy("position")


def intraday_range_history(gold: DataFrame, today: Day | None = None) -> DataFrame:
    """Return high-low ranges for the last 90 days, sorted by ticker and date."""
    recent_df = filter_lookback(gold, _resolve_today(today), days=RANGE_DAYS)
    return recent_df.select("date", "ticker", "high_low_range_pct").orderBy(
        "ticker", "date"
    )


def match_requests(gold: DataFrame, requests: DataFrame) -> DataFrame:
    """Join Gold to requests on ticker and inclusive date range, adding ``request_id``. Null bounds are open-ended."""
    request_tickers = requests.select(
        "request_id",
        "start_date",
        "end_date",
        explode(array_distinct("tickers")).alias("ticker"),
    )
    in_range = col("date").between(
        coalesce("start_date", "date"), coalesce("end_date", "date")
    )
    return (
        fan_out_join(request_tickers, gold, "ticker", "request_id")
        .filter(in_range)
        .select("request_id", *gold.columns)
    )


def filtered_price_histories(gold: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the closes and moving averages that match each request's filters."""
    return match_requests(gold.select("ticker", "date", *_PRICE_LINES), requests)
