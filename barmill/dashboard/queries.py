"""Dashboard queries over a dataset. "Today" means the latest bar date across all tickers."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.dashboard import charts
from barmill.dashboard.refresh import refresh_dashboard
from barmill.dashboard.served import serve_chart_requests
from barmill.dataset import Dataset
from barmill.operators.bars import current_bars
from barmill.operators.filters import filter_lookback
from barmill.operators.incremental import LOOK_BACK_BARS, bars_since
from barmill.operators.kpis import MONTH_BARS, VOLUME_BARS, gold_rows
from barmill.session import scratch_folder
from barmill.sources.lake import Lake
from barmill.sources.parquet_table import by_month


def _build_chart_from_recent_bars(
    data: Dataset,
    chart: Callable[[DataFrame, date], DataFrame],
    look_back_bars: int,
    days: int = 0,
) -> DataFrame:
    """Build a chart for today and the preceding ``days``, using only ``look_back_bars`` earlier bars for its KPIs."""
    bars = bars_since(data.silver, data.latest_day - timedelta(days), look_back_bars)
    return chart(gold_rows(bars), data.latest_day)


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return today's close, daily change and trend signal for each ticker.

    This is the dashboard's overview table, sorted by ticker. Tickers with no bar today are excluded;
    ``stale_tickers`` lists them.
    """
    return _build_chart_from_recent_bars(
        Dataset(spark, data_dir), charts.latest_prices, LOOK_BACK_BARS
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one year of closes with their 50- and 200-bar moving averages.

    Rows feed the price chart and are sorted by ticker and date. Earlier bars still count toward the averages,
    so the chart does not start with a warm-up period.
    """
    data = Dataset(spark, data_dir)
    return charts.price_history(data.gold, data.today)


def return_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns for the last 30 days.

    There is one row per heatmap cell, sorted by date and ticker. Each return is relative to the ticker's previous
    bar, regardless of gaps, and is null for its first bar.
    """
    return _build_chart_from_recent_bars(
        Dataset(spark, data_dir), charts.return_heatmap, 1, charts.HEATMAP_DAYS
    )


def return_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the last 30 days of daily returns to one row per ticker and one column per day.

    This is the heatmap in wide format, for tools that can't pivot. ``d00`` is today and ``d30`` is 30 calendar days
    ago. Days with no bar are null.
    """
    return _build_chart_from_recent_bars(
        Dataset(spark, data_dir), charts.return_matrix, 1, charts.HEATMAP_DAYS
    )


def volume_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume spikes for the last 30 days, sorted by date and volume ratio, both descending.

    A spike is a volume above twice its 30-bar average, which often indicates news. ``volume_ratio`` is the volume
    divided by that average, and ``position`` is the row number in sort order.
    """
    return _build_chart_from_recent_bars(
        Dataset(spark, data_dir),
        charts.volume_spike_alerts,
        VOLUME_BARS - 1,
        charts.ALERT_DAYS,
    )


def monthly_return_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return today's tickers ranked by their 30-bar return.

    ``position`` orders the bar chart by descending return, with ties broken by ticker. Tickers with insufficient
    history have a null return and sort first.
    """
    return _build_chart_from_recent_bars(
        Dataset(spark, data_dir), charts.monthly_return_ranking, MONTH_BARS
    )


def intraday_range_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-low ranges for the last 90 days.

    The range is the dashboard's volatility metric. Rows are sorted by ticker and date. Invalid prices are not
    filtered out and appear as null, NaN or negative ranges.
    """
    data = Dataset(spark, data_dir)
    # The range doesn't depend on earlier bars, so push the date filter down to the scan.
    recent_df = filter_lookback(data.silver, data.latest_day, days=charts.RANGE_DAYS)
    return charts.intraday_range_history(
        gold_rows(current_bars(recent_df)), data.latest_day
    )


def signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return today's trend signal, close and moving averages for each ticker.

    The moving averages show how close a ticker is to a crossover. Rows are sorted by ticker.
    """
    return _build_chart_from_recent_bars(
        Dataset(spark, data_dir), charts.signal_summary, LOOK_BACK_BARS
    )


def signal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count today's bullish, bearish and neutral tickers.

    There is one row per pie chart slice, with its ticker count and share of the total.
    """
    return _build_chart_from_recent_bars(
        Dataset(spark, data_dir), charts.signal_split, LOOK_BACK_BARS
    )


def chart_filter_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history that matches each user's filters.

    A single join handles all requests and yields one row per request and bar. Date bounds are inclusive, and null
    bounds are open-ended. Moving averages are computed over the full history, so filters don't affect them.
    """
    data = Dataset(spark, data_dir)
    return charts.filtered_price_histories(data.gold, data.chart_requests)


def serving_filtered_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all seven charts for each user's filters directly from the stored serving table.

    There is one row per request, chart and bar, with the chart's values and the row's ``position`` in the chart's sort
    order. Today is the table's latest date. To read a single chart, see ``served.read_chart``.
    """
    data = Dataset(spark, data_dir)
    today = data.stored_serving.agg(F.max("date")).first()[0] or date.today()
    return serve_chart_requests(data.stored_serving, data.chart_requests, today)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize Gold, write all seven charts from it, and return a summary of each.

    Each row has a chart's row count, ticker count and date range, so empty or stale charts can be
    detected before users see them.
    """
    data = Dataset(spark, data_dir)
    lake = Lake.at(spark, scratch_folder(spark, "lake"), gold_layout=by_month())
    lake.gold.replace(data.gold)
    return refresh_dashboard(lake.gold, data.latest_day, lake.charts_folder)
