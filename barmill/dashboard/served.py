"""Serve charts directly from a stored table, applying users' ticker and date filters. KPIs are not recomputed."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    unix_date,
    when,
)

from barmill.dashboard import charts
from barmill.functions.indicators import volume_ratio
from barmill.operators.filters import Day, filter_tickers_and_dates
from barmill.operators.ordering import with_position

# Reads stored rows between an optional start date and an end date, inclusive.
Reader = Callable[[date | None, date], DataFrame]

_RECENT_DAYS = 14
_VALUE_COLUMNS = (
    "close",
    "daily_return_pct",
    "monthly_return_pct",
    "ma_50",
    "ma_200",
    "ma_signal",
    "volume",
    "avg_volume_30d",
    "volume_ratio",
    "volume_spike",
    "high_low_range_pct",
)


@dataclass(frozen=True)
class Chart:
    """A chart definition: its builder function, displayed columns and optional lookback period."""

    draw: Callable[[DataFrame, Day], DataFrame]
    shows: tuple[str, ...]
    months: int = 0
    days: int = 0

    def first_day(self, today: date) -> date:
        return (today - pd.DateOffset(months=self.months, days=self.days)).date()


CHARTS = {
    chart.draw.__name__: chart
    for chart in (
        Chart(
            charts.price_history,
            ("close", "ma_50", "ma_200"),
            months=charts.HISTORY_MONTHS,
        ),
        Chart(charts.return_heatmap, ("daily_return_pct",), days=charts.HEATMAP_DAYS),
        Chart(
            charts.volume_spike_alerts,
            ("volume", "avg_volume_30d", "volume_ratio", "volume_spike"),
            days=charts.ALERT_DAYS,
        ),
        Chart(
            charts.intraday_range_history,
            ("high_low_range_pct",),
            days=charts.RANGE_DAYS,
        ),
        Chart(charts.latest_prices, ("close", "daily_return_pct", "ma_signal")),
        Chart(charts.monthly_return_ranking, ("monthly_return_pct",)),
        Chart(charts.signal_summary, ("ma_signal", "close", "ma_50", "ma_200")),
    )
}


def latest_stored_day(reader: Reader, today: date) -> date:
    """Return the latest stored date on or before ``today``, or ``today`` if there is none.

    Older rows are scanned only if there are no recent ones.
    """
    for start in (today - timedelta(_RECENT_DAYS), None):
        if latest := reader(start, today).agg(F.max("date")).first()[0]:
            return latest
    return today


def read_chart(
    reader: Reader,
    name: str,
    today: date,
    tickers: Collection[str] | None = None,
    start: date | None = None,
    end: date | None = None,
    latest: date | None = None,
) -> DataFrame:
    """Read chart ``name`` as of ``today`` with its own schema and sort order, filtered by ticker and date.

    Only the chart's date range is read. Single-day charts use ``latest``, which defaults to the latest stored date.
    """
    chart = CHARTS[name]
    as_of = (
        today
        if chart.months or chart.days
        else latest or latest_stored_day(reader, today)
    )
    return chart.draw(
        filter_tickers_and_dates(
            reader(chart.first_day(as_of), as_of), tickers, start, end
        ),
        as_of,
    )


def _chart_order() -> list[Column]:
    """Return shared sort keys that reproduce each chart's order. Columns a chart doesn't display must be null."""
    day = unix_date("date")
    date_key = when(col("chart") == "return_heatmap", day).when(
        col("chart") == "volume_spike_alerts", -day
    )
    return [
        date_key,
        coalesce("volume_ratio", "monthly_return_pct").desc_nulls_first(),
        col("ticker"),
        day,
    ]


def serve_chart_requests(
    serving_df: DataFrame, requests: DataFrame, today: date
) -> DataFrame:
    """Build every chart as of ``today`` for each request, with each row's ``position`` within its chart."""
    predicates = {
        name: col("date") >= chart.first_day(today) for name, chart in CHARTS.items()
    }
    predicates["volume_spike_alerts"] &= col("volume_spike")
    recent_df = filter_tickers_and_dates(
        serving_df,
        start=min(chart.first_day(today) for chart in CHARTS.values()),
        end=today,
    )
    exploded_df = charts.match_requests(recent_df, requests).withColumns(
        {
            "volume_ratio": volume_ratio(col("volume"), col("avg_volume_30d")),
            "chart": explode(
                array_compact(array(*(when(predicates[name], name) for name in CHARTS)))
            ),
        }
    )

    def null_if_unused(col_name: str) -> Column:
        chart_names = [
            name for name, chart in CHARTS.items() if col_name in chart.shows
        ]
        return when(col("chart").isin(chart_names), col(col_name)).alias(col_name)

    masked_df = exploded_df.select(
        "request_id", "chart", "date", "ticker", *map(null_if_unused, _VALUE_COLUMNS)
    )
    ranked_df = with_position(masked_df, _chart_order(), within=["request_id", "chart"])
    return ranked_df.select(
        "request_id", "chart", "position", "date", "ticker", *_VALUE_COLUMNS
    )
