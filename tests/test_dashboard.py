"""Tests for chart sort order, lookback windows and the dashboard refresh job."""

from datetime import date, timedelta

import pytest

from barmill import schemas
from barmill.dashboard import charts, queries
from barmill.dashboard.refresh import refresh_dashboard
from barmill.dashboard.served import read_chart
from barmill.sources.parquet_table import BY_TICKER, ParquetTable
from tests.building import make_silver_row, column, day, make_dataframe


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (queries.latest_prices, ["ticker"]),
        (queries.signal_summary, ["ticker"]),
        (queries.price_history, ["ticker", "date"]),
        (queries.intraday_range_history, ["ticker", "date"]),
        (queries.return_heatmap, ["date", "ticker"]),
        (queries.volume_spike_alerts, ["position"]),
        (queries.monthly_return_ranking, ["position"]),
    ],
)
def test_chart_rows_are_sorted(spark, awkward_dir, query, order):
    keys = [
        [row[name] for name in order] for row in query(spark, awkward_dir).collect()
    ]
    assert len(keys) > 1 and keys == sorted(keys)


def make_gold_df(spark, *dates: date):
    return make_dataframe(
        spark, schemas.GOLD.schema, [{"ticker": "A", "date": dt} for dt in dates]
    )


def test_one_year_lookback_from_leap_day_starts_on_february_28(spark):
    gold_df = make_gold_df(spark, date(2023, 2, 27), date(2023, 2, 28))
    assert column(charts.price_history(gold_df, date(2024, 2, 29)), "date") == [
        date(2023, 2, 28)
    ]


def test_charts_default_to_current_or_latest_date(spark):
    recent = date.today() - timedelta(10)
    old = date.today() - timedelta(50)
    gold_df = make_gold_df(spark, recent, old)
    assert column(charts.return_heatmap(gold_df), "date") == [recent]
    assert charts.latest_prices(gold_df).count() == 1


def test_refresh_overwrites_charts_and_reports_empty_ones(spark, tmp_path):
    gold_table = ParquetTable(spark, tmp_path / "gold", schemas.GOLD, BY_TICKER)
    gold_table.replace(make_gold_df(spark, day(0), day(5), day(200)))
    refresh_dashboard(gold_table, day(5), f"{tmp_path}/charts")
    summary = {
        row.chart: row[1:]
        for row in refresh_dashboard(
            gold_table, day(60), f"{tmp_path}/charts"
        ).collect()
    }
    assert summary["return_heatmap"] == (0, 0, None, None)
    assert summary["price_history"] == (2, 1, day(0), day(5))
    assert summary["latest_prices"] == (1, 1, day(5), day(5))


def test_filtered_chart_preserves_columns_and_sort_order(spark, tmp_path):
    records = [
        ("A", 3, 1.0),
        ("A", 4, 2.0),
        ("A", 5, 3.0),
        ("B", 5, 4.0),
        ("C", 5, 5.0),
        ("IDLE", 4, 6.0),
    ]
    rows = [
        make_silver_row(ticker, day_offset, value, monthly_return_pct=value)
        for ticker, day_offset, value in records
    ]
    table = ParquetTable(spark, tmp_path / "serving", schemas.GOLD, BY_TICKER)
    table.replace(make_dataframe(spark, schemas.GOLD.schema, rows))
    ranking_df = read_chart(
        table.read, "monthly_return_ranking", day(6), ["A", "B", "IDLE"]
    )
    assert ranking_df.collect() == [("B", 4.0, 1), ("A", 3.0, 2)]
    history_df = read_chart(
        table.read, "price_history", day(6), ["IDLE", "A"], day(4), day(4)
    )
    assert history_df.collect() == [
        (day(4), "A", 2.0, None, None),
        (day(4), "IDLE", 6.0, None, None),
    ]
