"""Tests for the physical plan properties that determine query cost at scale."""

import re

import pytest

from barmill import schemas
from barmill.analytics.market import top_movers
from barmill.dashboard import queries as dashboard
from barmill.dashboard.served import read_chart
from barmill.dataset import Dataset
from barmill.operators.bars import current_bars
from barmill.operators.cleaning import clean
from barmill.operators.filters import filter_through_date
from barmill.operators.kpis import gold_rows
from barmill.sources.parquet_table import ParquetTable, by_month
from barmill.sources.run_store import RunStore
from tests.building import make_silver_row, day, make_dataframe


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def data(spark, sample_dir):
    return Dataset(spark, sample_dir)


def steps(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_all_kpis_use_one_scan_and_one_shuffle(data, plan_of):
    operators = [
        operator
        for operator in steps(plan_of(data.gold))
        if operator not in ("Project", "Filter", "AdaptiveSparkPlan")
    ]
    assert operators == ["Scan", "Exchange", "Sort", "Sort", "Window", "Window"]


def test_chart_prunes_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(dashboard.return_heatmap(spark, sample_dir))
    assert "sum(" not in plan
    assert not re.search(r"ReadSchema: .*(volume|open|ingest_ts)", plan)


def test_date_cutoff_is_pushed_down_to_every_scan(data, plan_of):
    pushed_filters = re.findall(
        r"PushedFilters: .*",
        plan_of(gold_rows(current_bars(filter_through_date(data.silver, day(0))))),
    )
    assert pushed_filters and all(
        f"LessThanOrEqual(date,{day(0)})" in filters for filters in pushed_filters
    )


def test_cleaning_parses_once_and_partially_aggregates_before_single_shuffle(
    data, plan_of
):
    plan = plan_of(clean(data.bronze))
    assert len(re.findall(r"RLIKE\(close#", plan)) == 1
    assert "partial_max" in plan and steps(plan).count("Exchange") == 1


def test_top_movers_applies_partial_window_limit_before_shuffle(data, plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of(top_movers(data.gold)))


def test_run_date_filter_prunes_partitions(spark, tmp_path, plan_of):
    silver = RunStore(spark, tmp_path)
    silver.replace_runs(
        make_dataframe(
            spark, schemas.SILVER, [make_silver_row("A", 0), make_silver_row("A", 1)]
        )
    )
    assert re.search(
        r"PartitionFilters: .*make_date",
        plan_of(silver.read().filter(f"run_date = '{day(1)}'")),
    )


def test_short_range_chart_pushes_down_date_or_ticker_filters(
    spark, sample_dir, plan_of
):
    pushed_filters = re.findall(
        r"PushedFilters: .*", plan_of(dashboard.signal_summary(spark, sample_dir))
    )
    filter_pattern = r"GreaterThanOrEqual\(date,|(?<!Not\()(In|EqualTo)\(ticker"
    assert pushed_filters and all(
        re.search(filter_pattern, filters) for filters in pushed_filters
    )


def test_read_chart_prunes_month_partitions(spark, tmp_path, plan_of):
    gold = ParquetTable(spark, tmp_path / "gold", schemas.GOLD, by_month())
    gold.replace(
        make_dataframe(
            spark,
            schemas.GOLD.schema,
            [make_silver_row("A", 0), make_silver_row("A", 100)],
        )
    )
    plan = plan_of(read_chart(gold.read, "return_heatmap", day(100)))
    assert re.search(r"PartitionFilters: .*month#.* >= 2023-03.* <= 2023-04", plan)
