"""Test that the task count scales with the number of bars while task size stays bounded."""

import pytest
from pyspark.sql.functions import spark_partition_id

from barmill.analytics import snapshots
from barmill.analytics.queries import DEFAULT_BENCHMARK
from barmill.catalog import QUERIES
from barmill.dataset import Dataset
from barmill.operators import skew
from tests.building import make_silver_row, column, write_dataset
from tests.comparing import assert_same_rows, run_sql_definition

ROWS_PER_TASK = 1_000


@pytest.fixture
def assert_bounded_tasks(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TASK)

    def check_query(query_name: str) -> None:
        result = (
            QUERIES[query_name](spark, sample_dir)
            .withColumn("task", spark_partition_id())
            .toArrow()
        )
        assert (
            len(result["task"].unique())
            > Dataset(spark, sample_dir).silver.count() / ROWS_PER_TASK / 2
        )
        assert_same_rows(
            result.drop_columns("task"), run_sql_definition(sample_dir, query_name)
        )

    return check_query


def test_rolling_volatility_runs_in_bounded_tasks(assert_bounded_tasks):
    assert_bounded_tasks("rolling_volatility")


def test_month_end_snapshots_run_in_bounded_tasks(assert_bounded_tasks):
    assert_bounded_tasks("month_end_snapshots")


def test_benchmark_beta_runs_in_bounded_tasks(assert_bounded_tasks):
    assert_bounded_tasks("rolling_benchmark_beta")


def test_restatement_impact_runs_in_bounded_tasks(assert_bounded_tasks):
    assert_bounded_tasks("restatement_impact")


def max_rows_per_partition(df) -> int:
    return max(column(df.groupBy(spark_partition_id()).count(), "count"))


def test_snapshot_task_sizing_accounts_for_monthly_bar_replication(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10_000)
    bars = [
        make_silver_row(f"T{i}", day_offset)
        for i in range(400)
        for day_offset in range(0, 420, 7)
    ]
    silver_df = Dataset(spark, write_dataset(tmp_path, silver_bars=bars)).silver
    assert (
        max_rows_per_partition(snapshots._closes_as_of_month_end(silver_df))
        < 1.25 * skew.ROWS_PER_TASK
    )


@pytest.mark.parametrize(
    "name", ["rolling_benchmark_beta", "rolling_volatility", "year_highs_lows"]
)
def test_sliding_window_task_sizing_counts_each_bar_twice(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 8_000)
    tickers = [DEFAULT_BENCHMARK, *(f"T{i}" for i in range(999))]
    num_days = 64
    bars = [
        make_silver_row(ticker, day_offset, 10 + day_offset % 7)
        for ticker in tickers
        for day_offset in range(num_days)
    ]
    result_df = QUERIES[name](spark, write_dataset(tmp_path, silver_bars=bars))
    rows_by_task = (
        result_df.withColumn("task", spark_partition_id()).toPandas().groupby("task")
    )
    assert (
        2 * num_days * rows_by_task["ticker"].nunique().max() < 1.5 * skew.ROWS_PER_TASK
    )
