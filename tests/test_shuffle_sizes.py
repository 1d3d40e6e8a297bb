"""Tests that jobs avoid unnecessary shuffles on a large history and write the same rows as for a small one."""

import pytest

from barmill import schemas
from barmill.catalog import QUERIES
from barmill.operators import skew
from barmill.plans.gold import rebuild_gold
from barmill.sources import run_folders
from barmill.sources.lake import Lake
from barmill.sources.parquet_table import BY_TICKER, ParquetTable, by_month
from tests.building import (
    make_silver_row,
    make_dataframe,
    make_bronze_row,
    write_dataset,
)
from tests.comparing import assert_same_rows, run_sql_definition
from tests.measuring import measure_shuffle_records

BARS = [
    make_silver_row(f"T{ticker}", day_offset)
    for day_offset in range(50)
    for ticker in range(40)
]


@pytest.fixture(autouse=True)
def every_table_is_large(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)


@pytest.mark.parametrize("layout", [BY_TICKER, by_month()])
def test_rebuild_shuffles_history_once(spark, tmp_path, layout):
    lake = Lake.at(spark, str(tmp_path), gold_layout=layout)
    history_df = make_dataframe(spark, schemas.SILVER, BARS)
    assert (
        measure_shuffle_records(
            spark,
            lambda: rebuild_gold(history_df, BARS[-1]["date"], lake.gold, lake.serving),
        )
        < 3_000
    )
    assert lake.gold.read().count() == len(BARS)
    assert_same_rows(lake.serving.read(), lake.gold.read())


def test_upsert_does_not_shuffle_bars_preceding_changed_rows(spark, tmp_path):
    def make_gold_df(*records):
        return make_dataframe(spark, schemas.GOLD.schema, records)

    table = ParquetTable(spark, tmp_path, schemas.GOLD, by_month())
    corrected_row = make_silver_row("T0", 0, 7)
    table.replace(make_gold_df(*BARS))
    assert (
        measure_shuffle_records(
            spark,
            lambda: table.upsert(
                make_gold_df(corrected_row), removed=make_gold_df(BARS[-1])
            ),
        )
        < len(BARS) / 4
    )
    assert_same_rows(table.read(), make_gold_df(corrected_row, *BARS[1:-1]))


def test_daily_upsert_matches_sql_definition_on_large_history(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 2_000)
    assert_same_rows(
        QUERIES["daily_run_upsert"](spark, sample_dir),
        run_sql_definition(sample_dir, "daily_run_upsert"),
    )


def test_resumed_run_does_not_shuffle_pass_through_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(run_folders, "LEAST_ROWS_PER_FILE", 10)
    bronze_rows = [
        make_bronze_row(f"T{ticker}", day_offset)
        for day_offset in range(20, 52)
        for ticker in range(40)
    ]
    data_dir = write_dataset(tmp_path, silver_bars=BARS, bronze_bars=bronze_rows)
    results = []
    assert measure_shuffle_records(
        spark, lambda: results.append(QUERIES["resume_stopped_run"](spark, data_dir))
    ) < 2 * len(BARS)
    assert_same_rows(results[0], run_sql_definition(data_dir, "resume_stopped_run"))
