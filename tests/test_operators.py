"""Tests that custom operators match the standard window functions and joins they replace."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    median,
    row_number,
    spark_partition_id,
)

from barmill import schemas
from barmill.operators import filters, skew
from barmill.operators.bars import current_bars
from barmill.operators.components import component_roots
from barmill.operators.ordering import median_from_positions, with_position
from barmill.operators.sliding import with_trailing_moments
from barmill.operators.trading_calendar import TradingCalendar
from tests.building import make_silver_row, column, day, make_dataframe
from tests.comparing import assert_same_rows

SKEW_AWARE_QUERIES = [
    "fetch_revisions",
    "early_fetch_error",
    "feed_freshness",
    "restatement_impact",
    "month_end_snapshots",
    "serving_upsert",
]


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame with one hot key and tied values."""
    return spark.range(5000).selectExpr(
        "id", "IF(id % 4 = 0, id % 50, -1) AS key", "double(hash(id) % 300) AS value"
    )


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so small shuffles still run as multiple tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("within", [[], ["key"]])
def test_positions_match_row_number_across_partitions(lopsided, many_tasks, within):
    sort_cols = [desc("value"), col("id")]
    window = Window.partitionBy(*within)
    expected = lopsided.withColumns(
        {
            "position": row_number().over(window.orderBy(*sort_cols)).cast("bigint"),
            "group_size": count("*").over(window),
        }
    )
    assert_same_rows(with_position(lopsided, sort_cols, within), expected)


def test_median_across_partitions(lopsided, many_tasks):
    df = lopsided.filter("id > 30")
    medians_df = (
        with_position(df, ["value", "id"], ["key"])
        .groupBy("key")
        .agg(median_from_positions("value").alias("m"))
    )
    assert_same_rows(medians_df, df.groupBy("key").agg(median("value").alias("m")))


@pytest.mark.parametrize(("harmless_rows", "hot"), [(0, [-1]), (3750, [])])
def test_key_is_hot_only_above_skew_threshold(
    lopsided, monkeypatch, harmless_rows, hot
):
    monkeypatch.setattr(skew, "HARMLESS_ROWS", harmless_rows)
    assert skew.find_hot_keys(lopsided, "key") == hot


def test_heavily_restated_ticker_is_partially_aggregated_before_shuffle(spark, capsys):
    restated_rows = [
        make_silver_row("HOT", day_offset, 1 + run, run=run)
        for day_offset in range(120)
        for run in range(day_offset, 120)
    ]
    bars_df = current_bars(
        make_dataframe(
            spark,
            schemas.SILVER,
            [
                *restated_rows,
                make_silver_row("COLD", 0, 7),
                make_silver_row("COLD", 0, 8, run=1),
            ],
        )
    )
    bars_df.explain()
    assert "partial_max_by" in capsys.readouterr().out
    assert column(bars_df, "close", "ticker", "date") == [8] + [120] * 120


def test_salted_aggregates_match_window_aggregates(lopsided):
    window = Window.partitionBy("key")
    salted_df = skew.with_group_size(
        skew.with_group_extreme(lopsided, ["key"], F.min, "value", "low"),
        ["key"],
        "size",
    )
    windowed_df = lopsided.withColumns(
        {"low": F.min("value").over(window), "size": count("*").over(window)}
    )
    assert_same_rows(salted_df, windowed_df)


def test_fan_out_join_distributes_hot_key_across_partitions(spark, lopsided):
    items_df = spark.range(-3, 40).selectExpr("id div 3 AS key", "id AS item")
    joined_df = skew.fan_out_join(
        lopsided, items_df, "key", "id", requests_per_piece=50
    )
    assert_same_rows(joined_df, lopsided.join(items_df, "key"))
    rows_per_task = column(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert max(rows_per_task) < sum(rows_per_task) / 3


@pytest.mark.parametrize(("max_rows", "broadcast"), [(50, True), (49, False)])
def test_broadcasts_only_within_row_limit(spark, lopsided, capsys, max_rows, broadcast):
    lopsided.join(skew.broadcast_if_small(spark.range(50), max_rows), "id").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(3).sample(range(100, 160), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((leaf, 999) for leaf in range(500, 700)),
        (1, 2),
        (2, 3),
        (3, 1),
        (7, 7),
    ]
    roots_df = component_roots(spark.createDataFrame(edges, "a int, b int"), "a", "b")
    expected = (
        dict.fromkeys(range(101, 160), 100)
        | dict.fromkeys([*range(501, 700), 999], 500)
        | {2: 1, 3: 1}
    )
    assert sorted(roots_df.collect()) == sorted(expected.items())


def test_trailing_moments_are_numerically_stable_after_outlier(spark):
    values = [1e12, *(1e6 + i % 3 / 1000 for i in range(20)), *[0.1] * 20]
    indexed_rows = [("A", i, value) for i, value in enumerate(values)]
    df = spark.createDataFrame(indexed_rows, "ticker string, at int, x double")
    moments = column(
        with_trailing_moments(df, ["x"], "at", 7, "moments"), "moments", "at"
    )
    windows = [values[max(0, end - 7) : end] for end in range(1, len(values) + 1)]
    assert [moment["count"] for moment in moments] == list(map(len, windows))
    assert [moment.cov_x_x for moment in moments[:27]] == pytest.approx(
        list(map(np.var, windows[:27])), rel=1e-6
    )
    assert {(moment.mean_x, moment.cov_x_x) for moment in moments[27:]} == {(0.1, 0.0)}


def test_calendar_lookups_inside_and_outside_its_date_range(spark):
    calendar = TradingCalendar([day(4), day(1), day(2), day(9)])
    date_ranges = [
        (day(start_offset), day(end_offset))
        for start_offset in range(-1, 12)
        for end_offset in range(-1, 12)
    ]
    start_col, end_col = col("first"), col("last")
    result_df = spark.createDataFrame(date_ranges, "first date, last date").select(
        calendar.days_between(start_col, end_col),
        calendar.count_between(start_col, end_col),
        calendar.is_open(start_col),
    )
    for (start, end), actual in zip(date_ranges, result_df.collect()):
        expected_days = [
            open_day for open_day in calendar.open_days if start <= open_day <= end
        ]
        assert tuple(actual) == (
            expected_days,
            len(expected_days),
            start in calendar.open_days,
        )


def test_ticker_and_date_filter_has_inclusive_optional_bounds(spark):
    df = make_dataframe(
        spark,
        schemas.SILVER,
        [
            make_silver_row(ticker, day_offset)
            for ticker in "AB"
            for day_offset in range(4)
        ],
    )
    assert column(
        filters.filter_tickers_and_dates(df, ["A"], day(1), day(2)), "date", "date"
    ) == [day(1), day(2)]
    assert filters.filter_tickers_and_dates(df).count() == 8
    assert filters.filter_tickers_and_dates(df, tickers=[]).count() == 0
