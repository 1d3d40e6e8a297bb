"""Tests for batch job reports, reruns, and recovery after a failure."""

from pathlib import Path

import pytest

from barmill import cli, schemas
from barmill.catalog import QUERIES
from barmill.operators.bars import current_bars
from barmill.operators.kpis import gold_rows
from barmill.plans import gold, runs, serving, silver, upserts
from barmill.plans.ingest import IngestReport, ingest
from barmill.sources.jdbc_table import JdbcTable
from barmill.sources.lake import Lake
from tests.building import (
    make_silver_row,
    column,
    day,
    make_dataframe,
    make_quote_body,
    make_bronze_row,
    make_response,
    make_silver_series,
    write_dataset,
)
from tests.comparing import assert_same_rows

RESPONSES = [
    make_response(1, "A", 0, make_quote_body(0, 10)),
    make_response(2, "A", 1, make_quote_body(1, 11) + f"{day(0)},20,100\n"),
    make_response(3, "A", 2, "Date,Close,Volume\n"),
    make_response(4, "A", 3, make_quote_body(3, 12)),
    make_response(5, "B", 0, make_quote_body(0, 5)),
    make_response(6, "B", 1, "Date,Clo", error="cut off"),
    make_response(7, "STRAY", 1, make_quote_body(1, 1)),
]
FUNDS = [{"ticker": "A"}, {"ticker": "B"}]


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.at(spark, str(tmp_path / "lake"))


@pytest.fixture
def feed(spark):
    return make_dataframe(spark, schemas.RESPONSES, RESPONSES), make_dataframe(
        spark, schemas.FUNDS, FUNDS
    )


def fail(*_):
    raise InterruptedError


@pytest.mark.parametrize("by_ticker", [True, False])
def test_ingest_reports_outcomes_and_writes_only_requested_runs(
    spark, tmp_path, feed, by_ticker
):
    lake = Lake.at(spark, str(tmp_path), bronze_by_ticker=by_ticker)
    assert ingest(*feed, lake.bronze, [day(2)]) == IngestReport(
        uploaded=0, skipped=1, failed=0
    )
    assert ingest(*feed, lake.bronze, [day(1), day(2)]) == IngestReport(
        uploaded=1, skipped=1, failed=1
    )
    assert lake.bronze.run_dates() == [day(1)]


def test_promote_to_silver_counts_rows_and_skips_holidays(spark, lake):
    lake.silver.replace_runs(
        make_dataframe(
            spark,
            schemas.SILVER,
            [
                make_silver_row("OLD", 0),
                make_silver_row("OLD", 1),
                make_silver_row("OLD", 2),
            ],
        )
    )
    lake.bronze.land(
        make_dataframe(
            spark,
            schemas.BRONZE,
            [
                make_bronze_row("A", 0),
                make_bronze_row("A", 0),
                make_bronze_row("B", 0, "0"),
                make_bronze_row("A", 2, "n/a"),
            ],
        )
    )
    assert silver.promote_to_silver(
        lake.bronze, lake.silver, [day(0)]
    ) == silver.RunsReport(3, 1, [day(0)])
    assert silver.promote_to_silver(
        lake.bronze, lake.silver, [day(1)]
    ) == silver.RunsReport(0, 0, [])
    assert silver.promote_to_silver(
        lake.bronze, lake.silver, [day(2)]
    ) == silver.RunsReport(1, 0, [day(2)])
    assert column(lake.silver.read(), "ticker", "run_date") == ["A", "OLD"]


def test_corrected_run_clears_its_quarantined_rows(spark, lake):
    silver.quarantine_rejects(
        make_dataframe(
            spark,
            schemas.BRONZE,
            [make_bronze_row("A", 0, ""), make_bronze_row("A", 1, "-1")],
        ),
        lake.quarantine,
    )
    silver.quarantine_rejects(
        make_dataframe(spark, schemas.BRONZE, [make_bronze_row("A", 0)]),
        lake.quarantine,
    )
    assert column(lake.quarantine.read(), "reason") == ["bad_close"]


def test_backfill_matches_daily_runs_and_is_idempotent(spark, tmp_path, lake, feed):
    for day_offset in range(4):
        runs.run_day(lake, *feed, day(day_offset))
    backfill_lake = Lake.at(spark, str(tmp_path / "other"))
    for _ in range(2):
        runs.backfill(backfill_lake, *feed, day(0), day(3))
    assert column(lake.gold.read(), "close", "ticker", "date") == [
        20.0,
        11.0,
        12.0,
        5.0,
    ]
    assert_same_rows(backfill_lake.silver.read(), lake.silver.read())
    assert_same_rows(backfill_lake.gold.read(), lake.gold.read())
    assert_same_rows(backfill_lake.serving.read(), lake.gold.read())


def test_partial_run_blocks_gold_until_catch_up_completes(lake, feed, monkeypatch):
    runs.run_day(lake, *feed, day(0))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(lake.silver, "_mark_complete", fail)
        runs.backfill(lake, *feed, day(1), day(3))
    assert runs.pending_runs(lake) == [day(1), day(3)]
    assert runs.catch_up(lake, stop_after=1) == [day(3)]
    assert set(column(lake.gold.read(), "date")) == {day(0)}
    assert runs.catch_up(lake) == []
    assert column(lake.gold.read(), "close", "ticker", "date") == [
        20.0,
        11.0,
        12.0,
        5.0,
    ]


def test_gold_rebuild_for_past_date_removes_later_bars(spark, lake):
    history_df = make_dataframe(
        spark,
        schemas.SILVER,
        [
            *make_silver_series("A", [1, 2, 3]),
            make_silver_row("A", 0, 7, run=9),
            make_silver_row("LATER", 2),
        ],
    )
    gold.rebuild_gold(history_df, day(9), lake.gold)
    gold.rebuild_gold(history_df, day(1), lake.gold)
    assert column(lake.gold.read(), "close", "ticker", "date") == [7.0, 2.0]


def test_incremental_gold_update_matches_full_rebuild(spark, lake):
    existing_rows = [
        *make_silver_series("A", range(1, 9)),
        *make_silver_series("IDLE", [4, 5]),
        make_silver_row("AHEAD", 9, run=3),
    ]
    history_df = make_dataframe(
        spark,
        schemas.SILVER,
        [
            *existing_rows,
            make_silver_row("A", 2, 50, run=8),
            make_silver_row("A", 9),
            make_silver_row("NEW", 9),
        ],
    )
    gold.rebuild_gold(
        make_dataframe(spark, schemas.SILVER, existing_rows),
        day(7),
        lake.gold,
        lake.serving,
    )
    for _ in range(2):
        recomputed_df = gold.update_gold(
            history_df, day(9), lake.gold, lake.serving, previous_run=day(7)
        )
    assert set(column(recomputed_df, "ticker")) == {"A", "AHEAD", "NEW"}
    assert_same_rows(lake.gold.read(), gold_rows(current_bars(history_df)))
    assert_same_rows(lake.serving.read(), lake.gold.read())


def test_interrupted_upsert_rerun_matches_daily_run_after_retry(
    spark, lake, feed, monkeypatch
):
    # An earlier attempt wrote two bars missing from the rerun, and the rerun's bar for A overflows a percentage column.
    existing_rows = [
        make_silver_row("A", 2, 0.01),
        make_silver_row("A", 3, 0.02),
        make_silver_row("B", 0, 5),
        make_silver_row("B", 0, 6, run=3),
        make_silver_row("GONE", 3),
    ]
    lake.silver.replace_runs(make_dataframe(spark, schemas.SILVER, existing_rows))
    gold.rebuild_gold(lake.silver.read(), day(3), lake.gold, lake.serving)
    serving.refresh_serving(lake.silver.read(), day(3), lake.declared_serving)
    rerun_feed = (
        feed[0].union(
            make_dataframe(
                spark,
                schemas.RESPONSES,
                [make_response(8, "B", 3, make_quote_body(3, 7))],
            )
        ),
        feed[1],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(lake.serving, "upsert", lambda *_, **__: fail())
        upserts.run_upserting(lake, *rerun_feed, day(3), day(3))
    report = upserts.run_upserting(lake, *rerun_feed, day(3), day(3))
    assert report == upserts.UpsertReport(inserted=1, updated=1, removed=2, refused=1)
    assert list(
        map(float, column(lake.declared_serving.read(), "close", "ticker", "date"))
    ) == [0.01, 5, 7]
    assert_same_rows(lake.gold.read(), gold_rows(current_bars(lake.silver.read())))
    assert_same_rows(lake.serving.read(), lake.gold.read())
    with pytest.raises(ValueError, match="bars after"):
        upserts.run_upserting(lake, *rerun_feed, day(1), day(1))


def test_compaction_raises_on_duplicate_keys_in_output(spark, lake, monkeypatch):
    original_read = lake.compacted.read
    monkeypatch.setattr(
        lake.compacted, "read", lambda: original_read().union(original_read())
    )
    with pytest.raises(silver.DuplicateKeyError):
        silver.compact(
            make_dataframe(spark, schemas.SILVER, [make_silver_row("A", 0)]),
            lake.compacted,
        )


@pytest.fixture
def database_lake(spark, tmp_path):
    """Yield a lake whose serving tables use an in-memory Derby database in the test JVM."""
    spark.conf.set(
        "spark.barmill.jdbc.url", f"jdbc:derby:memory:{tmp_path.name};create=true"
    )
    yield Lake.at(spark, str(tmp_path))
    spark.conf.unset("spark.barmill.jdbc.url")


def test_daily_run_loads_serving_table_in_configured_database(database_lake, feed):
    runs.run_day(database_lake, *feed, day(1))
    assert isinstance(database_lake.serving, JdbcTable)
    assert_same_rows(database_lake.serving.read(), database_lake.gold.read())


def test_query_does_not_modify_live_serving_table(spark, tmp_path, database_lake):
    serving.refresh_serving(
        make_dataframe(spark, schemas.SILVER, [make_silver_row("LIVE", 0)]),
        day(0),
        database_lake.declared_serving,
    )
    result_df = QUERIES["serving_table_refresh"](
        spark, write_dataset(tmp_path, silver_bars=[make_silver_row("TRIAL", 0)])
    )
    assert (
        column(result_df, "ticker"),
        column(database_lake.declared_serving.read(), "ticker"),
    ) == (["TRIAL"], ["LIVE"])
    catalog_query = "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') t"
    assert spark.read.jdbc(
        spark.conf.get("spark.barmill.jdbc.url"), catalog_query
    ).collect() == [("FUND_KPIS_DECLARED",)]


def test_serving_refresh_upsert_and_insert_over_jdbc(spark, database_lake):
    table = database_lake.declared_serving
    existing_rows = [
        *make_silver_series("A", [1, 2]),
        make_silver_row("MUCH_TOO_LONG", 0),
        make_silver_row("DEAR", 0, 999_999.99995),
    ]
    report = serving.refresh_serving(
        make_dataframe(spark, schemas.SILVER, existing_rows), day(1), table
    )
    assert report == serving.LoadReport(loaded=2, refused=2)

    history_df = make_dataframe(
        spark,
        schemas.SILVER,
        [*existing_rows, make_silver_row("A", 1, 4, run=2), make_silver_row("A", 2, 8)],
    )
    assert column(
        serving.upsert_serving(history_df, day(2), table), "action", "date"
    ) == ["updated", "inserted"]
    assert serving.upsert_serving(history_df, day(2), table).count() == 0

    entry_values = [(3, 0, 99.0), (2, 5, 6.0), (1, 5, 1e7), (4, 5, 7.0)]
    entries = [
        {"entry_id": entry_id, "ticker": "A", "date": day(day_offset), "close": close}
        for entry_id, day_offset, close in entry_values
    ]
    serving.insert_entries(
        make_dataframe(spark, schemas.MANUAL_ENTRIES, entries), table
    )
    assert column(table.read(), "close", "date") == [1, 4, 8, 6]


def test_cli_runs_stages_individually(spark, tmp_path, capsys):
    data_dir = write_dataset(tmp_path, provider_responses=RESPONSES, funds=FUNDS)
    feed_args = f"--responses {data_dir}/provider_responses.parquet --funds {data_dir}/funds.parquet"
    commands = [
        f"run {feed_args} --date {day(0)}",
        f"ingest {feed_args} --since {day(1)} --date {day(3)}",
        f"clean --date {day(1)}",
        f"update --date {day(1)}",
        "catch-up",
        f"quarantine --since {day(0)} --date {day(3)}",
        f"serve --date {day(0)}",
        f"serve --upsert --date {day(1)} --entries {data_dir}/manual_entries.parquet",
        f"serve --since {day(2)} --date {day(3)}",
        f"run {feed_args} --upsert --date {day(4)}",
        f"chart latest_prices --tickers A B --date {day(4)} --output {tmp_path}/chart",
        "reconcile",
        "compact",
        "stream board",
        f"dashboard --date {day(3)}",
    ]
    for command in commands:
        cli.main([*command.split(), "--lake", f"{tmp_path}/lake"], spark)
    lake = Lake.at(spark, f"{tmp_path}/lake")
    for table in (lake.gold, lake.declared_serving, lake.compacted):
        assert column(table.read(), "close", "ticker", "date") == [20, 11, 12, 5]
    assert column(
        spark.read.parquet(f"{tmp_path}/lake/live/board"), "latest_close", "ticker"
    ) == [12.0, 5.0]
    assert column(
        spark.read.parquet(f"{lake.charts_folder}/latest_prices"), "latest_close"
    ) == [12.0]
    assert column(spark.read.parquet(f"{tmp_path}/chart"), "latest_close") == [12.0]
    assert (
        "agrees: 4, different: 0, missing: 0, refused: 0, extra: 0"
        in capsys.readouterr().out
    )
    cli.main(["query", "ingest_run_summary", "--data", data_dir], spark)
    assert "not_asked" in capsys.readouterr().out


def test_file_drop_loads_only_default_universe_tickers_into_gold(spark, tmp_path):
    for ticker in ("XLK", "OTHER"):
        partition_dir = tmp_path / f"drop/ticker={ticker}/year=2023/month=01/day=02"
        partition_dir.mkdir(parents=True)
        (partition_dir / "bars.csv").write_text(make_quote_body(0, 150.25))
    cli.main(
        f"run --files {tmp_path}/drop --lake {tmp_path}/lake --date {day(0)} --large-universe".split(),
        spark,
    )
    assert column(
        spark.read.parquet(f"{tmp_path}/lake/gold/month=2023-01"), "ticker"
    ) == ["XLK"]


def test_layers_support_custom_locations_and_sql_queries(spark, tmp_path):
    data_dir = write_dataset(tmp_path, provider_responses=RESPONSES, funds=FUNDS)
    location_args = f"--lake {tmp_path}/lake --folder gold {tmp_path}/shiny --serving-table prices".split()
    feed_args = f"--responses {data_dir}/provider_responses.parquet --funds {data_dir}/funds.parquet --date {day(0)}".split()
    cli.main(["run", *location_args, *feed_args], spark)
    statement = (
        "SELECT ticker, ma_50 FROM serving WHERE date = (SELECT MAX(date) FROM gold)"
    )
    cli.main(
        ["sql", statement, *location_args, "--output", f"{tmp_path}/answer"], spark
    )
    assert sorted(spark.read.parquet(f"{tmp_path}/answer").collect()) == [
        ("A", 10.0),
        ("B", 5.0),
    ]
    assert (tmp_path / "shiny/ticker=A").is_dir() and (
        tmp_path / "lake/serving/prices"
    ).is_dir()
    with pytest.raises(ValueError, match="no folder 'platinum'"):
        Lake.at(spark, str(tmp_path), elsewhere={"platinum": str(tmp_path)})


def test_every_query_is_listed_and_documented(capsys):
    cli.main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    cli.main(["queries", "serving_upsert"])
    assert "'inserted', 'updated' or 'unchanged'" in capsys.readouterr().out
    query_docs = (Path(__file__).parent.parent / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"`{name}`" not in query_docs] == []
