"""Test the stores' write, overwrite and failure recovery behaviour."""

import random
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, lit, raise_error

from barmill import schemas
from barmill.operators.answers import parse_response_rows, deduplicate_calls
from barmill.operators.cleaning import clean
from barmill.operators.foreign_bars import as_raw_rows
from barmill.operators.keyed import DuplicateKeyError
from barmill.sources import parquet_table
from barmill.sources.bronze import BronzeStore
from barmill.sources.dropped_files import read_dropped_files
from barmill.sources.folders import Folder
from barmill.sources.jdbc_table import JdbcTable
from barmill.sources.parquet_table import (
    BY_TICKER,
    Batch,
    ParquetTable,
    by_month,
    by_ticker_hash,
)
from barmill.sources.run_store import RunStore
from tests.building import make_silver_row, column, day, make_dataframe, make_bronze_row
from tests.comparing import assert_same_rows


def files(folder, pattern="*.parquet") -> set[str]:
    """Return the relative paths of matching files visible to readers (no leading underscore)."""
    return {
        name
        for path in folder.rglob(pattern)
        if not (name := str(path.relative_to(folder))).startswith("_")
    }


@pytest.mark.parametrize("by_ticker", [True, False])
def test_bronze_round_trips_arbitrary_text(spark, tmp_path, by_ticker):
    rng = random.Random(5)

    def make_random_text() -> str:
        """Generate deliberately malformed synthetic text."""
        return "".join(rng.choices(" ,\"\\\r\n\t#'aé\U0001f600", k=rng.randrange(1, 6)))

    rows = [
        make_bronze_row(
            "007", 0, **{name: make_random_text() for name in schemas.PROVIDER_COLUMNS}
        )
        for _ in range(500)
    ]
    input_df = make_dataframe(
        spark, schemas.BRONZE, [*rows, {"ticker": "007", "run_date": day(0)}]
    )
    bronze = BronzeStore(spark, tmp_path, by_ticker)
    bronze.land(input_df)
    assert_same_rows(bronze.read(), input_df)


def test_bronze_overwrites_one_ticker_day_partition_and_zero_pads_paths(
    spark, tmp_path
):
    bronze = BronzeStore(spark, tmp_path)
    bronze.land(
        make_dataframe(
            spark,
            schemas.BRONZE,
            [
                make_bronze_row("A", 0, "1"),
                make_bronze_row("A", 1, "2"),
                make_bronze_row("B", 0, "3"),
            ],
        )
    )
    bronze.land(make_dataframe(spark, schemas.BRONZE, [make_bronze_row("A", 0, "4")]))
    assert column(bronze.read(), "close", "ticker", "run_date") == ["4", "2", "3"]
    assert column(bronze.read([day(1), day(5)]), "close") == ["2"]
    assert bronze.run_dates() == [day(0), day(1)]
    (csv_path,) = tmp_path.glob("ticker=A/year=2023/month=01/day=02/*.csv")
    assert csv_path.read_text().startswith(
        "date,open,high,low,close,volume,ingest_ts\n"
    )


def test_bronze_partitioned_by_run_preserves_tickers_absent_from_new_load(
    spark, tmp_path
):
    bronze = BronzeStore(spark, tmp_path, by_ticker=False)
    bronze.land(
        make_dataframe(
            spark,
            schemas.BRONZE,
            [
                make_bronze_row("A", 0, "1"),
                make_bronze_row("A", 1, "2"),
                make_bronze_row("B", 0, "3"),
                make_bronze_row(None, 0, "4"),
            ],
        )
    )
    for _ in range(2):
        bronze.land(
            make_dataframe(
                spark,
                schemas.BRONZE,
                [
                    make_bronze_row("A", 0, "5"),
                    make_bronze_row(None, 0, "6"),
                    make_bronze_row("A", 2, "7"),
                ],
            )
        )
    assert column(bronze.read(), "close", "close") == ["2", "3", "5", "6", "7"]


def test_external_table_columns_are_mapped_by_name(spark, tmp_path):
    column_names = ["('Volume', 'A.B')", "('Date', '')", "CLOSE", "close", "Venue"]
    external_df = spark.createDataFrame(
        [(70.0, day(0), 1.25e7, 0.0, "X")], column_names
    )
    bronze = BronzeStore(spark, tmp_path)
    bronze.land(
        as_raw_rows(
            external_df, day(1), datetime.fromisoformat("2023-01-03T17:00-05:00"), "A.B"
        )
    )
    expected = (
        day(0),
        "A.B",
        None,
        None,
        None,
        1.25e7,
        70,
        "2023-01-03T22:00:00",
        day(1),
    )
    assert clean(bronze.read()).collect() == [expected]


def test_missing_stores_and_runs_read_as_empty(spark, tmp_path):
    missing_path = tmp_path / "absent"
    assert BronzeStore(spark, missing_path).read([day(0)]).count() == 0
    assert RunStore(spark, missing_path).read().count() == 0
    assert (
        ParquetTable(spark, missing_path, schemas.GOLD, BY_TICKER).read().count() == 0
    )


@pytest.fixture
def foreign_files(tmp_path):
    headers = {
        "007": "Date,Close,High,Low,Open,Volume,ingest_ts",
        "B": "date,open,high,low,close,volume,ingest_ts",
    }
    for ticker, header in headers.items():
        partition_dir = tmp_path / f"ticker={ticker}/year=2023/month=01/day=02"
        partition_dir.mkdir(parents=True)
        (partition_dir / "bars.csv").write_text(
            f"{header}\n2023-01-02,1,2,3,4,5,noon\n"
        )
    return str(tmp_path)


def test_bronze_rejects_reordered_columns(spark, foreign_files):
    with pytest.raises(Exception, match="CSV header does not conform"):
        BronzeStore(spark, foreign_files).read().collect()


def test_dropped_files_are_parsed_using_their_own_headers(spark, foreign_files):
    parsed_df = parse_response_rows(
        deduplicate_calls(read_dropped_files(spark, foreign_files))
    ).select("ticker", "run_date", "close")
    assert sorted(parsed_df.collect()) == [("007", day(0), "1"), ("B", day(0), "4")]


def test_run_store_overwrites_whole_runs_and_preserves_other_files(spark, tmp_path):
    silver = RunStore(spark, tmp_path)
    silver.replace_runs(
        make_dataframe(
            spark,
            schemas.SILVER,
            [
                make_silver_row("A", 0),
                make_silver_row("B", 0),
                make_silver_row("A", 1),
                make_silver_row("A", 2),
            ],
        )
    )
    files_before = files(tmp_path)
    assert silver.replace_runs(
        make_dataframe(spark, schemas.SILVER, [make_silver_row("C", 0)])
    ) == {day(0)}
    silver.store_empty([day(2)])
    assert column(silver.read(), "ticker", "run_date") == ["C", "A"]
    assert silver.run_dates() == [day(0), day(1), day(2)]
    (unchanged_file,) = files(tmp_path) & files_before
    assert unchanged_file.startswith("year=2023/month=01/day=03/")
    assert (
        pq.read_metadata(tmp_path / unchanged_file).row_group(0).column(0).compression
        == "SNAPPY"
    )


def make_serving_row(ticker: str, day_offset: int, close: str, **extra_fields) -> dict:
    return {
        "ticker": ticker,
        "date": day(day_offset),
        "close": Decimal(close),
        **extra_fields,
    }


def make_embedded_table(spark, database_name: str) -> JdbcTable:
    """Return a table backed by in-memory Derby in the test JVM, which needs no server or open port."""
    return JdbcTable(
        spark,
        f"jdbc:derby:memory:{database_name};create=true",
        "kpis",
        schemas.SERVING,
        {"numPartitions": "2"},
    )


@pytest.fixture(params=["by_ticker", "by_month", "by_hash", "jdbc"])
def table(request, spark, tmp_path):
    if request.param == "jdbc":
        return make_embedded_table(spark, tmp_path.name)
    layouts = {
        "by_ticker": BY_TICKER,
        "by_month": by_month(),
        "by_hash": by_ticker_hash(3),
    }
    return ParquetTable(
        spark, tmp_path / "table", schemas.SERVING, layouts[request.param]
    )


def test_keyed_tables_replace_upsert_and_insert(spark, table):
    def make_serving_df(*rows):
        return make_dataframe(spark, schemas.SERVING.schema, rows)

    fetched_at = datetime(2023, 1, 2, 3, 4, 5, 6)
    populated_row = make_serving_row(
        "007", 0, "1.2345", ma_signal="bullish", volume_spike=True, ingest_ts=fetched_at
    )
    table.replace(make_serving_df(make_serving_row("GONE", 90, "9")))
    table.replace(
        make_serving_df(
            populated_row, make_serving_row("B", 40, "2", ma_signal="bearish")
        )
    )
    for _ in range(2):
        table.upsert(
            make_serving_df(
                make_serving_row("B", 40, "3"), make_serving_row("B", 41, "4")
            )
        )
        table.insert_missing(
            make_serving_df(
                make_serving_row("007", 0, "5"), make_serving_row("C", 0, "6")
            )
        )
    assert_same_rows(
        table.read(),
        make_serving_df(
            populated_row,
            make_serving_row("B", 40, "3"),
            make_serving_row("B", 41, "4"),
            make_serving_row("C", 0, "6"),
        ),
    )


def test_upsert_deletes_keys_including_last_in_partition(spark, table):
    def make_serving_df(*rows):
        return make_dataframe(spark, schemas.SERVING.schema, rows)

    rows_to_delete = [
        make_serving_row("A/B=%41", 0, "1"),
        make_serving_row("", 40, "2"),
        make_serving_row("C", 80, "3"),
    ]
    table.replace(make_serving_df(*rows_to_delete, make_serving_row("C", 81, "4")))
    table.upsert(
        make_serving_df(make_serving_row("C", 120, "5")),
        removed=make_serving_df(*rows_to_delete, make_serving_row("NEVER", 0, "6")),
    )
    assert column(table.read(), "close", "date") == [4, 5]
    assert column(table.read(day(82), day(120)), "close") == [5]


def test_jdbc_table_rejects_oversized_text_and_reports_row_count(spark, tmp_path):
    table = JdbcTable(
        spark, f"jdbc:derby:memory:{tmp_path.name};create=true", "kpis", schemas.GOLD
    )
    with pytest.raises(ValueError, match="2 rows"):
        table.replace(
            make_dataframe(
                spark,
                schemas.GOLD.schema,
                [make_silver_row("x" * length, 0) for length in (4000, 4001, 9000)],
            )
        )
    assert table.read().count() == 0


def test_failed_or_rejected_load_preserves_existing_rows(spark, tmp_path):
    table = ParquetTable(
        spark, tmp_path / "table", schemas.SERVING, by_month(), check_key=True
    )
    table.replace(
        make_dataframe(spark, schemas.SERVING.schema, [make_serving_row("A", 0, "1")])
    )
    duplicate_keys_df = make_dataframe(
        spark,
        schemas.SERVING.schema,
        [make_serving_row("B", 0, "1"), make_serving_row("B", 0, "2")],
    )
    with pytest.raises(DuplicateKeyError):
        table.replace(duplicate_keys_df)
    with pytest.raises(Exception, match="broken load"):
        table.replace(
            duplicate_keys_df.repartition(2).withColumn(
                "ma_signal", raise_error(lit("broken load")).cast("string")
            )
        )
    table.recover()
    assert column(table.read(), "ticker") == ["A"]


def test_late_bar_rewrites_only_its_ticker_bucket(spark, tmp_path):
    table = ParquetTable(spark, tmp_path, schemas.SERVING, by_month(ticker_buckets=4))
    table.replace(
        make_dataframe(
            spark,
            schemas.SERVING.schema,
            [make_serving_row(f"T{i}", 0, "1") for i in range(40)],
        )
    )
    files_before = files(tmp_path)
    table.upsert(
        make_dataframe(spark, schemas.SERVING.schema, [make_serving_row("T0", 1, "2")])
    )
    assert (
        len(files_before),
        len(files(tmp_path) & files_before),
        table.read(day(0), day(1)).count(),
    ) == (4, 3, 41)
    with pytest.raises(ValueError, match="own layout"):
        ParquetTable(
            spark, tmp_path, schemas.SERVING, by_month(ticker_buckets=8)
        ).read()


def test_jdbc_table_enforces_unique_key_and_rolls_back_failed_load(spark, tmp_path):
    table = make_embedded_table(spark, tmp_path.name)
    table.replace(
        make_dataframe(
            spark, schemas.SERVING.schema, [make_serving_row("A", 0, "1")] * 2
        )
    )
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        table.replace(
            make_dataframe(
                spark,
                schemas.SERVING.schema,
                [make_serving_row("B", 0, "1"), make_serving_row("B", 0, "2")],
            )
        )
    assert column(table.read(), "ticker") == ["A"]


@pytest.mark.parametrize("named_folders", [0, 10])
def test_upsert_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch, named_folders
):
    monkeypatch.setattr(parquet_table, "_MAX_NAMED_FOLDERS", named_folders)
    table = ParquetTable(spark, tmp_path, schemas.SERVING, by_month())
    table.replace(
        make_dataframe(
            spark,
            schemas.SERVING.schema,
            [make_serving_row("A", 0, "1"), make_serving_row("A", 40, "2")],
        )
    )
    files_before = files(tmp_path)
    table.upsert(
        make_dataframe(spark, schemas.SERVING.schema, [make_serving_row("A", 41, "3")])
    )
    assert [name.split("/")[0] for name in files(tmp_path) & files_before] == [
        "month=2023-01"
    ]
    assert table.read().count() == 3


def test_merge_interrupted_during_publish_is_applied_exactly_once(
    spark, tmp_path, monkeypatch
):
    table = ParquetTable(spark, tmp_path, schemas.SERVING, by_month())
    input_df = make_dataframe(
        spark, schemas.SERVING.schema, [make_serving_row("A", 0, "1")]
    )
    table.replace(input_df)

    def increment_close(existing_df, _):
        return existing_df.withColumn("close", (col("close") + 1).cast("decimal(10,4)"))

    def fail_after_moving_old_files(folder, name, target, move=Folder.hand_over):
        move(folder, name, target)
        if not files(tmp_path):
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "hand_over", fail_after_moving_old_files)
        table.merge(input_df, increment_close, Batch("stream", 1))
    for batch_id in (1, 1, 2):
        table.merge(input_df, increment_close, Batch("stream", batch_id))
    assert column(table.read(), "close") == [3]
