"""Test ticker-partitioned storage on a mounted file system, where tasks write, list and read files directly."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error

from barmill import schemas
from barmill.sources.bronze import BronzeStore
from barmill.sources.folders import Folder
from barmill.sources.parquet_table import BY_TICKER, ParquetTable
from tests.building import make_silver_row, column, day, make_dataframe, make_bronze_row
from tests.comparing import assert_same_rows

# Synthetic tickers and values, deliberately malformed.
TICKERS = ["A", "007", "", " a b ", "../up", "A/B=%41", "^G:*?[x]{y}", "q\"'#\\"]
VALUES = ["1", " 2 ", 'a,"b"', "x\r\ny", "\r", None]


@pytest.fixture
def odd_rows(spark):
    rows = [
        make_bronze_row(ticker, day_offset, value)
        for ticker in TICKERS
        for day_offset in (0, 1, 40)
        for value in VALUES
    ]
    return make_dataframe(spark, schemas.BRONZE, rows)


def test_bronze_lands_and_reads_selected_runs_without_driver_listing(
    spark, tmp_path, odd_rows
):
    bronze = BronzeStore(spark, tmp_path.as_uri())
    bronze.land(odd_rows)
    landed_df = bronze.read([day(1), day(2), day(40)])
    assert landed_df.inputFiles() == []
    assert_same_rows(landed_df, odd_rows.filter(col("run_date") > day(0)))
    assert len(list(tmp_path.iterdir())) == len(TICKERS)
    assert len(
        list(tmp_path.glob("ticker=*/year=2023/month=0?/day=??/*.csv"))
    ) == 3 * len(TICKERS)


def test_direct_and_hadoop_io_read_and_overwrite_each_others_files(
    spark, tmp_path, monkeypatch, odd_rows
):
    bronze = BronzeStore(spark, tmp_path)
    bronze.land(odd_rows)
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "mounted_path", lambda _: None)
        assert_same_rows(bronze.read(), odd_rows)
        bronze.land(odd_rows)
    assert_same_rows(bronze.read([day(0), day(1), day(40)]), odd_rows)
    bronze.land(odd_rows)
    assert_same_rows(bronze.read(), odd_rows)


def test_partition_spanning_batches_is_one_file_and_survives_failed_write(
    spark, tmp_path
):
    bronze = BronzeStore(spark, tmp_path)
    df = make_dataframe(
        spark,
        schemas.BRONZE,
        [make_bronze_row("A", 0)] * 25_000 + [make_bronze_row("B", 0)],
    )
    bronze.land(df)
    with pytest.raises(Exception, match="broken landing"):
        bronze.land(
            df.repartition(2).withColumn(
                "low", raise_error(lit("broken landing")).cast("string")
            )
        )
    assert column(
        bronze.read([day(0)]).groupBy("ticker").count(), "count", "ticker"
    ) == [25_000, 1]
    assert len(list(tmp_path.rglob("*.csv"))) == 2


def test_full_bronze_scan_coalesces_small_files(spark, tmp_path):
    df = make_dataframe(
        spark,
        schemas.BRONZE,
        [
            make_bronze_row(f"T{i}", day_offset)
            for i in range(50)
            for day_offset in range(10)
        ],
    )
    bronze = BronzeStore(spark, tmp_path)
    bronze.land(df)
    assert bronze.read().rdd.getNumPartitions() == 1
    assert_same_rows(bronze.read(), df)


@pytest.mark.parametrize("by_hadoop", [False, True])
def test_gold_has_one_snappy_file_per_ticker_read_directly_by_tasks(
    spark, tmp_path, monkeypatch, by_hadoop
):
    bars = [
        make_silver_row(ticker, day_offset, volume=2 ** (20 * day_offset))
        for day_offset in range(4)
        for ticker in TICKERS
    ]
    df = make_dataframe(spark, schemas.GOLD.schema, bars)
    gold = ParquetTable(spark, tmp_path, schemas.GOLD, BY_TICKER)
    with monkeypatch.context() as patch:
        if by_hadoop:
            patch.setattr(Folder, "mounted_path", lambda _: None)
        gold.replace(df)
    assert gold.read_all().inputFiles() == []
    assert_same_rows(gold.read_all(), df)
    assert_same_rows(gold.read(), df)
    codecs = [
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in tmp_path.glob("ticker=*/*")
    ]
    assert codecs == ["SNAPPY"] * len(TICKERS)
