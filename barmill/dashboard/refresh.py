"""Refresh all chart datasets from a single snapshot of Gold."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from barmill.dashboard.served import CHARTS, latest_stored_day, read_chart
from barmill.sources.parquet_table import ParquetTable


def _summarize_chart(name: str, chart_df: DataFrame) -> DataFrame:
    return chart_df.agg(
        lit(name).alias("chart"),
        count("*").alias("row_count"),
        count_distinct("ticker").alias("tickers"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def refresh_dashboard(gold: ParquetTable, today: date, charts_folder: str) -> DataFrame:
    """Write each chart as of ``today`` to its own subdirectory and return one summary row per chart.

    Gold's files are listed once, so either all charts reflect the same snapshot or the refresh fails. Each chart
    reads only the months it needs. Most are too small to saturate a cluster, so they are written concurrently.
    """
    read_snapshot = gold.snapshot()
    spark = read_snapshot().sparkSession
    latest = latest_stored_day(read_snapshot, today)

    def write_chart(name: str) -> DataFrame:
        chart_df = read_chart(read_snapshot, name, today, latest=latest)
        path = f"{charts_folder}/{name}"
        chart_df.write.parquet(path, mode="overwrite", compression="snappy")
        written_df = spark.read.schema(chart_df.schema).parquet(path)
        return _summarize_chart(
            name,
            (
                written_df
                if "date" in chart_df.columns
                else written_df.withColumn("date", lit(latest))
            ),
        )

    with ThreadPoolExecutor(len(CHARTS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_chart), name)
            for name in CHARTS
        ]
    return reduce(DataFrame.unionByName, (future.result() for future in futures))
