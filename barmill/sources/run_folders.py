"""Helpers for partitioning by run date as ``year=YYYY/month=MM/day=DD``."""

import re
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, make_date, spark_partition_id
from pyspark.sql.types import IntegerType, StructField, StructType

RUN_PARTITION_COLUMNS = ("year", "month", "day")
ALL_RUNS_GLOB = "year=*/month=*/day=*"

LEAST_ROWS_PER_FILE = 1_000


def run_folder(run_date: date) -> str:
    """Return a run's partition path, relative to the layer root."""
    return f"year={run_date.year:04}/month={run_date.month:02}/day={run_date.day:02}"


def build_runs_glob(run_dates: Collection[date]) -> str:
    """Build a glob pattern that matches the partitions of the given runs."""
    return "{" + ",".join(map(run_folder, sorted(set(run_dates)))) + "}"


def run_date_of(path: str) -> date:
    """Parse the run date from a path at or below a run partition."""
    year, month, day = re.findall(r"year=(\d+)/month=(\d+)/day=(\d+)", path)[-1]
    return date(int(year), int(month), int(day))


def needs_repartition(rows: DataFrame) -> bool:
    """Return whether writing ``rows`` without a shuffle would create small files. Triggers a scan of ``run_date``."""
    rows_per_file = (
        rows.select(spark_partition_id().alias("task"), "run_date")
        .groupBy("task", "run_date")
        .count()
    )
    return (rows_per_file.agg(avg("count")).first()[0] or 0) < LEAST_ROWS_PER_FILE


def with_run_partition_columns(rows: DataFrame) -> DataFrame:
    """Replace ``run_date`` with zero-padded ``year``, ``month`` and ``day`` partition columns."""
    date_str = col("run_date").cast("string")
    partition_cols = {
        "year": date_str.substr(1, 4),
        "month": date_str.substr(6, 2),
        "day": date_str.substr(9, 2),
    }
    return rows.withColumns(partition_cols).drop("run_date")


def with_run_date(rows: DataFrame) -> DataFrame:
    """Replace the partition columns with ``run_date``. Filters on it still prune partitions."""
    return rows.withColumn("run_date", make_date(*RUN_PARTITION_COLUMNS)).drop(
        *RUN_PARTITION_COLUMNS
    )


def partitioned_schema(schema: StructType) -> StructType:
    """Return the read schema, with ``run_date`` replaced by integer partition columns."""
    fields = [field for field in schema if field.name != "run_date"]
    return StructType(
        [*fields, *(StructField(name, IntegerType()) for name in RUN_PARTITION_COLUMNS)]
    )
