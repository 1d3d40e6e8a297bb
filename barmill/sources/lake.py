"""The data lake's layers and the storage backend for its serving tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from barmill import schemas
from barmill.schemas import TableSpec
from barmill.sources.bronze import BronzeStore
from barmill.sources.jdbc_table import JdbcTable
from barmill.sources.parquet_table import (
    BY_TICKER,
    PartitionLayout,
    ParquetTable,
    by_month,
)
from barmill.sources.run_store import RunStore

JDBC_SETTINGS_PREFIX = "spark.barmill.jdbc."
SERVING_NAME = "fund_kpis"

# The lake's subfolders, and the stores that can be read as tables.
FOLDERS = (
    "bronze",
    "silver",
    "quarantine",
    "compacted",
    "replaced",
    "gold",
    "serving",
    "charts",
    "live",
)
TABLES = (
    "bronze",
    "silver",
    "quarantine",
    "compacted",
    "gold",
    "serving",
    "declared_serving",
)


class KeyedTable(Protocol):
    """The interface that jobs require of a table with one row per key."""

    spec: TableSpec

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame: ...

    def read_near(self, rows: DataFrame) -> DataFrame: ...

    def replace(self, rows: DataFrame, gather: bool = True) -> None: ...

    def upsert(self, rows: DataFrame, removed: DataFrame | None = None) -> None: ...

    def insert_missing(self, rows: DataFrame) -> None: ...

    def recover(self) -> None: ...


def serving_table(
    spark: SparkSession, root: str, name: str, spec: TableSpec, **parquet
) -> KeyedTable:
    """The table ``name`` in the database at ``spark.barmill.jdbc.url``; without one, Parquet under ``root``.

    Every other setting with that prefix, such as ``user`` and ``password``, is passed on as a JDBC option.
    ``parquet`` holds the further arguments of ``ParquetTable``.
    """
    options = {
        key.removeprefix(JDBC_SETTINGS_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(JDBC_SETTINGS_PREFIX)
    }
    if "url" in options:
        return JdbcTable(spark, options["url"], name, spec, options)
    return ParquetTable(spark, f"{root}/{name}", spec, **parquet)


@dataclass(frozen=True)
class Lake:
    """The stores that the jobs read and write.

    ``serving`` has the same schema as Gold and feeds the dashboard. ``declared_serving`` is a
    narrower table with decimal types and string length limits, and rejects rows that violate them.
    ``replaced_bars`` tracks the keys that reruns removed from Silver.
    """

    bronze: BronzeStore
    silver: RunStore
    quarantine: RunStore
    compacted: ParquetTable
    replaced_bars: ParquetTable
    gold: ParquetTable
    serving: KeyedTable
    declared_serving: KeyedTable
    charts_folder: str
    live_folder: str

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        *,
        elsewhere: Mapping[str, str] | None = None,
        serving_name: str = SERVING_NAME,
        bronze_by_ticker: bool = True,
        gold_layout: PartitionLayout = BY_TICKER,
        serving_layout: PartitionLayout = by_month(),
    ) -> "Lake":
        """Build a lake with one subfolder of ``root`` per layer. ``elsewhere`` overrides individual layer paths."""
        paths = {name: f"{root}/{name}" for name in FOLDERS} | dict(elsewhere or {})
        if unknown_folders := sorted(paths.keys() - FOLDERS):
            raise ValueError(
                f"A lake has no folder {unknown_folders[0]!r}, only {', '.join(FOLDERS)}."
            )
        make_serving_table = partial(
            serving_table, spark, paths["serving"], layout=serving_layout, codec="zstd"
        )
        return cls(
            bronze=BronzeStore(spark, paths["bronze"], bronze_by_ticker),
            silver=RunStore(spark, paths["silver"]),
            quarantine=RunStore(spark, paths["quarantine"], schemas.QUARANTINE),
            compacted=ParquetTable(
                spark, paths["compacted"], schemas.COMPACTED_SILVER, by_month()
            ),
            replaced_bars=ParquetTable(
                spark, paths["replaced"], schemas.REPLACED_BARS, by_month("run_date")
            ),
            gold=ParquetTable(spark, paths["gold"], schemas.GOLD, gold_layout),
            serving=make_serving_table(serving_name, schemas.GOLD),
            declared_serving=make_serving_table(
                f"{serving_name}_declared", schemas.SERVING, check_key=True
            ),
            charts_folder=paths["charts"],
            live_folder=paths["live"],
        )

    def create_views(self, *tables: str) -> None:
        """Register Spark SQL temporary views over the current contents of the given tables, or all by default."""
        for name in tables or TABLES:
            getattr(self, name).read().createOrReplaceTempView(name)
