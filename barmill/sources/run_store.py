"""Parquet storage partitioned by run date, used for Silver and the quarantine."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from barmill import schemas
from barmill.operators.metrics import ObservedDataFrame
from barmill.sources import run_folders
from barmill.sources.folders import Folder, empty_dataframe
from barmill.sources.run_folders import ALL_RUNS_GLOB, RUN_PARTITION_COLUMNS, run_folder

COMPLETE_MARKER = "_SUCCESS"


class RunStore:
    """Snappy Parquet partitioned by run as ``year=YYYY/month=MM/day=DD``. A run is always overwritten in full.

    The success marker is written only after all of a run's files are in place, and overwriting the partition
    removes it. Readers skip partitions without a marker, so a partially written run is never treated as complete.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType = schemas.SILVER
    ):
        self._spark = spark
        self._folder = Folder(spark, root)
        self._schema = schema

    def run_dates(self) -> list[date]:
        """Return the dates of completed runs, oldest first."""
        return sorted(
            map(
                run_folders.run_date_of,
                self._folder.glob(f"{ALL_RUNS_GLOB}/{COMPLETE_MARKER}"),
            )
        )

    def read(self, run_dates: Collection[date] | None = None) -> DataFrame:
        """Read completed runs, optionally limited to ``run_dates``."""
        partition_dirs = [
            run_folder(day)
            for day in self.run_dates()
            if run_dates is None or day in run_dates
        ]
        partitioned = self._folder.read(
            "parquet", run_folders.partitioned_schema(self._schema), partition_dirs
        )
        return run_folders.with_run_date(partitioned).select(*self._schema.names)

    def replace_runs(self, rows: DataFrame, gather: bool = True) -> set[date]:
        """Overwrite the runs present in ``rows`` and return their dates. Other runs are unchanged.

        With ``gather=False``, the shuffle is skipped and a run gets one file from each task.
        """
        rows = rows.select(*self._schema.names)
        # Rebalancing gives a small run one file and splits a large one over many tasks.
        rebalanced = rows.hint("rebalance", "run_date") if gather else rows
        observed = ObservedDataFrame(rebalanced, runs=collect_set("run_date"))
        partitioned = run_folders.with_run_partition_columns(observed.rows)
        self._folder.write(
            partitioned,
            "parquet",
            RUN_PARTITION_COLUMNS,
            keep_others=True,
            compression="snappy",
        )
        run_dates = set(observed.values()["runs"])
        self._mark_complete(run_dates)
        return run_dates

    def store_empty(self, run_dates: Collection[date]) -> None:
        """Clear any existing rows from the given runs and mark them complete."""
        for partition_dir in filter(self._folder.exists, map(run_folder, run_dates)):
            empty_df = empty_dataframe(self._spark, self._schema).drop("run_date")
            empty_df.write.parquet(self._folder.path(partition_dir), mode="overwrite")
        self._mark_complete(run_dates)

    def _mark_complete(self, run_dates: Collection[date]) -> None:
        self._folder.mark_all(
            f"{run_folder(day)}/{COMPLETE_MARKER}" for day in run_dates
        )
