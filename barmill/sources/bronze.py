"""Bronze layer: raw provider values stored as strings in CSV files with headers, partitioned by run date."""

import csv
import io
from collections.abc import Collection, Iterable, Iterator
from datetime import date
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, to_csv
from pyspark.sql.pandas.types import to_arrow_schema

from barmill import schemas
from barmill.session import materialize
from barmill.sources import run_folders, small_files
from barmill.sources.folders import (
    Folder,
    empty_dataframe,
    restore_empty_partition_values,
)
from barmill.sources.run_folders import ALL_RUNS_GLOB, RUN_PARTITION_COLUMNS

# Strings round-trip unchanged, including whitespace, quotes and line breaks. A file whose header
# differs from the schema fails the read instead of having its columns swapped.
CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "multiLine": True,
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # The parser allocates new buffers for every file, several megabytes by default.
    "maxColumns": 64,
    "inputBufferSize": 32_768,
}

# Multiline CSV files are not splittable, so a large run is written as many files.
_ROWS_PER_FILE = 1_000_000

_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

_ROWS_PER_BATCH = 10_000
_MAX_FIELD_SIZE = 2**31 - 1

_PARTITIONED_SCHEMA = run_folders.partitioned_schema(schemas.BRONZE)
_PARTITION_COLUMNS = ("ticker", *RUN_PARTITION_COLUMNS)
_HEADER = [name for name in _PARTITIONED_SCHEMA.names if name not in _PARTITION_COLUMNS]


def _write_lines(path: str, batches: Iterable[pa.RecordBatch]) -> None:
    with open(path, "wb") as file:
        file.write(",".join(_HEADER).encode() + b"\n")
        for batch in batches:
            file.writelines(line + b"\n" for line in batch["line"].to_pylist())


def _read_file_rows(ticker: str, path: str) -> Iterator[dict]:
    """Yield the raw rows of one file in a ticker's run partition. Empty and missing fields become null."""
    partition_values = {"ticker": ticker, "run_date": run_folders.run_date_of(path)}
    with io.TextIOWrapper(
        pa.input_stream(path), "utf-8-sig", "replace", newline=""
    ) as file:
        records = filter(None, csv.reader(file))
        if [name.lower() for name in next(records, _HEADER)] != _HEADER:
            raise ValueError(
                f"CSV header does not conform to {','.join(_HEADER)}: {path}"
            )
        yield from (
            {name: field or None for name, field in zip(_HEADER, record)}
            | partition_values
            for record in records
        )


def _read_files(files: Iterable[tuple[str, str]]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(_MAX_FIELD_SIZE)
    rows = (row for ticker, path in files for row in _read_file_rows(ticker, path))
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, to_arrow_schema(schemas.BRONZE))


def _collect_run_dates(rows: DataFrame) -> list[date]:
    """Collect the sorted, distinct run dates of ``rows``. The result is small: at most one per calendar day."""
    return sorted(row.run_date for row in rows.select("run_date").distinct().collect())


class BronzeStore:
    """Stores raw rows under ``ticker=T/year=YYYY/month=MM/day=DD``, overwriting by ticker and run date.

    This produces one small file per ticker and day. For a large universe, use ``by_ticker=False`` to store each
    run as one partition of large gzipped files. Re-ingesting a ticker then rewrites the whole run.
    """

    def __init__(self, spark: SparkSession, root: str, by_ticker: bool = True):
        self._spark = spark
        self._folder = Folder(spark, root)
        self._by_ticker = by_ticker

    def land(self, raw_df: DataFrame, gather: bool = True) -> None:
        """Write raw rows, overwriting existing data for the same ticker and run date.

        With ``by_ticker=False``, disabling ``gather`` skips the rebalance shuffle, so each task writes its own file.
        """
        rows = raw_df.select(*schemas.BRONZE.names)
        if self._by_ticker and self._folder.mounted_path():
            lines = rows.select(
                "ticker",
                "run_date",
                to_csv(struct(*_HEADER), CSV_OPTIONS).alias("line"),
            )
            sorted_lines = lines.repartition("ticker", "run_date").sortWithinPartitions(
                "ticker", "run_date"
            )
            output_df = run_folders.with_run_partition_columns(
                sorted_lines.withColumn("line", col("line").cast("binary"))
            )
            self._folder.write_small_files(
                output_df, _PARTITION_COLUMNS, ".csv", _write_lines
            )
        elif self._by_ticker:
            self._write(rows.hint("rebalance", "ticker"), _PARTITION_COLUMNS)
        else:
            rows = self._with_other_tickers(rows)
            self._write(
                rows.hint("rebalance", "run_date") if gather else rows,
                RUN_PARTITION_COLUMNS,
                **_GZIP,
            )

    def read(self, run_dates: Collection[date] | None = None) -> DataFrame:
        """Read the given runs, or all by default. Only their partitions are listed; missing runs yield no rows."""
        if run_dates is not None and not run_dates:
            return empty_dataframe(self._spark, schemas.BRONZE)
        if (
            self._by_ticker
            and self._folder.exists()
            and (root := self._folder.mounted_path())
        ):
            run_partitions = (
                None
                if run_dates is None
                else set(map(run_folders.run_folder, run_dates))
            )
            return small_files.read(
                self._spark, root, "ticker", schemas.BRONZE, _read_files, run_partitions
            )
        if run_dates is None:
            return self._raw_rows(
                self._folder.read("csv", _PARTITIONED_SCHEMA, **CSV_OPTIONS)
            )
        pattern = self._pattern(run_folders.build_runs_glob(run_dates))
        return self._raw_rows(
            self._folder.read_matching(
                "csv", _PARTITIONED_SCHEMA, pattern, **CSV_OPTIONS
            )
        )

    def read_stream(self) -> DataFrame:
        """Read all raw rows as a stream that picks up new files as they arrive."""
        reader = self._spark.readStream.schema(_PARTITIONED_SCHEMA).options(
            basePath=self._folder.root, **CSV_OPTIONS
        )
        return self._raw_rows(
            reader.csv(self._folder.path(self._pattern(ALL_RUNS_GLOB)))
        )

    def run_dates(self) -> list[date]:
        """Return the run dates that have data, oldest first."""
        if self._by_ticker:
            files = self._folder.list_files(
                [_PARTITIONED_SCHEMA[name] for name in _PARTITION_COLUMNS]
            )
            return _collect_run_dates(run_folders.with_run_date(files))
        return sorted(map(run_folders.run_date_of, self._folder.glob(ALL_RUNS_GLOB)))

    def _with_other_tickers(self, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with the existing rows of other tickers in the same runs."""
        if not self._folder.exists():
            return rows
        rows = materialize(rows)
        existing_df = self.read(_collect_run_dates(rows))
        join_key = struct(coalesce("ticker", lit("")), "run_date").alias("ticker_day")
        retained_df = existing_df.select("*", join_key).join(
            rows.select(join_key).distinct(), "ticker_day", "left_anti"
        )
        return rows.unionByName(retained_df.drop("ticker_day"))

    def _write(
        self, rows: DataFrame, partition_columns: tuple[str, ...], **compression: str
    ) -> None:
        options = {**CSV_OPTIONS, **compression, "maxRecordsPerFile": _ROWS_PER_FILE}
        self._folder.write(
            run_folders.with_run_partition_columns(rows),
            "csv",
            partition_columns,
            keep_others=True,
            **options,
        )

    def _pattern(self, runs_glob: str) -> str:
        return f"ticker=*/{runs_glob}" if self._by_ticker else runs_glob

    def _raw_rows(self, partitioned_df: DataFrame) -> DataFrame:
        restored_df = (
            restore_empty_partition_values(partitioned_df, "ticker")
            if self._by_ticker
            else partitioned_df
        )
        return run_folders.with_run_date(restored_df).select(*schemas.BRONZE.names)
