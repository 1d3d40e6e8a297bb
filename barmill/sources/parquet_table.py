"""A keyed Parquet table that is updated by rewriting only the affected partitions."""

from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from barmill.operators import keyed
from barmill.operators.filters import filter_tickers_and_dates
from barmill.operators.skew import fits_one_task, ensure_partitioned_by
from barmill.schemas import TableSpec
from barmill.sources import small_files
from barmill.sources.folders import (
    Folder,
    run_concurrently,
    restore_empty_partition_values,
)

_READY = "_READY"
_EMPTIED_MARKER = "_emptied"
_MAX_NAMED_FOLDERS = 2_000

Combine = Callable[[DataFrame, DataFrame], DataFrame]


class Batch(NamedTuple):
    """A micro-batch identifier. A new checkpoint restarts ``number`` at 0 but gets a new ``stream`` ID."""

    stream: str
    number: int


@dataclass(frozen=True)
class PartitionLayout:
    """A partitioning scheme: the partition column and the SQL expression that computes its string value.

    ``bounded`` means that a partition always fits in one task. Otherwise, large partitions are split across tasks.
    ``dated`` means that the partition value starts with the year and month of the ``date`` column.
    """

    column: str
    expression: str
    bounded: bool = False
    dated: bool = False


BY_TICKER = PartitionLayout("ticker", "ticker", bounded=True)


def by_month(column: str = "date", ticker_buckets: int = 1) -> PartitionLayout:
    """Partition by calendar month, so that updates to recent days don't rewrite older months.

    With multiple ``ticker_buckets``, partition by month and bucket, so that a late bar rewrites only its own bucket.
    """
    month = f"substr(CAST(CAST({column} AS DATE) AS STRING), 1, 7)"
    if ticker_buckets == 1:
        return PartitionLayout("month", month, dated=column == "date")
    bucket = by_ticker_hash(ticker_buckets)
    return PartitionLayout(
        f"month_{bucket.column}",
        f"{month} || '.' || {bucket.expression}",
        dated=column == "date",
    )


def by_ticker_hash(buckets: int) -> PartitionLayout:
    """Partition by ticker hash into a fixed number of buckets."""
    return PartitionLayout(
        f"bucket_of_{buckets}", f"CAST(pmod(xxhash64(ticker), {buckets}) AS STRING)"
    )


def _write_small_file(codec: str, path: str, batches: Iterable[pa.RecordBatch]) -> None:
    """Write a small Parquet file. At this size, only strings benefit from dictionaries and only dates from statistics."""
    table = pa.Table.from_batches(batches)
    type_checks = (pa.types.is_string, pa.types.is_date, pa.types.is_integer)
    string_cols, date_cols, int_cols = (
        [field.name for field in table.schema if is_type(field.type)]
        for is_type in type_checks
    )
    encodings = {
        "use_dictionary": string_cols,
        "column_encoding": dict.fromkeys(date_cols + int_cols, "DELTA_BINARY_PACKED"),
    }
    pq.write_table(
        table,
        path,
        compression=codec,
        write_statistics=date_cols,
        store_schema=False,
        **encodings,
    )


def _read_small_files(
    schema: pa.Schema, column: str, files: Iterable[tuple[str, str]]
) -> Iterator[pa.RecordBatch]:
    for partition_value, path in files:
        with pq.ParquetFile(path) as file:
            table = file.read(use_threads=False)
        projected = table.append_column(
            column, pa.repeat(partition_value, len(table))
        ).select(schema.names)
        yield from (
            projected if projected.schema == schema else projected.cast(schema)
        ).to_batches()


class ParquetTable:
    """A single-writer Parquet table with one row per key, Snappy-compressed by default.

    Each commit is written once, to ``_staged``, and then published by moving its partitions into place. A failed
    write leaves the table unchanged, and an interrupted publish is completed by the next writer. Replaced
    partitions are archived under ``_superseded`` by commit time rather than deleted.

    With ``check_key``, a commit that contains duplicate keys is rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        layout: PartitionLayout,
        check_key: bool = False,
        codec: str = "snappy",
    ):
        self.spec = spec
        self._spark = spark
        self._published = Folder(spark, root)
        self._staged = self._published.inside("_staged")
        self._layout = layout
        self._check_key = check_key
        self._codec = codec

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read all rows, or those dated ``start`` through ``end``. The result is empty if the table doesn't exist."""
        return self.snapshot()(start, end)

    def read_all(self) -> DataFrame:
        """Read all rows for a full scan. This is faster for small partitions but skips partition pruning."""
        partition_col = self._layout.column
        folder = self._published
        if not (
            self._layout.bounded and folder.exists() and (root := folder.mounted_path())
        ):
            return self.read()
        self._check_layout(folder)
        read_files = partial(
            _read_small_files, to_arrow_schema(self.spec.schema), partition_col
        )
        return small_files.read(
            self._spark, root, partition_col, self.spec.schema, read_files
        )

    def snapshot(self) -> Callable[..., DataFrame]:
        """Return a function like ``read`` that is pinned to the table's current files."""
        existing = self._load(self._published)
        month = substring(self._layout.column, 1, 7)

        def read(start: date | None = None, end: date | None = None) -> DataFrame:
            rows = filter_tickers_and_dates(existing, start=start, end=end)
            if self._layout.dated and (start or end):
                rows = rows.where(
                    month.between(str(start or date.min)[:7], str(end or date.max)[:7])
                )
            return rows.select(*self.spec.columns)

        return read

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions affected by ``rows``."""
        partition_col = self._layout.column
        existing = self._load(self._published)
        affected_partitions = self._folders_of(rows)
        partition_values = [
            row[partition_col]
            for row in affected_partitions.take(_MAX_NAMED_FOLDERS + 1)
        ]
        if len(partition_values) <= _MAX_NAMED_FOLDERS:
            return existing.where(col(partition_col).isin(partition_values)).select(
                *self.spec.columns
            )
        return existing.join(affected_partitions, partition_col, "left_semi").select(
            *self.spec.columns
        )

    def replace(self, rows: DataFrame, gather: bool = True) -> None:
        """Overwrite the entire table with ``rows``.

        With ``gather=False``, unbounded layouts skip the rebalance, so a partition gets one file from each task.
        """
        self.recover()
        self._commit(rows, emptied=self._published.names("*=*"), gather=gather)

    def replace_folders(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``."""
        self.recover()
        self._commit(rows)

    def upsert(self, rows: DataFrame, removed: DataFrame | None = None) -> None:
        """Upsert ``rows``, which must be unique by key, and delete the ``removed`` bars."""
        keys = list(self.spec.keys)
        if removed is None:
            self.merge(rows, partial(keyed.upsert, keys=keys))
            return
        self.recover()
        changed_keys = rows.select(*keys).union(removed.select(*keys))
        existing = self.read_near(changed_keys)
        unchanged, affected = keyed.split_at_first_change(existing, changed_keys)
        merged = affected.join(changed_keys, keys, "left_anti").unionByName(
            rows.select(*self.spec.columns)
        )
        partitions_with_deletes = {
            value for (value,) in self._folders_of(removed).collect()
        }
        partition_dirs = self._published.names("*=*") if partitions_with_deletes else []
        emptied = [
            name
            for name in partition_dirs
            if small_files.parse_partition_value(name) in partitions_with_deletes
        ]
        if fits_one_task(existing):
            self._commit(unchanged.unionByName(merged), emptied)
        else:
            # Unchanged rows are already grouped by partition when read, so only the merged rows need a shuffle.
            rebalanced = (
                self._filed(merged)
                .hint("rebalance", self._layout.column)
                .select(*self.spec.columns)
            )
            self._commit(unchanged.unionByName(rebalanced), emptied, gather=False)

    def insert_missing(self, rows: DataFrame) -> None:
        """Insert the rows whose keys aren't in the table yet. ``rows`` must be unique by key."""
        self.merge(rows, partial(keyed.insert_missing, keys=self.spec.keys))

    def merge(
        self, rows: DataFrame, combine: Combine, batch: Batch | None = None
    ) -> None:
        """Overwrite the partitions affected by ``rows`` with ``combine(existing, rows)``.

        ``rows`` is evaluated more than once, so materialize it if it is expensive. When ``batch`` is given, a replay
        of the stream's last committed micro-batch is skipped; otherwise ``combine`` must be idempotent.
        """
        self.recover()
        if batch is None or not self._published.exists(self._receipt(batch)):
            rows = rows.select(*self.spec.columns)
            existing = self.read_near(rows) if self._published.exists() else self.read()
            self._commit(combine(existing, rows), batch=batch)

    def recover(self) -> None:
        """Publish any commit interrupted after staging. Call this before deriving a write from ``read``."""
        for write_id in self._staged.names():
            if self._staged.exists(f"{write_id}/{_READY}"):
                self._publish(write_id)

    @staticmethod
    def _receipt(batch: Batch) -> str:
        return f"_stream-{batch.stream}/{batch.number}"

    def _folders_of(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            expr(self._layout.expression).alias(self._layout.column)
        ).distinct()

    def _filed(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.spec.columns).withColumn(
            self._layout.column, expr(self._layout.expression)
        )

    def _commit(
        self,
        rows: DataFrame,
        emptied: Collection[str] = (),
        batch: Batch | None = None,
        gather: bool = True,
    ) -> None:
        """Overwrite the partitions present in ``rows``, and drop those in ``emptied`` that receive no rows."""
        if not (self._published.exists() or self._check_key or batch):
            # An initial load can skip staging because there is no existing data to lose.
            self._write(rows, self._published, gather)
            return
        write_id = small_files.generate_write_id()
        staged = self._staged.inside(write_id)
        self._write(rows, staged, gather)
        if self._check_key and (
            duplicate := keyed.find_duplicate_keys(
                self._load(staged), self.spec.keys
            ).first()
        ):
            raise keyed.DuplicateKeyError(
                f"{self._published.root} would hold a key more than once: {duplicate}"
            )
        staged.mark_all(
            f"{_EMPTIED_MARKER}/{name}"
            for name in set(emptied).difference(staged.names())
        )
        if batch:
            staged.mark(self._receipt(batch))
        staged.mark(_READY)
        self._publish(write_id)

    def _publish(self, write_id: str) -> None:
        staged = self._staged.inside(write_id)
        superseded = self._published.inside(f"_superseded/{write_id}")
        staged_dirs = {*staged.names("*=*"), *staged.names("_stream-*")}

        def swap_dir(name: str) -> None:
            if self._published.exists(name):
                self._published.hand_over(name, superseded)
            if name in staged_dirs:
                staged.hand_over(name, self._published)

        run_concurrently(
            swap_dir, staged_dirs.union(staged.inside(_EMPTIED_MARKER).names())
        )
        self._staged.hand_over(write_id, superseded.inside("_markers"))

    def _check_layout(self, folder: Folder) -> None:
        partition_col = self._layout.column
        if folder.count("*=*") != folder.count(f"{partition_col}=*"):
            raise ValueError(
                f"{folder.root} isn't filed by {partition_col}. Open it with its own layout, or rebuild it."
            )

    def _load(self, folder: Folder) -> DataFrame:
        self._check_layout(folder)
        partition_col = self._layout.column
        fields = [field for field in self.spec.schema if field.name != partition_col]
        return restore_empty_partition_values(
            folder.read(
                "parquet",
                StructType([*fields, StructField(partition_col, StringType())]),
            ),
            partition_col,
        )

    def _write(self, rows: DataFrame, folder: Folder, gather: bool) -> None:
        """Write ``rows`` as partitioned Parquet to a new directory, with each file sorted by key."""
        partition_col = self._layout.column
        partitioned = self._filed(rows)
        if self._layout.bounded:
            partitioned = ensure_partitioned_by(partitioned, partition_col)
        elif gather:
            partitioned = partitioned.hint("rebalance", partition_col)
        sorted_rows = partitioned.sortWithinPartitions(
            partition_col, *(key for key in self.spec.keys if key != partition_col)
        )
        if self._layout.bounded and folder.mounted_path():
            folder.write_small_files(
                sorted_rows,
                [partition_col],
                f".{self._codec}.parquet",
                partial(_write_small_file, self._codec),
            )
        else:
            folder.write(
                sorted_rows,
                "parquet",
                [partition_col],
                keep_others=True,
                compression=self._codec,
            )
