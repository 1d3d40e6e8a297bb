"""Read and write large numbers of small files on a mounted file system, directly from Spark tasks.

On such file systems, Hadoop may spawn a process to set permissions on every file and directory, and Spark lists and
commits all files centrally. This overhead dominates for files with only a few rows. File and directory names follow
Spark's conventions, so Spark and this module can read each other's output.
"""

import math
import os
import re
import shutil
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, substring_index
from pyspark.sql.types import StructType

# Spark's placeholder for an empty partition value, and the characters it escapes in partition paths.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

_HIDDEN_PREFIXES = ("_", ".")
_MIN_FOLDERS_PER_TASK = 100
_MAX_FOLDERS_PER_TASK = 2_000

FileWriter = Callable[[str, Iterable[pa.RecordBatch]], None]
FilesReader = Callable[[Iterable[tuple[str, str]]], Iterator[pa.RecordBatch]]


def parse_partition_value(folder_name: str) -> str:
    """Parse the partition value from a ``column=value`` directory name."""
    return unquote(folder_name.partition("=")[2]).replace(_HIVE_DEFAULT_PARTITION, "")


def generate_write_id() -> str:
    """Generate a unique write ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _partition_folder_name(column: str, value: str) -> str:
    return f"{column}={_ESCAPE_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', value) or _HIVE_DEFAULT_PARTITION}"


def _split_by_partition(
    batches: Iterable[pa.RecordBatch], columns: list[str]
) -> Iterator[tuple[tuple[str, ...], pa.RecordBatch]]:
    """Split batches wherever ``columns`` change, yielding each slice's partition values and remaining columns."""
    for batch in filter(len, batches):
        change_indices = (
            pc.indices_nonzero(pc.not_equal(batch[name][1:], batch[name][:-1]))
            for name in columns
        )
        starts = sorted(
            {
                0,
                *(
                    index + 1
                    for indices in change_indices
                    for index in indices.to_pylist()
                ),
            }
        )
        partition_values = zip(
            *(batch[name].take(starts).to_pylist() for name in columns)
        )
        data = batch.drop_columns(columns)
        for values, start, end in zip(
            partition_values, starts, [*starts[1:], len(batch)]
        ):
            yield values, data.slice(start, end - start)


def _move(source: str, target: str) -> None:
    os.makedirs(os.path.dirname(target), exist_ok=True)
    os.rename(source, target)


def write(
    rows: DataFrame,
    root: str,
    partition_cols: list[str],
    suffix: str,
    write_file: FileWriter,
) -> None:
    """Write one file per output partition in ``rows``, using ``write_file(path, batches)``.

    An output partition's rows must be contiguous within one Spark partition. Nothing is published until all files are
    staged. Replaced partitions are archived under ``_superseded`` rather than deleted; the others are unchanged.
    """
    write_id = generate_write_id()
    staging_root = f"{root}/_writing-{write_id}"

    def stage(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt_id, moves = uuid.uuid4().hex, []
        for values, slices in groupby(
            _split_by_partition(batches, partition_cols), itemgetter(0)
        ):
            staged_dir = f"{attempt_id}/{len(moves)}"
            os.makedirs(f"{staging_root}/{staged_dir}")
            write_file(
                f"{staging_root}/{staged_dir}/part-{write_id}{suffix}",
                map(itemgetter(1), slices),
            )
            moves.append(
                {
                    "staged": staged_dir,
                    "folder": "/".join(
                        map(_partition_folder_name, partition_cols, values)
                    ),
                }
            )
        if moves:
            yield pa.RecordBatch.from_pylist(moves)

    def publish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for staged_dir, partition_dir in zip(
                batch["staged"].to_pylist(), batch["folder"].to_pylist()
            ):
                source = f"{staging_root}/{staged_dir}"
                target = f"{root}/{partition_dir}"
                if os.path.exists(target):
                    if not os.path.exists(source):
                        # An earlier attempt of this task already published the partition.
                        continue
                    _move(
                        target,
                        f"{root}/_superseded/{write_id}/{staged_dir}/{partition_dir}",
                    )
                _move(source, target)
        yield from ()

    os.makedirs(staging_root)
    try:
        null_filled = rows.withColumns(
            {name: coalesce(name, lit("")) for name in partition_cols}
        )
        moves = null_filled.mapInArrow(stage, "staged string, folder string")
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        # The shuffle is a barrier: it waits for every task to stage its files and keeps one attempt's output per task.
        moves.repartition(parallelism, substring_index("folder", "/", 1)).mapInArrow(
            publish, moves.schema
        ).collect()
    finally:
        shutil.rmtree(staging_root, ignore_errors=True)


def _list_visible_files(
    folder: str, subfolders: Collection[str] | None
) -> Iterator[str]:
    """Recursively yield the non-hidden files in ``folder``. If ``subfolders`` is given, no others are scanned."""
    for entry in list(os.scandir(folder)):
        if entry.name.startswith(_HIDDEN_PREFIXES):
            continue
        if subfolders is None or entry.name in subfolders:
            yield from (
                _list_visible_files(entry.path, None)
                if entry.is_dir()
                else [entry.path]
            )
        elif subpaths := {
            name.partition("/")[2]
            for name in subfolders
            if name.startswith(f"{entry.name}/")
        }:
            yield from _list_visible_files(entry.path, subpaths)


def read(
    spark: SparkSession,
    root: str,
    column: str,
    schema: StructType,
    read_files: FilesReader,
    subfolders: Collection[str] | None = None,
) -> DataFrame:
    """Read the ``column=value`` partitions under ``root``, optionally limited to the given ``subfolders`` of each.

    Partitions are distributed across tasks, which list the files and pass (partition value, path) to ``read_files``.
    """
    partition_dirs = [
        name for name in os.listdir(root) if name.startswith(f"{column}=")
    ]
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        len(partition_dirs) // _MIN_FOLDERS_PER_TASK + 1,
    )
    num_tasks = max(parallelism, math.ceil(len(partition_dirs) / _MAX_FOLDERS_PER_TASK))

    def read_partitions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_dirs = (name for batch in batches for name in batch["name"].to_pylist())
        return read_files(
            (parse_partition_value(name), path)
            for name in task_dirs
            for path in _list_visible_files(f"{root}/{name}", subfolders)
        )

    partitions = spark.createDataFrame(
        pa.table({"name": pa.array(partition_dirs, pa.string())})
    )
    return partitions.repartition(num_tasks, "name").mapInArrow(read_partitions, schema)
