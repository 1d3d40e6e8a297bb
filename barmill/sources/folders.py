"""Folder reads, writes and marker files on any Hadoop-compatible file system.

Tables here can have very many small partitions, so cost depends on partition count rather than data size.
Spark's defaults assume the opposite, so a few of them are overridden during reads and writes.
"""

import copy
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from barmill.session import preferring
from barmill.sources import small_files

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_MIN_PARTITION_SIZE_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_IGNORE_SINK_METADATA_SETTING = "spark.sql.streaming.fileStreamSink.ignoreMetadata"

# On a mounted file system, Hadoop writes a checksum file next to every file, doubling the file count.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# The fixed schema of Spark's binaryFile data source.
_FILE_COLUMNS = "path string, modificationTime timestamp, length long, content binary"

_MIN_LISTING_TASKS = 32
_FILE_THREADS = 8


def run_concurrently(operation: Callable[[str], None], names: Iterable[str]) -> None:
    """Run ``operation`` on each file in a thread pool, since every call is a round trip to the file system."""
    with ThreadPoolExecutor(_FILE_THREADS) as pool:
        list(pool.map(operation, names))


class Folder:
    """A folder identified by a path or URI. File system settings and credentials come from the session."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._spark = spark

    def path(self, name: str) -> str:
        """Return the full path of ``name`` within the folder."""
        return f"{self.root}/{name}"

    def inside(self, name: str) -> "Folder":
        """Return the subfolder ``name``, reusing this folder's file system connection if one is open."""
        subfolder = copy.copy(self)
        subfolder.root = self.path(name)
        return subfolder

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or ``name`` within it, exists."""
        return self._files.exists(self._path_class(self.path(name)))

    def mounted_path(self) -> str | None:
        """Return the folder's local path, or ``None`` if it is only accessible through Hadoop."""
        if not self._file_options or self._files.getUri().getScheme() != "file":
            return None
        return self._files.makeQualified(self._path_class(self.root)).toUri().getPath()

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths that match ``pattern``."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted base names of the entries that match ``pattern``."""
        return sorted(path.rpartition("/")[2] for path in self.glob(pattern))

    def count(self, pattern: str) -> int:
        """Count the entries that match ``pattern``."""
        return len(self._matches(pattern))

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._files.create(self._path_class(self.path(name))).close()

    def mark_all(self, names: Iterable[str]) -> None:
        """Create marker files concurrently."""
        run_concurrently(self.mark, names)

    def hand_over(self, name: str, target: "Folder") -> None:
        """Move the subfolder ``name`` into ``target``, which must be on the same file system."""
        self._files.mkdirs(self._path_class(target.root))
        if not self._files.rename(
            self._path_class(self.path(name)), self._path_class(target.path(name))
        ):
            raise OSError(f"Could not move {self.path(name)} to {target.root}.")

    def read(
        self,
        file_format: str,
        schema: StructType,
        subfolders: Sequence[str] = ("",),
        **options,
    ) -> DataFrame:
        """Read the given subfolders or globs, or all by default. The result is empty if the folder doesn't exist."""
        if not subfolders or not self.exists():
            return empty_dataframe(self._spark, schema)
        paths = [self.path(name) for name in subfolders]
        num_tasks = max(self._spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS)
        with preferring(self._spark, _LISTING_PARALLELISM_SETTING, num_tasks):
            return self._spark.read.load(
                paths, file_format, schema, basePath=self.root, **options
            )

    def read_matching(
        self, file_format: str, schema: StructType, pattern: str, **options
    ) -> DataFrame:
        """Read the subfolders that match ``pattern``. The result is empty if none match."""
        try:
            # Otherwise Spark treats the glob as a streaming sink directory and logs a stack trace.
            with preferring(self._spark, _IGNORE_SINK_METADATA_SETTING, "true"):
                return self.read(file_format, schema, [pattern], **options)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return empty_dataframe(self._spark, schema)

    def list_files(self, partition_fields: Sequence[StructField]) -> DataFrame:
        """Return one row of partition values per file. Executors list the files without opening them."""
        files = self.read(
            "binaryFile",
            StructType([*StructType.fromDDL(_FILE_COLUMNS), *partition_fields]),
        )
        return files.select(*(field.name for field in partition_fields))

    def write(
        self,
        rows: DataFrame,
        file_format: str,
        partition_columns: Sequence[str],
        *,
        keep_others: bool,
        **options,
    ) -> None:
        """Overwrite the partitions present in ``rows``. Other partitions are dropped unless ``keep_others`` is set."""
        # Dynamic partition overwrite swaps partitions one at a time, which is unnecessary on the initial load.
        mode = "append" if keep_others and not self.exists() else "overwrite"
        overwrite_mode = "dynamic" if keep_others else "static"
        writer = rows.write.options(
            partitionOverwriteMode=overwrite_mode, **self._file_options, **options
        )
        spark = rows.sparkSession
        # A partitioned write sorts each task's input first, which takes several times its on-disk size.
        with preferring(spark, _MIN_PARTITION_SIZE_SETTING, "1k"), preferring(
            spark, _MAX_PARTITION_BYTES_SETTING, "64m"
        ):
            writer.save(self.root, file_format, mode, list(partition_columns))

    def write_small_files(
        self,
        rows: DataFrame,
        partition_columns: Sequence[str],
        suffix: str,
        write_file: small_files.FileWriter,
    ) -> None:
        """Overwrite each partition present in ``rows`` with a single file.

        The folder must be mounted, and each partition's rows must be contiguous.
        """
        with preferring(rows.sparkSession, _MIN_PARTITION_SIZE_SETTING, "1k"):
            small_files.write(
                rows, self.mounted_path(), list(partition_columns), suffix, write_file
            )

    def _matches(self, pattern: str) -> Sequence:
        return self._files.globStatus(self._path_class(self.path(pattern))) or ()

    @cached_property
    def _path_class(self):
        return self._spark._jvm.org.apache.hadoop.fs.Path

    @cached_property
    def _file_options(self) -> dict[str, str]:
        return (
            {}
            if self._spark._jsc.hadoopConfiguration().get("fs.file.impl")
            else _NO_CHECKSUM_FILES
        )

    @cached_property
    def _files(self):
        hadoop_conf = self._spark._jvm.org.apache.hadoop.conf.Configuration(
            self._spark._jsc.hadoopConfiguration()
        )
        for name, value in self._file_options.items():
            hadoop_conf.set(name, value)
        return self._path_class(self.root).getFileSystem(hadoop_conf)


def restore_empty_partition_values(rows: DataFrame, partition_column: str) -> DataFrame:
    """Restore empty strings in a partition column, which Spark reads back as null."""
    return rows.fillna({partition_column: ""})


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).filter("false")
