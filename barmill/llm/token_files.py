"""Find documents and their token counts in flat, unindexed token files by scanning for the separator.

A file contains only little-endian token ids, with each document terminated by a separator id. Files are split into
blocks that are read and scanned independently, so even a single large file can use the whole cluster. A prefix scan over
one summary row per block then gives each block the number of documents that ended before it and the last end offset.
"""

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    posexplode,
    sequence,
    size,
    when,
)

from barmill.llm.tables import settle
from barmill.operators.skew import repartition_for_fan_out


def list_token_files(
    spark: SparkSession, directory: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the ``path`` and byte ``length`` of matching files in ``directory`` without opening them."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(directory).select("path", "length")


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve an absolute path or Spark-formatted URI to an Arrow filesystem and a path within it."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe="/:@")
    )


def _document_ends(blocks: DataFrame, separator: int, id_bytes: int) -> DataFrame:
    """Return each block's exclusive document end offsets in the file, flagging an unterminated final document."""

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, end, file_tokens in zip(*batch.to_pydict().values()):
                fs, fs_path = resolve_filesystem(path)
                with fs.open_input_file(fs_path) as file:
                    data = file.read_at((end - start) * id_bytes, start * id_bytes)
                ids = np.frombuffer(data, f"<u{id_bytes}", count=end - start)
                ends = np.flatnonzero(ids == separator) + start + 1
                is_truncated = bool(end == file_tokens and ids[-1] != separator)
                ends = pa.array(
                    [np.append(ends, end) if is_truncated else ends],
                    pa.list_(pa.int64()),
                )
                yield pa.record_batch(
                    {
                        "path": [path],
                        "first": [start],
                        "ends": ends,
                        "cut_off": [is_truncated],
                    }
                )

    output_schema = "path string, first long, ends array<long>, cut_off boolean"
    return repartition_for_fan_out(blocks, "path", "first").mapInArrow(
        scan_blocks, output_schema
    )


def count_tokens(
    files: DataFrame, separator: int, id_bytes: int = 2, block_tokens: int = 1 << 22
) -> DataFrame:
    """Count tokens per document in ``files``, a ``path`` and ``length`` listing as returned by ``list_token_files``.

    Returns one row per document: ``path``, its zero-based ``number`` in the file, its ``start`` token offset,
    ``n_tokens`` excluding the separator, and ``terminated``, which is false for tokens after a file's last separator.

    Consecutive separators delimit an empty document, and a document may span any number of blocks. Trailing bytes that
    don't form a complete id are ignored. Empty files, rows with a null path or length, and empty input produce no rows.
    Duplicate paths are counted once. Other columns are ignored.
    """
    sizes = files.groupBy("path").agg(
        expr(f"max(length) DIV {id_bytes:d}").alias("file_tokens")
    )
    blocks = sizes.filter("path IS NOT NULL AND file_tokens > 0").withColumn(
        "first", explode(sequence(lit(0), col("file_tokens") - 1, lit(block_tokens)))
    )
    end = least(col("first") + block_tokens, "file_tokens").alias("end")
    scanned = _document_ends(
        blocks.select("path", "first", end, "file_tokens"), separator, id_bytes
    )
    scanned = settle(scanned, rows_per_task=500)

    summaries = scanned.selectExpr(
        "path",
        "first",
        "size(ends) AS documents",
        "try_element_at(ends, -1) AS last_end",
    )
    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_scan = summaries.select(
        "path",
        "first",
        coalesce(F.sum("documents").over(preceding_blocks), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last_end").over(preceding_blocks), lit(0)).alias("open_since"),
    )
    starts = F.slice(array_prepend("ends", col("open_since")), 1, size("ends")).alias(
        "starts"
    )
    spans = scanned.join(prefix_scan.hint("merge"), ["path", "first"]).select(
        "path",
        "documents_before",
        when(col("cut_off"), size("ends") - 1).alias("cut_off_place"),
        arrays_zip(starts, "ends").alias("spans"),
    )
    return spans.select("*", posexplode("spans").alias("place", "span")).selectExpr(
        "path",
        "documents_before + place AS number",
        "span.starts AS start",
        "span.ends - span.starts - IF(place <=> cut_off_place, 0, 1) AS n_tokens",
        "NOT place <=> cut_off_place AS terminated",
    )
