"""Helpers for converting between Arrow columns and NumPy matrices within a task, and summing results across tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_BATCH_ROWS = 1024


def flat(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list column into a 1-D NumPy array."""
    return pc.list_flatten(list_array).to_numpy()


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    return flat(list_array).reshape(len(list_array), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of bounded size, so matrix products with thousands of centres stay small."""
    for batch in batches:
        yield from (
            batch.slice(start, _MAX_BATCH_ROWS)
            for start in range(0, len(batch), _MAX_BATCH_ROWS)
        )


def top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores. NaN is ignored; ties go to the first column."""
    if not scores.size:
        return np.nonzero(scores)
    remaining = np.where(np.isnan(scores), -np.inf, scores)
    row_indices, col_indices = [], []
    for _ in range(k):
        best_cols = remaining.argmax(axis=1)
        valid_rows = np.flatnonzero(
            remaining[np.arange(len(best_cols)), best_cols] > -np.inf
        )
        remaining[valid_rows, best_cols[valid_rows]] = -np.inf
        row_indices.append(valid_rows)
        col_indices.append(best_cols[valid_rows])
    return np.concatenate(row_indices), np.concatenate(col_indices)


def sum_over_batches(
    df: DataFrame,
    column: str,
    statistic: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``statistic(matrix)``, an array of fixed ``shape``, over all batches of an array column.

    Each task computes a partial sum and Spark aggregates them, so only the total is collected to the driver.
    """

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (statistic(to_matrix(batch[column])) for batch in split_batches(batches)),
            np.zeros(shape),
        )
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"place": nonzero_indices, "value": total.ravel()[nonzero_indices]}
        )

    partial_sums_df = df.select(column).mapInArrow(
        sum_partition, "place bigint, value double"
    )
    sums = partial_sums_df.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(shape)
    result.flat[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return result
