"""Recursive smoothing over each ticker's history, which can't be expressed with a window frame."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import row_number

from barmill.operators.bars import ticker_window
from barmill.schemas import BAR_KEY

SeriesFunction = Callable[[np.ndarray, np.ndarray], Mapping[str, np.ndarray]]


def apply_recurrence(
    values: np.ndarray,
    age: np.ndarray,
    step: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Apply ``state = step(previous state, value, age)`` over concatenated ticker histories.

    ``age`` is the zero-based bar index within each history, and the initial state is the first value. Steps are
    vectorized across histories, so the loop runs once per bar of the longest history, not once per row.
    """
    states = values.copy()
    indices_by_age = np.split(
        np.argsort(age, kind="stable"), np.cumsum(np.bincount(age))[:-1]
    )
    for bar_index, indices in enumerate(indices_by_age[1:], start=1):
        states[indices] = step(states[indices - 1], values[indices], bar_index)
    return states


def _chunk_by_history(
    batches: Iterable[pa.RecordBatch], rows_per_chunk: int
) -> Iterator[pa.Table]:
    """Regroup sorted batches into chunks without splitting a ticker's history."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        history_starts = np.flatnonzero(batch["age"].to_numpy() == 0)
        if buffered_rows >= rows_per_chunk and len(history_starts):
            yield pa.Table.from_batches([*buffer, batch.slice(0, history_starts[0])])
            buffer = []
            buffered_rows = 0
            batch = batch.slice(history_starts[0])
        buffer.append(batch)
        buffered_rows += len(batch)
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def map_closes(
    bars: DataFrame,
    series_fn: SeriesFunction,
    output_columns: Sequence[str],
    rows_per_chunk: int = 200_000,
) -> DataFrame:
    """Apply ``series_fn(closes, age)`` and return ``ticker``, ``date`` and its ``output_columns``.

    Outputs are doubles, with NaN converted to null. Each call processes many complete ticker histories, because
    the overhead of one call per ticker would exceed the computation itself.
    """

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_by_history(batches, rows_per_chunk):
            series = series_fn(chunk["close"].to_numpy(), chunk["age"].to_numpy())
            result = chunk.select(BAR_KEY)
            for name in output_columns:
                result = result.append_column(
                    name, pa.array(series[name], from_pandas=True)
                )
            yield from result.to_batches()

    indexed_bars = bars.select(
        *BAR_KEY, "close", (row_number().over(ticker_window()) - 1).alias("age")
    )
    schema = ", ".join(
        ["ticker string", "date date", *(f"{name} double" for name in output_columns)]
    )
    return indexed_bars.sortWithinPartitions(*BAR_KEY).mapInArrow(map_batches, schema)
