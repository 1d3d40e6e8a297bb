"""Exact nearest-neighbour search across all tickers using an inverted file (IVF) index.

At any data size, n profiles are indexed into about sqrt(n) k-means cells. Each query profile (seeker) probes its
top-ranked cells first, then every other cell that could contain a better match given its centre and radius.
Profiles are compared in blocks of bounded size, so tasks stay small regardless of how many cells a query probes.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_overlap, col

from barmill.session import materialize, preferring
from barmill.similarity.k_means import assign_to_centres, fit_centres, nearest_centre
from barmill.similarity.matrices import (
    top_k_per_row,
    split_batches,
    to_lists,
    to_matrix,
)
from barmill.similarity.profiles import Profiles
from barmill.similarity.sector_peers import NUM_PEERS, rank_peers

SEARCHED_CELLS = 12
BLOCK_SIZE = 2048

_MEMBER_BLOCKS_PER_TASK = 16
_ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"

# Margin added to every cell radius, in radians. It far exceeds the floating-point error in an angle.
_ROUNDING_TOLERANCE = 1e-5

_INDEXED_PROFILE_SCHEMA = (
    "ticker string, profile array<double>, cells array<int>, own_cell int"
)
_CANDIDATE_SCHEMA = "ticker string, peer string, correlation double"

# Takes query profiles and cell IDs, and returns a boolean mask of the cells that each query should probe.
_CellSelector = Callable[[pa.Table, np.ndarray], np.ndarray]


def _top_k_matches(
    seekers: pa.Table, members: pa.Table, cell_selector: _CellSelector, k: int
) -> pa.Table:
    """Return each query's ``k`` most correlated members of its selected cells, excluding self-matches."""
    members = members.sort_by("ticker")
    cells, member_cell_indices = np.unique(members["own_cell"], return_inverse=True)
    probe_mask = cell_selector(seekers, cells)
    seekers = seekers.filter(probe_mask.any(axis=1))
    probe_mask = probe_mask[probe_mask.any(axis=1)]
    if len(seekers):
        correlation = np.clip(
            to_matrix(seekers["profile"]) @ to_matrix(members["profile"]).T, -1, 1
        )
        np.putmask(correlation, (~probe_mask).take(member_cell_indices, axis=1), np.nan)
        self_indices = (
            pc.index_in(seekers["ticker"], members["ticker"]).fill_null(-1).to_numpy()
        )
        correlation[self_indices >= 0, self_indices[self_indices >= 0]] = np.nan
    else:
        correlation = np.empty((0, 0))
    row_indices, col_indices = top_k_per_row(correlation, k)
    return pa.table(
        {
            "ticker": seekers["ticker"].take(row_indices),
            "peer": members["ticker"].take(col_indices),
            "correlation": correlation[row_indices, col_indices],
        }
    )


def _cell_probe_order(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Rank the cells for each profile: its own first, then by descending mean correlation with their members."""
    scores = matrix @ centres.T
    scores[np.arange(len(matrix)), nearest_centre(matrix, centres)] = np.inf
    return np.argsort(-scores, axis=1, kind="stable").astype(np.int32)


def _angles(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the angle between each profile and each centre. A zero centre is treated as orthogonal to all profiles."""
    norms = np.linalg.norm(centres, axis=1)
    return np.arccos(np.clip(matrix @ centres.T / np.where(norms > 0, norms, 1), -1, 1))


def _with_cells(profiles: Profiles, centres: np.ndarray, num_probes: int) -> DataFrame:
    """Add each profile's top ``num_probes`` ``cells``, its ``own_cell``, and its ``angle`` to that cell's centre."""

    def add_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            matrix = to_matrix(batch["profile"])
            cells = _cell_probe_order(matrix, centres)[:, :num_probes]
            angle = _angles(matrix, centres)[np.arange(len(batch)), cells[:, 0]]
            columns = [
                *batch.columns,
                to_lists(cells),
                pa.array(cells[:, 0]),
                pa.array(angle),
            ]
            yield pa.record_batch(
                columns, [*batch.schema.names, "cells", "own_cell", "angle"]
            )

    return profiles.rows.mapInArrow(
        add_cells, f"{_INDEXED_PROFILE_SCHEMA}, angle double"
    )


def _initial_cell_mask(seekers: pa.Table, cells: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ``cells`` that each query probes in the first pass."""
    return (to_matrix(seekers["cells"])[:, :, None] == cells).any(axis=1)


def _remaining_cell_selector(
    indexed_df: DataFrame, centres: np.ndarray
) -> _CellSelector:
    """Build a selector for unprobed cells in which a member could reach the query's correlation threshold (``floor``).

    A cell's radius is the maximum angle between its centre and a member. By the triangle inequality, the angle from a
    query to any member is at least the query's angle to the centre minus that radius.
    """
    radii = np.full(len(centres), -np.inf)
    for cell, radius in indexed_df.groupBy("own_cell").max("angle").collect():
        radii[cell] = radius + _ROUNDING_TOLERANCE

    def select_cells(seekers: pa.Table, cells: np.ndarray) -> np.ndarray:
        lower_bounds = (
            _angles(to_matrix(seekers["profile"]), centres[cells]) - radii[cells]
        )
        return (
            lower_bounds <= np.arccos(seekers["floor"].to_numpy())[:, None]
        ) & ~_initial_cell_mask(seekers, cells)

    return select_cells


def _build_blocks(
    df: DataFrame,
    get_cells: Callable[[pa.Table], np.ndarray],
    block_size: int,
    num_partitions: int,
) -> DataFrame:
    """Sort profiles by cell and serialize them into one row per ``block``, with its ``cells`` from ``get_cells``."""

    def serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for row_indices in np.array_split(
                np.arange(len(batch)), math.ceil(len(batch) / block_size)
            ):
                block = pa.table(batch.take(row_indices))
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, block.schema) as writer:
                    writer.write_table(block)
                cells = to_lists(get_cells(block).astype(np.int32)[None])
                yield pa.record_batch(
                    {"cells": cells, "block": [sink.getvalue().to_pybytes()]}
                )

    sorted_df = df.repartitionByRange(
        num_partitions, "own_cell", "ticker"
    ).sortWithinPartitions("own_cell", "ticker")
    return materialize(
        sorted_df.mapInArrow(serialize_blocks, "cells array<int>, block binary")
    )


def _search_blocks(
    seekers: DataFrame, members: DataFrame, cell_selector: _CellSelector, k: int
) -> DataFrame:
    """Find, rank and materialize each query's top ``k`` matches in its selected cells.

    Tasks read both sides' blocks directly from their checkpoints, which avoids shuffling profiles for each probed cell.
    """

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.columns):
                query_block, member_block = (
                    pa.ipc.open_stream(block.as_py()).read_all() for block in pair
                )
                yield from _top_k_matches(
                    query_block, member_block, cell_selector, k
                ).to_batches()

    pairs_df = seekers.toDF("wanted", "seekers").crossJoin(
        members.hint("shuffle_replicate_nl")
    )
    overlapping_pairs_df = pairs_df.filter(arrays_overlap("wanted", "cells")).select(
        "seekers", "block"
    )
    with preferring(seekers.sparkSession, _ROWS_PER_BATCH, 1):
        return materialize(
            rank_peers(overlapping_pairs_df.mapInArrow(search, _CANDIDATE_SCHEMA), k)
        )


def find_similar_funds(
    profiles: Profiles,
    k: int = NUM_PEERS,
    searched_cells: int = SEARCHED_CELLS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find each ticker's ``k`` most correlated peers across the whole market.

    ``searched_cells`` is the number of cells probed in the first pass. It affects performance, not the correlations found.
    """
    # Every k-means task emits partial sums for all cells, so a partition should hold far more profiles than cells.
    num_partitions = profiles.count // (block_size * _MEMBER_BLOCKS_PER_TASK) + 1
    parallelism = profiles.rows.sparkSession.sparkContext.defaultParallelism
    profiles = replace(
        profiles, rows=profiles.rows.coalesce(max(num_partitions, parallelism))
    )
    centres, sizes = np.zeros((1, profiles.width)), []
    if profiles.count:
        num_cells = math.ceil(math.sqrt(profiles.count))
        centres, _, sizes = assign_to_centres(
            profiles.rows, fit_centres(profiles.rows, num_cells, profiles.width)
        )
    # Probe enough cells that even the smallest ones together contain k peers plus the query itself.
    num_probes = max(
        searched_cells, int(np.searchsorted(np.cumsum(np.sort(sizes)), k + 1)) + 1
    )
    indexed_df = materialize(_with_cells(profiles, centres, num_probes))
    member_blocks_df = _build_blocks(
        indexed_df,
        lambda block: np.unique(block["own_cell"]),
        block_size,
        num_partitions,
    )

    def search(queries_df: DataFrame, cell_selector: _CellSelector) -> DataFrame:
        def get_probed_cells(block: pa.Table) -> np.ndarray:
            return np.flatnonzero(
                cell_selector(block, np.arange(len(centres))).any(axis=0)
            )

        query_blocks_df = _build_blocks(
            queries_df, get_probed_cells, block_size, profiles.count // block_size + 1
        )
        return _search_blocks(query_blocks_df, member_blocks_df, cell_selector, k)

    first_pass_df = search(indexed_df, _initial_cell_mask)
    thresholds_df = first_pass_df.filter(col("position") == k).select(
        "ticker", col("correlation").alias("floor")
    )
    second_pass_df = search(
        indexed_df.join(thresholds_df, "ticker", "left").fillna({"floor": -1.0}),
        _remaining_cell_selector(indexed_df, centres),
    )
    candidates_df = first_pass_df.unionByName(second_pass_df).drop("position")
    return rank_peers(candidates_df, k).select(
        "ticker", "position", "peer", "correlation"
    )
