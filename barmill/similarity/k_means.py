"""K-means on return profiles, with each pass as one job of matrix products.

MLlib's k-means fails when fewer rows differ than there are clusters, as in a small universe or among many
copies, and its seeds depend on how the rows are partitioned.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit, log, pmod, xxhash64

from barmill.similarity.matrices import split_batches, sum_over_batches, to_matrix

# Seeding draws this many candidates per centre in each of its passes, and tries this many for each centre.
_SEEDING_PASSES = 2
_OVERSAMPLING_FACTOR = 4
_TRIALS = 16

# Profiles closer than this squared distance count as equal.
_MIN_SEED_DISTANCE = 1e-12

# The passes end when they move the average profile's centre by less than this squared distance.
_CONVERGENCE_TOLERANCE = 1e-3


class Clusters(NamedTuple):
    """The ``centres`` that are nearest to any profile, and the ``means`` and ``sizes`` of their profiles."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray


def squared_distances(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances from rows of unit length to the centres."""
    return 1 - 2 * matrix @ centres.T + (centres**2).sum(axis=1)


def nearest_centre(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of the centre that is nearest to each profile."""
    return squared_distances(matrix, centres).argmin(axis=1)


def assign_to_centres(rows: DataFrame, centres: np.ndarray) -> Clusters:
    """Assign every profile to its nearest centre, in one pass."""

    def sums_and_sizes(matrix: np.ndarray) -> np.ndarray:
        totals = np.zeros(shape)
        np.add.at(
            totals,
            nearest_centre(matrix, centres),
            np.column_stack([matrix, np.ones(len(matrix))]),
        )
        return totals

    shape = (len(centres), centres.shape[1] + 1)
    totals = sum_over_batches(rows, "profile", sums_and_sizes, shape)
    used = totals[:, -1] > 0
    return Clusters(
        centres[used], totals[used, :-1] / totals[used, -1:], totals[used, -1]
    )


def _sample_by_distance(rows: DataFrame, chosen: np.ndarray, count: int) -> np.ndarray:
    """``count`` of all profiles, drawn with odds in proportion to their squared distance from the ``chosen`` ones.

    Chance is a hash of the ticker, so the draw doesn't depend on how the rows are partitioned.
    """

    def add_priority(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            gap = squared_distances(to_matrix(batch["profile"]), chosen).min(axis=1)
            yield batch.append_column(
                "priority", pa.array(gap / batch["wait"].to_numpy())
            )

    uniform = (pmod(xxhash64("ticker", lit(len(chosen))), lit(2**40)) + 0.5) / 2**40
    waiting = rows.select("profile", (-log(uniform)).alias("wait"))
    ranked = waiting.mapInArrow(
        add_priority, "profile array<double>, wait double, priority double"
    )
    return np.array(
        [row.profile for row in ranked.orderBy(desc("priority")).take(count)]
    )


def _init_centres(rows: DataFrame, count: int, width: int) -> np.ndarray:
    """Up to ``count`` different profiles that lie well spread, by scalable k-means++ (Bahmani et al. 2012).

    Every pass draws candidates from all rows. Each candidate then weighs as much as the rows that are nearest to it.
    """
    drawn = np.zeros((1, width))
    for _ in range(_SEEDING_PASSES):
        drawn = np.vstack(
            [drawn, _sample_by_distance(rows, drawn, _OVERSAMPLING_FACTOR * count)]
        )
    candidates, _, weights = assign_to_centres(rows, np.unique(drawn[1:], axis=0))
    chance = np.random.default_rng(0)
    nearest = np.full(len(candidates), 4.0)
    chosen = []
    while (
        len(chosen) < count
        and (odds := weights * nearest * (nearest > _MIN_SEED_DISTANCE)).any()
    ):
        trials = chance.choice(len(candidates), _TRIALS, p=odds / odds.sum())
        after = np.minimum(squared_distances(candidates[trials], candidates), nearest)
        best = (after @ weights).argmin()
        chosen.append(trials[best])
        nearest = after[best]
    return candidates[chosen]


def fit_centres(rows: DataFrame, count: int, width: int) -> np.ndarray:
    """Up to ``count`` centres for the profiles of ``rows``, which aren't empty; fewer if fewer profiles differ.

    The passes go on until the centres settle. Each lowers the mean distance by what it moves them, so they must.
    """
    centres = _init_centres(rows, count, width)
    moved = math.inf
    while moved >= _CONVERGENCE_TOLERANCE:
        before, centres, sizes = assign_to_centres(rows, centres)
        moved = np.average(((centres - before) ** 2).sum(axis=1), weights=sizes)
    return centres
