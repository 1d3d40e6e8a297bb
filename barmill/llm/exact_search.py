"""Exact top-k search with coarse-to-fine pruning on segment means and standard deviations (Hwang et al. 2012).

When two vectors are split into the same segments, their squared distance over a segment of n components is at least
``n * ((mean1 - mean2)**2 + (std1 - std2)**2)``, and shorter segments give a tighter bound. Given the vectors' norms, a
lower bound on the distance also gives an upper bound on the inner product. A candidate is pruned as soon as its bound
is worse than k exact scores, and only the candidates remaining after the finest level go on to final scoring.

Every query block is cogrouped with every candidate block, and each block pair yields up to k rows per query.
"""

from collections.abc import Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)
from pyspark.sql.types import IntegralType

from barmill.operators.skew import repartition_for_fan_out

Metric = Literal["inner_product", "euclidean"]

# Bounds are doubles, relaxed by this fraction of the squared norms, which far exceeds their rounding error.
_BOUND_TOLERANCE = 1e-9
# At each level, the _PROBES * k candidates with the best bounds are scored exactly to raise the pruning threshold.
_PROBES = 4


def segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Compute the mean and standard deviation of each segment.

    Values are scaled so that the distance between two output rows is a lower bound on that between their vectors.
    """
    starts = np.arange(0, vectors.shape[1], segment_length)
    sizes = np.diff(starts, append=vectors.shape[1])
    means = np.add.reduceat(vectors, starts, axis=1, dtype=np.float64) / sizes
    sum_squares = np.add.reduceat(
        (vectors - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1
    )
    return np.hstack([means * np.sqrt(sizes), np.sqrt(sum_squares)])


class Block:
    """Equal-length vectors with their ids, squared norms and per-level segment statistics."""

    def __init__(self, rows: pa.Table, segment_lengths: Sequence[int]):
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = (
            rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        )
        self.norms = (self.vectors**2).sum(axis=1)
        self.levels = [
            segment_statistics(self.vectors, length) for length in segment_lengths
        ]

    def merits(self, rows: np.ndarray, query: np.ndarray, metric: Metric) -> np.ndarray:
        """Compute exact inner products or negated squared distances, so that higher is always better."""
        vectors = self.vectors[rows]
        return (
            vectors * query if metric == "inner_product" else -((vectors - query) ** 2)
        ).sum(axis=1)

    def survivors(
        self, rows: np.ndarray, queries: "Block", query_idx: int, k: int, metric: Metric
    ) -> np.ndarray:
        """Return the subset of ``rows`` that may still be in the query's top ``k`` after pruning at each level."""
        threshold = -np.inf
        for stats, query_stats in zip(self.levels, queries.levels):
            if len(rows) <= _PROBES * k:
                break
            norms = self.norms[rows] + queries.norms[query_idx]
            # Multiplying all rows is cheaper than gathering a large fraction of them.
            full_scan = 4 * len(rows) > len(stats)
            products = (
                (stats @ query_stats[query_idx])[rows]
                if full_scan
                else stats[rows] @ query_stats[query_idx]
            )
            min_distances = norms * (1 - _BOUND_TOLERANCE) - 2 * products
            upper_bounds = (
                (norms - min_distances) / 2
                if metric == "inner_product"
                else -min_distances
            )
            probe_rows = rows[
                np.argpartition(upper_bounds, -_PROBES * k)[-_PROBES * k :]
            ]
            threshold = max(
                threshold,
                np.sort(self.merits(probe_rows, queries.vectors[query_idx], metric))[
                    -k
                ],
            )
            rows = rows[upper_bounds >= threshold]
        return rows


def _filter_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    """Keep rows with a non-null id and a vector whose scores cannot overflow.

    The norm check also rejects vectors with a null or NaN component.
    """
    typed_df = df.select(
        col("vec_id").cast("long"), col("vector").cast(f"array<{element_type}>")
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return typed_df.filter(
        isnotnull("vec_id")
        & (squared_norm < (2.0**60 if element_type == "long" else 1e300))
    )


def _group_by_block_pair(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_col: str,
    num_other_blocks: int,
) -> GroupedData:
    """Hash each vector to a block, replicate it for each block of the other side, and group by pair and dimension."""
    block_cols = {
        block_col: pmod(F.hash("vec_id"), lit(num_blocks)),
        other_col: explode(sequence(lit(0), lit(num_other_blocks - 1))),
        "dimensions": size("vector"),
    }
    group_keys = ("query_block", "candidate_block", "dimensions")
    return repartition_for_fan_out(df.withColumns(block_cols), *group_keys).groupBy(
        *group_keys
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric = "inner_product",
    skip_own_id: bool = False,
    segment_lengths: Sequence[int] = (16, 4, 2),
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` best candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``vector`` columns. The score is the inner product (highest first) or the squared
    Euclidean distance (lowest first). It is an exact long if both inputs hold integer vectors, and a double otherwise.
    Ties are broken by the smaller id.

    Only vectors of equal length are compared, and empty vectors score 0. A row is dropped if its id or vector is null,
    a component is null or not finite, or its scores could overflow. Duplicate candidates are ranked separately, and
    queries with the same id share one ranking. The result is empty if either input is. Other columns are ignored.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ValueError(
            "k must be at least 1, and the metric 'inner_product' or 'euclidean'."
        )
    element_types = [
        df.select("vector").schema[0].dataType.elementType
        for df in (queries, candidates)
    ]
    is_int = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    dtype = "long" if is_int else "double"
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "merit": pa.int64() if is_int else pa.float64(),
        }
    )

    def search_block_pair(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        if not len(query_rows) or not len(candidate_rows):
            return schema.empty_table()
        query_block = Block(query_rows, segment_lengths)
        candidate_block = Block(candidate_rows, segment_lengths)
        results = []
        for query_idx, query_id in enumerate(query_block.ids):
            rows = np.flatnonzero((candidate_block.ids != query_id) | (not skip_own_id))
            rows = candidate_block.survivors(rows, query_block, query_idx, k, metric)
            ids = candidate_block.ids[rows]
            scores = candidate_block.merits(
                rows, query_block.vectors[query_idx], metric
            )
            top_with_ties = (
                np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                if len(rows) > k
                else slice(None)
            )
            ids = ids[top_with_ties]
            scores = scores[top_with_ties]
            top_indices = np.lexsort((ids, -scores))[:k]
            results.append(
                (
                    np.full(len(top_indices), query_id),
                    ids[top_indices],
                    scores[top_indices],
                )
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)], schema=schema
        )

    num_query_blocks, num_candidate_blocks = (
        df.count() // block_rows + 1 for df in (queries, candidates)
    )
    queries, candidates = _filter_valid_vectors(
        queries, dtype
    ).distinct(), _filter_valid_vectors(candidates, dtype)
    query_groups = _group_by_block_pair(
        queries,
        "query_block",
        num_query_blocks,
        "candidate_block",
        num_candidate_blocks,
    )
    candidate_groups = _group_by_block_pair(
        candidates,
        "candidate_block",
        num_candidate_blocks,
        "query_block",
        num_query_blocks,
    )
    scored_df = query_groups.cogroup(candidate_groups).applyInArrow(
        search_block_pair, f"query_id long, vec_id long, merit {dtype}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("merit"), "vec_id")
    )
    score = col("merit") if metric == "inner_product" else F.abs("merit")
    return scored_df.select(
        "query_id", rank.alias("rank"), "vec_id", score.alias("score")
    ).filter(col("rank") <= k)
