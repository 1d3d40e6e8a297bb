"""Exact pairwise correlations within each sector: top-k peers per fund, and co-movement groups.

Each pair of funds is compared on its overlapping dates, so an exact result cannot prune any pair. Pairs
are never materialized as rows, though. Each sector is split into blocks of several thousand funds, and each
block pair is processed in a single task. The task computes one tile at a time with a few matrix products, and
emits only the top-k peers or one edge per fund. Task size is therefore independent of sector size.
"""

from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    pmod,
    row_number,
    xxhash64,
)

from barmill.operators.bars import bar_returns
from barmill.operators.components import component_roots
from barmill.operators.filters import with_sector
from barmill.operators.skew import (
    broadcast_if_small,
    repartition_for_fan_out,
    with_group_size,
)
from barmill.session import materialize
from barmill.similarity.matrices import top_k_per_row, flat
from barmill.similarity.profiles import (
    MIN_RETURNS,
    series_to_matrix,
    collect_return_series,
)

NUM_PEERS = 5
COMOVEMENT_THRESHOLD = 0.95

# Each series is shuffled once per block in its sector, so blocks are as large as a task can hold.
BLOCK_SIZE = 8192
TILE_SIZE = 1024

# Below this ratio of variance to mean square, the one-pass formula suffers from catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-5


def _two_pass_correlations(series: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Correlate ``series`` with each row of ``others`` on their shared days; NaN if either is constant on them."""
    shared = ~np.isnan(series + others)
    x, y = (np.where(shared, side, np.nan) for side in (series, others))
    has_variance = (np.nanmax(x, axis=1) > np.nanmin(x, axis=1)) & (
        np.nanmax(y, axis=1) > np.nanmin(y, axis=1)
    )
    x, y = (side - np.nanmean(side, axis=1, keepdims=True) for side in (x, y))
    denominator = np.sqrt(np.nansum(x * x, axis=1) * np.nansum(y * y, axis=1))
    return np.nansum(x * y, axis=1) / np.where(has_variance, denominator, np.nan)


def shared_day_correlations(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise correlations and shared-day counts between the rows of ``left`` and ``right``.

    In the input, NaN is a missing return. In the output, it marks a pair with under 60 shared days or a
    constant series.
    """
    has_x, has_y = (1.0 - np.isnan(side) for side in (left, right))
    x, y = np.nan_to_num(left), np.nan_to_num(right)
    shared_days = has_x @ has_y.T
    count = np.where(shared_days >= MIN_RETURNS, shared_days, np.nan)
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    sum_sq_x = (x * x) @ has_y.T
    sum_sq_y = has_x @ (y * y).T
    sq_dev_x = sum_sq_x - sum_x**2 / count
    sq_dev_y = sum_sq_y - sum_y**2 / count
    has_variance = (sq_dev_x > 0) & (sq_dev_y > 0)
    correlation = (x @ y.T - sum_x * sum_y / count) / np.sqrt(
        np.where(has_variance, sq_dev_x * sq_dev_y, np.nan)
    )
    unstable = (sq_dev_x < sum_sq_x * _CANCELLATION_THRESHOLD) | (
        sq_dev_y < sum_sq_y * _CANCELLATION_THRESHOLD
    )
    for row in np.flatnonzero(unstable.any(axis=1)):
        correlation[row, unstable[row]] = _two_pass_correlations(
            left[row], right[unstable[row]]
        )
    return np.clip(correlation, -1, 1), shared_days


class _Tile:
    """A correlation submatrix for two row sets of ``series``, possibly the same. Funds are indexed in ticker order."""

    def __init__(self, series: pa.Table, left: np.ndarray, right: np.ndarray):
        row_indices = np.union1d(left, right)
        row_indices = row_indices[pc.sort_indices(series["ticker"].take(row_indices))]
        series = series.take(row_indices)
        self.tickers = series["ticker"]
        self.left, self.right = (
            np.flatnonzero(np.isin(row_indices, side)) for side in (left, right)
        )
        self.one_sided = np.array_equal(left, right)
        matrix = series_to_matrix(series, np.unique(flat(series["days"])), np.nan)
        self.correlation, self.days = shared_day_correlations(
            matrix[self.left], matrix[self.right]
        )
        if self.one_sided:
            self.correlation = np.triu(self.correlation) + np.triu(self.correlation).T
            np.fill_diagonal(self.correlation, np.nan)

    def best_peers(self, count: int) -> pa.Table:
        """Return each fund's ``count`` most correlated peers from the opposite axis of the tile."""
        views = [(self.left, self.right, self.correlation, self.days)]
        if not self.one_sided:
            views.append((self.right, self.left, self.correlation.T, self.days.T))
        tables = []
        for fund_indices, peer_indices, correlation, shared_days in views:
            rows, columns = top_k_per_row(correlation, count)
            peers = {
                "ticker": self.tickers.take(fund_indices[rows]),
                "peer": self.tickers.take(peer_indices[columns]),
                "shared_days": shared_days[rows, columns].astype(np.int64),
                "correlation": correlation[rows, columns],
            }
            tables.append(pa.table(peers))
        return pa.concat_tables(tables)

    def spanning_links(self, threshold: float) -> pa.Table:
        """Return an edge from each non-root fund to the root (lowest ticker) of its connected component in the tile."""
        rows, columns = np.nonzero(self.correlation >= threshold)
        edges = np.stack([self.left[rows], self.right[columns]])
        nodes = np.arange(len(self.tickers))
        root = nodes.copy()
        while (root[edges[0]] != root[edges[1]]).any():
            np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
            while (root != root[root]).any():
                root = root[root]
        non_roots = nodes[root != nodes]
        return pa.table(
            {
                "ticker": self.tickers.take(non_roots),
                "twin": self.tickers.take(root[non_roots]),
            }
        )


def _iter_tiles(series: pa.Table) -> Iterator[_Tile]:
    """Yield tiles covering every pair of funds across two blocks, or within a single block."""
    low = series["low"][0].as_py()
    high = series["high"][0].as_py()
    block_ids = series["block"].to_numpy()
    block_rows = (np.flatnonzero(block_ids == block_id) for block_id in (low, high))
    left_chunks, right_chunks = (
        np.array_split(rows, len(rows) // TILE_SIZE + 1) for rows in block_rows
    )
    for left, right in (
        combinations_with_replacement(left_chunks, 2)
        if low == high
        else product(left_chunks, right_chunks)
    ):
        yield _Tile(series, left, right)


def _map_tiles(
    bars: DataFrame,
    funds: DataFrame,
    reduce_tile: Callable[[_Tile], pa.Table],
    schema: str,
    block_size: int,
) -> DataFrame:
    """Apply ``reduce_tile`` to every tile of every sector."""
    funds_with_sector = funds.filter(isnotnull("sector"))
    block_counts = funds_with_sector.groupBy("sector").agg(
        ceil(F.count("*") / block_size).alias("blocks")
    )
    block_assignments = funds_with_sector.join(
        broadcast_if_small(block_counts), "sector"
    ).select(
        "ticker", "sector", "blocks", pmod(xxhash64("ticker"), "blocks").alias("block")
    )
    replicated_series = (
        collect_return_series(bar_returns(bars))
        .join(block_assignments, "ticker")
        .withColumn("other", explode(expr("sequence(0, blocks - 1)")))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
    )
    group_keys = ("sector", "low", "high")
    block_pairs = repartition_for_fan_out(replicated_series, *group_keys).groupBy(
        *group_keys
    )
    return block_pairs.applyInArrow(
        lambda series: pa.concat_tables(map(reduce_tile, _iter_tiles(series))), schema
    )


def rank_peers(candidates: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` candidates per ticker by ``correlation``, with their rank in ``position``."""
    rank_window = Window.partitionBy("ticker").orderBy(desc("correlation"), "peer")
    return candidates.withColumn("position", row_number().over(rank_window)).filter(
        col("position") <= count
    )


def correlated_peers(
    bars: DataFrame,
    funds: DataFrame,
    count: int = NUM_PEERS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each fund's top ``count`` peers in its sector, ranked by return correlation."""
    schema = "ticker string, peer string, shared_days bigint, correlation double"
    candidates = _map_tiles(
        bars, funds, lambda tile: tile.best_peers(count), schema, block_size
    )
    return rank_peers(candidates, count).select(
        "ticker", "peer", "position", "shared_days", "correlation"
    )


def comovement_groups(
    bars: DataFrame,
    funds: DataFrame,
    threshold: float = COMOVEMENT_THRESHOLD,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Assign a co-movement group to every fund that has a sector and at least one bar.

    A group is a connected component of same-sector funds linked by correlations of at least ``threshold``.
    """
    schema = "ticker string, twin string"
    edges = _map_tiles(
        bars, funds, lambda tile: tile.spanning_links(threshold), schema, block_size
    )
    roots = component_roots(edges, "ticker", "twin").withColumnRenamed("node", "ticker")
    members = with_sector(bars.select("ticker").distinct(), funds).join(
        roots, "ticker", "left"
    )
    groups = materialize(
        members.select(
            "ticker", "sector", coalesce("root", "ticker").alias("group_ticker")
        )
    )
    return with_group_size(groups, ["group_ticker"], "group_size")
