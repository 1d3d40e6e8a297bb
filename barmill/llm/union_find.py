"""Connected components of a graph of document ids.

Each task first contracts a bounded number of edges into star graphs with the same connectivity. Duplicate graphs are
nearly stars already, so the distributed algorithm needs only a few iterations to merge the stars across tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barmill.llm.tables import materialize_and_count
from barmill.operators.components import component_roots

MAX_LINKS_PER_TASK = 500_000


def _link_to_local_roots(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node id reachable within ``batches``."""
    endpoints = np.stack(
        [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
    )
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    while np.any(endpoints[0] != endpoints[1]):
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while np.any(roots != roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def connected_components(
    edges: DataFrame, edges_per_chunk: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` in ``edges`` (two id columns) to its ``root``, the smallest id in its component."""

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_chunk:
                yield _link_to_local_roots(buffer)
                buffer = []
        if buffer:
            yield _link_to_local_roots(buffer)

    valid_edges, metrics = materialize_and_count(
        edges.toDF("node", "root").filter("node != root")
    )
    stars = valid_edges.coalesce(metrics["rows"] // edges_per_chunk + 1).mapInArrow(
        contract_edges, "node long, root long"
    )
    return component_roots(stars, "node", "root")
