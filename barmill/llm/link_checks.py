"""Exact verification of near-duplicate candidates, in bounded-size tasks and without materializing pairs as rows.

Candidates arrive in groups. A group's *core* members need not be compared with each other, so only pairs with a
*non-core* member are checked. Both subsets are split into tiles, and each task compares a non-core tile with a partner
tile. A task skips pairs that it already knows are connected, and emits fewer links than it has input documents.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, least, lit, when

from barmill.llm.arrays import (
    lengths_to_offsets,
    flat_bytes,
    concat_ranges,
    segment_sums,
)
from barmill.llm.minhash import Banding
from barmill.llm.tables import lookup_join, settle
from barmill.operators.skew import repartition_for_fan_out

# Tile size is measured in shingles. This is the fixed overhead per document for its signature and processing.
_DOCUMENT_WEIGHT = 512
_MEMBERS_PER_TASK = 10_000


def _assign_tile_pairs(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Replicate each member to every task that needs it. Within a group, non-core tiles are numbered first."""
    weight = col("n_shingles") + _DOCUMENT_WEIGHT
    non_core_weight, core_weight = (
        F.sum(when(condition, weight).otherwise(0))
        for condition in (~col("core"), col("core"))
    )
    # Non-core members are replicated to every core tile, so small core tiles are cheap when the non-core weight is low.
    core_tile_size = least(
        greatest(non_core_weight, lit(tile_shingles / 16)), lit(tile_shingles)
    )
    tile_counts = members.groupBy("group").agg(
        ceil(non_core_weight / tile_shingles).alias("rest_tiles"),
        ceil(core_weight / core_tile_size).alias("core_tiles"),
        count("*").alias("members"),
    )
    tile_expr = "IF(core, rest_tiles + pmod(hash(doc_id), core_tiles), pmod(hash(doc_id), rest_tiles))"
    partner_expr = "explode(sequence(0, rest_tiles + IF(core, 0, core_tiles) - 1))"
    tiled = lookup_join(members, tile_counts, "group", "members").selectExpr(
        "*", f"{tile_expr} AS tile", f"{partner_expr} AS partner"
    )
    task_key_exprs = (
        "group",
        "least(tile, partner) AS low",
        "greatest(tile, partner) AS high",
    )
    return tiled.selectExpr(*task_key_exprs, "tile", "label", "shingles", "half_keys")


def _connected_component_labels(
    tile_pair: pa.Table, banding: Banding, threshold: Fraction
) -> np.ndarray:
    """Return the minimum label in each document's connected component within a tile pair."""
    labels = tile_pair["label"].to_numpy().copy()
    tiles = tile_pair["tile"].to_numpy()
    half_keys = (
        tile_pair["half_keys"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(tile_pair), -1)
    )
    data, byte_offsets = flat_bytes(tile_pair["shingles"].combine_chunks())
    shingles = pa.array(data.view(np.uint64)).dictionary_encode().indices.to_numpy()
    starts = byte_offsets[:-1] // 8
    sizes = np.diff(byte_offsets) // 8
    low_tile = tile_pair["low"][0].as_py()
    high_tile = tile_pair["high"][0].as_py()
    shingle_mask = np.zeros(len(shingles), bool)
    is_pending = tiles == high_tile
    for row in np.flatnonzero(tiles == low_tile):
        is_pending[row] = False
        candidates = np.flatnonzero(is_pending & (labels != labels[row]))
        candidates = candidates[
            banding.share_a_table(half_keys[row], half_keys[candidates])
        ]
        if len(candidates):
            row_shingles = shingles[starts[row] : starts[row] + sizes[row]]
            shingle_mask[row_shingles] = True
            intersection_sizes = segment_sums(
                shingle_mask[
                    shingles[concat_ranges(starts[candidates], sizes[candidates])]
                ],
                lengths_to_offsets(sizes[candidates]),
            )
            shingle_mask[row_shingles] = False
            is_similar = (
                intersection_sizes * threshold.denominator
                >= (sizes[row] + sizes[candidates] - intersection_sizes)
                * threshold.numerator
            )
            labels_to_merge = np.append(labels[candidates[is_similar]], labels[row])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels


def verify_candidate_links(
    members: DataFrame,
    signatures: DataFrame,
    banding: Banding,
    threshold: float,
    tile_shingles: int,
) -> DataFrame:
    """Return links between labels (``label``, ``joins``) that give the same connected components as all similar pairs.

    ``members`` has ``group``, ``doc_id``, ``core`` and a ``label`` shared only by connected documents; every group must
    have a non-core member. ``signatures`` has each document's ``n_shingles``, ``shingles`` and ``half_keys``.
    """
    exact_threshold = Fraction(threshold).limit_denominator()

    def compare_tiles(tile_pair: pa.Table) -> pa.Table:
        labels = tile_pair["label"].to_numpy()
        component_labels = (
            _connected_component_labels(tile_pair, banding, exact_threshold)
            if len(tile_pair) > 1
            else labels
        )
        changed_rows = np.intersect1d(
            np.unique(labels, return_index=True)[1],
            np.flatnonzero(component_labels != labels),
        )
        return pa.table(
            {"label": labels[changed_rows], "joins": component_labels[changed_rows]}
        )

    task_keys = ("group", "low", "high")
    members_with_shingles = settle(
        members.join(signatures.hint("merge"), "doc_id"), _MEMBERS_PER_TASK
    )
    tile_pairs = _assign_tile_pairs(members_with_shingles, tile_shingles)
    return (
        repartition_for_fan_out(tile_pairs, *task_keys)
        .groupBy(*task_keys)
        .applyInArrow(compare_tiles, "label long, joins long")
    )
