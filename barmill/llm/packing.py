"""Best-fit packing of documents into training sequences (Ding et al. 2024), improved by bin completion.

Only documents longer than a sequence are split. The pieces are hash-partitioned into shards of a fixed expected size,
so every shard has the corpus's length distribution, and each shard is packed independently. A second pass then repacks
the underfull sequences of all shards together. It plans using only their lengths, and only their token ids are shuffled
again. The pieces of a sequence are output contiguously and in order.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from barmill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    slice_batches,
    parent_indices,
    concat_ranges,
)
from barmill.llm.bin_completion import Bin, pack_lengths
from barmill.llm.byte_bpe import build_document_encoder, read_vocabulary
from barmill.llm.columns import document_id, sanitized_text
from barmill.llm.tables import HARMLESS_USES, settle, split_by_bloom_filter
from barmill.operators.skew import repartition_for_fan_out

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_MOVES_SCHEMA = "sequence_id long, offset long, new_id long, new_offset long"
_SLICE_BYTES = 8 << 20
_ROW_BYTES = 64
_COPIES_AT_ONCE = 10_000


def _with_copy_index(texts: DataFrame, hot_ids: DataFrame) -> DataFrame:
    """Add a ``copy`` index to distinguish duplicate rows with an id in ``hot_ids``, which a row hash cannot do.

    Duplicates are counted and then regenerated, so the indices don't depend on the order in which a task read them.
    """
    hot_rows, other_rows = split_by_bloom_filter(texts, hot_ids, "doc_id")
    copy_counts = hot_rows.groupBy("doc_id", "text").agg(count("*").alias("copies"))
    chunks = copy_counts.selectExpr(
        "*", f"explode(sequence(0, copies - 1, {_COPIES_AT_ONCE})) AS first"
    )
    copy_expr = f"explode(sequence(first, least(first + {_COPIES_AT_ONCE}, copies) - 1)) AS copy"
    indexed = repartition_for_fan_out(chunks, "doc_id", "text", "first").selectExpr(
        "doc_id", "text", copy_expr
    )
    return indexed.unionByName(other_rows.selectExpr("*", "0L AS copy"))


def tokenize_and_split(
    texts: DataFrame, vocabulary_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of ``max_tokens`` tokens.

    Only the first piece may be shorter. Each piece keeps the ``doc_id`` and ``copy`` of its text.
    """
    vocabulary = read_vocabulary(vocabulary_path)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in slice_batches(batches, _SLICE_BYTES):
            encode = encode or build_document_encoder(vocabulary, end_id)
            ids, doc_offsets = encode(batch["text"])
            full_pieces, first_length = np.divmod(np.diff(doc_offsets) - 1, max_tokens)
            doc_idx = parent_indices(lengths_to_offsets(full_pieces + 1))
            piece_idx = concat_ranges(0, full_pieces + 1)
            lengths = np.where(piece_idx == 0, first_length[doc_idx] + 1, max_tokens)
            piece_offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_offsets[:-1] - doc_offsets[doc_idx],
                    "length": lengths,
                    "ids": to_binary_array(
                        ids.astype("<u4", copy=False), piece_offsets
                    ),
                    "copy": batch["copy"].take(doc_idx),
                }
            )

    return texts.mapInArrow(tokenize_partition, f"{_PIECES_SCHEMA}, copy long")


def _assign_bin_slots(
    bins: list[Bin], length_order: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, bin index and offset for each slot in ``bins``, given row indices sorted by length."""
    slot_lengths = np.concatenate(bins)
    bin_offsets = lengths_to_offsets([len(items) for items in bins])
    bin_idx = parent_indices(bin_offsets).astype(np.int64)
    token_offsets = lengths_to_offsets(slot_lengths)
    row_idx = np.empty(len(slot_lengths), np.int64)
    row_idx[np.argsort(slot_lengths, kind="stable")] = length_order
    return row_idx, bin_idx, token_offsets[:-1] - token_offsets[bin_offsets[bin_idx]]


def pack_pieces(
    pieces: DataFrame, max_tokens: int, num_shards: int, steps_per_piece: int
) -> DataFrame:
    """Pack the output of ``tokenize_and_split`` per shard, adding ``sequence_id``, ``offset`` and ``underfull``."""

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        bins = pack_lengths(
            shard["length"].to_pylist(), max_tokens, steps_per_piece * len(shard)
        )
        # Break ties in length deterministically, so slot assignment doesn't depend on input order.
        length_order = pc.sort_indices(
            shard,
            [(name, "ascending") for name in ("length", "doc_id", "start", "ids")],
        )
        row_idx, bin_idx, offsets = _assign_bin_slots(bins, length_order)
        return (
            shard.drop_columns("shard")
            .take(row_idx)
            .append_column(
                "sequence_id", pa.array(bin_idx * num_shards + key[0].as_py())
            )
            .append_column("offset", pa.array(offsets))
            .append_column(
                "underfull",
                pa.array([sum(items) < max_tokens for items in bins]).take(bin_idx),
            )
        )

    base_shard = pmod(xxhash64("doc_id", "piece", "ids"), lit(num_shards))
    sharded = pieces.withColumn("shard", (base_shard + col("copy")) % num_shards).drop(
        "copy"
    )
    return sharded.groupBy("shard").applyInArrow(
        pack_shard,
        f"{_PIECES_SCHEMA}, sequence_id long, offset long, underfull boolean",
    )


def repack_underfull(
    packed: DataFrame, max_tokens: int, steps_per_piece: int
) -> DataFrame:
    """Repack the ``underfull`` sequences across all shards, reusing their ids, if that reduces the sequence count."""

    def plan_moves(pieces: pa.Table) -> pa.Table:
        bins = pack_lengths(
            pieces["length"].to_pylist(), max_tokens, steps_per_piece * len(pieces)
        )
        free_ids = np.unique(pieces["sequence_id"])
        new_id = pieces["sequence_id"]
        new_offset = pieces["offset"]
        if len(bins) < len(free_ids):
            length_order = pc.sort_indices(
                pieces, [(name, "ascending") for name in ("length", *slot_key)]
            )
            row_idx, bin_idx, offsets = _assign_bin_slots(bins, length_order)
            pieces = pieces.take(row_idx)
            new_id = pa.array(free_ids[bin_idx])
            new_offset = pa.array(offsets)
        return (
            pieces.select(slot_key)
            .append_column("new_id", new_id)
            .append_column("new_offset", new_offset)
        )

    slot_key = ["sequence_id", "offset"]
    underfull = packed.filter("underfull")
    moves = (
        underfull.select(*slot_key, "length")
        .groupBy()
        .applyInArrow(plan_moves, _MOVES_SCHEMA)
    )
    repacked = underfull.join(moves.hint("merge"), slot_key).select(
        *packed.drop(*slot_key, "underfull").columns,
        col("new_id").alias("sequence_id"),
        col("new_offset").alias("offset"),
    )
    sorted_pieces = repacked.repartition("sequence_id").sortWithinPartitions(*slot_key)
    return packed.filter("NOT underfull").drop("underfull").unionByName(sorted_pieces)


def pack_documents(
    documents: DataFrame,
    vocabulary_path: str,
    max_tokens: int = 2048,
    end_id: int = 0,
    shard_bytes: int = 8 << 20,
    steps_per_piece: int = 50,
) -> DataFrame:
    """Pack all documents into sequences of at most ``max_tokens`` tokens, using as few as the search can find.

    Returns one row per piece: ``doc_id``, the zero-based ``piece`` index, its ``start`` in the document's tokens,
    ``length``, token ``ids`` as little-endian uint32, ``sequence_id``, and its ``offset`` in the sequence (from 0, with
    no gaps). Each shard holds about ``shard_bytes`` of text. ``steps_per_piece`` limits only the search for a better
    packing; every piece is packed regardless.

    A null or empty text is encoded as just ``end_id``, and the pieces of a very long text are spread across all shards.
    Rows with null or duplicate ids are packed too, and heavily duplicated rows are spread across all shards. Ties in
    length are broken by id, so the result doesn't depend on partitioning. Empty input gives empty output. Other columns
    are ignored.
    """
    texts = documents.select(document_id(), sanitized_text())
    row_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_BYTES
    id_stats = documents.groupBy(document_id()).agg(
        F.sum(row_bytes).alias("bytes"), (count("*") > HARMLESS_USES).alias("crowded")
    )
    total_bytes, has_hot_ids = id_stats.agg(F.sum("bytes"), bool_or("crowded")).first()
    texts = (
        _with_copy_index(texts, settle(id_stats.filter("crowded")))
        if has_hot_ids
        else texts.selectExpr("*", "0L AS copy")
    )
    pieces = tokenize_and_split(texts, vocabulary_path, max_tokens, end_id)
    packed = pack_pieces(
        pieces, max_tokens, (total_bytes or 0) // shard_bytes + 1, steps_per_piece
    )
    return repack_underfull(packed, max_tokens, steps_per_piece)
