"""Compute corpus-wide n-gram counts for every token, without a centralized n-gram table.

Documents are encoded in blocks of a few megabytes. Each block sends the 64-bit hash and local count of its distinct
n-grams to the shard that owns the hash. The shard sums the counts and responds to each block in request order, so even
the most frequent n-gram is shuffled only once per block. Messages are packed arrays instead of one row per n-gram.
"""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from barmill.llm.arrays import (
    lengths_to_offsets,
    slice_batches,
    to_list_array,
    parent_indices,
    run_offsets,
    segment_sums,
)
from barmill.llm.tables import settle
from barmill.llm.words import hash_strings, hash_pairs, split_words
from barmill.operators.skew import repartition_for_fan_out

# Sentinel hashes for the start and end of a document.
_START, _END = np.uint64(1), np.uint64(2)
_HEADER = "<IB"

BLOCK_SCHEMA = "doc_ids array<long>, training array<boolean>, lengths array<long>, tokens binary, vocabulary binary"


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers with zstd, one byte plane at a time."""
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    planes = np.ascontiguousarray(
        values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    )
    frames = (pa.compress(plane, "zstd", asbytes=True) for plane in planes)
    return struct.pack(_HEADER, len(values), width) + b"".join(frames)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack`` to unsigned 64-bit integers."""
    count, width = struct.unpack_from(_HEADER, packed)
    values = np.zeros((count, 8), np.uint8)
    if width:
        planes = pa.decompress(
            packed[struct.calcsize(_HEADER) :], count * width, "zstd"
        )
        values[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, count).T
    return values.view("<u8").ravel()


def unpack_all(column: pa.ChunkedArray) -> np.ndarray:
    """Unpack and concatenate a column of packed count arrays."""
    return np.concatenate([unpack(packed) for packed in column.to_pylist()]).view(
        np.int64
    )


def lag_within_documents(
    values: np.ndarray, offsets: np.ndarray, fill_value
) -> np.ndarray:
    """Return the previous token's value for each token, or ``fill_value`` for the first token of a document."""
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted


@dataclass(frozen=True)
class Block:
    """A batch of tokenized documents, each consisting of its words followed by an end-of-document token."""

    training: np.ndarray  # one flag per document
    borders: np.ndarray
    tokens: np.ndarray  # indices into the vocabulary
    vocabulary: np.ndarray  # hashes

    @classmethod
    def read(cls, rows: pa.Table | pa.RecordBatch, row_index: int = 0) -> "Block":
        """Deserialize a block from a row matching ``BLOCK_SCHEMA``."""
        training, lengths = (
            np.asarray(rows[name][row_index].values) for name in ("training", "lengths")
        )
        tokens, vocabulary = (
            unpack(rows[name][row_index].as_py()) for name in ("tokens", "vocabulary")
        )
        return cls(
            training, np.append(0, lengths.cumsum()), tokens.view(np.int64), vocabulary
        )

    def grams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct n-gram hashes for ``order``, and the index of the n-gram ending at each token."""
        if order == 1:
            hashes, indices = np.unique(self.vocabulary, return_inverse=True)
            return hashes, indices[self.tokens]
        hashes = token_hashes = self.vocabulary[self.tokens]
        for _ in range(order - 1):
            hashes = hash_pairs(
                lag_within_documents(hashes, self.borders, _START), token_hashes
            )
        return np.unique(hashes, return_inverse=True)

    def uses_in_own_document(self, ngram_indices: np.ndarray) -> np.ndarray:
        """Return how often each token's n-gram occurs within the same document."""
        sorted_keys = np.sort(ngram_indices << 32 | np.arange(len(ngram_indices)))
        positions = sorted_keys & 0xFFFFFFFF
        run_lengths = np.diff(
            run_offsets(
                sorted_keys - positions + parent_indices(self.borders)[positions]
            )
        )
        counts = np.empty(len(ngram_indices), np.int64)
        counts[positions] = np.repeat(run_lengths, run_lengths)
        return counts


def encode_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Encode rows of ``doc_id``, ``text`` and ``training`` as materialized blocks, each with a unique ``block`` ID."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, block_bytes):
            words = split_words(pc.ascii_lower(batch["text"]))
            batch_offsets = np.array([0, len(batch)])
            yield pa.record_batch(
                {
                    "doc_ids": to_list_array(batch["doc_id"], batch_offsets),
                    "training": to_list_array(batch["training"], batch_offsets),
                    "lengths": to_list_array(np.diff(words.borders) + 1, batch_offsets),
                    "tokens": [pack(np.insert(words.ids + 1, words.borders[1:], 0))],
                    "vocabulary": [
                        pack(np.append(_END, hash_strings(words.vocabulary)))
                    ],
                }
            )

    blocks = texts.mapInArrow(encode_batches, BLOCK_SCHEMA).withColumn(
        "block", monotonically_increasing_id()
    )
    return settle(blocks, rows_per_task=4)


def corpus_counts(blocks: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Count how often each block's n-grams of length ``order`` occur across all training documents.

    A ``block``'s ``counts``, concatenated in ``shard`` order, align with ``Block.grams``. The ``distinct`` column sums
    to the number of distinct n-grams in the training documents.
    """

    def build_count_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block_id in enumerate(batch["block"].to_pylist()):
                block = Block.read(batch, row_index)
                hashes, ngram_indices = block.grams(order)
                counts = np.bincount(
                    ngram_indices[np.repeat(block.training, np.diff(block.borders))],
                    minlength=len(hashes),
                )
                shard_ids = ((hashes >> 32) * np.uint64(n_shards) >> 32).view(np.int64)
                shard_spans = [
                    slice(*bounds) for bounds in pairwise(run_offsets(shard_ids))
                ]
                yield pa.record_batch(
                    {
                        "block": [block_id] * len(shard_spans),
                        "shard": [shard_ids[span.start] for span in shard_spans],
                        "least": hashes[[span.start for span in shard_spans]].view(
                            np.int64
                        ),
                        "steps": [
                            pack(np.diff(hashes[span], prepend=hashes[span.start]))
                            for span in shard_spans
                        ],
                        "counts": [pack(counts[span]) for span in shard_spans],
                    }
                )

    def aggregate_shard_counts(shard_requests: pa.Table) -> pa.Table:
        min_hashes = shard_requests["least"].to_numpy().view(np.uint64)
        hashes_by_block = [
            min_hash + unpack(deltas).cumsum()
            for min_hash, deltas in zip(min_hashes, shard_requests["steps"].to_pylist())
        ]
        hashes = np.concatenate(hashes_by_block)
        sort_indices = np.argsort(hashes, kind="stable")
        offsets = run_offsets(hashes[sort_indices])
        totals = segment_sums(
            unpack_all(shard_requests["counts"])[sort_indices], offsets
        )
        global_counts = np.empty(len(hashes), np.int64)
        global_counts[sort_indices] = np.repeat(totals, np.diff(offsets))
        responses = np.split(
            global_counts,
            lengths_to_offsets([len(block_hashes) for block_hashes in hashes_by_block])[
                1:-1
            ],
        )
        return pa.table(
            {
                "block": shard_requests["block"],
                "shard": shard_requests["shard"],
                "counts": [pack(response) for response in responses],
                "distinct": np.count_nonzero(totals)
                * (np.arange(len(shard_requests)) == 0),
            }
        )

    requests = blocks.mapInArrow(
        build_count_requests,
        "block long, shard long, least long, steps binary, counts binary",
    )
    by_shard = repartition_for_fan_out(requests, "shard").groupBy("shard")
    return settle(
        by_shard.applyInArrow(
            aggregate_shard_counts,
            "block long, shard long, counts binary, distinct long",
        ),
        2_000,
    )
