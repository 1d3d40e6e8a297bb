"""Shingle sets and their MinHash signatures for tensored LSH banding (Andoni and Indyk 2006; Christiani 2019).

Standard banding uses independent minhashes for every hash table. Here a signature is two small collections of half
keys, and a table key combines one from each. The default 576 tables with 8-minhash keys need 192 minhashes, not 4,608.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barmill.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from barmill.llm.words import hash_strings, hash_pairs, hash_ngrams, split_words

# Minhashes are computed in chunks of about this many shingles, so that each chunk stays in the CPU cache.
_CACHED_SHINGLES = 1 << 16


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``shingle_words`` words, and set offsets.

    A-Z are lowercased. A text with fewer words yields one shingle of all its words, and one with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(words.vocabulary)[words.ids]
    lengths = np.diff(words.borders)
    padding = shingle_words - 1
    padded = np.zeros(len(hashes) + padding * len(lengths), np.uint64)
    padded[np.arange(len(hashes)) + padding * parent_indices(words.borders)] = hashes
    counts = np.maximum(lengths - padding, np.minimum(lengths, 1))
    shingles = hash_ngrams(padded, shingle_words)[
        concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)
    ]
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_distinct = np.ones(len(shingles) + 1, bool)
    is_distinct[1:-1] = shingles[1:] != shingles[:-1]
    is_distinct[offsets] = True
    return shingles[is_distinct[:-1]], lengths_to_offsets(
        segment_sums(is_distinct[:-1], offsets)
    )


@dataclass(frozen=True)
class Banding:
    """Two collections of ``halves`` half keys, each of ``minhashes_per_half`` minhashes: ``halves ** 2`` LSH tables."""

    halves: int = 24
    minhashes_per_half: int = 4
    seed: int = 0

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no table key (a false negative)."""
        p_no_shared_half = (1 - similarity**self.minhashes_per_half) ** self.halves
        return 1 - (1 - p_no_shared_half) ** 2

    def half_keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row per set: its left half keys, then its right. Keys at different positions never match."""
        n_keys = 2 * self.halves
        minhashes = self._minhashes(shingles, offsets, n_keys * self.minhashes_per_half)
        keys = np.arange(n_keys, dtype=np.uint64)[:, None]
        for chunk in np.split(minhashes, self.minhashes_per_half):
            keys = hash_pairs(keys, chunk)
        return np.ascontiguousarray(keys.T).view(np.int64)

    def share_a_table(
        self, half_keys: np.ndarray, candidate_keys: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the rows of ``candidate_keys`` that share a table key with ``half_keys``."""
        return (
            (candidate_keys == half_keys)
            .reshape(len(candidate_keys), 2, self.halves)
            .any(axis=2)
            .all(axis=1)
        )

    def _minhashes(
        self, shingles: np.ndarray, offsets: np.ndarray, n_hashes: int
    ) -> np.ndarray:
        """Compute minhashes. Shingles are already well-mixed hashes, so an odd multiplier is enough to permute them."""
        multipliers = hash_pairs(
            np.full(n_hashes, self.seed, np.uint64),
            np.arange(n_hashes, dtype=np.uint64),
        ).astype(np.uint32)
        minhashes = np.zeros((n_hashes, len(offsets) - 1), np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        for set_indices in filter(
            len,
            np.split(
                non_empty,
                np.flatnonzero(np.diff(offsets[non_empty] // _CACHED_SHINGLES)) + 1,
            ),
        ):
            values = (
                shingles[offsets[set_indices[0]] : offsets[set_indices[-1] + 1]].astype(
                    np.uint32
                )
                | 1
            )
            starts, permuted = offsets[set_indices] - offsets[
                set_indices[0]
            ], np.empty_like(values)
            minhashes[:, set_indices] = [
                np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted), starts
                )
                for multiplier in multipliers | 1
            ]
        return minhashes
