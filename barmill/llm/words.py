"""Vectorized word tokenization and hashing of words and n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from barmill.llm.arrays import to_binary_array, lengths_to_offsets, flat_bytes, mix64


class Words(NamedTuple):
    """Dictionary-encoded words of a text column, so string operations run only once per distinct word."""

    vocabulary: pa.Array  # distinct words
    ids: np.ndarray  # vocabulary index of each word
    borders: np.ndarray  # text boundaries, as word offsets
    starts: np.ndarray  # byte offset of each word in the concatenated texts


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace: space, and tab through carriage return."""
    data, text_offsets = flat_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    encoded = to_binary_array(
        data[in_word], lengths_to_offsets(lengths)
    ).dictionary_encode()
    vocabulary = encoded.dictionary.view(pa.string())
    return Words(
        vocabulary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
        starts,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into one hash."""
    return mix64(first * np.uint64(0x2545F4914F6CDD1D) + second)


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` consecutive hashes in about ``log2(length)`` passes."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = hash_pairs(hashes[:-step], hashes[step:])
        covered += step
    return hashes
