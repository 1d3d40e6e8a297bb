"""Locality-sensitive document fingerprints using quartile bucket digests, based on TLSH (Oliver et al. 2013).

A five-byte window slides over the text. Each of the six triplets containing its newest byte is hashed to one of 256
buckets. The digest records the quartile of each bucket's count, so similar texts have similar digests.

A fingerprint is 136 hex digits: two bytes of checksum, one of length, one of quartile ratios, and two bits per bucket.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from barmill.llm.arrays import to_binary_array, flat_bytes, slice_batches, mix64
from barmill.llm.words import hash_strings

_WINDOW = 5
_BUCKETS = 256
_HEADER_BYTES = 4
_DIGEST_BYTES = _HEADER_BYTES + _BUCKETS // 4
_CODE_SHIFTS = np.array([6, 4, 2, 0], np.uint8)
_LENGTH_STEP = 1.1

# Distance contributed by a bucket whose quartile codes differ by 0, 1, 2 or 3.
_QUARTILE_COSTS = (0, 1, 2, 6)
_MAX_LENGTH_PENALTY = 48

_SLICE_BYTES = 1 << 20
_CACHED_BYTES = 1 << 14


def _triplet_tables() -> np.ndarray:
    """Build tabulation hash tables indexed by (window lag, byte). Each triplet uses one of an entry's low six bytes."""
    triplets = [(0, *lag_pair) for lag_pair in combinations(range(1, _WINDOW), 2)]
    lane_masks = [
        sum(0xFF << 8 * lane for lane, lags in enumerate(triplets) if lag in lags)
        for lag in range(_WINDOW)
    ]
    random_bits = mix64(np.arange(_WINDOW * 256, dtype=np.uint64)).reshape(_WINDOW, 256)
    return (random_bits & np.array(lane_masks, np.uint64)[:, None]).astype("<u8")


def bucket_counts(texts: pa.Array) -> np.ndarray:
    """Count triplets per (text, bucket). Texts are left-padded with zeros, so even one byte yields six triplets."""
    data, offsets = flat_bytes(texts)
    pad_width = _WINDOW - 1
    padded = np.insert(data, np.repeat(offsets[:-1], pad_width), 0)
    # Windows are indexed by their first byte. Ranges alternate between windows ending in text and in padding.
    edges = np.stack(
        [offsets[:-1], offsets[1:]], axis=1
    ).ravel() + pad_width * np.arange(len(texts)).repeat(2)
    tables = _triplet_tables()
    counts = np.zeros((2 * len(texts), _BUCKETS), np.int64)
    for start in range(0, edges[-1], _CACHED_BYTES):
        end = min(start + _CACHED_BYTES, edges[-1])
        chunk = padded[start : end + pad_width].astype(np.intp)
        hashes = tables[0][chunk[pad_width:]]
        for lag in range(1, _WINDOW):
            hashes ^= tables[lag][chunk[pad_width - lag : -lag]]
        first, last = np.searchsorted(edges, [start, end - 1], "right") - 1
        row_starts = np.repeat(
            np.arange(last - first + 1) * _BUCKETS,
            np.diff(edges[first : last + 2].clip(start, end)),
        )
        counts_view = counts[first : last + 1].ravel()
        for buckets in hashes.view(np.uint8).reshape(-1, 8).T[:6]:
            counts_view += np.bincount(row_starts + buckets, minlength=len(counts_view))
    return counts[::2]


def digest_texts(texts: pa.Array) -> pa.Array:
    """Compute a hex-encoded fingerprint for each text. The input must not contain nulls."""
    counts = bucket_counts(texts)
    quartiles = np.sort(counts)[:, [_BUCKETS * q // 4 - 1 for q in (1, 2, 3)]]
    codes = sum(counts > quartile[:, None] for quartile in quartiles.T)
    ratios = 15 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    fields = (
        hash_strings(texts).astype("<u2").view(np.uint8).reshape(-1, 2),
        np.searchsorted(
            _LENGTH_STEP ** np.arange(255), np.diff(flat_bytes(texts)[1]), "right"
        ),
        ratios[:, 0] << 4 | ratios[:, 1],
        (codes.reshape(len(texts), -1, 4) << _CODE_SHIFTS).sum(axis=2),
    )
    hex_bytes = np.frombuffer(
        np.column_stack(fields).astype(np.uint8).tobytes().hex().encode(), np.uint8
    )
    return to_binary_array(
        hex_bytes, np.arange(len(texts) + 1) * 2 * _DIGEST_BYTES
    ).view(pa.string())


def _parse_fingerprints(
    fingerprints: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parse fingerprints into checksums, header statistics (length and two ratios) and per-bucket quartile codes."""
    hex_string = (
        flat_bytes(fingerprints.fill_null("00" * _DIGEST_BYTES))[0].tobytes().decode()
    )
    digests = np.frombuffer(bytes.fromhex(hex_string), np.uint8).reshape(
        len(fingerprints), _DIGEST_BYTES
    )
    stats = np.column_stack(
        [digests[:, 2], digests[:, 3] >> 4, digests[:, 3] & 15]
    ).astype(np.int64)
    codes = (digests[:, _HEADER_BYTES:, None] >> _CODE_SHIFTS & 3).reshape(
        len(digests), _BUCKETS
    )
    return digests[:, :2], stats, codes


def compare_digests(first: pa.Array, second: pa.Array) -> pa.Array:
    """Compute similarity as ``1 - distance / baseline``, floored at 0.

    The baseline is the expected distance between unrelated fingerprints.
    """
    (checksum_a, stats_a, codes_a), (checksum_b, stats_b, codes_b) = (
        _parse_fingerprints(first),
        _parse_fingerprints(second),
    )
    costs = np.array(_QUARTILE_COSTS, np.uint8)[
        np.abs(np.subtract.outer(range(4), range(4)))
    ]
    header_cost = (checksum_a != checksum_b).any(axis=1) + np.abs(
        stats_a - stats_b
    ).clip(max=_MAX_LENGTH_PENALTY).sum(1)
    distance = header_cost + costs[codes_a, codes_b].sum(axis=1, dtype=np.int64)
    # Short texts leave most buckets empty, so even unrelated ones are close. Normalize by the expected distance
    # between randomly permuted buckets.
    hist_a, hist_b = (
        np.stack([(codes == code).sum(axis=1) for code in range(4)])
        for codes in (codes_a, codes_b)
    )
    baseline = np.maximum((hist_a * (costs @ hist_b)).sum(axis=0) / _BUCKETS, 1)
    null_mask = np.array(first.is_null()) | np.array(second.is_null())
    return pa.array(1 - np.minimum(distance / baseline, 1), mask=null_mask)


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a full text of any length. Null is treated as empty, which has a valid fingerprint.

    The result depends only on the text, so identical texts and duplicate rows get the same fingerprint regardless of
    other columns or rows. A bucket whose count equals a quartile boundary is assigned to the lower quartile.
    """

    @arrow_udf("string")
    def compute_digests(texts: pa.Array) -> pa.Array:
        slices = slice_batches(
            [pa.record_batch({"text": texts.fill_null("")})], _SLICE_BYTES
        )
        return pa.concat_arrays([digest_texts(batch["text"]) for batch in slices])

    return compute_digests(text)


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the similarity of two fingerprints: 1 if equal, 0 if no closer than chance, and null if either is null."""
    return arrow_udf(compare_digests, "double")(first, second)
