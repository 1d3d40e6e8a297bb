"""Test fingerprints against a reference implementation and check how edits affect similarity."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, lit

from barmill.llm import fingerprints
from barmill.llm.fingerprints import (
    bucket_counts,
    compare_digests,
    digest_texts,
    fingerprint,
    fingerprint_similarity,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows, random_text

TRIPLETS = [(0, 1, 2), (0, 1, 3), (0, 1, 4), (0, 2, 3), (0, 2, 4), (0, 3, 4)]


def counts_by_plain_loop(text: str) -> list[int]:
    tables = fingerprints._triplet_tables().tolist()
    data = bytes(4) + text.encode()
    counts = [0] * 256
    for position in range(4, len(data)):
        for lane, lags in enumerate(TRIPLETS):
            first, second, third = (
                tables[lag][data[position - lag]] >> 8 * lane & 255 for lag in lags
            )
            counts[first ^ second ^ third] += 1
    return counts


def test_bucket_counts_and_quartile_codes_match_reference(monkeypatch):
    monkeypatch.setattr(fingerprints, "_CACHED_BYTES", 37)
    texts = [
        "",
        "a",
        "",
        "é語😀",
        random_text(1, 300),
        *(random_text(n, n) for n in range(20)),
        "",
    ]
    expected = list(map(counts_by_plain_loop, texts))
    assert bucket_counts(pa.array(texts)).tolist() == expected
    for digest, counts in zip(digest_texts(pa.array(texts)).to_pylist(), expected):
        quartiles = sorted(counts)[63:192:64]
        assert int(digest[8:], 16) == int(
            "".join(str(sum(count > q for q in quartiles)) for count in counts), 4
        )


def test_similarity_decreases_as_more_text_is_replaced():
    mean_scores = []
    for num_shared_words in (300, 299, 270, 200, 100, 0):
        original_texts = [random_text(n, 300) for n in range(40)]
        edited_texts = [
            f"{random_text(n, num_shared_words)} {random_text(100 + n, 300 - num_shared_words)}".strip()
            for n in range(40)
        ]
        scores = compare_digests(
            *(digest_texts(pa.array(texts)) for texts in (original_texts, edited_texts))
        ).to_numpy()
        assert ((0 <= scores) & (scores <= 1)).all()
        mean_scores.append(scores.mean())
    assert (
        mean_scores[0] == 1
        and mean_scores[1] > 0.9
        and (np.diff(mean_scores) < 0).all()
    )


def test_unrelated_short_texts_have_low_similarity():
    left = digest_texts(pa.array(["", "", "a", "abc"]))
    right = digest_texts(pa.array(["", "a", "b", "xyz"]))
    assert compare_digests(left, right).to_numpy().round().tolist() == [1, 0, 0, 0]


def test_handles_edge_case_rows_and_empty_input(spark):
    def collect_fingerprints(rows):
        digest = col("digest")
        null_digest = lit(None).cast("string")
        digests_df = make_documents_df(spark, rows).withColumn(
            "digest", fingerprint("text")
        )
        return digests_df.select(
            "text",
            "digest",
            fingerprint_similarity(digest, digest),
            fingerprint_similarity(digest, null_digest),
        ).collect()

    expected = [
        (text, digest_texts(pa.array([text or ""]))[0].as_py(), 1.0, None)
        for _, text in make_edge_case_rows()
    ]
    assert collect_fingerprints(make_edge_case_rows()) == expected
    assert collect_fingerprints([]) == []
