"""Tests for near-duplicate clustering against a brute-force pairwise reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from barmill.llm.minhash import Banding, shingle_sets
from barmill.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    random_text,
    tokenize,
)


def shingles(text: str | None, size: int) -> set[tuple]:
    tokens = tokenize(text)
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    tokens = text.split()
    for i in random.Random(seed).sample(range(len(tokens)), num_edits):
        tokens[i] = f"new{seed}x{i}"
    return " ".join(tokens)


def cluster_duplicates_reference(rows: list[tuple], shingle_size: int) -> Counter:
    doc_shingles = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    roots = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(doc_shingles, 2):
        if (
            None not in (left_id, right_id)
            and left
            and 100 * len(left & right) >= 80 * (len(left) + len(right - left))
        ):
            merged_roots = {roots[left_id], roots[right_id]}
            roots = {
                doc_id: min(merged_roots) if root in merged_roots else root
                for doc_id, root in roots.items()
            }
    return Counter(
        (doc_id, len(shingle_set), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingle_set in doc_shingles
    )


def test_clusters_match_pairwise_reference(spark, monkeypatch):
    monkeypatch.setattr("barmill.llm.tables.BROADCAST_ROWS", 20)
    texts = [random_text(n, 60) for n in range(30)] + [
        random_text(0, 60).upper().replace("É", "é")
    ] * 120
    # Many documents near the similarity threshold: most pairs are LSH candidates but not true matches.
    texts += [
        apply_random_edits(random_text(40, 100), n, 3 + n % 6) for n in range(150)
    ]
    chain = [random_text(41, 100)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], 200 + step, 4))
    texts += [
        *chain,
        "a b c d e",
        "a b c d e f",
        "k l m n",
        "k l m n o",
        "one",
        "ONE",
        "two",
    ]
    random.Random(1).shuffle(texts)
    duplicate_id_rows = [(2001, random_text(2, 60)), (2001, random_text(3, 60))]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (2000, ""),
        (None, random_text(1, 60)),
        *duplicate_id_rows,
    ]
    result_df = near_duplicate_classes(
        make_documents_df(spark, rows), shingle_words=2, tile_shingles=20_000
    )
    assert Counter(map(tuple, result_df.collect())) == cluster_duplicates_reference(
        rows, 2
    )


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = random_text(1, 200)
    rows = [
        (5, text),
        (3, apply_random_edits(text, 1, 2)),
        (4, apply_random_edits(text, 2, 30)),
        (6, None),
        (7, None),
        (None, text),
    ]
    deduplicated = drop_near_duplicates(
        make_documents_df(spark, rows, (*CONFLICTING_COLUMNS, "kept"))
    ).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter([3, 4, 6, 7, None])
    assert_extra_columns_preserved(deduplicated, (*CONFLICTING_COLUMNS, "kept"))


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("size", [1, 2, 5])
def test_shingle_set_sizes_match_reference(size):
    texts = [
        "",
        "a",
        "A a a a a a a",
        "a b a b\x0ba b c",
        " ",
        random_text(1, 500, "ab"),
        "É é",
    ]
    assert np.diff(shingle_sets(pa.array(texts), size)[1]).tolist() == [
        len(shingles(text, size)) for text in texts
    ]


def test_half_key_collision_rate_matches_independent_minhashes():
    pairs = [
        [" ".join(f"{n}w{i}" for i in range(shift, shift + 90)) for shift in (0, 10)]
        for n in range(500)
    ]
    banding = Banding()
    keys = banding.half_keys(*shingle_sets(pa.array(sum(pairs, [])), 1))
    collisions = (keys[::2] == keys[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(48 * 0.8**4, rel=0.03)
    assert collisions.var() == pytest.approx(48 * 0.8**4 * (1 - 0.8**4), rel=0.2)
    assert (
        banding.share_a_table(keys[::2], keys[1::2]).all()
        and not banding.share_a_table(keys[0], keys[2:]).any()
    )
    assert banding.miss_probability(0.8) < 1e-5
