"""Tests for token ids against the tokenizers library, bin counts against exhaustive search, and packing round trips."""

import os
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barmill.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_lengths,
)
from barmill.llm.byte_bpe import (
    default_vocabulary_path,
    build_document_encoder,
    read_vocabulary,
)
from barmill.llm.packing import pack_documents
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    random_text,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85  　'aZ1é¿—語😀.,|",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
    "<|cut|>",
]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(default_vocabulary_path())
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def encode():
    return build_document_encoder(read_vocabulary(default_vocabulary_path()), 0)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_tokenizers_library(encode, plain_ids, texts):
    ids, offsets = encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


def test_encodes_very_long_whitespace_run(encode, plain_ids):
    assert encode(pa.array([" " * 1_100_000 + "x"]))[0][-3:].tolist() == plain_ids(
        "  x"
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def compute_optimal_bin_count(lengths: list[int], capacity: int) -> int:
    """Return the optimal bin count using bitmask DP, minimizing (bin count, last bin load) for each subset."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(lengths)):
        transitions = [
            (*best[subset ^ 1 << item], length)
            for item, length in enumerate(lengths)
            if subset >> item & 1
        ]
        candidates = [
            (bins, load + size) if load + size <= capacity else (bins + 1, size)
            for bins, load, size in transitions
        ]
        best.append(min(candidates))
    return best[-1][0]


def test_search_is_optimal_and_improves_on_best_fit():
    rng, num_improved = random.Random(3), 0
    for _ in range(300):
        lengths = [
            rng.randint(*rng.choice([(15, 45), (15, 45), (1, 70)])) for _ in range(10)
        ]
        bins = pack_lengths(lengths, 100, steps=10**6)
        assert sorted(sum(bins, ())) == sorted(lengths) and max(map(sum, bins)) <= 100
        assert (
            bin_count_lower_bound(lengths, 100)
            <= len(bins)
            == compute_optimal_bin_count(lengths, 100)
        )
        num_improved += len(bins) < len(best_fit_decreasing(lengths, 100))
    assert num_improved >= 5


@pytest.mark.parametrize("steps", [0, 1, 50, 3000, 50_000])
def test_packs_all_items_when_step_budget_is_exhausted(steps):
    rng = random.Random(steps)
    lengths = [rng.randint(300, 1000) for _ in range(900)] + [1] * 300 + [2048] * 3
    bins = pack_lengths(lengths, 2048, steps)
    assert sorted(sum(bins, ())) == sorted(lengths) and max(map(sum, bins)) <= 2048
    assert len(bins) <= len(best_fit_decreasing(lengths, 2048))


def test_packing_round_trips_all_documents(spark, plain_ids):
    rows = [(n, random_text(n, n % 40)) for n in range(300)] + [
        (400, " a" * 127),
        (401, " a" * 128),
        *make_edge_case_rows(),
    ]
    corpus_df = make_documents_df(spark, rows, (*CONFLICTING_COLUMNS, "shard", "ids"))
    packed = pack_documents(
        corpus_df, default_vocabulary_path(), max_tokens=128, shard_bytes=80_000
    ).collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = plain_ids(text)
        ends = range((len(ids) - 1) % 128 + 1, len(ids) + 1, 128)
        expected.update(
            (doc_id, n, max(end - 128, 0), *ids[max(end - 128, 0) : end])
            for n, end in enumerate(ends)
        )
    assert (
        Counter((*row[:3], *np.frombuffer(row.ids, "<u4").tolist()) for row in packed)
        == expected
    )

    sequence_lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[
            row.sequence_id
        ] and row.length * 4 == len(row.ids)
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 128
    assert len(sequence_lengths) <= 1.02 * bin_count_lower_bound(
        [row.length for row in packed], 128
    )

    rerun_df = pack_documents(
        corpus_df.repartition(2),
        default_vocabulary_path(),
        max_tokens=128,
        shard_bytes=80_000,
    )
    assert Counter(rerun_df.collect()) == Counter(packed)


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_is_distributed_across_all_shards(
    spark, monkeypatch, plain_ids, doc_id
):
    monkeypatch.setattr("barmill.llm.packing._COPIES_AT_ONCE", 70)
    rows = [(n, "a") for n in range(600)] + [(doc_id, "b")] * 300
    num_shards = 6
    corpus_df = make_documents_df(spark, rows, (*CONFLICTING_COLUMNS, "copy", "copies"))
    packed = pack_documents(
        corpus_df, default_vocabulary_path(), shard_bytes=10_000
    ).collect()
    actual = [(row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in packed]
    assert Counter(actual) == Counter(
        (row_id, *plain_ids(text)) for row_id, text in rows
    )
    assert len({row.sequence_id for row in packed}) == 1

    # Disable repacking: the shard can only be derived from sequence_id before underfull sequences are merged.
    monkeypatch.setattr(
        "barmill.llm.packing.repack_underfull", lambda by_shard, *_: by_shard
    )
    packed = pack_documents(
        corpus_df, default_vocabulary_path(), shard_bytes=10_000
    ).collect()
    actual = [(row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in packed]
    duplicates = [
        row for row, piece in zip(packed, actual) if piece == (doc_id, *plain_ids("b"))
    ]
    assert Counter(row.sequence_id % num_shards for row in duplicates) == dict.fromkeys(
        range(num_shards), 50
    )


def test_merges_underfull_sequences_across_shards(spark):
    corpus_df = make_documents_df(spark, [(n, " a" * (n % 50)) for n in range(600)])
    packed = pack_documents(
        corpus_df, default_vocabulary_path(), max_tokens=128, shard_bytes=2000
    ).collect()
    assert len({row.sequence_id for row in packed}) == bin_count_lower_bound(
        [row.length for row in packed], 128
    )
    assert sorted(row.doc_id for row in packed) == list(range(600))
    for prev, row in pairwise(packed):
        assert row.offset == (
            prev.offset + prev.length if row.sequence_id == prev.sequence_id else 0
        )
        assert row.offset + row.length <= 128


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), default_vocabulary_path()
        ).collect()
        == []
    )
