"""Test the interpolated n-gram language model against an in-memory reference implementation."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from barmill.llm.language_model import fit_interpolation_weights, score_documents
from barmill.llm.ngram_counts import pack, unpack
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    tokenize,
)


def generate_markov_text(seed: int) -> str:
    """Generate text in which most words are determined by the previous two."""
    rng, word_ids = random.Random(seed), [0, seed % 5]
    for _ in range(rng.randrange(60)):
        word_ids.append(
            (word_ids[-1] * 3 + word_ids[-2] + 1) % 17
            if rng.random() < 0.7
            else int(rng.paretovariate(0.6))
        )
    return " ".join(f"{rng.choice('wW')}{word_id}" for word_id in word_ids)


def trigrams(text: str | None) -> list[tuple]:
    tokens = [" start", " start", *tokenize(text), " end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def count_ngrams(texts) -> Counter:
    """Count n-grams and their contexts. Context keys end in None."""
    ngrams = [
        ngram[start:]
        for text in texts
        for ngram in trigrams(text)
        for start in range(3)
    ]
    return Counter(ngrams) + Counter((*ngram[:-1], None) for ngram in ngrams)


def compute_bucket_and_probabilities(
    ngram: tuple, get_count, uniform_prob: float
) -> tuple[int, list[float]]:
    context_counts = [get_count((*ngram[start:-1], None)) for start in (2, 1, 0)]
    max_context_length = max(
        length for length in range(3) if context_counts[length] or not length
    )
    probs = [
        get_count(ngram[start:]) / max(context_count, 1)
        for start, context_count in zip((2, 1, 0), context_counts)
    ]
    return max_context_length and max_context_length * 64 + context_counts[
        max_context_length
    ].bit_length(), [uniform_prob, *probs]


ROWS = [(n, generate_markov_text(n)) for n in range(400)] + make_edge_case_rows()
TRAINING_TEXTS = [text for doc_id, text in ROWS if doc_id is not None and doc_id % 4]
NGRAM_COUNTS = count_ngrams(TRAINING_TEXTS)
VOCAB_SIZE = sum(len(ngram) == 1 for ngram in NGRAM_COUNTS) - 1


@pytest.fixture(scope="module")
def model(spark):
    corpus_df = make_documents_df(
        spark, ROWS, (*CONFLICTING_COLUMNS, "training", "score")
    )
    return score_documents(
        corpus_df, col("doc_id") % 4 != 0, block_bytes=9000, shard_tokens=5000
    )


def test_scores_match_reference_and_beat_baseline_on_held_out_texts(model):
    scores = model.scores.collect()
    texts_by_id = dict(ROWS)
    total_tokens = NGRAM_COUNTS[None,]
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    assert model.vocabulary_size == VOCAB_SIZE
    for row in scores:
        ngrams = trigrams(texts_by_id[row.doc_id])
        unigram_counts = [NGRAM_COUNTS[ngram[2:]] for ngram in ngrams]
        events = [
            compute_bucket_and_probabilities(
                ngram, NGRAM_COUNTS.__getitem__, 1 / (VOCAB_SIZE + 1)
            )
            for ngram in ngrams
        ]
        assert row[1:5] == (
            not (row.doc_id or 0) % 4,
            len(ngrams),
            np.count_nonzero(unigram_counts),
            total_tokens,
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((c + 0.5) / (total_tokens + (VOCAB_SIZE + 1) / 2))
                for c in unigram_counts
            )
        )
        assert row.score == pytest.approx(
            sum(math.log10(model.weights[bucket] @ probs) for bucket, probs in events)
        )
    held_out = [row for row in scores if row.held_out and row.n_tokens < 70]
    assert sum(row.score for row in held_out) > 0.7 * sum(
        row.base_score for row in held_out
    )


def test_weights_match_log_likelihood_of_per_token_fit(model):
    events = []
    for text in TRAINING_TEXTS:
        doc_counts = count_ngrams([text])
        events += [
            compute_bucket_and_probabilities(
                ngram,
                lambda key: NGRAM_COUNTS[key] - doc_counts[key],
                1 / (VOCAB_SIZE + 1),
            )
            for ngram in trigrams(text)
        ]
    buckets, probs = map(np.array, zip(*events))
    reference_weights = fit_interpolation_weights(buckets, np.ones(len(events)), probs)
    log_likelihoods = [
        np.log((weights[buckets] * probs).sum(axis=1)).mean()
        for weights in (model.weights, reference_weights)
    ]
    assert log_likelihoods[0] == pytest.approx(log_likelihoods[1], abs=1e-3)
    assert model.weights.sum(axis=1) == pytest.approx(1)
    assert not model.weights[:128, 3].any() and not model.weights[:64, 2].any()


def test_expectation_maximisation_recovers_a_known_mixture():
    probs = np.array([[0.5, 0.9], [0.5, 0.1]])
    weights = fit_interpolation_weights(
        np.zeros(2, int), 1e6 * probs @ [0.25, 0.75], probs
    )
    assert weights[0] == pytest.approx([0.25, 0.75], abs=0.005)


@pytest.mark.parametrize("values", [[], [0, 0], [255, 256], [2**64 - 1, 0, 5]])
def test_pack_unpack_round_trip(values):
    assert unpack(pack(np.array(values, np.uint64))).tolist() == values


@pytest.mark.parametrize("rows", [[], [(1, "a b")]])
def test_handles_empty_training_set(spark, rows):
    scores = score_documents(
        make_documents_df(spark, rows), lit(False), order=2
    ).scores.collect()
    assert scores == [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)] * len(rows)
