"""Score documents with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates of every order. The
weights are bucketed by the length of the longest context seen in training and the log2 of its count. They are fitted
by expectation-maximisation (EM) on leave-one-out counts: each training document's own counts are subtracted from the
corpus counts, so every training document contributes to both the counts and the weights.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, coalesce, col, expr, inline, lit

from barmill.llm.arrays import lengths_to_offsets, to_list_array, segment_sums
from barmill.llm.columns import document_id, sanitized_text
from barmill.llm.ngram_counts import (
    Block,
    corpus_counts,
    encode_blocks,
    pack,
    lag_within_documents,
    unpack,
    unpack_all,
)
from barmill.llm.tables import settle
from barmill.operators.skew import repartition_for_fan_out

# Held-out tokens are grouped into cells by bucket and the log2 bin of each estimate. The order bounds the cell count.
MAX_ORDER = 3
_OCTAVES = 64
_TOLERANCE = 1e-8


def _log2_bucket(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def compute_ml_estimates(
    counts: Sequence[np.ndarray],
    offsets: np.ndarray,
    n_documents: int,
    n_tokens: int | np.ndarray,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and maximum-likelihood estimates, given the ``counts`` of the n-grams ending at it.

    The context count is the count of the (n-1)-gram ending one token earlier, or ``n_documents`` at a document's start.
    """
    buckets = np.zeros(offsets[-1], np.int32)
    estimates = [counts[0] / np.maximum(n_tokens, 1)]
    for context_length in range(1, len(counts)):
        context_counts = lag_within_documents(
            counts[context_length - 1], offsets, n_documents
        )
        estimates.append(counts[context_length] / np.maximum(context_counts, 1))
        buckets = np.where(
            context_counts > 0,
            context_length * _OCTAVES + _log2_bucket(context_counts),
            buckets,
        )
    return buckets, estimates


def fit_interpolation_weights(
    buckets: np.ndarray, token_counts: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Fit bucket x component mixture weights by EM, given each cell's ``token_counts`` and component ``probs``.

    Each component with a known context gets a pseudocount of one. The log-likelihood is concave, so EM converges.
    """
    order = probs.shape[1] - 1
    prior = (
        np.arange(order + 1) <= np.arange(order * _OCTAVES)[:, None] // _OCTAVES + 1
    ).astype(float)
    weights = prior / prior.sum(axis=1, keepdims=True)
    prev_log_likelihood = -np.inf
    while True:
        weighted_probs = weights[buckets] * probs
        mixture = weighted_probs.sum(axis=1)
        log_likelihood = (token_counts * np.log(mixture)).sum() + np.log(
            weights[prior > 0]
        ).sum()
        if log_likelihood - prev_log_likelihood <= _TOLERANCE * token_counts.sum():
            return weights
        expected_counts = prior + np.stack(
            [
                np.bincount(buckets, p * token_counts / mixture, len(prior))
                for p in weighted_probs.T
            ],
            axis=1,
        )
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        prev_log_likelihood = log_likelihood


def _held_out_cells(
    buckets: np.ndarray, estimates: Sequence[np.ndarray]
) -> pa.StructArray:
    cell_ids = buckets.astype(np.int64)
    for estimate in estimates:
        cell_ids = cell_ids * _OCTAVES + _log2_bucket(estimate * 2.0 ** (_OCTAVES - 2))
    encoded = pa.array(cell_ids).dictionary_encode()
    indices = encoded.indices.to_numpy().astype(np.intp)
    n_cells = len(encoded.dictionary)
    totals = np.stack(
        [np.bincount(indices, estimate, n_cells) for estimate in estimates], axis=1
    ).astype(float)
    totals = to_list_array(totals.ravel(), np.arange(n_cells + 1) * len(estimates))
    return pa.StructArray.from_arrays(
        [encoded.dictionary, np.bincount(indices), totals], ["cell", "tokens", "totals"]
    )


def _annotate_blocks(
    blocks: DataFrame,
    ngram_counts: DataFrame,
    order: int,
    n_documents: int,
    n_tokens: int,
) -> DataFrame:
    """Return, per block, the corpus ``counts`` of each order at each token and the ``cells`` of its held-out tokens."""

    def annotate_block(block_table: pa.Table, shard_counts: pa.Table) -> pa.Table:
        block = Block.read(block_table)
        shard_counts = shard_counts.sort_by("shard")
        lengths = np.diff(block.borders)
        is_training = np.repeat(block.training, lengths)
        packed_counts, held_out_counts = [], []
        for n in range(1, order + 1):
            ngram_indices = block.grams(n)[1]
            counts = unpack_all(shard_counts.filter(pc.field("order") == n)["counts"])[
                ngram_indices
            ]
            packed_counts.append(pack(counts))
            held_out_counts.append(
                counts - block.uses_in_own_document(ngram_indices) * is_training
            )
        buckets, estimates = compute_ml_estimates(
            held_out_counts,
            block.borders,
            n_documents - 1,
            n_tokens - np.repeat(lengths, lengths),
        )
        cells = _held_out_cells(
            buckets[is_training], [estimate[is_training] for estimate in estimates]
        )
        with_counts = block_table.select(
            ["doc_ids", "training", "lengths"]
        ).append_column("counts", pa.array([packed_counts]))
        return with_counts.append_column(
            "cells", to_list_array(cells, np.array([0, len(cells)]))
        )

    cogrouped = (
        repartition_for_fan_out(blocks, "block")
        .groupBy("block")
        .cogroup(repartition_for_fan_out(ngram_counts, "block").groupBy("block"))
    )
    return cogrouped.applyInArrow(
        annotate_block,
        "doc_ids array<long>, training array<boolean>, lengths array<long>, counts array<binary>, "
        "cells array<struct<cell: long, tokens: long, totals: array<double>>>",
    )


@dataclass(frozen=True)
class ScoredCorpus:
    """Document scores and the fitted model parameters."""

    scores: DataFrame
    vocabulary_size: int
    weights: np.ndarray  # bucket x (uniform, unigram, bigram, ...)


def _fit_held_out_weights(
    annotated_blocks: DataFrame, order: int, uniform_prob: float
) -> np.ndarray:
    """Fit the weights using each cell's mean estimates. Fall back to the uniform distribution if there are no cells."""
    means = [
        (F.sum(col("totals")[i]) / F.sum("tokens")).alias(f"mean_{i}")
        for i in range(order)
    ]
    cell_stats = (
        annotated_blocks.select(inline("cells"))
        .groupBy("cell")
        .agg(F.sum("tokens"), *means)
        .toArrow()
    )
    cell_ids, token_counts, *estimates = (
        column.to_numpy() for column in cell_stats.sort_by("cell").columns
    )
    if not len(cell_ids):
        return np.eye(1, order + 1)
    return fit_interpolation_weights(
        cell_ids // _OCTAVES**order,
        token_counts,
        np.column_stack([np.full(len(cell_ids), uniform_prob), *estimates]),
    )


def score_documents(
    documents: DataFrame,
    training: Column,
    order: int = 3,
    block_bytes: int = 6 << 20,
    shard_tokens: int = 1 << 21,
) -> ScoredCorpus:
    """Train on the documents where ``training`` is true, then score all documents.

    Text is split on ASCII whitespace, with A-Z lowercased and an end-of-document token appended. The scores have one
    row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score``, ``score`` and ``perplexity``. Both scores are log10 probabilities of the whole
    text: ``score`` under the model, and ``base_score`` under a unigram model with add-0.5 smoothing. Out-of-vocabulary
    words share one vocabulary entry. Training documents score higher than others, since the model has seen them.

    Null or empty text has only the end token, and long text is not truncated. A null ``training`` is treated as false.
    IDs are passed through, so they may be null or duplicated, and duplicate rows are each counted. With no training
    documents, every score is 0. Empty input gives empty output. Other columns are ignored.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}.")
    texts = documents.select(
        document_id(),
        sanitized_text(),
        coalesce(training, lit(False)).alias("training"),
    )
    blocks = encode_blocks(texts, block_bytes)
    corpus_stats = blocks.select(inline(arrays_zip("training", "lengths"))).selectExpr(
        "sum(lengths)", "sum(IF(training, lengths, 0))", "count_if(training)"
    )
    n_tokens, n_train_tokens, n_train_docs = (
        value or 0 for value in corpus_stats.first()
    )
    n_shards = n_tokens // shard_tokens + 1
    counts_by_order = [
        corpus_counts(blocks, n, n_shards).withColumn("order", lit(n))
        for n in range(1, order + 1)
    ]
    vocab_size = counts_by_order[0].agg(F.sum("distinct")).first()[0] or 0
    annotated_blocks = _annotate_blocks(
        blocks,
        reduce(DataFrame.union, counts_by_order),
        order,
        n_train_docs,
        n_train_tokens,
    )
    annotated_blocks = settle(annotated_blocks, rows_per_task=4)
    uniform_prob = 1 / (vocab_size + 1)
    weights = _fit_held_out_weights(annotated_blocks, order, uniform_prob)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, is_training, lengths, packed_counts in zip(*batch.columns):
                counts = [
                    unpack(packed).view(np.int64) for packed in packed_counts.as_py()
                ]
                offsets = lengths_to_offsets(lengths.values)
                buckets, estimates = compute_ml_estimates(
                    counts, offsets, n_train_docs, n_train_tokens
                )
                token_probs = sum(
                    weight[buckets] * prob
                    for weight, prob in zip(weights.T, (uniform_prob, *estimates))
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values,
                        "held_out": pc.invert(is_training.values),
                        "n_tokens": lengths.values,
                        "n_known": segment_sums(counts[0] > 0, offsets),
                        "train_tokens": np.full(len(doc_ids), n_train_tokens),
                        "base_score": segment_sums(
                            np.log10(
                                (counts[0] + 0.5)
                                / (n_train_tokens + 0.5 * (vocab_size + 1))
                            ),
                            offsets,
                        ),
                        "score": segment_sums(np.log10(token_probs), offsets),
                    }
                )

    scores = annotated_blocks.drop("cells").mapInArrow(
        score_batches,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double",
    )
    return ScoredCorpus(
        scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)")),
        vocab_size,
        weights,
    )
