"""Language identification using error-correcting output codes (Dietterich and Bakiri 1995).

Each language is assigned a codeword. For each bit, a binary naive Bayes classifier over hashed byte n-grams separates
the languages coded 1 from those coded -1. The prediction is the codeword with the lowest loss against the classifiers'
margins, with each bit weighted by its accuracy on that language (loss-weighted decoding, Escalera et al. 2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    count_distinct,
    get,
    lit,
    pmod,
    xxhash64,
)

from barmill.functions.evaluation import evaluate_once
from barmill.llm.arrays import (
    flat_bytes,
    slice_batches,
    parent_indices,
    mix64,
    segment_sums,
)
from barmill.llm.columns import restore_columns, add_working_columns, sanitized_text
from barmill.llm.tables import settle
from barmill.llm.words import split_words

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_FEATURE_BITS = 17
_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_BYTES = 4
_SLICE_BYTES = 4 << 20

# Weight of the mean distribution over all languages when smoothing a language's n-gram distribution.
_SMOOTHING = 0.02
# Added to the text length when normalizing margins per byte, which shrinks the margins of very short texts.
_NEUTRAL_BYTES = 10
# Target margin for a typical long text, and the scale factor from a codeword's loss to its log-odds.
_SHARPNESS = 4
# Weights are quantized to integer multiples of this, so that their sums don't depend on how texts are batched.
_WEIGHT_UNIT = 2.0**-12


class _ByteNgrams:
    """Hashed 1- to 4-byte n-grams over the lowercased letters of each distinct word, space-padded on both sides."""

    def __init__(self, texts: pa.Array):
        self._words = words = split_words(texts)
        letters = pc.utf8_trim(
            pc.replace_substring_regex(
                pc.utf8_lower(words.vocabulary), r"[^\pL\pM]+", " "
            ),
            " ",
        )
        has_letter = pc.match_substring_regex(letters, r"\pL")
        data, self._borders = flat_bytes(
            pc.if_else(
                has_letter, pc.binary_join_element_wise("", letters, "", " "), ""
            )
        )
        remaining_bytes = np.repeat(
            self._borders[1:], np.diff(self._borders)
        ) - np.arange(len(data))
        # One row per n-gram length. N-grams that cross a word boundary map to a trailing zero-weight feature.
        self._features = np.empty((_MAX_NGRAM_BYTES, len(data)), np.intp)
        ngram = np.zeros(len(data), np.uint32)
        for offset in range(_MAX_NGRAM_BYTES):
            ngram = ngram << 8 | np.roll(data, -offset)
            hashed = ngram * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS
            self._features[offset] = np.where(
                (remaining_bytes > offset) & (ngram != 0x20), hashed, _FEATURES
            )
        self.sizes = self._per_text(np.diff(self._borders))

    def _per_text(self, word_values: np.ndarray) -> np.ndarray:
        return segment_sums(word_values[self._words.ids], self._words.borders)

    def counts(self) -> np.ndarray:
        """Count the occurrences of each feature across all texts."""
        word_counts = np.bincount(self._words.ids)[parent_indices(self._borders)]
        return sum(
            np.bincount(row, word_counts, _FEATURES + 1) for row in self._features
        )[:-1].astype(np.int64)

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights for each text."""
        return self._per_text(
            segment_sums(sum(weights[row] for row in self._features), self._borders)
        )


def codewords(num_languages: int) -> np.ndarray:
    """Build a code matrix of 1 and -1 with one row per language.

    Uses an exhaustive code for up to five languages, and otherwise the best separated of a set of random codes.
    """
    if num_languages <= 5:
        return (
            2
            * (
                np.arange(1, 2 ** max(num_languages - 1, 0))
                >> np.arange(num_languages)[:, None]
                & 1
            )
            - 1
        )
    trials = 200
    bits = math.ceil(10 * math.log2(num_languages))
    draws = mix64(np.arange(trials * num_languages * bits, dtype=np.uint64)).reshape(
        trials, num_languages, bits
    )
    codes = np.where(draws.argsort(axis=1) % 2, 1, -1)
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max()
    )


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model trained by ``fit_languages``."""

    languages: tuple[str, ...]
    code: np.ndarray  # Code matrix, shape (languages, bits)
    weights: np.ndarray  # Classifier weights, shape (bits, features)
    trust: np.ndarray  # Decoding weights, shape (languages, bits); each row sums to 1

    def margins(self, ngrams: _ByteNgrams) -> np.ndarray:
        """Return the classifier margins, with shape (texts, bits)."""
        totals = np.array([ngrams.totals(weights) for weights in self.weights]).reshape(
            -1, len(ngrams.sizes)
        )
        return (totals * _WEIGHT_UNIT / (ngrams.sizes + _NEUTRAL_BYTES)).T

    def decode(self, texts: pa.Array, min_gap: float) -> pa.StructArray:
        """Return the language of each text's nearest codeword, its probability and an ambiguity flag.

        The flag is set if the language is undetermined or the top two probabilities differ by less than ``min_gap``.
        """
        ngrams = _ByteNgrams(texts)
        margins = self.margins(ngrams)
        # The extra last class is "undetermined", which gets probability 1 when no language is possible.
        odds = np.zeros((len(texts), len(self.languages) + 1))
        for language_idx, (codeword, decoding_weights) in enumerate(
            zip(self.code, self.trust)
        ):
            loss = (np.logaddexp(0, -margins * codeword) * decoding_weights).sum(axis=1)
            odds[:, language_idx] = np.exp(-_SHARPNESS * loss) * (ngrams.sizes > 0)
        odds[:, -1] = undetermined = ~odds.any(axis=1)
        sorted_probs = np.sort(odds / odds.sum(axis=1, keepdims=True))
        score = np.where(undetermined, 0.0, sorted_probs[:, -1])
        gap = score - sorted_probs[:, :-1].max(axis=1, initial=0)
        labels = pa.array([*self.languages, UNDETERMINED]).take(odds.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, score, undetermined | (gap < min_gap)], ["lang", "score", "flag"]
        )


def _sample_by_language(
    labelled_df: DataFrame, rows_per_language: int
) -> tuple[tuple[str, ...], DataFrame]:
    """Return the language labels and a deduplicated, stratified sample selected by text hash.

    The sample has the columns ``language`` (an index into the labels) and ``text``.
    """
    valid_df = labelled_df.select(col("lang").cast("string"), sanitized_text()).filter(
        "lang IS NOT NULL"
    )
    # Duplicate texts are sampled together and then deduplicated, so the sampling fraction must use distinct counts.
    text_counts = sorted(
        valid_df.groupBy("lang")
        .agg(count_distinct(xxhash64("text")))
        .take(MAX_LANGUAGES + 1)
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    languages = tuple(name for name, _ in text_counts)
    language_idx = (
        array_position(lit(list(languages)).cast("array<string>"), col("lang")) - 1
    ).cast("int")
    fraction = get(
        lit([rows_per_language / count for _, count in text_counts]).cast(
            "array<double>"
        ),
        language_idx,
    )
    sample_df = valid_df.filter(
        pmod(xxhash64("text"), lit(1 << 40)) < fraction * (1 << 40)
    )
    return languages, settle(
        sample_df.select(language_idx.alias("language"), "text").distinct(),
        rows_per_task=10_000,
    )


def _totals_by_language(df: DataFrame, shape: tuple[int, int], stats_fn) -> np.ndarray:
    """Sum the integer vectors that ``stats_fn`` computes from n-grams, returning a matrix with one row per language."""

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            for language in pc.unique(batch["language"]):
                values = stats_fn(
                    _ByteNgrams(
                        batch["text"].filter(pc.equal(batch["language"], language))
                    )
                )
                indices = np.flatnonzero(values)
                yield pa.record_batch(
                    {
                        "cell": language.as_py() * shape[1] + indices,
                        "value": values[indices],
                    }
                )

    cell_totals = (
        df.mapInArrow(compute_partials, "cell long, value long")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    return np.bincount(
        *(column.to_numpy() for column in cell_totals.columns), math.prod(shape)
    ).reshape(shape)


def _bit_weights(probs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute one bit's feature log-odds, centered midway between the closest languages of the two classes."""
    pooled = probs.mean(axis=0)
    seen = np.flatnonzero(pooled)
    p_pos, p_neg = (
        probs[labels == label][:, seen].mean(axis=0) + _SMOOTHING * pooled[seen]
        for label in (1, -1)
    )
    log_odds = np.log(p_pos / p_neg)
    expected_scores = probs[:, seen] @ log_odds
    midpoint = (
        expected_scores[labels > 0].min() + expected_scores[labels < 0].max()
    ) / 2
    ngrams_per_byte = _MAX_NGRAM_BYTES - 1
    scale = _SHARPNESS / max(
        np.abs(expected_scores - midpoint).mean() * ngrams_per_byte, 0.01
    )
    weights = np.zeros(_FEATURES + 1, np.int32)
    weights[seen] = np.rint((log_odds - midpoint) * scale / _WEIGHT_UNIT)
    return weights


def fit_languages(
    labelled_df: DataFrame, rows_per_language: int = 2000
) -> LanguageModel:
    """Train a model on ``text`` and non-null ``lang``, sampling up to roughly ``rows_per_language`` texts per language.

    Texts are deduplicated and all languages are weighted equally. Counting runs on the executors; the data collected
    to the driver is bounded by the number of features and by ``MAX_LANGUAGES``.
    """
    languages, sample_df = _sample_by_language(labelled_df, rows_per_language)
    code = codewords(len(languages))
    counts = _totals_by_language(
        sample_df, (len(languages), _FEATURES), _ByteNgrams.counts
    )
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    model = LanguageModel(
        languages,
        code,
        np.array([_bit_weights(probs, labels) for labels in code.T]),
        np.abs(code),
    )

    def count_votes(ngrams: _ByteNgrams) -> np.ndarray:
        return np.append(
            np.sign(model.margins(ngrams)).sum(axis=0), len(ngrams.sizes)
        ).astype(np.int64)

    vote_totals = _totals_by_language(
        sample_df, (len(languages), code.shape[1] + 1), count_votes
    )
    accuracy = (1 + code * vote_totals[:, :-1] / (vote_totals[:, -1:] + 2)) / 2
    return replace(model, trust=accuracy / accuracy.sum(axis=1, keepdims=True))


def identify_languages(
    df: DataFrame, model: LanguageModel, min_gap: float = 0.2
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and ``ambiguous``, computed from the full ``text`` only.

    A text is ambiguous if the top two scores differ by less than ``min_gap``, as happens with an even mix of two
    languages or an unknown script. Ties are broken by language name, ascending.

    A text that is null or has no letters is labelled ``und`` and ambiguous with a score of 0, as is every text if the
    model has no languages. Rows are classified independently, so duplicate rows get identical results and empty input
    gives empty output. Input columns with the same names as the output columns are overwritten.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(
        (model.languages, model.code, model.weights, model.trust)
    )

    @arrow_udf("lang string, score double, flag boolean")
    def predict(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(*broadcast_model.value)
        slices = slice_batches([pa.record_batch({"text": texts})], _SLICE_BYTES)
        return pa.concat_arrays(
            [local_model.decode(batch["text"], min_gap) for batch in slices]
        )

    predictions_df = add_working_columns(df, text=sanitized_text()).select(
        "*", evaluate_once(found=predict("text"))
    )
    pred = col("found")
    return restore_columns(
        predictions_df,
        df,
        lang_pred=pred["lang"],
        score=pred["score"],
        ambiguous=pred["flag"],
    )
