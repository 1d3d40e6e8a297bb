"""Substring deduplication by hashing lines or paragraphs (based on Wenzek et al. 2020).

Text units are normalised, hashed and grouped by digest across the corpus. The first occurrence of each is kept, and the
others are removed at their original offsets.

A passage pasted into the middle of a line changes that line's digest, so line hashing alone would miss it. Some word
n-grams are therefore also used as units. They start at anchors, shorter n-grams selected by content alone (winnowing,
Schleimer et al. 2003), so all copies of even the shortest passage share an anchor regardless of position. When the
context of a repeated anchor isn't yet known to be a duplicate, a second pass hashes every n-gram around it, in all
texts that contain the anchor, to find the exact word boundaries.
"""

from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from barmill.llm.arrays import (
    flat_bytes,
    slice_batches,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from barmill.llm.columns import (
    document_key,
    restore_columns,
    add_working_columns,
    sanitized_text,
)
from barmill.llm.tables import (
    bloom_left_join,
    bloom_inner_join,
    settle,
    split_by_bloom_filter,
)
from barmill.llm.words import hash_strings, hash_pairs, hash_ngrams, split_words

Unit = Literal["line", "paragraph"]

# Minimum number of newlines between two words that ends a unit.
_NEWLINES_BY_UNIT = {"line": 1, "paragraph": 2}
_SLICE_BYTES = 4 << 20
_SPANS_TYPE = "array<struct<start: int, end: int>>"
# ``*_again`` flags a repeat within the same text. ``start`` and ``end`` are code point offsets, up to the next word.
_UNIT_COLUMNS = (
    "digest long, digest_again boolean, anchor long, anchor_again boolean, "
    "ends_text boolean, first_word int, end_word int, start int, end int"
)
# The columns that locate a unit in its text, each with the aggregate used to merge spans.
_SPAN_AGGREGATES = {
    "first_word": F.min,
    "end_word": F.max,
    "start": F.min,
    "end": F.max,
    "ends_text": F.max,
}


def normalise(words: pa.Array) -> pa.Array:
    """Apply NFKD, lowercase, and strip accents and punctuation. Words that would become empty are left unchanged."""
    stripped = pc.replace_substring_regex(
        pc.utf8_lower(pc.utf8_normalize(words, "NFKD")), r"[\p{Mn}\pP]+", ""
    )
    return pc.if_else(pc.equal(stripped, ""), words, stripped)


def _rolling_extreme(
    ufunc: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the rolling minimum or maximum over ``window_size`` consecutive values."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = ufunc(values[:-step], values[step:])
        covered = covered + step
    return values


def _is_repeated_in_row(
    digests: np.ndarray, row_idx: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return a mask of the digests that already occurred at a different position in the same row."""
    keys = hash_pairs(digests.view(np.uint64), row_idx.astype(np.uint64))
    _, first_idx, inverse = np.unique(keys, return_index=True, return_inverse=True)
    return positions != positions[first_idx[inverse]]


class _TokenizedTexts:
    """Normalised words of a text column, indexed across all rows and mapped to their original offsets.

    Units are stored as the columns of a four-row array: first word index, exclusive end word index, digest and anchor
    digest. A unit that wasn't selected by winnowing is its own anchor.
    """

    def __init__(self, texts: pa.Array):
        self._data, self._byte_borders = flat_bytes(texts)
        words = split_words(texts)
        self._borders = words.borders
        self._starts = words.starts
        self._rows = parent_indices(words.borders)
        self._hashes = hash_strings(normalise(words.vocabulary))[words.ids]

    def whole(self, unit: Unit) -> np.ndarray:
        """Return all lines or paragraphs that contain at least one word."""
        next_words = np.searchsorted(self._starts, np.flatnonzero(self._data == 0x0A))
        offsets = np.union1d(
            np.flatnonzero(np.bincount(next_words) >= _NEWLINES_BY_UNIT[unit]),
            self._borders,
        )
        positional_hashes = hash_pairs(
            self._hashes, concat_ranges(0, np.diff(offsets)).view(np.uint64)
        )
        digests = segment_sums(positional_hashes.view(np.int64), offsets)
        return np.stack([offsets[:-1], offsets[1:], digests, digests])

    def winnowed(
        self, ngram_words: int, anchor_words: int, window_words: int
    ) -> np.ndarray:
        """Return an n-gram of ``ngram_words`` words for each anchor selected by winnowing.

        An anchor is the ``anchor_words``-gram with the smallest digest in a window of ``window_words`` words. Each
        n-gram starts at its anchor, or earlier if it would otherwise run past the end of the text.
        """
        digests = hash_ngrams(self._hashes, anchor_words)
        num_candidates = window_words - anchor_words + 1
        minima = _rolling_extreme(np.minimum, digests, num_candidates)
        minima = np.where(
            self._rows[: len(minima)] == self._rows[window_words - 1 :], minima, 0
        )
        # A digest is >= the minimum of each window containing it, so it is a window minimum iff it equals the largest.
        largest_minima = _rolling_extreme(
            np.maximum, np.pad(minima, num_candidates - 1), num_candidates
        )
        anchors = np.flatnonzero(largest_minima[: len(digests)] == digests)
        starts = np.minimum(
            anchors, self._borders[self._rows[anchors] + 1] - ngram_words
        )
        ngram_digests = hash_ngrams(self._hashes, ngram_words)[starts]
        return np.stack(
            [
                starts,
                starts + ngram_words,
                ngram_digests.view(np.int64),
                digests[anchors].view(np.int64),
            ]
        )

    def probed(self, probes: pa.ListArray, ngram_words: int) -> np.ndarray:
        """Return all n-grams that start between a probe's ``lowest`` and ``highest`` word index, inclusive."""
        row_idx = parent_indices(probes.offsets.to_numpy())
        lower, upper = (
            self._borders[row_idx] + bound.to_numpy()
            for bound in probes.flatten().flatten()
        )
        lower = np.maximum(lower, self._borders[row_idx])
        upper = np.minimum(upper, self._borders[row_idx + 1] - ngram_words)
        starts = np.unique(concat_ranges(lower, np.maximum(upper - lower + 1, 0)))
        digests = hash_ngrams(self._hashes, ngram_words)[starts].view(np.int64)
        return np.stack([starts, starts + ngram_words, digests, digests])

    def describe(self, units: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return each unit's source row index and its ``_UNIT_COLUMNS`` values."""
        first_word, end_word, digests, anchors = units
        row_idx = self._rows[first_word]
        continuation_bytes = np.flatnonzero(self._data >> 6 == 2)
        byte_ends = np.minimum(
            np.append(self._starts, len(self._data))[end_word],
            self._byte_borders[row_idx + 1],
        )
        byte_offsets = (
            self._byte_borders[row_idx],
            self._starts[first_word],
            byte_ends,
        )
        text_start, start, end = (
            offset - np.searchsorted(continuation_bytes, offset)
            for offset in byte_offsets
        )
        return row_idx, {
            "digest": digests,
            # The last anchors of a text can share one n-gram, which must not count as a duplicate of itself.
            "digest_again": _is_repeated_in_row(digests, row_idx, first_word),
            "anchor": anchors,
            "anchor_again": _is_repeated_in_row(
                anchors, row_idx, np.arange(len(row_idx))
            ),
            "ends_text": end_word == self._borders[row_idx + 1],
            "first_word": (first_word - self._borders[row_idx]).astype(np.int32),
            "end_word": (end_word - self._borders[row_idx]).astype(np.int32),
            "start": (start - text_start).astype(np.int32),
            "end": (end - text_start).astype(np.int32),
        }


def _extract_units(
    texts: DataFrame,
    select_units: Callable[[_TokenizedTexts, pa.RecordBatch], np.ndarray],
) -> DataFrame:
    """Return ``document``, ``rank`` and ``_UNIT_COLUMNS`` for the units that ``select_units`` finds in each batch."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            words = _TokenizedTexts(batch["text"])
            row_idx, columns = words.describe(select_units(words, batch))
            yield pa.record_batch(
                {
                    "document": batch["document"].take(row_idx),
                    "rank": batch["rank"].take(row_idx),
                    **columns,
                }
            )

    return texts.mapInArrow(
        extract_partition,
        f"{texts.select('document', 'rank').schema.toNullable().toDDL()}, {_UNIT_COLUMNS}",
    )


def _find_repeated_units(
    units: DataFrame, key: str = "digest", least_uses: int = 2
) -> DataFrame:
    """Keep units whose ``key`` occurs at least ``least_uses`` times, adding a ``uses`` count and a ``later`` flag."""
    key_stats = units.groupBy(key).agg(
        F.min("rank").alias("earliest"), count("*").alias("uses")
    )
    matched = bloom_inner_join(
        units, key_stats.filter(col("uses") >= least_uses), key, "uses"
    )
    is_duplicate = expr(
        f"{key}_again OR (earliest IS NOT NULL AND NOT rank <=> earliest)"
    )
    return matched.withColumn("later", is_duplicate).drop("earliest", f"{key}_again")


def _with_runs(units: DataFrame) -> DataFrame:
    """Deduplicate units and add ``run``, the merged span of each chain of overlapping or adjacent units."""
    # collect_set deduplicates the units of repeated rows before the shuffle, and the windows reuse its partitioning.
    grouped = units.groupBy("document").agg(
        collect_set(struct(*units.drop("document").columns)).alias("units")
    )
    doc_window = Window.partitionBy("document").orderBy("first_word", "end_word")
    prev_max_end = F.max("end_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_start = when(
        col("first_word") > coalesce(prev_max_end, lit(-1)), col("first_word")
    )
    with_starts = grouped.select("document", inline("units")).withColumn(
        "opening", run_start
    )
    run_window = Window.partitionBy("document", "opening")
    run = struct(
        *(
            agg_fn(name).over(run_window).alias(name)
            for name, agg_fn in _SPAN_AGGREGATES.items()
        )
    )
    return (
        with_starts.withColumn("opening", F.max("opening").over(doc_window))
        .withColumn("run", run)
        .drop("opening")
    )


def _build_probes(
    candidates: DataFrame, unresolved: DataFrame, lookback: int, lookahead: int
) -> DataFrame:
    """Build ``probes`` per ``document``: n-gram start ranges around each occurrence of an ``unresolved`` anchor.

    The first text to contain an n-gram may not be the first to contain its anchor, so every occurrence must be probed.
    """
    anchors = unresolved.select("anchor", "anchor_uses").distinct()
    occurrences = bloom_inner_join(
        candidates.select("document", "anchor", "first_word"),
        anchors,
        "anchor",
        "anchor_uses",
    )
    probe = struct(
        (col("first_word") - lookback).alias("lowest"),
        (col("first_word") + lookahead).alias("highest"),
    )
    return occurrences.groupBy("document").agg(collect_set(probe).alias("probes"))


def _find_duplicate_spans(
    texts: DataFrame, unit: Unit, ngram_words: int, sure_words: int | None
) -> DataFrame:
    """Return ``document`` and the ``_SPAN_AGGREGATES`` columns of previously seen text. Spans may overlap."""
    if sure_words is None:
        lines = _extract_units(texts, lambda words, _: words.whole(unit)).drop(
            "anchor", "anchor_again"
        )
        return (
            _find_repeated_units(lines)
            .filter("later")
            .select("document", *_SPAN_AGGREGATES)
        )
    # Shorter anchors mean fewer anchors but more matches outside duplicate passages. The result is the same.
    anchor_words = min(ngram_words, sure_words - sure_words // 4)
    lookback = sure_words - anchor_words
    lookahead = sure_words - ngram_words
    units = _extract_units(
        texts,
        lambda words, _: np.hstack(
            [words.whole(unit), words.winnowed(ngram_words, anchor_words, sure_words)]
        ),
    )
    candidates = settle(
        _find_repeated_units(units, "anchor").withColumnsRenamed(
            {"uses": "anchor_uses", "later": "anchor_later"}
        )
    )
    flagged = _find_repeated_units(candidates, least_uses=1).filter("anchor_later")
    flagged = settle(
        flagged.select("document", "anchor", "anchor_uses", "later", *_SPAN_AGGREGATES)
    )
    from_start = col("first_word") - col("run.first_word")
    from_end = col("run.end_word") - col("end_word")
    boundary_units = settle(
        _with_runs(flagged.filter("later")).filter(
            (from_start <= lookback) | (from_end < lookahead)
        )
    )
    may_extend = ((from_start < lookback) & (col("run.first_word") > 0)) | (
        (from_end < lookahead) & ~col("run.ends_text")
    )
    unresolved = flagged.filter("NOT later").unionByName(
        boundary_units.filter(may_extend).drop("run")
    )
    probes = settle(
        _build_probes(
            candidates,
            unresolved.filter(col("end_word") - col("first_word") == ngram_words),
            lookback,
            lookahead,
        )
    )
    probed_texts = split_by_bloom_filter(texts, probes, "document")[0].join(
        probes.hint("merge"), "document"
    )
    ngrams = _extract_units(
        probed_texts, lambda words, batch: words.probed(batch["probes"], ngram_words)
    )
    repeated_ngrams = _find_repeated_units(
        settle(ngrams.drop("anchor", "anchor_again"))
    )
    runs = boundary_units.select("document", "run.*")
    return runs.union(repeated_ngrams.filter("later").select(*runs.columns))


def _merge_spans(duplicate_spans: DataFrame, min_words: int) -> DataFrame:
    """Merge overlapping or adjacent spans per ``document``, returning sorted ``spans`` of at least ``min_words``."""
    long_runs = _with_runs(duplicate_spans).filter(
        col("run.end_word") - col("run.first_word") >= min_words
    )
    spans = sort_array(collect_set(struct("run.start", "run.end")))
    return long_runs.groupBy("document").agg(spans.alias("spans"))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text with its spans removed, or null if it has no spans."""

    def strip_spans(text: str, text_spans: list[dict]) -> str:
        starts = [0, *(span["end"] for span in text_spans)]
        ends = [*(span["start"] for span in text_spans), len(text)]
        return "".join(text[start:end] for start, end in zip(starts, ends))

    pairs = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [
            strip_spans(text, text_spans) if text_spans else None
            for text, text_spans in pairs
        ],
        pa.string(),
    )


def remove_repeated_passages(
    documents: DataFrame,
    rank: Column | None = None,
    unit: Unit = "line",
    min_words: int = 40,
    sure_words: int | None = 40,
) -> DataFrame:
    """Remove units that occur earlier in the same document or in one of lower ``rank`` (``doc_id`` by default).

    Only runs of duplicate units with at least ``min_words`` words are removed, which preserves headings and stock
    phrases. A duplicate of ``sure_words`` or more words is always removed in full, wherever it starts. Setting
    ``sure_words`` above ``min_words`` saves work, but finds only some of the shorter duplicates within lines. With
    ``sure_words=None``, only whole lines or paragraphs are compared.

    Every input row is returned with the remaining ``text``, ``removed_spans`` as code point offsets into the original
    text (zero-based, ``end`` exclusive), and ``n_chars_removed``. Input columns with these names are replaced.

    Texts that are null or have no words are unchanged, and long texts are processed in full. Null ranks sort last. Rows
    of equal rank, such as duplicate rows, are not deduplicated against each other. Empty input gives empty output.
    """
    if unit not in _NEWLINES_BY_UNIT or not 1 <= min_words <= (sure_words or min_words):
        raise ValueError(
            "The unit must be 'line' or 'paragraph', and min_words from 1 to sure_words."
        )

    texts = documents.select(
        document_key(),
        (col("doc_id") if rank is None else rank).alias("rank"),
        sanitized_text(),
    )
    removals = _merge_spans(
        _find_duplicate_spans(texts, unit, min_words, sure_words), min_words
    )
    joined = bloom_left_join(
        add_working_columns(documents, document=document_key(), text=col("text")),
        settle(removals),
        "document",
    )
    deduped_text = arrow_udf(_remove_spans, "string")(
        when(isnotnull("spans"), sanitized_text()), "spans"
    )
    spans = coalesce("spans", array().cast(_SPANS_TYPE))
    return restore_columns(
        joined,
        documents,
        text=coalesce(deduped_text, "text"),
        removed_spans=spans,
        n_chars_removed=aggregate(
            spans, lit(0), lambda total, span: total + span.end - span.start
        ),
    )
