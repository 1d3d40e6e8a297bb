"""Line deduplication over sliding windows of lines (Raffel et al. 2020), using only built-in DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    inline,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from barmill.functions.evaluation import evaluate_once
from barmill.llm.columns import document_key, restore_columns, add_working_columns
from barmill.llm.tables import bloom_left_join, lookup_join, settle

_WHITE_SPACE = " \t\v\f\r"
_RANGES_TYPE = "array<struct<start:int,end:int>>"


def _range(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _hash_line_windows(documents: DataFrame, window_lines: int) -> DataFrame:
    """Return ``document``, a 128-bit ``digest`` and the ``lines`` range for each sliding window of non-blank lines."""

    def to_numbered_line(line: Column, line_number: Column) -> Column:
        return struct(
            btrim(line, lit(_WHITE_SPACE)).alias("content"), line_number.alias("number")
        )

    def hash_window(start: Column) -> Column:
        lines = [col("filled")[start + offset] for offset in range(window_lines)]
        hashes = [
            xxhash64(lit(half), *(line.content for line in lines)).alias(half)
            for half in ("high", "low")
        ]
        line_range = _range(lines[0].number, lines[-1].number + 1)
        return struct(struct(*hashes).alias("digest"), line_range.alias("lines"))

    non_blank_lines = F.filter(
        transform(split("text", "\n"), to_numbered_line),
        lambda line: line.content != "",
    )
    last_start = size("filled") - window_lines
    windows = when(
        last_start >= 0, transform(sequence(lit(0), last_start), hash_window)
    )
    return documents.select(
        document_key(), evaluate_once(filled=non_blank_lines)
    ).select("document", inline(windows))


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    position = struct(isnull("document.doc_id").alias("unnamed"), "document", "lines")
    digest_stats = windows.groupBy("digest").agg(
        F.min(position).alias("earliest"), count("*").alias("uses")
    )
    return lookup_join(
        windows, digest_stats.filter("uses > 1"), "digest", "uses"
    ).filter(position != col("earliest"))


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges. Assumes they are sorted and none is contained in another."""
    opening = F.filter(
        ranges, lambda span, i: coalesce(span.start > get(ranges, i - 1).end, lit(True))
    )
    closing = F.filter(
        ranges, lambda span, i: coalesce(span.end < get(ranges, i + 1).start, lit(True))
    )
    return zip_with(opening, closing, lambda first, last: _range(first.start, last.end))


def _remove_ranges(lines: Column, ranges: Column) -> Column:
    starts = array_prepend(ranges.end, 0)
    ends = array_append(ranges.start, size(lines))
    return flatten(
        zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
    )


def remove_repeated_windows(documents: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove all lines covered by a window of ``window_lines`` lines that duplicates an earlier one in the corpus.

    Windows are ordered by ``doc_id``, then line number, so duplicates within a document count. Lines are split on line
    feeds and trimmed for comparison. Windows skip blank lines, which are removed only if a removed window spans them.

    Returns every input row with the remaining ``text``, ``removed_lines`` (merged ranges of original line numbers,
    zero-based, ``end`` exclusive) and ``n_lines_removed``. Input columns with these names are overwritten.

    Text that is null or shorter than a window is unchanged, and text with all lines removed becomes empty. Cost is
    linear in text length. Null IDs sort last, and different texts with the same ID are ordered by hash. Rows with the
    same ID and text are treated as one document and get the same result. Empty input gives empty output.
    """
    duplicate_windows = _find_duplicate_windows(
        settle(_hash_line_windows(documents, window_lines))
    )
    duplicate_ranges = duplicate_windows.groupBy("document").agg(
        sort_array(collect_set("lines")).alias("covered")
    )
    removals = duplicate_ranges.select(
        "document", evaluate_once(covered=col("covered"))
    ).select("document", _merge_ranges(col("covered")).alias("removed"))
    joined = bloom_left_join(
        add_working_columns(documents, document=document_key(), text=col("text")),
        settle(removals),
        "document",
    )
    removed = col("removed")
    joined = joined.select(
        "*", evaluate_once(lines=when(removed.isNotNull(), split("text", "\n")))
    )
    ranges = coalesce(removed, array().cast(_RANGES_TYPE))
    return restore_columns(
        joined,
        documents,
        text=coalesce(array_join(_remove_ranges(col("lines"), removed), "\n"), "text"),
        removed_lines=ranges,
        n_lines_removed=aggregate(
            ranges, lit(0), lambda acc, span: acc + span.end - span.start
        ),
    )
