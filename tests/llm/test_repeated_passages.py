"""Tests for passage deduplication using handwritten cases, reference implementations and injected duplicates."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from barmill.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    random_text,
)


def test_paragraphs_are_normalised_ranked_and_removed_at_original_offsets(spark):
    rows = [
        (1, "𝄞 own\n\nCAFÉ, au\nlait!\n \nlast\ncafe au lait", None, "crawl"),
        (2, "cafe au lait", None, "books"),
        (3, "cafe au lait", None, "books"),
        (4, "cafe  au  lait", None, None),
    ]
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), col("source"), "paragraph", 3, None
    ).orderBy("doc_id")
    assert result_df.select("text", "removed_spans", "n_chars_removed").collect() == [
        ("𝄞 own\n\nlast\ncafe au lait", [(7, 24)], 17),
        ("cafe au lait", [], 0),
        ("cafe au lait", [], 0),
        ("", [(0, 14)], 14),
    ]


def test_line_deduplication_matches_reference(spark):
    rng = random.Random(1)
    lines = [random_text(n, 1 + n % 4) + f" é{n}" for n in range(900)] + [
        "hot footer"
    ] * 450
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(9)))) for n in range(300)]
    seen, expected = set(), []
    for _, text in rows:
        expected.append("")
        for line in text.splitlines(keepends=True):
            expected[-1] += line * (line.strip() not in seen)
            seen.add(line.strip())
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows[::-1]), min_words=1, sure_words=None
    )
    assert sorted(result_df.select("doc_id", "text").collect()) == list(
        enumerate(expected)
    )


def test_removes_inline_duplicates_and_preserves_other_content(spark):
    passages = [" ".join(f"p{n}wörd{i}" for i in range(50 + n)) for n in range(20)]
    footer = "\nAll rights reserved.\n" + random_text(7, 30)
    passage_rows = [
        (
            n,
            f"{random_text(100 + n, n)} {passages[n % 20]} {random_text(200 + n, 50)}{footer}",
        )
        for n in range(60)
    ]
    unchanged_rows = (
        passage_rows[:20]
        + [(100 + n, random_text(300 + n, 80) + footer) for n in range(10)]
        + make_edge_case_rows()
    )
    rows = [*unchanged_rows, *passage_rows[20:], (900, passage_rows[3][1])]
    actual = remove_repeated_passages(
        make_documents_df(spark, rows, (*CONFLICTING_COLUMNS, "later", "removed_spans"))
    ).collect()
    assert Counter(
        (row.doc_id, row.text) for row in actual if not row.removed_spans
    ) == Counter(unchanged_rows)
    assert_extra_columns_preserved(actual, (*CONFLICTING_COLUMNS, "later"))
    changed = {row.doc_id: row for row in actual if row.removed_spans}
    assert changed.pop(900).text == "" and sorted(changed) == list(range(20, 60))
    for doc_id, text in passage_rows[20:]:
        ((start, end),) = changed[doc_id].removed_spans
        assert (
            changed[doc_id].text == text[:start] + text[end:]
            and text[start:end].strip() == passages[doc_id % 20]
        )


def find_repeated_word_positions(rows, ngram_size):
    """Return (doc_id, word index) for every word covered by a previously seen n-gram of ``ngram_size`` words."""
    seen, covered = set(), set()
    for doc_id, text in rows:
        words = text.split()
        for start in range(len(words) - ngram_size + 1):
            ngram = tuple(words[start : start + ngram_size])
            covered |= {
                (doc_id, start + offset)
                for offset in range(ngram_size)
                if ngram in seen
            }
            seen.add(ngram)
    return covered


def test_overlapping_excerpt_removal_is_bounded_by_length_thresholds(spark):
    rng = random.Random(2)
    source_words = [f"{n:05}" for n in range(3000)]

    def sample_excerpt():
        start = rng.randrange(len(source_words))
        return source_words[start : start + rng.randrange(1, 40)] + [
            str(rng.randrange(10_000, 100_000))
        ] * rng.randrange(2)

    rows = [
        (
            n,
            " ".join(
                word for _ in range(rng.randrange(1, 6)) for word in sample_excerpt()
            ),
        )
        for n in range(150)
    ]
    rows.append((150, " ".join([f"x{n:04}" for n in range(25)] * 2 + ["other"])))
    actual = remove_repeated_passages(
        make_documents_df(spark, rows), min_words=10, sure_words=18
    ).collect()
    spans = [(row.doc_id, *span) for row in actual for span in row.removed_spans]
    removed = {
        (doc_id, offset // 6)
        for doc_id, start, end in spans
        for offset in range(start, end, 6)
    }
    assert (
        find_repeated_word_positions(rows, 18)
        <= removed
        <= find_repeated_word_positions(rows, 10)
    )


def test_removes_duplicates_of_40_to_49_words_and_keeps_shorter_ones(spark):
    passages = [" ".join(f"p{n}w{i}" for i in range(30 + n % 20)) for n in range(200)]
    rows = [
        (
            n,
            f"{random_text(n, n % 23)} a{n} {passages[n % 200]} z{n} {random_text(500 + n, n % 17)}",
        )
        for n in range(400)
    ]
    actual = remove_repeated_passages(make_documents_df(spark, rows)).collect()
    removed = {
        row.doc_id: rows[row.doc_id][1][start:end].strip()
        for row in actual
        for start, end in row.removed_spans
    }
    assert len(removed) == 100
    assert removed == {
        200 + n: passage
        for n, passage in enumerate(passages)
        if len(passage.split()) >= 40
    }


def test_overlapping_excerpt_removal_matches_reference(spark):
    rng = random.Random(3)
    source_words = [f"{n:05}" for n in range(4000)] + ["aaaaa", "bbbbb"] * 60

    def sample_excerpt():
        start = rng.randrange(len(source_words))
        return source_words[start : start + rng.randrange(25, 70)] + [
            str(rng.randrange(10_000, 100_000))
        ] * rng.randrange(2)

    texts = [
        [word for _ in range(rng.randrange(1, 5)) for word in sample_excerpt()]
        for _ in range(200)
    ]
    rows = [
        (n, " ".join(words * rng.choice([1, 1, 1, 2]))) for n, words in enumerate(texts)
    ]
    actual = remove_repeated_passages(make_documents_df(spark, rows)).collect()
    spans = [(row.doc_id, *span) for row in actual for span in row.removed_spans]
    removed = {
        (doc_id, offset // 6)
        for doc_id, start, end in spans
        for offset in range(start, end, 6)
    }
    assert len(removed ^ find_repeated_word_positions(rows, 40)) == 0


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_rejects_inconsistent_length_thresholds(spark):
    with pytest.raises(ValueError, match="min_words"):
        remove_repeated_passages(make_documents_df(spark, []), min_words=60)
