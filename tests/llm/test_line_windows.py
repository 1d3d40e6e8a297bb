"""Test line deduplication against hand-computed results and a reference implementation."""

import random
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, format_string, md5

from barmill.llm.line_windows import remove_repeated_windows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
)


def test_removes_later_duplicate_windows_and_merges_line_ranges(spark):
    texts = {
        1: "a\nb\nc\nd",
        2: "x\n a\n\nb\r\nc\nd\ny",
        3: "a\nb\nz\nc\nd",
        4: "p\nq\nr\np\nq\nr\nb\nc\nd\nend",
        None: "a\nb\nc",
    }
    rows_by_id = {
        row.doc_id: row
        for row in remove_repeated_windows(
            make_documents_df(spark, texts.items())
        ).collect()
    }
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == {
        **texts,
        2: "x\ny",
        4: "p\nq\nr\nend",
        None: "",
    }
    assert [rows_by_id[doc_id].removed_lines for doc_id in texts] == [
        [],
        [(1, 6)],
        [],
        [(3, 9)],
        [(0, 3)],
    ]
    assert [rows_by_id[doc_id].n_lines_removed for doc_id in texts] == [0, 5, 0, 6, 3]


def deduplicate_lines_reference(rows: list[tuple]) -> dict[tuple, str | None]:
    seen_windows, deduplicated_texts = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, removed_indices = (text or "").split("\n"), set()
        non_blank_lines = [
            (index, line.strip(" \t\v\f\r"))
            for index, line in enumerate(lines)
            if line.strip(" \t\v\f\r")
        ]
        for window in zip(non_blank_lines, non_blank_lines[1:], non_blank_lines[2:]):
            indices, content = zip(*window)
            if content in seen_windows:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen_windows.add(content)
        deduplicated_texts[doc_id, text] = text and "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
    return deduplicated_texts


def test_random_and_edge_case_documents_match_reference(spark):
    rng = random.Random(1)
    lines = [*"abcdefghijklmé", "", " a "]
    rows = [
        (
            n,
            "\n".join(rng.choices(lines, k=rng.randrange(25)))
            + "\nfoot\ner\nhot" * (n % 2),
        )
        for n in range(300)
    ]
    rows += [
        rows[7],
        (500, "\n".join(str(n % 20_000) for n in range(50_000))),
        *make_edge_case_rows(),
    ]
    expected = deduplicate_lines_reference(rows)
    actual = remove_repeated_windows(
        make_documents_df(spark, rows[::-1], (*CONFLICTING_COLUMNS, "removed_lines"))
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        (row[0], expected[row]) for row in rows
    )
    assert_extra_columns_preserved(actual)


def test_distinguishes_null_id_documents_despite_32_bit_hash_collision(spark):
    texts_df = spark.range(400_000).select(
        format_string("a\nb\nc\n%s", md5(F.hex("id"))).alias("text")
    )
    collisions_df = (
        texts_df.groupBy(F.hash("text"))
        .agg(collect_list("text").alias("texts"))
        .filter("size(texts) = 2")
    )
    result_df = remove_repeated_windows(
        make_documents_df(spark, [(None, text) for text in collisions_df.first().texts])
    )
    assert sorted(row.n_lines_removed for row in result_df.collect()) == [0, 3]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_windows(make_documents_df(spark, [])).collect() == []
