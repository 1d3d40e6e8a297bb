"""Test token budgets against hand-computed values and sampling against a reference implementation."""

from collections import Counter, defaultdict
from hashlib import md5
from itertools import count, groupby

import pyarrow as pa
import pytest

from barmill.llm import mixing
from barmill.llm.mixing import Level, Recipe, allocate_leaf_budgets, mix_documents
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    random_text,
    tokenize,
)


def compute_budgets(
    spark, tokens_by_path: dict[tuple, int], recipe: Recipe
) -> dict[tuple, int]:
    leaves_df = spark.createDataFrame(
        pa.table(
            {"path": list(tokens_by_path), "tokens": list(tokens_by_path.values())}
        )
    )
    return {
        tuple(row.path): row.budget
        for row in allocate_leaf_budgets(leaves_df, recipe).collect()
    }


def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark):
    tokens_by_path = {
        ("web", "en", "a"): 10,
        ("web", "en", "b"): 9000,
        ("web", "en", None): 9000,
        ("web", "de", "a"): 9000,
        ("web", "xx", "a"): 9000,
        ("books", "en", "c"): 9000,
        ("books", "de", "c"): 25,
        ("code", "en", "d"): 100,
    }
    levels = [Level("domain"), Level("lang", {"en": 3, "xx": 0}), Level("source")]
    # The code domain can supply only 200 of its 600-token share, so the other two domains get 800 each.
    assert compute_budgets(
        spark, tokens_by_path, Recipe(levels, tokens=1800, max_epochs=2)
    ) == {
        ("web", "en", "a"): 20,
        ("web", "en", "b"): 290,
        ("web", "en", None): 290,
        ("web", "de", "a"): 200,
        ("books", "en", "c"): 750,
        ("books", "de", "c"): 50,
        ("code", "en", "d"): 200,
    }


@pytest.mark.parametrize(
    ("wanted", "expected"),
    [(100, [33, 33, 34]), (10**6, [200, 240, 280]), (None, [60] * 3)],
)
def test_integer_budgets_sum_to_target_capped_by_corpus_capacity(
    spark, wanted, expected
):
    budgets = compute_budgets(
        spark, {("a",): 50, ("b",): 60, ("c",): 70}, Recipe([Level("source")], wanted)
    )
    assert sorted(budgets.values()) == expected


def sample_epochs_reference(rows: list[tuple], budget: int, seed: int):
    for epoch in count():

        def get_shuffle_key(row):
            doc_key = row[0] if row[0] is not None else md5(row[1].encode()).hexdigest()
            return md5(f"{seed}:{epoch}:{doc_key}".encode()).hexdigest()

        for _, tied_rows in groupby(sorted(rows, key=get_shuffle_key), get_shuffle_key):
            samples = [(row[0], epoch, len(tokenize(row[1])) + 1) for row in tied_rows]
            num_tokens = sum(sample[2] for sample in samples)
            if num_tokens / 2 >= budget:
                return
            budget -= num_tokens
            yield from samples


@pytest.mark.parametrize(
    ("broadcast_leaves", "digits", "sorted_rows"),
    [(100, 2, 1000), (2, 1, 1000), (100, 1, 1)],
)
def test_each_leaf_samples_a_prefix_of_its_seeded_epoch_order(
    spark, monkeypatch, broadcast_leaves, digits, sorted_rows
):
    monkeypatch.setattr("barmill.llm.tables.BROADCAST_ROWS", broadcast_leaves)
    monkeypatch.setattr(mixing, "_DIGITS_PER_PASS", digits)
    monkeypatch.setattr(mixing, "SORTED_ROWS", sorted_rows)
    rows = [
        (n, random_text(n, 20 + n % 90), "en", "hot" if n % 5 else "small")
        for n in range(600)
    ]
    rows += [(*row, None, None) for row in make_edge_case_rows()]
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row[3]].append(row)
    budgets = {"hot": 15_000, "small": 15_000, None: 30_000}
    expected = Counter(
        sample
        for source in budgets
        for sample in sample_epochs_reference(
            rows_by_source[source], budgets[source], seed=7
        )
    )

    recipe = Recipe(
        [Level("source", {"hot": 1, "small": 1}, others=2)], tokens=60_000, seed=7
    )
    mixed_rows = mix_documents(
        make_documents_df(spark, rows, (*CONFLICTING_COLUMNS, "epoch", "cut")), recipe
    ).collect()
    assert (
        Counter((row.doc_id, row.epoch, row.n_tokens) for row in mixed_rows) == expected
    )
    assert (
        abs(sum(row.n_tokens for row in mixed_rows if row.source == "hot") - 15_000)
        <= 55
    )
    assert {row.epoch for row in mixed_rows if row.source == "small"} == {0, 1, 2}
    assert_extra_columns_preserved(mixed_rows, (*CONFLICTING_COLUMNS, "cut"))


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_documents(
            make_documents_df(spark, []), Recipe([Level("lang")], tokens=10)
        ).collect()
        == []
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="lang"):
        Level("lang", {"en": -1})
