"""Test language identification using held-out accuracy on synthetic languages."""

import random
import string
from itertools import combinations

import pyarrow as pa
import pytest

from barmill.llm.language_id import codewords, fit_languages, identify_languages
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_extra_columns_preserved,
    make_documents_df,
)


def generate_language_text(language: int, seed: int, num_words: int) -> str:
    """Generate words from a language-specific set of syllables. All languages share one alphabet."""
    rng = random.Random(language)
    syllables = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 3)))
        for _ in range(40)
    ]
    rng.seed(f"{language} {seed}")
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def fit_language_id_model(spark, num_languages: int):
    class_sizes = [400] + [25] * (num_languages - 1)
    rows = [
        (0, generate_language_text(language, n, 50), f"l{language}")
        for language, size in enumerate(class_sizes)
        for n in range(size)
    ]
    invalid_rows = [(1, None, "l0"), (2, generate_language_text(1, 0, 5000), None)]
    return fit_languages(
        make_documents_df(spark, rows + invalid_rows), rows_per_language=50
    )


@pytest.mark.parametrize("languages", [2, 4, 5, 6, 40])
def test_codewords_have_large_hamming_distance_and_no_constant_bits(languages):
    code_matrix = codewords(languages)
    assert (
        min((left != right).mean() for left, right in combinations(code_matrix, 2))
        >= 0.3
    )
    assert (abs(code_matrix.sum(axis=0)) < languages).all()


def test_held_out_accuracy_on_twelve_languages_is_robust_to_inverted_classifiers(spark):
    model = fit_language_id_model(spark, 12)
    model.weights[:3] *= -1
    labels = [language for language in range(12) for _ in range(30)]
    predictions = model.decode(
        pa.array(
            [
                generate_language_text(language, 1000 + n, 15)
                for n, language in enumerate(labels)
            ]
        ),
        0.2,
    )
    assert sum(
        row["lang"] == f"l{language}"
        for row, language in zip(predictions.to_pylist(), labels)
    ) >= 0.98 * len(labels)


def test_duplicate_texts_do_not_shrink_training_sample(spark):
    rows = [
        (n, generate_language_text(language, n, 20), f"l{language}")
        for language in range(2)
        for n in range(80)
    ]
    baseline_model = fit_languages(make_documents_df(spark, rows), rows_per_language=50)
    model_with_duplicates = fit_languages(
        make_documents_df(spark, rows + rows[:1] * 5000), rows_per_language=50
    )
    assert (model_with_duplicates.weights == baseline_model.weights).all() and (
        model_with_duplicates.trust == baseline_model.trust
    ).all()


def test_handles_unambiguous_mixed_language_and_edge_case_texts(spark):
    expected_languages = {
        generate_language_text(2, 500, 8).upper(): "l2",
        generate_language_text(0, 500, 300)
        + " "
        + generate_language_text(3, 500, 20_000): "l3",
    }
    non_alphabetic_texts = [None, "", " \n", "12 + 34 = ?"]
    unknown_script_text = "語語語 " * 50
    texts = [
        *expected_languages,
        *expected_languages,
        *non_alphabetic_texts,
        unknown_script_text,
    ]
    corpus_df = make_documents_df(
        spark, [(None, text, "l1") for text in texts], (*CONFLICTING_COLUMNS, "score")
    )
    model = fit_language_id_model(spark, 4)
    rows = identify_languages(corpus_df, model).collect()
    predictions = {(row.text, row.lang_pred, row.score, row.ambiguous) for row in rows}
    assert len(rows) == len(texts) and len(predictions) == len(set(texts))
    assert {
        text: lang
        for text, lang, score, ambiguous in predictions
        if score > 0.9 and not ambiguous
    } == expected_languages
    assert predictions >= {(text, "und", 0.0, True) for text in non_alphabetic_texts}
    assert [
        ambiguous for text, *_, ambiguous in predictions if text == unknown_script_text
    ] == [True]
    assert_extra_columns_preserved(rows)

    mixed_texts = [
        f"{generate_language_text(1, 7, num_words)} {generate_language_text(2, 7, 1000 - num_words)}"
        for num_words in range(0, 1001, 20)
    ]
    ambiguous_flags = model.decode(pa.array(mixed_texts), 0.2).field("flag").to_pylist()
    assert any(ambiguous_flags[15:36]) and not any(
        ambiguous_flags[:15] + ambiguous_flags[36:]
    )


@pytest.mark.parametrize(
    ("labelled", "expected"),
    [([], ("und", 0, True)), ([(1, "abc", "en")], ("en", 1, False))],
)
def test_handles_zero_or_one_training_language(spark, labelled, expected):
    model = fit_languages(make_documents_df(spark, labelled))
    assert [
        row[-3:]
        for row in identify_languages(
            make_documents_df(spark, [(1, "text")]), model
        ).collect()
    ] == [expected]
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
