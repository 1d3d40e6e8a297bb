"""Tests for the LLM queries and the corpus pipeline on the sample tables."""

import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from barmill.llm import queries
from tests.comparing import assert_same_rows, run_sql_definition
from tests.llm.corpus import make_edge_case_rows


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (queries.nearest_vectors, "nearest_vectors"),
        (queries.near_duplicates, "near_duplicates"),
        (queries.language_model_scores, "unigram_scores"),
    ],
)
def test_query_matches_sql_definition(spark, sample_dir, query, definition):
    expected = run_sql_definition(sample_dir, definition)
    assert_same_rows(query(spark, sample_dir).select(*expected.column_names), expected)


def test_language_prediction_accuracy_on_held_out_documents(spark, sample_dir):
    labelled_df = queries.read_documents(spark, sample_dir)
    predictions_df = queries.language_predictions(spark, sample_dir).join(
        labelled_df, "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred AND NOT ambiguous))")
        .first()[0]
        >= 0.99
    )


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    sample = pq.read_table(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet")
    original = next(
        row for row in sample.to_pylist() if len(set(row["text"].split("\n"))) > 5
    )
    lines = original["text"].split("\n")
    # Synthetic documents: text with no letters, an exact duplicate, an excerpt, and a near-duplicate with different line breaks.
    texts = {
        500: "1 2 3",
        501: original["text"],
        502: "\n".join([*lines[:3], lines[5]]),
        503: " ".join(lines) + " x",
    }
    synthetic_rows = [
        {**original, "doc_id": doc_id, "text": text} for doc_id, text in texts.items()
    ]
    edge_case_rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in make_edge_case_rows()
    ]
    corpus = pa.concat_tables(
        [sample, pa.Table.from_pylist(synthetic_rows + edge_case_rows, sample.schema)]
    )
    pq.write_table(
        corpus.append_column("domain", [[0] * len(corpus)]),
        tmp_path / "documents.parquet",
    )
    monkeypatch.setattr(corpus_pipeline, "scratch_folder", lambda *_: str(tmp_path))

    packed = corpus_pipeline.run(spark, str(tmp_path)).toArrow().to_pylist()
    stage_outputs = [
        pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for table in stage_outputs:
        assert (table.schema.names, table.schema.types) == (
            sample.schema.names,
            sample.schema.types,
        )
    lang_filtered, passage_deduped, near_deduped, mixed = (
        Counter(table["doc_id"].to_pylist()) for table in stage_outputs
    )
    assert lang_filtered.keys() >= {
        *range(200),
        501,
        502,
        503,
    } and not lang_filtered.keys() & {500, 1000, 1001, 1002}
    assert 501 not in passage_deduped and 503 in passage_deduped
    assert {
        **synthetic_rows[2],
        "text": lines[5],
        "n_chars": len(lines[5]),
    } in stage_outputs[1].to_pylist()
    assert 503 not in near_deduped and original["doc_id"] in near_deduped
    assert mixed.keys() < near_deduped.keys() and max(mixed.values()) > 1
    assert Counter(row["doc_id"] for row in packed if row["piece"] == 0) == mixed
