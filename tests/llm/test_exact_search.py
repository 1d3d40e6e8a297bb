"""Test the pruned top-k search against brute-force scoring."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from barmill.llm.exact_search import Block, segment_statistics, top_k


def vectors(spark, rows, element_type=pa.int64()):
    schema = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(element_type)})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .coalesce(2)
        .withColumns({"rank": lit("own"), "dimensions": lit("own")})
    )


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_blockwise_search_with_ties_and_duplicates_matches_brute_force(spark, metric):
    matrix = np.random.default_rng(1).integers(-3, 4, (600, 19))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    expected = []
    for query_id in range(0, 600, 4):
        scores = (
            matrix @ matrix[query_id]
            if metric == "inner_product"
            else ((matrix - matrix[query_id]) ** 2).sum(axis=1)
        )
        ranked_ids = np.argsort(
            -scores if metric == "inner_product" else scores, kind="stable"
        )
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[ranked_ids != query_id][:5], 1)
        ]
    result_df = top_k(
        vectors(spark, rows[::4]),
        vectors(spark, rows),
        5,
        metric,
        skip_own_id=True,
        block_rows=140,
    )
    assert sorted(result_df.collect()) == expected


def test_handles_edge_case_vectors(spark):
    invalid_rows = [
        (10, None),
        (11, [1.0, None]),
        (12, [np.nan, 1.0]),
        (13, [np.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    candidates = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [0.0, 0.0]),
        (3, []),
        (4, [0.5] * 20_000),
        *invalid_rows,
    ]
    queries = [
        (1, [0.5, 1.0]),
        (1, [0.5, 1.0]),
        (5, []),
        (6, [2.0] * 20_000),
        (7, [1.0] * 3),
        *invalid_rows,
    ]
    result_df = top_k(
        vectors(spark, queries, pa.float64()),
        vectors(spark, candidates, pa.float64()),
        5,
    )
    assert sorted(result_df.collect()) == [
        (1, 1, 1, 2.5),
        (1, 2, 1, 2.5),
        (1, 3, 2, 0),
        (5, 1, 3, 0),
        (6, 1, 4, 20_000),
    ]


@pytest.mark.parametrize(
    ("queries", "candidates"),
    [([], [(1, [1])]), ([(1, [1])], []), ([(1, [4])], [(2, [2**62])])],
)
def test_empty_or_invalid_input_returns_no_rows(spark, queries, candidates):
    assert top_k(vectors(spark, queries), vectors(spark, candidates), 1).collect() == []


def test_lower_bounds_tighten_per_level_and_never_exceed_exact_distance():
    matrix = np.random.default_rng(2).normal(size=(200, 37))
    levels = [
        *(segment_statistics(matrix, segment_length) for segment_length in (16, 4, 2)),
        matrix,
    ]
    assert (
        np.diff([((level - level[0]) ** 2).sum(axis=1) for level in levels], axis=0)
        >= -1e-9
    ).all()


def test_prunes_most_candidates_for_smooth_vectors():
    random_walks = np.random.default_rng(3).normal(size=(3000, 64)).cumsum(axis=1)
    block = Block(
        pa.table({"vec_id": range(3000), "vector": list(random_walks)}), (16, 4, 2)
    )
    assert len(block.survivors(np.arange(3000), block, 0, 5, "euclidean")) < 60
