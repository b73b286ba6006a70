import math

import numpy as np
import pytest

from shutterkeep.llm import specs
from shutterkeep.llm.queries import nearest_embeddings
from shutterkeep.llm.vector_search import _refine_candidates, top_k_search
from tests.support import collect_sorted_rows


def brute_force(queries, vectors, k, metric):
    for query_id, query in queries:
        scores = {
            vec_id: (
                np.dot(query, vector)
                if metric == "inner_product"
                else -np.square(np.subtract(query, vector)).sum()
            )
            for vec_id, vector in vectors
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
@pytest.mark.parametrize(("kind", "unit"), [("long", 1), ("double", 0.125)])
def test_multi_block_search_matches_brute_force(stressed, metric, kind, unit):
    matrix = np.random.default_rng(1).integers(-40, 40, (900, 6)) * unit
    matrix[::3] = matrix[0]
    vectors = list(enumerate(matrix.tolist()))
    df = stressed.createDataFrame(vectors, f"vec_id long, embedding array<{kind}>")
    result = top_k_search(
        df.filter("vec_id % 20 = 0"),
        df,
        4,
        metric=metric,
        skip_own_id=True,
        components_per_file=2000,
        queries_per_block=20,
    )
    assert collect_sorted_rows(result) == list(
        brute_force(vectors[::20], vectors, 4, metric)
    )


def test_refinement_stops_when_upper_bounds_fall_below_kth_score():
    vectors = np.arange(100)[::-1].reshape(-1, 1)
    upper_bounds = vectors[:, 0] + 0.5
    vectors[50:] = 1000
    all_indices = np.arange(100)
    rows, _ = _refine_candidates(
        np.array([1]),
        vectors,
        all_indices,
        all_indices,
        upper_bounds,
        3,
        "inner_product",
    )
    assert rows.tolist() == [0, 1, 2]


def test_handles_edge_case_vectors(spark, tmp_path):
    vectors = [
        (0, [1.0, -0.001]),
        *[(1, [0.5, 0.5])] * 2,
        (2, [0.5]),
        (3, []),
        (4, None),
        (5, [1.0, None]),
        (6, [1e30, 0.0]),
        (None, [9.0, 9.0]),
        (50, [math.nan, 1.0]),
        (100, [-math.inf, 1.0]),
    ]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    df.selectExpr("*", "1 AS score", "2 AS id", "3 AS file").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result = nearest_embeddings(spark, str(tmp_path))
    assert collect_sorted_rows(result) == [
        (0, 1, 2, 256 * 128),
        (0, 2, 1, 255 * 128),
        (0, 3, 3, 0),
    ]
    assert top_k_search(df.limit(0), df, 3).isEmpty()
    assert top_k_search(df, df.limit(0), 3).isEmpty()


def test_integer_scores_stay_exact_beyond_double_precision(spark):
    large_value = 2**30
    vectors = [(n, [large_value, n]) for n in range(20)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<long>")
    result = top_k_search(df.filter("vec_id = 1"), df, 2)
    assert collect_sorted_rows(result) == [
        (1, 1, 19, large_value**2 + 19),
        (1, 2, 18, large_value**2 + 18),
    ]


def test_sample_matches_reference_sql(assert_matches_sql):
    assert_matches_sql(nearest_embeddings, specs.NEAREST_EMBEDDINGS)
