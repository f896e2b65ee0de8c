"""Test the multi-index and uniform threshold searches against brute-force search."""

from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from strainscope.llm import multi_index, queries, uniform_threshold
from strainscope.llm.product_grid import ProductGrid
from strainscope.llm.tables import read_table
from strainscope.llm.uniform_threshold import (
    ThresholdConfig,
    prune_candidates,
    top_inner_products,
)
from tests.llm.corpus import sort_rows, run_sql, with_clashing_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"

VALID_VECTORS = {
    0: [1.0, 2.0, 0.0],
    1: [1.0, 2.0, 0.0],
    2: [-1.0, -0.3, 5.0],
    3: [3.0, 0.0, 0.0],
}
EDGE_CASE_VECTORS = [
    *[
        (0, VALID_VECTORS[0]),
        (0, VALID_VECTORS[0]),
        (1, [1.0, 2.0]),
        (2, VALID_VECTORS[2]),
        (3, [3.0]),
        (3, [2.0, 9.0, 9.0]),
    ],
    *[(4, [0.0, 0.0, 0.0]), (5, []), (6, None), (None, [1.0, 1.0, 1.0])],
    *[
        (7, [1.0, None, 1.0]),
        (8, [1.0, float("nan"), 1.0]),
        (9, [1.0, float("-inf"), 1.0]),
    ],
]
SCORE_LISTS = arrays(
    np.int64,
    array_shapes(min_dims=2, max_dims=2, max_side=9),
    elements=st.integers(-9, 9),
)


def cosine(a, b):
    return float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b))


def integer_product(a, b):
    return sum(
        int(x) * int(y)
        for x, y in zip(np.floor(256 * np.array(a)), np.floor(256 * np.array(b)))
    )


def brute_force_neighbors(vectors, score_fn, query_stride=1, k=5):
    rows = []
    for query_id in (vec_id for vec_id in vectors if vec_id % query_stride == 0):
        scored = sorted(
            (-score_fn(vectors[query_id], vector), n)
            for n, vector in vectors.items()
            if n != query_id
        )
        rows += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scored[:k], 1)
        ]
    return sorted(rows)


def generate_vectors_with_duplicates(n, dim, scale=1.0):
    """Generate random vectors keyed by ID, with every third vector identical."""
    matrix = np.random.default_rng(n).normal(size=(n, dim)) * scale
    matrix[::3] = matrix[0]
    return dict(enumerate(matrix.tolist()))


def assert_same_neighbors(actual, expected):
    actual = sorted(actual.collect())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_grid_walk_visits_all_cells_in_summed_distance_order():
    first_distances, second_distances = np.random.default_rng(0).random((2, 9))
    visited = list(
        ProductGrid(np.zeros((2, 9, 1))).walk(first_distances, second_distances)
    )
    assert (
        visited
        == np.argsort(np.add.outer(first_distances, second_distances).ravel()).tolist()
    )


def test_index_splits_skewed_cells_and_meets_recall_target(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "MAX_SHARD_ROWS", 100)
    monkeypatch.setattr(multi_index, "MAX_TASK_QUERIES", 40)
    vectors = generate_vectors_with_duplicates(900, 7)
    df = spark.createDataFrame(vectors.items(), EMBEDDINGS_SCHEMA)
    expected = brute_force_neighbors(vectors, cosine, 10)
    index = multi_index.build_index(df)
    query_df = df.filter("vec_id % 10 = 0")
    shard_sizes = [
        row["count"] for row in index.entries.groupBy("shard").count().collect()
    ]
    assert (
        sum(shard_sizes) == 900 and max(shard_sizes) < 150 and index.n_candidates < 450
    )
    assert (
        recall(multi_index.nearest_neighbors(index, query_df).collect(), expected)
        >= 0.9
    )
    assert_same_neighbors(
        multi_index.nearest_neighbors(replace(index, n_candidates=900), query_df),
        expected,
    )


def test_neighbor_query_has_exact_scores_and_high_recall(spark, sample_dir):
    vectors = {
        row.vec_id: row.embedding
        for row in read_table(spark, sample_dir, "embeddings").collect()
    }
    actual = queries.approximate_neighbors(spark, sample_dir).collect()
    expected = brute_force_neighbors(vectors, cosine, 50)
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    exact_scores = [
        cosine(vectors[row.query_id], vectors[row.vec_id]) for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(exact_scores, abs=1e-14)


@pytest.mark.parametrize(
    ("rows", "sound"),
    [(EDGE_CASE_VECTORS, VALID_VECTORS), ([], {}), ([(1, [1.0])], {})],
)
def test_nearest_neighbors_handles_edge_case_vectors(spark, rows, sound):
    df = with_clashing_columns(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    result_df = multi_index.nearest_neighbors(multi_index.build_index(df), df)
    assert_same_neighbors(result_df, brute_force_neighbors(sound, cosine))


@given(SCORE_LISTS, st.integers(-30, 30), st.integers(1, 4))
def test_pruning_retains_all_possible_top_k_candidates(score_lists, bound, n_best):
    totals = score_lists.sum(axis=0)
    required_indices = np.flatnonzero(
        totals >= max(bound, np.sort(totals)[-n_best:][0])
    )
    assert set(required_indices) <= set(
        prune_candidates(score_lists, bound, -(-bound // len(score_lists)), n_best)
    )


def test_fully_scored_candidates_raise_bound_and_prune_others():
    score_lists = np.array([[9, 6, 20, 4], [9, 0, -30, 4]])
    assert prune_candidates(score_lists, bound=10, cutoff=5, n_best=2).tolist() == [
        0,
        1,
        2,
    ]
    assert prune_candidates(score_lists, bound=10, cutoff=5, n_best=1).tolist() == [
        0,
        2,
    ]


@pytest.mark.parametrize(
    ("n_lists", "scale"), [(3, 0.004), (2, 1e6)], ids=["many ties", "beyond doubles"]
)
def test_threshold_search_is_exact_across_blocks(spark, monkeypatch, n_lists, scale):
    monkeypatch.setattr(uniform_threshold, "MAX_BLOCK_CANDIDATES", 70)
    monkeypatch.setattr(uniform_threshold, "MAX_BLOCK_QUERIES", 25)
    vectors = generate_vectors_with_duplicates(300, 5, scale) | {5: [0.0] * 5}
    df = spark.createDataFrame(vectors.items(), EMBEDDINGS_SCHEMA)
    config = ThresholdConfig(n_lists=n_lists, head_factor=1)
    result_df = top_inner_products(df, df.filter("vec_id % 5 = 0"), config)
    assert sorted(result_df.collect()) == brute_force_neighbors(
        vectors, integer_product, 5
    )


@pytest.mark.parametrize(
    ("rows", "sound"),
    [(EDGE_CASE_VECTORS, VALID_VECTORS | {4: [0.0], 5: []}), ([], {})],
)
def test_top_inner_products_handles_edge_case_vectors(spark, rows, sound):
    df = with_clashing_columns(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    assert sorted(top_inner_products(df, df).collect()) == brute_force_neighbors(
        sound, integer_product
    )


def test_inner_product_query_matches_sql(spark, sample_dir):
    expected = run_sql(queries.HIGHEST_INNER_PRODUCTS_SQL, sample_dir, "embeddings")
    assert sort_rows(
        queries.highest_inner_products(spark, sample_dir).collect()
    ) == sort_rows(expected)
