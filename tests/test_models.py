"""Tests for model fitting and scoring, including 64-bit IDs and heavily skewed ratings."""

import math

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from strainscope.config import SEED, FactorConfig, Hyperparameters
from strainscope.operators import factorization, recommend, scoring
from strainscope.queries import models, runs, shared_sql
from strainscope.sources import tables
from tests.helpers import assert_rows, fetch, get_shuffle_write_bytes


def vectors_by_side(factors_df):
    rows = factors_df.collect()
    return [
        {r.id: np.array(r.features) for r in rows if r.side == s}
        for s in ("host", "family")
    ]


def load_training_cells(data_dir):
    return fetch(
        data_dir,
        "SELECT host_id, family_id, n_detections FROM ratings WHERE NOT is_test",
    )


def mean_percentile_rank(hosts, families, cells):
    """Return the fraction of a host's unobserved families scoring below each cell, averaged over cells."""
    matrix = np.array(list(families.values()))
    index_by_family = {id_: n for n, id_ in enumerate(families)}
    observed_by_host = {}
    for host, family, _ in cells:
        observed_by_host.setdefault(host, []).append(index_by_family[family])
    percentile_ranks = []
    for host, indices in observed_by_host.items():
        scores = matrix @ hosts[host]
        percentile_ranks += [
            (np.delete(scores, indices) < scores[index]).mean() for index in indices
        ]
    return np.mean(percentile_ranks)


def test_rmse_treats_missing_prediction_as_zero_error(spark):
    model = scoring.Factors(
        tables.HOST_FACTORS.of(spark, [(0, [1.0, 0.0]), (1, [0.0, 1.0])]),
        tables.FAMILY_FACTORS.of(spark, [(0, [1.0, 0.5]), (1, [0.0, 2.0])]),
    )
    cells = tables.RATINGS.of(
        spark, [(*cell, 9, True) for cell in [(1, 1), (1, 0), (0, 0), (2, 0)]]
    )
    result = scoring.rmse(scoring.binarize_ratings(cells), model)
    assert_rows(result, [(4, 3, math.sqrt(1.25 / 4), math.sqrt(1.25 / 3))])


def test_argmin_finite_selects_first_finite_minimum():
    assert factorization.argmin_finite([math.nan, 0.2, 0.2, 0.3]) == 1
    assert factorization.argmin_finite([math.nan, None, math.inf]) is None


def test_grid_search_requires_holdout():
    with pytest.raises(ValueError, match="held-out"):
        FactorConfig(holdout=False)


def test_identical_vectors_are_flagged_as_collapsed(spark):
    vectors = spark.createDataFrame(
        [("host", [0.6, 0.8])] * 7, "side string, features array<double>"
    )
    assert_rows(
        scoring.check_factor_collapse(vectors), [("host", 7, 1, 1.0, 0.0, True)]
    )


def test_learned_factors_reproduce_best_grid_search_rmse(spark, data_dir):
    result = runs.learn_factors(spark, data_dir)
    hosts, families = vectors_by_side(result)
    train = load_training_cells(data_dir)
    assert (set(hosts), set(families)) == ({c[0] for c in train}, {c[1] for c in train})
    test = fetch(data_dir, "SELECT host_id, family_id FROM ratings WHERE is_test")
    squared_errors = [
        (hosts[h] @ families[f] - 1) ** 2
        for h, f in test
        if h in hosts and f in families
    ]
    (selected,) = result.select("rank", "reg_param", "rmse").distinct().collect()
    assert selected.rmse == pytest.approx(math.sqrt(sum(squared_errors) / len(test)))

    grid = models.tune_factor_grid(spark, data_dir).collect()
    assert [row[:4] for row in grid] == [
        (rank, reg_param, len(test), len(squared_errors))
        for rank in (10, 20)
        for reg_param in (0.01, 0.1)
    ]
    (best,) = [row for row in grid if row.is_best]
    assert best == min(grid, key=lambda row: row.rmse)
    assert (best.rank, best.reg_param, best.rmse) == pytest.approx(
        tuple(selected), abs=1e-4
    )
    assert best.worst_errors == pytest.approx(
        sorted(squared_errors, reverse=True)[:10], abs=1e-4
    )
    assert all(row.train_rmse < 0.15 for row in grid)


def test_count_factors_approximate_training_counts(spark, data_dir):
    hosts, families = vectors_by_side(models.fit_count_factors(spark, data_dir))
    train = load_training_cells(data_dir)
    errors = np.array([hosts[host] @ families[family] - n for host, family, n in train])
    assert np.square(errors).sum() <= sum(n * n for _, _, n in train) / 10
    assert np.median(np.abs(errors)) < 1


def test_implicit_factors_rank_training_cells_high(spark, data_dir):
    hosts, families = vectors_by_side(models.fit_implicit_factors(spark, data_dir))
    assert mean_percentile_rank(hosts, families, load_training_cells(data_dir)) >= 0.8


def test_fit_als_matches_mllib_for_family_with_millions_of_hosts(spark):
    family_expr = "if(id < 2100000, 0, 1 + id % 7) AS family_id"
    ratings = spark.range(2_130_000).selectExpr(
        "id % 2100000 AS host_id", family_expr, "1D AS rating"
    )
    n_blocks = spark.sparkContext.defaultParallelism
    mllib_als = ALS(
        rank=2, regParam=0.1, maxIter=1, implicitPrefs=True, seed=SEED
    ).setNumBlocks(n_blocks)
    expected = (
        mllib_als.fit(ratings.toDF("user", "item", "rating"))
        .itemFactors.orderBy("id")
        .collect()
    )
    actual = (
        factorization.fit_als(ratings, Hyperparameters(2, 0.1, 1), True)
        .families.orderBy("family_id")
        .collect()
    )
    assert np.allclose(
        [row.features for row in actual], [row.features for row in expected], atol=1e-5
    )


@pytest.mark.parametrize("vectors_per_row", [recommend.MAX_VECTORS_PER_ROW, 2])
def test_fold_in_new_hosts_matches_ridge_solution(
    spark, data_dir, monkeypatch, vectors_per_row
):
    monkeypatch.setattr(recommend, "MAX_VECTORS_PER_ROW", vectors_per_row)
    statement = f"""
        WITH {shared_sql.CELLS}
        SELECT guid, list(features)
        FROM cells JOIN family_index USING (family) JOIN family_factors USING (family_id)
        WHERE guid NOT IN (SELECT guid FROM host_index JOIN host_factors USING (host_id))
        GROUP BY guid
    """
    expected = []
    for guid, vectors in fetch(data_dir, statement):
        factors = np.array(vectors)
        regularized_gram = factors.T @ factors + 0.1 * len(factors) * np.eye(
            factors.shape[1]
        )
        expected.append(
            (
                guid,
                len(factors),
                np.linalg.solve(regularized_gram, factors.sum(axis=0)).tolist(),
            )
        )
    assert_rows(models.fold_in_new_hosts(spark, data_dir), expected)


@pytest.mark.parametrize("implicit, first_host", [(False, 0), (True, 2**40)])
def test_fit_als_matches_mllib_with_less_shuffle_for_many_hosts(
    spark, implicit, first_host
):
    host_expr = "if(id < 50000, id % 20000, id % 300)"
    family_expr = "int(pow(pmod(hash(id), 1000) / 1000, 3) * 270)"
    cells = spark.range(60_000).selectExpr(
        f"{host_expr} AS user", f"{family_expr} AS item", "id % 7 - 1D AS rating"
    )
    ratings = cells.selectExpr(
        f"user + {first_host} AS host_id", "item AS family_id", "rating"
    )
    mllib_als = ALS(
        rank=6, regParam=0.1, maxIter=9, implicitPrefs=implicit, seed=SEED
    ).setNumBlocks(4)
    start_bytes = get_shuffle_write_bytes(spark)
    expected = mllib_als.fit(cells)
    bytes_after_mllib = get_shuffle_write_bytes(spark)
    actual = factorization.fit_als(ratings, Hyperparameters(6, 0.1, 9), implicit)
    assert (
        get_shuffle_write_bytes(spark) - bytes_after_mllib
        < (bytes_after_mllib - start_bytes) / 2
    )
    for actual_factors, expected_factors, id_offset in zip(
        actual, (expected.userFactors, expected.itemFactors), (first_host, 0)
    ):
        actual_rows, expected_rows = sorted(actual_factors.collect()), sorted(
            expected_factors.collect()
        )
        assert [row[0] - id_offset for row in actual_rows] == [
            row.id for row in expected_rows
        ]
        assert np.allclose(
            [row.features for row in actual_rows],
            [row.features for row in expected_rows],
            atol=1e-5,
        )
