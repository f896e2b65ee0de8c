"""Stage 2 shuffles less than one copy of the host factors per iteration, regardless of entry point."""

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from strainscope.config import SEED, AnalysisConfig, FactorConfig, Hyperparameters
from strainscope.operators import factorization
from strainscope.plans import analysis, exchange
from strainscope.sources import tables, tuple_text
from strainscope.sources.store import Store
from tests.helpers import get_shuffle_write_bytes

N_HOSTS, RANK, ITERATIONS = 40_000, 20, 6
GRID_CONFIG = AnalysisConfig(
    factors=FactorConfig(ranks=(RANK,), max_iters=(ITERATIONS,))
)
BASELINE_FACTOR_BYTES = len(GRID_CONFIG.factors.grid) * ITERATIONS * N_HOSTS * RANK * 4


def generate_synthetic_cells(spark):
    id_exprs = "id div 4 AS host_id", "pmod(hash(id div 4) + id, 20) AS family_id"
    return spark.range(4 * N_HOSTS).selectExpr(
        *id_exprs, "1L AS n_detections", "id % 9 = 0 AS is_test"
    )


def test_stage_two_from_text_import_stays_within_shuffle_budget(spark, tmp_path):
    root = str(tmp_path / "run")
    input_dirs = {name: str(tmp_path / name) for name in ("train", "test")}
    for name, predicate in (("train", "NOT is_test"), ("test", "is_test")):
        tuple_text.format_ratings(
            generate_synthetic_cells(spark).filter(predicate)
        ).select("line").write.text(input_dirs[name])
    exchange.import_run(spark, input_dirs, root)
    start_bytes = get_shuffle_write_bytes(spark)
    snapshot = analysis.learn_factors(spark, root, GRID_CONFIG)
    assert 0 < get_shuffle_write_bytes(spark) - start_bytes < BASELINE_FACTOR_BYTES
    assert snapshot.read(tables.HOST_FACTORS).count() == N_HOSTS


def test_stage_two_does_not_refit_on_restart(spark, tmp_path):
    root = str(tmp_path)
    analysis.get_stage_store(spark, root, analysis.MATRIX).publish(
        tables.RATINGS, generate_synthetic_cells(spark)
    )
    start_bytes = get_shuffle_write_bytes(spark)
    first_run, second_run = (
        analysis.learn_factors(spark, root, GRID_CONFIG) for _ in range(2)
    )
    assert 0 < get_shuffle_write_bytes(spark) - start_bytes < BASELINE_FACTOR_BYTES
    assert second_run.version == first_run.version
    assert second_run.read(tables.HOST_FACTORS).count() == N_HOSTS


@pytest.mark.parametrize("implicit", [False, True])
def test_fit_als_matches_mllib_with_less_shuffle_for_long_tail_families(
    spark, implicit
):
    family_expr = "if(id % 13 = 0, pmod(hash(id), 3000), 50 * pmod(hash(id), 30))"
    ratings = spark.range(60_000).selectExpr(
        "id div 3 AS host_id", f"{family_expr} AS family_id", "id % 7 - 1D AS rating"
    )
    mllib_als = ALS(
        rank=10, regParam=0.1, maxIter=7, implicitPrefs=implicit, seed=SEED
    ).setNumBlocks(4)
    start_bytes = get_shuffle_write_bytes(spark)
    expected = mllib_als.setNumItemBlocks(2).fit(ratings.toDF("user", "item", "rating"))
    bytes_after_mllib = get_shuffle_write_bytes(spark)
    actual = factorization.fit_als(ratings, Hyperparameters(10, 0.1, 7), implicit)
    assert (
        get_shuffle_write_bytes(spark) - bytes_after_mllib
        < (bytes_after_mllib - start_bytes) / 2
    )
    for actual_factors, expected_factors in zip(
        actual, (expected.userFactors, expected.itemFactors)
    ):
        actual_rows, expected_rows = sorted(actual_factors.collect()), sorted(
            expected_factors.collect()
        )
        assert [row[0] for row in actual_rows] == [row.id for row in expected_rows]
        assert np.allclose(
            [row.features for row in actual_rows],
            [row.features for row in expected_rows],
            atol=1e-5,
        )


def test_import_rejects_duplicate_and_conflicting_cells_with_one_extra_shuffle(
    spark, tmp_path
):
    root = str(tmp_path / "run")
    input_dirs = {"ratings": str(tmp_path / "ratings")}
    cells = generate_synthetic_cells(spark)
    duplicates = cells.filter("host_id = 1")
    conflicts = cells.filter("host_id = 2").replace(1, 5, "n_detections")
    tuple_text.format_ratings(cells.union(duplicates).union(conflicts)).write.text(
        input_dirs["ratings"]
    )
    start_bytes = get_shuffle_write_bytes(spark)
    exchange.import_run(spark, input_dirs, root)
    bytes_after_import = get_shuffle_write_bytes(spark)
    exchange.check_split(Store(spark, f"{root}/imported/ratings").finished()).toArrow()
    single_shuffle_bytes = get_shuffle_write_bytes(spark) - bytes_after_import
    valid_ratings = (
        analysis.get_stage_store(spark, root, analysis.MATRIX)
        .finished()
        .read(tables.RATINGS)
    )
    assert (
        valid_ratings.count() == 4 * (N_HOSTS - 2)
        and valid_ratings.filter("host_id IN (1, 2)").isEmpty()
    )
    assert bytes_after_import - start_bytes < 2.2 * single_shuffle_bytes
