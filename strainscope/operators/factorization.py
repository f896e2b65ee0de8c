"""Learn host and family factors with alternating least squares (ALS).

On every iteration, MLlib shuffles each host's vector to each block that contains one of its
families. When hosts far outnumber families, MLlib therefore runs only the seeded first iteration.
Later iterations solve the same equations within the host partitions and shuffle whichever is
smaller for each family: its exact partial sums or its hosts' vectors.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    expr,
    isnotnull,
)

from strainscope.config import SEED, FactorConfig, Hyperparameters
from strainscope.functions import least_squares
from strainscope.operators import scoring
from strainscope.operators.matrix import split_ratings
from strainscope.operators.numbering import build_index
from strainscope.operators.scoring import Factors
from strainscope.runtime import (
    BROADCAST_BYTES,
    broadcast_scope,
    ensure_checkpoint_dir,
    materialize,
    compute_num_partitions,
    run_concurrently,
    share,
)
from strainscope.sources import tables

MIN_CELLS_PER_BLOCK = 15_000
MAX_CELLS_PER_BLOCK = 5_000_000

# Minimum cells per family for a family-update task to justify its data transfer overhead.
MIN_TASK_CELLS_PER_FAMILY = 512

# Per-task memory limit for the partial sums of all common families.
MAX_SUMS_BYTES = 256 * 1024 * 1024

_VECTORS_SCHEMA = "id int, features array<float>"

_INT_RANGE = range(-(2**31), 2**31)


class NoModelError(RuntimeError):
    """Raised when no hyperparameter combination in the grid has a finite test error."""


def _update_family_factors(
    host_ratings: DataFrame, step: least_squares.ALSStep
) -> DataFrame:
    """Run one ALS iteration and return the updated family factors as (id, features)."""

    def solve(partial_sums: pa.Table) -> pa.Table:
        return step.family_vectors(partial_sums)

    sums = host_ratings.mapInArrow(step.family_sums, least_squares.PARTIAL_SUMS_SCHEMA)
    return sums.groupBy("first").applyInArrow(solve, _VECTORS_SCHEMA)


class TrainingSet:
    """Ratings prepared once for MLlib and reused across fits.

    MLlib requires 32-bit ids, so id columns outside that range are reindexed for training. An id is
    never split across tasks: the MLlib task that solves for it holds one vector from the opposite
    factor matrix for each of its cells.
    """

    def __init__(self, ratings: DataFrame) -> None:
        self.spark = ratings.sparkSession
        id_cols = ("host_id", "family_id")
        id_bounds = [
            array(F.min(id_col), F.max(id_col)).alias(id_col) for id_col in id_cols
        ]
        count_exprs = count("*"), *map(approx_count_distinct, id_cols)
        stats = ratings.agg(*count_exprs, *id_bounds).first()
        self.n_cells, self.n_hosts, self.n_families = stats[:3]
        self.numbers = {
            id_col: build_index(ratings, id_col, "number")
            for id_col in id_cols
            if self.n_cells and any(bound not in _INT_RANGE for bound in stats[id_col])
        }
        cells = ratings.select(*id_cols, "rating")
        for id_col, index in self.numbers.items():
            cells = (
                cells.join(index, id_col)
                .withColumn(id_col, col("number"))
                .select(*cells.columns)
            )
        self.cells = materialize(cells) if self.numbers else cells
        self.host_blocks = compute_num_partitions(
            self.spark, self.n_cells, MIN_CELLS_PER_BLOCK, MAX_CELLS_PER_BLOCK
        )
        min_task_cells = MIN_TASK_CELLS_PER_FAMILY * max(self.n_families, 1)
        n_tasks = compute_num_partitions(
            self.spark, self.n_cells, min_task_cells, MAX_CELLS_PER_BLOCK
        )
        self.family_tasks = min(self.host_blocks, max(n_tasks, 2))
        self._hosts: DataFrame | None = None
        self._sizes: np.ndarray | None = None
        self._lock = Lock()

    def _by_host(self) -> DataFrame:
        """Return one row per host with ``family_id`` and ``rating`` arrays, materialized on first use."""
        with self._lock:
            if self._hosts is None:
                cell_expr = (
                    "struct(int(family_id) AS family_id, float(rating) AS rating)"
                )
                grouped = self.cells.repartition(self.family_tasks, "host_id").groupBy(
                    "host_id"
                )
                host_ratings = grouped.agg(
                    expr(f"sort_array(collect_list({cell_expr})) AS cells")
                )
                columns = "int(host_id) AS host_id", "cells.family_id", "cells.rating"
                self._hosts = materialize(host_ratings.selectExpr(*columns))
            return self._hosts

    def _family_sizes(self) -> np.ndarray:
        """Return the cell count per family, ordered by id and cached on first use."""
        with self._lock:
            if self._sizes is None:
                counts = self.cells.groupBy("family_id").count().toArrow()
                self._sizes = counts.sort_by("family_id")["count"].to_numpy()
            return self._sizes

    def _common_families(self, rank: int) -> np.ndarray | None:
        """Return a mask, ordered by id, of families whose sums take fewer bytes than their cells.

        Return None to fall back to MLlib when its copies of the host and family vectors are at
        least as cheap to shuffle, or when there are too many families to fit in one task.
        """
        cell_bytes = least_squares.cell_dtype(rank).itemsize
        sums_bytes = 8 * least_squares.sums_width(rank)
        if self.n_families * cell_bytes > BROADCAST_BYTES:
            return None
        sizes = self._family_sizes()
        cells_cost = sizes * cell_bytes
        sums_cost = self.family_tasks * sums_bytes
        host_copies = min(self.n_cells, self.n_hosts * self.family_tasks)
        mllib_cost = (
            4 * rank * (host_copies + np.minimum(sizes, self.host_blocks).sum())
        )
        is_common = sums_cost < cells_cost
        is_cheaper = np.minimum(cells_cost, sums_cost).sum() < mllib_cost
        return (
            is_common
            if is_cheaper and is_common.sum() * sums_bytes <= MAX_SUMS_BYTES
            else None
        )

    def _continue(
        self,
        family_factors: DataFrame,
        is_common: np.ndarray,
        params: Hyperparameters,
        implicit: bool,
    ) -> tuple[DataFrame, DataFrame]:
        """Resume ALS after the first iteration and return the final host and family (id, features)."""

        def collect_state(
            factors: DataFrame,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            table = factors.toArrow().sort_by("id")
            values = table["features"].combine_chunks().flatten().to_numpy()
            return table["id"].to_numpy(), values.reshape(-1, params.rank), is_common

        host_ratings = self._by_host()
        family_state = collect_state(family_factors)
        for _ in range(1, params.max_iter):
            with broadcast_scope():
                step = least_squares.ALSStep(
                    share(self.spark, family_state), params.reg_param, implicit
                )
                family_state = collect_state(_update_family_factors(host_ratings, step))
        with broadcast_scope():
            step = least_squares.ALSStep(
                share(self.spark, family_state), params.reg_param, implicit
            )
            host_factors = materialize(
                host_ratings.mapInArrow(step.host_vectors, _VECTORS_SCHEMA)
            )
        return host_factors, self.spark.createDataFrame(
            pa.table(least_squares.build_vector_batch(*family_state[:2]))
        )

    def _vectors(self, factors: DataFrame, id_col: str) -> DataFrame:
        vectors = factors.selectExpr(
            "bigint(id) AS number", "CAST(features AS array<double>) AS features"
        )
        if id_col not in self.numbers:
            return vectors.withColumnRenamed("number", id_col)
        return vectors.join(self.numbers[id_col], "number").select(id_col, "features")

    def fit(
        self, params: Hyperparameters, implicit: bool = False, seed: int = SEED
    ) -> Factors:
        """Fit factors for every host and family with a rating. Results are cached or in scratch space."""
        if not self.n_cells:
            empty_factors = (
                t.of(self.spark, [])
                for t in (tables.HOST_FACTORS, tables.FAMILY_FACTORS)
            )
            return Factors(*empty_factors)
        ensure_checkpoint_dir(self.spark)
        can_continue = params.max_iter > 1 and params.reg_param > 0
        is_common = self._common_families(params.rank) if can_continue else None
        use_partial_sums = is_common is not None
        model = ALS(
            rank=params.rank,
            regParam=params.reg_param,
            maxIter=1 if use_partial_sums else params.max_iter,
            implicitPrefs=implicit,
            userCol="host_id",
            itemCol="family_id",
            numUserBlocks=self.host_blocks,
            numItemBlocks=self.family_tasks,
            seed=seed,
        ).fit(self.cells)
        host_factors = model.userFactors
        family_factors = model.itemFactors
        if use_partial_sums:
            host_factors, family_factors = self._continue(
                family_factors, is_common, params, implicit
            )
        return Factors(
            self._vectors(host_factors, "host_id"),
            self._vectors(family_factors, "family_id"),
        )


def add_ratings(cells: DataFrame, config: FactorConfig) -> DataFrame:
    """Add a binary or count-based ``rating`` column, depending on ``config.binary``."""
    return (
        scoring.binarize_ratings(cells)
        if config.binary
        else scoring.add_count_ratings(cells)
    )


def fit_als(
    ratings: DataFrame,
    params: Hyperparameters,
    implicit: bool = False,
    seed: int = SEED,
) -> Factors:
    """Fit an ALS model to (host_id, family_id, rating) rows.

    Explicit feedback fits the observed cells and treats the rest as missing. Implicit feedback (Hu,
    Koren and Volinsky, 2008) fits 1 with confidence ``1 + rating`` for observed cells, and 0 elsewhere.
    """
    return TrainingSet(ratings).fit(params, implicit, seed)


@dataclass(frozen=True)
class Trial:
    """The fitted model, error metrics and worst test predictions for one grid point."""

    setting: Hyperparameters
    model: Factors
    scores: Row
    worst: list[Row]
    train_rmse: float | None


def argmin_finite(errors: Sequence[float | None]) -> int | None:
    """Return the index of the lowest finite error (the first on ties), or None if none is finite."""
    finite_indices = [
        i
        for i, error in enumerate(errors)
        if error is not None and math.isfinite(error)
    ]
    return min(finite_indices, key=errors.__getitem__, default=None)


@dataclass(frozen=True)
class GridSearch:
    """The trials of a grid search, in grid order."""

    trials: list[Trial]

    @property
    def _best(self) -> int | None:
        return argmin_finite([trial.scores.rmse for trial in self.trials])

    def winner(self) -> Trial:
        """Return the trial with the lowest test RMSE. Its model is not refitted on the full dataset."""
        if self._best is None:
            raise NoModelError(
                "no model has a finite test error; can any test cell be scored?"
            )
        return self.trials[self._best]

    def scores(self) -> DataFrame:
        """Return one row of error metrics per trial."""
        rows = [
            (
                i,
                *t.setting,
                *t.scores,
                t.train_rmse,
                [cell.sq_error for cell in t.worst],
                i == self._best,
            )
            for i, t in enumerate(self.trials)
        ]
        return tables.GRID_SCORES.of(self.trials[0].model.hosts.sparkSession, rows)

    def worst_predictions(self) -> DataFrame:
        """Return the test predictions with the largest errors for each trial."""
        rows = [
            (i, *cell) for i, trial in enumerate(self.trials) for cell in trial.worst
        ]
        return tables.WORST_PREDICTIONS.of(
            self.trials[0].model.hosts.sparkSession, rows
        )


def tune_als(
    cells: DataFrame,
    config: FactorConfig = FactorConfig(),
    score_training: bool = False,
) -> GridSearch:
    """Fit each grid point on the training set and evaluate it on the test set.

    Training RMSE doesn't affect model selection, so it is computed only if ``score_training`` is set.
    """
    spark = cells.sparkSession
    train, test = split_ratings(add_ratings(cells, config))
    training_set = TrainingSet(train)

    def run_trial(params: Hyperparameters) -> Trial:
        model = training_set.fit(params, config.implicit, config.seed)
        test_ratings = test.select("host_id", "family_id", "rating")
        # Factors are fitted as 32-bit floats, so downcasting the host factors for the join is lossless.
        host_factors = model.hosts.withColumn(
            "features", col("features").cast("array<float>")
        )
        errors = materialize(
            scoring.add_prediction_errors(
                test_ratings, model._replace(hosts=host_factors), "left"
            )
        )
        metrics = scoring.error_metric_exprs()
        scores = errors.agg(
            *(metrics[name].alias(name) for name in ("n_test", "n_scored", "rmse"))
        )
        worst = scoring.worst_predictions(errors.filter(isnotnull("sq_error")))
        train_rmse = scoring.rmse(train, model).first().rmse if score_training else None
        return Trial(
            params,
            model,
            *run_concurrently(spark, scores.first, worst.collect),
            train_rmse,
        )

    trial_fns = (partial(run_trial, grid_point) for grid_point in config.grid)
    return GridSearch(run_concurrently(spark, *trial_fns, at_once=config.parallel_fits))
