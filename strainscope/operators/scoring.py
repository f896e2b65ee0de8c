"""Scoring and evaluation of a factor model: predictions, error metrics and collapse detection."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    expr,
    isnotnull,
    lit,
    posexplode,
    row_number,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from strainscope.functions.vectors import dot, get_rank

# Vectors this close to their mean have too little variance to cluster.
COLLAPSE_THRESHOLD = 1e-6


class Factors(NamedTuple):
    """A model's latent factors: (host_id, features) and (family_id, features)."""

    hosts: DataFrame
    families: DataFrame

    def by_side(self) -> DataFrame:
        """Union the host and family vectors as (side, id, features)."""
        hosts = self.hosts.selectExpr("'host' AS side", "host_id AS id", "features")
        families = self.families.selectExpr(
            "'family' AS side", "family_id AS id", "features"
        )
        return hosts.unionByName(families)


def binarize_ratings(cells: DataFrame) -> DataFrame:
    """Set ``rating`` to 1 for every host-family cell, regardless of its detection count."""
    return cells.withColumn("rating", lit(1.0))


def add_count_ratings(cells: DataFrame) -> DataFrame:
    """Add each cell's detection count as its ``rating``."""
    return cells.withColumn("rating", col("n_detections").cast("double"))


def predict_ratings(cells: DataFrame, model: Factors, how: str = "inner") -> DataFrame:
    """Add ``prediction``, the dot product of the cell's host and family vectors.

    Cells missing either vector are dropped, or get a null prediction with ``how="left"``.
    """
    hosts = model.hosts.selectExpr("host_id", "features AS _host")
    families = model.families.selectExpr("family_id", "features AS _family")
    dot_product = dot("_host", "_family", get_rank(model.families))
    prediction = when(isnotnull("_host") & isnotnull("_family"), dot_product)
    joined = cells.join(hosts, "host_id", how).join(families, "family_id", how)
    return joined.select(*cells.columns, prediction.alias("prediction"))


def add_prediction_errors(
    ratings: DataFrame, model: Factors, how: str = "inner"
) -> DataFrame:
    """Add ``prediction`` and ``sq_error`` to cells that have a ``rating``."""
    error = col("prediction") - col("rating")
    return predict_ratings(ratings, model, how).withColumn("sq_error", error * error)


def error_metric_exprs() -> dict[str, Column]:
    """Return aggregate expressions over ``sq_error``, keyed by metric name.

    ``rmse``, the model selection metric, averages over all cells, so a cell without a prediction
    counts as zero error. ``rmse_scored`` averages over scored cells only.
    """
    sq_error = col("sq_error")
    n_test, n_scored = count("*"), count(sq_error)
    return {
        "n_test": n_test,
        "n_scored": n_scored,
        "rmse": sqrt(try_divide(F.sum(sq_error), n_test)),
        "rmse_scored": sqrt(avg(sq_error)),
    }


def rmse(ratings: DataFrame, model: Factors) -> DataFrame:
    """Evaluate a model on the given ratings, returning one row of ``error_metric_exprs`` metrics."""
    metrics = (metric.alias(name) for name, metric in error_metric_exprs().items())
    return add_prediction_errors(ratings, model, "left").agg(*metrics)


def worst_predictions(errors: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` cells with the largest ``sq_error``, ranked by a 1-based ``position``."""
    sort_cols = [desc("sq_error"), "host_id", "family_id"]
    position = row_number().over(Window.orderBy(*sort_cols)).alias("position")
    return errors.orderBy(*sort_cols).limit(k).select(position, *errors.columns)


def compute_vector_spread(vectors: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each group's centroid norm, RMS distance to the centroid, and ``is_collapsed`` flag."""
    return (
        vectors.select(*group_cols, posexplode("features").alias("axis", "value"))
        .groupBy(*group_cols, "axis")
        .agg(avg("value").alias("mean"), var_pop("value").alias("variance"))
        .groupBy(*group_cols)
        .agg(
            expr("sqrt(sum(mean * mean)) AS mean_length"),
            expr("sqrt(sum(variance)) AS spread"),
        )
        .withColumn("is_collapsed", col("spread") <= COLLAPSE_THRESHOLD)
    )


def check_factor_collapse(vectors: DataFrame) -> DataFrame:
    """Summarize (side, features) per ``side``: total and distinct counts, plus ``compute_vector_spread``."""
    counts = vectors.groupBy("side").agg(
        count("*").alias("n_vectors"), count_distinct("features").alias("n_distinct")
    )
    return counts.join(compute_vector_spread(vectors, "side"), "side")
