"""Euclidean k-means on DataFrames of vectors: fitting, cluster assignment and evaluation."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from strainscope.config import SEED
from strainscope.functions import vectors as V
from strainscope.operators.search import search_small_candidate_set
from strainscope.runtime import (
    broadcast_scope,
    materialize,
    compute_num_partitions,
    run_concurrently,
)
from strainscope.sources.tables import CENTERS

MAX_ITER = 200

# Number of k-means|| initialization steps. On a nearly collapsed model, MLlib's default of two
# mostly samples outliers and returns far fewer centers than requested.
INIT_STEPS = 4

# Partition sizing: minimum distance computations and maximum cached vectors per task.
MIN_TASK_DISTANCES = 1_000_000
MAX_TASK_VECTORS = 1_000_000

# A sum of squared errors (SSE) below this is treated as floating-point error.
SSE_TOLERANCE = 1e-12


def l2_normalize(vectors: DataFrame) -> DataFrame:
    """Scale ``features`` to unit L2 norm, leaving zero vectors unchanged."""
    norm = sqrt(V.dot("features", "features", V.get_rank(vectors)))
    with_scale = vectors.withColumn(
        "_scale", coalesce(try_divide(lit(1), norm), lit(1))
    )
    return with_scale.withColumn(
        "features", V.scale_vector("features", col("_scale"))
    ).drop("_scale")


def cluster_centers(spark: SparkSession, model: KMeansModel) -> DataFrame:
    """Return (cluster_id, center) for a fitted MLlib model."""
    return CENTERS.of(
        spark, enumerate(center.tolist() for center in model.clusterCenters())
    )


def fit_kmeans(
    vectors: DataFrame,
    id_column: str,
    k: int,
    max_iter: int = MAX_ITER,
    seed: int = SEED,
) -> DataFrame:
    """Fit k-means and return up to ``k`` (cluster_id, center) rows, fewer if few vectors are distinct."""
    spark = vectors.sparkSession
    n_vectors, rank = vectors.selectExpr("count(*)", "max(size(features))").first()
    if min(k, n_vectors) < 2:
        single_cluster = vectors.groupBy(lit(0).cast("bigint").alias("cluster_id"))
        return single_cluster.agg(V.mean_vector("features", rank or 0).alias("center"))
    n_partitions = compute_num_partitions(
        spark, n_vectors, 1 + MIN_TASK_DISTANCES // k, MAX_TASK_VECTORS
    )
    # Repartition and sort so seeded initialization is reproducible for any input file layout.
    points = vectors.repartition(n_partitions, id_column).sortWithinPartitions(
        id_column
    )
    points = points.select(array_to_vector("features").alias("features"))
    estimator = KMeans(k=k, initSteps=INIT_STEPS, maxIter=max_iter, seed=seed)
    return cluster_centers(spark, estimator.fit(points))


def assign_clusters(
    vectors: DataFrame,
    centers: DataFrame,
    id_column: str,
    shape: V.VectorShape | None = None,
    keep_features: bool = False,
) -> DataFrame:
    """Return each id with its nearest center's ``cluster_id`` and ``sq_dist``, breaking ties by lowest id."""
    feature_columns = ["features"] if keep_features else []
    nearest = search_small_candidate_set(
        vectors.selectExpr(f"{id_column} AS id", "features"),
        centers.selectExpr("cluster_id AS id", "center AS features"),
        "distance",
        1,
        keep=["id", *feature_columns],
        shape=shape,
    )
    return nearest.selectExpr(
        f"id AS {id_column}",
        *feature_columns,
        "top[0].id cluster_id",
        "top[0].cost sq_dist",
    )


def compute_cluster_stats(centers: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add ``n_vectors`` and ``sse`` (sum of squared distances) to each center, 0 for empty clusters."""
    stats = assignments.groupBy("cluster_id").agg(
        count("*").alias("n_vectors"), F.sum("sq_dist").alias("sse")
    )
    return centers.join(stats, "cluster_id", "left").fillna(0, ["n_vectors", "sse"])


def _update_centers(
    centers: DataFrame, assignments: DataFrame, id_column: str, rank: int
) -> DataFrame:
    """Recompute centers as cluster means. ``roster``, a checksum of member ids, detects reassignments."""
    stats = assignments.groupBy("cluster_id").agg(
        V.mean_vector("features", rank).alias("mean"),
        expr("count(*) AS n_vectors"),
        expr("sum(sq_dist) AS old_sse"),
        expr(f"bit_xor(xxhash64({id_column})) AS roster"),
    )
    old_centers = centers.selectExpr(
        "cluster_id", "center AS old_center", "roster AS old_roster"
    )
    # A center with zero SSE is already the exact mean. Rounding error in the recomputed mean could
    # reassign its vectors to a duplicate center with a higher id.
    center_expr = "if(old_sse > 0, mean, old_center) AS center"
    changed_expr = "roster IS DISTINCT FROM old_roster AS changed"
    return old_centers.join(stats, "cluster_id", "left").selectExpr(
        "*", center_expr, changed_expr
    )


def refine_centers(
    vectors: DataFrame, centers: DataFrame, id_column: str, max_iter: int = MAX_ITER
) -> DataFrame:
    """Warm-start k-means from the given centers and return (cluster_id, center, n_vectors, sse).

    Iterates until assignments stop changing, up to ``max_iter`` times. Cluster ids are preserved and
    empty clusters keep their centers. The loop is needed because MLlib doesn't accept initial centers.
    """
    shape = V.get_shape(centers, "center")
    centers = centers.withColumn("roster", lit(None).cast("bigint"))
    for _ in range(max_iter):
        with broadcast_scope():
            assignments = assign_clusters(
                vectors, centers, id_column, shape, keep_features=True
            )
            centers = materialize(
                _update_centers(centers, assignments, id_column, shape.rank)
            )
        if centers.filter("changed").isEmpty():
            break
    # Moving a center to its cluster mean reduces the SSE by exactly this amount.
    sse_reduction = col("n_vectors") * V.squared_distance(
        "center", "old_center", shape.rank
    )
    sse = col("old_sse") - sse_reduction
    with_sse = centers.withColumn("sse", when(sse >= SSE_TOLERANCE, sse))
    return with_sse.select("cluster_id", "center", "n_vectors", "sse").fillna(0)


def compute_silhouette_scores(assignments: DataFrame, id_column: str) -> DataFrame:
    """Return (cluster_id, n_vectors, silhouette) using squared distances, without pairwise comparisons.

    A vector's mean squared distance to a cluster is its squared distance to the cluster's mean
    plus the cluster's variance. Appending the standard deviation to each mean as an extra dimension
    makes that a single squared distance, so a nearest-neighbor search finds the closest other cluster.
    """
    assignments = materialize(
        assignments.selectExpr(f"{id_column} AS id", "cluster_id", "features")
    )
    rank = V.get_rank(assignments)
    variance = expr(
        " + ".join(["0D", *(f"var_pop(features[{i}])" for i in range(rank))])
    )
    augmented_mean = array_append(
        V.mean_vector("features", rank), sqrt(variance)
    ).alias("mean")
    clusters = materialize(
        assignments.groupBy("cluster_id").agg(count("*").alias("n"), augmented_mean)
    )
    nearest = search_small_candidate_set(
        assignments.withColumn("features", array_append("features", 0.0)),
        clusters.selectExpr("cluster_id AS id", "mean AS features"),
        "distance",
        2,
        keep=("id", "cluster_id", "features"),
    )
    own_cluster_distance = V.squared_distance("features", "mean", rank + 1)
    other_clusters = F.filter("top", lambda match: match["id"] != col("cluster_id"))
    distances = nearest.join(clusters, "cluster_id").select(
        "cluster_id",
        try_divide(own_cluster_distance * col("n"), col("n") - 1).alias("inside"),
        get(other_clusters, 0)["cost"].alias("outside"),
    )
    score = try_divide(col("outside") - col("inside"), greatest("inside", "outside"))
    return distances.groupBy("cluster_id").agg(
        count("*").alias("n_vectors"), avg(coalesce(score, lit(0))).alias("silhouette")
    )


def fit_kmeans_runs(
    vectors: DataFrame,
    id_column: str,
    runs: Sequence[tuple[int, int]],
    max_iter: int = MAX_ITER,
) -> DataFrame:
    """Fit each (k, seed) concurrently and union the assignments, labeled with ``run`` and ``k``."""

    def fit_and_assign(run: int, k: int, seed: int) -> DataFrame:
        centers = fit_kmeans(vectors, id_column, k, max_iter, seed)
        assignments = assign_clusters(vectors, centers, id_column)
        return assignments.withColumns({"run": lit(run), "k": lit(k)})

    jobs = (partial(fit_and_assign, run, k, seed) for run, (k, seed) in enumerate(runs))
    return reduce(DataFrame.unionByName, run_concurrently(vectors.sparkSession, *jobs))


def find_stable_groups(assignments: DataFrame, id_column: str) -> DataFrame:
    """Return each vector's ``cluster_ids`` across runs, with the id and size of the group sharing them."""
    cluster_ids = sort_array(collect_list(struct("run", "cluster_id")))["cluster_id"]
    memberships = materialize(
        assignments.groupBy(id_column).agg(cluster_ids.alias("cluster_ids"))
    )
    groups = memberships.groupBy("cluster_ids").agg(
        F.min(id_column).alias("group_id"), count("*").alias("group_size")
    )
    return memberships.join(materialize(groups), "cluster_ids").select(
        *memberships.columns, *groups.columns[1:]
    )
