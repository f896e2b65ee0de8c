"""Queries that cluster factor vectors and evaluate the clusters defined by stored centers."""

import logging

from pyspark.sql import DataFrame, SparkSession

from strainscope.config import SEED, STANDARD_CONFIG
from strainscope.operators import clusters, kmeans
from strainscope.plans import stages
from strainscope.plans.saved import load_reported_clusters
from strainscope.queries import shared_sql as sql
from strainscope.queries.common import get_output_store
from strainscope.runtime import materialize
from strainscope.sources.dataset import Dataset
from strainscope.sources.tables import CENTERS, REPORT, Table

log = logging.getLogger(__name__)

SWEPT_COUNTS = (400, 800, 1600, 3200)
STABILITY_RUNS = 5
HOST_SEGMENTS = 50

SIZED_CENTERS = Table("centers", f"{CENTERS.schema}, n_families bigint, sse double")
SWEEP_CLUSTERS = Table(
    "sweep_clusters",
    "k int, cluster_id bigint, family_ids array<bigint>, sse double, is_reported boolean",
)
SWEEP_TOTALS = Table(
    "sweep_totals", "k int, n_clusters bigint, sse double, n_reported bigint"
)


def _assign_family_clusters(data: Dataset) -> DataFrame:
    return kmeans.assign_clusters(data.family_factors, data.centers, "family_id")


def assign_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each family vector's nearest stored center and the squared distance to it."""
    return _assign_family_clusters(Dataset(spark, data_dir))


ASSIGN_FAMILIES_SQL = f"WITH {sql.ASSIGNED} SELECT * FROM assigned"


def summarize_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each stored center's cluster, including why stage 3 would keep or discard it."""
    data = Dataset(spark, data_dir)
    assignments = clusters.add_family_metadata(
        _assign_family_clusters(data), data.family_index, data.ratings
    )
    return clusters.summarize_clusters(assignments)


SUMMARIZE_CLUSTERS_SQL = (
    f"WITH {sql.SUMMARY} SELECT * EXCLUDE (families, host_counts) FROM summary"
)


def rank_clean_clusters(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the stage 3 report from stored centers: clean multi-family clusters by ascending SSE."""
    data = Dataset(spark, data_dir)
    with get_output_store(spark, root).commit() as out:
        stages.write_report(
            out, data.family_factors, data.centers, data.family_index, data.ratings
        )
    return out.read(REPORT)


RANK_CLEAN_CLUSTERS_SQL = f"""
WITH {sql.SUMMARY}
SELECT cluster_id, row_number() OVER (ORDER BY sse, cluster_id) AS position, sse, families, host_counts
FROM summary WHERE verdict = 'kept'
"""


def _publish_centers(
    spark: SparkSession, root: str | None, centers: DataFrame
) -> DataFrame:
    centers_with_stats = centers.withColumnRenamed("n_vectors", "n_families")
    return get_output_store(spark, root).publish(SIZED_CENTERS, centers_with_stats)


def refine_centers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refit the stored centers to the current family vectors, preserving cluster ids."""
    data = Dataset(spark, data_dir)
    refined = kmeans.refine_centers(data.family_factors, data.centers, "family_id")
    return _publish_centers(spark, root, refined)


def fit_family_centers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Fit k-means on the family vectors and return each center with its cluster size and SSE."""
    vectors = Dataset(spark, data_dir).family_factors
    centers = kmeans.fit_kmeans(vectors, "family_id", STANDARD_CONFIG.clusters.k)
    assigned = kmeans.assign_clusters(vectors, centers, "family_id")
    return _publish_centers(
        spark, root, kmeans.compute_cluster_stats(centers, assigned)
    )


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score, from -1 to 1, of each stored center's cluster."""
    data = Dataset(spark, data_dir)
    assigned = kmeans.assign_clusters(
        data.family_factors, data.centers, "family_id", keep_features=True
    )
    return kmeans.compute_silhouette_scores(assigned, "family_id").withColumnRenamed(
        "n_vectors", "n_families"
    )


def cluster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reported cluster to the stored model's closest cluster by Jaccard similarity."""
    data = Dataset(spark, data_dir)
    assignments = (
        _assign_family_clusters(data)
        .join(data.family_index, "family_id")
        .select("cluster_id", "family")
    )
    drift = clusters.cluster_drift(load_reported_clusters(data), assignments)
    return drift.toDF("line_no", "n_members", "cluster_id", "n_shared", "jaccard")


CLUSTER_DRIFT_SQL = f"""
WITH {sql.MEMBERS}, {sql.ASSIGNED},
named AS (
    SELECT cluster_id, family, count(*) OVER (PARTITION BY cluster_id) AS size
    FROM assigned JOIN family_index USING (family_id)
),
closest AS (
    SELECT line_no, cluster_id, count(*) AS n_shared,
           n_shared / (len(families) + size - n_shared) AS jaccard
    FROM clusters JOIN members USING (line_no) JOIN named ON family = member
    GROUP BY line_no, families, cluster_id, size
    QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY jaccard DESC, cluster_id) = 1
)
SELECT line_no, len(families) AS n_members, cluster_id, coalesce(n_shared, 0) AS n_shared,
       coalesce(jaccard, 0) AS jaccard
FROM clusters LEFT JOIN closest USING (line_no)
"""


def sweep_cluster_counts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run k-means for several values of k to compare SSE and the number of reported clusters."""
    data = Dataset(spark, data_dir)
    runs = [(k, SEED) for k in SWEPT_COUNTS]
    assigned = kmeans.fit_kmeans_runs(data.family_factors, "family_id", runs)
    assignments = clusters.add_family_metadata(
        assigned, data.family_index, data.ratings
    )
    with get_output_store(spark, root).commit() as out:
        sweep_results = out.save(
            SWEEP_CLUSTERS, clusters.summarize_clusters_by_k(materialize(assignments))
        )
        totals = out.save(SWEEP_TOTALS, clusters.aggregate_totals_by_k(sweep_results))
    log.info("totals per k: %s", sorted(totals.take(len(runs))))
    return sweep_results


def segment_hosts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Cluster hosts into segments with similar infection profiles."""
    vectors = Dataset(spark, data_dir).host_factors
    centers = kmeans.fit_kmeans(vectors, "host_id", HOST_SEGMENTS)
    stored_centers = get_output_store(spark, root).publish(CENTERS, centers)
    assigned = kmeans.assign_clusters(vectors, stored_centers, "host_id")
    return assigned.selectExpr("host_id", "int(cluster_id) AS segment_id", "sq_dist")


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means with five different seeds and find the families that share a cluster in every run."""
    runs = [(STANDARD_CONFIG.clusters.k, SEED + run) for run in range(STABILITY_RUNS)]
    assigned = kmeans.fit_kmeans_runs(
        Dataset(spark, data_dir).family_factors, "family_id", runs
    )
    return kmeans.find_stable_groups(assigned, "family_id")
