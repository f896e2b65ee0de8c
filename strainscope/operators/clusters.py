"""Build reports of noise-free clusters from family assignments, and compare clusters across runs."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    size,
    sort_array,
    struct,
    when,
)

from strainscope.config import ClusterConfig
from strainscope.operators.matrix import (
    compute_family_prevalence,
    flag_generic_families,
    flag_rare_families,
)
from strainscope.operators.numbering import add_row_numbers
from strainscope.runtime import materialize


def choose_cluster_count(family_factors: DataFrame, config: ClusterConfig) -> int:
    """Return ``config.k``, or the count implied by ``families_per_cluster`` if that is smaller."""
    if config.families_per_cluster is None:
        return config.k
    return min(
        config.k, math.ceil(family_factors.count() / config.families_per_cluster)
    )


def add_family_metadata(
    df: DataFrame, family_index: DataFrame, cells: DataFrame
) -> DataFrame:
    """Join ``family`` (null if not indexed) and ``n_hosts`` (0 if no cells) on ``family_id``."""
    with_names = df.join(family_index, "family_id", "left")
    return with_names.join(
        compute_family_prevalence(cells), "family_id", "left"
    ).fillna({"n_hosts": 0})


def flag_noise(
    families: DataFrame, config: ClusterConfig = ClusterConfig()
) -> DataFrame:
    """Add the ``is_generic``, ``is_rare`` and ``is_noise`` (generic or rare) flags."""
    flagged = flag_generic_families(families, config.generic_families)
    flagged = flag_rare_families(flagged, config.min_hosts)
    return flagged.withColumn("is_noise", col("is_generic") | col("is_rare"))


def filter_members(assignments: DataFrame) -> DataFrame:
    """Keep assignments that have a family name and at least one host.

    The other vectors affect the centroids but are excluded from reports.
    """
    return assignments.filter(isnotnull("family") & (col("n_hosts") > 0))


def summarize_clusters(
    assignments: DataFrame,
    config: ClusterConfig = ClusterConfig(),
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Return the size, SSE, noise counts and ``verdict`` of each cluster that has members.

    A single noise member marks the whole cluster ``noisy``, since its neighbours may be close only
    because they are equally non-specific. Other clusters are ``single`` if too small, else ``kept``.
    """
    verdict = (
        when(count_if("is_noise") > 0, "noisy")
        .when(count("*") < config.min_size, "single")
        .otherwise("kept")
    )
    return (
        flag_noise(filter_members(assignments), config)
        .groupBy(*by, "cluster_id")
        .agg(
            count("*").alias("n_families"),
            F.sum("sq_dist").alias("sse"),
            count_if("is_generic").alias("n_generic"),
            count_if("is_rare").alias("n_rare"),
            verdict.alias("verdict"),
        )
    )


def drop_noisy_clusters(summary: DataFrame) -> DataFrame:
    """Drop clusters that contain a generic or rare family."""
    return summary.filter(col("n_generic") + col("n_rare") == 0)


def drop_small_clusters(summary: DataFrame, min_size: int = 2) -> DataFrame:
    """Drop clusters with fewer than ``min_size`` members."""
    return summary.filter(col("n_families") >= min_size)


def rank_clusters(summary: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` by ascending SSE, breaking ties by lowest cluster id."""
    return add_row_numbers(summary, ["sse", "cluster_id"], "position", 1)


def build_cluster_report(
    assignments: DataFrame, config: ClusterConfig = ClusterConfig()
) -> DataFrame:
    """Rank the retained clusters and list their members' names and host counts, sorted by name.

    Clusters are filtered first, so the members of very large noisy clusters are never collected.
    """
    summary = summarize_clusters(assignments, config)
    valid_clusters = drop_small_clusters(drop_noisy_clusters(summary), config.min_size)
    cluster_members = (
        filter_members(assignments)
        .join(materialize(valid_clusters.select("cluster_id", "sse")), "cluster_id")
        .groupBy("cluster_id", "sse")
        .agg(sort_array(collect_list(struct("family", "n_hosts"))).alias("members"))
    )
    return rank_clusters(cluster_members).selectExpr(
        "cluster_id",
        "position",
        "sse",
        "members.family AS families",
        "members.n_hosts AS host_counts",
    )


def summarize_clusters_by_k(
    assignments: DataFrame, config: ClusterConfig = ClusterConfig()
) -> DataFrame:
    """Return (k, cluster_id, family_ids, sse, is_reported) for assignments from a sweep over ``k``."""
    verdicts = summarize_clusters(assignments, config, by=("k",)).select(
        "k", "cluster_id", "verdict"
    )
    cluster_members = assignments.groupBy("k", "cluster_id").agg(
        sort_array(collect_list("family_id")).alias("family_ids"),
        F.sum("sq_dist").alias("sse"),
    )
    with_verdicts = cluster_members.join(verdicts, ["k", "cluster_id"], "left")
    return with_verdicts.withColumn(
        "is_reported", col("verdict").eqNullSafe("kept")
    ).drop("verdict")


def aggregate_totals_by_k(summary_by_k: DataFrame) -> DataFrame:
    """Aggregate the output of ``summarize_clusters_by_k`` to (k, n_clusters, sse, n_reported)."""
    return summary_by_k.groupBy("k").agg(
        count("*").alias("n_clusters"),
        F.sum("sse").alias("sse"),
        count_if("is_reported").alias("n_reported"),
    )


def explode_members(clusters: DataFrame) -> DataFrame:
    """Explode a report's ``families`` into (cluster_id, family) rows."""
    return clusters.select("cluster_id", explode("families").alias("family"))


def compute_cluster_overlaps(members: DataFrame, other_members: DataFrame) -> DataFrame:
    """Return (cluster_id, other_id, n_shared, jaccard) for clusters of two runs that share a family."""
    others = other_members.selectExpr("cluster_id AS other_id", "family")
    intersections = members.join(others, "family").groupBy("cluster_id", "other_id")
    union_size = col("size") + col("other_size") - col("n_shared")
    return (
        intersections.agg(count("*").alias("n_shared"))
        .join(members.groupBy("cluster_id").agg(count("*").alias("size")), "cluster_id")
        .join(
            others.groupBy("other_id").agg(count("*").alias("other_size")), "other_id"
        )
        .select(
            "cluster_id",
            "other_id",
            "n_shared",
            (col("n_shared") / union_size).alias("jaccard"),
        )
    )


def select_best_overlaps(overlaps: DataFrame, of: str, among: str) -> DataFrame:
    """Return the highest-Jaccard overlap for each ``of`` id, breaking ties by lowest ``among`` id."""
    best_match = F.min(struct(-col("jaccard"), among, "n_shared", "jaccard")).alias(
        "closest"
    )
    return (
        overlaps.groupBy(of)
        .agg(best_match)
        .select(of, "closest.*")
        .select(*overlaps.columns)
    )


def cluster_drift(clusters: DataFrame, other_members: DataFrame) -> DataFrame:
    """Match each reported cluster to the most similar one in another run, or null if none overlaps."""
    overlaps = compute_cluster_overlaps(explode_members(clusters), other_members)
    best_matches = select_best_overlaps(overlaps, of="cluster_id", among="other_id")
    cluster_sizes = clusters.select(
        "cluster_id", size("families").cast("bigint").alias("n_members")
    )
    return cluster_sizes.join(best_matches, "cluster_id", "left").fillna(
        0, ["n_shared", "jaccard"]
    )
