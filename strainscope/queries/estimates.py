"""Approximate queries with small, known error bounds, for logs where exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from strainscope.operators import neighbors, sketches
from strainscope.operators.prepare import (
    filter_identified_detections,
    filter_timestamped_detections,
)
from strainscope.plans.saved import build_report_matcher
from strainscope.queries.common import rename_cluster_id_to_line_no, get_output_store
from strainscope.sources.dataset import Dataset
from strainscope.sources.tables import Table

REACH_SKETCHES = Table(
    "reach_sketches",
    "cluster_id bigint, week bigint, n_detections bigint, hosts binary",
)


def approx_family_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct hosts per family to within a few percent, using the log instead of the matrix."""
    detections = filter_identified_detections(Dataset(spark, data_dir).detections)
    return sketches.materialize_sketches(sketches.approx_family_prevalence(detections))


def approx_cluster_reach(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate weekly and cumulative distinct hosts per reported cluster from stored weekly sketches."""
    data = Dataset(spark, data_dir)
    weekly_sketches = sketches.build_weekly_reach_sketches(
        filter_timestamped_detections(data.detections), build_report_matcher(data)
    )
    return rename_cluster_id_to_line_no(
        sketches.estimate_weekly_reach(
            get_output_store(spark, root).publish(REACH_SKETCHES, weekly_sketches)
        )
    )


def approx_heavy_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter signatures (at least 0.1% of the log) as candidate generic names."""
    return sketches.find_heavy_hitter_signatures(Dataset(spark, data_dir).detections)


def approx_similar_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly all family pairs that share at least half their hosts, such as aliases or kit members."""
    detections = filter_identified_detections(Dataset(spark, data_dir).detections)
    return sketches.find_similar_families(detections).withColumnRenamed(
        "jaccard", "approx_jaccard"
    )


def approx_nearest_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each host's five approximate nearest neighbors by infection profile."""
    return neighbors.approx_nearest_hosts(Dataset(spark, data_dir).host_factors)


def approx_repeat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each family's quantiles of repeat detections per host, which binary ratings hide."""
    return sketches.compute_repeat_quantiles(Dataset(spark, data_dir).ratings)
