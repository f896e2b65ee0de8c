"""Load saved results from a dataset as operator inputs."""

from pyspark.sql import DataFrame

from strainscope.config import MatchRule
from strainscope.operators.matching import ClusterMatcher
from strainscope.operators.scoring import Factors
from strainscope.sources.dataset import Dataset
from strainscope.sources.report_text import parse_report_lines


def load_saved_model(data: Dataset) -> Factors:
    """Load the stored host and family factors."""
    return Factors(data.host_factors, data.family_factors)


def load_reported_clusters(data: Dataset) -> DataFrame:
    """Parse the stored report into (cluster_id, families) rows."""
    return parse_report_lines(data.report_lines).select("cluster_id", "families")


def build_report_matcher(
    data: Dataset, rule: MatchRule = "substring"
) -> ClusterMatcher:
    """Build a matcher for the clusters in the stored report."""
    return ClusterMatcher(load_reported_clusters(data), rule)
