"""Family co-occurrence queries based on host counts rather than a fitted model."""

from pyspark.sql import DataFrame, SparkSession

from strainscope.operators import cooccurrence, itemsets
from strainscope.operators.prepare import (
    filter_identified_detections,
    filter_timestamped_detections,
)
from strainscope.plans.saved import load_reported_clusters
from strainscope.queries import shared_sql as sql
from strainscope.queries.common import rename_cluster_id_to_line_no
from strainscope.sources.dataset import Dataset


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return cooccurrence.get_distinct_cells(
        filter_identified_detections(Dataset(spark, data_dir).detections)
    )


def family_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return family pairs that share at least three hosts, an overlap that factor vectors only approximate."""
    return cooccurrence.family_cooccurrence(_cells(spark, data_dir))


FAMILY_COOCCURRENCE_SQL = f"""
WITH {sql.SHARED_HOSTS}
SELECT family_a, family_b, n_both, jaccard,
       n_both * (SELECT count(DISTINCT guid) FROM cells) / (n_a * n_b) AS lift
FROM shared
"""


def cluster_host_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each reported cluster's hosts, grouped by how many member families co-occur on the host."""
    dataset = Dataset(spark, data_dir)
    return rename_cluster_id_to_line_no(
        cooccurrence.compute_host_support(
            filter_identified_detections(dataset.detections),
            load_reported_clusters(dataset),
        )
    )


CLUSTER_HOST_SUPPORT_SQL = f"""
WITH {sql.CELLS}, {sql.MEMBERS},
held AS (SELECT line_no, count(*) AS n_held FROM cells JOIN members ON family = member GROUP BY line_no, guid)
SELECT line_no, n_held, count(*) AS n_hosts, len(families) AS n_members
FROM held JOIN clusters USING (line_no) GROUP BY ALL
"""


def family_infection_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute infection order counts and the median time gap for family pairs in each reported cluster."""
    dataset = Dataset(spark, data_dir)
    return rename_cluster_id_to_line_no(
        cooccurrence.compute_infection_order(
            filter_timestamped_detections(dataset.detections),
            load_reported_clusters(dataset),
        )
    )


FAMILY_INFECTION_ORDER_SQL = f"""
WITH {sql.IDENTIFIED_DETECTIONS}, {sql.MEMBERS},
arrivals AS (
    SELECT line_no, guid, family, min(ts)::HUGEINT AS ts
    FROM seen JOIN members ON family = member WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT line_no, a.family AS family_a, b.family AS family_b,
       count(*) FILTER (a.ts < b.ts) AS n_a_first, count(*) FILTER (a.ts > b.ts) AS n_b_first,
       count(*) FILTER (a.ts = b.ts) AS n_same, median((b.ts - a.ts)::DOUBLE) AS median_gap
FROM arrivals a JOIN arrivals b USING (line_no, guid) WHERE a.family < b.family GROUP BY ALL
"""


def frequent_family_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of families across hosts as candidate malware kits."""
    return itemsets.mine_frequent_family_sets(_cells(spark, data_dir))


def cooccurrence_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group families that share most of their hosts and flag the targeted groups."""
    return cooccurrence.cooccurrence_groups(
        filter_identified_detections(Dataset(spark, data_dir).detections)
    )


COOCCURRENCE_GROUPS_SQL = f"""
WITH RECURSIVE {sql.SHARED_HOSTS},
specific AS (SELECT DISTINCT family FROM cells WHERE NOT {sql.IS_GENERIC}),
links AS (
    SELECT unnest([family_a, family_b]) AS a, unnest([family_b, family_a]) AS b FROM shared
    WHERE jaccard >= 0.5 AND family_a IN (FROM specific) AND family_b IN (FROM specific)
),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
grouped AS (SELECT a AS family, min(b) AS first_family FROM reached GROUP BY a)
SELECT first_family, list(DISTINCT family ORDER BY family) AS families,
       count(DISTINCT guid) AS n_hosts, {sql.SPREAD}, {sql.IS_TARGETED} AS is_targeted
FROM seen JOIN grouped USING (family) GROUP BY first_family
"""


def outbreak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outbreaks as connected components of hosts linked by shared uncommon families."""
    return cooccurrence.find_outbreak_components(_cells(spark, data_dir))
