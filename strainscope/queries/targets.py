"""Queries that match a cluster report to the detection log to analyze targeting and its significance."""

from pyspark.sql import DataFrame, SparkSession

from strainscope.operators import matching, targeting
from strainscope.operators.matrix import TimeWindow
from strainscope.operators.prepare import (
    filter_identified_detections,
    filter_timestamped_detections,
)
from strainscope.plans.saved import build_report_matcher, load_reported_clusters
from strainscope.plans.stages import write_profiles
from strainscope.queries import shared_sql as sql
from strainscope.queries.common import rename_cluster_id_to_line_no, get_output_store
from strainscope.queries.matrices import LOADED_WEEKS
from strainscope.runtime import materialize
from strainscope.sources import evidence, log_text
from strainscope.sources.dataset import Dataset
from strainscope.sources.tables import CLUSTER_DETECTIONS

_PROFILE = ("cluster_id", "n_detections", "n_hosts", "n_industries", "n_countries")


def match_signatures_to_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw signatures matched by each reported cluster, with their detection counts."""
    dataset = Dataset(spark, data_dir)
    return rename_cluster_id_to_line_no(
        matching.count_signature_matches(
            filter_identified_detections(dataset.detections),
            build_report_matcher(dataset),
        )
    )


MATCH_SIGNATURES_TO_CLUSTERS_SQL = f"""
WITH {sql.MATCHES}
SELECT line_no, signature, n_members_found, count(*) AS n_detections FROM matches GROUP BY ALL
"""


def match_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each detection with every reported cluster it matches, whether or not it is targeted."""
    dataset = Dataset(spark, data_dir)
    detections = filter_identified_detections(dataset.detections)
    matches = matching.match_detections(
        detections, materialize(build_report_matcher(dataset).bridge(detections))
    )
    return rename_cluster_id_to_line_no(matches.select(*CLUSTER_DETECTIONS.columns))


MATCH_DETECTIONS_SQL = f"""
WITH {sql.MATCHES} SELECT line_no, guid, ts, country, signature, industry FROM matches
"""


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections, hosts, industries and countries per reported cluster, and flag targeted ones."""
    dataset = Dataset(spark, data_dir)
    detections = filter_identified_detections(dataset.detections)
    bridge, spread = targeting.assess_clusters(
        detections, build_report_matcher(dataset)
    )
    host_counts = targeting.host_counts(detections, bridge)
    profiles = targeting.profile_clusters(
        load_reported_clusters(dataset), spread, host_counts
    )
    return rename_cluster_id_to_line_no(profiles.select(*_PROFILE, "is_targeted"))


CLUSTER_PROFILES_SQL = f"""
WITH {sql.MATCHES}
SELECT line_no, count(guid) AS n_detections, count(DISTINCT guid) AS n_hosts, {sql.SPREAD},
       {sql.IS_TARGETED} AS is_targeted
FROM report_lines LEFT JOIN matches USING (line_no) GROUP BY line_no
"""


def targeted_clusters_exact_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find targeted clusters by exact family match, so similar names cause no false positives or negatives."""
    dataset = Dataset(spark, data_dir)
    detections = filter_identified_detections(dataset.detections)
    assessment = targeting.assess_clusters(
        detections, build_report_matcher(dataset, "exact")
    )
    host_counts = targeting.host_counts(detections, assessment.targeted_bridge())
    return rename_cluster_id_to_line_no(
        assessment.spread.join(host_counts, "cluster_id").select(*_PROFILE)
    )


TARGETED_CLUSTERS_EXACT_MATCH_SQL = f"""
WITH {sql.IDENTIFIED_DETECTIONS}, {sql.MEMBERS}
SELECT line_no, count(*) AS n_detections, count(DISTINCT guid) AS n_hosts, {sql.SPREAD}
FROM seen JOIN members ON family = member GROUP BY line_no HAVING {sql.IS_TARGETED}
"""


def targeted_cluster_detections(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the detections of targeted clusters, partitioned by cluster, and read them back."""
    dataset = Dataset(spark, data_dir)
    with get_output_store(spark, root).commit() as out:
        matches, max_cluster_rows = write_profiles(
            out, dataset.detections, load_reported_clusters(dataset)
        )
        evidence.write_cluster_detections(out, matches, max_cluster_rows)
    return rename_cluster_id_to_line_no(out.read(CLUSTER_DETECTIONS))


TARGETED_CLUSTER_DETECTIONS_SQL = f"""
WITH {sql.MATCHES}
SELECT line_no, guid, ts, {sql.COUNTRY} AS country, signature, industry FROM evidence
"""


def targeted_cluster_hosts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a list of affected hosts for each targeted cluster and read the lists back."""
    dataset = Dataset(spark, data_dir)
    with get_output_store(spark, root).commit() as out:
        matches, max_cluster_rows = write_profiles(
            out, dataset.detections, load_reported_clusters(dataset)
        )
        evidence.write_cluster_hosts(
            out, matching.get_cluster_hosts(matches), max_cluster_rows
        )
    return rename_cluster_id_to_line_no(evidence.read_cluster_hosts(out))


TARGETED_CLUSTER_HOSTS_SQL = (
    f"WITH {sql.MATCHES} SELECT DISTINCT line_no, guid FROM evidence"
)


def substring_overmatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-member families that substring matching assigns to each cluster."""
    dataset = Dataset(spark, data_dir)
    return rename_cluster_id_to_line_no(
        matching.count_non_member_matches(
            filter_identified_detections(dataset.detections),
            build_report_matcher(dataset),
        )
    )


SUBSTRING_OVERMATCHES_SQL = f"""
WITH {sql.MATCHES}
SELECT line_no, family, count(*) AS n_detections, count(DISTINCT guid) AS n_hosts
FROM matches JOIN clusters USING (line_no) WHERE NOT list_contains(families, family) GROUP BY ALL
"""


def targeted_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find individual families confined to one industry or country, which a cluster report misses."""
    return targeting.targeted_families(
        filter_identified_detections(Dataset(spark, data_dir).detections)
    )


TARGETED_FAMILIES_SQL = f"""
WITH {sql.IDENTIFIED_DETECTIONS},
families AS (
    SELECT family, count(DISTINCT guid) AS n_hosts, {sql.SPREAD},
           min({sql.INDUSTRY}) AS first_industry, min({sql.KNOWN_COUNTRY}) AS first_country
    FROM seen WHERE NOT {sql.IS_GENERIC} GROUP BY family
)
SELECT family, n_hosts, n_industries, n_countries,
       if(n_industries = 1, first_industry, NULL) AS industry,
       if(n_countries = 1, first_country, NULL) AS country
FROM families WHERE n_hosts >= 3 AND {sql.IS_TARGETED}
"""

_HOST_SHARES = f"""{sql.MATCHES},
everyone AS (
    SELECT line_no, guid, industry, country FROM matches
    UNION ALL SELECT NULL, guid, industry, country FROM seen
),
shown AS (
    SELECT line_no, guid, 'industry' AS dimension, {sql.INDUSTRY} AS value FROM everyone
    UNION SELECT line_no, guid, 'country', country FROM everyone WHERE country NOT IN ('', 'XXX')
),
sized AS (SELECT *, count(DISTINCT guid) OVER (PARTITION BY line_no, dimension) AS n_hosts FROM shown),
ratios AS (
    SELECT line_no, dimension, value, n_hosts, count(*) / n_hosts AS share
    FROM sized GROUP BY line_no, dimension, value, n_hosts
),
shares AS (
    SELECT own.*, base.share AS base_share
    FROM ratios own JOIN ratios base USING (dimension, value)
    WHERE own.line_no IS NOT NULL AND base.line_no IS NULL
)"""


def cluster_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's top industry and country, with host share and lift, to spot nearly targeted ones."""
    dataset = Dataset(spark, data_dir)
    detections = filter_identified_detections(dataset.detections)
    bridge = materialize(build_report_matcher(dataset).bridge(detections))
    return rename_cluster_id_to_line_no(
        targeting.add_lift(targeting.get_top_dimension_values(detections, bridge))
    )


CLUSTER_CONCENTRATION_SQL = f"""
WITH {_HOST_SHARES}
SELECT line_no, dimension, value AS top_value, n_hosts, share, share / base_share AS lift FROM shares
QUALIFY row_number() OVER (PARTITION BY line_no, dimension ORDER BY share DESC, value) = 1
"""


def targeting_by_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how unlikely each finding's hosts are to share their industry or country by chance."""
    dataset = Dataset(spark, data_dir)
    detections = filter_identified_detections(dataset.detections)
    bridge = targeting.assess_clusters(
        detections, build_report_matcher(dataset)
    ).targeted_bridge()
    return rename_cluster_id_to_line_no(
        targeting.targeting_by_chance(
            targeting.get_top_dimension_values(detections, bridge)
        )
    )


TARGETING_BY_CHANCE_SQL = f"""
WITH {_HOST_SHARES}
SELECT line_no, dimension, value AS target, n_hosts, base_share,
       n_hosts * log10(1 / base_share) AS surprise
FROM shares QUALIFY count(*) OVER (PARTITION BY line_no, dimension) = 1
"""


def campaign_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily detection and host counts for each targeted cluster."""
    dataset = Dataset(spark, data_dir)
    detections = filter_identified_detections(dataset.detections)
    bridge = targeting.assess_clusters(
        detections, build_report_matcher(dataset)
    ).targeted_bridge()
    return rename_cluster_id_to_line_no(
        targeting.campaign_timeline(matching.match_detections(detections, bridge))
    )


CAMPAIGN_TIMELINE_SQL = f"""
WITH {sql.MATCHES},
dated AS (
    SELECT line_no, guid, {sql.DAY} AS day, min(day) OVER (PARTITION BY line_no, guid) AS first_day
    FROM evidence WHERE ts IS NOT NULL
)
SELECT line_no, day, count(*) AS n_detections, count(DISTINCT guid) AS n_hosts,
       count(DISTINCT guid) FILTER (day = first_day) AS n_new_hosts,
       sum(n_new_hosts) OVER (PARTITION BY line_no ORDER BY day)::BIGINT AS n_hosts_so_far
FROM dated GROUP BY line_no, day
"""


def cluster_breakouts(
    spark: SparkSession, data_dir: str, period: TimeWindow = LOADED_WEEKS
) -> DataFrame:
    """Find each cluster's first industry and country within ``period``, and when it first spread beyond them."""
    dataset = Dataset(spark, data_dir)
    return rename_cluster_id_to_line_no(
        targeting.detect_breakouts(
            filter_timestamped_detections(dataset.detections),
            build_report_matcher(dataset),
            period,
        )
    )


CLUSTER_BREAKOUTS_SQL = f"""
WITH {sql.MATCHES},
shown AS (
    SELECT line_no, if(ts >= {LOADED_WEEKS.start} AND ts < {LOADED_WEEKS.end}, ts, NULL) AS ts,
           unnest(['industry', 'country']) AS dimension,
           unnest([{sql.INDUSTRY}, {sql.KNOWN_COUNTRY}]) AS value
    FROM matches WHERE matches.ts IS NOT NULL
),
arrivals AS (
    SELECT line_no, dimension, value, min(ts) AS ts, count(*) - count(ts) AS n_untimely
    FROM shown WHERE value IS NOT NULL GROUP BY ALL
)
SELECT line_no, dimension, first(value ORDER BY ts, value) FILTER (ts IS NOT NULL) AS origin,
       min(ts) AS first_ts, list(ts ORDER BY ts)[2] AS breakout_ts, sum(n_untimely)::BIGINT AS n_untimely
FROM arrivals GROUP BY line_no, dimension
"""


def backtest_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the loaded log's findings on the next delivery, marking each confirmed, refuted or untested."""
    dataset = Dataset(spark, data_dir)
    new_detections = log_text.filter_valid_detections(
        log_text.parse_log_lines(dataset.log_lines)
    )
    return rename_cluster_id_to_line_no(
        targeting.backtest(
            filter_identified_detections(dataset.detections),
            new_detections,
            build_report_matcher(dataset),
        )
    )


BACKTEST_FINDINGS_SQL = f"""
WITH {sql.IDENTIFIED_DETECTIONS}, {sql.PARSED_DETECTIONS},
records AS (SELECT *, false AS is_later FROM seen UNION ALL SELECT *, true FROM delivered),
{sql.build_matches_sql("records")},
shown AS (
    SELECT line_no, guid, is_later, unnest(['industry', 'country']) AS dimension,
           unnest([{sql.INDUSTRY}, {sql.KNOWN_COUNTRY}]) AS value
    FROM matches
),
findings AS (
    SELECT line_no, dimension, min(value) AS target FROM shown WHERE NOT is_later
    GROUP BY ALL HAVING count(DISTINCT value) = 1
)
SELECT line_no, dimension, target, count(DISTINCT guid) FILTER (NOT is_later) AS n_hosts,
       count(DISTINCT guid) FILTER (is_later AND value = target) AS n_inside,
       count(DISTINCT guid) FILTER (value = target) - n_hosts AS n_new,
       count(DISTINCT guid) FILTER (value <> target) AS n_outside,
       CASE WHEN n_outside > 0 THEN 'refuted' WHEN n_new > 0 THEN 'confirmed' ELSE 'untested' END AS verdict
FROM findings JOIN shown USING (line_no, dimension) WHERE value IS NOT NULL
GROUP BY line_no, dimension, target
"""


def targeted_exposure_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hosts affected by targeted clusters per industry and country, with subtotals and a grand total."""
    dataset = Dataset(spark, data_dir)
    detections = filter_identified_detections(dataset.detections)
    bridge = targeting.assess_clusters(
        detections, build_report_matcher(dataset)
    ).targeted_bridge()
    return targeting.compute_exposure_totals(detections, bridge)


TARGETED_EXPOSURE_TOTALS_SQL = f"""
WITH {sql.MATCHES},
exposures AS (
    SELECT guid, line_no, {sql.INDUSTRY} AS sector, {sql.COUNTRY} AS place
    FROM seen LEFT JOIN (FROM bridge SEMI JOIN targeted USING (line_no)) USING (signature)
)
SELECT ['pair', 'industry', 'country', 'all'][grouping(sector, place) + 1] AS level,
       coalesce(sector, '*') AS industry, coalesce(place, '*') AS country,
       count(DISTINCT guid) AS n_hosts,
       count(DISTINCT guid) FILTER (line_no IS NOT NULL) AS n_hit_hosts,
       count(DISTINCT line_no) AS n_clusters
FROM exposures GROUP BY CUBE (sector, place)
"""
