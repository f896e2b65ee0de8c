"""Queries for ingesting, validating, cleaning and profiling detection logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from strainscope.files import digest
from strainscope.operators import episodes, prepare, profiling
from strainscope.plans.upkeep import ingest_delivery
from strainscope.queries import shared_sql as sql
from strainscope.queries.common import get_output_store
from strainscope.runtime import run_concurrently
from strainscope.sources import log_text, replay
from strainscope.sources.dataset import Dataset
from strainscope.sources.tables import DETECTIONS, QUARANTINE, Table

REPAIR_LIST = Table("quarantine", f"{QUARANTINE.schema}, n_copies bigint")

# Fixed threat-hunting filter: generic trojans, backdoors, worms and numbered versions, excluding config files.
WANTED_PATTERNS = ("TROJ_GEN", "^(BKDR|WORM)_", "_V[0-9]+[.]")
UNWANTED_PATTERNS = ("GENERIC", "[.]cfg")


def ingest_detection_log(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Ingest the raw shards into one typed table and quarantine invalid lines.

    Idempotent per ``delivery`` and ``root``. ``delivery`` defaults to a digest of the log lines.
    """
    lines = Dataset(spark, data_dir).log_lines
    delivery_id, log_paths = run_concurrently(
        spark, lambda: delivery or digest(lines), lambda: replay.write_log_shards(lines)
    )
    return ingest_delivery(get_output_store(spark, root), delivery_id, log_paths).read(
        DETECTIONS
    )


INGEST_DETECTION_LOG_SQL = (
    f"WITH {sql.PARSED_DETECTIONS} SELECT * EXCLUDE (family) FROM delivered"
)


def quarantine_log_lines(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the distinct invalid lines with rejection reasons and counts so the sender can fix them."""
    invalid_lines = log_text.filter_invalid_lines(
        log_text.parse_log_lines(Dataset(spark, data_dir).log_lines)
    )
    line_counts = invalid_lines.groupBy(*invalid_lines.columns).agg(
        count("*").alias("n_copies")
    )
    return get_output_store(spark, root).publish(REPAIR_LIST, line_counts)


QUARANTINE_LOG_LINES_SQL = f"""
WITH {sql.VALIDATED_LINES}
SELECT shard, line, reason, count(*) AS n_copies FROM checked WHERE reason IS NOT NULL GROUP BY ALL
"""


def shard_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid lines, duplicates and unknown values per shard to validate a delivery before use."""
    return profiling.profile_shards(Dataset(spark, data_dir).log_lines)


SHARD_QUALITY_REPORT_SQL = f"""
WITH {sql.VALIDATED_LINES}
SELECT shard, count(*) AS n_lines, count(reason) AS n_invalid,
       count(*) FILTER (reason IS NULL AND n_fields > 5) AS n_extra_fields,
       count(*) FILTER (reason IS NULL) - count(DISTINCT line) FILTER (reason IS NULL) AS n_repeats,
       count(*) FILTER (reason IS NULL AND country IN ('', 'XXX')) AS n_unknown_country,
       count(*) FILTER (reason IS NULL AND industry IN ('-', 'Not specified')) AS n_unknown_industry,
       count(DISTINCT guid) FILTER (reason IS NULL) AS n_hosts
FROM checked GROUP BY shard
"""


def clean_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the family to every detection and normalize unknown country and industry values."""
    return prepare.clean_detections(Dataset(spark, data_dir).detections)


CLEAN_DETECTIONS_SQL = f"""
SELECT guid, ts, {sql.COUNTRY} AS country, signature, {sql.INDUSTRY} AS industry,
       {sql.FAMILY} AS family
FROM detections
"""


def filter_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return detections whose signature matches an include pattern and no exclude pattern."""
    detections = Dataset(spark, data_dir).detections
    matched_detections = prepare.filter_by_pattern(
        detections, "signature", WANTED_PATTERNS
    )
    return prepare.filter_by_pattern(
        matched_detections, "signature", UNWANTED_PATTERNS, keep=False
    )


FILTER_BY_PATTERN_SQL = """
SELECT * FROM detections
WHERE regexp_matches(signature, 'TROJ_GEN(.)*|^(BKDR|WORM)_|_V[0-9]+[.]')
  AND NOT regexp_matches(signature, 'GENERIC|[.]cfg')
"""


def family_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each family's signatures, detections, hosts and time range."""
    return profiling.family_catalog(
        prepare.filter_identified_detections(Dataset(spark, data_dir).detections)
    )


FAMILY_CATALOG_SQL = f"""
WITH {sql.IDENTIFIED_DETECTIONS}, counted AS (SELECT *, count(*) OVER (PARTITION BY signature) AS n FROM seen)
SELECT family, count(*) AS n_detections, count(DISTINCT signature) AS n_signatures,
       count(DISTINCT guid) AS n_hosts, first(signature ORDER BY n DESC, signature) AS top_signature,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM counted GROUP BY family
"""


def host_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each host's detection volume and locations to help identify cloned or roaming machines."""
    return profiling.host_profiles(
        prepare.filter_identified_detections(Dataset(spark, data_dir).detections)
    )


HOST_PROFILES_SQL = f"""
WITH {sql.IDENTIFIED_DETECTIONS}
SELECT guid, count(*) AS n_detections, count(DISTINCT family) AS n_families, {sql.SPREAD},
       coalesce(first(country ORDER BY ts DESC, country)
                FILTER (ts IS NOT NULL AND {sql.KNOWN_COUNTRY} IS NOT NULL), 'XXX') AS last_country
FROM seen GROUP BY guid
"""


def infection_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the loaded log into infection episodes per host and family in a single batch."""
    return episodes.build_infection_episodes(
        prepare.filter_timestamped_detections(Dataset(spark, data_dir).detections)
    )


INFECTION_EPISODES_SQL = f"WITH {sql.EPISODES} SELECT * FROM episodes"
