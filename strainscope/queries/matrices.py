"""Queries for building, auditing and incrementally updating the host-family matrix and its indexes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from strainscope.files import digest
from strainscope.functions.buckets import WEEK_SECONDS
from strainscope.operators import matrix, numbering, peeling
from strainscope.operators.prepare import filter_identified_detections
from strainscope.plans import upkeep
from strainscope.queries import shared_sql as sql
from strainscope.queries.common import get_output_store
from strainscope.runtime import run_concurrently
from strainscope.sources.dataset import Dataset
from strainscope.sources.tables import FAMILY_INDEX, HOST_INDEX

# The loaded log covers four weeks from 2024-03-04 UTC; each delivery covers two weeks.
LOADED_WEEKS = matrix.TimeWindow(1709510400, 1711929600)
DELIVERY_SECONDS = 2 * WEEK_SECONDS


def _union_hosts_and_families(hosts: DataFrame, families: DataFrame) -> DataFrame:
    return hosts.select(lit("host").alias("side"), "*").unionByName(
        families.select(lit("family").alias("side"), "*")
    )


def count_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections in the loaded log by host guid and family name."""
    return matrix.count_pairs(
        filter_identified_detections(Dataset(spark, data_dir).detections)
    )


COUNT_PAIRS_SQL = f"WITH {sql.IDENTIFIED_DETECTIONS} SELECT guid, family, count(*) AS n_detections FROM seen GROUP BY ALL"


def build_host_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a host index from the loaded log, with contiguous zero-based ids in guid order."""
    return numbering.build_host_index(
        filter_identified_detections(Dataset(spark, data_dir).detections)
    )


BUILD_HOST_INDEX_SQL = f"""
WITH {sql.IDENTIFIED_DETECTIONS} SELECT guid, row_number() OVER (ORDER BY guid) - 1 AS host_id FROM seen GROUP BY guid
"""


def build_family_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a family index from the loaded log, with contiguous zero-based ids in name order."""
    return numbering.build_family_index(
        filter_identified_detections(Dataset(spark, data_dir).detections)
    )


BUILD_FAMILY_INDEX_SQL = f"""
WITH {sql.IDENTIFIED_DETECTIONS}
SELECT family, row_number() OVER (ORDER BY family) - 1 AS family_id FROM seen GROUP BY family
"""


def audit_saved_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that later stages would silently drop because the indexes, matrix and factors are inconsistent."""
    dataset = Dataset(spark, data_dir)
    return _union_hosts_and_families(
        matrix.audit_ids(
            "host_id", dataset.host_index, dataset.ratings, dataset.host_factors
        ),
        matrix.audit_ids(
            "family_id", dataset.family_index, dataset.ratings, dataset.family_factors
        ),
    )


AUDIT_SAVED_RUN_SQL = " UNION ALL ".join(f"""
    SELECT '{side}' AS side, {side}_id AS id, count({name_col}) > 0 AS has_name,
           count(features) > 0 AS has_vector,
           count(*) FILTER (NOT is_test) AS n_train, count(*) FILTER (is_test) AS n_test
    FROM {side}_index FULL JOIN ratings USING ({side}_id) FULL JOIN {side}_factors USING ({side}_id)
    GROUP BY {side}_id
    HAVING NOT (has_name AND n_train + n_test > 0 AND has_vector = (n_train > 0))
    """ for side, name_col in (("host", "guid"), ("family", "family")))


def extend_indexes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Add new hosts and families to the saved indexes and return each entry's previous and current id."""
    dataset = Dataset(spark, data_dir)
    store = get_output_store(spark, root)
    saved_indexes = {HOST_INDEX: dataset.host_index, FAMILY_INDEX: dataset.family_index}
    if not store.current().version:
        with store.commit() as txn:
            txn.write_all(saved_indexes)
    snapshot = upkeep.extend_indexes(store, dataset.detections)
    id_mappings = (
        entries.toDF("name", "saved_id").join(
            snapshot.read(table).toDF("name", "id"), "name", "right"
        )
        for table, entries in saved_indexes.items()
    )
    return _union_hosts_and_families(*id_mappings)


EXTEND_INDEXES_SQL = f"WITH {sql.IDENTIFIED_DETECTIONS} " + " UNION ALL ".join(f"""
    SELECT '{side}' AS side, {name_col} AS name, {side}_id AS saved_id, {side}_id AS id FROM {side}_index
    UNION ALL
    SELECT '{side}', {name_col}, NULL,
           (SELECT coalesce(max({side}_id), -1) FROM {side}_index) + row_number() OVER (ORDER BY {name_col})
    FROM (SELECT {name_col} FROM seen EXCEPT SELECT {name_col} FROM {side}_index)
    """ for side, name_col in (("host", "guid"), ("family", "family")))


def encode_with_saved_indexes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Encode the log as a matrix using the saved indexes, so its ids are compatible with a saved model."""
    dataset = Dataset(spark, data_dir)
    inputs = (dataset.detections, dataset.host_index, dataset.family_index)
    return upkeep.encode_detections(get_output_store(spark, root), *inputs).read(
        upkeep.ENCODED_CELLS
    )


ENCODE_WITH_SAVED_INDEXES_SQL = f"""
WITH {sql.IDENTIFIED_DETECTIONS}
SELECT host_id, family_id, count(*) AS n_detections
FROM seen JOIN host_index USING (guid) JOIN family_index USING (family) GROUP BY ALL
"""


def merge_log_into_matrix(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Upsert a new delivery into the saved matrix and return each cell with its change type.

    Idempotent per ``delivery`` and ``root``. ``delivery`` defaults to a digest of the log lines.
    """
    dataset = Dataset(spark, data_dir)
    store = get_output_store(spark, root)
    delivery_id, _ = run_concurrently(
        spark,
        lambda: delivery or digest(dataset.log_lines),
        lambda: upkeep.init_from_saved_matrix(
            store, dataset.ratings, dataset.host_index, dataset.family_index
        ),
    )
    upkeep.merge_delivery(store, delivery_id, dataset.log_lines)
    diff = upkeep.diff_delivery(store, delivery_id)
    return diff.select("guid", "family", col("n_after").alias("n_detections"), "change")


MERGE_LOG_INTO_MATRIX_SQL = f"""
WITH {sql.PARSED_DETECTIONS},
saved AS (
    SELECT guid, family, n_detections AS n_saved
    FROM ratings JOIN host_index USING (host_id) JOIN family_index USING (family_id)
),
added AS (SELECT guid, family, count(*) AS n_added FROM delivered GROUP BY ALL)
SELECT guid, family, coalesce(n_saved, 0) + coalesce(n_added, 0) AS n_detections,
       CASE WHEN n_added IS NULL THEN 'kept' WHEN n_saved IS NULL THEN 'inserted'
            ELSE 'updated' END AS change
FROM saved FULL JOIN added USING (guid, family)
"""


def slide_matrix_window(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Advance the matrix's four-week sliding window by one delivery and return the per-cell diff.

    Idempotent per ``delivery`` and ``root``. ``delivery`` defaults to a digest of the log lines.
    """
    dataset = Dataset(spark, data_dir)
    store = get_output_store(spark, root)
    delivery_id = delivery or digest(dataset.log_lines)
    upkeep.init_window(store, dataset.detections, LOADED_WEEKS)
    upkeep.slide_window(
        store,
        delivery_id,
        dataset.detections,
        dataset.log_lines,
        LOADED_WEEKS.moved(DELIVERY_SECONDS),
    )
    return upkeep.diff_delivery(store, delivery_id)


SLIDE_MATRIX_WINDOW_SQL = f"""
WITH {sql.IDENTIFIED_DETECTIONS}, {sql.PARSED_DETECTIONS},
records AS (
    SELECT guid, family, ts, true AS is_loaded FROM seen
    UNION ALL SELECT guid, family, ts, false FROM delivered
)
SELECT guid, family,
       count(*) FILTER (is_loaded AND ts >= 1709510400 AND ts < 1711929600) AS n_before,
       count(*) FILTER (ts >= 1710720000 AND ts < 1713139200) AS n_after,
       CASE WHEN n_before = 0 THEN 'inserted' WHEN n_after = 0 THEN 'deleted'
            WHEN n_before = n_after THEN 'kept' ELSE 'updated' END AS change
FROM records GROUP BY guid, family HAVING n_before + n_after > 0
"""


def split_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test set sizes and how much of the test set is unscorable due to cold start."""
    return matrix.split_coverage(Dataset(spark, data_dir).ratings)


SPLIT_COVERAGE_SQL = """
WITH marked AS (
    SELECT *, bool_and(is_test) OVER (PARTITION BY host_id) AS cold_host,
           bool_and(is_test) OVER (PARTITION BY family_id) AS cold_family
    FROM ratings
)
SELECT count(*) FILTER (NOT is_test) AS n_train, count(*) FILTER (is_test) AS n_test,
       count(DISTINCT host_id) FILTER (cold_host) AS n_cold_hosts,
       count(DISTINCT family_id) FILTER (cold_family) AS n_cold_families,
       count(*) FILTER (is_test AND NOT cold_host AND NOT cold_family) AS n_scorable
FROM marked
"""


def family_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hosts per indexed family and flag generic and rare families as noise."""
    dataset = Dataset(spark, data_dir)
    families = matrix.get_family_info(dataset.family_index, dataset.ratings)
    return matrix.flag_rare_families(matrix.flag_generic_families(families))


FAMILY_PREVALENCE_SQL = f"""
SELECT family_id, family, count(*) AS n_hosts, {sql.IS_GENERIC} AS is_generic, n_hosts < 3 AS is_rare
FROM ratings JOIN family_index USING (family_id) GROUP BY family_id, family
"""


def dense_matrix_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matrix's k-core for co-occurrence analysis, excluding rare families and single-family hosts."""
    return peeling.compute_k_core(Dataset(spark, data_dir).ratings)
