"""Queries that import archived runs from text folders and export tables in the same formats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from strainscope.config import AnalysisConfig, ClusterConfig
from strainscope.plans import analysis, exchange
from strainscope.plans.saved import load_saved_model
from strainscope.queries import shared_sql as sql
from strainscope.queries.common import resolve_output_root, get_output_store
from strainscope.sources import replay
from strainscope.sources.dataset import Dataset
from strainscope.sources.tables import REPORT, Table
from strainscope.sources.tuple_text import ANY_STORED_ID, parse_factor_lines

# Archived runs are small, so the default k of 1600 would produce only singleton clusters.
ARCHIVE_CLUSTERS = 100


def _write_archive_folders(
    spark: SparkSession, data_dir: str, wanted: Sequence[Table]
) -> dict[str, str]:
    archive_lines = Dataset(spark, data_dir).archive_lines
    return replay.write_text_folders(archive_lines, [table.name for table in wanted])


def import_index_text(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Import an archived run's indexes, flagging entries that are not one-to-one."""
    folders = _write_archive_folders(spark, data_dir, exchange.INDEX_TABLES)
    return exchange.import_indexes(get_output_store(spark, root), folders).read(
        exchange.INDEX_ENTRIES
    )


IMPORT_INDEX_TEXT_SQL = r"""
WITH entries AS (
    SELECT folder, regexp_extract(line, '\((.*),', 1) AS name,
           regexp_extract(line, '([0-9]+)\)$', 1)::BIGINT AS id, count(*) AS n_lines
    FROM archive_lines
    WHERE folder IN ('host_index', 'family_index') AND regexp_full_match(line, '\(.*,[0-9]{1,18}\)')
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY folder, name) > 1
          OR count(*) OVER (PARTITION BY folder, id) > 1 AS is_conflict
FROM entries
"""


def import_ratings_text(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Import an archived run's matrix and check that its train/test split is disjoint and complete."""
    folders = _write_archive_folders(spark, data_dir, exchange.CELL_TABLES)
    return exchange.check_split(
        exchange.import_ratings(get_output_store(spark, root), folders)
    )


IMPORT_RATINGS_TEXT_SQL = r"""
WITH triples AS (
    SELECT folder, regexp_extract_all(line, '[0-9]+')::BIGINT[] AS n FROM archive_lines
    WHERE folder IN ('ratings', 'train', 'test')
      AND regexp_full_match(line, '\([0-9]{1,18},[0-9]{1,18},[0-9]{1,18}\)')
)
SELECT n[1] AS host_id, n[2] AS family_id, n[3] AS n_detections,
       count(*) FILTER (folder = 'ratings') AS n_in_ratings,
       count(*) FILTER (folder = 'train') AS n_in_train,
       count(*) FILTER (folder = 'test') AS n_in_test,
       n_in_ratings = 1 AND n_in_train + n_in_test = 1 AS is_consistent
FROM triples GROUP BY n
"""


def import_factors_text(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Import an archived run's host and family factors, excluding malformed vectors."""
    folders = _write_archive_folders(spark, data_dir, exchange.FACTOR_TABLES)
    return exchange.read_imported_vectors(
        exchange.import_factors(get_output_store(spark, root), folders)
    )


IMPORT_FACTORS_TEXT_SQL = r"""
WITH fields AS (
    SELECT folder, regexp_extract(line, '[0-9]+')::BIGINT AS id,
           string_split(regexp_extract(line, ',(.*)\)', 1), chr(9)) AS numbers
    FROM archive_lines
    WHERE folder IN ('host_factors', 'family_factors')
      AND regexp_full_match(line, '\([0-9]{1,18},.*\)')
),
good AS (
    SELECT folder, id, try_cast(numbers AS DOUBLE[]) AS features FROM fields
    WHERE list_bool_and([regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?([Ee][+-]?[0-9]+)?')
                         AND coalesce(isfinite(try_cast(x AS DOUBLE)), false) FOR x IN numbers])
)
SELECT * FROM good WHERE len(features) = (
    SELECT len(features) AS rank FROM good GROUP BY rank ORDER BY count(*) DESC, rank DESC LIMIT 1
)
"""


def import_cluster_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Import a text report and return each line's members with a completeness flag."""
    report_path, line_numbers = replay.write_report_file(
        Dataset(spark, data_dir).report_lines
    )
    imported = exchange.import_report(get_output_store(spark, root), report_path)
    clusters = imported.read(exchange.IMPORTED_CLUSTERS)
    return line_numbers.join(clusters, "cluster_id").drop("cluster_id")


IMPORT_CLUSTER_REPORT_SQL = f"""
WITH {sql.MEMBERS}, pieces AS (SELECT *, string_split(line, ',') AS f FROM clusters)
SELECT line_no, families,
       CASE WHEN len(f) > 2 AND regexp_full_match(f[2], '[0-9]{{1,18}}') THEN f[2]::BIGINT END
           AS stated_size,
       stated_size IS NOT DISTINCT FROM len(families) AS is_complete
FROM pieces
"""


def recluster_archived_run(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    k: int = ARCHIVE_CLUSTERS,
) -> DataFrame:
    """Import an archived run from text, run stage 3 on it and return the ranked clean clusters.

    Stage 3 fits ``k`` centers regardless of the number of families in the run.
    """
    folders = replay.write_text_folders(
        Dataset(spark, data_dir).archive_lines, exchange.RUN_FOLDERS
    )
    root = resolve_output_root(spark, root)
    exchange.import_run(spark, folders, root)
    return analysis.cluster_families(
        spark, root, AnalysisConfig(clusters=ClusterConfig(k))
    ).read(REPORT)


def export_matrix_text(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the indexes, matrix, train/test split and pair counts as text, and read the lines back."""
    data = Dataset(spark, data_dir)
    matrix_inputs = (data.ratings, data.host_index, data.family_index)
    return exchange.read_exported_lines(
        exchange.export_matrix(get_output_store(spark, root), *matrix_inputs)
    )


EXPORT_MATRIX_TEXT_SQL = """
WITH cells AS (SELECT *, format('({},{},{})', host_id, family_id, n_detections) AS line FROM ratings)
SELECT 'ratings' AS folder, line FROM cells
UNION ALL SELECT if(is_test, 'test', 'train'), line FROM cells
UNION ALL SELECT 'host_index', format('({},{})', guid, host_id) FROM host_index
UNION ALL SELECT 'family_index', format('({},{})', family, family_id) FROM family_index
UNION ALL SELECT 'pair_counts', format('({},({},{}))', guid, family, n_detections)
FROM ratings JOIN host_index USING (host_id) JOIN family_index USING (family_id)
"""


def export_factors_text(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the model's factors as text and return each line with the vector parsed from it."""
    exported = exchange.export_factors(
        get_output_store(spark, root), load_saved_model(Dataset(spark, data_dir))
    )
    parsed = parse_factor_lines(exchange.read_exported_lines(exported), ANY_STORED_ID)
    return parsed.select("folder", "id", "line", "features")
