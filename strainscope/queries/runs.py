"""Queries that run the four pipeline stages individually or end to end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from strainscope.config import IMPLICIT_CONFIG
from strainscope.operators.matrix import decode_cells
from strainscope.plans import analysis, exchange, stages
from strainscope.queries import shared_sql as sql
from strainscope.queries.common import resolve_output_root, get_output_store
from strainscope.runtime import run_concurrently
from strainscope.sources import replay, tables
from strainscope.sources.dataset import Dataset
from strainscope.sources.evidence import read_evidence_text
from strainscope.sources.store import Snapshot


def build_matrix(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stage 1: build the host-family count matrix from raw shards, with ids and a train/test split."""
    log_paths = replay.write_log_shards(Dataset(spark, data_dir).log_lines)
    snapshot = analysis.build_matrix(spark, log_paths, resolve_output_root(spark, root))
    cells = decode_cells(
        *map(snapshot.read, (tables.RATINGS, tables.HOST_INDEX, tables.FAMILY_INDEX))
    )
    return cells.select("guid", "family", *tables.RATINGS.columns)


def learn_factors(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stage 2: run the grid search and return the best model's factors, hyperparameters and test RMSE."""
    dataset = Dataset(spark, data_dir)
    root = resolve_output_root(spark, root)
    analysis.register_stage_output(
        spark, root, analysis.MATRIX, dataset.paths(tables.RATINGS)
    )
    snapshot = analysis.learn_factors(spark, root)
    best_row = snapshot.read(tables.GRID_SCORES).filter("is_best").first()
    metadata_cols = {
        name: lit(best_row[name]) for name in ("rank", "reg_param", "rmse")
    }
    return stages.read_model(snapshot).by_side().withColumns(metadata_cols)


def cluster_families(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stage 3: assign each family vector to a cluster, adding the report rank for noise-free clusters."""
    dataset = Dataset(spark, data_dir)
    root = resolve_output_root(spark, root)
    analysis.register_stage_output(
        spark, root, analysis.MATRIX, dataset.paths(tables.RATINGS, tables.FAMILY_INDEX)
    )
    analysis.register_stage_output(
        spark, root, analysis.FACTORS, dataset.paths(tables.FAMILY_FACTORS)
    )
    snapshot = analysis.cluster_families(spark, root)
    ranks = snapshot.read(tables.REPORT).selectExpr(
        "explode(families) AS family", "position AS report_rank"
    )
    ranked_assignments = snapshot.read(tables.ASSIGNMENTS).join(ranks, "family", "left")
    return ranked_assignments.select(*tables.ASSIGNMENTS.columns, "report_rank")


def _run_targeting_stage(
    spark: SparkSession, data_dir: str, root: str
) -> tuple[Snapshot, DataFrame]:
    """Run stage 4 on the stored log and report, returning its snapshot and each cluster's ``line_no``."""
    dataset = Dataset(spark, data_dir)
    log_paths, (report_path, line_numbers) = run_concurrently(
        spark,
        lambda: replay.write_log_shards(dataset.log_lines),
        lambda: replay.write_report_file(dataset.report_lines),
    )
    return (
        analysis.find_targeted_clusters(
            spark, log_paths, root, report_path=report_path
        ),
        line_numbers,
    )


def find_targeted_clusters(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stage 4: find reported clusters that appear in only one industry or one country in the raw logs."""
    snapshot, line_numbers = _run_targeting_stage(
        spark, data_dir, resolve_output_root(spark, root)
    )
    return line_numbers.join(snapshot.read(tables.FINDINGS), "cluster_id").drop(
        "cluster_id"
    )


FIND_TARGETED_CLUSTERS_SQL = f"""
WITH {sql.PARSED_MATCHES}
SELECT line_no, families, n_industries, n_countries, n_detections, n_hosts
FROM targeted JOIN clusters USING (line_no)
"""


def export_evidence_text(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    single_files: bool = False,
) -> DataFrame:
    """Run stage 4, export each targeted cluster's detections and hosts as text, and read the export back."""
    root = resolve_output_root(spark, root)
    snapshot, line_numbers = _run_targeting_stage(spark, data_dir, root)
    text_export = exchange.export_evidence(
        snapshot, get_output_store(spark, f"{root}/text"), single_files
    )
    return line_numbers.join(read_evidence_text(text_export), "cluster_id").drop(
        "cluster_id"
    )


EXPORT_EVIDENCE_TEXT_SQL = f"""
WITH {sql.PARSED_MATCHES}
SELECT line_no, 'raw' AS folder,
       concat('(', guid, ',MD_info(', ts, ',', country, ',', signature, ',', industry, '))') AS line
FROM evidence
UNION ALL SELECT DISTINCT line_no, 'guid', guid FROM evidence
"""


def hand_over_stages_as_text(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    single_files: bool = False,
) -> DataFrame:
    """Run stages 1 to 3 separately, exchanging only text files, and return all output lines by folder."""
    log_paths = replay.write_log_shards(Dataset(spark, data_dir).log_lines)
    folders = exchange.run_stages_via_text_exports(
        spark, log_paths, resolve_output_root(spark, root), single_files=single_files
    )
    return exchange.read_folder_lines(spark, folders)


def logs_to_targeted_clusters(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run all four stages and return each family's vector, its cluster and whether that cluster is targeted."""
    log_paths = replay.write_log_shards(Dataset(spark, data_dir).log_lines)
    run = analysis.run_analysis(spark, log_paths, resolve_output_root(spark, root))
    return analysis.get_family_outcomes(run)


def logs_to_targets_implicit(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run all four stages with normalized implicit-feedback vectors and return each cluster's verdict."""
    log_paths = replay.write_log_shards(Dataset(spark, data_dir).log_lines)
    run = analysis.run_analysis(
        spark, log_paths, resolve_output_root(spark, root), IMPLICIT_CONFIG
    )
    return analysis.get_cluster_outcomes(run)


def targets_from_saved_model(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run stages 3 and 4 on current detections using saved factors and cluster centers, without refitting."""
    dataset = Dataset(spark, data_dir)
    with get_output_store(spark, root).commit() as txn:
        stages.write_report(
            txn,
            dataset.family_factors,
            dataset.centers,
            dataset.family_index,
            dataset.ratings,
        )
        report = txn.read(tables.REPORT).select("cluster_id", "families", "sse")
        stages.write_targets(txn, dataset.detections, report)
    return report.join(txn.read(tables.PROFILES).drop("families"), "cluster_id")


TARGETS_FROM_SAVED_MODEL_SQL = f"""
WITH {sql.IDENTIFIED_DETECTIONS}, {sql.SUMMARY},
kept AS (SELECT * FROM summary WHERE verdict = 'kept'),
bridge AS (
    SELECT DISTINCT cluster_id, signature
    FROM (SELECT DISTINCT signature FROM seen)
    JOIN (SELECT cluster_id, unnest(families) AS member FROM kept) ON contains(signature, member)
)
SELECT cluster_id, families, sse, count(guid) AS n_detections, {sql.SPREAD},
       {sql.IS_TARGETED} AS is_targeted
FROM kept LEFT JOIN bridge USING (cluster_id) LEFT JOIN seen USING (signature)
GROUP BY cluster_id, families, sse
"""
