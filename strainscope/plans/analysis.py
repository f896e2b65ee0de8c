"""The four-stage analysis pipeline, run under a storage root end to end or one stage at a time.

Each stage writes its output to a store under the root and records its inputs. If a stage's inputs
and settings haven't changed, its output is reused. Rerunning therefore resumes an interrupted run,
recomputes only the stages affected by a changed setting, and is a no-op for a completed run.
"""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, sort_array

from strainscope import files
from strainscope.config import STANDARD_CONFIG, AnalysisConfig
from strainscope.operators.clusters import flag_noise
from strainscope.operators.matrix import get_family_info
from strainscope.plans import stages
from strainscope.sources import tables
from strainscope.sources.log_text import read_log_lines, write_log
from strainscope.sources.report_text import read_cluster_report
from strainscope.sources.store import Transaction, Snapshot, Store

log = logging.getLogger(__name__)

# Store names under a root, in pipeline order.
LOG = "log"
MATRIX = "matrix"
FACTORS = "factors"
CLUSTERS = "clusters"
TARGETS = "targets"


class StaleStageError(RuntimeError):
    """The saved factors were trained on a different matrix version, so their ids no longer match."""


def get_stage_store(spark: SparkSession, root: str, stage: str) -> Store:
    """Return the store that holds a stage's output."""
    return Store(spark, f"{root}/{stage}")


def _run_stage(
    store: Store, inputs: dict[str, Any], write: Callable[[Transaction], None]
) -> Snapshot:
    """Write a new version of a stage's output, or reuse the committed one if its inputs match."""
    inputs = json.loads(json.dumps(inputs))
    current = store.current()
    if current.manifest.notes.get("inputs") == inputs:
        log.info("reusing version %d of %s", current.version, store.root)
        return current
    with store.commit(fresh=True) as txn:
        write(txn)
        txn.manifest.notes["inputs"] = inputs
    log.info("wrote version %d of %s", txn.version, store.root)
    return txn


def register_stage_output(
    spark: SparkSession, root: str, stage: str, paths: Mapping[tables.Table, str]
) -> None:
    """Register external tables as a stage's output so that downstream stages can start from them."""
    with get_stage_store(spark, root, stage).commit(fresh=True) as txn:
        for table, path in paths.items():
            txn.link(table, path)


def load_logs(
    spark: SparkSession,
    log_paths: Sequence[str],
    root: str,
    config: AnalysisConfig = STANDARD_CONFIG,
) -> Snapshot:
    """Parse the text shards once into typed detections and a quarantine table, for stages 1 and 4."""
    return _run_stage(
        get_stage_store(spark, root, LOG),
        {"logs": files.fingerprint_files(spark, log_paths), "strict": config.strict},
        lambda txn: write_log(txn, read_log_lines(spark, log_paths), config.strict),
    )


def build_matrix(
    spark: SparkSession,
    log_paths: Sequence[str],
    root: str,
    config: AnalysisConfig = STANDARD_CONFIG,
) -> Snapshot:
    """Stage 1: build the index tables and the train/test host-by-family matrix from raw log shards."""
    log_snapshot = load_logs(spark, log_paths, root, config)
    return _run_stage(
        get_stage_store(spark, root, MATRIX),
        {LOG: log_snapshot.version, **asdict(config.split)},
        lambda txn: stages.write_matrix(
            txn, log_snapshot.read(tables.DETECTIONS), config.split
        ),
    )


def learn_factors(
    spark: SparkSession, root: str, config: AnalysisConfig = STANDARD_CONFIG
) -> Snapshot:
    """Stage 2: train and evaluate models on the saved split, and write the best model's factors."""
    matrix = get_stage_store(spark, root, MATRIX).finished()
    settings = {
        name: value
        for name, value in asdict(config.factors).items()
        if name != "parallel_fits"
    }
    return _run_stage(
        get_stage_store(spark, root, FACTORS),
        {MATRIX: matrix.version, **settings},
        lambda txn: stages.write_factors(
            txn, matrix.read(tables.RATINGS), config.factors
        ),
    )


def is_stale(factors: Snapshot, matrix: Snapshot) -> bool:
    """Return whether the factors were trained on a different version of the matrix."""
    return (
        factors.manifest.notes.get("inputs", {}).get(MATRIX, matrix.version)
        != matrix.version
    )


def cluster_families(
    spark: SparkSession, root: str, config: AnalysisConfig = STANDARD_CONFIG
) -> Snapshot:
    """Stage 3: build the ranked report of clean clusters from the saved factors, family index and matrix."""
    matrix = get_stage_store(spark, root, MATRIX).finished()
    factors = get_stage_store(spark, root, FACTORS).finished()
    if is_stale(factors, matrix):
        raise StaleStageError(
            f"the matrix in {root} is newer than the vectors; learn them again"
        )
    input_dfs = (
        factors.read(tables.FAMILY_FACTORS),
        matrix.read(tables.FAMILY_INDEX),
        matrix.read(tables.RATINGS),
    )
    return _run_stage(
        get_stage_store(spark, root, CLUSTERS),
        {MATRIX: matrix.version, FACTORS: factors.version, **asdict(config.clusters)},
        lambda txn: stages.write_clusters(txn, *input_dfs, config.clusters),
    )


def find_targeted_clusters(
    spark: SparkSession,
    log_paths: Sequence[str],
    root: str,
    config: AnalysisConfig = STANDARD_CONFIG,
    report_path: str | None = None,
) -> Snapshot:
    """Stage 4: find the targeted clusters and their evidence from raw log shards and a cluster report.

    Uses the text report at ``report_path`` if given, and otherwise stage 3's table under the root.
    """
    clusters = (
        None if report_path else get_stage_store(spark, root, CLUSTERS).finished()
    )
    report_version = (
        clusters.version if clusters else files.fingerprint_files(spark, [report_path])
    )
    log_snapshot = load_logs(spark, log_paths, root, config)

    def write(txn: Transaction) -> None:
        report = (
            clusters.read(tables.REPORT)
            if clusters
            else read_cluster_report(spark, report_path)
        )
        stages.write_targets(
            txn, log_snapshot.read(tables.DETECTIONS), report, config.match
        )

    inputs = {
        LOG: log_snapshot.version,
        CLUSTERS: report_version,
        "match": config.match,
    }
    return _run_stage(get_stage_store(spark, root, TARGETS), inputs, write)


class PipelineRun(NamedTuple):
    """The committed output snapshots of the four stages."""

    matrix: Snapshot
    factors: Snapshot
    clusters: Snapshot
    targets: Snapshot


def run_analysis(
    spark: SparkSession,
    log_paths: Sequence[str],
    root: str,
    config: AnalysisConfig = STANDARD_CONFIG,
) -> PipelineRun:
    """Run or resume all four stages, from raw log shards to targeted clusters."""
    return PipelineRun(
        build_matrix(spark, log_paths, root, config),
        learn_factors(spark, root, config),
        cluster_families(spark, root, config),
        find_targeted_clusters(spark, log_paths, root, config),
    )


def _with_cluster_outcomes(df: DataFrame, run: PipelineRun) -> DataFrame:
    """Add the reporting and targeting outcome of each row's cluster. Only reported clusters have counts."""
    outcomes = run.targets.read(tables.PROFILES).selectExpr(
        "cluster_id",
        "true AS is_reported",
        "n_industries",
        "n_countries",
        "is_targeted",
    )
    joined = df.join(outcomes, "cluster_id", "left").fillna(
        False, ["is_reported", "is_targeted"]
    )
    return joined.select(*df.columns, *outcomes.columns[1:])


def get_family_outcomes(
    run: PipelineRun, config: AnalysisConfig = STANDARD_CONFIG
) -> DataFrame:
    """Return each family's host count, noise flag, vector, cluster and cluster outcome for a run."""
    families = get_family_info(
        run.matrix.read(tables.FAMILY_INDEX), run.matrix.read(tables.RATINGS)
    )
    assignments = run.clusters.read(tables.ASSIGNMENTS).select(
        "family_id", "cluster_id"
    )
    family_details = (
        flag_noise(families, config.clusters)
        .join(run.factors.read(tables.FAMILY_FACTORS), "family_id", "left")
        .join(assignments, "family_id", "left")
        .select("family", "n_hosts", "is_noise", "features", "cluster_id")
    )
    return _with_cluster_outcomes(family_details, run)


def get_cluster_outcomes(run: PipelineRun) -> DataFrame:
    """Return every cluster in a run, reported or not, with its families and outcome."""
    family_names = sort_array(collect_list("family")).alias("families")
    clusters = (
        run.clusters.read(tables.ASSIGNMENTS).groupBy("cluster_id").agg(family_names)
    )
    return _with_cluster_outcomes(clusters, run)
