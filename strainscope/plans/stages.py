"""Compute the outputs of the four pipeline stages and write them to an open transaction."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from strainscope.config import ClusterConfig, FactorConfig, MatchRule, SplitConfig
from strainscope.operators import (
    clusters,
    factorization,
    kmeans,
    matching,
    matrix,
    targeting,
)
from strainscope.operators.numbering import build_family_index, build_host_index
from strainscope.operators.prepare import (
    fill_unknown_country,
    filter_identified_detections,
)
from strainscope.operators.scoring import Factors, compute_vector_spread
from strainscope.runtime import materialize, run_concurrently
from strainscope.sources import evidence, tables
from strainscope.sources.report_text import write_cluster_report
from strainscope.sources.store import Transaction, Snapshot

log = logging.getLogger(__name__)

REPORT_TEXT = "report_text"


def write_matrix(
    out: Transaction, detections: DataFrame, config: SplitConfig = SplitConfig()
) -> None:
    """Stage 1: write the pair counts, both indexes and the encoded matrix with its train/test split.

    The log is scanned once. All other outputs derive from the stored pair counts, and the matrix is
    encoded with the stored indexes so that ids stay stable.
    """
    pairs = out.save(
        tables.PAIR_COUNTS, matrix.count_pairs(filter_identified_detections(detections))
    )
    host_index, family_index = run_concurrently(
        out.spark,
        lambda: out.save(tables.HOST_INDEX, build_host_index(pairs)),
        lambda: out.save(tables.FAMILY_INDEX, build_family_index(pairs)),
    )
    cells = matrix.encode_pairs(
        matrix.add_test_flag(pairs, config), host_index, family_index
    )
    out.write(tables.RATINGS, cells)


def write_factors(
    out: Transaction, cells: DataFrame, config: FactorConfig = FactorConfig()
) -> None:
    """Stage 2: write the grid search metrics and the best model's factors.

    Nothing is written if the search finds no usable model.
    """
    outputs = {}
    if config.holdout:
        search = factorization.tune_als(cells, config)
        for trial in search.trials:
            log.info(
                "%s: %s, worst predictions %s", trial.setting, trial.scores, trial.worst
            )
        model = search.winner().model
        outputs[tables.GRID_SCORES] = search.scores()
        outputs[tables.WORST_PREDICTIONS] = search.worst_predictions()
    else:
        ratings = factorization.add_ratings(cells, config)
        model = factorization.fit_als(
            ratings, config.grid[0], config.implicit, config.seed
        )
    out.write_all({**outputs, **model_tables(model)})


def model_tables(model: Factors) -> dict[tables.Table, DataFrame]:
    """Return a model's factors, keyed by output table."""
    return {tables.HOST_FACTORS: model.hosts, tables.FAMILY_FACTORS: model.families}


def read_model(saved: Snapshot) -> Factors:
    """Read the host and family factors from a snapshot."""
    return Factors(saved.read(tables.HOST_FACTORS), saved.read(tables.FAMILY_FACTORS))


def _warn_if_collapsed(family_factors: DataFrame) -> None:
    spread_stats = compute_vector_spread(family_factors).first()
    if spread_stats.is_collapsed:
        log.warning(
            "family vectors have collapsed to one point; try implicit feedback: %s",
            spread_stats,
        )


def write_clusters(
    out: Transaction,
    family_factors: DataFrame,
    family_index: DataFrame,
    cells: DataFrame,
    config: ClusterConfig = ClusterConfig(),
) -> None:
    """Stage 3: fit k-means on all family vectors, including noise, and write the centers and report."""
    vectors = family_factors
    if config.by_direction:
        vectors = materialize(kmeans.l2_normalize(vectors))
    k = clusters.choose_cluster_count(family_factors, config)
    centers, _ = run_concurrently(
        out.spark,
        lambda: kmeans.fit_kmeans(
            vectors, "family_id", k, config.max_iter, config.seed
        ),
        lambda: _warn_if_collapsed(family_factors),
    )
    run_concurrently(
        out.spark,
        lambda: out.write(tables.CENTERS, centers),
        lambda: write_report(out, vectors, centers, family_index, cells, config),
    )


def write_report(
    out: Transaction,
    family_factors: DataFrame,
    centers: DataFrame,
    family_index: DataFrame,
    cells: DataFrame,
    config: ClusterConfig = ClusterConfig(),
) -> None:
    """Write the cluster assignments, plus the ranked clean clusters as a table and a single text file."""
    assigned = kmeans.assign_clusters(family_factors, centers, "family_id")
    enriched = clusters.add_family_metadata(assigned, family_index, cells)
    assignments = out.save(tables.ASSIGNMENTS, enriched)
    report = clusters.build_cluster_report(assignments, config)
    run_concurrently(
        out.spark,
        lambda: out.write(tables.REPORT, report),
        lambda: write_cluster_report(report, out.claim(REPORT_TEXT)),
    )


class TargetedMatches(NamedTuple):
    """Detections matching targeted clusters, and the maximum detection count among those clusters."""

    matches: DataFrame
    largest_cluster: int


def write_profiles(
    out: Transaction,
    detections: DataFrame,
    report: DataFrame,
    rule: MatchRule = "substring",
) -> TargetedMatches:
    """Write each cluster's members and spread, and return the matches for targeted clusters.

    The profiles also identify the cluster that each evidence folder belongs to.
    """
    detections = fill_unknown_country(filter_identified_detections(detections)).drop(
        "family"
    )
    assessment = targeting.assess_clusters(
        detections, matching.ClusterMatcher(report, rule)
    )
    profiles = targeting.profile_clusters(
        report.select("cluster_id", "families"), assessment.spread
    )
    targeted = targeting.filter_targeted_clusters(out.save(tables.PROFILES, profiles))
    bridge, (max_detections,) = run_concurrently(
        out.spark,
        assessment._replace(spread=targeted).targeted_bridge,
        targeted.agg(F.max("n_detections")).first,
    )
    return TargetedMatches(
        matching.match_detections(detections, bridge), max_detections or 0
    )


def write_targets(
    out: Transaction,
    detections: DataFrame,
    report: DataFrame,
    rule: MatchRule = "substring",
) -> None:
    """Stage 4: write profiles, findings, and detection and host folders for each targeted cluster.

    The log is scanned twice regardless of the cluster count: to assess targeting and to extract evidence.
    """
    matches, max_detections = write_profiles(out, detections, report, rule)
    evidence.write_cluster_detections(out, matches, max_detections)
    hosts = materialize(matching.get_cluster_hosts(out.read(tables.CLUSTER_DETECTIONS)))
    host_counts = hosts.groupBy("cluster_id").agg(count("*").alias("n_hosts"))
    run_concurrently(
        out.spark,
        lambda: evidence.write_cluster_hosts(out, hosts, max_detections),
        lambda: out.write(
            tables.FINDINGS, out.read(tables.PROFILES).join(host_counts, "cluster_id")
        ),
    )
