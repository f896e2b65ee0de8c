"""Top-k recommendations, ranking metrics and cold-start host fold-in for a saved model."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from strainscope.functions import kernels
from strainscope.functions.vectors import mean_vector, get_rank
from strainscope.operators import search
from strainscope.operators.grouping import salt_large_groups
from strainscope.operators.matrix import split_ratings
from strainscope.operators.scoring import Factors, predict_ratings
from strainscope.runtime import materialize

# Maximum number of family vectors collected into one row during host fold-in.
MAX_VECTORS_PER_ROW = 1000


def _recommend_top_families(
    model: Factors, known_cells: DataFrame, k: int
) -> DataFrame:
    """Return each host's ``k`` highest-scoring families, excluding pairs in ``known_cells``."""
    return search.search_small_candidate_set(
        model.hosts.withColumnRenamed("host_id", "id"),
        model.families.withColumnRenamed("family_id", "id"),
        "negated_dot",
        k,
        skip=known_cells.selectExpr("host_id AS seeker", "family_id AS candidate"),
    )


def _explode_scored_matches(
    top_k: DataFrame, query_column: str, candidate_column: str
) -> DataFrame:
    return search.explode_matches(top_k).selectExpr(
        f"id AS {query_column}",
        "position",
        f"match_id AS {candidate_column}",
        "0 - cost AS score",
    )


def likely_next_families(model: Factors, cells: DataFrame, k: int = 10) -> DataFrame:
    """Return (host_id, position, family_id, score) for each host's top ``k`` unseen families."""
    return _explode_scored_matches(
        _recommend_top_families(model, cells, k), "host_id", "family_id"
    )


def hosts_at_risk(
    members: DataFrame, model: Factors, cells: DataFrame, k: int = 10
) -> DataFrame:
    """Return (cluster_id, position, host_id, score) for each cluster's top ``k`` unaffected hosts.

    ``members`` is (cluster_id, family_id). A host's mean score over the members equals its score
    against their mean vector, so each cluster needs only one query vector.
    """
    centroids = (
        members.join(model.families, "family_id")
        .groupBy(col("cluster_id").alias("id"))
        .agg(mean_vector("features", get_rank(model.families)).alias("features"))
    )
    affected_hosts = cells.join(members, "family_id")
    top_k = search.search_small_query_set(
        materialize(centroids),
        model.hosts.withColumnRenamed("host_id", "id"),
        "negated_dot",
        k,
        skip=affected_hosts.selectExpr("cluster_id AS seeker", "host_id AS candidate"),
    )
    return _explode_scored_matches(top_k, "cluster_id", "host_id")


def compute_ranking_metrics(
    cells: DataFrame, model: Factors, cutoffs: Sequence[int] = (1, 10, 100)
) -> DataFrame:
    """Compute the hit rate and mean reciprocal rank (MRR) of the test cells at each cutoff.

    A cell's rank is 1 plus the number of families that score strictly higher for its host,
    excluding families in the host's training cells. Ranks beyond the largest cutoff are all
    misses, so only each host's top scores up to that cutoff are needed.
    """
    train, test = split_ratings(cells)
    test_factors = Factors(
        model.hosts.join(test, "host_id", "left_semi"), model.families
    )
    top_costs = _recommend_top_families(test_factors, train, max(cutoffs)).selectExpr(
        "id AS host_id", "top.cost"
    )
    rank = 1 + size(F.filter("cost", lambda cost: cost < -col("prediction")))
    ranks = (
        predict_ratings(test, model)
        .join(top_costs, "host_id")
        .select(rank.alias("place"))
    )
    metrics = []
    for cutoff in cutoffs:
        is_hit = col("place") <= cutoff
        metrics.append(
            struct(
                lit(cutoff).alias("cutoff"),
                count("*").alias("n_cells"),
                count_if(is_hit).alias("n_hits"),
                avg(is_hit.cast("double")).alias("hit_rate"),
                avg(is_hit.cast("double") / col("place")).alias("mrr"),
            )
        )
    return ranks.agg(array(*metrics).alias("rows")).select(inline("rows"))


def get_cold_start_cells(
    detections: DataFrame,
    model: Factors,
    host_index: DataFrame,
    family_index: DataFrame,
) -> DataFrame:
    """Return the distinct (guid, family_id) pairs for hosts missing from the index or the model."""
    known_hosts = host_index.join(model.hosts, "host_id", "left_semi")
    cold_start_pairs = (
        detections.select("guid", "family")
        .distinct()
        .join(known_hosts, "guid", "left_anti")
    )
    return materialize(
        cold_start_pairs.join(family_index, "family").select("guid", "family_id")
    )


def fold_in_hosts(
    cells: DataFrame, family_factors: DataFrame, reg_param: float = 0.1
) -> DataFrame:
    """Compute (guid, n_families, features) from distinct (guid, family_id) pairs with family factors fixed.

    Each host's vector is the ridge regression solution with a target of 1 for its families and a
    penalty of ``reg_param`` per family, as in training. The normal equations are additive, so hosts
    with many families are salted and their partial sums are combined before solving.
    """
    rank = get_rank(family_factors)
    cells_with_factors = cells.join(family_factors, "family_id")
    parts = (
        salt_large_groups(
            cells_with_factors, ["guid"], "family_id", MAX_VECTORS_PER_ROW
        )
        .groupBy("guid", "part", "n_parts")
        .agg(count("*").alias("n_families"), collect_list("features").alias("vectors"))
    )
    penalty = (col("n_families") * float(reg_param)).alias("penalty")
    unsalted, salted = (
        parts.filter(condition).select("guid", "n_families", penalty, "vectors")
        for condition in (col("n_parts") == 1, col("n_parts") > 1)
    )
    host_schema = "guid string, n_families bigint, penalty double"

    def solve_unsalted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return kernels.solve_ridge(kernels.normal_equations(batches), rank)

    system_entries = sort_array(collect_list(struct("index", "value")))["value"]
    combined_systems = (
        salted.mapInArrow(
            kernels.normal_equations, f"{host_schema}, system array<double>"
        )
        .select("guid", "n_families", posexplode("system").alias("index", "value"))
        .groupBy("guid", "index")
        .agg(F.sum("n_families").alias("n_families"), F.sum("value").alias("value"))
        .groupBy("guid", "n_families", penalty)
        .agg(system_entries.alias("system"))
    )
    result_schema = f"{host_schema}, features array<double>"
    salted_factors = combined_systems.mapInArrow(
        partial(kernels.solve_ridge, rank=rank), result_schema
    )
    return (
        unsalted.mapInArrow(solve_unsalted, result_schema)
        .unionByName(salted_factors)
        .drop("penalty")
    )
