"""Nearest-neighbor search on model factors: exact for families, approximate for the much larger host set."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    count,
    explode,
    lit,
    percentile_approx,
    xxhash64,
)

from strainscope.config import SEED
from strainscope.functions.vectors import VectorShape, get_shape
from strainscope.operators import search
from strainscope.runtime import materialize, run_concurrently, spread

# Number of hosts sampled for an exact search, used to calibrate how many cells to probe.
CALIBRATION_HOSTS = 400


def nearest_families(
    family_factors: DataFrame, family_index: DataFrame, k: int = 5
) -> DataFrame:
    """Return the ``k`` nearest (family, position, neighbor, sq_dist) per indexed family, ties by name."""
    families = family_factors.join(family_index, "family_id").selectExpr(
        "family AS id", "features"
    )
    top_k = search.search_small_candidate_set(
        spread(families), families, "distance", k + 1
    )
    matches = search.explode_matches(
        top_k.withColumn("top", search.exclude_self_match(k))
    )
    return matches.toDF("family", "position", "neighbor", "sq_dist")


def _sample_by_hash(vectors: DataFrame, n: int, seed: int) -> DataFrame:
    """Sample ``n`` rows deterministically using a seeded hash of the id."""
    return materialize(vectors.orderBy(xxhash64("id", lit(seed)), "id").limit(n))


def _estimate_num_probes(
    exact_top_k: DataFrame,
    assignments: DataFrame,
    ranked_cells: DataFrame,
    recall: float,
) -> int:
    """Estimate from the sampled hosts how many cells must be probed to reach the target ``recall``."""
    neighbors = search.explode_matches(exact_top_k).filter(col("id") != col("match_id"))
    neighbor_cells = neighbors.join(
        assignments.selectExpr("id AS match_id", "cell"), "match_id"
    )
    cell_rank = array_position(col("top.id"), col("cell"))
    return (
        neighbor_cells.join(ranked_cells, "id")
        .agg(percentile_approx(cell_rank, recall))
        .first()[0]
        or 1
    )


def _search_probed_cells(
    probes: DataFrame, assignments: DataFrame, k: int
) -> DataFrame:
    """Compare the queries probing each cell with its candidates, splitting large cells into tiles."""

    def count_parts(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(count("*") / search.TILE_ROWS).alias(alias))

    splits = materialize(
        count_parts(probes, "seeker_parts").join(
            count_parts(assignments, "candidate_parts"), "cell"
        )
    )
    return search.search_blocks(
        probes.join(splits, "cell"), assignments.join(splits, "cell"), "distance", k
    )


def approx_nearest_hosts(
    host_factors: DataFrame, k: int = 5, recall: float = 0.93, seed: int = SEED
) -> DataFrame:
    """Return (host_id, position, neighbor_id, sq_dist) for each host's ``k`` approximate nearest neighbors.

    Uses an inverted file (IVF) index with about sqrt(n) hosts as pivots. Each host is assigned to its
    nearest pivot's cell and probes only its closest cells. The probe count is calibrated on a sample
    to approximate the target ``recall`` for any vector distribution. Reported distances are exact.
    """
    spark = host_factors.sparkSession
    hosts = host_factors.selectExpr("host_id AS id", "features")
    # Ties are broken by lowest id, so only the first k + 1 duplicates of a vector can be neighbors.
    row_number = F.row_number().over(Window.partitionBy("features").orderBy("id"))
    candidates = materialize(
        hosts.withColumn("copy", row_number).filter(col("copy") <= k + 1)
    )
    distinct_vectors = candidates.filter(col("copy") == 1)
    n_distinct, rank = get_shape(distinct_vectors)
    shape = VectorShape(max(1, math.isqrt(n_distinct)), rank)
    pivots, sample = run_concurrently(
        spark,
        lambda: _sample_by_hash(distinct_vectors, shape.n_rows, seed),
        lambda: _sample_by_hash(hosts, CALIBRATION_HOSTS, seed + 1),
    )

    def find_nearest_cells(vectors: DataFrame, n: int) -> DataFrame:
        keep_columns = ("id", "features")
        return search.search_small_candidate_set(
            vectors, pivots, "distance", n, keep=keep_columns, shape=shape
        )

    def explode_cells(nearest_cells: DataFrame) -> DataFrame:
        return nearest_cells.select("id", "features", explode("top.id").alias("cell"))

    assignments = materialize(explode_cells(find_nearest_cells(candidates, 1)))
    exact_top_k = search.search_small_query_set(sample, candidates, "distance", k + 1)
    n_probes = _estimate_num_probes(
        exact_top_k, assignments, find_nearest_cells(sample, shape.n_rows), recall
    )
    # No cell is empty, so k + 1 cells always contain at least k other hosts.
    probes = explode_cells(materialize(find_nearest_cells(hosts, max(n_probes, k + 1))))
    top_k = _search_probed_cells(probes, assignments, k + 1).withColumn(
        "top", search.exclude_self_match(k)
    )
    return search.explode_matches(top_k).toDF(
        "host_id", "position", "neighbor_id", "sq_dist"
    )
