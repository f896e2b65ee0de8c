"""Exact top-k search between two tables of vectors, each with the columns ``id`` and ``features``.

The cross join is never materialized. Tasks multiply blocks of vectors and return only the best
matches for each query vector (``seekers``) as ``top``: an array of (cost, id) in ascending order of
cost, then id. One side is broadcast if its measured size allows. Otherwise both sides are
partitioned into tiles of bounded size.
"""

import math
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    posexplode,
    row_number,
    sort_array,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from strainscope import runtime
from strainscope.functions import kernels
from strainscope.functions.buckets import explode_buckets, hash_bucket
from strainscope.functions.kernels import CostMetric
from strainscope.functions.vectors import VectorShape, get_shape

# Target number of vectors on each side of a tile.
TILE_ROWS = 50_000


def _result_schema(
    seekers: DataFrame, candidates: DataFrame, keep: Sequence[str]
) -> StructType:
    match_type = (
        StructType()
        .add("cost", DoubleType())
        .add("id", candidates.schema["id"].dataType)
    )
    passthrough_fields = [
        StructField(name, seekers.schema[name].dataType) for name in keep
    ]
    return StructType(
        [*passthrough_fields, StructField("top", ArrayType(match_type))]
    ).toNullable()


def _with_exclusion_lists(
    df: DataFrame, skip: DataFrame, shared: DataFrame
) -> DataFrame:
    """Add a ``skip`` array from (id, other) pairs, restricted to ids in ``shared`` to bound its size."""
    relevant_pairs = skip.join(
        shared.select(col("id").alias("other")), "other", "left_semi"
    )
    exclusion_lists = relevant_pairs.groupBy("id").agg(
        collect_set("other").alias("skip")
    )
    return runtime.spread(df.join(exclusion_lists, "id", "left"))


def _merge_top_k(partial_results: DataFrame, k: int) -> DataFrame:
    """Merge each query's partial top-k lists. Spark applies the rank limit before the shuffle."""
    matches = partial_results.select("id", explode("top").alias("match"))
    rank = row_number().over(Window.partitionBy("id").orderBy("match.cost", "match.id"))
    top_matches = matches.withColumn("place", rank).filter(col("place") <= k)
    return top_matches.groupBy("id").agg(sort_array(collect_list("match")).alias("top"))


def search_blocks(
    seekers: DataFrame,
    candidates: DataFrame,
    cost: CostMetric,
    k: int,
    skip: DataFrame | None = None,
) -> DataFrame:
    """Return (id, top), comparing only queries and candidates that share the blocking key ``cell``.

    Every row also carries its block's partition counts, ``seeker_parts`` and ``candidate_parts``.
    Each pair of partitions is one tile, so a skewed block is split across many tasks.
    """
    tile_keys = ["cell", "seeker_part", "candidate_part"]
    # Aliasing gives each side distinct column references, which cogroup needs if both come from one table.
    left = seekers.select(
        *(col(name).alias(name) for name in ("cell", "id", "features")),
        hash_bucket("id", col("seeker_parts")).alias("seeker_part"),
        explode_buckets(col("candidate_parts")).alias("candidate_part"),
        "candidate_parts",
    )
    right = candidates.select(
        *(col(name).alias(name) for name in ("cell", "id", "features")),
        explode_buckets(col("seeker_parts")).alias("seeker_part"),
        hash_bucket("id", col("candidate_parts")).alias("candidate_part"),
    )
    if skip is not None:
        candidate_partitions = right.filter(col("seeker_part") == 0).withColumnRenamed(
            "id", "candidate"
        )
        exclusion_lists = (
            skip.join(candidate_partitions, "candidate")
            .groupBy(col("seeker").alias("id"), "cell", "candidate_part")
            .agg(collect_set("candidate").alias("skip"))
        )
        left = left.join(exclusion_lists, ["id", "cell", "candidate_part"], "left")

    def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return kernels.match_tile(
            tile_queries, tile_candidates, cost=cost, k=k, keep=["id"]
        )

    tiles = (
        left.drop("candidate_parts")
        .groupBy(*tile_keys)
        .cogroup(right.groupBy(*tile_keys))
    )
    return _merge_top_k(
        tiles.applyInArrow(search_tile, _result_schema(seekers, candidates, ["id"])), k
    )


def _search_all_blocks(
    seekers: DataFrame,
    candidates: DataFrame,
    cost: CostMetric,
    k: int,
    skip: DataFrame | None,
) -> DataFrame:
    """Run a tiled brute-force search over all query-candidate pairs."""
    tiling_cols = {
        "cell": lit(0),
        "seeker_parts": lit(max(1, math.ceil(seekers.count() / TILE_ROWS))),
        "candidate_parts": lit(max(1, math.ceil(candidates.count() / TILE_ROWS))),
    }
    return search_blocks(
        seekers.withColumns(tiling_cols),
        candidates.withColumns(tiling_cols),
        cost,
        k,
        skip,
    )


def search_small_candidate_set(
    seekers: DataFrame,
    candidates: DataFrame,
    cost: CostMetric,
    k: int,
    skip: DataFrame | None = None,
    keep: Sequence[str] = ("id",),
    shape: VectorShape | None = None,
) -> DataFrame:
    """Return each query's ``keep`` columns and ``top``, broadcasting the candidates if they fit.

    ``skip`` lists (seeker, candidate) pairs to exclude. ``shape`` is the size of the candidate set,
    if the caller has already computed it.
    """
    candidates = candidates.select("id", "features")
    if (shape or get_shape(candidates)).n_bytes > runtime.BROADCAST_BYTES:
        results = _search_all_blocks(seekers, candidates, cost, k, skip)
        return seekers.select(*keep).join(results, "id") if len(keep) > 1 else results
    seekers = seekers.select(*dict.fromkeys([*keep, "features"]))
    if skip is not None:
        excluded_pairs = skip.selectExpr("seeker AS id", "candidate AS other")
        seekers = _with_exclusion_lists(seekers, excluded_pairs, candidates)
    broadcast_candidates = runtime.share(seekers.sparkSession, candidates.toArrow())
    search_batches = partial(
        kernels.match_batches,
        shared=broadcast_candidates,
        shared_seeks=False,
        cost=cost,
        k=k,
        keep=list(keep),
    )
    return seekers.mapInArrow(search_batches, _result_schema(seekers, candidates, keep))


def search_small_query_set(
    seekers: DataFrame,
    candidates: DataFrame,
    cost: CostMetric,
    k: int,
    skip: DataFrame | None = None,
) -> DataFrame:
    """Return (id, top), broadcasting the queries if they fit and scanning the candidates in batches."""
    seekers = seekers.select("id", "features")
    candidates = candidates.select("id", "features")
    if get_shape(seekers).n_bytes > runtime.BROADCAST_BYTES:
        return _search_all_blocks(seekers, candidates, cost, k, skip)
    if skip is not None:
        excluded_pairs = skip.selectExpr("candidate AS id", "seeker AS other")
        candidates = _with_exclusion_lists(candidates, excluded_pairs, seekers)
    broadcast_queries = runtime.share(seekers.sparkSession, seekers.toArrow())
    search_batches = partial(
        kernels.match_batches,
        shared=broadcast_queries,
        shared_seeks=True,
        cost=cost,
        k=k,
        keep=["id"],
    )
    return _merge_top_k(
        candidates.mapInArrow(
            search_batches, _result_schema(seekers, candidates, ["id"])
        ),
        k,
    )


def exclude_self_match(k: int) -> Column:
    """Return the first ``k`` entries of ``top``, excluding the query itself. Search for ``k + 1`` first."""
    return F.slice(F.filter("top", lambda match: match["id"] != col("id")), 1, k)


def explode_matches(results: DataFrame) -> DataFrame:
    """Explode ``top`` into (id, position, match_id, cost) rows, with 1-based positions."""
    exploded = results.select("id", posexplode("top").alias("index", "match"))
    return exploded.selectExpr(
        "id", "index + 1 AS position", "match.id AS match_id", "match.cost"
    )
