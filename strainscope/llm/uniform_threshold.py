"""Exact top-k inner product search with the three-phase uniform threshold algorithm (Cao and Wang, 2004).

Vectors are split into subvectors. For a query, each subvector produces a list of partial scores for
all candidates, and a candidate's total is the sum across lists. Only a small fraction is fully scored:

1. Collect the top entries of each list. The k-th best total among those candidates is a lower bound.
2. A candidate that meets the bound must score at least bound / n_lists in some list. Apply that cutoff
   to all lists and collect the entries that meet it. Tighten the bound, then prune candidates that
   cannot meet it even if their missing entries take the highest possible value.
3. Look up the missing entries of the remaining candidates to get their exact totals.

Partial scores can be negative, so a missing score cannot be treated as zero as in the paper. Phase 1
therefore also looks up the exact totals of its few candidates.

Phase 2 collects a fraction of all query-candidate pairs, which is too much to shuffle. The lists are
therefore partitioned into candidate blocks, and one task collects and resolves the entries of all
lists in a block. It emits at most k rows per query.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    expr,
    floor,
    greatest,
    row_number,
    size,
    transform,
)

from strainscope.functions.buckets import explode_buckets, hash_bucket
from strainscope.llm import arrays
from strainscope.llm.session import workspace
from strainscope.llm.vectors import (
    to_padded_matrix,
    top_k_per_query,
    filter_finite_vectors,
    top_k_indices,
    build_pair_batch,
)
from strainscope.runtime import materialize, compute_num_partitions

# Each task scores one query group against one candidate block.
MIN_BLOCK_CANDIDATES = 1 << 12
MAX_BLOCK_CANDIDATES = 1 << 14
MAX_BLOCK_QUERIES = 1 << 11

_LISTS_PER_PRODUCT = 64

# Maps (query, a block's candidate ids, scores[list, candidate]) to the selected ids and their totals.
Phase = Callable[[dict, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ThresholdConfig:
    """Settings for the uniform threshold search.

    Each component x is quantized to floor(``scale`` * x). A larger ``head_factor`` costs more but
    gives a tighter initial bound.
    """

    k: int = 5
    scale: float = 256.0
    n_lists: int = 2
    head_factor: int = 4

    def __post_init__(self) -> None:
        if min(self.k, self.n_lists, self.head_factor) < 1:
            raise ValueError("k, n_lists and head_factor must be positive")


def _quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    quantized = transform("vector", lambda x: floor(x * scale))
    return filter_finite_vectors(embeddings).withColumn("vector", quantized)


def _compute_vector_stats(vectors: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum absolute component value."""
    magnitude = greatest(
        array_max("vector").cast("double"), -array_min("vector").cast("double")
    )
    stats = vectors.agg(count("*"), F.max(size("vector")), F.max(magnitude)).first()
    return tuple(value or 0 for value in stats)


def _compute_exact_scores(
    ids: np.ndarray, lists: np.ndarray, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and exact total scores of the candidates indexed by ``places``."""
    return ids[places], lists[:, places].sum(axis=0).astype(np.int64)


def _score_list_heads(
    length: int, query: dict, ids: np.ndarray, lists: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Phase 1: score the top ``length`` candidates of each list, plus one to allow for a self-match."""
    heads = [top_k_indices(scores, ids, length + 1) for scores in lists]
    return _compute_exact_scores(ids, lists, np.unique(np.concatenate(heads)))


def prune_candidates(
    lists: np.ndarray, bound: int, cutoff: int, n_best: int
) -> np.ndarray:
    """Phase 2: return the indices of candidates that could meet ``bound`` and rank in the top ``n_best``.

    Upper bounds are derived from the partial scores at or above ``cutoff``.
    """
    candidate_idx = np.flatnonzero((lists >= cutoff).any(axis=0))
    partial_scores = lists[:, candidate_idx].astype(np.int64)
    meets_cutoff = partial_scores >= cutoff
    upper_bounds = np.where(meets_cutoff, partial_scores, cutoff - 1).sum(axis=0)
    exact_scores = upper_bounds[meets_cutoff.all(axis=0)]
    if len(exact_scores) >= n_best:
        bound = np.partition(exact_scores, -n_best)[-n_best]
    return candidate_idx[upper_bounds >= bound]


def _score_remaining_candidates(
    k: int, query: dict, ids: np.ndarray, lists: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Phases 2 and 3: prune candidates and score the rest, using k + 1 to allow for a self-match."""
    ids, totals = _compute_exact_scores(
        ids, lists, prune_candidates(lists, query["bound"], query["cutoff"], k + 1)
    )
    meets_bound = totals >= query["bound"]
    return ids[meets_bound], totals[meets_bound]


def _iter_partial_scores(
    n_lists: int, width: int, number_type: type, askers: pa.Table, block: pa.Table
) -> Iterator[np.ndarray]:
    """Yield a block's scores[list, candidate] matrix for each query. Each list covers ``width`` dimensions."""

    def split_subvectors(vectors: pa.Table) -> np.ndarray:
        matrix = to_padded_matrix(
            arrays.column(vectors, "vector"), n_lists * width
        ).astype(number_type)
        return np.stack(np.hsplit(matrix, n_lists))

    queries = split_subvectors(askers)
    candidates = split_subvectors(block).swapaxes(1, 2)
    batch_size = max(1, _LISTS_PER_PRODUCT // n_lists)
    for start in range(0, len(askers), batch_size):
        yield from (queries[:, start : start + batch_size] @ candidates).swapaxes(0, 1)


def _group_by_tile(
    vectors: DataFrame, hash_axis: tuple[str, int], replica_axis: tuple[str, int]
) -> GroupedData:
    """Group vectors into tiles, hash-bucketing along one axis and replicating along the other."""
    bucketed = vectors.withColumn(hash_axis[0], hash_bucket("vec_id", hash_axis[1]))
    return bucketed.withColumn(
        replica_axis[0], explode_buckets(replica_axis[1])
    ).groupBy("block", "group")


class _ScoreLists:
    """Partial score lists for materialized queries and candidates, computed lazily per block."""

    def __init__(self, queries: DataFrame, candidates: DataFrame, n_lists: int) -> None:
        (n_queries, n_candidates), dims, magnitudes = zip(
            _compute_vector_stats(queries), _compute_vector_stats(candidates)
        )
        max_score = max(dims) * magnitudes[0] * magnitudes[1]
        if max_score >= 2**62:
            raise ValueError(
                "these vectors could score beyond 64 bits; use a smaller scale"
            )
        # float64 multiplication is much faster, and is exact for integers below 2**53.
        number_type = np.float64 if max_score < 2**53 else np.int64
        self.scores = partial(
            _iter_partial_scores, n_lists, max(1, -(-max(dims) // n_lists)), number_type
        )
        self.candidates = candidates
        spark = candidates.sparkSession
        self.n_groups = max(1, -(-n_queries // MAX_BLOCK_QUERIES))
        self.n_blocks = compute_num_partitions(
            spark, n_candidates, MIN_BLOCK_CANDIDATES, MAX_BLOCK_CANDIDATES
        )

    def best(self, queries: DataFrame, phase: Phase, k: int) -> DataFrame:
        """Run ``phase`` on every block and return each query's top ``k`` as (query_id, rank, vec_id, score)."""
        iter_scores = self.scores

        def score_tile(block: pa.Table, askers: pa.Table) -> pa.Table:
            block_ids = arrays.numbers(block, "vec_id")
            hits = []
            for query, lists in zip(
                askers.drop_columns("vector").to_pylist(), iter_scores(askers, block)
            ):
                ids, totals = phase(query, block_ids, lists)
                non_self_idx = np.flatnonzero(ids != query["vec_id"])
                top_idx = non_self_idx[
                    top_k_indices(totals[non_self_idx], ids[non_self_idx], k)
                ]
                hits.append((ids[top_idx], totals[top_idx]))
            query_ids = arrays.numbers(askers, "vec_id")
            return pa.table(
                build_pair_batch(
                    query_ids, hits or [(query_ids, query_ids)], ["vec_id", "score"]
                )
            )

        block = ("block", self.n_blocks)
        group = ("group", self.n_groups)
        tiles = _group_by_tile(self.candidates, block, group).cogroup(
            _group_by_tile(queries, group, block)
        )
        return top_k_per_query(
            tiles.applyInArrow(score_tile, "query_id long, vec_id long, score long"), k
        )


def _compute_cutoffs(top_hits: DataFrame, n_lists: int) -> DataFrame:
    """Return (vec_id, bound, cutoff): each query's lowest top-k score so far, and ceil(bound / n_lists)."""
    bounds = top_hits.groupBy(col("query_id").alias("vec_id")).agg(
        F.min("score").alias("bound")
    )
    return bounds.withColumn(
        "cutoff", expr(f"(bound + pmod(-bound, {n_lists})) div {n_lists}")
    )


def top_inner_products(
    candidates: DataFrame,
    queries: DataFrame,
    config: ThresholdConfig = ThresholdConfig(),
) -> DataFrame:
    """Return each query's exact top ``k`` integer inner products as (query_id, rank, vec_id, score).

    Both inputs need (vec_id, embedding); other columns are ignored. Ties go to the smaller id.
    Self-matches are excluded, and all other candidates are returned if there are fewer than ``k``.
    Rows with a null id, a null vector, or null or non-finite components are dropped. Ids are
    deduplicated by keeping the lexicographically largest vector. Shorter or empty vectors are
    zero-padded. The result is empty if either input is empty.
    """
    k = config.k
    n_lists = config.n_lists
    head_length = config.k * config.head_factor
    with workspace(candidates.sparkSession) as keep:
        # Identical vectors tie, so only the first k can be returned. Keep one extra for a self-match.
        duplicate_rank = row_number().over(
            Window.partitionBy("vector").orderBy("vec_id")
        )
        eligible = (
            _quantize(candidates, config.scale)
            .withColumn("copy", duplicate_rank)
            .filter(col("copy") <= k + 1)
        )
        query_vectors = materialize(_quantize(queries, config.scale))
        lists = _ScoreLists(query_vectors, materialize(eligible.drop("copy")), n_lists)

        cutoffs = materialize(
            _compute_cutoffs(
                lists.best(query_vectors, partial(_score_list_heads, head_length), k),
                n_lists,
            )
        )
        return keep(
            lists.best(
                query_vectors.join(cutoffs, "vec_id"),
                partial(_score_remaining_candidates, k),
                k,
            )
        )
