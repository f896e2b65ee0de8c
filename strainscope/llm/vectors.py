"""Utilities shared by the two vector search implementations."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, forall, isnotnull, row_number

from strainscope.llm import arrays


def filter_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Convert valid (vec_id, embedding) rows to (vec_id, vector) in double precision.

    Valid rows have a non-null id and a vector of finite values. Ids are deduplicated by keeping the
    lexicographically largest vector.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    valid_rows = embeddings.filter(isnotnull("vec_id") & is_finite)
    return valid_rows.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(vector).alias("vector")
    )


def to_padded_matrix(vectors: pa.Array, min_width: int = 0) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with at least ``min_width`` columns."""
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores, highest first, breaking ties by smaller id."""
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    candidate_idx = np.flatnonzero(scores >= threshold)
    return candidate_idx[np.lexsort([ids[candidate_idx], -scores[candidate_idx]])[:k]]


def build_pair_batch(
    query_ids: np.ndarray,
    hits_per_query: list[tuple[np.ndarray, ...]],
    column_names: list[str],
) -> pa.RecordBatch:
    """Flatten per-query hit columns into a record batch with one row per (query, hit) pair."""
    repeated_ids = query_ids[
        arrays.lengths_to_run_ids([len(hits[0]) for hits in hits_per_query])
    ]
    return pa.record_batch(
        [repeated_ids, *map(np.concatenate, zip(*hits_per_query))],
        ["query_id", *column_names],
    )


def top_k_per_query(scored: DataFrame, k: int, *partition_cols: str) -> DataFrame:
    """Rank (query_id, vec_id, score) rows from 1 and keep the top ``k`` per query and ``partition_cols``.

    Each task prunes its rows before the shuffle.
    """
    window = Window.partitionBy("query_id", *partition_cols).orderBy(
        desc("score"), "vec_id"
    )
    other_cols = [name for name in scored.columns if name != "query_id"]
    ranked = scored.select(
        "query_id", row_number().over(window).alias("rank"), *other_cols
    )
    return ranked.filter(col("rank") <= k)
