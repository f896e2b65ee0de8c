"""NumPy kernels that run inside Spark tasks, each on one Arrow batch or tile of bounded size.

This module imports nothing from the package and is pickled by value, so executors need only
NumPy and PyArrow.
"""

import sys
from collections.abc import Iterable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The metric a search minimises: squared Euclidean distance or negated dot product.
CostMetric = Literal["distance", "negated_dot"]
ArrowData = pa.Table | pa.RecordBatch

# Maximum cost matrix entries per chunk, sized to fit in the CPU cache.
MAX_COST_ENTRIES = 1 << 19


def _get_column_array(table: ArrowData, name: str) -> pa.Array:
    column = table[name]
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return _to_list_array(matrix.ravel(), np.full(len(matrix), matrix[0].size))


def _count_prior_duplicates(matrix: np.ndarray) -> np.ndarray:
    """Count the identical rows that precede each row."""
    order = np.lexsort(matrix.T)
    positions = np.arange(len(matrix))
    is_first = np.concatenate(
        [[True], (matrix[order[1:]] != matrix[order[:-1]]).any(axis=1)]
    )
    counts = np.empty_like(positions)
    counts[order] = positions - np.maximum.accumulate(positions * is_first)
    return counts


def _iter_lowest_cost_pairs(
    left: np.ndarray,
    right: np.ndarray,
    excluded: tuple[np.ndarray, np.ndarray],
    cost: CostMetric,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (left index, right index, cost) for each left row's ``k`` lowest-cost non-excluded pairs.

    Matrix multiplication is fast, but its rounding depends on a vector's position in the matrix, so it
    only shortlists pairs within its error bound of the k-th cost. Their costs are then recomputed in
    a fixed order, so identical vectors tie exactly and the lower right index wins. When many right rows
    are duplicates, as in a collapsed model, only those that can still reach the top ``k`` are recomputed.
    """
    k = min(k, len(right))
    # Distances are translation-invariant, so centre the data to keep the error bound tight.
    origin = right.mean(axis=0) if cost == "distance" else 0.0
    left_norms, right_norms = (
        np.square(side - origin).sum(axis=1) for side in (left, right)
    )
    finfo = np.finfo(float)
    tolerance = (
        8 * (left.shape[1] + 2) * finfo.eps * (left_norms + right_norms.max())
        + finfo.tiny
    )
    weights = np.ascontiguousarray(
        (right - origin).T * (-2.0 if cost == "distance" else -1.0)
    )
    dup_counts = _count_prior_duplicates(right)
    dup_limits = k + np.bincount(excluded[0], minlength=len(left))
    chunk_size = max(1, MAX_COST_ENTRIES // len(right))
    for start in range(0, len(left), chunk_size):
        chunk = left[start : start + chunk_size]
        approx_costs = (chunk - origin) @ weights
        if cost == "distance":
            approx_costs += right_norms
        in_chunk = (excluded[0] >= start) & (excluded[0] < start + chunk_size)
        approx_costs[excluded[0][in_chunk] - start, excluded[1][in_chunk]] = np.inf
        kth_cost = (
            approx_costs.min(axis=1)
            if k == 1
            else np.partition(approx_costs, k - 1, axis=1)[:, k - 1]
        )
        threshold = np.minimum(
            kth_cost + tolerance[start : start + chunk_size], finfo.max
        )
        shortlist = approx_costs <= threshold[:, None]
        if dup_counts.max() >= k:
            shortlist &= dup_counts < dup_limits[start : start + chunk_size, None]
        rows, columns = np.divmod(np.flatnonzero(shortlist), len(right))
        exact_costs = np.zeros(len(rows))
        for left_values, right_values in zip(chunk.T, right.T):
            a, b = left_values[rows], right_values[columns]
            exact_costs += (a - b) * (a - b) if cost == "distance" else -(a * b)
        order = np.lexsort((exact_costs, rows))
        top_k_idx = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        yield rows[top_k_idx] + start, columns[top_k_idx], exact_costs[top_k_idx]


def _get_excluded_pairs(
    table: ArrowData, other_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices into ``table`` and ``other_ids`` for pairs listed in the optional ``skip`` column."""
    if "skip" not in table.column_names:
        return np.empty(0, dtype=int), np.empty(0, dtype=int)
    skip_lists = _get_column_array(table, "skip")
    other_idx = pc.index_in(skip_lists.flatten(), other_ids).fill_null(-1).to_numpy()
    row_idx = np.repeat(
        np.arange(len(skip_lists)), skip_lists.value_lengths().fill_null(0).to_numpy()
    )
    return row_idx[other_idx >= 0], other_idx[other_idx >= 0]


def find_top_k_matches(
    seekers: ArrowData, candidates: ArrowData, cost: CostMetric, k: int, keep: list[str]
) -> pa.Table:
    """Find the ``k`` lowest-cost candidates for each query row in ``seekers``, breaking ties by lower id.

    Returns the ``keep`` columns of ``seekers`` plus ``top``, a list of (cost, id) structs.
    """
    candidates = candidates.sort_by("id")
    candidate_ids = _get_column_array(candidates, "id")
    query_exclusions = _get_excluded_pairs(seekers, candidate_ids)
    candidate_exclusions = _get_excluded_pairs(
        candidates, _get_column_array(seekers, "id")
    )
    excluded = tuple(
        map(np.concatenate, zip(query_exclusions, reversed(candidate_exclusions)))
    )
    left = _to_matrix(_get_column_array(seekers, "features"))
    right = _to_matrix(_get_column_array(candidates, "features"))
    rows, columns, costs = map(
        np.concatenate, zip(*_iter_lowest_cost_pairs(left, right, excluded, cost, k))
    )
    matches = pa.StructArray.from_arrays(
        [pa.array(costs), candidate_ids.take(columns)], ["cost", "id"]
    )
    top = _to_list_array(matches, np.bincount(rows, minlength=len(left)))
    return pa.table({**{name: seekers[name] for name in keep}, "top": top})


def match_batches(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, shared_seeks: bool, **search
) -> Iterator[pa.RecordBatch]:
    """Run ``find_top_k_matches`` on each batch and a broadcast table (the query side if ``shared_seeks``)."""
    for batch in batches:
        if len(batch) and len(shared.value):
            sides = (shared.value, batch) if shared_seeks else (batch, shared.value)
            yield from find_top_k_matches(*sides, **search).to_batches()


def match_tile(seekers: pa.Table, candidates: pa.Table, **search) -> pa.Table:
    """Run ``find_top_k_matches`` on a tile, returning an empty table if either side is empty."""
    if len(seekers) and len(candidates):
        return find_top_k_matches(seekers, candidates, **search)
    return pa.table({})


def normal_equations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each row's ``vectors`` V with ``system``, the flattened augmented matrix [V'V | V'1]."""
    for batch in filter(len, batches):
        lengths = batch["vectors"].value_lengths().to_numpy()
        vectors = _to_matrix(batch["vectors"].flatten())
        augmented = np.column_stack([vectors, np.ones(len(vectors))])
        starts = np.cumsum(lengths) - lengths
        systems = np.empty((len(batch), vectors.shape[1], augmented.shape[1]))
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            matrices = augmented[starts[rows, None] + np.arange(length)]
            systems[rows] = matrices[:, :, :-1].transpose(0, 2, 1) @ matrices
        yield batch.drop_columns("vectors").append_column(
            "system", _matrix_to_list_array(systems)
        )


def solve_ridge(
    batches: Iterable[pa.RecordBatch], rank: int
) -> Iterator[pa.RecordBatch]:
    """Replace each row's ``system`` with its solution ``features``, adding ``penalty`` to the diagonal."""
    for batch in filter(len, batches):
        systems = _to_matrix(batch["system"]).reshape(-1, rank, rank + 1)
        ridge = batch["penalty"].to_numpy()[:, None, None] * np.eye(rank)
        solutions = np.linalg.solve(systems[:, :, :rank] + ridge, systems[:, :, rank:])
        yield batch.drop_columns("system").append_column(
            "features", _matrix_to_list_array(solutions)
        )


def component_leaders(edges: pa.Table) -> pa.Table:
    """Return (node, leader) for a bounded edge list (a, b), with one leader per connected component."""
    endpoints = pa.concat_arrays(
        [_get_column_array(edges, "a"), _get_column_array(edges, "b")]
    ).dictionary_encode()
    a, b = np.split(endpoints.indices.to_numpy(), 2)
    parents = np.arange(len(endpoints.dictionary))
    while (a != b).any():
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        a, b = parents[a], parents[b]
    return pa.table(
        {"node": endpoints.dictionary, "leader": endpoints.dictionary.take(parents)}
    )
