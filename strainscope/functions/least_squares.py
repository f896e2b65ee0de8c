"""Ridge regression solvers for ALS, run on Arrow batches of hosts with all their cells.

Weighting, regularisation and float32 rounding of vectors match MLlib. Like ``kernels``, this
module is pickled by value for the executors.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Per block of families: common families' partial sums, the host Gram matrix, and rare families' cells.
PARTIAL_SUMS_SCHEMA = "first long, sums binary, gram binary, cells binary"
_PACKED_COLUMNS = ("sums", "gram", "cells")

# Number of families packed into one shuffle row, and of cells whose vectors are gathered per batch.
FAMILIES_PER_ROW = 256
CELLS_PER_BATCH = 1 << 13


def sums_width(rank: int) -> int:
    """Return the length of a family's sums: normal matrix upper triangle, right-hand side and count."""
    return rank * (rank + 1) // 2 + rank + 1


def cell_dtype(rank: int) -> np.dtype:
    """Return the dtype used to serialise a rare family's cell: family index, rating and host vector."""
    return np.dtype(
        [("family", np.int32), ("rating", np.float32), ("host", np.float32, (rank,))]
    )


def _build_sums_batch(
    block_starts: Sequence[int], **packed: list[bytes]
) -> pa.RecordBatch:
    columns = {
        name: pa.array(packed.get(name, [None] * len(block_starts)), pa.binary())
        for name in _PACKED_COLUMNS
    }
    return pa.record_batch({"first": pa.array(block_starts, pa.int64()), **columns})


def _build_cell_batch(
    family_idx: np.ndarray, ratings: np.ndarray, vectors: np.ndarray
) -> pa.RecordBatch:
    """Pack cells and their host vectors into ``PARTIAL_SUMS_SCHEMA`` rows. Input must be sorted by family."""
    cells = np.empty(len(family_idx), cell_dtype(vectors.shape[1]))
    cells["family"], cells["rating"], cells["host"] = family_idx, ratings, vectors
    block_starts, offsets = np.unique(
        family_idx - family_idx % FAMILIES_PER_ROW, return_index=True
    )
    return _build_sums_batch(
        block_starts, cells=[block.tobytes() for block in np.split(cells, offsets[1:])]
    )


def _group_runs_by_length(
    lengths: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batch contiguous runs by length, yielding run ids and one row of element indices per run."""
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(lengths, kind="stable")
    for runs in np.split(order, np.flatnonzero(np.diff(lengths[order], prepend=0)))[1:]:
        offsets = np.arange(lengths[runs[0]])
        batch_size = max(1, CELLS_PER_BATCH // len(offsets))
        for batch_start in range(0, len(runs), batch_size):
            run_ids = runs[batch_start : batch_start + batch_size]
            yield run_ids, starts[run_ids, None] + offsets


def _solve_ridge(
    factors: np.ndarray, weights: np.ndarray, targets: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a batch of ``(diagonal + factors' weights factors) x = factors' targets`` systems.

    Uses the primal or dual form, whichever is smaller.
    """
    _, n_cells, rank = factors.shape
    weights = weights[..., None]
    targets = targets[..., None]
    diagonal = diagonal[..., None]
    if n_cells < rank:
        scaled = factors.swapaxes(1, 2) / diagonal
        return (
            scaled
            @ np.linalg.solve(weights * (factors @ scaled) + np.eye(n_cells), targets)
        )[..., 0]
    factors_t = factors.swapaxes(1, 2)
    return np.linalg.solve(
        factors_t @ (weights * factors) + diagonal * np.eye(rank), factors_t @ targets
    )[..., 0]


def build_vector_batch(ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    """Build an (id, features) batch from the rows of a matrix."""
    offsets = np.arange(0, vectors.size + 1, vectors.shape[1], np.int32)
    return pa.record_batch(
        {"id": ids, "features": pa.ListArray.from_arrays(offsets, vectors.ravel())}
    )


class _HostCells(NamedTuple):
    """The cell count per host, and the family index and rating per cell."""

    lengths: np.ndarray
    family: np.ndarray
    ratings: np.ndarray


class ALSStep(NamedTuple):
    """One ALS iteration, which computes new family vectors from the current ones.

    ``families`` broadcasts three arrays: sorted ids, their vectors, and a mask of common families.
    A common family's cells are aggregated map-side. A rare family's cells are smaller than its
    partial sums, so they are shuffled unaggregated.
    """

    families: Broadcast
    reg_param: float
    implicit: bool

    def _cells(self, hosts: pa.RecordBatch) -> _HostCells:
        family_idx = np.searchsorted(
            self.families.value[0], hosts["family_id"].flatten().to_numpy()
        )
        ratings = hosts["rating"]
        return _HostCells(
            ratings.value_lengths().to_numpy(), family_idx, ratings.flatten().to_numpy()
        )

    def _terms(self, ratings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each cell's weight, target and contribution to the regularisation count."""
        ratings, ones = ratings.astype(np.float64), np.ones(len(ratings))
        if self.implicit:
            return np.abs(ratings), (1 + ratings) * (ratings > 0), ratings > 0
        return ones, ratings, ones

    def _solved(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, _HostCells, np.ndarray]]:
        """Solve for the host vectors, yielding (host ids, cells, vectors) per batch.

        The Gram matrix shared by all hosts is diagonalised by solving in its eigenbasis.
        """
        family_factors = self.families.value[1].astype(np.float64)
        rank = family_factors.shape[1]
        eigvals, eigvecs = (
            np.linalg.eigh(family_factors.T @ family_factors)
            if self.implicit
            else (np.zeros(rank), np.eye(rank))
        )
        family_factors = family_factors @ eigvecs
        for hosts in batches:
            cells = self._cells(hosts)
            vectors = np.zeros((len(hosts), rank))
            weights, targets, reg_counts = self._terms(cells.ratings)
            for host_idx, cell_idx in _group_runs_by_length(cells.lengths):
                diagonal = eigvals + self.reg_param * np.maximum(
                    reg_counts[cell_idx].sum(1, keepdims=True), 1
                )
                vectors[host_idx] = _solve_ridge(
                    family_factors[cells.family[cell_idx]],
                    weights[cell_idx],
                    targets[cell_idx],
                    diagonal,
                )
            yield hosts["host_id"].to_numpy(), cells, (vectors @ eigvecs.T).astype(
                np.float32
            )

    def host_vectors(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute (id, features) for every host."""
        return (
            build_vector_batch(ids, vectors)
            for ids, _, vectors in self._solved(batches)
        )

    def _add(
        self,
        sums: np.ndarray,
        row_idx: np.ndarray,
        ratings: np.ndarray,
        host_idx: np.ndarray,
        vectors: np.ndarray,
    ) -> None:
        """Accumulate cells into ``sums``. ``row_idx`` indexes ``sums`` and ``host_idx`` indexes ``vectors``."""
        weights, targets, reg_counts = self._terms(ratings)
        rank = vectors.shape[1]
        order = np.argsort(row_idx, kind="stable")
        triu_idx = np.flatnonzero(np.triu(np.ones((rank, rank + 1))))
        for rows, positions in _group_runs_by_length(np.bincount(row_idx)):
            cell_idx = order[positions]
            host_factors = vectors[host_idx[cell_idx]].astype(np.float64)
            equations = host_factors.swapaxes(1, 2) @ np.dstack(
                [weights[cell_idx, None] * host_factors, targets[cell_idx]]
            )
            sums[rows, :-1] += equations.reshape(len(rows), -1).take(triu_idx, axis=1)
        sums[:, -1] += np.bincount(row_idx, reg_counts, len(sums))

    def family_sums(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a partition's contribution to each family's normal equations, as ``PARTIAL_SUMS_SCHEMA`` rows."""
        _, family_factors, is_common = self.families.value
        (n_families, rank), sum_rows = (
            family_factors.shape,
            np.cumsum(is_common) - is_common,
        )
        sums = np.zeros((is_common.sum(), sums_width(rank)))
        gram = np.zeros((rank, rank))
        for _, (lengths, family_idx, ratings), vectors in self._solved(batches):
            host_idx = np.repeat(np.arange(len(vectors)), lengths)
            order = np.argsort(family_idx)
            common_idx = order[is_common[family_idx[order]]]
            rare_idx = order[~is_common[family_idx[order]]]
            self._add(
                sums,
                sum_rows[family_idx[common_idx]],
                ratings[common_idx],
                host_idx[common_idx],
                vectors,
            )
            for start in range(0, len(rare_idx), CELLS_PER_BATCH):
                cell_idx = rare_idx[start : start + CELLS_PER_BATCH]
                yield _build_cell_batch(
                    family_idx[cell_idx], ratings[cell_idx], vectors[host_idx[cell_idx]]
                )
            if self.implicit:
                gram += vectors.T @ vectors.astype(np.float64)
        block_starts = range(0, n_families, FAMILIES_PER_ROW)
        gram_column = {"gram": [gram.tobytes()]} if self.implicit else {}
        for block_start, block in zip(
            block_starts, np.split(sums, sum_rows[::FAMILIES_PER_ROW][1:]), strict=True
        ):
            yield _build_sums_batch(
                [block_start], sums=[block.tobytes()], **gram_column
            )

    def family_vectors(self, partial_sums: pa.Table) -> pa.Table:
        """Compute (id, features) for one block of families from all partitions' ``PARTIAL_SUMS_SCHEMA`` rows."""
        block_start = partial_sums["first"][0].as_py()
        ids, family_factors, is_common = (
            values[block_start : block_start + FAMILIES_PER_ROW]
            for values in self.families.value
        )
        rank = family_factors.shape[1]
        # Sum in sorted order so that the floating-point totals do not depend on shuffle order.
        common_sums, grams, rare_cells = (
            sorted(partial_sums[name].drop_null().to_pylist())
            for name in _PACKED_COLUMNS
        )
        sums = np.zeros((len(ids), sums_width(rank)))
        cells = np.frombuffer(b"".join(rare_cells), cell_dtype(rank))
        sums[is_common] = sum(map(np.frombuffer, common_sums)).reshape(
            -1, sums_width(rank)
        )
        self._add(
            sums,
            cells["family"] - block_start,
            cells["rating"],
            np.arange(len(cells)),
            cells["host"],
        )
        rows, columns = np.triu_indices(rank, m=rank + 1)
        equations = np.zeros((len(ids), rank + 1, rank + 1))
        equations[:, rows, columns] = equations[:, columns, rows] = sums[:, :-1]
        penalty = self.reg_param * np.maximum(sums[:, -1, None, None], 1) * np.eye(rank)
        gram = sum(np.frombuffer(buffer).reshape(rank, rank) for buffer in grams)
        vectors = np.linalg.solve(
            equations[:, :rank, :rank] + penalty + gram, equations[:, :rank, rank:]
        )
        return pa.table(build_vector_batch(ids, vectors[..., 0].astype(np.float32)))
