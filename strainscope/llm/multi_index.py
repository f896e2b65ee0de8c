"""Approximate nearest neighbour search by cosine, using an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of each vector are quantised separately, so two small codebooks define a fine grid of
cells. A query probes cells in ascending order of summed distance until it has enough candidates,
which are reranked by exact cosine similarity. The candidate count is calibrated on the data when the
index is built.

Entries are partitioned by cell into shards of bounded size, with large cells split across several
shards. Each query is routed only to the shards that contain its probed cells.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    exists,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from strainscope.llm import arrays
from strainscope.llm.product_grid import ProductGrid, scale_rows
from strainscope.llm.rows import bounded_sample
from strainscope.llm.session import workspace
from strainscope.llm.vectors import (
    top_k_per_query,
    filter_finite_vectors,
    top_k_indices,
    build_pair_batch,
)
from strainscope.runtime import materialize, compute_num_partitions, share

# Cell sizes are collected and broadcast, so the number of cells is capped at the square of this value.
MAX_CODEBOOK_SIZE = 1024

MIN_SHARD_ROWS = 1 << 10
MAX_SHARD_ROWS = 1 << 14
MIN_TASK_QUERIES = 1 << 5
MAX_TASK_QUERIES = 1 << 11

_VISITS = "vec_id long, vector array<double>, shard long, cells array<int>"
_HITS = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "cell": pa.int64(),
    }
)


@dataclass(frozen=True)
class IndexConfig:
    """Index build settings. Every vector is indexed; the two samples are only used for tuning.

    The codebooks are fitted on at most ``sample_rows`` vectors. A brute-force search for at most
    ``calibration_rows`` queries determines how many candidates reach the target ``recall`` at ``k``.
    """

    k: int = 5
    recall: float = 0.97
    rows_per_cell: int = 4
    sample_rows: int = 16_384
    calibration_rows: int = 256


@dataclass(frozen=True)
class MultiIndex:
    """Index entries (vec_id, vector, cell, shard) with their grid, shard layout and candidate count."""

    entries: DataFrame
    grid: ProductGrid
    cell_sizes: np.ndarray
    shard_rows: int
    n_candidates: int


def _filter_nonzero_vectors(embeddings: DataFrame) -> DataFrame:
    return filter_finite_vectors(embeddings).where(exists("vector", lambda x: x != 0))


def _rerank(
    entries: pa.Table | pa.RecordBatch, queries: pa.Table, width: int, k: int
) -> pa.RecordBatch:
    """Return each query's top ``k`` entries by exact cosine, limited to its ``cells`` if that column exists."""
    entries = entries.sort_by("cell")
    ids = arrays.numbers(entries, "vec_id")
    entry_cells = arrays.numbers(entries, "cell")
    matrix, norms = scale_rows(arrays.column(entries, "vector"), width)
    query_ids = arrays.numbers(queries, "vec_id")
    hits = []
    for row, (vector, query_norm) in enumerate(
        zip(*scale_rows(arrays.column(queries, "vector"), width))
    ):
        if "cells" in queries.column_names:
            probed_cells = queries["cells"][row].values.to_numpy()
            starts, ends = np.searchsorted(
                entry_cells, [probed_cells, probed_cells + 1]
            )
            candidates = arrays.expand_ranges(starts, ends - starts)
        else:
            candidates = np.arange(len(ids))
        candidates = candidates[ids[candidates] != query_ids[row]]
        scores = np.einsum("ij,j->i", matrix[candidates], vector) / (
            norms[candidates] * query_norm
        )
        top_k = top_k_indices(scores, ids[candidates], k)
        hits.append(
            (ids[candidates[top_k]], scores[top_k], entry_cells[candidates[top_k]])
        )
    return build_pair_batch(query_ids, hits, ["vec_id", "score", "cell"])


def _calibrate_candidate_count(
    index: MultiIndex, sample: pa.Table, config: IndexConfig
) -> int:
    """Return the number of candidates per query needed to reach the target recall on the sample."""
    width = index.grid.width
    sample_broadcast = share(index.entries.sparkSession, sample)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _rerank(entries, sample_broadcast.value, width, config.k)
            for entries in batches
        )

    exact_hits = top_k_per_query(
        index.entries.mapInArrow(search_brute_force, from_arrow_schema(_HITS)), config.k
    ).toArrow()
    query_ids = arrays.numbers(exact_hits, "query_id")
    true_cells = arrays.numbers(exact_hits, "cell")
    distances = index.grid.distances(arrays.column(sample, "vector"))
    counts = []
    for vec_id, *half_distances in zip(sample["vec_id"].to_pylist(), *distances):
        cell_distances = np.add.outer(*half_distances).ravel()
        counts += [
            index.cell_sizes @ (cell_distances < cell_distances[cell]) + 1
            for cell in true_cells[query_ids == vec_id]
        ]
    return int(np.quantile(counts or [1], config.recall, method="higher"))


def _assign_shards(
    quantised: DataFrame, cell_sizes: np.ndarray, shard_rows: int
) -> DataFrame:
    """Hash each entry to an offset within its cell's contiguous range, then bucket the offsets into shards."""
    cells = np.flatnonzero(cell_sizes)
    cell_ranges = {
        "cell": cells,
        "start": arrays.lengths_to_offsets(cell_sizes)[cells],
        "size": cell_sizes[cells],
    }
    with_ranges = quantised.join(
        broadcast(quantised.sparkSession.createDataFrame(pa.table(cell_ranges))), "cell"
    )
    shard = floor((col("start") + pmod(xxhash64("vec_id"), "size")) / shard_rows)
    return with_ranges.select("vec_id", "vector", "cell", shard.alias("shard"))


def build_index(
    embeddings: DataFrame, config: IndexConfig = IndexConfig()
) -> MultiIndex:
    """Build an index over (vec_id, embedding) rows, filtered and deduplicated as in ``nearest_neighbors``."""
    spark = embeddings.sparkSession
    sample_key = xxhash64("vec_id")
    with workspace(spark) as persist:
        vectors = materialize(_filter_nonzero_vectors(embeddings))
        n_rows, dimensions = vectors.agg(count("*"), F.max(size("vector"))).first()
        codebook_size = min(
            MAX_CODEBOOK_SIZE, max(1, isqrt(n_rows // config.rows_per_cell))
        )
        sample = bounded_sample(
            vectors, sample_key, n_rows, config.calibration_rows + config.sample_rows
        ).toArrow()
        n_held_out = min(config.calibration_rows, -(-len(sample) // 3))
        grid = ProductGrid.fit(
            arrays.column(sample[n_held_out:] or sample, "vector"),
            dimensions or 0,
            codebook_size,
        )

        assign_cell = arrow_udf(lambda batch: pa.array(grid.cells(batch)), "long")
        quantised = materialize(vectors.withColumn("cell", assign_cell("vector")))
        counts = quantised.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(codebook_size * codebook_size, np.int64)
        cell_sizes[arrays.numbers(counts, "cell")] = arrays.numbers(counts, "count")
        shard_rows = 1 + n_rows // compute_num_partitions(
            spark, n_rows, MIN_SHARD_ROWS, MAX_SHARD_ROWS
        )
        entries = persist(_assign_shards(quantised, cell_sizes, shard_rows))

        index = MultiIndex(entries, grid, cell_sizes, shard_rows, n_rows)
        return replace(
            index,
            n_candidates=_calibrate_candidate_count(
                index, sample.take(np.arange(n_held_out)), config
            ),
        )


def _route_queries(
    layout: Broadcast, n_candidates: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Select the cells to probe for each query, and emit one row per shard that contains any of them."""
    grid, cell_sizes, shard_rows = layout.value
    sizes = cell_sizes.tolist()
    offsets = arrays.lengths_to_offsets(cell_sizes)
    for queries in batches:
        for row, half_distances in enumerate(zip(*grid.distances(queries["vector"]))):
            probed_cells, remaining = [], n_candidates
            for cell in grid.walk(*half_distances):
                if sizes[cell]:
                    probed_cells.append(cell)
                    if (remaining := remaining - sizes[cell]) <= 0:
                        break
            cells = np.sort(np.array(probed_cells, np.int32))
            first = offsets[cells] // shard_rows
            last = (offsets[cells + 1] - 1) // shard_rows
            shards, n_cells = np.unique(
                arrays.expand_ranges(first, last - first + 1), return_counts=True
            )
            routed = queries.take(np.full(len(shards), row)).append_column(
                "shard", pa.array(shards)
            )
            yield routed.append_column(
                "cells",
                arrays.to_list_array(np.repeat(cells, last - first + 1), n_cells),
            )


def nearest_neighbors(index: MultiIndex, queries: DataFrame, k: int = 5) -> DataFrame:
    """Return the approximate ``k`` nearest entries per query as (query_id, rank, vec_id, score).

    Queries are (vec_id, embedding) rows; other columns are ignored. Scores are exact cosine
    similarities, with ties broken by the smaller id. A query never matches its own id, and returns
    all other entries if there are fewer than ``k``.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or contains null or
    non-finite values. Duplicate ids keep only their greatest vector, and shorter vectors are
    zero-padded. The result is empty if there are no queries or no entries.
    """
    spark = queries.sparkSession
    width = index.grid.width
    with workspace(spark) as persist:
        queries = persist(_filter_nonzero_vectors(queries))
    n_queries = queries.count()
    n_groups = max(1, -(-n_queries // MAX_TASK_QUERIES))
    layout = spark.sparkContext.broadcast(
        (index.grid, index.cell_sizes, index.shard_rows)
    )
    routed_queries = (
        queries.repartition(
            compute_num_partitions(
                spark, n_queries, MIN_TASK_QUERIES, MAX_TASK_QUERIES
            ),
            "vec_id",
        )
        .mapInArrow(
            partial(_route_queries, layout, max(index.n_candidates, k + 1)), _VISITS
        )
        .withColumn("group", pmod(F.hash("vec_id"), lit(n_groups)))
    )
    entries = index.entries.withColumn(
        "group", explode(sequence(lit(0), lit(n_groups - 1)))
    )

    def rerank_shard(shard: pa.Table, shard_queries: pa.Table) -> pa.Table:
        return (
            pa.table(_rerank(shard, shard_queries, width, k))
            if shard and shard_queries
            else _HITS.empty_table()
        )

    cogrouped = entries.groupBy("shard", "group").cogroup(
        routed_queries.groupBy("shard", "group")
    )
    return top_k_per_query(
        cogrouped.applyInArrow(rerank_shard, from_arrow_schema(_HITS)).drop("cell"), k
    )
