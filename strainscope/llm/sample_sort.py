"""Distributed sample sort over the keys of many blocks, with results returned per block.

A suffix array has one key per byte of text, far too many to shuffle as rows. Instead, each block
sorts and deduplicates its keys locally, then range-partitions them into packed runs using sampled
splitters. One task merges the runs of each range and returns the results to their blocks. This
limits skew: even a hot key covering a third of the text is sent to its range only once per block.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strainscope.llm import arrays
from strainscope.llm.difference_cover import Keys
from strainscope.runtime import compute_num_partitions, share

MIN_RANGE_KEYS = 1 << 15
MAX_RANGE_KEYS = 1 << 19

# Limit the size of the sample collected to the driver and of the broadcast splitters.
MAX_RANGES = 1 << 17
MAX_SAMPLE_KEYS = 1 << 21
_SAMPLE_KEYS_PER_RANGE = 64

_RUNS = "block long, range long, run binary, members binary"

Block = dict[str, Any]

# Maps the number of keys in a block to the indices to select.
KeySelector = Callable[[int], np.ndarray | slice]


def first_index_per_rank(ranks: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each dense rank."""
    first_indices = np.full(ranks.max(initial=-1) + 1, len(ranks))
    np.minimum.at(first_indices, ranks, np.arange(len(ranks)))
    return first_indices


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Yield each row of the record batches as a block."""
    for batch in batches:
        yield from batch.to_pylist()


def _sample_indices(seed: int, rate: float, n_keys: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.choice(n_keys, rng.binomial(n_keys, rate), replace=False)


@dataclass(frozen=True)
class SampleSort:
    """Assigns global ranks to keys: equal keys get equal ranks, and smaller keys get smaller ranks.

    ``keys_of`` returns the selected keys of a block, and ``rank`` computes their dense ranks.
    Subclasses can override ``reply`` and ``deliver`` to derive a different result from the sort order.
    """

    keys_of: Callable[[Block, KeySelector], Keys]
    rank: Callable[[Keys], np.ndarray]

    def reply(self, keys: Keys, range_id: int) -> np.ndarray:
        """Compute the result for each key in one range."""
        return range_id << 28 | self.rank(keys)

    def deliver(self, results: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Expand results to all keys of a block. ``members`` maps each key to its deduplicated index."""
        return results[members]

    def run(self, blocks: DataFrame, n_keys: int, name: str) -> DataFrame:
        """Return (block, ``name``) with each block's packed results. ``n_keys`` estimates the total key count."""
        spark = blocks.sparkSession
        n_ranges = min(
            MAX_RANGES,
            compute_num_partitions(spark, n_keys, MIN_RANGE_KEYS, MAX_RANGE_KEYS),
        )
        splitters = share(spark, self._splitters(blocks, n_keys, n_ranges))

        def partition_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                self._runs(block, splitters.value) for block in iter_blocks(batches)
            )

        def merge_runs(runs: pa.Table) -> pa.Table:
            keys, starts = arrays.unpack_runs(runs["run"].to_pylist())
            results = self.reply(keys, runs["range"][0].as_py())
            return runs.set_column(
                2, "run", pa.array(arrays.pack_runs([results], starts), pa.binary())
            )

        def combine_results(runs: pa.Table) -> pa.Table:
            runs = runs.sort_by("range").to_pydict()
            results = arrays.unpack_matrix(*runs["run"])[0]
            members = arrays.unpack_matrix(*filter(None, runs["members"]))[0]
            return pa.table(
                {
                    "block": runs["block"][:1],
                    name: [arrays.pack(self.deliver(results, members))],
                }
            )

        merged = (
            blocks.mapInArrow(partition_keys, _RUNS)
            .groupBy("range")
            .applyInArrow(merge_runs, _RUNS)
        )
        return merged.groupBy("block").applyInArrow(
            combine_results, f"block long, {name} binary"
        )

    def _splitters(self, blocks: DataFrame, n_keys: int, n_ranges: int) -> Keys | None:
        rate = min(MAX_SAMPLE_KEYS, _SAMPLE_KEYS_PER_RANGE * n_ranges) / max(n_keys, 1)

        def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in iter_blocks(batches):
                keys = self.keys_of(
                    block, partial(_sample_indices, block["block"], min(rate, 1))
                )
                if len(keys[0]):
                    yield pa.record_batch({"keys": [arrays.pack(*keys)]})

        if n_ranges == 1 or not (
            rows := blocks.mapInArrow(sample_keys, "keys binary").collect()
        ):
            return None
        keys, _ = arrays.unpack_runs([row[0] for row in rows])
        order = np.argsort(self.rank(keys))
        return [
            field[order[np.arange(1, n_ranges) * len(order) // n_ranges]]
            for field in keys
        ]

    def _runs(self, block: Block, splitters: Keys | None) -> pa.RecordBatch:
        """Partition a block's distinct keys by range. One run carries ``members`` through the merge unread."""
        keys = self.keys_of(block, slice)
        n_keys = len(keys[0])
        ranks = self.rank(
            keys if splitters is None else [*map(np.concatenate, zip(keys, splitters))]
        )
        ranks, splitter_ranks = np.split(ranks, [n_keys])
        first_indices = first_index_per_rank(ranks)
        unique_ranks = np.flatnonzero(first_indices < n_keys)
        unique_indices = first_indices.take(unique_ranks)
        rank_to_index = np.empty(len(first_indices), np.uint32)
        rank_to_index[unique_ranks] = np.arange(len(unique_ranks))
        starts = np.append(0, np.searchsorted(unique_ranks, splitter_ranks))
        range_ids = (
            np.flatnonzero(np.diff(starts, append=len(unique_ranks)))
            if n_keys
            else np.zeros(1, np.int64)
        )
        runs = arrays.pack_runs(
            [field.take(unique_indices) for field in keys], starts[range_ids]
        )
        members = [None] * len(runs)
        members_run_index = np.random.default_rng(block["block"]).integers(len(runs))
        members[members_run_index] = arrays.pack(rank_to_index.take(ranks))
        return pa.record_batch(
            {
                "block": [block["block"]] * len(runs),
                "range": range_ids,
                "run": runs,
                "members": members,
            }
        )
