"""Find duplicate substrings across passages with a distributed suffix array.

The array is built with the difference-cover algorithm, distributed as in Kulla and Sanders (2007):
sort and rank the sampled triples, recurse on the string of ranks, then merge in the remaining
suffixes. Equal substrings end up adjacent, earliest first.

Passages are concatenated into blocks of bounded size. Each block holds its own part of the string at
every recursion level, while each sort runs across all blocks. Suffixes are compared only up to the
minimum duplicate length, and those with fewer bytes left in their passage are skipped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr
from pyspark.sql.pandas.types import from_arrow_schema

from strainscope.llm import arrays
from strainscope.llm import difference_cover as cover
from strainscope.llm.sample_sort import (
    Block,
    KeySelector,
    SampleSort,
    iter_blocks,
    first_index_per_rank,
)
from strainscope.llm.session import workspace
from strainscope.llm.winnowing import LOCATION_COLUMNS
from strainscope.runtime import materialize, compute_num_partitions

BLOCK_BYTES = 1 << 19
_BLOCKS_PER_TASK = 16

# The shortest prefix that still contains a full triple after the largest shift.
MIN_DEPTH = 5

# Symbols in the top two levels are bytes and byte triples. Deeper levels use ranks of any size.
_SYMBOL_BITS = {0: 8, 1: 24}

_BLOCK = pa.schema({"block": pa.int64(), "places": pa.binary(), "symbols": pa.binary()})


def _unpack_field(block: Block, name: str) -> np.ndarray:
    (values,), _ = arrays.unpack_runs([block[name]])
    return values


@dataclass(frozen=True)
class _Level:
    """One recursion level: its sort depth and its symbol and suffix counts across all blocks."""

    window: int
    depth: int
    n_symbols: int
    n_suffixes: int
    n_above: int = 0
    has_variants: bool = True

    @property
    def below(self) -> "_Level":
        """The next recursion level, which sorts the reduced string."""
        sizes = 2 * self.n_symbols // 3, 2 * self.n_suffixes // 3
        return _Level(
            self.window, cover.reduced_depth(self.depth), *sizes, self.n_above + 1
        )

    def positions(self, block: Block) -> np.ndarray:
        """Return the start positions of the block's suffixes that must be sorted at this level."""
        lengths = arrays.unpack_matrix(block["places"])[-1]
        positions = arrays.expand_ranges(
            np.cumsum(lengths) - lengths, lengths - self.window + 1
        )
        length = lengths.sum()
        for _ in range(self.n_above):
            positions = cover.reduced_positions(positions, length)
            length = cover.reduced_length(length)
        return positions

    def places(self, block: Block, indices: np.ndarray | slice) -> cover.Keys:
        """Return the corpus locations (doc, variant, start) of the selected top-level suffixes."""
        doc, variant, start, lengths = arrays.unpack_matrix(block["places"])
        counts = lengths - self.window + 1
        passage_ids = arrays.lengths_to_run_ids(counts)[indices]
        offsets = arrays.lengths_to_offsets(counts)
        starts = (start - offsets[:-1]).take(passage_ids) + np.arange(offsets[-1])[
            indices
        ]
        return [doc.take(passage_ids), variant.take(passage_ids), starts]

    def whole_prefixes(self, block: Block, choose: KeySelector) -> cover.Keys:
        """Return sort keys containing the first ``depth`` symbols of each selected suffix."""
        positions = self.positions(block)
        return cover.get_prefix_keys(
            _unpack_field(block, "symbols"),
            positions[choose(len(positions))],
            self.depth,
        )

    def suffix_keys(self, block: Block, choose: KeySelector) -> cover.Keys:
        """Return sort keys for the merge step. The sampled suffixes must already be ranked."""
        symbols = _unpack_field(block, "symbols")
        sample_ranks = _unpack_field(block, "names")
        positions = self.positions(block)
        keys = cover.suffix_keys(
            symbols, sample_ranks, positions, self.depth, choose(len(positions))
        )
        return cover.pack_trailing_symbols(keys, _SYMBOL_BITS.get(self.n_above, 64))

    def placed_suffix_keys(self, block: Block, choose: KeySelector) -> cover.Keys:
        """Return top-level keys prefixed with their location. Variants are zeroed if not needed to break ties."""
        indices = choose(
            (arrays.unpack_matrix(block["places"])[-1] - self.window + 1).sum()
        )
        doc, variant, start = self.places(block, indices)
        variant = variant if self.has_variants else np.zeros(len(doc), np.uint8)
        return [doc, variant, start, *self.suffix_keys(block, lambda _: indices)]


def _build_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield blocks containing passage bytes in corpus order and the location of each passage."""
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for row_slice in arrays.iter_text_slices(batch["content"], block_bytes):
            passages = batch[row_slice].sort_by(
                [(name, "ascending") for name in LOCATION_COLUMNS]
            )
            data, offsets = arrays.get_text_buffers(passages["content"])
            locations = arrays.pack(
                *(arrays.numbers(passages, name) for name in LOCATION_COLUMNS),
                np.diff(offsets)
            )
            yield pa.record_batch(
                [[next(block_ids)], [locations], [arrays.pack(data)]], _BLOCK.names
            )


def _get_sampled_triples(block: Block, choose: KeySelector = slice) -> cover.Keys:
    symbols = _unpack_field(block, "symbols")
    indices = choose(cover.reduced_length(len(symbols)))
    return [cover.get_sampled_values(symbols, shift)[indices] for shift in range(3)]


def _rank_byte_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build the first reduced string. Packing byte triples into integers preserves order, so no sort is needed."""
    for block in iter_blocks(batches):
        first, second, third = (
            field.astype(np.uint32) for field in _get_sampled_triples(block)
        )
        ranks = first << 16 | second << 8 | third
        yield pa.RecordBatch.from_pylist([block | {"symbols": arrays.pack(ranks)}])


def _add_sample_ranks(
    blocks: DataFrame, reduced: DataFrame, level: _Level
) -> DataFrame:
    """Add the ranks of the sampled suffixes to ``blocks`` by recursing on the reduced string."""
    with workspace(blocks.sparkSession) as checkpoint:
        return checkpoint(
            blocks.join(_rank_suffixes(materialize(reduced), level.below), "block")
        )


def _rank_suffixes(blocks: DataFrame, level: _Level) -> DataFrame:
    """Return (block, names) with the level's suffix ranks. Recursion stops once the prefixes fit in a key."""
    if level.depth <= cover.KEY_WIDTH:
        return SampleSort(level.whole_prefixes, cover.lexical_ranks).run(
            blocks, level.n_suffixes, "names"
        )
    triple_ranks = SampleSort(_get_sampled_triples, cover.lexical_ranks).run(
        blocks, level.below.n_symbols, "symbols"
    )
    ranked_blocks = _add_sample_ranks(
        blocks, blocks.drop("symbols").join(triple_ranks, "block"), level
    )
    return SampleSort(level.suffix_keys, cover.merge_ranks).run(
        ranked_blocks, level.n_suffixes, "names"
    )


def _rank_keys_with_location(keys: cover.Keys) -> np.ndarray:
    return cover.merge_ranks(keys[len(LOCATION_COLUMNS) :])


class _NeighborComparison(SampleSort):
    """Final merge step that flags each suffix with the same prefix as its predecessor in sort order."""

    def reply(self, keys: cover.Keys, range_id: int) -> np.ndarray:
        prefix_ranks = self.rank(keys)
        earliest = np.arange(len(prefix_ranks))
        n_prefixes = prefix_ranks.max(initial=-1) + 1
        for field in keys[: len(LOCATION_COLUMNS)]:
            if len(earliest) > n_prefixes:
                values = field[earliest].astype(np.int64)
                ranks = prefix_ranks[earliest]
                min_values = np.full(n_prefixes, values.max())
                np.minimum.at(min_values, ranks, values)
                earliest = earliest[values == min_values[ranks]]
        is_duplicate = np.ones(len(prefix_ranks), bool)
        is_duplicate[earliest[first_index_per_rank(prefix_ranks[earliest])]] = False
        return is_duplicate

    def deliver(self, results: np.ndarray, members: np.ndarray) -> np.ndarray:
        is_duplicate = np.ones(len(members), bool)
        is_duplicate[first_index_per_rank(members)] = results
        return is_duplicate


def _extract_spans(
    top: _Level, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        duplicates = np.flatnonzero(_unpack_field(block, "repeats"))
        run_starts = np.flatnonzero(
            arrays.flag_changes(
                top.positions(block)[duplicates] - np.arange(len(duplicates))
            )
        )
        doc, variant, start = top.places(block, duplicates[run_starts])
        end = start + np.diff(run_starts, append=len(duplicates)) + top.window - 1
        yield pa.record_batch([doc, variant, start, end], [*LOCATION_COLUMNS, "end"])


def find_repeated_spans(passages: DataFrame, window: int) -> DataFrame:
    """Return the spans (doc, variant, start, end) covered by ``window``-byte substrings that also occur earlier.

    ``passages`` is a materialized table (doc, variant, start, content, signature) of document segments
    at least ``window`` bytes long. Its first three columns define corpus order. Spans may overlap.
    Passages with the same signature are co-located, so much of their shared content is shuffled only once.
    """
    agg_exprs = (
        "count(*) AS n",
        "sum(length(content)) AS size",
        "min(variant) < max(variant) AS varies",
    )
    doc_stats = passages.groupBy("doc").agg(*map(expr, agg_exprs))
    totals = doc_stats.agg(F.sum("n"), F.sum("size"), count_if("varies")).first()
    n_passages, n_bytes, n_multi_variant = (total or 0 for total in totals)
    top = _Level(
        window,
        window,
        n_bytes,
        n_bytes - n_passages * (window - 1),
        has_variants=n_multi_variant > 0,
    )
    n_tasks = compute_num_partitions(
        passages.sparkSession, n_bytes, BLOCK_BYTES, _BLOCKS_PER_TASK * BLOCK_BYTES
    )
    blocks = materialize(
        passages.repartitionByRange(n_tasks, "signature", *LOCATION_COLUMNS)
        .sortWithinPartitions("signature", *LOCATION_COLUMNS)
        .mapInArrow(partial(_build_blocks, BLOCK_BYTES), from_arrow_schema(_BLOCK))
    )
    ranked_blocks = _add_sample_ranks(
        blocks, blocks.mapInArrow(_rank_byte_triples, blocks.schema), top
    )
    final_merge = _NeighborComparison(top.placed_suffix_keys, _rank_keys_with_location)
    duplicate_flags = final_merge.run(ranked_blocks, top.n_suffixes, "repeats")
    flagged_blocks = blocks.drop("symbols").join(duplicate_flags, "block")
    return flagged_blocks.mapInArrow(
        partial(_extract_spans, top), "doc long, variant long, start long, end long"
    )
