"""Filter out provably duplicate-free text using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The *anchor* (fingerprint) of a text window is the minimum hash of its shorter substrings. Identical
windows have identical anchors, so a window whose anchor is unique in the corpus has no duplicates.
Adjacent windows usually share an anchor, which makes this check far cheaper than sorting the windows.
Longer substrings make it more expensive but more selective. There are no false negatives: a hash
collision only lets more text pass the filter.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainscope.llm import arrays
from strainscope.llm.recurrence import DuplicateHashDetector
from strainscope.runtime import materialize

LOCATION_COLUMNS = ["doc", "variant", "start"]

# Windows hashed per chunk; small enough to fit in the CPU cache.
CHUNK_WINDOWS = 1 << 14
MAX_PASSAGE_WINDOWS = 1 << 12

# Start a passage at each anchor that is the minimum within this radius, so duplicates split the same way.
_LOCAL_MIN_RADIUS = 16

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SIGNATURE_SHIFT = 24
_RUN_DTYPE = np.dtype(
    [("offset", "i4"), ("n_windows", "i4"), ("opens", "?"), ("anchor", "u4")]
)
_PASSAGES_SCHEMA = "doc long, variant long, start long, content binary, signature long"


def _doubling_steps(length: int) -> Iterator[int]:
    covered = 1
    while covered < length:
        yield (step := min(covered, length - covered))
        covered += step


def _find_anchor_runs(
    data: np.ndarray, window: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offset and anchor of each run of same-anchor windows, and whether the anchor recurs in it."""
    chunk_runs, size = [], CHUNK_WINDOWS + window + 1
    powers, inverse_powers = (
        np.full(size, pow(_HASH_MULTIPLIER, n, 1 << 64), np.uint64).cumprod()
        for n in (1, -1)
    )
    prefix_sums = np.zeros(size, np.uint64)
    for chunk_start in range(0, len(data) - window + 1, CHUNK_WINDOWS):
        chunk = data[chunk_start : chunk_start + CHUNK_WINDOWS + window]
        end = len(chunk) + 1
        # A substring's polynomial hash is the difference of two prefix sums, normalized for its position.
        np.cumsum(chunk * inverse_powers[: len(chunk)], out=prefix_sums[1:end])
        hashes = (
            prefix_sums[ngram_size:end] - prefix_sums[: end - ngram_size]
        ) * powers[ngram_size:end]
        anchors = hashes = hashes.view(np.int64)
        for step in _doubling_steps(window - ngram_size + 1):
            anchors = np.minimum(anchors[:-step], anchors[step:])
        is_run_start = arrays.flag_changes(anchors)
        starts = np.flatnonzero(is_run_start)
        repeat_idx = np.flatnonzero(
            (hashes[window - ngram_size :] == anchors) & ~is_run_start
        )
        has_repeat = np.zeros(len(starts), bool)
        has_repeat[np.searchsorted(starts, repeat_idx) - 1] = True
        chunk_runs.append((chunk_start + starts, anchors[starts], has_repeat))
    starts, anchors, has_repeat = map(np.concatenate, zip(*chunk_runs))
    merged_idx = np.flatnonzero(arrays.flag_changes(anchors))
    return (
        starts[merged_idx],
        anchors[merged_idx],
        np.logical_or.reduceat(has_repeat, merged_idx),
    )


def _flag_local_minima(anchors: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
    """Return a mask of the anchors that are local minima within their text."""
    is_local_min = np.ones(len(anchors), bool)
    for step in range(1, _LOCAL_MIN_RADIUS + 1):
        is_other_text = row_idx[step:] != row_idx[:-step]
        is_local_min[step:] &= is_other_text | (anchors[step:] <= anchors[:-step])
        is_local_min[:-step] &= is_other_text | (anchors[:-step] <= anchors[step:])
    return is_local_min


class _DuplicateRunDetector(DuplicateHashDetector):
    """Finds each text's runs of windows with a duplicated anchor, packed as ``_RUN_DTYPE`` records."""

    schema = "doc long, variant long, start long, runs binary"

    def __init__(self, window: int, ngram_size: int) -> None:
        self.window, self.substring = window, ngram_size
        self.entries_per_byte = 2 / (window - ngram_size + 2)

    def draw(self, texts: pa.RecordBatch) -> np.ndarray:
        data, bounds = arrays.get_text_buffers(texts["content"])
        run_starts, anchors, has_repeat = _find_anchor_runs(
            data, self.window, self.substring
        )
        starts = np.insert(
            run_starts, np.searchsorted(run_starts, bounds[:-1]), bounds[:-1]
        )
        run_idx, row_idx = (
            np.searchsorted(offsets, starts, "right") - 1
            for offsets in (run_starts, bounds)
        )
        counts = (
            np.minimum(
                np.append(starts[1:], len(data)), bounds[row_idx + 1] - self.window + 1
            )
            - starts
        )
        starts, run_idx, row_idx, counts = (
            values[counts > 0] for values in (starts, run_idx, row_idx, counts)
        )
        anchors = (arrays.mix64(anchors[run_idx].view(np.uint64)) >> 8).view(np.int64)
        locations = (arrays.numbers(texts, name)[row_idx] for name in LOCATION_COLUMNS)
        run_fields = (
            starts - bounds[row_idx],
            counts,
            _flag_local_minima(anchors, row_idx),
        )
        return np.array([anchors, has_repeat[run_idx], *locations, *run_fields])

    def report(self, entries: np.ndarray) -> np.ndarray:
        anchors, _, *fields = entries.compress(entries[1] > 0, axis=1)
        return np.array([*fields, anchors >> _SIGNATURE_SHIFT])

    def summarize(self, reports: np.ndarray) -> pa.Table:
        order, is_group_start = arrays.lexicographic_argsort(
            reports[: len(LOCATION_COLUMNS)]
        )
        locations, run_fields = np.split(
            reports.take(order, axis=1), [len(LOCATION_COLUMNS)]
        )
        group_starts = np.flatnonzero(is_group_start)
        records = np.rec.fromarrays(run_fields, _RUN_DTYPE)
        bounds = (np.append(group_starts, len(records)) * _RUN_DTYPE.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(records.view(np.uint8))]
        runs = pa.Array.from_buffers(pa.binary(), len(group_starts), buffers)
        return pa.table(
            [*locations[:, group_starts], runs], [*LOCATION_COLUMNS, "runs"]
        )


def _extract_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (data, bounds), (runs, run_bounds) = (
            arrays.get_text_buffers(batch[name]) for name in ("content", "runs")
        )
        runs, row_idx = runs.view(_RUN_DTYPE), arrays.lengths_to_run_ids(
            np.diff(run_bounds) // _RUN_DTYPE.itemsize
        )
        offset, order = np.unique(bounds[row_idx] + runs["offset"], return_index=True)
        anchors, counts, is_local_min = (
            runs[name][order] for name in ("anchor", "n_windows", "opens")
        )
        first_runs = np.flatnonzero(
            is_local_min
            | arrays.flag_changes(offset - arrays.lengths_to_offsets(counts)[:-1])
        )
        lengths = np.add.reduceat(counts, first_runs)
        signatures = np.minimum.reduceat(anchors, first_runs)

        n_parts = -(-lengths // MAX_PASSAGE_WINDOWS)
        passage_idx = arrays.lengths_to_run_ids(n_parts)
        part_offset = MAX_PASSAGE_WINDOWS * arrays.expand_ranges(0 * n_parts, n_parts)
        row_idx, offset = (
            row_idx[order[first_runs[passage_idx]]],
            offset[first_runs[passage_idx]] + part_offset,
        )
        end = (
            offset
            + np.minimum(lengths[passage_idx] - part_offset, MAX_PASSAGE_WINDOWS)
            + window
            - 1
        )
        content = [data[a:b].tobytes() for a, b in zip(offset.tolist(), end.tolist())]
        doc, variant, start = (
            arrays.numbers(batch, name)[row_idx] for name in LOCATION_COLUMNS
        )
        columns = [
            doc,
            variant,
            start + offset - bounds[row_idx],
            content,
            signatures[passage_idx].astype(np.int64),
        ]
        yield pa.record_batch(columns, [*LOCATION_COLUMNS, "content", "signature"])


def find_candidate_passages(
    texts: DataFrame, window: int, ngram_size: int
) -> DataFrame:
    """Return passages that together cover every duplicated window in ``texts``.

    Input and output have columns (doc, variant, start, content); the output adds each passage's minimum
    anchor as ``signature``. Each window belongs to at most one passage, so the text of consecutive
    passages overlaps. Duplicate input rows produce duplicate passages.
    """
    texts = texts.filter(F.length("content") >= window)
    runs = materialize(
        _DuplicateRunDetector(window, ngram_size).run(
            texts.select(*LOCATION_COLUMNS, "content"), "content"
        )
    )
    return texts.join(runs, LOCATION_COLUMNS).mapInArrow(
        partial(_extract_passages, window), _PASSAGES_SCHEMA
    )
