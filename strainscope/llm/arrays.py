"""Small NumPy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

# Text handled at a time within a task. The arrays derived from it are some ten times as large.
SLICE_BYTES = 2 << 20

_COMPRESSOR = zstandard.ZstdCompressor(level=1)
_DECOMPRESSOR = zstandard.ZstdDecompressor()


def reuse_freed_memory() -> None:
    """Let a task that makes many short-lived arrays reuse their memory instead of faulting it in anew.

    The GNU allocator holds on to twice the largest block that it has freed, for blocks below 32 MB.
    """
    np.empty(31 << 20, np.uint8)


def column(rows: pa.Table | pa.RecordBatch, name: str) -> pa.Array:
    """A column as one contiguous array."""
    values = rows[name]
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def numbers(rows: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """A column without nulls as a NumPy array."""
    return column(rows, name).to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every index of the runs with these starts and lengths, run after run."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """For each item of consecutive runs of these lengths, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def flag_changes(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the one before in any column. The first row does."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for values in columns:
        differs[1:] |= values[1:] != values[:-1]
    return differs


def _pack_leading_bits(
    columns: Sequence[np.ndarray], room: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """The first ``room`` bits that can tell rows apart as one number, and the columns with the others."""
    word = np.zeros(len(columns[0]), np.uint64)
    rest = list(columns)
    while rest and room:
        values = rest.pop(0)
        values = (values - values.min()).view(f"u{values.itemsize}")
        n_bits = int(values.max()).bit_length()
        if n_bits > room:
            rest.insert(0, values & ((1 << n_bits - room) - 1))
            values, n_bits = values >> n_bits - room, room
        word <<= n_bits
        word |= values
        room -= n_bits
    return word, rest


def lexicographic_argsort(
    columns: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """The stable order of rows by integer columns, and which rows then differ from the one before.

    A row's leading bits and its index are sorted as one number, which is several times quicker than
    an indirect sort. Only ties that differ further on are sorted again.
    """
    reuse_freed_memory()
    size = len(columns[0])
    order = places = indexes = np.arange(size)
    is_new = np.ones(size, bool)
    while size:
        index_bits = size.bit_length()
        word, rest = _pack_leading_bits(columns, 64 - index_bits)
        word <<= index_bits
        word |= indexes[:size].view(np.uint64)
        word.sort()
        moved = (word & ((1 << index_bits) - 1)).view(np.int64)
        word >>= index_bits
        opens = flag_changes(word)
        if places is indexes:
            order, is_new = moved, opens
        else:
            order[places], is_new[places] = order[places[moved]], opens
        if not rest:
            break
        tied = np.flatnonzero(~opens)
        later = moved.take(tied)
        earlier = moved.take(tied - 1)
        differs = np.zeros(len(tied), bool)
        for values in rest:
            differs |= values.take(later) != values.take(earlier)
        if not len(unequal := np.flatnonzero(differs)):
            break
        groups = tied[unequal] - unequal - 1
        groups = groups[flag_changes(groups)]
        bounds = np.flatnonzero(np.append(opens, True))
        lengths = bounds[groups + 1] - bounds[groups]
        unsettled = expand_ranges(bounds[groups], lengths)
        size, places, rows = len(unsettled), places[unsettled], moved[unsettled]
        columns = [lengths_to_run_ids(lengths), *(values.take(rows) for values in rest)]
    return order, is_new


def search_sorted(
    known: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """By binary search, where each value lies among the sorted ``known`` ones, and whether it is one."""
    places = np.searchsorted(known, values)
    return places, (
        known.take(places, mode="clip") == values
        if len(known)
        else np.zeros(places.shape, bool)
    )


def to_list_array(
    values: pa.Array | np.ndarray, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Consecutive runs of values as a list column."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets that part them. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about ``n_bytes``."""
    if len(texts):
        starts = np.flatnonzero(
            flag_changes(get_text_buffers(texts)[1][:-1] // n_bytes)
        )
        yield from (
            slice(start, stop)
            for start, stop in pairwise([*starts.tolist(), len(texts)])
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit numbers, with the constants of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def pack_runs(
    columns: Sequence[np.ndarray], starts: Sequence[int] | np.ndarray
) -> list[bytes]:
    """Integer columns cut at ``starts``. Each run is one value, far cheaper to shuffle than its rows.

    A column keeps only as many bytes as its values need. Bytes of one significance lie together, and
    are compressed.
    """
    planes, widths = [], []
    for values in map(np.ascontiguousarray, columns):
        if values.dtype.kind not in "bu":
            values = values.astype(np.int64, copy=False)
        widths.append(
            (int(values.view(f"u{values.itemsize}").max(initial=1)).bit_length() + 7)
            // 8
        )
        planes.extend(
            values.view(np.uint8)[byte :: values.itemsize] for byte in range(widths[-1])
        )
    header = bytes([*widths, 0])
    table = np.array(planes)
    bounds = pairwise([*map(int, starts), table.shape[1]])
    return [
        _COMPRESSOR.compress(header + table[:, start:end].copy().tobytes())
        for start, end in bounds
    ]


def _from_byte_planes(planes: np.ndarray) -> np.ndarray:
    """The numbers with these rows of bytes, least significant first, in their narrowest type."""
    if len(planes) == 1:
        return planes[0]
    half = 1 << (len(planes) - 1).bit_length() - 1
    values = _from_byte_planes(planes[half:]).astype(
        np.int64 if half == 4 else f"u{2 * half}"
    )
    values <<= 8 * half
    values |= _from_byte_planes(planes[:half])
    return values


def unpack_runs(runs: Sequence[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """The columns of packed runs end to end, each in its narrowest type, and where the runs start."""
    headers, tables = [], []
    for content in map(_DECOMPRESSOR.decompress, runs):
        headers.append(header := content[: content.index(0)])
        tables.append(
            np.frombuffer(content, np.uint8)[len(header) + 1 :].reshape(sum(header), -1)
        )
    offsets = lengths_to_offsets([table.shape[1] for table in tables])
    widths = [*map(max, zip(*set(headers)))]
    firsts = lengths_to_offsets(widths)
    rows = {
        header: expand_ranges(firsts[:-1], np.array([*header]))
        for header in set(headers) - {bytes(widths)}
    }
    planes = np.zeros((firsts[-1], offsets[-1]), np.uint8)
    for header, table, (start, end) in zip(headers, tables, pairwise(offsets.tolist())):
        planes[rows.get(header, ...), start:end] = table
    return [
        _from_byte_planes(planes[first:last]) for first, last in pairwise(firsts)
    ], offsets[:-1]


def pack(*columns: np.ndarray) -> bytes:
    """Integer columns as a single run."""
    return pack_runs(columns, [0])[0]


def unpack_matrix(*runs: bytes) -> np.ndarray:
    """The columns of packed runs end to end, as the rows of a 64-bit array."""
    return np.array(unpack_runs(runs)[0], np.int64)
