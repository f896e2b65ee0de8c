"""Sort keys and ranking for the difference cover modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006).

In DC3, positions that aren't multiples of three form the *sample*. Any two positions are both in
the sample after a common shift of at most two. Once the sample suffixes are ranked ("named" in the
paper), any two suffixes can therefore be compared by up to two leading symbols and one rank.

Suffixes are only compared on their first ``depth`` symbols. A rank covers a fixed number of
complete triples, so a key also includes the trailing symbols that the rank may not cover.
Keys are stored as one array per field, and two keys rank equal if and only if their prefixes match.
"""

from collections.abc import Sequence

import numpy as np

from strainscope.llm import arrays

# Key fields: position modulo 3, two leading symbols, ranks at three shifts and up to four trailing symbols.
KEY_WIDTH = 10

Keys = Sequence[np.ndarray]


def lexical_ranks(keys: Keys) -> np.ndarray:
    """Return the dense rank of each key in lexicographic order."""
    order, is_new_key = arrays.lexicographic_argsort(keys)
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(is_new_key.astype(np.int64)) - 1
    return ranks


def sample_positions(length: int) -> np.ndarray:
    """Return the sample positions that start a complete triple, in reduced-string order."""
    return np.concatenate([np.arange(1, length - 2, 3), np.arange(2, length - 2, 3)])


def get_sampled_values(values: np.ndarray, shift: int = 0) -> np.ndarray:
    """Return the values at ``sample_positions`` offset by ``shift``."""
    shifted = values[shift:][: max(len(values) - 2, 0)]
    return np.concatenate([shifted[1::3], shifted[2::3]])


def reduced_length(length: int) -> int:
    """Count the complete triples that start at sample positions."""
    return len(range(1, length - 2, 3)) + len(range(2, length - 2, 3))


def sample_positions(length: int) -> np.ndarray:
    """Return the sample positions that start a complete triple, in reduced-string order."""
    return np.concatenate([np.arange(1, length - 2, 3), np.arange(2, length - 2, 3)])


def reduced_positions(positions: np.ndarray, length: int) -> np.ndarray:
    """Return the reduced-string positions whose ranks are needed to compare the suffixes at ``positions``."""
    is_start = np.zeros(length + 2, bool)
    is_start[2:][positions] = True
    return np.flatnonzero(
        get_sampled_values(is_start[2:] | is_start[1:-1] | is_start[:-2])
    )


def reduced_depth(depth: int) -> int:
    """Count the complete triples that fit in a prefix of ``depth`` symbols after the largest shift."""
    return (depth - 2) // 3


def get_prefix_keys(symbols: np.ndarray, positions: np.ndarray, width: int) -> Keys:
    """Build sort keys from the ``width`` symbols starting at each position."""
    return [symbols[offset:].take(positions) for offset in range(width)]


def suffix_keys(
    symbols: np.ndarray,
    sample_ranks: np.ndarray,
    positions: np.ndarray,
    depth: int,
    selection: np.ndarray | slice = slice(None),
) -> Keys:
    """Build sort keys for the suffixes at ``positions[selection]``, given the ranks at ``reduced_positions``."""
    ranks = np.zeros(len(symbols), sample_ranks.dtype)
    ranks[
        sample_positions(len(symbols))[reduced_positions(positions, len(symbols))]
    ] = sample_ranks
    n_covered = 3 * reduced_depth(depth)
    positions = positions[selection]
    head = get_prefix_keys(symbols, positions, 2)
    tail = get_prefix_keys(symbols[n_covered:], positions, depth - n_covered)
    residue = (positions - positions // 3 * 3).astype(np.uint8)
    return [residue, *head, *get_prefix_keys(ranks, positions, 3), *tail]


def pack_trailing_symbols(keys: Keys, symbol_bits: int) -> Keys:
    """Bit-pack the trailing symbols of suffix keys into one field if they fit in 63 bits."""
    packed, *remaining = keys[6:]
    n_bits = symbol_bits * len(keys[6:])
    if n_bits > 63:
        return keys
    packed = packed.astype(np.uint32 if n_bits <= 32 else np.int64)
    for symbols in remaining:
        packed <<= symbol_bits
        packed |= symbols
    return [*keys[:6], packed]


def merge_ranks(keys: Keys) -> np.ndarray:
    """Compute dense ranks of suffix keys by merging the three residue classes pairwise.

    A suffix's overall rank is the number of smaller suffixes across all three classes. Both of its
    merges include its own class, so one of them subtracts that class to avoid double counting.
    """
    residue = keys[0]
    head = keys[1:3]
    sample_ranks = keys[3:6]
    tail = keys[6:]
    ranks = np.zeros(len(residue), np.int64)
    for shift in range(3):
        indices = np.flatnonzero(residue != -shift % 3)
        sort_fields = *head[:shift], sample_ranks[shift], *tail
        order, is_new_key = arrays.lexicographic_argsort(
            [field.take(indices) for field in sort_fields]
        )
        indices = indices.take(order)
        in_class = (residue.take(indices) == (1 - shift) % 3).astype(np.int32)
        n_smaller = np.maximum.accumulate(
            np.arange(len(indices), dtype=np.int32) * is_new_key
        )
        n_smaller_in_class = np.maximum.accumulate(
            (np.cumsum(in_class, dtype=np.int32) - in_class) * is_new_key
        )
        np.add.at(
            ranks, indices, (n_smaller - n_smaller_in_class * in_class).astype(np.int64)
        )
    is_rank_used = np.zeros(len(ranks), np.int32)
    is_rank_used[ranks] = 1
    return (np.cumsum(is_rank_used, dtype=np.int32) - 1).take(ranks).astype(np.int64)
