"""The words and word shingles of a batch of texts, inside a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from strainscope.llm import arrays


class TokenizedTexts(NamedTuple):
    """The distinct words of some texts, and for every word in turn its text and its index among them."""

    vocabulary: pa.Array
    texts: np.ndarray
    codes: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split whole texts at ASCII white space. A null text has no words."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    coded = parts.flatten().dictionary_encode()
    owners = pc.list_parent_indices(parts).to_numpy()
    codes = coded.indices.to_numpy()
    return TokenizedTexts(coded.dictionary, owners[is_word], codes[is_word])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each string, the same on every machine."""
    contents = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, contents), np.uint64, len(strings))


def hash_shingles(
    hashes: np.ndarray, texts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the text of every run of ``width`` words. A text with fewer has one shorter run."""
    counts = np.bincount(texts)
    left = np.cumsum(counts)[texts] - np.arange(len(texts))
    combined = arrays.mix64(hashes)
    for step in range(1, width):
        longer = arrays.mix64(combined[:-step] + hashes[step:])
        np.copyto(combined[:-step], longer, where=left[:-step] > step)
    is_whole = (left >= width) | (left == counts[texts])
    return combined[is_whole], texts[is_whole]
