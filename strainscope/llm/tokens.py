"""Tokenize full texts using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import string
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from strainscope.llm import arrays
from strainscope.llm.session import ship_code

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Maximum words cached per Python worker, and uncached words encoded per tokenizer call.
MAX_REMEMBERED = 500_000
_WORDS_PER_CALL = 500
_MAX_WORD_BYTES = 32

# Bytes of text per encode call. Every call rehashes the cached words.
ENCODE_BYTES = 4 << 20

_CLAUSE_MARKS = ",.;:?!"
_IS_CLAUSE_MARK = np.isin(np.arange(256), list(_CLAUSE_MARKS.encode()))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))

# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a vocabulary file, defaulting to the byte-level vocabulary in ``TOKENIZER_DIR``."""
    ship_code(spark)
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "name a tokenizer file, or set TOKENIZER_DIR to the folder that holds it"
        )
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


def _can_encode_by_word(config: dict) -> bool:
    """Return whether texts can be split at ``_find_word_boundaries`` without breaking a token."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    separators = set(" \n" + _CLAUSE_MARKS)
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or separators & set(token["content"])
            for token in config["added_tokens"]
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return byte offsets between a word and trailing whitespace or punctuation, and after single newlines."""
    positions = np.flatnonzero(data[2:-1] < ord("A")) + 2
    before_prev, prev, current, following = (
        data[positions + shift] for shift in (-2, -1, 0, 1)
    )
    follows_word = (prev > ord(" ")) & (
        (prev < 0x80) | ~np.isin(before_prev, _WIDE_SPACE_BYTES)
    )
    is_line_break = follows_word & (current == ord("\n"))
    ends_word = (
        is_line_break
        | follows_word & (current == ord(" "))
        | _IS_LETTER[prev] & _IS_CLAUSE_MARK[current]
    )
    return np.concatenate(
        [positions[ends_word], positions[is_line_break & _IS_LETTER[following]] + 1]
    )


class CachingEncoder:
    """Tokenizer wrapper that caches the token ids of frequent words without changing the output."""

    def __init__(self, definition: str) -> None:
        self._by_word = _can_encode_by_word(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))
        self._uses = np.empty(0, np.int64)

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache the new entries in ``words``, which must start with the cached words."""
        id_chunks = [self._ids]
        for start in range(len(self._words), len(words), _WORDS_PER_CALL):
            new_words = words[start : start + _WORDS_PER_CALL].to_numpy(False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                new_words, add_special_tokens=False
            )
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        self._words, self._ids = words, pa.concat_arrays(id_chunks)

    def _count_uses(self, word_indices: np.ndarray) -> None:
        """Update usage counts and evict the least frequently used words when the cache is full."""
        counts = np.bincount(word_indices, minlength=len(self._words))
        counts[: len(self._uses)] += self._uses
        self._uses = counts
        if (
            len(counts) > MAX_REMEMBERED
            or self._words.nbytes > 2 * _MAX_WORD_BYTES * MAX_REMEMBERED
        ):
            short_idx = np.flatnonzero(
                np.diff(arrays.get_text_buffers(self._words)[1]) <= _MAX_WORD_BYTES
            )
            keep_idx = short_idx[
                np.argsort(-counts[short_idx], kind="stable")[: 2 * MAX_REMEMBERED // 3]
            ]
            self._words, self._ids, self._uses = (
                self._words.take(keep_idx),
                self._ids.take(keep_idx),
                counts[keep_idx],
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without special tokens, and the offsets delimiting each text."""
        data, offsets = arrays.get_text_buffers(texts)
        splits = (
            np.sort(np.concatenate([offsets, _find_word_boundaries(data)]))
            if self._by_word
            else offsets
        )
        words = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
        )
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()[
            len(self._words) :
        ]
        self._learn(dict_encoded.dictionary)
        ids = self._ids.take(dict_encoded.indices)
        self._count_uses(dict_encoded.indices.to_numpy())
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(splits, offsets)],
        )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> CachingEncoder:
    """Return the Python worker's shared encoder. Parallelism defaults to off because a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition)


def token_count(text: Column, tokenizer: Broadcast) -> Column:
    """Return the number of tokens in the full text, or 0 if it is null."""

    @arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for text_slice in arrays.iter_text_slices(texts, ENCODE_BYTES):
            counts[text_slice] = np.diff(
                worker_encoder(tokenizer.value).encode(texts[text_slice])[1]
            )
        return pa.array(counts)

    return count_tokens(text)
