"""Pack documents into training sequences using harmonic bin packing (Lee and Lee, 1985).

A piece of length l has size class k = capacity // l, so that 1/(k+1) < l/capacity <= 1/k. A sequence
of class k holds any k pieces of that class. This needs no search and only one open sequence per
class, so workers can pack their own documents without coordination.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    crc32,
    inline,
    lit,
    pmod,
    row_number,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from strainscope.llm import arrays
from strainscope.llm.rows import alias_columns, text_or_empty
from strainscope.llm.tokens import (
    ENCODE_BYTES,
    CachingEncoder,
    broadcast_tokenizer,
    worker_encoder,
)
from strainscope.runtime import get_target_parallelism

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_FIELDS = ("doc_id", "copy", "doc_tokens", "start", "length", "offset")
_SEQUENCES_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "size_class": pa.int32(),
        "n_tokens": pa.int32(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
    }
)
_TOKENS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    ``slack`` is the fraction of a full sequence that may be left unused: a piece that would waste more
    is split to fit the next size class exactly. At 1, only documents longer than the capacity are split.
    A *lane* is a hash bucket of about ``docs_per_lane`` documents that one worker packs independently.
    """

    capacity: int = 2048
    end_id: int = 1
    slack: float = 1 / 32
    docs_per_lane: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.docs_per_lane < 1 or not 0 <= self.slack <= 1:
            raise ValueError(
                "capacity and docs_per_lane must be positive, and slack between 0 and 1"
            )


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    lane: int
    doc_id: int | None
    copy: int
    doc_tokens: int
    start: int
    length: int
    ids: bytes


def piece_lengths(n_tokens: int, config: PackingConfig) -> Iterator[int]:
    """Yield the lengths to split a document into, so each piece fits its size class within the slack."""
    capacity = config.capacity
    while n_tokens:
        length = min(n_tokens, capacity)
        while capacity % length > config.slack * capacity:
            length = capacity // (capacity // length + 1)
        yield length
        n_tokens -= length


def pack_harmonic_bins(
    pieces: Iterable[Piece], capacity: int
) -> Iterator[tuple[int | None, list[Piece]]]:
    """Yield (size_class, pieces) per sequence. Bins left open are repacked first-fit and have no size class."""
    open_bins = defaultdict(list)
    for piece in pieces:
        size_class = capacity // piece.length
        open_bins[size_class].append(piece)
        if len(open_bins[size_class]) == size_class:
            yield size_class, open_bins.pop(size_class)
    merged_bins, free_space = [], []
    for size_class in sorted(open_bins):
        for piece in open_bins[size_class]:
            bin_index = next(
                (i for i, free in enumerate(free_space) if free >= piece.length),
                len(free_space),
            )
            if bin_index == len(free_space):
                merged_bins.append([])
                free_space.append(capacity)
            merged_bins[bin_index].append(piece)
            free_space[bin_index] -= piece.length
    yield from ((None, bin_pieces) for bin_pieces in merged_bins)


def _iter_pieces(
    batches: Iterable[pa.RecordBatch], encoder: CachingEncoder, config: PackingConfig
) -> Iterator[Piece]:
    for batch in batches:
        for chunk in arrays.iter_text_slices(batch["text"], ENCODE_BYTES):
            token_ids, offsets = encoder.encode(batch["text"][chunk])
            token_ids = np.insert(token_ids, offsets[1:], config.end_id).astype(
                TOKEN_ID_DTYPE
            )
            tokenized_docs = np.split(
                token_ids, offsets[1:-1] + np.arange(1, len(offsets) - 1)
            )
            keys = zip(
                *(batch[name][chunk].to_pylist() for name in ("lane", "doc_id", "copy"))
            )
            for key, tokens in zip(keys, tokenized_docs):
                start = 0
                for length in piece_lengths(len(tokens), config):
                    yield Piece(
                        *key,
                        len(tokens),
                        start,
                        length,
                        tokens[start : start + length].tobytes(),
                    )
                    start += length


def _iter_sequences(pieces: Iterable[Piece], capacity: int) -> Iterator[tuple]:
    for lane, lane_pieces in groupby(pieces, attrgetter("lane")):
        for bin_index, (size_class, bin_pieces) in enumerate(
            pack_harmonic_bins(lane_pieces, capacity)
        ):
            *offsets, n_tokens = accumulate(
                (piece.length for piece in bin_pieces), initial=0
            )
            piece_records = [
                piece._asdict() | {"offset": offset}
                for piece, offset in zip(bin_pieces, offsets)
            ]
            yield lane << 32 | bin_index, size_class, n_tokens, b"".join(
                p.ids for p in bin_pieces
            ), piece_records


def pack_documents(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize whole documents (doc_id, text), append ``end_id`` to each and pack them into sequences.

    Returns one row per sequence: ``sequence_id`` (unique, not consecutive), ``size_class``, ``n_tokens``,
    ``token_ids`` (little-endian unsigned 32-bit, unpadded) and ``pieces``, each with its ``doc_id``,
    ``copy``, ``doc_tokens``, ``start`` in the document, ``length`` and ``offset`` in the sequence.

    The text is shuffled once and tokenized once. Lane assignment depends only on the rows and the
    seed, so the output is deterministic across clusters and retries.

    A null or empty text produces only the end token, and a long one spans as many sequences as needed.
    Every row is treated as a document, even with a null or duplicate id. Rows with the same id and
    text are numbered by ``copy`` from 0 and packed separately. Other columns are ignored. Empty input
    gives an empty result.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    n_lanes = max(1, -(-docs.count() // config.docs_per_lane))
    doc_id = col("doc_id").cast("long")
    doc_hash = xxhash64(lit(config.seed), doc_id, text_or_empty())
    partitioned_docs = (
        docs.select(*alias_columns(doc_id=doc_id, text=text_or_empty(), draw=doc_hash))
        .withColumn("lane", pmod("draw", lit(n_lanes)))
        .repartition(get_target_parallelism(spark), "lane")
        .withColumn(
            "copy",
            row_number().over(Window.partitionBy("lane", "draw").orderBy("doc_id")) - 1,
        )
        .sortWithinPartitions("lane", "copy", "draw")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _iter_sequences(
            _iter_pieces(batches, worker_encoder(tokenizer.value), config),
            config.capacity,
        )
        while rows := list(islice(sequences, 1 + _TOKENS_PER_BATCH // config.capacity)):
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_SEQUENCES_SCHEMA))
            )

    return partitioned_docs.mapInArrow(
        pack_partition, from_arrow_schema(_SEQUENCES_SCHEMA)
    )


def build_piece_manifest(sequences: DataFrame) -> DataFrame:
    """Return one row per piece with its source span, sequence position and the CRC-32 of its stored token ids."""
    itemsize = TOKEN_ID_DTYPE.itemsize
    pieces_with_crc = transform(
        "pieces",
        lambda piece: piece.withField(
            "ids_crc32",
            crc32(
                substring(
                    "token_ids", itemsize * piece.offset + 1, itemsize * piece.length
                )
            ),
        ),
    )
    return sequences.select(
        "sequence_id", "size_class", inline(pieces_with_crc)
    ).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
        "copy",
    )
