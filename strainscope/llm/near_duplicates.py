"""Detect near-duplicate documents by the Jaccard similarity of their word shingles.

Text is split on ASCII whitespace, and ASCII letters are lowercased. A document's shingle set holds
its distinct n-grams of ``width`` words, or a single shingle of all its words if it has fewer. Two
documents match when their Jaccard similarity is at least the threshold. Comparing shingles by 64-bit
hash is the only approximation; no matching pair is missed.

Most documents have no near duplicate, and a fixed fraction of the hashes is enough to rule them out.
The remaining sets are deduplicated and passed to the similarity join.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    monotonically_increasing_id,
    row_number,
    struct,
)
from xxhash import xxh3_128_digest

from strainscope.llm import arrays
from strainscope.llm.recurrence import DuplicateHashDetector
from strainscope.llm.rows import (
    nest_columns,
    document_key,
    alias_columns,
    unnest_columns,
)
from strainscope.llm.session import workspace
from strainscope.llm.set_join import find_similar_groups
from strainscope.llm.words import hash_strings, hash_shingles, split_words
from strainscope.runtime import materialize

_KEY_COLUMNS = ["doc", "variant"]
_SETS_SCHEMA = "doc long, variant long, doc_id long, size long, digest binary, elements array<long>"

# Fraction of hashes to sample, as a multiple of the unshared fraction a match allows (1 - threshold).
_PROBE_FACTOR = 1.75
_BYTES_PER_WORD = 6


def _iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    for chunk in arrays.iter_text_slices(texts):
        words = split_words(pc.ascii_lower(texts[chunk]))
        hashes, text_indices = hash_shingles(
            hash_strings(words.vocabulary)[words.codes], words.texts, width
        )
        for shingles in np.split(
            hashes,
            np.searchsorted(text_indices, np.arange(1, chunk.stop - chunk.start)),
        ):
            shingles.sort()
            yield shingles[arrays.flag_changes(shingles)]


class _UniqueShingleCounter(DuplicateHashDetector):
    """Counts the shingles unique to each document, within a fixed fraction of the hash space."""

    schema = "doc long, variant long, n_unshared long"

    def __init__(self, width: int, threshold: Fraction) -> None:
        sample_fraction = min(1, _PROBE_FACTOR * (1 - threshold))
        self.width = width
        self.limit = min(int(sample_fraction * 2**64), 2**64 - 1)
        self.entries_per_byte = sample_fraction / _BYTES_PER_WORD

    def draw(self, texts: pa.RecordBatch) -> np.ndarray:
        sampled = [
            shingles[shingles <= self.limit]
            for shingles in _iter_shingle_sets(texts["text"], self.width)
        ]
        hashes = (np.concatenate(sampled) >> 8).view(np.int64)
        rows = arrays.lengths_to_run_ids([*map(len, sampled)])
        return np.array(
            [
                hashes,
                0 * hashes,
                *(arrays.numbers(texts, name)[rows] for name in _KEY_COLUMNS),
            ]
        )

    def report(self, entries: np.ndarray) -> np.ndarray:
        doc, variant = entries[2:, entries[1] == 0]
        starts = np.flatnonzero(arrays.flag_changes(doc, variant))
        return np.array(
            [doc[starts], variant[starts], np.diff(starts, append=len(doc))]
        )

    def summarize(self, reports: np.ndarray) -> pa.Table:
        by_document = pa.table([*reports], [*_KEY_COLUMNS, "n"]).group_by(
            _KEY_COLUMNS, use_threads=False
        )
        return by_document.aggregate([("n", "sum")]).rename_columns(
            {"n_sum": "n_unshared"}
        )


def _build_set_batches(
    width: int, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's shingle count, plus its set unless too many unique shingles rule out a match."""
    for batch in batches:
        shingle_sets = list(_iter_shingle_sets(batch["text"], width))
        sizes = np.array([*map(len, shingle_sets)], np.int64)
        max_overlap = sizes - batch["n_unshared"].fill_null(0).to_numpy()
        is_candidate = (sizes > 0) & (
            max_overlap * threshold.denominator >= sizes * threshold.numerator
        )
        digests = pa.array(
            [xxh3_128_digest(shingles) for shingles in shingle_sets],
            pa.binary(),
            mask=~is_candidate,
        )
        hashes = np.concatenate(shingle_sets).view(np.int64)
        elements = arrays.to_list_array(
            hashes[np.repeat(is_candidate, sizes)], sizes * is_candidate
        )
        id_columns = {name: batch[name] for name in (*_KEY_COLUMNS, "doc_id")}
        yield pa.record_batch(
            {**id_columns, "size": sizes, "digest": digests, "elements": elements}
        )


def _build_candidate_sets(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each document's key, id and set size, plus the set's digest and elements for match candidates."""
    texts = docs.select(
        *alias_columns(**document_key()), col("doc_id").cast("long"), "text"
    )
    unique_counts = materialize(
        _UniqueShingleCounter(width, threshold).run(texts.drop("doc_id"), "text")
    )
    return texts.join(unique_counts, _KEY_COLUMNS, "left").mapInArrow(
        partial(_build_set_batches, width, threshold), _SETS_SCHEMA
    )


def _find_canonical_documents(
    shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return (digest, first), mapping each distinct set to the lowest-keyed document in its connected component."""
    min_doc = F.min(struct(*_KEY_COLUMNS, "doc_id"))
    aggregations = alias_columns(
        first=min_doc, size=first("size"), elements=first("elements")
    )
    distinct_sets = (
        shingle_sets.filter("digest IS NOT NULL").groupBy("digest").agg(*aggregations)
    )
    nodes = materialize(distinct_sets.withColumn("node", monotonically_increasing_id()))
    labelled = nodes.join(find_similar_groups(nodes, threshold), "node", "left")
    components = materialize(
        labelled.select("digest", "first", coalesce("leader", "node").alias("leader"))
    )
    canonical_docs = materialize(
        components.groupBy("leader").agg(F.min("first").alias("first"))
    )
    return components.drop("first").join(canonical_docs, "leader").drop("leader")


def _find_duplicate_groups(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return (doc, variant, n_shingles, first), where ``first`` is the group's canonical document, if any."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator()
    with workspace(docs.sparkSession) as persist:
        shingle_sets = materialize(_build_candidate_sets(docs, width, exact_threshold))
        canonical_docs = materialize(
            _find_canonical_documents(shingle_sets, exact_threshold)
        )

        sizes = shingle_sets.select(
            *_KEY_COLUMNS, col("size").alias("n_shingles"), "digest"
        )
        labelled = sizes.join(canonical_docs, "digest").unionByName(
            sizes.filter("digest IS NULL"), True
        )
        return persist(labelled.drop("digest").distinct())


def label_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the connected component's smallest id, to (doc_id, text) rows.

    A text that is null or has no words has an empty shingle set and matches nothing. Long texts are
    not truncated, and the threshold is inclusive. Each row is compared by its own text, even when ids
    are duplicated. ``component_id`` is null only if every id in the component is null. Other columns
    are preserved unless an output column has the same name. Empty input gives an empty result.
    """
    labelled = nest_columns(docs, **document_key()).join(
        _find_duplicate_groups(docs, width, threshold), _KEY_COLUMNS
    )
    component_id = coalesce("first.doc_id", col("row.doc_id").cast("long"))
    return unnest_columns(
        labelled.withColumn("component_id", component_id), "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``label_near_duplicates`` component.

    Null ids sort last, ties are broken by a hash of the text, and identical rows are deduplicated.
    Rows without words are never treated as duplicates, so they are all kept.
    """
    labelled = nest_columns(docs, **document_key()).join(
        _find_duplicate_groups(docs, width, threshold), _KEY_COLUMNS
    )
    canonical = labelled.filter(
        "first IS NULL OR (first.doc = doc AND first.variant = variant)"
    )
    numbered = canonical.withColumn(
        "copy",
        row_number().over(Window.partitionBy(_KEY_COLUMNS).orderBy(_KEY_COLUMNS)),
    )
    return unnest_columns(numbered.filter("copy = 1 OR n_shingles = 0"))
