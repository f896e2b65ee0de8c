"""Exact substring deduplication across a corpus (based on Lee et al., 2022).

A byte is removed if it is covered by a substring of length ``min_bytes`` that also starts earlier,
either in a document with a smaller id or in the same document. Substrings never cross document
boundaries and are matched against the original input, not the deduplicated output.

Duplicates are found with a suffix array. Two steps reduce its input: winnowing filters out text
that provably contains no duplicate, and only the first of any byte-identical passages is sorted.
"""

from collections.abc import Iterable
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    inline,
    length,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from strainscope.llm.rows import (
    nest_columns,
    document_key,
    alias_columns,
    text_or_empty,
    unnest_columns,
)
from strainscope.llm.session import workspace
from strainscope.llm.suffix_array import MIN_DEPTH, find_repeated_spans
from strainscope.llm.winnowing import LOCATION_COLUMNS, find_candidate_passages
from strainscope.runtime import materialize

# Anchor length as a fraction of min_bytes: a cheap pass over the corpus, then a selective one over the candidates.
_COARSE_ANCHOR_RATIO = 0.6
_FINE_ANCHOR_RATIO = 0.9

_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "n_bytes": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


def _deduplicate_candidate_passages(
    texts: DataFrame, min_bytes: int, anchor_ratio: float
) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct candidate passage, and the spans of its duplicates."""
    with workspace(texts.sparkSession) as checkpoint:
        passages = materialize(
            find_candidate_passages(texts, min_bytes, int(anchor_ratio * min_bytes))
        )
        earliest = F.min(struct(*LOCATION_COLUMNS, "signature")).alias("place")
        deduped = checkpoint(
            passages.groupBy("content").agg(earliest).select("place.*", "content")
        )
        spans = passages.select(
            *LOCATION_COLUMNS, (col("start") + length("content")).alias("end")
        )
        return deduped, checkpoint(
            spans.join(
                deduped.select(LOCATION_COLUMNS), LOCATION_COLUMNS, "left_anti"
            ).distinct()
        )


def _find_duplicate_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return (doc, variant, spans) for documents with bytes to remove. Spans are sorted but may overlap."""
    if min_bytes < MIN_DEPTH:
        raise ValueError(f"min_bytes must be at least {MIN_DEPTH}")
    columns = alias_columns(
        **document_key(), start=lit(0).cast("long"), content=col("text").cast("binary")
    )
    with workspace(docs.sparkSession) as checkpoint:
        coarse_df, coarse_spans = _deduplicate_candidate_passages(
            docs.select(*columns), min_bytes, _COARSE_ANCHOR_RATIO
        )
        fine_df, fine_spans = _deduplicate_candidate_passages(
            coarse_df, min_bytes, _FINE_ANCHOR_RATIO
        )
        spans = (
            find_repeated_spans(fine_df, min_bytes)
            .union(coarse_spans)
            .union(fine_spans)
        )
        sorted_spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
        return checkpoint(spans.groupBy("doc", "variant").agg(sorted_spans))


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    @arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = []
        span_counts = span_lists.value_lengths().fill_null(0).to_numpy().tolist()
        span_iter = zip(
            *(offsets.to_numpy().tolist() for offsets in span_lists.flatten().flatten())
        )
        for content, n_spans in zip(texts.cast(pa.binary()), span_counts):
            content, removed_spans = content.as_py(), _merge_spans(
                islice(span_iter, n_spans)
            )
            offsets = [
                0,
                *(offset for span in removed_spans for offset in span),
                len(content),
            ]
            parts = [
                content[start:end] for start, end in zip(offsets[::2], offsets[1::2])
            ]
            if whole_characters and removed_spans:
                parts = [part.decode(errors="ignore").encode() for part in parts]
            remaining = b"".join(parts)
            results.append(
                (len(content), len(content) - len(remaining), removed_spans, remaining)
            )
        return pa.array(results, _REMOVAL_RESULT_TYPE)

    return remove_spans_udf(text, spans)


def _add_removal_columns(
    docs: DataFrame, min_bytes: int, whole_characters: bool
) -> DataFrame:
    joined = nest_columns(docs, **document_key()).join(
        _find_duplicate_spans(docs, min_bytes), ["doc", "variant"], "left"
    )
    removal_result = _remove_spans(
        text_or_empty("row.text"), col("spans"), whole_characters
    )
    return joined.select("row", removal_result.alias("cut")).select("row", "cut.*")


def remove_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``spans`` and ``kept`` to documents (doc_id, text).

    ``spans`` holds the maximal byte ranges (start, end) removed from the UTF-8 text, and ``kept`` is
    the concatenation of the remaining bytes.

    Null text is treated as empty, text shorter than ``min_bytes`` is unchanged, and long text is
    searched in full. Null ids sort last, and different texts with the same id are ordered by hash.
    Rows with the same id and text count as one document and get the same result. Other columns pass
    through unless a result column overwrites them. Empty input produces empty output.
    """
    return unnest_columns(
        _add_removal_columns(docs, min_bytes, whole_characters=False),
        *_REMOVAL_RESULT_TYPE.names,
    )


def drop_repeated_text(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove the duplicate spans found by ``remove_repeats`` from ``text``, keeping the input columns.

    A character split by a span boundary is removed entirely, and ``n_chars`` is updated if present.
    Documents whose text is fully removed are dropped; those with null or empty input text are unchanged.
    """
    removal_df = _add_removal_columns(docs, min_bytes, whole_characters=True)
    is_unchanged = col("n_removed") == 0
    text = col("kept").cast("string")
    updated_row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    # Drop rows with a generator, since a filter could make Spark evaluate the UDF twice per text.
    output_rows = when(is_unchanged, array("row")).when(
        length("kept") > 0, array(updated_row)
    )
    return removal_df.select(inline(output_rows))
