"""Tests that suffix-array deduplication matches a brute-force substring search."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strainscope.llm import arrays, queries, recurrence, sample_sort, suffix_array
from strainscope.llm import difference_cover as cover
from strainscope.llm.repeats import drop_repeated_text, remove_repeats
from strainscope.llm.tables import read_table
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def brute_force_remove_repeats(rows, min_length):
    """Remove repeated substrings and return (doc_id, n_bytes, n_removed, spans, kept) for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        content = (text or "").encode()
        removed_mask = bytearray(len(content))
        for start in range(len(content) - min_length + 1):
            if content[start : start + min_length] in seen:
                removed_mask[start : start + min_length] = b"\1" * min_length
            seen.add(content[start : start + min_length])
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(content, removed_mask) if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            len(content),
            sum(removed_mask),
            spans,
            retained_bytes,
        )
    return [results[row[:2]] for row in rows]


def collect_results(df):
    return [
        (r.doc_id, r.n_bytes, r.n_removed, [*map(tuple, r.spans)], r.kept)
        for r in df.collect()
    ]


@pytest.fixture
def many_small_parts(monkeypatch):
    monkeypatch.setattr(suffix_array, "BLOCK_BYTES", 1500)
    monkeypatch.setattr(sample_sort, "MAX_RANGE_KEYS", 1500)
    monkeypatch.setattr(recurrence, "MAX_BUCKET_ENTRIES", 1500)


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=3, max_size=3)))
def test_pack_unpack_round_trip(rows):
    matrix = np.array(rows, np.int64).reshape(-1, 3).T
    assert np.array_equal(arrays.unpack_matrix(arrays.pack(*matrix)), matrix)


@given(
    st.lists(st.sampled_from([0, 0, 0, 0, 1, 2**62]), max_size=200), st.integers(5, 30)
)
@settings(deadline=None)
def test_difference_cover_merge_sorts_suffixes(symbols, depth):
    def rank_windows(sequence, width):
        windows = [
            tuple(sequence[n : n + width]) for n in range(len(sequence) - width + 1)
        ]
        return np.array([*map(sorted(set(windows)).index, windows)], np.int64)

    reduced = rank_windows(symbols, 3)[cover.sample_positions(len(symbols))]
    positions = np.arange(len(symbols) - depth + 1)
    reduced_positions = cover.reduced_positions(positions, len(symbols))
    sample_ranks = rank_windows(reduced, cover.reduced_depth(depth))[reduced_positions]
    keys = cover.suffix_keys(
        np.array(symbols, np.int64), sample_ranks, positions, depth
    )
    assert np.array_equal(cover.merge_ranks(keys), rank_windows(symbols, depth))


@pytest.mark.parametrize("length", [12, 100, 130])
def test_matches_brute_force_across_blocks_and_ranges(spark, many_small_parts, length):
    rng = random.Random(length)
    shared_text = generate_text("shared", 400, "de")
    texts = [
        "a" * (length + 1),
        "b" * length,
        "c" * 80_000,
        "xyz" * 50,
        "é" * 99,
        shared_text[: length - 1],
    ]
    for n in range(60):
        start = rng.randrange(2000)
        bits = "".join(rng.choices("01", k=rng.randrange(300)))
        texts.append(
            generate_text(n, rng.randrange(30))
            + shared_text[start:][: rng.randrange(80, 300)]
            + bits
        )
    texts += [shared_text, shared_text, shared_text.replace("ä", "e", 9)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result_df = remove_repeats(create_documents_df(spark, rows), length)
    assert sort_rows(collect_results(result_df)) == sort_rows(
        brute_force_remove_repeats(rows, length)
    )


def test_handles_edge_cases_and_column_collisions(spark):
    rows = [
        *edge_case_rows(),
        (1000, generate_text("no id", 40)),
        (1001, generate_text("long", 60_000)[1000:]),
    ]
    result_df = remove_repeats(with_clashing_columns(create_documents_df(spark, rows)))
    assert sort_rows(collect_results(result_df)) == sort_rows(
        brute_force_remove_repeats(rows, 100)
    )
    assert result_df.select("row", "doc", "start").distinct().collect() == [
        ("mine",) * 3
    ]


def test_drop_repeated_text_respects_utf8_boundaries(spark):
    passage = generate_text("passage", 60)
    docs_df = create_documents_df(
        spark, enumerate([f"é{passage}ä", f"new ©{passage}ö end", passage, None, ""], 1)
    )
    result_df = drop_repeated_text(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    expected = [
        (1, f"é{passage}ä", len(passage) + 2),
        (2, "new  end", 8),
        (4, None, None),
        (5, "", 0),
    ]
    assert (
        sort_rows(result_df.select("doc_id", "text", "n_chars").collect()) == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = [tuple(row) for row in read_table(spark, sample_dir, "documents").collect()]
    expected = [
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest())
        for row in brute_force_remove_repeats(rows, 100)
    ]
    assert sort_rows(queries.repeats_removed(spark, sample_dir).collect()) == sort_rows(
        expected
    )


BOUNDARY_INTEGERS = st.sampled_from(
    [0, 1, 255, 256, 2**32, 2**40 + 1, 2**63 - 1, -1, -(2**63)]
)


@given(
    st.lists(
        st.tuples(BOUNDARY_INTEGERS, BOUNDARY_INTEGERS, BOUNDARY_INTEGERS), max_size=80
    )
)
@settings(deadline=None)
def test_lexicographic_argsort_is_stable_and_flags_distinct_keys(rows):
    order, is_new_key = arrays.lexicographic_argsort(
        np.array(rows, np.int64).reshape(-1, 3).T
    )
    assert order.tolist() == sorted(range(len(rows)), key=rows.__getitem__)
    assert [rows[index] for index in order[is_new_key]] == sorted(set(rows))


@given(st.lists(st.lists(st.tuples(BOUNDARY_INTEGERS, BOUNDARY_INTEGERS)), min_size=1))
@settings(deadline=None)
def test_unpack_runs_handles_mixed_integer_widths(tables):
    matrices = [np.array(rows, np.int64).reshape(-1, 2).T for rows in tables]
    runs = [
        run
        for matrix in matrices
        for run in arrays.pack_runs(matrix, [0, matrix.shape[1] // 2])
    ]
    unpacked, run_offsets = arrays.unpack_runs(runs)
    assert np.array_equal(unpacked, np.hstack(matrices))
    assert np.array_equal(
        run_offsets[::2], arrays.lengths_to_offsets([*map(len, tables)])[:-1]
    )


def test_duplicate_id_tie_break_is_independent_of_match_offsets(spark):
    first = generate_text("first", 60)
    second = generate_text("second", 60)
    result_df = remove_repeats(
        create_documents_df(
            spark, [(1, f"<{first}|{second}>"), (1, f"[{second}~{first}]")]
        )
    )
    assert sorted(row.n_removed for row in result_df.collect()) == [
        0,
        len(f"{first}{second}".encode()),
    ]
