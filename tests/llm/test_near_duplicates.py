"""Tests that the Jaccard similarity join finds the same connected components as an all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strainscope.llm import queries, set_join
from strainscope.llm.divide_skip import InvertedIndex, merge_skip
from strainscope.llm.near_duplicates import drop_near_duplicates, label_near_duplicates
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    run_sql,
    with_clashing_columns,
    generate_words,
)

SETS = st.lists(
    st.sets(st.integers(0, 15), min_size=1).map(sorted), min_size=1, max_size=12
)


def build_shingle_set(text, width):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_components(rows, width, threshold):
    shingle_sets, components = [build_shingle_set(row[1], width) for row in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and len(shingle_sets[a] & shingle_sets[b]) >= Fraction(
            str(threshold)
        ) * len(shingle_sets[a] | shingle_sets[b]):
            components = [
                components[a] if component == components[b] else component
                for component in components
            ]
    doc_components = [
        (row[0], component)
        for row, component in zip(rows, components)
        if row[0] is not None
    ]
    member_ids = [
        [
            doc_id
            for doc_id, doc_component in doc_components
            if doc_component == component
        ]
        for component in components
    ]
    return [
        (row[0], len(shingles), min(members, default=None))
        for row, shingles, members in zip(rows, shingle_sets, member_ids)
    ]


def extract_component_labels(rows):
    return sort_rows((row.doc_id, row.n_shingles, row.component_id) for row in rows)


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice("abc")
    return words


@given(SETS, st.integers(1, 6))
def test_merge_skip_counts_ids_meeting_occurrence_threshold(posting_lists, threshold):
    postings = [member for members in posting_lists for member in members]
    actual = merge_skip(
        postings, np.cumsum([0, *map(len, posting_lists)]).tolist(), threshold
    )
    assert dict(actual) == {
        member: n for member, n in Counter(postings).items() if n >= threshold
    }


@given(SETS, st.sets(st.integers(0, 20), min_size=1), st.integers(1, 8))
@settings(deadline=None)
def test_divide_skip_finds_all_sets_meeting_overlap_threshold(sets, query, threshold):
    index = InvertedIndex(np.concatenate(sets), np.array([*map(len, sets)]))
    matches = index.search(np.array([*query]), threshold, np.arange(len(sets)) != 1)
    overlaps = {
        n: len(query.intersection(members)) for n, members in enumerate(sets) if n != 1
    }
    assert dict(zip(*matches)) == {
        n: overlap for n, overlap in overlaps.items() if overlap >= threshold
    }


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (2, 0.6)])
def test_finds_large_sparse_and_chained_components_across_tiles(
    spark, monkeypatch, width, threshold
):
    monkeypatch.setattr(set_join, "TILE_WEIGHT", 600)
    rng = random.Random(width)
    edit_chain = [generate_words("chain", 90)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, rng))
    texts = edit_chain + [
        apply_random_edits(
            generate_words(n % 2, 70), rng.randrange(60 // width**2), rng
        )
        for n in range(200)
    ]
    texts += [
        generate_words("frame", 60)
        + generate_words(n, rng.randrange(90 // width**2 + 6))
        for n in range(80)
    ]
    texts += [rng.choices("xyz", k=rng.randrange(12)) for _ in range(60)]
    rows = list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))
    labelled_rows = label_near_duplicates(
        create_documents_df(spark, rows), width, threshold
    ).collect()
    assert extract_component_labels(labelled_rows) == sort_rows(
        brute_force_components(rows, width, threshold)
    )


def test_handles_edge_cases_threshold_boundary_and_column_collisions(spark):
    numbered_words = [f"w{n}" for n in range(14)]
    short_texts = ["É a", "é A", "É\x0bA\n", "É\u00a0a"]
    boundary_texts = [
        " ".join(words)
        for words in (numbered_words, numbered_words[:12], numbered_words[3:])
    ]
    rows = [
        *enumerate(short_texts + boundary_texts, 1),
        *edge_case_rows(),
        (1000, generate_text("no id", 40).upper()),
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    labelled_rows = label_near_duplicates(docs_df).collect()
    assert extract_component_labels(labelled_rows) == sort_rows(
        brute_force_components(rows, 5, 0.8)
    )
    assert {(row.doc, row.size, row.digest) for row in labelled_rows} == {("mine",) * 3}
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    dropped_counts = Counter(row[0] for row in rows) - Counter(
        row.doc_id for row in deduplicated_df.collect()
    )
    assert dropped_counts == {903: 1, None: 1, 3: 1, 6: 1}


def test_empty_input_returns_no_rows(spark):
    assert label_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_query_matches_sql(spark, sample_dir):
    expected = run_sql(queries.NEAR_DUPLICATE_COMPONENTS_SQL, sample_dir, "documents")
    assert sort_rows(
        queries.near_duplicate_components(spark, sample_dir).collect()
    ) == sort_rows(expected)
