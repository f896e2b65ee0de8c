"""Tests for CRF language identification: marginals, code-switching and held-out accuracy."""

import zlib
from itertools import product

import numpy as np
import pytest

from strainscope.llm import queries
from strainscope.llm.crf import LinearChainCRF
from strainscope.llm.language_id import fit_language_model, identify_languages
from strainscope.llm.tables import read_table
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80, lang), lang) for n in range(60) for lang in SYLLABLES
    ]
    return fit_language_model(
        with_clashing_columns(create_documents_df(spark, rows + edge_case_rows()))
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 2])
    crf = LinearChainCRF(np.empty(0), rng.normal(size=(3, 3)))
    potentials = rng.random((11, 3), np.float32)
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for positions in filter(len, np.split(np.arange(11), np.cumsum(lengths))):
        paths = np.array(list(product(range(3), repeat=len(positions))))
        transition_scores = crf.transitions[paths[:, :-1], paths[:, 1:]]
        weights = potentials[positions, paths].prod(axis=1) * np.exp(
            transition_scores.sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = crf.forward_backward(potentials, lengths)
    assert np.allclose(actual[0], marginals, atol=1e-5) and np.allclose(
        actual[1], transition_counts, atol=1e-5
    )


def test_spans_split_at_language_boundaries(spark, model):
    text = " ".join(
        generate_text("unseen", n, lang)
        for lang, n in [("de", 12), ("es", 30), ("en", 8)]
    )
    prediction = identify_languages(
        create_documents_df(spark, [(1, text)]), model
    ).first()
    assert [tuple(span) for span in prediction.spans] == [
        (0, 12, "de"),
        (12, 30, "es"),
        (42, 8, "en"),
    ]
    assert (prediction.lang_pred, prediction.score) == (
        "es",
        pytest.approx(0.6, abs=0.02),
    )
    assert (model.chain.transitions.argmax(axis=1) == np.arange(3)).all()


def test_handles_edge_cases_and_column_collisions(spark, model):
    rows = [*edge_case_rows(), (1, "12 + 3 = 15 😀"), (2, "漢字"), (3, "sch" * 50_000)]
    predictions = identify_languages(
        with_clashing_columns(create_documents_df(spark, rows)), model
    ).collect()
    assert len(predictions) == len(rows) and {row.row for row in predictions} == {
        "mine"
    }
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])
    long_doc = next(row for row in predictions if row.doc_id == 905)
    assert (
        long_doc.lang_pred == "en"
        and sum(span.n_words for span in long_doc.spans) == 60_000
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = fit_language_model(create_documents_df(spark, []))
    assert (
        identify_languages(create_documents_df(spark, []), empty_model).collect() == []
    )
    assert (
        identify_languages(create_documents_df(spark, [(1, "words")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )


def test_query_is_accurate_without_label_leakage(spark, sample_dir, folder_of):
    rows = [
        tuple(row[:3]) for row in read_table(spark, sample_dir, "documents").collect()
    ]
    held_out_labels = {
        doc_id: lang
        for doc_id, _, lang in rows
        if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    masked_df = create_documents_df(
        spark,
        [
            (n, text, "hidden" if n in held_out_labels else lang)
            for n, text, lang in rows
        ],
    )
    predictions = queries.document_languages(
        spark, folder_of(documents=masked_df)
    ).collect()
    assert len(predictions) == len(rows) and {
        row.doc_id for row in predictions if row.held_out
    } == set(held_out_labels)
    assert (
        np.mean(
            [
                row.lang_pred == held_out_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )
    assert "hidden" not in {row.lang_pred for row in predictions}
