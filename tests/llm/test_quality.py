"""Tests for the ordinal regression quality model: parameter recovery and scoring of unseen documents."""

import numpy as np
import pytest

from strainscope.llm import quality, queries
from strainscope.llm.quality import SparseFeatures, QualityConfig
from strainscope.llm.tables import CLEAN, JUNK, TOXIC, labels_to_ratings, read_table
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

RATINGS_SCHEMA = "doc_id long, grade int"


def generate_graded_text(seed, grade):
    # Synthetic data: junk text is deliberately corrupted, and "grr" is a placeholder for a toxic term.
    text = generate_text(seed, 20 + seed % 50)
    return {JUNK: text.upper().replace(" ", "!! "), TOXIC: f"{text} grr", CLEAN: text}[
        grade
    ]


def test_fit_recovers_weights_and_thresholds_from_simulated_ratings():
    rng = np.random.default_rng(0)
    weights = [1.5, -2.0, 0.0]
    thresholds = [-1.0, 0.5, 2.5]
    values = rng.normal(0.5, size=(8000, 3))
    grades = np.searchsorted(thresholds, values @ weights + rng.logistic(size=8000))
    features = SparseFeatures(
        np.repeat(np.arange(8000), 3), np.tile([10, 20, 30], 8000), values.ravel()
    )
    model = quality.fit_cumulative_link(
        features, grades, QualityConfig(n_grades=4, sparsity=0)
    )
    assert model.weights == pytest.approx(weights, abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)


def test_handles_edge_case_rows_and_ratings(spark):
    rows = [(n, generate_graded_text(n, n % 3)) for n in range(330)] + edge_case_rows()
    edge_case_ratings = [
        (0, 2),
        (1, None),
        (None, 1),
        (2, 7),
        (900, 2),
        (903, 2),
        (999, 0),
    ]
    ratings_df = spark.createDataFrame(
        [(n, n % 3) for n in range(300)] + edge_case_ratings, RATINGS_SCHEMA
    )
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    model = quality.fit_quality_model(
        docs_df, ratings_df, QualityConfig(max_examples=200)
    )
    scored_rows = quality.score_quality(docs_df, model).collect()
    rows_by_id = {row.doc_id: row for row in scored_rows}
    assert [round(rows_by_id[n].expected_grade) for n in range(300, 330)] == [
        JUNK,
        TOXIC,
        CLEAN,
    ] * 10
    assert [rows_by_id[n][-3:] for n in (900, 901, 902)] == [(0, 0, False)] * 3
    assert (
        len(scored_rows) == len(rows)
        and len({row[-3:] for row in scored_rows if row.doc_id == 903}) == 1
    )
    accepted_rows = sort_rows(row[:-3] for row in scored_rows if row.accepted)
    assert sort_rows(quality.filter_accepted(docs_df, model).collect()) == accepted_rows
    non_junk_ids = {
        row.doc_id
        for row in quality.filter_accepted(docs_df, model, min_grade=TOXIC).collect()
    }
    assert [n in non_junk_ids for n in (300, 301, 302)] == [False, True, True]


def test_unseen_variants_of_toxic_stem_are_weighted_by_relative_frequency(spark):
    # Synthetic data: "grumbl" is a placeholder for a toxic stem, with a different suffix in each text.
    def generate_toxic_text(seed, n_words):
        return f"{generate_text(seed, n_words)} grumbl{generate_text(seed, 6).replace(' ', '')}"

    train_rows = [
        (n, generate_toxic_text(n, 30) if n % 2 else generate_text(n, 31))
        for n in range(300)
    ]
    ratings_df = spark.createDataFrame(
        [(n, TOXIC if n % 2 else CLEAN) for n in range(300)], RATINGS_SCHEMA
    )
    model = quality.fit_quality_model(
        create_documents_df(spark, train_rows), ratings_df
    )
    unseen_df = create_documents_df(
        spark,
        [
            (1, generate_toxic_text(400, 30)),
            (2, generate_text(401, 31)),
            (3, generate_toxic_text(402, 3000)),
        ],
    )
    assert {
        row.doc_id for row in quality.filter_accepted(unseen_df, model).collect()
    } == {2, 3}


def test_accepts_all_non_blank_documents_without_ratings(spark):
    model = quality.fit_quality_model(
        create_documents_df(spark, []), spark.createDataFrame([], RATINGS_SCHEMA)
    )
    assert quality.score_quality(create_documents_df(spark, []), model).collect() == []
    accepted_df = quality.filter_accepted(
        create_documents_df(spark, [(1, "a"), (2, " ")]), model
    )
    assert [row.doc_id for row in accepted_df.collect()] == [1]


def test_held_out_scores_increase_with_true_grade(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    ratings_df = labels_to_ratings(read_table(spark, sample_dir, "labels"))
    model = quality.fit_quality_model(docs_df, ratings_df.where("doc_id % 3 > 0"))
    scored_pdf = quality.score_quality(
        docs_df.join(ratings_df.where("doc_id % 3 = 0"), "doc_id"), model
    ).toPandas()
    means = scored_pdf.groupby("grade")[["expected_grade", "accepted"]].mean()
    assert means.expected_grade.is_monotonic_increasing
    assert means.accepted[CLEAN] > 0.95 and means.accepted[JUNK] < 0.1


def test_query_scores_every_document(spark, sample_dir):
    scored_rows = queries.graded_documents(spark, sample_dir).collect()
    assert len(scored_rows) == read_table(spark, sample_dir, "documents").count()
    assert all(
        0 <= 2 * row.tail_probability <= row.expected_grade <= 2 for row in scored_rows
    )
