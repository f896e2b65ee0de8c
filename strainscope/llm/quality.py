"""Grade document quality by ordinal regression with a cumulative logit link (McCullagh, 1980).

A linear model over hashed features gives each text a score s. Ordered thresholds t divide the score
range into grades, so that P(grade > g) = sigmoid(s - t[g]). The model predicts a document's expected
grade and the probability that it meets the minimum grade required for training.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length

from strainscope.llm import arrays
from strainscope.llm.descent import minimize
from strainscope.llm.rows import (
    bounded_sample,
    nest_columns,
    document_key,
    alias_columns,
    unnest_columns,
)
from strainscope.llm.session import ship_code, workspace
from strainscope.llm.words import hash_strings, hash_shingles, split_words
from strainscope.runtime import materialize

_HASH_BITS = 32
# Scale of document-level features relative to a single word-presence feature.
_STYLE_SCALE = 4.0
# Word prefixes act as stems, pooling inflected forms that may be too rare to learn individually.
_STEM_LENGTHS = (4, 5)
_STEM_SCALE = 16.0
# Minimum number of training examples a feature must appear in to get a weight.
_MIN_EXAMPLES = 2
_LEARNING_RATE = 0.3
_SAMPLE_SLICE_BYTES = 1 << 18
_SCORE_COLUMNS = ["expected_grade", "tail_probability"]


@dataclass(frozen=True)
class QualityConfig:
    """Training settings for the quality model.

    Training reads at most ``max_examples`` whole rated texts, up to ``max_sample_bytes`` in total. The L1
    penalty is ``sparsity`` times the square root of the sample size, as chance correlations grow at that rate.
    """

    n_grades: int = 3
    max_examples: int = 4000
    max_sample_bytes: int = 32 << 20
    sparsity: float = 0.05
    steps: int = 150


class SparseFeatures(NamedTuple):
    """A sparse matrix of texts by hashed features, in coordinate (COO) format."""

    text: np.ndarray
    feature: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: sorted feature hashes, their nonzero weights, and ascending grade thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """Return P(grade >= g) for each text and g = 1, 2, ..., or zeros for a text without words."""
        extracted = extract_text_features(texts)
        indices, is_known = arrays.search_sorted(self.features, extracted.feature)
        terms = self.weights[indices[is_known]] * extracted.value[is_known]
        scores = np.bincount(extracted.text[is_known], terms, len(texts))
        has_words = np.bincount(extracted.text, minlength=len(texts)) > 0
        return _sigmoid(scores[:, None] - self.thresholds) * has_words[:, None]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _count_features(
    text_indices: np.ndarray, hashes: np.ndarray, namespace: int
) -> SparseFeatures:
    """Count the occurrences of each hash per text. ``namespace`` salts the hashes to separate feature types."""
    features = (
        arrays.mix64(hashes + np.uint64(namespace << 56)) >> (64 - _HASH_BITS)
    ).view(np.int64)
    pairs, counts = np.unique(text_indices << _HASH_BITS | features, return_counts=True)
    return SparseFeatures(pairs >> _HASH_BITS, pairs & (1 << _HASH_BITS) - 1, counts)


def _normalize_counts(
    counts: SparseFeatures, n_words: np.ndarray, scale: float
) -> SparseFeatures:
    """Convert counts to scaled square-root frequencies, so a one-off word in a long text has little weight."""
    return counts._replace(value=scale * np.sqrt(counts.value / n_words[counts.text]))


def extract_text_features(texts: pa.Array) -> SparseFeatures:
    """Extract word presence, stem and word shape frequency, repetition and length features for each text."""
    vocabulary, text_indices, codes = split_words(texts)
    n_words = np.bincount(text_indices, minlength=len(texts))
    nonempty = np.flatnonzero(n_words)
    normalized_words = pc.utf8_trim(pc.utf8_lower(vocabulary), string.punctuation)
    word_hashes = hash_strings(normalized_words)[codes]
    word_counts = _count_features(text_indices, word_hashes, 0)

    letter_shapes = pc.replace_substring_regex(
        vocabulary, r"[\pL\pM]+", "a"
    ).dictionary_encode()
    word_shapes = pc.replace_substring_regex(letter_shapes.dictionary, r"\pN+", "0")
    shape_hashes = hash_strings(word_shapes)[letter_shapes.indices]
    shape_counts = _count_features(
        text_indices,
        (shape_hashes + pc.utf8_is_upper(vocabulary).to_numpy(False))[codes],
        1,
    )

    log_lengths = np.log2(n_words[nonempty]).astype(np.int64) + 1
    lengths = _count_features(
        np.repeat(nonempty, log_lengths),
        arrays.expand_ranges(0 * log_lengths, log_lengths).view(np.uint64),
        2,
    )
    feature_blocks = [
        word_counts._replace(value=np.ones(len(word_counts.text))),
        _normalize_counts(shape_counts, n_words, _STYLE_SCALE),
        lengths._replace(value=_STYLE_SCALE * lengths.value),
    ]
    for namespace, stem_length in enumerate(_STEM_LENGTHS, 4):
        stems = pc.utf8_slice_codeunits(
            normalized_words, 0, stem_length
        ).dictionary_encode()
        stem_hashes = hash_strings(stems.dictionary)[stems.indices]
        feature_blocks.append(
            _normalize_counts(
                _count_features(text_indices, stem_hashes[codes], namespace),
                n_words,
                _STEM_SCALE,
            )
        )
    for width in (1, 2, 4):
        shingles, shingle_text_indices = hash_shingles(word_hashes, text_indices, width)
        n_shingles = np.bincount(shingle_text_indices)[nonempty]
        n_distinct = np.bincount(
            _count_features(shingle_text_indices, shingles, 0).text
        )[nonempty]
        repetition = _count_features(
            nonempty, np.full(len(nonempty), width, np.uint64), 3
        )
        feature_blocks.append(
            repetition._replace(value=2 * _STYLE_SCALE * (1 - n_distinct / n_shingles))
        )
    return SparseFeatures(*map(np.concatenate, zip(*feature_blocks)))


def fit_cumulative_link(
    examples: SparseFeatures, grades: np.ndarray, config: QualityConfig
) -> QualityModel:
    """Fit the model by maximising the L1-penalised likelihood. Threshold gaps are fitted in log space."""
    features, counts = np.unique(examples.feature, return_counts=True)
    features = features[counts >= _MIN_EXAMPLES]
    columns, is_used = arrays.search_sorted(features, examples.feature)
    rows, columns, values = (
        examples.text[is_used],
        columns[is_used],
        examples.value[is_used],
    )
    means = np.bincount(columns, values, len(features)) / len(grades)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, base_threshold, log_gaps = np.split(
            params, [len(features), len(features) + 1]
        )
        return weights, np.cumsum(
            [*(base_threshold + weights @ means), *np.exp(log_gaps)]
        )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights, thresholds = unpack_params(params)
        scores = np.bincount(rows, weights[columns] * values, len(grades))
        edges = np.array([-np.inf, *thresholds, np.inf])
        lower, upper = edges[grades], edges[grades + 1]
        gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
        grad_lower = _sigmoid(lower - scores) + gap_term
        grad_upper = -_sigmoid(scores - upper) - gap_term
        grad_edges = np.bincount(grades, grad_lower, len(edges)) + np.bincount(
            grades + 1, grad_upper, len(edges)
        )
        grad_threshold_params = np.cumsum(grad_edges[-2:0:-1])[::-1] * np.array(
            [1, *np.diff(thresholds)]
        )
        grad_scores = -(grad_lower + grad_upper)
        grad_weights = (
            np.bincount(columns, grad_scores[rows] * values, len(features))
            + grad_threshold_params[0] * means
        )
        return np.concatenate([grad_weights, grad_threshold_params])

    penalty = np.repeat(
        [config.sparsity * np.sqrt(len(grades)), 0],
        [len(features), config.n_grades - 1],
    )
    weights, thresholds = unpack_params(
        minimize(
            compute_gradient,
            np.zeros(len(penalty)),
            config.steps,
            _LEARNING_RATE,
            penalty,
        )
    )
    return QualityModel(features[weights != 0], weights[weights != 0], thresholds)


def _sample_examples(
    docs: DataFrame, ratings: DataFrame, config: QualityConfig
) -> pa.Table:
    """Collect a deterministic sample of rated texts and their grades. Only the sampled texts are shuffled."""
    valid_ratings = ratings.filter(col("grade").between(0, config.n_grades - 1))
    grades = valid_ratings.groupBy("doc_id").agg(
        F.min("grade").cast("long").alias("grade")
    )
    texts = docs.select("doc_id", "text", document_key()["variant"].alias("variant"))
    sizes = texts.select(
        "doc_id", "variant", octet_length("text").alias("n_bytes")
    ).filter("n_bytes > 0")
    rated = materialize(sizes.join(grades, "doc_id").distinct())
    sample = bounded_sample(
        rated, col("variant"), rated.count(), config.max_examples
    ).toArrow()
    sample = sample.filter(
        np.cumsum(arrays.numbers(sample, "n_bytes")) <= config.max_sample_bytes
    )
    sampled_texts = texts.join(
        broadcast(docs.sparkSession.createDataFrame(sample)), ["doc_id", "variant"]
    )
    return (
        sampled_texts.select("variant", "text", "grade")
        .distinct()
        .toArrow()
        .sort_by("variant")
    )


def _extract_compact_features(texts: pa.Array) -> SparseFeatures:
    """Extract features for a whole sample in small chunks, storing them as 32-bit arrays."""
    feature_blocks = []
    for chunk in arrays.iter_text_slices(texts, _SAMPLE_SLICE_BYTES):
        text_indices, features, values = extract_text_features(texts[chunk])
        text_indices += chunk.start
        feature_blocks.append(
            (
                text_indices.astype(np.int32),
                features.astype(np.uint32),
                values.astype(np.float32),
            )
        )
    return SparseFeatures(*map(np.concatenate, zip(*feature_blocks)))


def fit_quality_model(
    docs: DataFrame, ratings: DataFrame, config: QualityConfig = QualityConfig()
) -> QualityModel:
    """Fit a quality model on documents (doc_id, text) and ratings (doc_id, grade), with grades starting at 0.

    Ratings that are null, out of range or have no matching text are ignored. If a document has several
    ratings, the lowest is used. With no valid ratings there is no evidence of low quality, so the model
    predicts the top grade.
    """
    with workspace(docs.sparkSession):
        sample = _sample_examples(docs, ratings, config)
    if not len(sample):
        return QualityModel(
            np.empty(0, np.int64), np.empty(0), np.full(config.n_grades - 1, -np.inf)
        )
    examples = _extract_compact_features(arrays.column(sample, "text"))
    return fit_cumulative_link(examples, arrays.numbers(sample, "grade"), config)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` and ``accepted`` to documents, without a shuffle.

    The tail probability is P(grade >= ``min_grade``), where ``min_grade`` defaults to the top grade.
    A document is accepted if this is at least ``min_probability``. The broadcast model is no larger
    than its training sample.

    Scores depend only on the full text, so identical texts get identical scores and ids may be null or
    duplicated. A text that is null or has no words gets grade 0. Other columns are preserved unless an
    output column has the same name. Empty input gives an empty result.
    """
    top_grade = len(model.thresholds)
    min_grade = top_grade if min_grade is None else min_grade
    if not 1 <= min_grade <= top_grade:
        raise ValueError(f"min_grade must be between 1 and {top_grade}")
    ship_code(docs.sparkSession)
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("expected_grade double, tail_probability double")
    def score_texts(texts: pa.Array) -> pa.Array:
        tail_probs = np.concatenate(
            [
                model_broadcast.value.tails(texts[chunk])
                for chunk in arrays.iter_text_slices(texts)
            ]
        )
        return pa.StructArray.from_arrays(
            [tail_probs.sum(axis=1), tail_probs[:, min_grade - 1]], _SCORE_COLUMNS
        )

    # Mark the UDF nondeterministic so Spark evaluates it once instead of again in every filter on its output.
    scored = nest_columns(docs, scores=score_texts.asNondeterministic()("text")).select(
        "row", "scores.*"
    )
    flagged = scored.select(
        "*", *alias_columns(accepted=col("tail_probability") >= min_probability)
    )
    return unnest_columns(flagged, *_SCORE_COLUMNS, "accepted")


def filter_accepted(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that ``score_quality`` accepts, unchanged."""
    scored = score_quality(
        nest_columns(docs, text=col("text")), model, min_grade, min_probability
    )
    return unnest_columns(scored.filter("accepted"))
