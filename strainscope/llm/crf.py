"""A linear-chain conditional random field over words (Lafferty, McCallum and Pereira, 2001)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from strainscope.llm import arrays
from strainscope.llm.descent import minimize

FEATURE_BITS = 16

_MAX_NGRAM = 3
_MAX_AFFIX = 4
# Keeps every label's probability above zero, even for long words that strongly favour one label.
_MIN_LOG_ODDS = -30.0
_LEARNING_RATE = 0.15


def extract_word_features(
    words: pa.Array, lexicon_tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (word indices, hashed feature IDs) for character n-grams, prefixes, suffixes and lexicon tags."""
    padded = [f" {word} " for word in words.to_numpy(False)]
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    char_word_ids = arrays.lengths_to_run_ids(lengths)
    chars_left = np.cumsum(lengths)[char_word_ids] - np.arange(len(code_points))
    is_word_start = chars_left == lengths[char_word_ids]
    word_ids = [np.arange(len(padded))]
    hashes = [arrays.mix64(lexicon_tags.view(np.uint64))]
    ngram_hashes = np.zeros(len(code_points), np.uint64)
    for width in range(1, _MAX_AFFIX + 2):
        ngram_hashes = arrays.mix64(ngram_hashes + np.roll(code_points, 1 - width))
        is_feature = (chars_left >= width) & (
            (width <= _MAX_NGRAM) | is_word_start | (chars_left == width)
        )
        word_ids.append(char_word_ids[is_feature])
        hashes.append(ngram_hashes[is_feature])
    return np.concatenate(word_ids), (
        np.concatenate(hashes) >> (64 - FEATURE_BITS)
    ).view(np.int64)


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with an emission weight per (label, feature) and a transition weight per (label, next label)."""

    weights: np.ndarray
    transitions: np.ndarray

    def potentials(self, features: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Compute each word's emission potentials, scaled so that its best label has potential 1."""
        word_ids, feature_ids = features
        scores = np.array(
            [np.bincount(word_ids, weights[feature_ids]) for weights in self.weights]
        )
        log_odds = np.maximum(scores - scores.max(axis=0), _MIN_LOG_ODDS)
        return np.exp(log_odds).T.astype(np.float32, order="C")

    def forward_backward(
        self, potentials: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each word's posterior label probabilities and the expected transition counts.

        Sequences are batched by time step, longest first, so each step is one small matrix product.
        """
        n_active = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
        starts = arrays.lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
        time_major_order = starts[
            arrays.expand_ranges(0 * n_active, n_active)
        ] + arrays.lengths_to_run_ids(n_active)
        bounds = arrays.lengths_to_offsets(n_active).tolist()
        steps = [
            (slice(a, a + c - b), slice(b, c))
            for a, b, c in zip(bounds, bounds[1:], bounds[2:])
        ]
        transition_matrix = np.exp(self.transitions - self.transitions.max()).astype(
            np.float32
        )
        ones = np.ones_like(transition_matrix)

        forward = potentials[time_major_order]
        for previous, current in steps:
            unnormalized = forward[previous].dot(transition_matrix) * forward[current]
            forward[current] = unnormalized / unnormalized.dot(ones)
        posterior = forward / forward.dot(ones)
        transition_sums = np.zeros(transition_matrix.shape)
        for previous, current in reversed(steps):
            backward = posterior[current] / forward[previous].dot(transition_matrix)
            transition_sums += forward[previous].T.dot(backward)
            posterior[previous] = forward[previous] * backward.dot(transition_matrix.T)
        forward[time_major_order] = posterior
        return forward, transition_sums * transition_matrix


def fit_crf(
    features: tuple[np.ndarray, np.ndarray],
    token_ids: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    steps: int,
    l2: float,
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-penalised likelihood of labelled sequences.

    ``token_ids`` holds the concatenated sequences as word indices into ``features``.
    """
    n, (word_ids, feature_ids) = labels.max() + 1, features
    successors = np.flatnonzero(
        ~arrays.flag_changes(arrays.lengths_to_run_ids(lengths))
    )
    observed_counts = np.bincount(
        labels[successors - 1] * n + labels[successors], minlength=n * n
    )

    def build_model(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(
            params[n * n :].reshape(n, -1), params[: n * n].reshape(n, n)
        )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        model = build_model(params)
        errors, expected_counts = model.forward_backward(
            model.potentials(features)[token_ids], lengths
        )
        errors[np.arange(len(token_ids)), labels] -= 1
        word_errors = (np.bincount(token_ids, error) for error in errors.T)
        weight_grads = (
            np.bincount(feature_ids, error[word_ids], 1 << FEATURE_BITS)
            for error in word_errors
        )
        return (
            np.concatenate([expected_counts.ravel() - observed_counts, *weight_grads])
            + l2 * params
        )

    return build_model(
        minimize(
            compute_gradient,
            np.zeros(n * n + (n << FEATURE_BITS)),
            steps,
            _LEARNING_RATE,
        )
    )
