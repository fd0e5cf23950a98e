"""Gap-weighted subsequence kernel (Lodhi et al., 2002) and a support vector machine on Nystroem landmarks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from railcast.llm.arrays import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    ranges,
    splitmix64,
    run_start_mask,
    segment_sums,
)

_WORDS_PER_BATCH = 128
_PREFILTER_BITS = 20
_BLOCK_ROWS = 2048
_MAX_NEWTON_STEPS = 25


@dataclass(frozen=True)
class SubsequenceKernel:
    """Compares short strings by all their common subsequences of ``length`` characters.

    A subsequence's weight is multiplied by ``decay`` for each skipped character, so similarity is robust to any number
    of insertions. The inner product of two words is divided by their norms raised to ``normalisation``; values below 1
    reduce the penalty on matches inside longer words.
    """

    length: int = 5
    decay: float = 0.9
    normalisation: float = 0.6

    def expand(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield row indices, scale factors, subsequence hashes and gap weights for batches of equal-length words.

        Hashes have one row per combination of positions and one column per word. Words shorter than ``length`` are skipped.
        """
        code_points = np.frombuffer(
            get_bytes_and_offsets(words)[0].tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        lengths = pc.utf8_length(words).to_numpy()
        starts = lengths_to_offsets(lengths)
        for width in np.unique(lengths[lengths >= self.length]):
            positions = np.array(list(combinations(range(width), self.length)))
            weights = self.decay ** (np.ptp(positions, axis=1) + 1 - self.length)
            same_length_rows = np.flatnonzero(lengths == width)
            for rows in np.array_split(
                same_length_rows, len(same_length_rows) // _WORDS_PER_BATCH + 1
            ):
                chars = code_points[starts[rows] + np.arange(width)[:, None]]
                char_hashes = splitmix64(
                    chars + (np.arange(self.length)[:, None, None] << 32)
                )
                hashes = char_hashes[0][positions[:, 0]]
                for step in range(1, self.length):
                    hashes += char_hashes[step][positions[:, step]]
                yield rows, self._squared_norms(chars) ** (
                    -self.normalisation / 2
                ), hashes, weights

    def _squared_norms(self, chars: np.ndarray) -> np.ndarray:
        """Compute the squared norm of each word (column) using the kernel recurrence over last-match positions."""
        distances = np.subtract.outer(*[np.arange(len(chars))] * 2)
        decay_matrix = np.tril(self.decay ** (distances - 1.0), -1)
        is_match = chars[:, None] == chars
        matches = is_match.astype(np.float64)
        for _ in range(1, self.length):
            matches = is_match * np.tensordot(decay_matrix, decay_matrix @ matches, 1)
        return matches.sum(axis=(0, 1))


@dataclass(frozen=True)
class Landmarks:
    """Reference words for kernel evaluation, with an inverted index of their subsequences."""

    kernel: SubsequenceKernel
    words: pa.Array
    sieve: np.ndarray
    subsequences: pd.Index
    bounds: np.ndarray
    holders: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, kernel: SubsequenceKernel) -> Landmarks:
        """Build the inverted index. At least one word must have ``kernel.length`` or more characters."""
        entries = [
            [
                part.ravel()
                for part in np.broadcast_arrays(rows, hashes, weights[:, None] * scales)
            ]
            for rows, scales, hashes, weights in kernel.expand(words)
        ]
        landmark_ids, hashes, values = map(np.concatenate, zip(*entries))
        order = np.lexsort([landmark_ids, hashes])
        run_starts = np.flatnonzero(
            run_start_mask(hashes[order]) | run_start_mask(landmark_ids[order])
        )
        unique_hashes, counts = np.unique(hashes[order[run_starts]], return_counts=True)
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        prefilter[unique_hashes >> 64 - _PREFILTER_BITS] = True
        values = np.add.reduceat(values[order], run_starts)
        return cls(
            kernel,
            words,
            prefilter,
            pd.Index(unique_hashes),
            lengths_to_offsets(counts),
            landmark_ids[order[run_starts]],
            values,
        )

    def compare(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row indices and their kernel values against every landmark. Omitted rows are all zero."""
        n_landmarks = len(self.words)
        for rows, word_idx, subseq_idx, weights in self._matches(words):
            n_postings = self.bounds[subseq_idx + 1] - self.bounds[subseq_idx]
            posting_idx = ranges(self.bounds[subseq_idx], n_postings)
            flat_idx = np.repeat(
                word_idx * n_landmarks, n_postings
            ) + self.holders.take(posting_idx)
            terms = np.repeat(weights, n_postings) * self.values.take(posting_idx)
            yield rows, np.bincount(flat_idx, terms, len(rows) * n_landmarks).reshape(
                -1, n_landmarks
            )

    def respond(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Score each word as the sum of its kernel values weighted by the landmark ``coefficients``."""
        subseq_scores = segment_sums(
            self.values * coefficients[self.holders], self.bounds
        )
        scores = np.zeros(len(words))
        for rows, word_idx, subseq_idx, weights in self._matches(words):
            scores[rows] = np.bincount(
                word_idx, weights * subseq_scores[subseq_idx], len(rows)
            )
        return scores

    def _matches(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each batch's rows, and the word index, subsequence index and weight of every match with a landmark."""
        for rows, scales, hashes, weights in self.kernel.expand(words):
            candidates = np.flatnonzero(
                self.sieve.take((hashes >> 64 - _PREFILTER_BITS).view(np.int64))
            )
            subseq_idx = self.subsequences.get_indexer(hashes.take(candidates))
            combination_idx, word_idx = np.divmod(
                candidates[subseq_idx >= 0], len(rows)
            )
            yield rows, word_idx, subseq_idx[subseq_idx >= 0], weights[
                combination_idx
            ] * scales[word_idx]

    def whitening(self) -> np.ndarray:
        """Return the Nystroem map from landmark kernel values to features whose dot products approximate the kernel."""
        gram = np.zeros((len(self.words), len(self.words)))
        for rows, values in self.compare(self.words):
            gram[rows] = values
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        return eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )


def split_row_blocks(rows: np.ndarray) -> list[np.ndarray]:
    """Split row indices into small blocks to avoid copying the full feature matrix."""
    return np.array_split(rows, len(rows) // _BLOCK_ROWS + 1)


def fit_svm(
    features: np.ndarray, signed_labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss using Newton's method and return its weights and bias."""
    signed_labels, penalty = (
        signed_labels.astype(features.dtype),
        np.append(np.ones(features.shape[1]), 1e-3) / cost,
    )

    def slack(weights: np.ndarray) -> np.ndarray:
        return np.maximum(
            1
            - signed_labels
            * (features @ weights[:-1].astype(features.dtype) + weights[-1]),
            0,
        )

    weights, is_support = np.zeros(len(penalty)), np.ones(len(features), bool)
    for _ in range(_MAX_NEWTON_STEPS):
        hessian = np.diag(penalty)
        rhs = np.zeros(len(penalty))
        for rows in split_row_blocks(np.flatnonzero(is_support)):
            support_vectors = np.pad(
                features[rows], [(0, 0), (0, 1)], constant_values=1
            )
            hessian += support_vectors.T @ support_vectors
            rhs += signed_labels[rows] @ support_vectors
        newton_weights = np.linalg.solve(hessian, rhs)
        candidates = [
            weights + step_size * (newton_weights - weights)
            for step_size in 0.5 ** np.arange(6)
        ]
        weights = min(candidates, key=lambda w: penalty @ w**2 + np.sum(slack(w) ** 2))
        was_support = is_support
        is_support = slack(weights) > 0
        if weights is candidates[0] and np.mean(was_support != is_support) < 1e-3:
            break
    return weights[:-1], float(weights[-1])


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression with light L2 regularisation and return its coefficients, intercept last."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag(np.append(np.full(features.shape[1], 0.2), 1e-2))

    def loss(coefficients: np.ndarray) -> float:
        logits = design @ coefficients
        return (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + coefficients @ penalty @ coefficients / 2
        )

    coefficients = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(design @ coefficients)
        hessian = (design.T * (sample_weights * probs * (1 - probs))) @ design + penalty
        step = np.linalg.solve(
            hessian,
            (sample_weights * (labels - probs)) @ design - penalty @ coefficients,
        )
        coefficients = min(
            (coefficients + step_size * step for step_size in 0.5 ** np.arange(10)),
            key=loss,
        )
    return coefficients


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
