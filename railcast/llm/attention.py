"""A single-layer causal self-attention language model in NumPy, with manual backpropagation.

The model is kept small so that it can be trained on the whole corpus. It uses a two-level hierarchical softmax (class,
then symbol within the class), so each position needs a few dozen logits rather than one per vocabulary entry.

Every softmax replaces ``exp(x)`` with ``(1 + x / 32) ** 32``, since five squarings are much cheaper than an
exponential. Below, ``roots`` are the bases of these powers. The powers are normalised by their own sum and
differentiated directly, so probabilities and gradients are exact.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from railcast.llm.arrays import lengths_to_offsets, lengths_to_parent_indices, ranges

_SQUARINGS = 5
_DEGREE = 2**_SQUARINGS

# Clipping roots to this range keeps their powers, and the sums of those powers, positive and finite in float32.
_ROOT_LIMITS = (0.2, 4.0)

# Attention batches are small enough for their arrays to stay in the CPU cache.
_ATTENTION_BATCH_WINDOWS = 50
_SCORING_BATCH_WINDOWS = 1500


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions. The first ``overlap`` positions of each ``window`` are context only and are not scored."""

    width: int = 16
    window: int = 44
    overlap: int = 24
    n_classes: int = 32

    @property
    def stride(self) -> int:
        """Number of symbols predicted per window."""
        return self.window - self.overlap


class ContextWindows(NamedTuple):
    """Rows of ``window + 1`` symbols, each with its source text index (``text``) and target count (``n_targets``)."""

    symbols: np.ndarray
    text: np.ndarray
    n_targets: np.ndarray

    def take(self, indices: np.ndarray | slice) -> ContextWindows:
        """Select the windows at ``indices``."""
        return ContextWindows(*(values[indices] for values in self))


class _LayerViews(NamedTuple):
    """Per-layer views into the flat weight or gradient vector."""

    embedding: np.ndarray
    query_key: np.ndarray
    distance: np.ndarray
    direct: np.ndarray
    value: np.ndarray
    class_out: np.ndarray
    class_bias: np.ndarray
    symbol_out: np.ndarray
    symbol_bias: np.ndarray


def _clipped_power(roots: np.ndarray) -> np.ndarray:
    """Clip ``roots`` to ``_ROOT_LIMITS`` and raise them to the power ``_DEGREE``.

    Out-of-range roots are set to infinity in place. The backward pass divides by the roots, so their gradient is zero.
    """
    if (
        _ROOT_LIMITS[0] <= roots.min(initial=1)
        and roots.max(initial=1) <= _ROOT_LIMITS[1]
    ):
        powers = np.square(roots)
    else:
        powers = roots.clip(*_ROOT_LIMITS)
        np.copyto(roots, np.inf, where=powers != roots)
        np.square(powers, out=powers)
    for _ in range(_SQUARINGS - 1):
        np.square(powers, out=powers)
    return powers


def _transpose_contiguous(matrices: np.ndarray) -> np.ndarray:
    """Return a contiguous transpose. For small matrices, BLAS multiplies it several times faster than a view."""
    return np.ascontiguousarray(matrices.mT)


class _Attention:
    """Masked attention over a batch of windows. Holds the targets' hidden ``states`` and activations for ``backward``.

    Score matrices have one row per window position and one column per target, so that sums operate on long rows.
    ``prior`` has the same layout. It weights positions by relative distance and is zero for future positions.
    """

    def __init__(
        self, layers: _LayerViews, prior: np.ndarray, inputs: np.ndarray, stride: int
    ) -> None:
        self._layers, self._stride = layers, stride
        self._context = layers.embedding.take(inputs, axis=0)
        self._current = self._context[:, -stride:].reshape(len(inputs) * stride, -1)
        self._queries = self._current @ (layers.query_key / _DEGREE)
        self._roots = self._compare(self._queries)
        self._roots += 1
        self._shares = _clipped_power(self._roots)
        self._shares *= prior[:, : len(self._current)]
        self._shares *= 1 / self._shares.sum(axis=0)
        self._attended = self._blend(self._shares)

        self.states = self._current @ layers.direct
        self.states += self._attended @ layers.value
        self._damping = np.abs(self.states)
        self._damping += 1
        self.states /= self._damping
        self.states += self._current

    def backward(
        self,
        d_states: np.ndarray,
        grads: _LayerViews,
        d_prior: np.ndarray,
        d_context: np.ndarray,
    ) -> None:
        """Backpropagate ``d_states`` through the attention layer.

        Accumulates weight gradients in ``grads`` and log-prior gradients in ``d_prior``, and overwrites ``d_context``
        with the gradient of the input embeddings.
        """
        layers = self._layers
        batch_shape = (len(self._context), self._stride, -1)
        d_update = d_states / np.square(self._damping)
        grads.direct[:] += self._current.T @ d_update
        grads.value[:] += self._attended.T @ d_update
        d_attended = d_update @ _transpose_contiguous(layers.value)

        d_scores = self._compare(d_attended)
        d_scores -= np.einsum("ij,ij->i", d_attended, self._attended)
        d_scores *= self._shares
        d_prior[:, : len(d_states)] += d_scores
        d_scores /= self._roots
        d_queries = self._blend(d_scores)
        grads.query_key[:] += self._current.T @ d_queries

        np.matmul(
            self._by_window(self._shares),
            d_attended.reshape(batch_shape),
            out=d_context,
        )
        d_context += self._by_window(d_scores) @ (self._queries * _DEGREE).reshape(
            batch_shape
        )
        d_current = d_update @ _transpose_contiguous(layers.direct)
        d_current += d_queries @ _transpose_contiguous(layers.query_key)
        d_current += d_states
        d_context[:, -self._stride :] += d_current.reshape(batch_shape)

    def _by_window(self, scores: np.ndarray) -> np.ndarray:
        return scores.reshape(len(scores), -1, self._stride).transpose(1, 0, 2)

    def _compare(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the dot product of each target's vector with every input embedding in its window."""
        n_windows, window, width = self._context.shape
        scores = np.empty((window, len(vectors)), vectors.dtype)
        np.matmul(
            self._context,
            _transpose_contiguous(vectors.reshape(n_windows, -1, width)),
            out=self._by_window(scores),
        )
        return scores

    def _blend(self, weights: np.ndarray) -> np.ndarray:
        """Compute the weighted sum of the input embeddings in each target's window."""
        return (self._by_window(weights).mT @ self._context).reshape(
            self._current.shape
        )


@dataclass(frozen=True)
class AttentionNetwork:
    """Language model whose symbol ids are contiguous within each class. The ``end`` (EOS) symbol also serves as BOS."""

    architecture: NetworkConfig
    class_bounds: np.ndarray
    end: int
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, config: NetworkConfig, counts: np.ndarray, end: int, seed: int
    ) -> AttentionNetwork:
        """Initialise a network that predicts the unigram distribution of ``counts``.

        Counts must be positive and in descending order. Frequent symbols are assigned to smaller classes.
        """
        cum_mass = np.cumsum(np.sqrt(counts))
        class_ends = (
            np.searchsorted(
                cum_mass, np.linspace(0, cum_mass[-1], config.n_classes + 1)[1:]
            )
            + 1
        )
        network = cls(config, np.union1d(0, class_ends), end, np.empty(0))
        n_params = sum(map(math.prod, network._shapes()))
        weights = (
            np.random.default_rng(seed)
            .normal(0, config.width**-0.5, n_params)
            .astype(np.float32)
        )

        layers = network._layers(weights)
        class_counts = np.add.reduceat(counts, network.class_bounds[:-1])
        layers.distance[:] = -np.log1p(np.arange(config.window))
        layers.class_out[:] = layers.symbol_out[:] = 0
        class_sizes = np.diff(network.class_bounds)
        layers.class_bias[:] = np.log(class_counts / class_counts.mean())
        layers.symbol_bias[:] = np.log(
            counts / np.repeat(class_counts / class_sizes, class_sizes)
        )
        return replace(network, weights=weights)

    def windows(self, symbols: np.ndarray, offsets: np.ndarray) -> ContextWindows:
        """Split texts into overlapping windows in which every symbol is a target exactly once."""
        prefix_len = self.architecture.overlap + 1
        stride = self.architecture.stride
        padded = np.insert(
            symbols,
            np.append(
                np.repeat(offsets[:-1], prefix_len),
                [len(symbols)] * (prefix_len + stride),
            ),
            self.end,
        )
        n_windows = -(-np.diff(offsets) // stride)
        text_indices = lengths_to_parent_indices(n_windows)
        first_target = offsets[text_indices] + stride * ranges(0, n_windows)
        rows = sliding_window_view(padded, prefix_len + stride)[
            first_target + prefix_len * text_indices
        ]
        return ContextWindows(
            rows,
            text_indices,
            np.minimum(offsets[text_indices + 1] - first_target, stride),
        )

    def log_probabilities(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each text."""
        windows = self.windows(symbols, offsets)
        log_probs = np.zeros(len(offsets) - 1)
        for start in range(0, len(windows.text), _SCORING_BATCH_WINDOWS):
            batch = windows.take(slice(start, start + _SCORING_BATCH_WINDOWS))
            np.add.at(log_probs, batch.text, self.evaluate(batch))
        return log_probs

    def trained(
        self,
        windows: ContextWindows,
        n_steps: int,
        lr_range: tuple[float, float],
        rng: np.random.Generator,
    ) -> AttentionNetwork:
        """Return a copy trained with Adam for one epoch, using a linear learning rate schedule over ``lr_range``."""
        network = replace(self, weights=self.weights.copy())
        gradient, first_moment, second_moment = (
            np.zeros_like(self.weights) for _ in range(3)
        )
        batches = np.array_split(
            rng.permutation(len(windows.text)), min(n_steps, len(windows.text))
        )
        for step, (batch, lr) in enumerate(
            zip(batches, np.linspace(*lr_range, len(batches)).tolist()), start=1
        ):
            network.evaluate(windows.take(batch), gradient)
            first_moment += 0.2 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            bias_corrected_lr = lr * math.sqrt(1 - 0.99**step) / (1 - 0.8**step)
            network.weights[:] -= (
                bias_corrected_lr * first_moment / (np.sqrt(second_moment) + 1e-2)
            )
        return network

    def evaluate(
        self, windows: ContextWindows, gradient: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the log-probability of each window's targets.

        If ``gradient`` is given, it is overwritten with the gradient of the total negative log-likelihood.
        """
        layers = self._layers(self.weights)
        config = self.architecture
        inputs = windows.symbols[:, :-1].astype(np.int64)
        distance = (
            np.arange(config.overlap, config.window) - np.arange(config.window)[:, None]
        )
        prior = np.tile(
            np.exp(layers.distance)[distance] * (distance >= 0),
            _ATTENTION_BATCH_WINDOWS,
        )
        batches = [
            slice(start, start + _ATTENTION_BATCH_WINDOWS)
            for start in range(0, len(inputs), _ATTENTION_BATCH_WINDOWS)
        ]
        forward_passes = (
            _Attention(layers, prior, inputs[batch], config.stride) for batch in batches
        )
        if gradient is None:
            return self._predict(
                layers,
                windows,
                np.concatenate([attn.states for attn in forward_passes]),
                None,
            )[0]

        gradient[:] = 0
        grads, forward_passes = self._layers(gradient), list(forward_passes)
        log_probs, d_states = self._predict(
            layers,
            windows,
            np.concatenate([attn.states for attn in forward_passes]),
            grads,
        )
        d_states = d_states.reshape(len(inputs), -1)
        d_prior = np.zeros_like(prior)
        d_context = np.empty((*inputs.shape, config.width), gradient.dtype)
        for batch, attn in zip(batches, forward_passes):
            attn.backward(
                d_states[batch].reshape(-1, config.width),
                grads,
                d_prior,
                d_context[batch],
            )
        d_prior = d_prior.reshape(config.window, -1, config.stride).sum(axis=1)
        grads.distance[:] = np.bincount(
            np.maximum(distance, 0).ravel(), d_prior.ravel()
        )
        _scatter_add_rows(
            grads.embedding, inputs.ravel(), d_context.reshape(-1, config.width)
        )
        return log_probs

    def _predict(
        self,
        layers: _LayerViews,
        windows: ContextWindows,
        states: np.ndarray,
        grads: _LayerViews | None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Apply the hierarchical softmax and return the log-probability of each window.

        If ``grads`` is given, also fill in the output layer's gradients and return the gradient of ``states``.
        Targets are sorted by class, so one matmul per class gives the roots of all classes and of that class's symbols.
        """
        stride = self.architecture.stride
        n_classes = len(self.class_bounds) - 1
        targets = windows.symbols[:, -stride:].ravel()
        classes = (
            lengths_to_parent_indices(np.diff(self.class_bounds))
            .astype(np.min_scalar_type(n_classes))
            .take(targets)
        )
        classes[(np.arange(stride) >= windows.n_targets[:, None]).ravel()] = n_classes
        n_rows = np.bincount(classes, minlength=n_classes)[:n_classes]
        order = np.argsort(classes, kind="stable")
        states = states.take(order, axis=0)
        valid_indices = order[: n_rows.sum()]
        logit_indices = targets[valid_indices] + np.repeat(
            n_classes - self.class_bounds[:-1], n_rows
        )
        flat_indices = logit_indices * np.repeat(n_rows, n_rows) + ranges(0, n_rows)

        # Append a constant input of one, so the same matmul also adds the roots of the biases.
        class_roots = np.exp(layers.class_bias / _DEGREE)
        symbol_roots = np.exp(layers.symbol_bias / _DEGREE)
        class_out = np.column_stack([layers.class_out / _DEGREE, class_roots])
        symbol_out = np.column_stack([layers.symbol_out / _DEGREE, symbol_roots])
        target_powers, totals = np.empty((2, 2, len(valid_indices)), states.dtype)
        for class_id, (symbol_slice, rows) in enumerate(
            zip(
                _offsets_to_slices(self.class_bounds),
                _offsets_to_slices(lengths_to_offsets(n_rows)),
            )
        ):
            class_states = states[rows]
            target_indices = flat_indices[rows]
            out_weights = np.concatenate([class_out, symbol_out[symbol_slice]])
            inputs = np.empty(
                (out_weights.shape[1], len(class_states)), class_states.dtype
            )
            inputs[:-1], inputs[-1] = class_states.T, 1
            roots = out_weights @ inputs
            powers = _clipped_power(roots)
            class_powers = powers[:n_classes]
            symbol_powers = powers[n_classes:]
            target_powers[0, rows], target_powers[1, rows] = powers[
                class_id
            ], powers.take(target_indices)
            class_total = np.add.reduce(class_powers, out=totals[0, rows])
            symbol_total = np.add.reduce(symbol_powers, out=totals[1, rows])
            if grads is None:
                continue
            class_powers *= 1 / class_total
            symbol_powers *= 1 / symbol_total
            powers[class_id] -= 1
            powers.ravel()[target_indices] -= 1
            d_logits = np.divide(powers, roots, out=powers)
            d_out = d_logits @ class_states
            d_bias = d_logits @ inputs[-1]
            grads.class_out[:] += d_out[:n_classes]
            grads.class_bias[:] += d_bias[:n_classes]
            grads.symbol_out[symbol_slice], grads.symbol_bias[symbol_slice] = (
                d_out[n_classes:],
                d_bias[n_classes:],
            )
            # This class's states are no longer needed, so overwrite them with their gradient.
            np.matmul(d_logits.T, out_weights[:, :-1] * _DEGREE, out=class_states)

        probs = np.divide(target_powers, totals, dtype=np.float64)
        log_probs = np.bincount(
            valid_indices // stride, np.log(probs[0] * probs[1]), len(windows.text)
        )
        if grads is None:
            return log_probs, None
        grads.class_bias[:] *= class_roots
        grads.symbol_bias[:] *= symbol_roots
        states[len(valid_indices) :] = 0
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs, states.take(inverse_order, axis=0)

    def _shapes(self) -> list[tuple[int, ...]]:
        width = self.architecture.width
        n_classes = len(self.class_bounds) - 1
        n_symbols = int(self.class_bounds[-1])
        attention_shapes = [
            (width, width),
            (self.architecture.window,),
            (width, width),
            (width, width),
        ]
        return [
            (n_symbols, width),
            *attention_shapes,
            (n_classes, width),
            (n_classes,),
            (n_symbols, width),
            (n_symbols,),
        ]

    def _layers(self, flat_params: np.ndarray) -> _LayerViews:
        shapes = self._shapes()
        slices = _offsets_to_slices(
            lengths_to_offsets([math.prod(shape) for shape in shapes])
        )
        return _LayerViews(
            *(
                flat_params[layer_slice].reshape(shape)
                for layer_slice, shape in zip(slices, shapes)
            )
        )


def _offsets_to_slices(offsets: np.ndarray) -> list[slice]:
    return [slice(*bounds) for bounds in pairwise(offsets.tolist())]


def _scatter_add_rows(
    matrix: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add ``values`` to ``matrix`` in place at ``row_indices``, accumulating over duplicate indices.

    With an even column count, the arrays are viewed as complex numbers to process two columns at a time.
    """
    if matrix.shape[1] % 2 == 0:
        complex_dtype = np.result_type(matrix, np.complex64)
        matrix = matrix.view(complex_dtype)
        values = values.view(complex_dtype)
    for column, updates in zip(matrix.T, values.T):
        np.add.at(column, row_indices, updates)
