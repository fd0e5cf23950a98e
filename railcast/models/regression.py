"""Least absolute deviations (L1) linear regression, which Spark ML does not provide.

Training uses iteratively reweighted least squares (IRLS): each round solves a least-squares problem weighted by the
inverse absolute errors of the previous round. Tasks aggregate the normal equations per partition, so a round is one
pass over the data that transfers only a few small matrices. Any number of candidate models share that pass.

Each example has one input vector and several labels. Each label belongs to a *band* with its own coefficients.
Forecasts use bands to separate short and long horizons.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.functions.numbers import double_sql, double_array_sql
from railcast.models.training import (
    StoppingRule,
    CachedTrainingData,
    compute_error_metrics,
)

_MAX_INPUT_VALUE = 1e30
_N_ERROR_SUMS = 10


@dataclass(frozen=True)
class Hyperparameters:
    """Training settings for one candidate model."""

    ridge: float = 0.5
    """L2 regularisation strength."""
    smoothing_seconds: float = 3.0
    """Errors below this threshold use squared loss, which keeps the IRLS weights finite."""
    step_size: float = 1.7
    """Relaxation factor for the step towards each round's solution. Any value between 0 and 2 converges."""
    bands: int = 7
    """Number of bands to fit. Higher bands reuse the coefficients of the last one."""


@dataclass(frozen=True)
class LinearModel:
    """A fitted model: the intercept and weights per band, and the training min, max and mean of each input.

    Inputs are clipped to their training range and NaN is imputed with the mean, so every prediction is finite.
    """

    names: list[str]
    ranges: list[list[float]]
    intercepts: list[float]
    weights: list[list[float]]

    def predict(
        self, df: DataFrame, output_column: str, n_inputs: int | None = None
    ) -> DataFrame:
        """Add an array column of per-band predictions from ``inputs``, using only the first ``n_inputs`` if given."""
        clipped = _impute_and_clip_sql("input", "known[0]", "known[1]", "known[2]")
        inputs = f"zip_with(inputs, {double_array_sql(self.ranges[:n_inputs])}, (input, known) -> {clipped})"
        bands = (
            " + ".join(
                [
                    double_sql(intercept),
                    *(
                        f"x[{i}] * {double_sql(w)}"
                        for i, w in enumerate(weights[:n_inputs])
                    ),
                ]
            )
            for intercept, weights in zip(self.intercepts, self.weights)
        )
        # The single-element transform binds the clipped inputs to a variable, so they are evaluated once for all bands.
        return df.withColumn(
            output_column,
            F.expr(f"transform(array({inputs}), x -> array({', '.join(bands)}))[0]"),
        )

    def term(self, band: int, name: str, value: str) -> str:
        """Return SQL for the contribution of input ``name`` to a band's prediction, given its ``value`` as SQL."""
        index = self.names.index(name)
        return f"{double_sql(self.weights[band][index])} * {_impute_and_clip_sql(value, *map(double_sql, self.ranges[index]))}"


def _impute_and_clip_sql(value: str, low: str, high: str, mean: str) -> str:
    return f"least(greatest(nanvl({value}, {mean}), {low}), {high})"


@dataclass
class CandidateModel:
    """A model configuration to train. After training, it holds the learning curve and the best round's model."""

    settings: Hyperparameters = Hyperparameters()
    inputs: Sequence[str] | None = None
    """The subset of inputs to use. Defaults to all inputs."""
    curve: list[dict[str, float | None]] = field(default_factory=list)
    model: LinearModel | None = None
    val_mae: float | None = None
    """Validation MAE of ``model``."""
    untrained_mae: float | None = None
    """Validation MAE of the initial model, which always predicts 0."""

    @property
    def validation_errors(self) -> list[float | None]:
        """Validation MAE of each completed round."""
        return [metrics["val_mae"] for metrics in self.curve]

    def has_met(self, stopping_rule: StoppingRule) -> bool:
        """Return whether this candidate meets the stopping rule."""
        return stopping_rule.is_met(
            self.validation_errors, [metrics["train_mae"] for metrics in self.curve]
        )


def train(
    examples: DataFrame,
    names: Sequence[str],
    candidates: Sequence[CandidateModel],
    stopping_rule: StoppingRule,
) -> None:
    """Train each candidate in place until it meets the stopping rule. No model is fitted without training examples.

    ``examples`` must contain the double arrays ``inputs`` (ordered as ``names``) and ``labels``, the array ``bands``,
    the ``offset`` added to labels to obtain targets, and ``held_out``, which is true for validation examples.
    """
    with CachedTrainingData(
        examples.select("inputs", "labels", "bands", "offset", "held_out")
    ) as training_data:
        scale = _compute_input_stats(training_data.rows)
        solvers = (
            []
            if scale is None
            else [_Solver(candidate, names, scale) for candidate in candidates]
        )
        while solvers:
            models = [
                (solver.columns, solver.weights, solver.settings.smoothing_seconds)
                for solver in solvers
            ]
            stats = training_data.total(
                partial(_compute_partition_stats, scale, models)
            )
            end_offsets = np.cumsum(
                [_stats_vector_size(solver.weights) for solver in solvers]
            )
            for solver, solver_stats in zip(solvers, np.split(stats, end_offsets)):
                solver.advance(solver_stats)
            solvers = [
                solver
                for solver in solvers
                if not solver.candidate.has_met(stopping_rule)
            ]


def _compute_input_stats(examples: DataFrame) -> np.ndarray | None:
    """Return each input's training min, max, mean and standard deviation as four rows, or None without data."""
    stats = (
        examples.where("NOT held_out")
        .selectExpr("posexplode(inputs) AS (position, input)")
        .selectExpr(
            "position", f"if(abs(input) < {_MAX_INPUT_VALUE}D, input, NULL) AS value"
        )
        .groupBy("position")
        .agg(
            *(
                F.expr(f"coalesce({name}(value), 0D)")
                for name in ("min", "max", "avg", "stddev_pop")
            )
        )
        .collect()
    )
    if not stats:
        return None
    _, low, high, mean, stddev = np.array(sorted(stats)).T
    return np.array([low, high, mean, np.where(low < high, stddev, np.inf)])


class _Solver:
    """IRLS state for one candidate: its coefficients on standardised inputs, with the intercept first."""

    def __init__(
        self, candidate: CandidateModel, names: Sequence[str], scale: np.ndarray
    ) -> None:
        self.candidate = candidate
        self.settings = candidate.settings
        self.columns = [names.index(name) for name in candidate.inputs or names]
        self.weights = np.zeros((self.settings.bands, len(self.columns) + 1))
        self._names, self._scale = list(names), scale
        self._solved = False

    def advance(self, stats: np.ndarray) -> None:
        """Record the error metrics of the current coefficients, then solve the normal equations to update them."""
        metrics = compute_error_metrics(stats[:_N_ERROR_SUMS])
        if self._solved:
            self._record(metrics)
        else:
            self.candidate.untrained_mae = metrics["val_mae"]
        n_bands, n_coefs = self.weights.shape
        systems = stats[_N_ERROR_SUMS:].reshape(n_bands, n_coefs, n_coefs + 1)
        solution = np.linalg.solve(
            systems[..., :-1] + self.settings.ridge * np.eye(n_coefs), systems[..., -1:]
        )
        self.weights = self.weights + self.settings.step_size * (
            solution[..., 0] - self.weights
        )
        self._solved = True

    def _record(self, metrics: dict[str, float | None]) -> None:
        candidate = self.candidate
        candidate.curve.append(metrics)
        if StoppingRule.best_round(candidate.validation_errors) == len(candidate.curve):
            candidate.model, candidate.val_mae = self._model(), metrics["val_mae"]

    def _model(self) -> LinearModel:
        _, _, mean, stddev = self._scale
        slopes = np.zeros((len(self.weights), len(self._names)))
        slopes[:, self.columns] = self.weights[:, 1:] / stddev[self.columns]
        intercepts = self.weights[:, 0] - slopes @ mean
        return LinearModel(
            self._names,
            self._scale[:3].T.tolist(),
            intercepts.tolist(),
            slopes.tolist(),
        )


def _stats_vector_size(weights: np.ndarray) -> int:
    return _N_ERROR_SUMS + weights.size * (weights.shape[1] + 1)


def _compute_partition_stats(
    scale: np.ndarray, models: list[tuple], batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    low, high, mean, stddev = scale
    total = np.zeros(sum(_stats_vector_size(weights) for _, weights, _ in models))
    for batch in batches:
        inputs = (
            batch["inputs"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), len(mean))
        )
        inputs = np.nan_to_num((np.clip(inputs, low, high) - mean) / stddev)
        total += np.concatenate(
            [
                _compute_batch_stats(batch, inputs[:, columns], *args)
                for columns, *args in models
            ]
        )
    return total


def _compute_batch_stats(
    batch: pa.RecordBatch, inputs: np.ndarray, weights: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return a vector of each split's count, error sums and target sums, then each band's weighted normal equations."""
    design_matrix = np.column_stack([np.ones(len(inputs)), inputs])
    row_indices = np.repeat(
        np.arange(len(batch)), batch["labels"].value_lengths().to_numpy()
    )
    labels = batch["labels"].flatten().to_numpy()
    bands = np.minimum(batch["bands"].flatten().to_numpy(), len(weights) - 1)
    held_out = batch["held_out"].to_numpy(zero_copy_only=False)[row_indices]

    errors = np.abs(labels - (design_matrix @ weights.T)[row_indices, bands])
    targets = labels + batch["offset"].to_numpy()[row_indices]
    terms = np.array([np.ones_like(errors), errors, errors**2, targets, targets**2])
    stats = [terms @ ~held_out, terms @ held_out]

    irls_weights = 1 / np.maximum(errors, smoothing)
    for band in range(len(weights)):
        mask = (bands == band) & ~held_out
        row_weights = np.bincount(
            row_indices[mask], irls_weights[mask], len(design_matrix)
        )
        weighted_labels = np.bincount(
            row_indices[mask], irls_weights[mask] * labels[mask], len(design_matrix)
        )
        weighted_design = design_matrix[row_weights > 0] * np.sqrt(
            row_weights[row_weights > 0, None]
        )
        stats.append(
            np.column_stack(
                [weighted_design.T @ weighted_design, weighted_labels @ design_matrix]
            ).ravel()
        )
    return np.concatenate(stats)
