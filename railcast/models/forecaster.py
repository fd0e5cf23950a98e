"""Forecast the arrival delay at each remaining stop of a journey from its first stops.

The model predicts the change from the last known delay directly for every horizon, so errors don't compound. It
expects samples with the history features produced by ``describe_history``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from railcast.models.history import INPUT_NAMES
from railcast.models.regression import (
    CandidateModel,
    LinearModel,
    Hyperparameters,
    train,
)
from railcast.models.training import UNTIL_CONVERGED, StoppingRule
from railcast.operators.metrics import explode_predictions
from railcast.sources.files import read_json, write_json

# Inclusive upper bound of each horizon band. One additional band covers all longer horizons.
HORIZON_BANDS = (1, 2, 4, 7, 12, 24)


def _horizon_band_sql(horizon: str) -> str:
    cases = " ".join(
        f"WHEN {horizon} <= {upper_bound} THEN {band}"
        for band, upper_bound in enumerate(HORIZON_BANDS)
    )
    return f"CASE {cases} ELSE {len(HORIZON_BANDS)} END"


def train_candidates(
    samples: DataFrame,
    candidates: Sequence[CandidateModel],
    stopping_rule: StoppingRule,
    names: Sequence[str] = INPUT_NAMES,
) -> None:
    """Train all candidates together on the 'train' split, using the 'validation' split for early stopping.

    If there is no ``split`` column, all samples are used for training.
    """
    has_split = "split" in samples.columns
    train_val_df = samples.where("split != 'test'") if has_split else samples
    examples = train_val_df.where("target IS NOT NULL").selectExpr(
        "inputs",
        "transform(target, delay -> double(delay) - last_delay) AS labels",
        f"transform(horizon, ahead -> {_horizon_band_sql('ahead')}) AS bands",
        "last_delay AS offset",
        "split = 'validation' AS held_out" if has_split else "false AS held_out",
    )
    train(examples, names, candidates, stopping_rule)


@dataclass(frozen=True)
class DelayForecaster:
    """A trained forecaster. Without training data, ``model`` is None and it falls back to the last known delay."""

    model: LinearModel | None

    @classmethod
    def fit(
        cls,
        samples: DataFrame,
        hyperparams: Hyperparameters = Hyperparameters(),
        names: Sequence[str] = INPUT_NAMES,
    ) -> DelayForecaster:
        """Train on ``samples`` until convergence. ``names`` lists the input features."""
        candidate = CandidateModel(hyperparams)
        train_candidates(samples, [candidate], UNTIL_CONVERGED, names)
        return cls(candidate.model)

    def forecast(self, samples: DataFrame) -> DataFrame:
        """Add a ``forecast`` array with one delay per ``horizon`` entry. Needs no targets and supports streaming."""
        if self.model is None:
            return samples.selectExpr(
                "*", "array_repeat(double(last_delay), size(horizon)) AS forecast"
            )
        change_sql = (
            f"_changes[least({_horizon_band_sql('ahead')}, size(_changes) - 1)]"
        )
        forecast_sql = (
            f"transform(horizon, ahead -> last_delay + {change_sql}) AS forecast"
        )
        return self.model.predict(samples, "_changes").selectExpr(
            *samples.columns, forecast_sql
        )

    def predict(self, samples: DataFrame, *columns: str) -> DataFrame:
        """Return one row per target with ``columns``, ``actual`` and ``predicted``."""
        return explode_predictions(self.forecast(samples), *columns)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the forecaster to ``model_dir``."""
        write_json(
            spark, f"{model_dir}/forecaster.json", self.model and asdict(self.model)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> DelayForecaster:
        """Load a forecaster written by ``save``."""
        model_params = read_json(spark, f"{model_dir}/forecaster.json")
        if model_params and tuple(model_params["names"]) != INPUT_NAMES:
            raise ValueError(
                f"{model_dir} holds a model of other inputs than describe_history makes"
            )
        return cls(model_params and LinearModel(**model_params))
