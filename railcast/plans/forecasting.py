"""Jobs that train, tune and evaluate delay forecasters on the training table."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.models.code_effects import CategoryEffects
from railcast.models.experiments import (
    described_samples,
    learning_curve,
    metrics_by_split,
    save_model,
    train_and_save,
    train_on_months,
)
from railcast.models.forecaster import DelayForecaster, train_candidates
from railcast.models.history import (
    SERIES_FEATURES,
    INPUT_NAMES,
    REMAINING_FEATURES,
    WEATHER_FEATURES,
    describe_history,
    featurise_outlines,
    get_inputs_derived_from,
)
from railcast.models.importance import IMPORTANCE_FIELDS, permutation_importance
from railcast.models.regression import CandidateModel
from railcast.models.search import TRIAL_STOPPING, TRIALS, draw_settings
from railcast.models.stepwise import TEACHER_FORCING_RATIO, StepwiseForecaster
from railcast.models.training import UNTIL_CONVERGED
from railcast.operators.datasets import build_midpoint_samples, split_dataset
from railcast.operators.metrics import (
    BASELINE_MAE,
    explode_predictions,
    regression_metrics,
)
from railcast.operators.months import split_latest_month
from railcast.operators.outlines import build_compact_samples
from railcast.operators.sequences import SAMPLE_KEY, midpoint_cut
from railcast.operators.splits import SplitConfig
from railcast.session import run_concurrently
from railcast.sources.csv_files import write_csv
from railcast.sources.files import write_json
from railcast.sources.schemas import FEATURES
from railcast.sources.tables import (
    empty_table,
    read_table,
    create_small_table,
    write_table,
)
from railcast.sources.workspace import checkpoint, job_folder, stage

log = logging.getLogger(__name__)

FEATURE_SETS = {
    "all": FEATURES,
    "no_weather": tuple(name for name in FEATURES if name not in WEATHER_FEATURES),
    "no_median": tuple(
        name for name in FEATURES if name != "median_delay_next_station"
    ),
    "delays_only": ("arrival_delay_seconds", "departure_delay_seconds"),
}
FORCING_MODES = {"free": 0.0, "mixed": TEACHER_FORCING_RATIO, "forced": 1.0}

_TRIAL_FIELDS = {
    "trial_id": "int",
    "params": "string",
    "rounds": "int",
    "val_mae": "double",
    "baseline_mae": "double",
    "is_best": "boolean",
}
_GAP_FIELDS = {
    "mode": "string",
    "forcing_ratio": "double",
    "predictions": "bigint",
    "forced_steps": "bigint",
    "mae": "double",
    "baseline_mae": "double",
}


def train_and_evaluate(
    df: DataFrame,
    job_dir: str,
    months: list[str] | None = None,
    split_config: SplitConfig = SplitConfig(),
    weekend: Column | None = None,
) -> DataFrame:
    """Train a forecaster on ``df``, save it under ``job_dir``, then write and return the saved model's metrics."""
    experiment = train_on_months(df, f"{job_dir}/model", months, split_config, weekend)
    return write_table(metrics_by_split(*experiment), f"{job_dir}/metrics")


def train_and_evaluate_forecaster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: str | None = None,
    validation_share: float = SplitConfig.validation_share,
    test_share: float = SplitConfig.test_share,
    seed: int = SplitConfig.seed,
) -> DataFrame:
    """Train the delay forecaster and evaluate it on each split against the last-known-delay baseline.

    ``months`` is a comma-separated list and defaults to all months. The validation split is used only for early
    stopping, and the test split is fully held out.
    """
    df = read_table(spark, data_dir, "training_rows")
    split_config = SplitConfig(validation_share, test_share, seed)
    job_dir = job_folder(spark, "train_and_evaluate_forecaster", output_dir)
    return train_and_evaluate(
        df, job_dir, months.split(",") if months else None, split_config
    )


def early_stopping_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train with early stopping on validation error, save the best model and return the learning curve."""
    dataset = split_dataset(read_table(spark, data_dir, "training_rows"))
    job_dir = job_folder(spark, "early_stopping_curve", output_dir)
    curve = learning_curve(
        spark,
        train_and_save(described_samples(dataset), dataset.scale, f"{job_dir}/model"),
    )
    return curve.where("val_mae IS NOT NULL").select(
        "round_no", "train_mae", "val_mae", "is_best"
    )


def export_test_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and reload a forecaster, then export predicted and actual delays for the test split as CSV."""
    stop_cols = ("current_stop_number", "current_station_id")
    dataset = split_dataset(
        read_table(spark, data_dir, "training_rows"), carry=stop_cols
    )
    samples = described_samples(dataset)
    job_dir = job_folder(spark, "export_test_predictions", output_dir)
    train_and_save(samples, dataset.scale, f"{job_dir}/model")

    forecaster = DelayForecaster.load(spark, f"{job_dir}/model")
    test = samples.where("split = 'test'") if forecaster.model else samples.limit(0)
    predictions = checkpoint(
        explode_predictions(
            forecaster.forecast(test), *SAMPLE_KEY, *stop_cols, "cut", "horizon"
        )
    )
    write_csv(predictions, f"{job_dir}/predictions")
    return predictions


def tune_delay_forecaster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trials: int = TRIALS,
) -> DataFrame:
    """Run a random hyperparameter search and save the model with the lowest validation error.

    Each trial has its own model and stops independently, but all trials share each pass over the samples.
    """
    dataset = split_dataset(read_table(spark, data_dir, "training_rows"))
    candidates = [CandidateModel(params) for params in draw_settings(trials)]
    train_candidates(described_samples(dataset), candidates, TRIAL_STOPPING)
    finished_trials = [
        candidate for candidate in candidates if candidate.val_mae is not None
    ]
    best = min(finished_trials, key=lambda candidate: candidate.val_mae, default=None)

    job_dir = job_folder(spark, "tune_delay_forecaster", output_dir)
    save_model(
        spark, f"{job_dir}/model", DelayForecaster(best and best.model), dataset.scale
    )
    if best:
        report = {
            "finished_trials": len(finished_trials),
            "val_mae": best.val_mae,
            "settings": asdict(best.settings),
        }
        write_json(spark, f"{job_dir}/best_trial.json", report)
        log.info("best trial: %s", report)
    rows = [
        (
            index,
            json.dumps(asdict(trial.settings)),
            len(trial.curve),
            trial.val_mae,
            trial.untrained_mae,
            trial is best,
        )
        for index, trial in enumerate(finished_trials)
    ]
    return create_small_table(spark, rows, _TRIAL_FIELDS)


def _backtest_samples(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return featurised samples, cut at the journey midpoint, for the earlier months and for the latest month."""

    def build_samples(df: DataFrame) -> DataFrame:
        return stage(
            featurise_outlines(
                build_compact_samples(
                    df, midpoint_cut(), SERIES_FEATURES, ["current_stop_number"]
                )
            )
        )

    earlier, latest = split_latest_month(read_table(spark, data_dir, "training_rows"))
    return run_concurrently(
        spark, lambda: build_samples(earlier), lambda: build_samples(latest)
    )


def backtest_latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the earlier months and forecast the latest month to evaluate out-of-time performance."""
    earlier, latest = _backtest_samples(spark, data_dir)
    forecasts = DelayForecaster.fit(earlier).forecast(latest)
    key_cols = (*SAMPLE_KEY, "current_stop_number", "horizon")
    predictions = explode_predictions(forecasts, *key_cols, "last_delay AS baseline")
    return predictions.select(*key_cols, "actual", "baseline", "predicted")


def forecast_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute backtest metrics and the skill score against the baseline for each forecast horizon (stops ahead)."""
    predictions = backtest_latest_month(spark, data_dir).withColumnRenamed(
        "baseline", "last_delay"
    )
    metrics = regression_metrics(predictions, ["horizon"], BASELINE_MAE)
    return metrics.selectExpr("*", "1 - try_divide(mae, baseline_mae) AS skill")


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare backtest MAE across feature sets: all features, no weather, no median delay, and delays only."""
    earlier, latest = _backtest_samples(spark, data_dir)
    candidates = {
        name: CandidateModel(inputs=get_inputs_derived_from(features))
        for name, features in FEATURE_SETS.items()
    }
    train_candidates(earlier, list(candidates.values()), UNTIL_CONVERGED)

    test = latest if candidates["all"].model else latest.limit(0)
    predictions = (
        explode_predictions(
            DelayForecaster(candidate.model).forecast(test),
            f"'{name}' AS feature_set",
            f"{len(FEATURE_SETS[name])} AS n_features",
            "last_delay",
        )
        for name, candidate in candidates.items()
    )
    metrics = regression_metrics(
        reduce(DataFrame.union, predictions),
        ["feature_set", "n_features"],
        BASELINE_MAE,
    )
    metrics = checkpoint(
        metrics.select(
            "feature_set", "n_features", "predictions", "baseline_mae", "mae"
        )
    )
    mae_by_feature_set = dict(metrics.select("feature_set", "mae").collect())
    return metrics.withColumn(
        "mae_change", F.col("mae") - mae_by_feature_set.get("all", 0.0)
    )


def forecast_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a forecaster trained on all features and rank the features by permutation importance."""
    earlier, latest = split_latest_month(read_table(spark, data_dir, "training_rows"))
    effects = CategoryEffects.fit(earlier)
    extra_features = REMAINING_FEATURES
    train, test = (
        build_midpoint_samples(effects.apply(df), ["features"])
        for df in (earlier, latest)
    )
    featurise = partial(describe_history, further=extra_features)
    forecaster = DelayForecaster.fit(
        stage(featurise(train)), names=[*INPUT_NAMES, *extra_features]
    )
    if forecaster.model is None:
        return empty_table(spark, IMPORTANCE_FIELDS)
    return permutation_importance(
        test, lambda permuted: forecaster.forecast(featurise(permuted))
    )


def teacher_forcing_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much teacher forcing (feeding back actual delays) understates a stepwise forecaster's error."""
    earlier, latest = _backtest_samples(spark, data_dir)
    forecaster = StepwiseForecaster.fit(earlier)
    if forecaster is None:
        return empty_table(spark, _GAP_FIELDS)
    stack_args = ", ".join(
        f"'{mode}', {ratio}D" for mode, ratio in FORCING_MODES.items()
    )
    samples = latest.selectExpr(
        "*", f"stack({len(FORCING_MODES)}, {stack_args}) AS (mode, forcing_ratio)"
    )
    steps = explode_predictions(
        forecaster.forecast(samples), "mode", "forcing_ratio", "last_delay", "forced"
    )
    metrics = regression_metrics(
        steps,
        ["mode", "forcing_ratio"],
        BASELINE_MAE,
        "count_if(forced) AS forced_steps",
    )
    return metrics.select(*_GAP_FIELDS)
