"""Jobs that evaluate the baseline forecasts a trained model must outperform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.models.carryover import fit_carryover, forecast_with_carryover
from railcast.operators.batches import batch_in_order
from railcast.operators.datasets import build_midpoint_samples
from railcast.operators.lookups import Lookup
from railcast.operators.medians import median_from_counts, value_counts
from railcast.operators.metrics import (
    padded_metrics,
    explode_predictions,
    regression_metrics,
    with_baseline_forecast,
)
from railcast.operators.months import split_latest_month
from railcast.operators.sequences import (
    MIN_HISTORY,
    SAMPLE_KEY,
    explode_cuts,
    pack_rows,
    to_samples,
)
from railcast.sources.tables import read_table, write_table
from railcast.sources.workspace import job_folder


def _baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the last known delay with each target at every cut. These rows are aggregated before being shuffled."""
    samples = to_samples(
        explode_cuts(pack_rows(read_table(spark, data_dir, "training_rows")))
    )
    return explode_predictions(
        with_baseline_forecast(samples), "source_id", "cut", "horizon"
    )


def baseline_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly metrics for the baseline, which repeats the last known arrival delay for all remaining stops."""
    journey_count_expr = f"count_if(cut = {MIN_HISTORY} AND horizon = 1) AS journeys"
    metrics = regression_metrics(
        _baseline_predictions(spark, data_dir), ["source_id"], journey_count_expr
    )
    return metrics.select(
        "source_id", "journeys", "predictions", "mae", "mse", "rmse", "r2"
    )


def baseline_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the last-known-delay baseline by forecast horizon (number of stops ahead)."""
    errors = _baseline_predictions(spark, data_dir).selectExpr(
        "horizon", "predicted - actual AS error", "abs(predicted - actual) AS distance"
    )
    summary = median_from_counts(
        value_counts(errors, ["horizon"], "distance", F.sum("error").alias("signed")),
        ["horizon"],
        "distance",
        "median_abs_error",
        "sum(frequency) AS predictions",
        "sum(signed) / sum(frequency) AS bias",
        "sum(distance * frequency) / sum(frequency) AS mae",
        "sqrt(sum(distance * distance * frequency) / sum(frequency)) AS rmse",
    )
    return summary.select(
        "horizon", "predictions", "bias", "mae", "rmse", "median_abs_error"
    )


def padded_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-batch baseline metrics both with padding, as a training log would report them, and without."""
    samples = build_midpoint_samples(
        read_table(spark, data_dir, "training_rows")
    ).select(*SAMPLE_KEY, "last_delay", "target")
    return padded_metrics(with_baseline_forecast(batch_in_order(samples)))


def fit_station_delay_carryover(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save per-station regressions of arrival delay on the previous delay, excluding the latest month."""
    prior_months, _ = split_latest_month(read_table(spark, data_dir, "training_rows"))
    folder = job_folder(spark, "fit_station_delay_carryover", output_dir)
    return write_table(fit_carryover(prior_months), f"{folder}/coefficients")


def recursive_delay_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest month recursively, feeding each prediction into the next station's carryover model."""
    prior_months, latest_month = split_latest_month(
        read_table(spark, data_dir, "training_rows")
    )
    forecasts = forecast_with_carryover(
        latest_month, Lookup.of(fit_carryover(prior_months))
    )
    return explode_predictions(forecasts, *SAMPLE_KEY, "current_stop_number", "horizon")
