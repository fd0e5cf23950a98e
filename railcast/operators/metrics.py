"""Forecast error metrics, with errors measured in seconds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.operators.packing import unpack

BASELINE_MAE = "avg(abs(double(last_delay) - actual)) AS baseline_mae"


def with_baseline_forecast(samples: DataFrame) -> DataFrame:
    """Add a naive baseline ``forecast`` that repeats the last known delay for all remaining stops."""
    return samples.selectExpr(
        "*", "array_repeat(double(last_delay), size(target)) AS forecast"
    )


def explode_predictions(samples: DataFrame, *columns: str) -> DataFrame:
    """Return one row per target with ``columns``, ``actual`` and ``predicted``.

    The query fails if ``forecast`` and ``target`` differ in length.
    """
    validated = samples.selectExpr(
        *columns,
        "target AS actual",
        "if(array_size(forecast) <=> array_size(target), forecast,"
        " raise_error('forecasts and targets differ in shape')) AS predicted",
    )
    return unpack(validated, *validated.columns)


def regression_metrics(
    predictions: DataFrame, group_cols: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Compute the ``predictions`` count, ``mae``, ``mse``, ``rmse``, ``r2`` and any ``extra_aggs`` per group.

    ``r2`` is null for constant targets.
    """
    return (
        predictions.selectExpr("*", "double(predicted) - actual AS error")
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS predictions"),
            F.expr("avg(abs(error)) AS mae"),
            F.expr("avg(error * error) AS mse"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
            F.expr(
                "1 - try_divide(avg(error * error), if(min(actual) < max(actual), var_pop(actual), 0)) AS r2"
            ),
            *map(F.expr, extra_aggs),
        )
    )


def padded_metrics(batched: DataFrame) -> DataFrame:
    """Compute metrics per zero-padded batch and return their average weighted by batch size, as in a training log.

    Padding cells have zero error, so they are counted without being materialized. ``unpadded_mae`` shows how much
    padding understates the error.
    """
    predictions = explode_predictions(
        batched, "batch_id", "batch_size", "size(target) AS target_length"
    )
    unpadded = regression_metrics(
        predictions,
        ["batch_id", "batch_size"],
        "batch_size * bigint(max(target_length)) AS cells",
        "avg(actual) AS mean",
        "if(min(actual) < max(actual), var_pop(actual), 0) AS variance",
    )
    padded = unpadded.selectExpr("*", "predictions / cells AS filled").selectExpr(
        "*",
        "mae * filled AS padded_mae",
        "mse * filled AS padded_mse",
        "sqrt(mse * filled) AS padded_rmse",
        "1 - try_divide(mse, variance + (1 - filled) * mean * mean) AS padded_r2",
    )
    return padded.selectExpr(
        "count(*) AS batches",
        "coalesce(sum(batch_size), 0) AS samples",
        "coalesce(sum(cells), 0) AS cells",
        "coalesce(sum(cells - predictions), 0) AS padding_cells",
        *(
            f"sum(batch_size * padded_{name}) / sum(batch_size) FILTER (WHERE padded_{name} IS NOT NULL) AS {name}"
            for name in ("mae", "mse", "rmse", "r2")
        ),
        "sum(mae * predictions) / sum(predictions) AS unpadded_mae",
    )
