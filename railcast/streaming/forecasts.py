"""Streaming delay forecasts using a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.models.forecaster import DelayForecaster
from railcast.models.history import featurise_single_stops
from railcast.models.regression import Hyperparameters
from railcast.operators.months import list_months
from railcast.operators.sequences import SAMPLE_WINDOW, DELAY, SAMPLE_KEY
from railcast.sources.files import read_json, write_json
from railcast.sources.tables import read_table
from railcast.sources.workspace import job_folder, run_once, stage
from railcast.streaming.feeds import FILES_PER_BATCH, append_to_table, read_feed

_OUTPUT_COLUMNS = (*SAMPLE_KEY, "current_stop_number", "next_station_id")


def _build_single_stop_samples(df: DataFrame, *columns: str) -> DataFrame:
    """Convert each row to a sample with a single-stop history and a one-stop forecast horizon."""
    return featurise_single_stops(
        df, *columns, f"{DELAY} AS last_delay", "array(1) AS horizon"
    )


def _train_and_save_model(df: DataFrame, model_dir: str) -> None:
    """Train a next-stop model on all but the latest month, and save it with the list of training months."""
    training_months = list_months(df)[:-1]
    next_delay = F.expr(f"array(lead({DELAY}) OVER ({SAMPLE_WINDOW}))")
    labelled_df = (
        df.where(F.col("source_id").isin(training_months))
        .withColumn("target", next_delay)
        .where("target[0] IS NOT NULL")
    )
    DelayForecaster.fit(
        stage(_build_single_stop_samples(labelled_df, "target")),
        Hyperparameters(bands=1),
    ).save(df.sparkSession, model_dir)
    write_json(df.sparkSession, f"{model_dir}/training_months.json", training_months)


def stream_next_stop_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Forecast the arrival delay at the train's next stop for each incoming stop record.

    The first run trains and saves a model on all but the latest month. The stream uses the saved model to score rows
    outside the training months. Rows are scored independently, so the query is stateless.
    """
    folder = job_folder(spark, "stream_next_stop_forecasts", output_dir)
    model_dir = run_once(
        spark,
        f"{folder}/model",
        lambda path: _train_and_save_model(
            read_table(spark, data_dir, "training_rows"), path
        ),
    )
    is_out_of_sample = ~F.col("source_id").isin(
        read_json(spark, f"{model_dir}/training_months.json")
    )
    stops_df = (
        read_feed(spark, data_dir, "training_rows", files_per_batch)
        .where(is_out_of_sample)
        .where("remaining_stops > 0")
    )
    forecasts_df = DelayForecaster.load(spark, model_dir).forecast(
        _build_single_stop_samples(stops_df, *_OUTPUT_COLUMNS)
    )
    output_df = forecasts_df.selectExpr(
        *_OUTPUT_COLUMNS, "last_delay AS baseline", "forecast[0] AS predicted"
    )
    return append_to_table(output_df, f"{folder}/forecasts", ["source_id"])
