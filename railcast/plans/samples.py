"""Jobs that prepare the training table for a sequence model: split, scale, cut, batch and pad."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from railcast.operators.batches import batch_at_random, batch_in_order, pad_batches
from railcast.operators.datasets import (
    build_midpoint_samples,
    write_feature_order,
    split_dataset,
    split_summary,
)
from railcast.operators.lookups import join_by_shuffle
from railcast.operators.months import split_latest_month
from railcast.operators.packing import unpack
from railcast.operators.profiling import require_populated_columns
from railcast.operators.scaling import SCALED_FEATURES, MinMaxScale
from railcast.operators.sequences import (
    DELAY,
    SAMPLE_KEY,
    target_slice_sql,
    history_slice_sql,
    with_random_cut,
    journey_sizes,
    filter_by_min_stops,
    pack_rows,
    summarize_at_every_cut,
    with_previous_delays,
)
from railcast.operators.splits import SPLITS, compute_random_split
from railcast.session import run_concurrently
from railcast.sources.files import write_json
from railcast.sources.schemas import TRAINING_FIELDS
from railcast.sources.tables import read_table, write_table
from railcast.sources.workspace import checkpoint, job_folder

log = logging.getLogger(__name__)


def split_by_journey(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Randomly split the training table 70/10/20, keeping each journey in one split, and write each split's rows.

    Returns one row per journey. Row counts per split are logged and written to ``row_counts.json``.
    """
    training_rows = read_table(spark, data_dir, "training_rows")
    job_dir = job_folder(spark, "split_by_journey", output_dir)
    split = compute_random_split(training_rows)
    observation = Observation()
    count_exprs = (F.expr(f"count_if(split = '{name}') AS {name}") for name in SPLITS)
    split_rows = split.assign(training_rows).observe(observation, *count_exprs)
    write_table(split_rows, f"{job_dir}/rows", partition_by=["split"])
    write_json(spark, f"{job_dir}/row_counts.json", observation.get)
    log.info("rows per split: %s", observation.get)
    return split.assign(journey_sizes(training_rows))


def scale_training_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a min-max scaler on the training split only, then scale the continuous features of all splits."""
    training_rows = read_table(spark, data_dir, "training_rows")
    training_rows = compute_random_split(training_rows).assign(training_rows)
    scaler = MinMaxScale.fit(training_rows.where("split = 'train'"))
    scaler.save(spark, job_folder(spark, "scale_training_features", output_dir))
    return scaler.apply(training_rows).select(
        *SAMPLE_KEY, "current_stop_number", "split", *SCALED_FEATURES
    )


def scale_new_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale the latest month with a saved scaler fitted on earlier months, and count out-of-range values."""
    prior_months, latest_month = split_latest_month(
        read_table(spark, data_dir, "training_rows")
    )
    job_dir = job_folder(spark, "scale_new_month", output_dir)
    MinMaxScale.fit(prior_months).save(spark, job_dir)
    scaler = MinMaxScale.load(spark, job_dir)
    scaled_rows = scaler.apply(
        latest_month.withColumn("outside_range", scaler.count_outside())
    )
    return scaled_rows.select(
        *SAMPLE_KEY, "current_stop_number", *SCALED_FEATURES, "outside_range"
    )


def journey_feature_matrices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a float32 feature matrix and delay vector per journey with enough stops, and save the feature order."""
    journeys = filter_by_min_stops(
        pack_rows(read_table(spark, data_dir, "training_rows"), ["features"])
    )
    write_feature_order(
        spark, job_folder(spark, "journey_feature_matrices", output_dir)
    )
    return journeys.selectExpr(
        *SAMPLE_KEY, "n_stops", "features", f"CAST({DELAY} AS ARRAY<FLOAT>) AS delays"
    )


def cut_journey_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut each journey with enough stops at a random stop into a history (stations and delays) and target delays."""
    journeys = filter_by_min_stops(
        pack_rows(read_table(spark, data_dir, "training_rows"), ["current_station_id"])
    )
    return with_random_cut(journeys).selectExpr(
        *SAMPLE_KEY,
        "n_stops",
        "cut",
        f"{history_slice_sql('current_station_id')} AS history_stations",
        f"{history_slice_sql(DELAY)} AS history_delays",
        f"{target_slice_sql(DELAY)} AS target",
    )


def prepare_sequence_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the forecaster's samples (scaled history matrices and target delays), partitioned by split.

    The scaler, the feature order and the size and shape of each split are saved alongside them. Journeys too short
    for a sample are kept, with null cut, history and target.
    """
    training_rows = read_table(spark, data_dir, "training_rows")
    _, dataset = run_concurrently(
        spark,
        lambda: require_populated_columns(training_rows, TRAINING_FIELDS),
        lambda: split_dataset(training_rows),
    )
    job_dir = job_folder(spark, "prepare_sequence_dataset", output_dir)
    journeys = dataset.journeys.selectExpr(
        *SAMPLE_KEY,
        "n_stops",
        "split",
        "cut",
        "history",
        "CAST(target AS ARRAY<FLOAT>) AS target",
    )
    saved_samples = write_table(journeys, f"{job_dir}/samples", partition_by=["split"])
    dataset.scale.save(spark, job_dir)
    write_feature_order(spark, job_dir)
    summary = [row.asDict() for row in split_summary(saved_samples).collect()]
    write_json(spark, f"{job_dir}/summary.json", summary)
    log.info("samples per split: %s", summary)
    return saved_samples


def summarize_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report journey, row and sample counts and sample sizes per split, without building the samples."""
    journeys = checkpoint(journey_sizes(read_table(spark, data_dir, "training_rows")))
    return split_summary(
        compute_random_split(journeys).assign(with_random_cut(journeys))
    )


def assign_sample_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the samples into batches of 256: in key order for evaluation, and shuffled for training."""
    samples = filter_by_min_stops(
        journey_sizes(read_table(spark, data_dir, "training_rows"))
    ).select(*SAMPLE_KEY)
    return batch_at_random(batch_in_order(samples))


def pad_sequence_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build zero-padded batches of samples cut at the midpoint, each ordered by descending history length."""
    samples = build_midpoint_samples(
        read_table(spark, data_dir, "training_rows"), ["features"]
    )
    return pad_batches(
        join_by_shuffle(
            samples, batch_in_order(samples.select(*SAMPLE_KEY)), SAMPLE_KEY
        )
    )


def summarize_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each journey's history into a fixed set of features at every valid cut point."""
    return summarize_at_every_cut(read_table(spark, data_dir, "training_rows"))


def teacher_forced_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode samples cut at the midpoint into one row per target stop, with the previous ground-truth delay."""
    samples = build_midpoint_samples(
        read_table(spark, data_dir, "training_rows"), ["current_stop_number"]
    )
    columns = (
        *SAMPLE_KEY,
        "current_stop_number",
        "cut",
        "horizon",
        "last_delay",
        "previous_delay",
    )
    return unpack(
        with_previous_delays(samples).withColumnRenamed("target", "actual"),
        *columns,
        "actual",
    )
