"""Tests for splits, scaling, cuts, batches and metrics. Sampling is checked by distribution and against brute force."""

from __future__ import annotations

import json
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from railcast.operators.metrics import explode_predictions, regression_metrics
from railcast.operators.scaling import SCALED_FEATURES, MinMaxScale
from railcast.operators.sequences import (
    SAMPLE_KEY,
    with_random_cut,
    pack_rows,
    to_samples,
)
from railcast.operators.splits import SplitConfig, compute_random_split
from railcast.plans import samples
from railcast.sources.schemas import FEATURES
from tests.comparison import rows
from tests.railway import NAN, make_dataframe, make_training_journey


def training_rows(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/training_rows.parquet").sort_values(
        [*SAMPLE_KEY, "current_stop_number"]
    )


def min_max_scale_with_pandas(pdf: pd.DataFrame) -> pd.DataFrame:
    train = pdf.loc[pdf["split"] == "train", list(SCALED_FEATURES)]
    return pdf.assign(
        **(
            (pdf[train.columns] - train.min())
            / (train.max() - train.min()).replace(0, 1)
        )
    )


def keys(spark, count: int):
    return spark.range(count).selectExpr(
        "string(id % 2) AS source_id", "id DIV 2 AS journey_id"
    )


@pytest.mark.parametrize(
    "journeys, sizes",
    [
        (0, [0, 0, 0]),
        (1, [0, 0, 1]),
        (3, [2, 0, 1]),
        (10, [7, 1, 2]),
        (90, [62, 9, 19]),
    ],
)
def test_splits_have_exact_sizes(strict_spark, journeys, sizes):
    df = keys(strict_spark, journeys)
    split = compute_random_split(df)
    assert list(split.sizes.values()) == sizes
    assert Counter(row.split for row in split.assign(df).collect()) == Counter(
        split.sizes
    )


def test_split_is_uncorrelated_with_key_and_independent_of_partitioning(
    spark, strict_spark
):
    df = keys(spark, 4000)
    repartitioned_df = keys(strict_spark, 4000).repartition(5)
    assigned_df = compute_random_split(df).assign(df)
    assert rows(assigned_df) == rows(
        compute_random_split(repartitioned_df).assign(repartitioned_df)
    )
    assert rows(assigned_df) != rows(
        compute_random_split(df, SplitConfig(seed=1)).assign(df)
    )
    correlations = assigned_df.selectExpr(
        *(f"corr(int(split = 'train'), int({name}))" for name in SAMPLE_KEY)
    ).first()
    assert np.abs(correlations).max() < 0.05


def test_each_split_gets_all_rows_of_its_journeys(spark, odd_dir, tmp_path):
    journeys_df = samples.split_by_journey(spark, odd_dir, str(tmp_path))
    output_df = spark.read.parquet(str(tmp_path / "rows"))
    assert rows(output_df.groupBy(*SAMPLE_KEY, "split").count()) == rows(
        journeys_df, *SAMPLE_KEY, "split", "n_stops"
    )
    reported_counts = json.loads((tmp_path / "row_counts.json").read_text())
    assert reported_counts == dict(rows(output_df.groupBy("split").count()))
    assert sum(reported_counts.values()) == len(training_rows(odd_dir))


def test_scaling_does_not_clip_and_handles_constant_and_all_nan_columns(
    spark, tmp_path
):
    schema = "varied double, constant double, empty double"
    train_df = spark.createDataFrame(
        [(10.0, 3.0, NAN), (20.0, 3.0, NAN), (NAN, 3.0, NAN)], schema
    )
    MinMaxScale.fit(train_df, train_df.columns).save(spark, str(tmp_path))
    scaler = MinMaxScale.load(spark, str(tmp_path))
    test_df = spark.createDataFrame([(25.0, 5.0, 1.0)], schema)
    assert rows(
        scaler.apply(test_df.withColumn("outside", scaler.count_outside()))
    ) == [(1.5, 2.0, None, 2)]


def test_scaler_is_fit_on_train_split_only(spark, odd_dir):
    actual = (
        samples.scale_training_features(spark, odd_dir)
        .orderBy(*SAMPLE_KEY, "current_stop_number")
        .toPandas()
    )
    expected = min_max_scale_with_pandas(
        training_rows(odd_dir).assign(split=actual["split"].to_numpy())
    )
    np.testing.assert_allclose(
        actual[list(SCALED_FEATURES)], expected[list(SCALED_FEATURES)]
    )


def test_cuts_are_uniform_over_the_allowed_positions(spark):
    df = keys(spark, 9000).selectExpr(
        "*", "array(9, 10, 13)[int(journey_id % 3)] AS n_stops"
    )
    counts = {
        (n, cut): count
        for n, cut, count in with_random_cut(df)
        .groupBy("n_stops", "cut")
        .count()
        .collect()
    }
    expected = {
        (9, None): 3000,
        (10, 3): 1500,
        (10, 4): 1500,
        **{(13, cut): 600 for cut in range(3, 8)},
    }
    assert counts == pytest.approx(expected, rel=0.12)


def test_stop_at_cut_is_excluded_from_history_and_target(spark, odd_dir):
    journeys = {
        key: stops
        for key, stops in training_rows(odd_dir).groupby(SAMPLE_KEY)
        if len(stops) >= 10
    }
    cut_samples = samples.cut_journey_sequences(spark, odd_dir).collect()
    assert len(cut_samples) == len(journeys)
    for sample in cut_samples:
        stops = journeys[sample.source_id, sample.journey_id]
        delays = stops["arrival_delay_seconds"].tolist()
        assert 3 <= sample.cut <= len(delays) - 6
        assert (sample.history_delays, sample.target) == (
            delays[: sample.cut],
            delays[sample.cut + 1 :],
        )
        assert (
            sample.history_stations
            == stops["current_station_id"].tolist()[: sample.cut]
        )


@pytest.mark.parametrize(
    "gap, target", [(1, [4, 5, 6, 7, 8, 9]), (0, [3, 4, 5, 6, 7, 8, 9])]
)
def test_gap_between_history_and_target_is_configurable(spark, gap, target):
    journeys_df = pack_rows(
        make_dataframe(
            spark, "training_rows", make_training_journey("a", 0, [*range(10)])
        )
    )
    sample = to_samples(journeys_df.selectExpr("*", "3 AS cut"), gap).first()
    assert (sample.last_delay, sample.target, len(sample.horizon)) == (
        2,
        target,
        len(target),
    )


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_sequence_dataset_matches_pandas_reference(request, spark, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    actual = {
        row[:2]: row
        for row in samples.prepare_sequence_dataset(
            spark, data_dir, str(tmp_path)
        ).collect()
    }
    pdf = training_rows(data_dir)
    pdf = min_max_scale_with_pandas(
        pdf.assign(
            split=[actual[key].split for key in zip(pdf.source_id, pdf.journey_id)]
        )
    )

    assert len(actual) == pdf.groupby(SAMPLE_KEY).ngroups
    for key, stops in pdf.groupby(SAMPLE_KEY):
        sample = actual[key]
        assert sample.n_stops == len(stops)
        if len(stops) < 10:
            assert (sample.cut, sample.history, sample.target) == (None, None, None)
            continue
        history = stops[list(FEATURES)].to_numpy(np.float32)[: sample.cut]
        np.testing.assert_array_equal(np.array(sample.history, np.float32), history)
        assert (
            sample.target == stops["arrival_delay_seconds"].tolist()[sample.cut + 1 :]
        )

    assert json.loads((tmp_path / "features.json").read_text()) == list(FEATURES)
    stored_summary = sorted(
        tuple(split.values())
        for split in json.loads((tmp_path / "summary.json").read_text())
    )
    assert stored_summary == rows(samples.summarize_splits(spark, data_dir))
    assert {split: n_stops for split, _, n_stops, *_ in stored_summary} == pdf[
        "split"
    ].value_counts().to_dict()


def test_shuffled_batch_positions_are_a_random_permutation(strict_spark, medium_dir):
    batches = rows(samples.assign_sample_batches(strict_spark, medium_dir))
    n_samples = (training_rows(medium_dir).groupby(SAMPLE_KEY).size() >= 10).sum()
    positions = [divmod(index, 256) for index in range(n_samples)]
    assert [row[2:5] for row in batches] == [
        (*pos, min(256, n_samples - 256 * pos[0])) for pos in positions
    ]
    assert sorted(row[5:] for row in batches) == positions
    assert (
        abs(
            np.corrcoef(range(n_samples), [256 * row[5] + row[6] for row in batches])[
                0, 1
            ]
        )
        < 0.1
    )


def test_regression_metrics_for_varying_and_constant_targets(spark):
    forecasts = [("a", [1, 2, 3], [1.0, 2.0, 5.0]), ("constant", [4, 4], [4.0, 5.0])]
    df = spark.createDataFrame(
        forecasts, "name string, target array<bigint>, forecast array<double>"
    )
    varying_metrics, constant_metrics = rows(
        regression_metrics(explode_predictions(df, "name"), ["name"])
    )
    assert varying_metrics[1:] == pytest.approx((3, 2 / 3, 4 / 3, 1.1547005, -1))
    assert constant_metrics[-1] is None


def test_forecast_length_mismatch_raises(spark):
    with pytest.raises(Exception, match="differ in shape"):
        explode_predictions(
            spark.sql("SELECT array(1, 2) AS target, array(1D) AS forecast")
        ).collect()
