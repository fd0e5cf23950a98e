"""Test that the forecasters learn the available signal without data leakage."""

from __future__ import annotations

import json

import numpy as np
import pytest

from railcast.models.forecaster import DelayForecaster, train_candidates
from railcast.models.history import (
    INPUT_NAMES,
    describe_history,
    get_inputs_derived_from,
)
from railcast.models.regression import (
    CandidateModel,
    LinearModel,
    Hyperparameters,
    train,
)
from railcast.models.training import UNTIL_CONVERGED, StoppingRule, CachedTrainingData
from railcast.operators.datasets import build_midpoint_samples
from railcast.plans import forecasting
from railcast.sources.schemas import FEATURES
from tests.comparison import rows
from tests.railway import (
    make_dataframe,
    make_training_journey,
    make_wind_delayed_journeys,
    write_tables,
)


@pytest.fixture(scope="module")
def windy_rows():
    return make_wind_delayed_journeys("202307", 300) + make_wind_delayed_journeys(
        "202312", 100
    )


@pytest.fixture(scope="module")
def windy_dir(windy_rows, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("windy"), training_rows=windy_rows)


@pytest.fixture(scope="module")
def lone_journey_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("lone"),
        training_rows=make_training_journey("202312", 0, [*range(10)]),
    )


def test_training_stops_after_ten_rounds_without_improvement_or_at_max_rounds():
    rule = StoppingRule()
    assert not rule.is_met([3.0, 2.0, *[2.0] * 9])
    assert rule.is_met([3.0, 2.0, *[2.0] * 10])
    assert rule.best_round([3.0, 2.0, 2.0]) == 2
    assert rule.is_met([100.0 - index for index in range(70)])
    assert not rule.is_met([None] * 69)


def test_tree_aggregation_sums_all_partitions(spark):
    with CachedTrainingData(spark.range(1000, numPartitions=20)) as dataset:
        total = dataset.total(
            lambda batches: np.array(
                [1, sum(sum(batch["id"].to_pylist()) for batch in batches)]
            )
        )
    assert total.tolist() == [20, sum(range(1000))]


def test_regression_fits_median_and_ignores_outliers_and_held_out_rows(spark):
    examples_df = spark.range(2000).selectExpr(
        "array(double(id % 97), double('nan'), 4D) AS inputs",
        "id >= 1500 AS held_out",
        "array(3D * (id % 97) + 7 + if(id % 10 = 0 OR held_out, 50000, 0), -2D * (id % 97)) AS labels",
        "array(0, 1) AS bands",
        "0 AS offset",
    )
    candidate = CandidateModel(
        Hyperparameters(ridge=1e-6, smoothing_seconds=0.01, step_size=1.0, bands=2)
    )
    train(
        examples_df,
        ["x", "missing", "constant"],
        [candidate],
        StoppingRule(max_rounds=2),
    )
    train_only = CandidateModel(candidate.settings)
    train(
        examples_df.where("NOT held_out"),
        ["x", "missing", "constant"],
        [train_only],
        StoppingRule(max_rounds=12),
    )

    assert [row["train_mae"] for row in candidate.curve] == [
        row["train_mae"] for row in train_only.curve[:2]
    ]
    assert train_only.model.intercepts == pytest.approx([7, 0], abs=0.05)
    np.testing.assert_allclose(
        train_only.model.weights, [[3, 0, 0], [-2, 0, 0]], atol=0.001
    )


def test_training_without_validation_stops_on_convergence(spark, windy_rows):
    candidate = CandidateModel()
    samples_df = describe_history(
        build_midpoint_samples(
            make_dataframe(spark, "training_rows", windy_rows), ["features"]
        )
    )
    train_candidates(samples_df, [candidate], UNTIL_CONVERGED)
    errors = np.array([metrics["train_mae"] for metrics in candidate.curve])
    *earlier_changes, last_change = np.abs(np.diff(errors)) / errors[:-1]
    assert (
        last_change < UNTIL_CONVERGED.tolerance <= min(earlier_changes)
        and len(errors) < UNTIL_CONVERGED.max_rounds
    )


def test_inputs_summarize_only_stops_before_cutoff(spark):
    training_df = make_dataframe(
        spark, "training_rows", make_training_journey("a", 0, [10, 70, 40, *[999] * 7])
    )
    inputs = dict(
        zip(
            INPUT_NAMES,
            describe_history(build_midpoint_samples(training_df, ["features"]))
            .first()
            .inputs,
        )
    )
    expected = {
        "arrival_delay_seconds": 40,
        "min_delay": 10,
        "max_delay": 70,
        "mean_delay": 40,
        "delay_trend": 15,
    }
    assert {name: inputs[name] for name in expected} == expected


def test_every_input_maps_to_its_source_features():
    assert get_inputs_derived_from(FEATURES) == list(INPUT_NAMES)
    assert get_inputs_derived_from([]) == []
    assert get_inputs_derived_from(["temperature"]) == ["temperature"]


def test_forecaster_generalizes_synthetic_signal_to_held_out_journeys(
    spark, windy_dir, tmp_path
):
    evaluation = forecasting.train_and_evaluate_forecaster(
        spark, windy_dir, str(tmp_path)
    )
    metrics = {row.split: row for row in evaluation.collect()}
    assert {name: row.samples for name, row in metrics.items()} == {
        "train": 280,
        "validation": 40,
        "test": 80,
    }
    assert metrics["test"].mae < 0.3 * metrics["test"].baseline_mae
    assert all(
        row.mae <= row.rmse == pytest.approx(row.mse**0.5) for row in metrics.values()
    )
    curve = json.loads((tmp_path / "model/learning_curve.json").read_text())
    best_metrics = min(curve, key=lambda round_metrics: round_metrics["val_mae"])
    for name in ("mae", "mse", "rmse", "r2"):
        evaluation = metrics["train"][name], metrics["validation"][name]
        assert (
            best_metrics[f"train_{name}"],
            best_metrics[f"val_{name}"],
        ) == pytest.approx(evaluation, abs=1e-6)


def test_learning_curve_ends_ten_rounds_after_best_round(spark, medium_dir):
    rounds, train_errors, val_errors, is_best = zip(
        *rows(forecasting.early_stopping_curve(spark, medium_dir))
    )
    best_round = val_errors.index(min(val_errors)) + 1
    assert rounds == tuple(range(1, min(best_round + 10, 70) + 1))
    assert is_best == tuple(round_number == best_round for round_number in rounds)
    assert train_errors[-1] < train_errors[0]


def test_future_delays_do_not_leak_into_test_predictions(
    spark, windy_rows, windy_dir, tmp_path
):
    exported_df = forecasting.export_test_predictions(
        spark, windy_dir, str(tmp_path / "out")
    )
    before = rows(exported_df)
    assert (
        rows(
            spark.read.csv(
                str(tmp_path / "out/predictions"), exported_df.schema, header=True
            )
        )
        == before
    )

    cutoffs = {row[:2]: row[4] for row in before}
    perturbed = [
        (
            row
            | {
                "arrival_delay_seconds": 9999,
                "departure_delay_seconds": 9999,
                "temperature": 99.0,
            }
            if row["current_stop_number"]
            >= cutoffs.get((row["source_id"], row["journey_id"]), 99)
            else row
        )
        for row in windy_rows
    ]
    after = rows(
        forecasting.export_test_predictions(
            spark, write_tables(tmp_path / "in", training_rows=perturbed)
        )
    )
    assert {row[6] for row in after} == {9999}
    assert [row[7] for row in after] == pytest.approx([row[7] for row in before])


def test_tuning_saves_trial_with_lowest_validation_mae(spark, windy_dir, tmp_path):
    trials = (
        forecasting.tune_delay_forecaster(spark, windy_dir, str(tmp_path))
        .orderBy("trial_id")
        .collect()
    )
    (best,) = (trial for trial in trials if trial.is_best)
    assert [trial.trial_id for trial in trials] == list(range(10))
    assert len({trial.params for trial in trials}) == 10
    assert all(
        1 <= trial.rounds <= 20 and trial.baseline_mae == best.baseline_mae
        for trial in trials
    )
    assert best.val_mae == min(trial.val_mae for trial in trials) < best.baseline_mae
    assert json.loads((tmp_path / "best_trial.json").read_text())[
        "settings"
    ] == json.loads(best.params)
    assert (
        len(DelayForecaster.load(spark, str(tmp_path / "model")).model.weights)
        == json.loads(best.params)["bands"]
    )


def test_backtest_beats_baseline_on_synthetic_data(spark, medium_dir):
    horizon_metrics = (
        forecasting.forecast_error_by_horizon(spark, medium_dir)
        .orderBy("horizon")
        .collect()
    )
    assert [row.horizon for row in horizon_metrics] == list(
        range(1, len(horizon_metrics) + 1)
    )
    assert all(row.skill > 0 for row in horizon_metrics[:6])


def test_forecasts_are_finite_on_edge_case_rows(strict_spark, odd_dir):
    predictions = forecasting.backtest_latest_month(strict_spark, odd_dir).toPandas()[
        "predicted"
    ]
    assert len(predictions) > 0 and np.isfinite(predictions).all()


def test_ablation_identifies_predictive_feature_groups(
    spark, windy_rows, windy_dir, tmp_path
):
    mae = dict(
        rows(forecasting.feature_group_ablation(spark, windy_dir), "feature_set", "mae")
    )
    assert mae["all"] < 0.8 * min(mae["no_weather"], mae["delays_only"])

    no_wind_dir = write_tables(
        tmp_path, training_rows=[row | {"wind_peak_gust": 0.0} for row in windy_rows]
    )
    no_wind_mae = dict(
        rows(
            forecasting.feature_group_ablation(spark, no_wind_dir), "feature_set", "mae"
        )
    )
    assert (no_wind_mae["no_weather"], no_wind_mae["delays_only"]) == pytest.approx(
        (mae["no_weather"], mae["delays_only"])
    )


def test_feature_importance_identifies_predictive_numeric_and_categorical_features(
    spark, windy_rows, tmp_path
):
    # Service 1 adds ten more seconds of delay per stop than services 0 and 2, which is nonlinear in the category code.
    records = [
        row | {"train_service_number": row["journey_id"] % 3} for row in windy_rows
    ]
    for row in records:
        row["arrival_delay_seconds"] += (
            10 * row["current_stop_number"] * (row["train_service_number"] == 1)
        )
    ranked = forecasting.forecast_feature_importance(
        spark, write_tables(tmp_path, training_rows=records)
    ).collect()
    importance = {row.feature: row.mae_increase for row in ranked}
    assert (
        sorted(importance) == sorted(FEATURES)
        and ranked[0].mae < 0.3 * ranked[0].baseline_mae
    )
    assert (
        importance["wind_peak_gust"] > importance["train_service_number"] > 3
        and importance["temperature"] == 0
    )
    sorted_rows = sorted(ranked, key=lambda row: (-row.mae_increase, row.feature))
    assert [row.importance_rank for row in sorted_rows] == list(range(1, 32))


def test_teacher_forcing_understates_autoregressive_error(spark, windy_dir):
    unforced, mixed, forced = (
        forecasting.teacher_forcing_gap(spark, windy_dir)
        .orderBy("forcing_ratio")
        .collect()
    )
    assert unforced.baseline_mae > unforced.mae > mixed.mae > forced.mae
    assert (unforced.forced_steps, forced.forced_steps) == (0, forced.predictions - 100)
    assert mixed.forced_steps / forced.forced_steps == pytest.approx(
        mixed.forcing_ratio, abs=0.06
    )


def test_backtest_falls_back_to_baseline_without_prior_months(spark, lone_journey_dir):
    predictions = rows(
        forecasting.backtest_latest_month(spark, lone_journey_dir),
        "horizon",
        "actual",
        "predicted",
    )
    assert predictions == [(horizon, horizon + 3, 2.0) for horizon in range(1, 7)]


@pytest.mark.parametrize(
    "job",
    [
        forecasting.early_stopping_curve,
        forecasting.export_test_predictions,
        forecasting.tune_delay_forecaster,
        forecasting.feature_group_ablation,
        forecasting.teacher_forcing_gap,
    ],
)
def test_job_returns_no_rows_without_training_samples(spark, lone_journey_dir, job):
    assert job(spark, lone_journey_dir).collect() == []


def test_predict_sums_terms_in_order_without_intermediate_array_per_band(spark, capsys):
    model = LinearModel(
        ["a", "b"], [[0.0, 1.0, 0.3]] * 2, [0.1, -0.7], [[0.2, -1e-3], [1e9, 1 / 3]]
    )
    inputs_df = spark.range(1).selectExpr("array(id + 5D, double('nan')) AS inputs")
    predictions_df = model.predict(inputs_df, "bands").select("bands")
    assert predictions_df.first().bands == [
        0.1 + 0.2 + 0.3 * -1e-3,
        -0.7 + 1e9 + 0.3 * (1 / 3),
    ]
    predictions_df.explain()
    assert capsys.readouterr().out.count("zip_with") == 1
