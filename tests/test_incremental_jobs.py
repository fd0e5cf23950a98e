"""Test that incremental jobs skip completed work and recover from interruptions without losing or duplicating rows."""

from __future__ import annotations

import json
import random

import pytest

from railcast.operators.enrichment import EnrichedStopStore
from railcast.operators.weather import ReadingStore, split_readings
from railcast.plans import features_sql, ingestion_sql, journeys_sql
from railcast.plans.end_to_end import (
    raw_stops_to_forecaster,
    score_new_raw_month,
    train_on_chosen_months,
)
from railcast.plans.features import enrich_new_months
from railcast.plans.ingestion import upsert_weather_observations
from railcast.plans.journeys import upsert_route_registry
from tests.comparison import (
    assert_same_table,
    get_column_values,
    get_file_mtimes,
    rows,
    run_sql,
)
from tests.faults import stopped_before_committing
from tests.railway import (
    LONG_LINE,
    make_dataframe,
    journey,
    with_row_order,
    make_edge_case_tables,
    stations,
    write_tables,
)


def make_increasing_delay_journeys(month: str, num_trains: int) -> list[dict]:
    """Generate journeys with a synthetic signal: the delay increases by about 20 seconds per stop."""
    rng, stops = random.Random(month), []
    for train_no in range(num_trains):
        delays = [
            train_no + 20 * position + rng.randrange(5)
            for position in range(len(LONG_LINE))
        ]
        stops += journey(
            train_no, f"{month}-{1 + train_no % 28:02} 08:00", LONG_LINE, delays
        )
    return stops


def write_network(data_dir, stops: list[dict]) -> str:
    return write_tables(
        data_dir,
        stop_events=stops,
        stations=stations(),
        weather_sites=[],
        weather_observations=[],
    )


def test_enrichment_reprocesses_only_uncommitted_month(spark, odd_dir, tmp_path):
    with stopped_before_committing("stops/commits/2.json"):
        enrich_new_months(spark, odd_dir, str(tmp_path))
    interrupted_mtimes = get_file_mtimes(tmp_path)
    assert "202403" not in EnrichedStopStore(spark, str(tmp_path)).finished()

    resumed_df = enrich_new_months(spark, odd_dir, str(tmp_path))
    assert get_column_values(resumed_df, "written_by_run", "source_id") == [1, 1, 1, 2]
    completed_mtimes = get_file_mtimes(tmp_path)
    assert interrupted_mtimes.items() < completed_mtimes.items()
    assert not any(
        "source_id=202401" in str(path)
        for path in completed_mtimes.keys() - interrupted_mtimes.keys()
    )
    stored_df = EnrichedStopStore(spark, str(tmp_path)).table.read()
    assert_same_table(
        stored_df.toArrow(), run_sql(features_sql.ENRICH_STOP_EVENTS, odd_dir)
    )

    enrich_new_months(spark, odd_dir, str(tmp_path))
    assert get_file_mtimes(tmp_path) == completed_mtimes


def test_single_month_is_written_by_second_run(spark, tmp_path):
    summary_df = enrich_new_months(
        spark, write_network(tmp_path, journey(1, "2024-01-05 08:00"))
    )
    assert rows(summary_df, "written_by_run", "stops") == [(2, 7)]


def test_route_registry_upsert_is_idempotent(spark, odd_dir, tmp_path):
    upsert_route_registry(spark, odd_dir, str(tmp_path))
    initial_mtimes = get_file_mtimes(tmp_path)
    rerun_df = upsert_route_registry(spark, odd_dir, str(tmp_path))
    assert_same_table(
        rerun_df.toArrow(), run_sql(journeys_sql.UPSERT_ROUTE_REGISTRY, odd_dir)
    )
    assert get_file_mtimes(tmp_path) == initial_mtimes


def test_weather_upsert_handles_out_of_order_interleaved_and_duplicate_batches(
    spark, odd_dir, tmp_path
):
    readings = with_row_order(make_edge_case_tables()["weather_observations"])
    output_dir = tmp_path / "out"
    for index, batch in enumerate(
        [readings[200:], readings[1:250:2], readings[200:], readings[:200:2], []]
    ):
        previous_mtimes = get_file_mtimes(output_dir)
        data_dir = write_tables(
            tmp_path / f"delivery {index}", weather_observations=batch
        )
        upserted_df = upsert_weather_observations(spark, data_dir, str(output_dir))
        assert (get_file_mtimes(output_dir) == previous_mtimes) == (index in (2, 4))
    assert_same_table(
        upserted_df.toArrow(),
        run_sql(ingestion_sql.UPSERT_WEATHER_OBSERVATIONS, odd_dir),
    )
    _, rejected_df = split_readings(
        make_dataframe(spark, "weather_observations", readings)
    )
    assert get_column_values(
        ReadingStore(spark, str(output_dir)).quarantine(), "row_order"
    ) == get_column_values(rejected_df, "row_order")


def test_weather_upsert_ingests_appended_rows_after_interruption(
    spark, odd_dir, tmp_path
):
    # These row_order values are too close together to distinguish at double precision.
    readings = [
        row | {"row_order": 2**60 + index}
        for index, row in enumerate(make_edge_case_tables()["weather_observations"])
    ]
    output_dir = str(tmp_path / "out")
    data_dir = write_tables(tmp_path / "in", weather_observations=readings[:100])
    with stopped_before_committing("readings/commits/2.json"):
        upsert_weather_observations(spark, data_dir, output_dir)
    write_tables(tmp_path / "in", weather_observations=readings[100:])

    expected = run_sql(ingestion_sql.UPSERT_WEATHER_OBSERVATIONS, odd_dir)
    assert_same_table(
        upsert_weather_observations(spark, data_dir, output_dir).toArrow(), expected
    )
    quarantined_df = ReadingStore(spark, output_dir).quarantine()
    assert quarantined_df.count() == len(readings) - sum(
        expected["versions"].to_pylist()
    )


def test_end_to_end_pipeline_resumes_after_interruption(spark, tmp_path):
    stops = [
        *make_increasing_delay_journeys("2024-01", 50),
        *make_increasing_delay_journeys("2024-02", 40),
        *journey(99, "2024-02-01 09:00", [1, 2]),
    ]
    data_dir = write_network(tmp_path / "in", stops)
    output_dir = tmp_path / "out"
    with stopped_before_committing("training/edition-1/finished.json"):
        raw_stops_to_forecaster(spark, data_dir, str(output_dir))
    enriched_mtimes = get_file_mtimes(output_dir / "enriched")

    (summary,) = raw_stops_to_forecaster(spark, data_dir, str(output_dir)).collect()
    assert summary[:8] == (1082, 1080, 1080, 90, 90, 62, 9, 19)
    assert summary.test_mae < 0.5 * summary.baseline_mae
    assert get_file_mtimes(output_dir / "enriched") == enriched_mtimes

    completed_mtimes = get_file_mtimes(output_dir)
    assert raw_stops_to_forecaster(spark, data_dir, str(output_dir)).collect() == [
        summary
    ]
    assert get_file_mtimes(output_dir) == completed_mtimes


def test_scoring_new_month_uses_only_saved_state_and_journey_history(spark, tmp_path):
    prior_stops = make_increasing_delay_journeys("2024-01", 60)
    new_stops = make_increasing_delay_journeys("2024-02", 10)
    new_stops[-1] |= {"delay_arr": None, "relation": "never seen before"}
    output_dir = str(tmp_path / "out")
    scored_df = score_new_raw_month(
        spark, write_network(tmp_path / "in", prior_stops + new_stops), output_dir
    )
    pdf = scored_df.toPandas()
    assert (len(pdf), pdf["actual"].isna().sum()) == (70, 1)
    assert (pdf.predicted - pdf.actual).abs().mean() < 0.5 * (
        pdf.baseline - pdf.actual
    ).abs().mean()

    bundle_mtimes = get_file_mtimes(tmp_path / "out/bundle")
    perturbed = [
        stop | {"delay_arr": 5000, "delay_dep": 5000} if stop["ptcar_no"] > 4 else stop
        for stop in new_stops
    ]
    rescored_df = score_new_raw_month(
        spark, write_network(tmp_path / "tampered", prior_stops + perturbed), output_dir
    )
    assert rows(rescored_df, "row_order", "predicted") == rows(
        scored_df, "row_order", "predicted"
    )
    assert rows(rescored_df.select("actual").distinct()) == [(5000,)]
    assert get_file_mtimes(tmp_path / "out/bundle") == bundle_mtimes


def test_unselected_month_does_not_affect_training(spark, tmp_path):
    selected = [
        *make_increasing_delay_journeys("2024-01", 50),
        *make_increasing_delay_journeys("2024-03", 39),
        *journey(99, "2024-03-01 09:00"),
    ]
    incomplete = [
        stop | {"delay_dep": None}
        for stop in make_increasing_delay_journeys("2024-02", 20)
    ]
    january, february, march = rows(
        train_on_chosen_months(
            spark, write_network(tmp_path / "all", selected + incomplete)
        )
    )
    assert february == ("202402", 3, False, 20, 20, 0, 0, 0, None, None)
    assert (january[:5], march[:5]) == (
        ("202401", 1, True, 50, 50),
        ("202403", 2, True, 40, 39),
    )
    assert [a + b for a, b in zip(january[5:8], march[5:8])] == [62, 9, 19] and january[
        8
    ] < 0.5 * january[9]

    selected_results = rows(
        train_on_chosen_months(
            spark, write_network(tmp_path / "chosen", selected), str(tmp_path / "out")
        )
    )
    assert selected_results == [pytest.approx(january), pytest.approx(march)]
    metadata = json.loads((tmp_path / "out/model/trained_on.json").read_text())
    assert metadata == {
        "months": ["202401", "202403"],
        "validation_share": 0.1,
        "test_share": 0.2,
        "seed": 42,
    }
