"""Tests that streaming jobs converge to the batch result regardless of arrival order or interruptions."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from railcast.catalog import discover_jobs
from railcast.sources.tables import read_table
from railcast.streaming.forecasts import stream_next_stop_forecasts
from railcast.streaming.journeys import stream_journey_progress, stream_valid_journeys
from railcast.streaming.stations import stream_delay_episodes
from railcast.streaming.weather import stream_stop_weather
from tests.comparison import get_column_values, rows
from tests.faults import unreadable
from tests.railway import (
    LINE,
    journey,
    with_row_order,
    make_edge_case_tables,
    make_weather_reading,
    format_raw_timestamp,
    stations,
    make_wind_delayed_journeys,
    with_first_leg,
    write_tables,
)

# Each job is interrupted just before the final commit of its second micro-batch. File sinks have no such commit.
LAST_COMMITS = {
    "stream_ingest_stop_events": None,
    "stream_drop_repeated_stops": "records/commits/2.json",
    "stream_journey_progress": "journeys/commits/2.json",
    "stream_valid_journeys": "valid/commits/2.json",
    "stream_station_hourly_delay": "hours/commits/2.json",
    "stream_delay_episodes": "episodes/commits/2.json",
    "stream_stop_weather": "stops/commits/2.json",
}


def test_journey_resumes_from_state_store_without_reading_other_days(spark, tmp_path):
    stops = with_row_order(
        [
            *journey(1, "2024-01-05 08:00"),
            *journey(2, "2024-01-06 08:00", [4, None, 6], [1, 2, 3]),
        ]
    )

    def run_batch(batch: list[dict]):
        return stream_journey_progress(
            spark,
            write_tables(tmp_path / "in", stop_events=batch),
            str(tmp_path / "out"),
        )

    run_batch([*stops[:8], stops[9]])
    with unreadable(tmp_path / "out", "day=2024-01-05"):
        progress_df = run_batch([stops[8]])
    assert rows(progress_df, "route_so_far", "last_known_delay") == [
        ("1->2->3->4->5->6->7", 0),
        ("4->None->6", 3),
    ]
    state_df = spark.read.format("statestore").load(str(tmp_path / "out/progress"))
    assert rows(state_df.select("key.train_no")) == [(1,), (2,)]


def test_out_of_order_event_merges_two_stored_episodes(spark, tmp_path):
    def run_batch(*arrival_times: str):
        timestamps = (datetime.fromisoformat(ts) for ts in arrival_times)
        stop = {"source_id": "m", "ptcar_no": 1, "train_no": 5, "delay_arr": 360}
        batch = [
            stop | format_raw_timestamp("real", "arr", timestamp)
            for timestamp in timestamps
        ]
        episodes_df = stream_delay_episodes(
            spark,
            write_tables(tmp_path / "in", stop_events=batch),
            str(tmp_path / "out"),
        )
        return rows(episodes_df, "late_arrivals", "trains", order=["first_arrival"])

    assert run_batch("2024-01-31 23:15", "2024-02-01 00:15", "2024-02-01 00:45:01") == [
        (1, 1),
        (1, 1),
        (1, 1),
    ]
    assert run_batch("2024-01-31 23:45") == [(3, 1), (1, 1)]


def test_batch_extends_previous_month_episode_without_reading_other_months(
    spark, tmp_path
):
    def run_batch(*arrival_times: str):
        stop = {"source_id": "m", "ptcar_no": 1, "train_no": 5, "delay_arr": 360}
        batch = [
            stop | format_raw_timestamp("real", "arr", datetime.fromisoformat(ts))
            for ts in arrival_times
        ]
        return stream_delay_episodes(
            spark,
            write_tables(tmp_path / "in", stop_events=batch),
            str(tmp_path / "out"),
        )

    run_batch(
        "2023-11-15 12:00", "2024-01-31 23:50", "2024-02-01 00:15", "2024-02-01 00:40"
    )
    with unreadable(tmp_path / "out", "day=2023-11"):
        episodes_df = run_batch("2024-02-01 01:05")
    assert rows(episodes_df, "late_arrivals", order=["first_arrival"]) == [(1,), (4,)]


def test_route_is_retracted_and_restored_as_invalid_journey_gains_stops(
    strict_spark, tmp_path
):
    invalid_journey = with_first_leg(journey(2, "2024-01-20 08:00", [*LINE, 8]), -30)
    stops = with_row_order([*journey(1, "2024-01-05 08:00"), *invalid_journey])
    data_dir = write_tables(tmp_path / "in", stations=stations())

    def run_batch(batch: list[dict]):
        write_tables(tmp_path / "in", stop_events=batch)
        return rows(
            stream_valid_journeys(strict_spark, data_dir, str(tmp_path / "out")),
            "train_no",
            "route_journeys",
        )

    assert run_batch(stops[:10]) == [(1, 1)]
    assert run_batch(stops[10:14]) == []
    assert run_batch(stops[14:]) == [(1, 1)]


def test_late_and_revised_weather_readings_update_stored_stops(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        stop_events=journey(1, "2024-01-05 08:56", [1, 2]),
        stations=stations(),
        weather_sites=[{"site_id": 1, "latitude": 50.1, "longitude": 4.0}],
    )

    def run_batch(row_order: int, temp: float | None):
        reading = make_weather_reading(
            1, "2024-01-05 08:00", temp=temp, row_order=row_order
        )
        write_tables(tmp_path / "in", weather_observations=[reading])
        return get_column_values(
            stream_stop_weather(spark, data_dir, str(tmp_path / "out")), "temp"
        )

    assert run_batch(5, None) == [None, None]
    assert run_batch(9, 2.0) == [2.0, None]
    assert run_batch(7, 1.0) == [2.0, None]


def test_streaming_forecasts_beat_baseline_and_predict_each_next_stop_once(
    spark, tmp_path
):
    events = make_wind_delayed_journeys("202312", 40)
    for batch in (
        make_wind_delayed_journeys("202307", 150) + events[::2],
        events[1::2],
    ):
        data_dir = write_tables(tmp_path / "in", training_rows=batch)
        forecasts = stream_next_stop_forecasts(
            spark, data_dir, str(tmp_path / "out")
        ).toPandas()

    next_delays = {
        (row["journey_id"], row["current_stop_number"] - 1): row[
            "arrival_delay_seconds"
        ]
        for row in events
    }
    forecast_keys = list(zip(forecasts["journey_id"], forecasts["current_stop_number"]))
    assert sorted(forecast_keys) == [key for key in next_delays if key[1] >= 0]
    actual = [next_delays[key] for key in forecast_keys]
    assert (forecasts["predicted"] - actual).abs().mean() < 0.5 * (
        forecasts["baseline"] - actual
    ).abs().mean()
