"""Test journey features, route validation, weather enrichment and encoding against hand-computed results."""

from __future__ import annotations

from datetime import datetime

import pytest
from railcast.operators.journeys import link_stops, number_journeys, pack_journeys
from railcast.operators.lookups import Lookup
from railcast.operators.quality import validate_journeys
from railcast.operators.stations import (
    prior_station_medians,
    deduplicate_stations,
    station_medians,
)
from railcast.operators.stops import parse_journey_stops, validate_stops
from railcast.operators.weather import (
    find_nearest_sites,
    build_filled_site_series,
    prepare_hourly_readings,
)
from railcast.plans.features import build_training_table
from railcast.plans.weather import attach_stop_weather, station_weather_coverage
from railcast.sources.schemas import SchemaError
from tests.comparison import get_column_values, rows
from tests.railway import (
    LINE,
    NAN,
    make_dataframe,
    journey,
    make_weather_reading,
    stations,
    with_first_leg,
    write_tables,
)


def make_journey_stops(spark, *journeys):
    return parse_journey_stops(
        make_dataframe(
            spark, "stop_events", [stop for stops in journeys for stop in stops]
        )
    )


def test_stops_are_numbered_by_source_order_not_timestamp(spark):
    first, second, third = journey(1, "2024-01-05 08:00", [1, 2, 3])
    linked_df = link_stops(make_journey_stops(spark, [second, first, third]))
    expected = [(0, 2, 2, 1), (1, 1, 1, 3), (2, 0, 3, None)]
    assert (
        rows(
            linked_df, "stop_number", "remaining_stops", "ptcar_id", "next_stop_encoded"
        )
        == expected
    )


def test_leg_duration_handles_midnight_crossing(spark):
    linked_df = link_stops(
        make_journey_stops(
            spark, with_first_leg(journey(1, "2024-01-05 23:58", [1, 2]), 330)
        )
    )
    assert get_column_values(linked_df, "planned_time_to_next_stop") == [5.5, None]


def test_journeys_are_numbered_by_date_within_each_file(spark):
    stops_df = make_journey_stops(
        spark,
        journey(1, "2022-02-01 08:00", source="202202"),
        journey(2, "2022-01-31 08:00", source="202202"),
        journey(3, "2022-03-01 08:00"),
    )
    assert get_column_values(
        number_journeys(pack_journeys(stops_df)), "journey_id", "train_no"
    ) == [1, 0, 0]


def test_validate_stops_flags_unparseable_fields_and_missing_keys(spark):
    stop = journey(1, "2024-01-05 08:00")[1]
    # The malformed values are synthetic.
    overrides = [
        {},
        {"real_time_arr": "25:00:00", "real_date_arr": ""},
        {"datdep": "?"},
        {"train_no": None},
    ]
    validated_df = validate_stops(
        make_dataframe(
            spark, "stop_events", [stop | override for override in overrides]
        )
    )
    expected = [("ok", 0), ("damaged", 2), ("no_key", 1), ("no_key", 0)]
    assert (
        rows(validated_df, "status", "unreadable_fields", order=["row_order"])
        == expected
    )


def test_validate_journeys_reports_first_failed_rule(spark):
    cases = [
        ("too_short", journey(1, "2024-01-05 08:00", LINE[:6])),
        ("missing_coordinates", journey(2, "2024-01-05 08:00", [1, 99])),
        ("negative_leg", with_first_leg(journey(3, "2024-01-05 08:00"), -30)),
        ("shared_route", journey(4, "2024-01-06 08:00")),
        ("kept", journey(5, "2024-02-05 08:00")),
        ("kept", with_first_leg(journey(6, "2024-01-05 08:00", LINE[::-1]), 0)),
        ("kept", journey(7, "2024-03-05 08:00", planned_time_dep=None)),
    ]
    station_lookup = Lookup.of(
        deduplicate_stations(make_dataframe(spark, "stations", stations()))
    )
    validated_df = validate_journeys(
        make_journey_stops(spark, *(stops for _, stops in cases)), station_lookup
    )
    assert get_column_values(validated_df, "outcome", "train_no") == [
        outcome for outcome, _ in cases
    ]


def test_deduplicate_stations_keeps_last_record_without_merging_fields(spark):
    records = [
        *stations([1]),
        {"ptcar_id": 1, "latitude": NAN, "longitude": 5.0},
        {"ptcar_id": None},
    ]
    assert rows(deduplicate_stations(make_dataframe(spark, "stations", records))) == [
        (1, None, None, None, 5.0, 2)
    ]


def test_station_medians_for_current_and_prior_months(spark):
    delays = {
        ("01", 1): [1, 2, None],
        ("01", 2): [None],
        ("02", 1): [100],
        ("04", 1): [2],
        ("04", 2): [9],
    }
    records = [(*key, delay) for key, values in delays.items() for delay in values]
    stops_df = spark.createDataFrame(
        records, "source_id string, ptcar_id bigint, delay_arr bigint"
    )
    assert rows(station_medians(stops_df))[:2] == [
        ("01", 1, 3, 2, 1.5),
        ("01", 2, 1, 0, 0.0),
    ]
    assert rows(prior_station_medians(stops_df)) == [
        ("01", 1, 0, None),
        ("01", 2, 0, None),
        ("02", 1, 2, 1.5),
        ("04", 1, 3, 2.0),
        ("04", 2, 0, None),
    ]


def test_find_nearest_sites_handles_geographic_edge_cases(spark):
    station_coords = [
        (1, 50.0, 4.0),
        (2, 0.0, 179.9),
        (3, 89.9, 0.0),
        (4, 50.5, 4.0),
        (5, float("inf"), 4.0),
    ]
    site_coords = [
        (8, 50.1, 4.0),
        (7, 50.1, 4.0),
        (9, 0.0, -179.9),
        (10, 89.9, 180.0),
        (11, NAN, 4.0),
    ]
    matched_df = find_nearest_sites(
        spark.createDataFrame(
            station_coords, "ptcar_id bigint, latitude double, longitude double"
        ),
        spark.createDataFrame(
            site_coords, "site_id bigint, latitude double, longitude double"
        ),
    )
    _, site_ids, distances = zip(*rows(matched_df))
    assert site_ids == (7, 9, 10, None, None)
    assert distances[:3] == pytest.approx([11.1195, 22.239, 22.239], abs=1e-3)


def test_gaps_are_filled_only_from_same_site_and_time_range(spark):
    time_range = datetime(2024, 1, 5, 23), datetime(2024, 1, 6, 0)
    schema = "source_id string, site_id bigint, first_hour timestamp_ntz, last_hour timestamp_ntz"
    ranges_df = spark.createDataFrame(
        [("202401", site, *time_range) for site in (1, 2, 3)], schema
    )
    readings = [
        make_weather_reading(1, "2024-01-05 23:00", wpgt=1.0, temp=5.0),
        make_weather_reading(2, "2024-01-05 22:00", wpgt=9.0),
        make_weather_reading(2, "2024-01-06 00:00", wpgt=2.0),
    ]
    series_df = build_filled_site_series(
        ranges_df,
        prepare_hourly_readings(
            make_dataframe(spark, "weather_observations", readings)
        ),
    )
    expected = [
        (1, 1.0, 5.0, 0.0),
        (1, 1.0, None, 0.0),
        (2, None, None, 0.0),
        (2, 2.0, None, 0.0),
    ]
    assert (
        rows(
            series_df, "site_id", "wpgt", "temp", "snow", order=["site_id", "obs_time"]
        )
        == expected
    )


def test_outlier_year_extends_weather_range_without_materializing_every_hour(
    spark, tmp_path
):
    stops = journey(1, "2024-01-05 10:00")
    stops[1]["real_date_arr"], stops[5]["real_date_arr"] = "05JAN1024", "05JAN9024"
    data_dir = write_tables(
        tmp_path,
        stop_events=stops,
        stations=stations(),
        weather_sites=[{"site_id": 1, "latitude": 50.4, "longitude": 4.0}],
        weather_observations=[
            make_weather_reading(1, "2024-01-05 10:00", wpgt=3.0),
            make_weather_reading(1, "2030-06-01 00:00", wpgt=4.0),
        ],
    )
    weather = rows(
        attach_stop_weather(spark, data_dir), "wpgt", "snow", order=["row_order"]
    )
    assert weather == [(3, 0), (None, 0), (3, 0), (3, 0), (3, 0), (4, 0), (3, 0)]
    hours = (datetime(9024, 1, 5) - datetime(1024, 1, 5)).days * 24 + 1
    assert (
        rows(
            station_weather_coverage(spark, data_dir), "hours_needed", "hours_observed"
        )
        == [(hours, 2)] * 7
    )


def test_readings_are_converted_to_railway_time_zone(spark):
    readings_df = make_dataframe(
        spark,
        "weather_observations",
        [
            make_weather_reading(1, "2024-01-05 10:00"),
            make_weather_reading(1, "2024-07-05 10:00"),
        ],
    )
    hours = rows(prepare_hourly_readings(readings_df, "Europe/Brussels"), "obs_time")
    assert hours == [(datetime(2024, 1, 5, 11),), (datetime(2024, 7, 5, 12),)]


def test_training_table_fills_nulls_and_is_written_as_monthly_csv(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        stop_events=journey(
            1, "2024-01-05 10:50", delays=[59, 10, None, 30, 40, 50, 60]
        ),
        stations=stations(),
        weather_sites=[{"site_id": 1, "latitude": 50.4, "longitude": 4.0}],
        weather_observations=[
            make_weather_reading(1, "2024-01-05 10:00", temp=3.0),
            make_weather_reading(1, "2024-01-05 11:00", temp=4.0),
        ],
    )
    training_pdf = (
        build_training_table(spark, data_dir, str(tmp_path / "out"))
        .orderBy("row_order")
        .toPandas()
    )
    expected = {
        "arrival_delay_seconds": [0, 10, 0, 30, 40, 50, 60],
        "departure_delay_seconds": [59, 10, -1, 30, 40, 50, -1],
        "arrival_hour": [10, 10, -1, 11, 11, 11, 11],
        "departure_minute": [50, 56, -1, 8, 14, 20, 26],
        "temperature": [3, 3, -1, 4, 4, 4, 4],
        "next_station_temperature": [3, 4, 4, 4, 4, 4, -1],
        "median_delay_next_station": [10, 0, 30, 40, 50, 60, -1],
    }
    assert training_pdf[list(expected)].to_dict("list") == expected

    (part_file,) = (tmp_path / "out/training/csv/source_id=202401").glob("*.csv")
    header, *lines = part_file.read_text().splitlines()
    assert (header.split(","), len(lines)) == (list(training_pdf.columns[2:]), 7)
    assert (
        rows(spark.read.parquet(str(tmp_path / "out/training/profile")), "non_null")
        == [(7,)] * 34
    )

    rebuilt_df = build_training_table(
        spark, data_dir, enriched_dir=str(tmp_path / "out/enriched")
    )
    assert rebuilt_df.orderBy("row_order").toPandas().equals(training_pdf)
    with pytest.raises(SchemaError, match="journey_id is missing"):
        build_training_table(
            spark, data_dir, enriched_dir=f"{data_dir}/stop_events.parquet"
        )
