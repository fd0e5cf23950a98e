"""Builders for small test input tables. All values, including the corrupted ones, are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from railcast.sources.schemas import (
    STOP_FIELDS,
    TABLES,
    TRAINING_FIELDS,
    WEATHER_MEASURES,
    to_ddl,
)

NAN = float("nan")
LINE = [1, 2, 3, 4, 5, 6, 7]
LONG_LINE = [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def with_row_order(rows: list[dict]) -> list[dict]:
    """Return the rows with an increasing, non-contiguous ``row_order``, keeping any existing values."""
    return [{"row_order": 3 * index, **row} for index, row in enumerate(rows)]


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build input table ``table_name``, shuffling the rows so that storage order differs from delivery order."""
    shuffled = random.Random(0).sample(with_row_order(rows), len(rows))
    return pa.Table.from_pylist(
        shuffled,
        pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in TABLES[table_name].items()
            }
        ),
    )


def make_dataframe(spark, table_name: str, rows: list[dict]):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), to_ddl(TABLES[table_name])
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table in ``data_dir``."""
    for table_name, rows in tables.items():
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def format_raw_timestamp(prefix: str, event: str, timestamp: datetime) -> dict:
    """Format a timestamp as raw date and time columns."""
    date_str = f"{timestamp:%d%b%Y}".upper()
    time_str = f"{timestamp.hour}:{timestamp:%M:%S}"
    return {f"{prefix}_date_{event}": date_str, f"{prefix}_time_{event}": time_str}


def journey(
    train: int, start: str, route=LINE, delays=None, source: str | None = None, **fields
) -> list[dict]:
    """Build raw stop events for a train with five-minute legs and a one-minute dwell time at each station."""
    departure = datetime.fromisoformat(start)
    stops = []
    for position, station in enumerate(route):
        delay = delays[position] if delays else 0
        stop = {
            "source_id": source or f"{departure:%Y%m}",
            "datdep": f"{departure:%d%b%Y}".upper(),
            "train_no": train,
            "relation": "IC 1",
            "ptcar_no": station,
            "ptcar_lg_nm_nl": f"STATION {station}",
        }
        event_offsets = {"arr": 6 * position - 1, "dep": 6 * position}
        for event, minutes in event_offsets.items():
            if position != {"arr": 0, "dep": len(route) - 1}[event]:
                planned = departure + timedelta(minutes=minutes)
                stop |= format_raw_timestamp("planned", event, planned)
                if delay is not None:
                    stop |= format_raw_timestamp(
                        "real", event, planned + timedelta(seconds=delay)
                    ) | {f"delay_{event}": delay}
        stops.append(stop | fields)
    return stops


def with_first_leg(stops: list[dict], seconds: int) -> list[dict]:
    """Return the journey with the planned duration of its first leg set to ``seconds``."""
    departure = datetime.strptime(
        f"{stops[0]['planned_date_dep']} {stops[0]['planned_time_dep']}",
        "%d%b%Y %H:%M:%S",
    )
    return [
        stops[0],
        stops[1]
        | format_raw_timestamp(
            "planned", "arr", departure + timedelta(seconds=seconds)
        ),
        *stops[2:],
    ]


def stations(ids=range(1, 13)) -> list[dict]:
    """Build station rows along a south-to-north line, about 11 km apart."""
    return [
        {
            "ptcar_id": station,
            "classification_en": ("Halt", "Station", None)[station % 3],
            "complete_name_in_dutch": f"Halte {station}",
            "latitude": 50 + station / 10,
            "longitude": 4.0,
        }
        for station in ids
    ]


def make_weather_reading(site: int | None, timestamp: str | None, **measures) -> dict:
    return {
        "site_id": site,
        "obs_time": timestamp and datetime.fromisoformat(timestamp),
        **measures,
    }


def make_training_journey(
    source: str, journey_id: int, delays: list[int], **features
) -> list[dict]:
    """Build training rows for one journey with the given delays. Unspecified features default to 0."""
    return [
        dict.fromkeys(TRAINING_FIELDS, 0)
        | {
            "source_id": source,
            "journey_id": journey_id,
            "current_station_id": position + 1,
            "current_stop_number": position,
            "remaining_stops": len(delays) - position - 1,
            "arrival_delay_seconds": delay,
            "departure_delay_seconds": delay,
            **features,
        }
        for position, delay in enumerate(delays)
    ]


def make_wind_delayed_journeys(source: str, n_journeys: int) -> list[dict]:
    """Build journeys with a known signal: at each stop, the delay in seconds grows by the peak gust value plus noise."""
    rng, rows = random.Random(source), []
    for journey_id in range(n_journeys):
        gust = rng.randrange(60)
        delays = [rng.randrange(100)]
        for _ in range(rng.randrange(9, 14)):
            delays.append(delays[-1] + gust + rng.randrange(-15, 16))
        rows += make_training_journey(
            source, journey_id, delays, wind_peak_gust=float(gust)
        )
    return rows


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build small versions of all input tables with the data quality issues that deliveries can contain."""
    rng = random.Random(7)
    stops = _make_edge_case_stops(rng)
    return {
        "stop_events": stops,
        "stop_redeliveries": _make_edge_case_redeliveries(),
        "stations": [
            *stations(range(1, 17)),
            {
                "ptcar_id": 2,
                "classification_en": " Halt",
                "latitude": 50.2,
                "longitude": 4.01,
            },
            {"ptcar_id": 13, "latitude": NAN, "longitude": 4.0},
            {"ptcar_id": 14, "classification_en": "Yard"},
            {"ptcar_id": None, "latitude": 50.0, "longitude": 4.0},
            {"ptcar_id": 40, "latitude": 0.0, "longitude": 179.95},
        ],
        "weather_sites": [
            {"site_id": site, "latitude": latitude, "longitude": longitude}
            for site, latitude, longitude in [
                (8, 50.12, 4.0),
                (7, 50.12, 4.0),
                (9, 50.53, 4.1),
                (10, 50.81, 4.0),
                (11, NAN, 4.0),
                (12, None, None),
                (13, 0.0, -179.95),
            ]
        ],
        "weather_observations": _make_edge_case_readings(rng),
        "monthly_punctuality": [
            dict(zip(TABLES["monthly_punctuality"], row))
            for row in [
                (1, "2024-01", 90.5, 10),
                (1, "2024-01", 90.5, 10),
                (2, "2024-03", NAN, None),
                (2, "2024-03", 80.0, 7),
                (3, " 2024-01", 1.0, 1),
                (3, '2024-01\n"', 1.0, 1),
                (3, "2024-1", 1.0, 1),
                (None, None, None, None),
            ]
        ],
        "training_rows": _make_edge_case_training_rows(rng),
        "training_lines": _make_edge_case_lines(rng),
    }


def _make_edge_case_stops(rng: random.Random) -> list[dict]:
    # The last date has a daylight saving time gap at 02:00 in much of Europe.
    days = ["2024-01-30", "2024-01-31", "2024-02-29", "2024-03-31"]
    routes = [
        LONG_LINE,
        LONG_LINE,
        LONG_LINE[::-1],
        LINE,
        [1, 2, 3, 1, 1, 15, 16, 1],
        [1, 2, 3],
        [5],
    ]
    routes += [[*LINE, invalid_station] for invalid_station in (13, 14, 99, None)]
    labels = [
        "IC 1",
        "ic 1",
        "IC 1 ",
        "",
        None,
        "é",
        "é",
        "～",
        "\U0001f686",
        "x" * 3000,
    ]
    malformed_values = [
        None,
        None,
        "",
        "31FEB2024",
        "24:00:00",
        " 1JAN2024",
        "7:5:00",
        "01JAN2024\n",
        "1JAN0000",
    ]

    stops = []
    for day in days:
        for train in range(1, 23):
            route = (
                routes[train % len(routes)]
                if rng.random() < 0.8
                else rng.choice(routes)
            )
            delays = [
                rng.choice([None, -40, 0, 59, 359, 360, 400, 1800]) for _ in route
            ]
            fields = {
                column: rng.choice(labels)
                for column in ("relation", "train_serv", "relation_direction")
            }
            for stop in journey(
                train,
                f"{day} {rng.choice(['01:50', '02:20', '23:40'])}",
                route,
                delays,
                **fields,
            ):
                stop |= {
                    "line_no_dep": rng.choice(labels),
                    "line_no_arr": rng.choice(labels[:5]),
                }
                if rng.random() < 0.15:
                    column = rng.choice(list(STOP_FIELDS))
                    stop[column] = (
                        rng.choice(malformed_values)
                        if STOP_FIELDS[column] == "string"
                        else None
                    )
                if rng.random() < 0.1 and stop["datdep"]:
                    stop["datdep"] = stop["datdep"].lower()
                stops += [stop] * (2 if rng.random() < 0.02 else 1)
    return [
        *stops,
        *with_first_leg(journey(50, "2024-02-29 08:00"), -30),
        *with_first_leg(journey(51, "2024-03-31 08:00"), 0),
        *journey(1, "2024-01-31 23:40", source="202402"),
        *journey(2**40, "2023-12-31 10:00", [20, 21], source="2023/12 é"),
    ]


def _make_edge_case_redeliveries() -> list[dict]:
    first_delivery = datetime(2024, 4, 1)
    second_delivery = datetime(2024, 4, 2)
    return [
        *journey(
            50,
            "2024-02-29 08:00",
            delays=[77] * 7,
            delivered_at=second_delivery,
            datdep="29feb2024",
        ),
        *journey(50, "2024-02-29 08:00", LONG_LINE, delivered_at=first_delivery),
        *journey(60, "2024-02-28 09:00", [1, 1, 2], delivered_at=first_delivery),
        *with_first_leg(
            journey(
                61,
                "2024-01-30 09:00",
                [1, 2, 3, 1, 1, 15, 16, 1],
                delivered_at=first_delivery,
            ),
            -1,
        ),
        *journey(62, "2024-04-01 09:00", delivered_at=second_delivery),
        *journey(63, "2024-02-28 09:00", delivered_at=second_delivery, datdep="?"),
    ]


def _make_edge_case_readings(rng: random.Random) -> list[dict]:
    readings = [
        make_weather_reading(None, "2024-01-30 02:00", temp=1.0),
        make_weather_reading(7, None),
        make_weather_reading(10, "2024-01-30 02:00:00.5"),
    ]
    for day in ("2024-01-29", "2024-01-30", "2024-01-31", "2024-02-29", "2024-03-31"):
        for _ in range(60):
            timestamp = f"{day} {rng.choice([0, 1, 2, 3, 8, 23]):02}:{rng.choice(['00', '00', '00', '30'])}"
            measures = {
                column: rng.choice([None, NAN, -1.5, 0.0, 7.0])
                for column in WEATHER_MEASURES
            }
            readings.append(
                make_weather_reading(rng.choice([7, 8, 9, 77]), timestamp, **measures)
            )
    return readings


def _make_edge_case_training_rows(rng: random.Random) -> list[dict]:
    rows = []
    for source in ("202307", "202311", "202312"):
        for journey_id in (-5, 0, 1, 2, 3, 7, 100, 2**40, *range(200, 220)):
            n_stops = rng.choice([1, 9, 10, 11, 14, 40])
            delays = (
                [5] * n_stops
                if journey_id % 5 == 0
                else [rng.randrange(-100, 40000) for _ in range(n_stops)]
            )
            for row in make_training_journey(
                source, journey_id, delays, next_station_wind_peak_gust=NAN, month=127
            ):
                row["current_stop_number"] = 2 * row["current_stop_number"] + 1
                row["temperature"] = rng.choice(
                    [NAN, -1.0, 3.0, 20.5 if source == "202312" else 10.0]
                )
                rows.append(row)
    return rows


def _make_edge_case_lines(rng: random.Random) -> list[dict]:
    field_values = [
        *["1", "-2", " 7 ", "12.0", "1.2e1", "", "NaN"] * 60,
        "12.5",
        "1e999",
        "3000000000",
        "0x1F",
        "７",
        "1d",
    ]
    headers = {
        "a.csv": list(TRAINING_FIELDS),
        "b.csv": ["extra", *reversed(TRAINING_FIELDS), " month "],
        "c.csv": list(TRAINING_FIELDS)[:5],
        "d.CSV": list(TRAINING_FIELDS),
    }
    rows = []
    for file_name, header in headers.items():
        file_lines = ["  ", ",".join(header)]
        for index in range(45):
            line = ",".join(
                str(index // 15) if column == "journey_id" else rng.choice(field_values)
                for column in header
            )
            file_lines.append(
                rng.choice([*[line] * 20, "", ",".join(header), f"{line},", line[:3]])
            )
        rows += [{"file_name": file_name, "line": text} for text in file_lines]
    return rows
