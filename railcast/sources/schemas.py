"""Input table schemas, defined as mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

STOP_FIELDS: Schema = {
    "datdep": "string",
    "train_no": "bigint",
    "relation": "string",
    "train_serv": "string",
    "relation_direction": "string",
    "ptcar_no": "bigint",
    "ptcar_lg_nm_nl": "string",
    "line_no_dep": "string",
    "line_no_arr": "string",
    "planned_date_arr": "string",
    "planned_time_arr": "string",
    "planned_date_dep": "string",
    "planned_time_dep": "string",
    "real_date_arr": "string",
    "real_time_arr": "string",
    "real_date_dep": "string",
    "real_time_dep": "string",
    "delay_arr": "bigint",
    "delay_dep": "bigint",
    "thop1_cod": "string",
    "circ_typ": "string",
}

STATION_FIELDS: Schema = {
    "classification_en": "string",
    "complete_name_in_dutch": "string",
    "latitude": "double",
    "longitude": "double",
}

WEATHER_MEASURES = (
    "temp",
    "dwpt",
    "rhum",
    "prcp",
    "snow",
    "wdir",
    "wspd",
    "wpgt",
    "pres",
    "tsun",
    "coco",
)

# Model input features, in the row order of the feature matrix.
FEATURE_FIELDS: Schema = {
    "current_station_id": "bigint",
    "next_station_id": "bigint",
    "current_stop_number": "bigint",
    "remaining_stops": "bigint",
    "arrival_delay_seconds": "bigint",
    "departure_delay_seconds": "bigint",
    "train_service_number": "int",
    "relation_direction": "int",
    "departure_line_encoded": "int",
    "arrival_line_encoded": "int",
    "current_classification_encoded": "int",
    "next_classification_encoded": "int",
    "day_of_week_encoded": "int",
    "day_of_month": "int",
    "month": "int",
    "arrival_hour": "int",
    "arrival_minute": "int",
    "departure_hour": "int",
    "departure_minute": "int",
    "current_station_latitude": "double",
    "next_station_latitude": "double",
    "current_station_longitude": "double",
    "next_station_longitude": "double",
    "temperature": "double",
    "wind_peak_gust": "double",
    "weather_condition_code": "double",
    "next_station_temperature": "double",
    "next_station_wind_peak_gust": "double",
    "next_station_weather_condition_code": "double",
    "planned_time_to_next_stop": "double",
    "median_delay_next_station": "double",
}
FEATURES = tuple(FEATURE_FIELDS)

TRAINING_FIELDS: Schema = {
    "journey_id": "bigint",
    "train_number": "bigint",
    "unique_journey_id": "bigint",
    **FEATURE_FIELDS,
}

TABLES: Mapping[str, Schema] = {
    "stop_events": {"row_order": "bigint", "source_id": "string", **STOP_FIELDS},
    "stop_redeliveries": {
        "row_order": "bigint",
        "source_id": "string",
        "delivered_at": "timestamp_ntz",
        **STOP_FIELDS,
    },
    "stations": {"row_order": "bigint", "ptcar_id": "bigint", **STATION_FIELDS},
    "weather_sites": {"site_id": "bigint", "latitude": "double", "longitude": "double"},
    "weather_observations": {
        "row_order": "bigint",
        "site_id": "bigint",
        "obs_time": "timestamp_ntz",
        **dict.fromkeys(WEATHER_MEASURES, "double"),
    },
    "monthly_punctuality": {
        "operational_point_id": "bigint",
        "report_month": "string",
        "punctuality_pct": "double",
        "trains_counted": "bigint",
    },
    "training_rows": {"source_id": "string", **TRAINING_FIELDS},
    "training_lines": {"row_order": "bigint", "file_name": "string", "line": "string"},
}

# Stored types that the Parquet reader can losslessly convert to each declared type.
_COMPATIBLE_TYPES = {
    "bigint": {"tinyint", "smallint", "int"},
    "int": {"tinyint", "smallint"},
    "double": {"tinyint", "smallint", "int", "float"},
    "timestamp_ntz": {"timestamp"},
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def to_ddl(schema: Schema) -> str:
    """Convert ``schema`` to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def check_schema(df: DataFrame, expected_schema: Schema, table_name: str) -> None:
    """Raise a single ``SchemaError`` listing any schema mismatches. Ignores extra columns and column name case."""
    actual_types = {name.lower(): data_type for name, data_type in df.dtypes}
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {data_type}"
        for name, data_type in expected_schema.items()
        if actual_types.get(name)
        not in {data_type, *_COMPATIBLE_TYPES.get(data_type, ())}
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
