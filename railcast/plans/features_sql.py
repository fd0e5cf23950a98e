"""DuckDB SQL reference queries for the feature jobs."""

from railcast.plans.inputs_sql import (
    MEASURES,
    ROUTE_IDS,
    VALID,
    WEATHER,
    parse_time_sql,
)
from railcast.plans.typical_delays_sql import station_medians_sql

_SERVICE_LABELS = ("relation", "train_serv", "relation_direction")
_STOP_LABELS = (
    "line_no_dep",
    "line_no_arr",
    "classification_en",
    "next_classification_en",
    "day_of_week",
)


def _monthly_code_sql(column: str) -> str:
    rank_sql = (
        f"dense_rank() OVER (PARTITION BY source_id ORDER BY {column} NULLS LAST)"
    )
    return f"(CASE WHEN {column} IS NULL THEN -1 ELSE {rank_sql} - 1 END)::INT"


_MINUTES = ", ".join(
    f"(hour({parse_time_sql(name)}) * 60 + minute({parse_time_sql(name)}))::INT AS {name}"
    for name in (
        "planned_time_arr",
        "planned_time_dep",
        "real_time_arr",
        "real_time_dep",
    )
)

ENRICH_STOP_EVENTS = f"""
WITH {WEATHER}, {ROUTE_IDS}, medians AS ({station_medians_sql('valid')}),
codes AS (
    SELECT row_order, {', '.join(f'{_monthly_code_sql(name)} AS {name}_encoded' for name in _SERVICE_LABELS)}
    FROM stop_events)
SELECT row_order, v.source_id, service_date AS datdep, train_no, v.ptcar_id, relation, train_serv, relation_direction,
    ptcar_lg_nm_nl, line_no_dep, line_no_arr, planned_date_arr, planned_date_dep, real_date_arr, real_date_dep,
    {_MINUTES}, delay_arr, delay_dep, relation_encoded, train_serv_encoded, relation_direction_encoded,
    dayname(service_date) AS day_of_week, day(service_date)::INT AS day, month(service_date)::INT AS month,
    year(service_date)::INT AS year, journey_id, stop_number, n_stops - stop_number - 1 AS remaining_stops,
    unique_journey_id, journey_route_encoded, journey_route, next_stop_encoded, next_stop,
    planned_datetime_arr, planned_datetime_dep, real_datetime_arr, real_datetime_dep, planned_datetime_arr_next,
    v.classification_en, n.classification_en AS next_classification_en,
    v.complete_name_in_dutch, n.complete_name_in_dutch AS next_complete_name_in_dutch,
    v.latitude, n.latitude AS next_latitude, v.longitude, n.longitude AS next_longitude,
    planned_seconds / 60 AS planned_time_to_next_stop,
    {', '.join(MEASURES)}, {', '.join(f'{name}_next' for name in MEASURES)}, median_delay AS median_delay_next_station
FROM with_weather v
JOIN codes USING (row_order)
JOIN route_ids USING (journey_route_encoded)
LEFT JOIN station n ON n.ptcar_id = next_stop_encoded
LEFT JOIN medians m ON m.source_id = v.source_id AND m.ptcar_id = next_stop_encoded
"""

ENRICH_BUCKETED_STOPS = ENRICH_STOP_EVENTS

ENRICH_NEW_MONTHS = f"""
SELECT source_id, CASE WHEN source_id = (SELECT max(source_id) FROM stop_events) THEN 2 ELSE 1 END AS written_by_run,
    raw_rows, count(row_order) AS stops, count(DISTINCT journey_id) AS journeys,
    count(DISTINCT unique_journey_id) AS routes, count(temp) AS stops_with_temp,
    max(unique_journey_id) AS highest_route_id, sum(median_delay_next_station) AS median_delay_sum
FROM (SELECT source_id, count(*) AS raw_rows FROM stop_events GROUP BY source_id)
LEFT JOIN ({ENRICH_STOP_EVENTS}) USING (source_id)
GROUP BY source_id, raw_rows
"""

BUILD_TRAINING_TABLE = f"""
WITH renamed AS (
    SELECT row_order, source_id, journey_id, train_no AS train_number, unique_journey_id,
        ptcar_id AS current_station_id, next_stop_encoded AS next_station_id, stop_number AS current_stop_number,
        remaining_stops, coalesce(delay_arr, 0) AS arrival_delay_seconds, delay_dep AS departure_delay_seconds,
        relation_encoded AS train_service_number, relation_direction_encoded AS relation_direction,
        {_monthly_code_sql('line_no_dep')} AS departure_line_encoded,
        {_monthly_code_sql('line_no_arr')} AS arrival_line_encoded,
        {_monthly_code_sql('classification_en')} AS current_classification_encoded,
        {_monthly_code_sql('next_classification_en')} AS next_classification_encoded,
        {_monthly_code_sql('day_of_week')} AS day_of_week_encoded, day AS day_of_month, month,
        coalesce(real_time_arr, real_time_dep) // 60 AS arrival_hour,
        coalesce(real_time_arr, real_time_dep) % 60 AS arrival_minute,
        coalesce(real_time_dep, real_time_arr) // 60 AS departure_hour,
        coalesce(real_time_dep, real_time_arr) % 60 AS departure_minute,
        latitude AS current_station_latitude, next_latitude AS next_station_latitude,
        longitude AS current_station_longitude, next_longitude AS next_station_longitude,
        temp AS temperature, wpgt AS wind_peak_gust, coco AS weather_condition_code,
        temp_next AS next_station_temperature, wpgt_next AS next_station_wind_peak_gust,
        coco_next AS next_station_weather_condition_code, planned_time_to_next_stop, median_delay_next_station
    FROM ({ENRICH_STOP_EVENTS}))
SELECT row_order, source_id, coalesce(COLUMNS(* EXCLUDE (row_order, source_id)), -1) FROM renamed
"""

CATEGORY_DICTIONARIES = f"""
WITH {VALID},
described AS (
    SELECT v.*, n.classification_en AS next_classification_en, dayname(service_date) AS day_of_week
    FROM valid v LEFT JOIN station n ON n.ptcar_id = next_stop_encoded),
labels AS (
    SELECT source_id, unnest({list(_SERVICE_LABELS)}) AS column_name, unnest([{', '.join(_SERVICE_LABELS)}]) AS label
    FROM stop_events
    UNION
    SELECT source_id, unnest({list(_STOP_LABELS)}), unnest([{', '.join(_STOP_LABELS)}]) FROM described)
SELECT *, (rank() OVER (PARTITION BY source_id, column_name ORDER BY label) - 1)::INT AS code,
    (dense_rank() OVER (PARTITION BY column_name ORDER BY label) - 1)::INT AS shared_code
FROM labels WHERE label IS NOT NULL
"""

_DICTIONARY_JOINS = " ".join(
    f"""LEFT JOIN (
        SELECT {name}, row_number() OVER (ORDER BY {name}) - 1 AS {name}_code
        FROM earlier WHERE {name} IS NOT NULL GROUP BY {name}) USING ({name})"""
    for name in _SERVICE_LABELS
)

ENCODE_NEW_MONTH = f"""
WITH earlier AS (FROM stop_events WHERE source_id < (SELECT max(source_id) FROM stop_events))
SELECT row_order, {', '.join(f'coalesce({name}_code, -1)::INT AS {name}_encoded' for name in _SERVICE_LABELS)},
    {' + '.join(f'({name} IS NOT NULL AND {name}_code IS NULL)::INT' for name in _SERVICE_LABELS)} AS unseen_labels
FROM stop_events {_DICTIONARY_JOINS}
WHERE source_id = (SELECT max(source_id) FROM stop_events)
"""
