"""DuckDB reference queries for the ingestion jobs."""

from railcast.plans.inputs_sql import (
    READINGS,
    STATION,
    TYPED,
    parse_time_sql,
    parse_date_sql,
)
from railcast.sources.schemas import FEATURES, STOP_FIELDS, TRAINING_FIELDS

_PARSE_ERROR_COUNT = " + ".join(
    f"({name} IS NOT NULL AND {parse_time_sql(name) if '_time_' in name else parse_date_sql(name)} IS NULL)::INT"
    for name in STOP_FIELDS
    if name.startswith(("datdep", "planned_", "real_"))
)

INGEST_STOP_EVENTS = f"""
WITH {TYPED}
SELECT row_order, source_id, service_date, train_no, ptcar_id, planned_datetime_arr, planned_datetime_dep,
    real_datetime_arr, real_datetime_dep, delay_arr, delay_dep, {_PARSE_ERROR_COUNT} AS unreadable_fields,
    CASE WHEN service_date IS NULL OR train_no IS NULL THEN 'no_key'
        WHEN unreadable_fields > 0 THEN 'damaged' ELSE 'ok' END AS status
FROM typed
"""

PROFILE_STOP_COLUMNS = " UNION ALL ".join(
    f"""SELECT source_id, '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS total_rows,
        count({name}) AS non_null, count(DISTINCT {name}) AS distinct_values
    FROM stop_events GROUP BY source_id"""
    for name, data_type in STOP_FIELDS.items()
)

LOAD_STATION_DIMENSION = f"WITH {STATION} SELECT * FROM station"

UPSERT_WEATHER_OBSERVATIONS = f"WITH {READINGS} SELECT * FROM readings"

_CELLS = f"""
content AS (SELECT * FROM training_lines WHERE ends_with(file_name, '.csv') AND trim(line, ' ') != ''),
data_lines AS (
    SELECT row_order, file_name, string_split(line, ',') AS cells,
        [trim(name, ' ') FOR name IN string_split(header, ',')] AS names
    FROM (SELECT *, first(line) OVER (PARTITION BY file_name ORDER BY row_order) AS header FROM content)
    WHERE line != header),
texts AS (
    SELECT row_order, file_name, name, kind, len(cells) != len(names) AS wrong_width,
        if(wrong_width, NULL, nullif(nullif(trim(cells[list_position(names, name)], ' '), ''), 'NaN')) AS cell
    FROM (SELECT *, unnest({list(TRAINING_FIELDS)}) AS name, unnest({list(TRAINING_FIELDS.values())}) AS kind
        FROM data_lines)),
cells AS (
    SELECT *, try_cast(cell AS DOUBLE) AS number, cell IS NOT NULL AND NOT coalesce(
        regexp_full_match(cell, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(number)
        AND CASE kind WHEN 'double' THEN true WHEN 'int' THEN try_cast(number AS INT) = number
            ELSE try_cast(number AS BIGINT) = number END, false) AS is_bad
    FROM texts)"""

_VALUES = ", ".join(
    f"max(number) FILTER (name = '{name}' AND NOT is_bad)::{data_type} AS {name}"
    for name, data_type in TRAINING_FIELDS.items()
)

INGEST_TRAINING_CSV = f"""
WITH {_CELLS}
SELECT row_order, file_name,
    CASE WHEN bool_or(wrong_width) THEN 'wrong_width' WHEN bool_or(is_bad) THEN 'not_numeric' ELSE 'ok' END AS status,
    {_VALUES}
FROM cells GROUP BY row_order, file_name
"""

SEQUENCE_REJECTS = f"""
WITH {_CELLS},
judged AS (
    SELECT row_order, file_name, max(number) FILTER (name = 'journey_id' AND NOT is_bad)::BIGINT AS journey_id,
        count(*) FILTER (is_bad AND name IN {FEATURES}) AS bad
    FROM cells GROUP BY row_order, file_name)
SELECT file_name, journey_id, count(*)::INT AS n_lines, sum(bad)::INT AS bad_cells,
    min(row_order) FILTER (bad > 0) AS first_bad_row, sum(bad) > 0 AS rejected
FROM judged WHERE journey_id IS NOT NULL GROUP BY file_name, journey_id HAVING count(*) >= 10
"""
