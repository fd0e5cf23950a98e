"""DuckDB SQL reference queries for the correction jobs."""

from railcast.plans.features_sql import BUILD_TRAINING_TABLE, ENRICH_STOP_EVENTS
from railcast.plans.inputs_sql import (
    ROUTE_IDS,
    STOPS,
    TYPED,
    VALID,
    journey_rows_sql,
    typed_rows_sql,
    valid_rows_sql,
)
from railcast.plans.typical_delays_sql import station_medians_sql
from railcast.sources.schemas import STOP_FIELDS

_MERGED = f"""
sent AS (
    FROM ({typed_rows_sql('stop_redeliveries')})
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY source_id, service_date, train_no)),
merged AS (
    SELECT *, 'kept' AS outcome FROM typed ANTI JOIN sent USING (source_id, service_date, train_no)
    UNION ALL BY NAME
    SELECT *, 'replaced' AS outcome FROM sent SEMI JOIN typed USING (source_id, service_date, train_no)
    UNION ALL BY NAME
    SELECT *, 'inserted' AS outcome FROM sent ANTI JOIN typed USING (source_id, service_date, train_no)),
merged_stops AS ({journey_rows_sql('merged')})"""

MERGE_REDELIVERED_JOURNEYS = f"""
WITH {TYPED}, {_MERGED}
SELECT source_id, service_date, train_no, stop_number, ptcar_id, planned_datetime_arr, planned_datetime_dep,
    real_datetime_arr, real_datetime_dep, delay_arr, delay_dep, delivered_at, outcome
FROM merged_stops
"""

REFRESH_MEDIANS_AFTER_REDELIVERY = f"""
WITH {VALID}, {_MERGED}, valid_after AS ({valid_rows_sql('merged_stops')})
SELECT source_id, ptcar_id, coalesce(b.stops, 0) AS stops_before, coalesce(a.stops, 0) AS stops_after,
    b.median_delay AS median_before, a.median_delay AS median_after,
    b.median_delay IS DISTINCT FROM a.median_delay AS changed
FROM ({station_medians_sql('valid')}) b FULL JOIN ({station_medians_sql('valid_after')}) a USING (source_id, ptcar_id)
"""

REENRICH_CORRECTED_MONTHS = f"""
WITH {STOPS}, {ROUTE_IDS}, {_MERGED},
corrected AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY outcome, row_order) AS row_order, source_id, {', '.join(STOP_FIELDS)}
    FROM merged WHERE outcome = 'kept' OR service_date IS NOT NULL AND train_no IS NOT NULL),
all_route_ids AS (
    FROM route_ids
    UNION ALL
    SELECT journey_route_encoded,
        (SELECT count(*) FROM route_ids) + row_number() OVER (ORDER BY min((source_id, journey_id))) - 1
    FROM merged_stops ANTI JOIN route_ids USING (journey_route_encoded) GROUP BY journey_route_encoded),
rebuilt AS (
    WITH stop_events AS (FROM corrected)
    SELECT e.* EXCLUDE (unique_journey_id), arrival_line_encoded
    FROM ({ENRICH_STOP_EVENTS}) e JOIN ({BUILD_TRAINING_TABLE}) USING (row_order))
SELECT source_id, datdep, train_no, stop_number, journey_id, unique_journey_id, ptcar_id, next_stop_encoded,
    delay_arr, delay_dep, relation_encoded, arrival_line_encoded, planned_time_to_next_stop,
    temp, wpgt, coco, temp_next, wpgt_next, coco_next, median_delay_next_station,
    source_id IN (SELECT source_id FROM merged_stops WHERE outcome != 'kept') AS rewritten
FROM rebuilt JOIN all_route_ids USING (journey_route_encoded)
"""
