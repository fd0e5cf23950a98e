"""DuckDB reference queries for the route quality jobs."""

from railcast.plans.inputs_sql import STATION, STOPS, VALID
from railcast.sources.schemas import STOP_FIELDS

ROUTE_QUALITY_REPORT = f"""
WITH {STOPS}, {STATION}
SELECT source_id, journey_route_encoded, count(DISTINCT journey_id) AS journeys, max(stop_number) AS max_stop_number,
    min(planned_seconds) / 60 AS min_planned_time_to_next_stop,
    bool_or(latitude IS NULL OR longitude IS NULL) AS missing_coordinates,
    max_stop_number < 6 AS too_short,
    coalesce(min_planned_time_to_next_stop < 0, false) AS negative_leg,
    NOT (missing_coordinates OR too_short OR negative_leg) AS is_valid
FROM stops LEFT JOIN station USING (ptcar_id) GROUP BY source_id, journey_route_encoded
"""

REMOVE_INVALID_ROUTES = f"""
WITH {VALID}
SELECT row_order, source_id, service_date, train_no, stop_number, ptcar_id, latitude, longitude,
    planned_seconds / 60 AS planned_time_to_next_stop
FROM valid
"""

REJECTION_FUNNEL = f"""
WITH {STOPS}, {STATION},
outcomes AS (
    SELECT row_order, journey_id, CASE
        WHEN bool_or(latitude IS NULL OR longitude IS NULL) OVER journey THEN 'missing_coordinates'
        WHEN n_stops < 7 THEN 'too_short'
        WHEN min(planned_seconds) OVER journey < 0 THEN 'negative_leg'
        WHEN min(planned_seconds) OVER (PARTITION BY source_id, journey_route_encoded) < 0 THEN 'shared_route'
        ELSE 'kept' END AS verdict
    FROM stops LEFT JOIN station USING (ptcar_id)
    WINDOW journey AS (PARTITION BY source_id, journey_id))
SELECT source_id, coalesce(verdict, 'no_key') AS outcome, count(DISTINCT journey_id) AS journeys, count(*) AS stops,
    count(*) / sum(count(*)) OVER (PARTITION BY source_id) AS stop_share
FROM stop_events LEFT JOIN outcomes USING (row_order) GROUP BY source_id, verdict
"""

STATIONS_WITHOUT_COORDINATES = f"""
WITH {STOPS}, {STATION},
calls AS (
    SELECT ptcar_id, CASE WHEN records IS NULL THEN 'unlisted' ELSE 'no_coordinates' END AS reason,
        source_id, journey_id, n_stops, count(*) AS visits
    FROM stops LEFT JOIN station USING (ptcar_id)
    WHERE ptcar_id IS NOT NULL AND (latitude IS NULL OR longitude IS NULL) GROUP BY ALL)
SELECT ptcar_id, reason, sum(visits)::BIGINT AS stops, count(*) AS journeys, sum(n_stops)::BIGINT AS stops_lost
FROM calls GROUP BY ALL
"""

AUDIT_STOP_RECORDS = f"""
WITH {STOPS},
checked AS (
    SELECT source_id, service_date, train_no, n_stops,
        row_number() OVER (PARTITION BY source_id, {', '.join(STOP_FIELDS)}) > 1 AS repeated,
        coalesce(planned_datetime_arr, planned_datetime_dep) < lag(coalesce(planned_datetime_arr, planned_datetime_dep))
            OVER (PARTITION BY source_id, journey_id ORDER BY row_order) AS is_backward,
        delay_arr != date_diff('second', planned_datetime_arr, real_datetime_arr)
            OR delay_dep != date_diff('second', planned_datetime_dep, real_datetime_dep) AS mismatch,
        count(DISTINCT source_id) OVER (PARTITION BY service_date, train_no) > 1 AS in_other_source
    FROM stops)
SELECT source_id, service_date, train_no, n_stops, count(*) FILTER (repeated)::INT AS repeated_rows,
    count(*) FILTER (is_backward)::INT AS backward_steps, count(*) FILTER (mismatch)::INT AS delay_mismatches,
    in_other_source
FROM checked GROUP BY ALL HAVING repeated_rows + backward_steps + delay_mismatches > 0 OR in_other_source
"""
