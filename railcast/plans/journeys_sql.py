"""DuckDB reference queries for the journey jobs."""

from railcast.plans.inputs_sql import ROUTE_IDS, STOPS

REBUILD_JOURNEYS = f"""
WITH {STOPS}
SELECT row_order, source_id, journey_id, stop_number, n_stops - stop_number - 1 AS remaining_stops, ptcar_id,
    next_stop_encoded, next_stop, planned_datetime_arr_next, planned_seconds / 60 AS planned_time_to_next_stop
FROM stops
"""

JOURNEY_ROUTES = f"""
WITH {STOPS}, {ROUTE_IDS}
SELECT source_id, service_date, train_no, journey_id, n_stops, journey_route_encoded, journey_route, unique_journey_id
FROM stops JOIN route_ids USING (journey_route_encoded) WHERE stop_number = 0
"""

UPSERT_ROUTE_REGISTRY = f"""
SELECT unique_journey_id, journey_route_encoded, n_stops, count(*) AS journeys,
    min(source_id) AS first_source_id, max(source_id) AS last_source_id
FROM ({JOURNEY_ROUTES}) GROUP BY ALL
"""

ROUTE_DEVIATIONS = f"""
WITH {STOPS},
journeys AS (
    SELECT source_id, service_date, train_no, journey_route_encoded AS route, list_distinct(list(ptcar_id)) AS calls
    FROM stops GROUP BY ALL),
usual AS (
    SELECT source_id, train_no, route AS usual_route, first(calls) AS usual_calls, count(*) AS usual_journeys
    FROM journeys GROUP BY source_id, train_no, route
    QUALIFY row_number() OVER (PARTITION BY source_id, train_no ORDER BY count(*) DESC, min(service_date)) = 1)
SELECT source_id, service_date, train_no, route, usual_route, usual_journeys,
    len([s FOR s IN usual_calls IF NOT list_contains(calls, s)])::INT AS stations_missed,
    len([s FOR s IN calls IF NOT list_contains(usual_calls, s)])::INT AS stations_added
FROM journeys JOIN usual USING (source_id, train_no) WHERE route != usual_route
"""

BUCKET_STOPS_BY_JOURNEY = f"""
WITH {STOPS}
SELECT source_id, count(*) AS raw_rows, count(journey_id) AS stops, count(DISTINCT journey_id) AS journeys,
    coalesce(max(n_stops), 0)::BIGINT AS longest_journey
FROM stop_events LEFT JOIN stops USING (source_id, row_order) GROUP BY source_id
"""

PRECEDING_TRAIN_DELAY = f"""
WITH {STOPS},
runs AS MATERIALIZED (
    SELECT here.row_order, here.train_no, here.ptcar_id AS from_station, there.ptcar_id AS to_station, here.delay_dep,
        here.real_datetime_dep AS departure, there.real_datetime_arr AS arrival, there.delay_arr
    FROM stops here JOIN stops there USING (source_id, journey_id)
    WHERE there.stop_number = here.stop_number + 1
        AND here.ptcar_id IS NOT NULL AND there.ptcar_id IS NOT NULL AND here.real_datetime_dep IS NOT NULL)
SELECT run.row_order, run.from_station, run.to_station, run.delay_dep,
    ahead.row_order AS ahead_row_order, ahead.train_no AS ahead_train_no, ahead.delay_dep AS ahead_delay_dep,
    date_diff('second', ahead.departure, run.departure) AS headway_seconds,
    CASE WHEN ahead.arrival < run.departure THEN ahead.delay_arr END AS ahead_delay_arr
FROM runs run LEFT JOIN runs ahead ON ahead.from_station = run.from_station AND ahead.to_station = run.to_station
    AND ahead.train_no != run.train_no AND ahead.departure < run.departure
QUALIFY row_number() OVER (PARTITION BY run.row_order ORDER BY ahead.departure DESC, ahead.row_order DESC) = 1
"""
