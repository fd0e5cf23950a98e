"""DuckDB reference queries for the streaming journey jobs' output after all files are processed."""

from railcast.plans.inputs_sql import STOPS, VALID

STREAM_JOURNEY_PROGRESS = f"""
WITH {STOPS}
SELECT source_id, service_date, train_no, n_stops AS stops_seen, journey_route_encoded AS route_so_far,
    last(ptcar_id ORDER BY row_order) AS last_station,
    last(coalesce(delay_dep, delay_arr) ORDER BY row_order)
        FILTER (coalesce(delay_dep, delay_arr) IS NOT NULL) AS last_known_delay,
    max(delay_arr) AS max_arrival_delay
FROM stops GROUP BY ALL
"""

STREAM_VALID_JOURNEYS = f"""
WITH {VALID}
SELECT source_id, service_date, train_no, n_stops, journey_route_encoded,
    count(*) OVER (PARTITION BY source_id, journey_route_encoded) AS route_journeys
FROM valid WHERE stop_number = 0
"""
