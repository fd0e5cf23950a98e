"""DuckDB SQL reference queries for the network connectivity jobs."""

from railcast.plans.inputs_sql import STOPS, VALID

SHORTEST_PLANNED_TIMES = f"""
WITH RECURSIVE {VALID},
links AS MATERIALIZED (
    SELECT ptcar_id AS a, next_stop_encoded AS b, min(planned_seconds) AS step
    FROM valid WHERE ptcar_id != next_stop_encoded AND planned_seconds IS NOT NULL GROUP BY ALL),
paths(from_station, to_station, planned_seconds, legs) USING KEY (from_station, to_station) AS (
    SELECT a, b, step, 1 FROM links
    UNION ALL
    SELECT p.from_station, b, min(p.planned_seconds + step), min(p.legs + 1)
    FROM paths p JOIN links ON a = p.to_station AND b != p.from_station
    LEFT JOIN recurring.paths known ON known.from_station = p.from_station AND known.to_station = b
    WHERE known.legs IS NULL OR p.planned_seconds + step < known.planned_seconds
    GROUP BY ALL)
SELECT * FROM paths
"""

DAILY_NETWORK_COMPONENTS = f"""
WITH RECURSIVE {STOPS},
links AS MATERIALIZED (
    SELECT service_date, ptcar_id AS a, next_stop_encoded AS b FROM stops
    UNION SELECT service_date, next_stop_encoded, ptcar_id FROM stops),
lowest(service_date, ptcar_id, component_id) USING KEY (service_date, ptcar_id) AS (
    SELECT DISTINCT service_date, ptcar_id, ptcar_id FROM stops WHERE ptcar_id IS NOT NULL
    UNION ALL
    SELECT l.service_date, b, min(l.component_id)
    FROM lowest l JOIN links ON links.service_date = l.service_date AND a = l.ptcar_id
    JOIN recurring.lowest known ON known.service_date = l.service_date AND known.ptcar_id = b
    WHERE l.component_id < known.component_id
    GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY service_date, component_id) AS component_size FROM lowest
"""
