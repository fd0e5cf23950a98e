"""DuckDB reference queries for the weather jobs."""

from railcast.plans.inputs_sql import (
    DELAY_AGGREGATES,
    MEASURES,
    STATION,
    STATION_SITE,
    WEATHER,
)

MATCH_WEATHER_SITES = f"WITH {STATION}, {STATION_SITE} SELECT * FROM station_site"

STATION_WEATHER_COVERAGE = f"""
WITH {WEATHER}
SELECT source_id, ptcar_id, s.site_id, first_hour, last_hour,
    coalesce(date_diff('hour', first_hour, last_hour) + 1, 0) AS hours_needed, count(obs_time) AS hours_observed,
    CASE WHEN s.site_id IS NULL THEN 'no_site' WHEN hours_observed = 0 THEN 'no_data' ELSE 'ok' END AS status
FROM spans s LEFT JOIN readings r ON r.site_id = s.site_id AND obs_time BETWEEN first_hour AND last_hour
GROUP BY source_id, ptcar_id, s.site_id, first_hour, last_hour
"""

STATION_HOURLY_WEATHER = f"WITH {WEATHER} SELECT * FROM station_hours"

ATTACH_STOP_WEATHER = f"""
WITH {WEATHER}
SELECT row_order, weather_hour, weather_hour_next, {', '.join(MEASURES)},
    {', '.join(f'{name}_next' for name in MEASURES)}
FROM with_weather
"""

DELAY_BY_WEATHER_CONDITION = f"""
WITH {WEATHER}
SELECT coco, temp < 0 AS frost, {DELAY_AGGREGATES} FROM with_weather WHERE delay_arr IS NOT NULL GROUP BY ALL
"""

RANK_MONTHS_BY_COMPLETENESS = f"""
WITH {WEATHER},
months AS (
    SELECT source_id, count(*) AS stops, 2 * count(*) - count(delay_arr) - count(delay_dep) AS missing_delays,
        6 * count(*) - count(temp) - count(wpgt) - count(coco)
            - count(temp_next) - count(wpgt_next) - count(coco_next) AS missing_weather,
        (missing_delays + missing_weather) / (8 * count(*)) AS missing_share
    FROM with_weather GROUP BY source_id)
SELECT *, (row_number() OVER (ORDER BY missing_share, source_id))::INT AS completeness_rank FROM months
"""
