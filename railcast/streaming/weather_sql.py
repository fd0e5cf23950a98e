"""DuckDB reference query for the streaming weather job's output after all files are processed."""

from railcast.plans.inputs_sql import READINGS, STATION, STATION_SITE, TYPED

STREAM_STOP_WEATHER = f"""
WITH {TYPED}, {STATION}, {STATION_SITE}, {READINGS}
SELECT row_order, site_id, obs_time AS weather_hour, temp, wpgt, coco
FROM (SELECT *, date_trunc('hour', coalesce(real_datetime_arr, real_datetime_dep)) AS obs_time FROM typed)
LEFT JOIN station_site USING (ptcar_id)
LEFT JOIN readings USING (site_id, obs_time)
"""
