"""DuckDB reference queries for the streaming station jobs' output after all files are processed."""

from railcast.plans.inputs_sql import TYPED

STREAM_STATION_HOURLY_DELAY = f"""
WITH {TYPED}
SELECT ptcar_id, date_trunc('hour', real_datetime_arr) AS hour_start, count(*) AS arrivals,
    count(*) FILTER (delay_arr >= 360) AS late_arrivals, avg(delay_arr) AS mean_delay, max(delay_arr) AS max_delay
FROM typed WHERE ptcar_id IS NOT NULL AND delay_arr IS NOT NULL AND real_datetime_arr IS NOT NULL GROUP BY ALL
"""

STREAM_DELAY_EPISODES = f"""
WITH {TYPED},
late AS (
    SELECT *, real_datetime_arr > lag(real_datetime_arr) OVER (PARTITION BY ptcar_id ORDER BY real_datetime_arr)
        + INTERVAL 30 MINUTE AS after_gap
    FROM typed WHERE ptcar_id IS NOT NULL AND delay_arr >= 360 AND real_datetime_arr IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY ptcar_id ORDER BY real_datetime_arr) AS episode FROM late)
SELECT ptcar_id, min(real_datetime_arr) AS first_arrival, max(real_datetime_arr) AS last_arrival,
    count(*) AS late_arrivals, count(DISTINCT train_no) AS trains, max(delay_arr) AS max_delay
FROM numbered GROUP BY ptcar_id, episode
"""
