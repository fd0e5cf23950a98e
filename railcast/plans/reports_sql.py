"""DuckDB reference queries for the report jobs."""

from railcast.plans.inputs_sql import (
    DELAY_AGGREGATES,
    STATION,
    STOPS,
    TYPED,
    VALID,
    parse_time_sql,
    nan_to_null_sql,
)

STATION_MONTHLY_PUNCTUALITY = f"""
WITH {TYPED}, {STATION},
figures AS (
    SELECT strftime(service_date, '%Y-%m') AS service_month, ptcar_id, classification_en, complete_name_in_dutch,
        count(*) AS arrivals, count(*) FILTER (delay_arr < 360) AS on_time,
        100 * count(*) FILTER (delay_arr < 360) / count(*) AS punctuality_pct, avg(delay_arr) AS mean_delay
    FROM typed LEFT JOIN station USING (ptcar_id)
    WHERE service_date IS NOT NULL AND ptcar_id IS NOT NULL AND delay_arr IS NOT NULL GROUP BY ALL)
SELECT *, (row_number() OVER (
    PARTITION BY service_month, classification_en ORDER BY punctuality_pct DESC, arrivals DESC, ptcar_id
))::INT AS class_rank
FROM figures
"""

LEG_RUNNING_TIMES = f"""
WITH {STOPS}
SELECT ptcar_id AS from_station, next_stop_encoded AS to_station, count(*) AS runs,
    median(planned_seconds) AS median_planned_seconds, median(real_seconds) AS median_real_seconds,
    avg(real_seconds - planned_seconds) AS mean_lost_seconds,
    count(*) FILTER (real_seconds > planned_seconds) AS slower_runs
FROM stops
WHERE ptcar_id IS NOT NULL AND next_stop_encoded IS NOT NULL AND planned_seconds + real_seconds IS NOT NULL
GROUP BY ALL
"""

DELAY_BY_WEEKDAY_AND_HOUR = f"""
WITH {TYPED}
SELECT relation, dayname(service_date) AS day_of_week, hour({parse_time_sql('planned_time_arr')})::INT AS planned_hour,
    {DELAY_AGGREGATES}
FROM typed
WHERE relation IS NOT NULL AND delay_arr IS NOT NULL AND day_of_week IS NOT NULL AND planned_hour IS NOT NULL
GROUP BY ALL
"""

ROUTE_DELAY_PROFILE = f"""
WITH {VALID}
SELECT journey_route_encoded, stop_number, ptcar_id, count(*) AS journeys, median(delay_arr) AS median_delay,
    avg(delay_arr - delay_dep_before) AS mean_delay_change
FROM valid GROUP BY ALL
"""

WORST_JOURNEYS_PER_DAY = f"""
WITH {STOPS},
journeys AS (
    SELECT service_date, source_id, train_no, n_stops, max(delay_arr) AS peak_delay,
        first(stop_number ORDER BY delay_arr DESC, stop_number) AS peak_stop_number,
        first(ptcar_id ORDER BY delay_arr DESC, stop_number) AS peak_station,
        last(delay_arr ORDER BY stop_number) AS final_delay
    FROM stops WHERE delay_arr IS NOT NULL GROUP BY ALL)
SELECT service_date,
    (row_number() OVER (PARTITION BY service_date ORDER BY peak_delay DESC, train_no, source_id))::INT AS day_rank,
    * EXCLUDE (service_date)
FROM journeys QUALIFY day_rank <= 10
"""

JOIN_MONTHLY_PUNCTUALITY = f"""
WITH {TYPED}
SELECT row_order, ptcar_id, year(service_date)::INT AS year, month(service_date)::INT AS month,
    {nan_to_null_sql('punctuality_pct')}, trains_counted
FROM typed
LEFT JOIN monthly_punctuality ON operational_point_id = ptcar_id AND report_month = strftime(service_date, '%Y-%m')
"""

MONTHLY_PUNCTUALITY_COVERAGE = f"""
WITH {TYPED},
calls AS (
    SELECT strftime(service_date, '%Y-%m') AS service_month, ptcar_id, EXISTS (
        FROM monthly_punctuality
        WHERE operational_point_id = ptcar_id AND report_month = strftime(service_date, '%Y-%m')) AS covered
    FROM typed WHERE service_date IS NOT NULL AND ptcar_id IS NOT NULL)
SELECT service_month, count(DISTINCT ptcar_id) AS stations,
    count(DISTINCT ptcar_id) FILTER (covered) AS covered_stations,
    count(*) AS stops, count(*) FILTER (covered) AS covered_stops, covered_stops / count(*) AS covered_share
FROM calls GROUP BY service_month
"""
