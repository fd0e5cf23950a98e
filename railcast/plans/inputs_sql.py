"""Common table expressions shared by the DuckDB reference queries.

They implement the definitions directly and are not optimized for scale, so they remain an independent check.
"""


def parse_date_sql(column: str) -> str:
    """Return SQL that parses a string column as a date, yielding null for invalid values."""
    format_check = f"regexp_full_match({column}, '[0-9]{{1,2}}[A-Za-z]{{3}}[0-9]{{4}}') AND {column} NOT LIKE '%0000'"
    return f"CASE WHEN {format_check} THEN try_strptime({column}, '%d%b%Y')::DATE END"


def parse_time_sql(column: str) -> str:
    """Return SQL that parses a string column as a time of day, yielding null for invalid values."""
    format_check = (
        f"regexp_full_match({column}, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"
    )
    return f"CASE WHEN {format_check} THEN try_cast({column} AS TIME) END"


def is_not_nan_sql(column: str) -> str:
    """Return a not-NaN predicate. DuckDB may fold ``isnan`` to false based on Parquet statistics, which omit NaN."""
    return f"{column}::VARCHAR NOT LIKE '%nan'"


def nan_to_null_sql(*columns: str) -> str:
    """Return a SQL select list that replaces NaN with null in the given columns."""
    return ", ".join(
        f"CASE WHEN {is_not_nan_sql(name)} THEN {name} END AS {name}"
        for name in columns
    )


def typed_rows_sql(table: str) -> str:
    """Return SQL that adds the parsed service date and four timestamps to the raw stops in ``table``."""
    timestamp_exprs = ", ".join(
        f"{parse_date_sql(f'{kind}_date_{event}')} + {parse_time_sql(f'{kind}_time_{event}')} AS {kind}_datetime_{event}"
        for kind in ("planned", "real")
        for event in ("arr", "dep")
    )
    return f"SELECT *, ptcar_no AS ptcar_id, {parse_date_sql('datdep')} AS service_date, {timestamp_exprs} FROM {table}"


def journey_rows_sql(typed_table: str) -> str:
    """Return SQL that selects the rows of ``typed_table`` with a journey key and adds their stop number and route."""
    return f"""
    SELECT *,
        dense_rank() OVER (PARTITION BY source_id ORDER BY service_date, train_no) - 1 AS journey_id,
        row_number() OVER along - 1 AS stop_number,
        (count(*) OVER whole)::INT AS n_stops,
        lead(ptcar_id) OVER along AS next_stop_encoded,
        lead(ptcar_lg_nm_nl) OVER along AS next_stop,
        lead(planned_datetime_arr) OVER along AS planned_datetime_arr_next,
        date_diff('second', planned_datetime_dep, lead(planned_datetime_arr) OVER along) AS planned_seconds,
        date_diff('second', real_datetime_dep, lead(real_datetime_arr) OVER along) AS real_seconds,
        lag(delay_dep) OVER along AS delay_dep_before,
        string_agg(coalesce(ptcar_id::VARCHAR, 'None'), '->') OVER whole AS journey_route_encoded,
        string_agg(coalesce(ptcar_lg_nm_nl, 'None'), '->') OVER whole AS journey_route
    FROM {typed_table}
    WHERE service_date IS NOT NULL AND train_no IS NOT NULL
    WINDOW along AS (PARTITION BY source_id, service_date, train_no ORDER BY row_order),
        whole AS (along ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""


def valid_rows_sql(stops_table: str) -> str:
    """Return SQL that filters ``stops_table`` to the rows on a valid route."""
    return f"""
    SELECT s.*, d.* EXCLUDE (ptcar_id, records)
    FROM {stops_table} s LEFT JOIN station d ON d.ptcar_id = s.ptcar_id
    WINDOW route AS (PARTITION BY source_id, journey_route_encoded)
    QUALIFY n_stops >= 7
        AND bool_and(latitude IS NOT NULL AND longitude IS NOT NULL) OVER route
        AND coalesce(min(planned_seconds) OVER route, 0) >= 0"""


ALL_MEASURES = (
    "temp",
    "dwpt",
    "rhum",
    "prcp",
    "snow",
    "wdir",
    "wspd",
    "wpgt",
    "pres",
    "tsun",
    "coco",
)
MEASURES = tuple(name for name in ALL_MEASURES if name != "tsun")

TYPED = f"typed AS ({typed_rows_sql('stop_events')})"

STOPS = f"{TYPED}, stops AS ({journey_rows_sql('typed')})"

STATION = f"""station AS (
    SELECT ptcar_id, classification_en, complete_name_in_dutch, {nan_to_null_sql('latitude', 'longitude')},
        count(*) OVER (PARTITION BY ptcar_id) AS records
    FROM stations
    WHERE ptcar_id IS NOT NULL
    QUALIFY row_order = max(row_order) OVER (PARTITION BY ptcar_id))"""

VALID = f"{STOPS}, {STATION}, valid AS ({valid_rows_sql('stops')})"

ROUTE_IDS = """route_ids AS (
    SELECT journey_route_encoded, row_number() OVER (ORDER BY min((source_id, journey_id))) - 1 AS unique_journey_id
    FROM stops GROUP BY journey_route_encoded)"""

STATION_SITE = """distances AS (
    SELECT ptcar_id, site_id, 2 * 6371 * asin(sqrt(
        pow(sin(radians(w.latitude - s.latitude) / 2), 2)
        + cos(radians(s.latitude)) * cos(radians(w.latitude)) * pow(sin(radians(w.longitude - s.longitude) / 2), 2)
    )) AS km
    FROM station s JOIN weather_sites w ON isfinite(s.latitude + s.longitude + w.latitude + w.longitude)),
station_site AS (
    SELECT ptcar_id, first(site_id ORDER BY km, site_id) AS site_id, min(km) AS distance_km
    FROM station LEFT JOIN (FROM distances WHERE km <= 35) USING (ptcar_id)
    GROUP BY ptcar_id)"""

READINGS = f"""readings AS (
    SELECT site_id, obs_time, {nan_to_null_sql(*ALL_MEASURES)}, count(*) OVER (PARTITION BY site_id, obs_time) AS versions
    FROM weather_observations
    WHERE site_id IS NOT NULL AND obs_time = date_trunc('hour', obs_time)
    QUALIFY row_order = max(row_order) OVER (PARTITION BY site_id, obs_time))"""

WEATHER = f"""{VALID}, {STATION_SITE}, {READINGS},
spans AS (
    SELECT DISTINCT source_id, ptcar_id, site_id,
        date_trunc('hour', min(real_datetime_arr) OVER (PARTITION BY source_id)) AS first_hour,
        date_trunc('hour', max(real_datetime_arr) OVER (PARTITION BY source_id)) AS last_hour
    FROM valid JOIN station_site USING (ptcar_id)),
station_hours AS (
    SELECT source_id, ptcar_id, obs_time, temp, dwpt, rhum,
        last_value(prcp IGNORE NULLS) OVER so_far AS prcp, coalesce(snow, 0) AS snow, wdir, wspd,
        last_value(wpgt IGNORE NULLS) OVER so_far AS wpgt, pres,
        last_value(coco IGNORE NULLS) OVER so_far AS coco
    FROM (SELECT *, unnest(generate_series(first_hour, last_hour, INTERVAL 1 HOUR)) AS obs_time FROM spans)
    LEFT JOIN readings USING (site_id, obs_time)
    WINDOW so_far AS (PARTITION BY source_id, ptcar_id ORDER BY obs_time)
    QUALIFY count(versions) OVER (PARTITION BY source_id, ptcar_id) > 0),
with_weather AS (
    SELECT v.*, {', '.join(f'here.{name}' for name in MEASURES)},
        {', '.join(f'there.{name} AS {name}_next' for name in MEASURES)}
    FROM (
        SELECT *, date_trunc('hour', coalesce(real_datetime_arr, real_datetime_dep)) AS weather_hour,
            date_trunc('hour', planned_datetime_arr_next) AS weather_hour_next
        FROM valid) v
    LEFT JOIN station_hours here
        ON here.source_id = v.source_id AND here.ptcar_id = v.ptcar_id AND here.obs_time = weather_hour
    LEFT JOIN station_hours there
        ON there.source_id = v.source_id AND there.ptcar_id = next_stop_encoded
        AND there.obs_time = weather_hour_next)"""

DELAY_AGGREGATES = """count(*) AS arrivals, avg(delay_arr) AS mean_delay, median(delay_arr) AS median_delay,
    avg((delay_arr >= 360)::INT) AS late_share"""

POSITIONS = """positions AS (
    SELECT *, arrival_delay_seconds AS delay,
        (row_number() OVER (PARTITION BY source_id, journey_id ORDER BY current_stop_number) - 1)::INT AS pos,
        (count(*) OVER (PARTITION BY source_id, journey_id))::INT AS n,
        ((count(*) OVER (PARTITION BY source_id, journey_id) - 3) // 2)::INT AS midway
    FROM training_rows)"""
