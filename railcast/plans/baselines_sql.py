"""DuckDB SQL reference queries for the baseline jobs."""

from railcast.plans.inputs_sql import POSITIONS

_PREDICTIONS = f"""{POSITIONS},
predictions AS (
    SELECT source_id, journey_id, later.pos - known.pos - 1 AS horizon, later.delay AS actual,
        (known.delay - later.delay)::DOUBLE AS miss
    FROM positions known JOIN positions later USING (source_id, journey_id)
    WHERE known.n >= 10 AND known.pos + 1 BETWEEN 3 AND known.n - 6 AND later.pos > known.pos + 1)"""

BASELINE_FORECAST_METRICS = f"""
WITH {_PREDICTIONS}
SELECT source_id, count(DISTINCT journey_id) AS journeys, count(*) AS predictions, avg(abs(miss)) AS mae,
    avg(miss * miss) AS mse, sqrt(mse) AS rmse, 1 - mse / nullif(var_pop(actual), 0) AS r2
FROM predictions GROUP BY source_id
"""

BASELINE_ERROR_BY_HORIZON = f"""
WITH {_PREDICTIONS}
SELECT horizon, count(*) AS predictions, avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
    median(abs(miss)) AS median_abs_error
FROM predictions GROUP BY horizon
"""

PADDED_BATCH_METRICS = f"""
WITH {POSITIONS},
samples AS (
    SELECT (row_number() OVER (ORDER BY source_id, journey_id) - 1) // 256 AS batch_id,
        max(delay) FILTER (pos = midway - 1) AS last_delay, list(delay ORDER BY pos) FILTER (pos > midway) AS ahead
    FROM positions WHERE n >= 10 GROUP BY source_id, journey_id),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY batch_id) AS weight, max(len(ahead)) OVER (PARTITION BY batch_id) AS width
    FROM samples),
batches AS (
    SELECT weight, count(*) AS all_cells, count(actual) AS real_cells, sum(abs(miss)) AS total_miss,
        avg(abs(miss)) AS batch_mae, avg(miss * miss) AS batch_mse,
        1 - batch_mse / nullif(var_pop(coalesce(actual, 0)), 0) AS batch_r2
    FROM (
        SELECT *, coalesce(last_delay - actual, 0)::DOUBLE AS miss
        FROM (SELECT *, unnest(list_resize(ahead, width)) AS actual FROM sized))
    GROUP BY batch_id, weight)
SELECT count(*) AS batches, coalesce(sum(weight), 0)::BIGINT AS samples, coalesce(sum(all_cells), 0)::BIGINT AS cells,
    coalesce(sum(all_cells - real_cells), 0)::BIGINT AS padding_cells,
    sum(weight * batch_mae) / sum(weight) AS mae, sum(weight * batch_mse) / sum(weight) AS mse,
    sum(weight * sqrt(batch_mse)) / sum(weight) AS rmse,
    sum(weight * batch_r2) / sum(weight) FILTER (batch_r2 IS NOT NULL) AS r2,
    sum(total_miss) / sum(real_cells) AS unpadded_mae
FROM batches
"""

FIT_STATION_DELAY_CARRYOVER = f"""
WITH {POSITIONS},
pairs AS (
    SELECT own.current_station_id, earlier.delay AS x, own.delay AS y
    FROM positions own JOIN positions earlier USING (source_id, journey_id)
    WHERE earlier.pos = own.pos - 1 AND source_id < (SELECT max(source_id) FROM training_rows))
SELECT current_station_id, count(*) AS pairs,
    if(min(x) = max(x), avg(y - x), regr_intercept(y, x)) AS intercept,
    if(min(x) = max(x), 1, regr_slope(y, x)) AS slope
FROM pairs GROUP BY current_station_id
"""

RECURSIVE_DELAY_ROLLOUT = f"""
WITH RECURSIVE {POSITIONS},
steps AS MATERIALIZED (
    FROM positions LEFT JOIN ({FIT_STATION_DELAY_CARRYOVER}) USING (current_station_id)
    WHERE n >= 10 AND source_id = (SELECT max(source_id) FROM training_rows)),
course AS (
    SELECT journey_id, pos, delay::DOUBLE AS predicted FROM steps WHERE pos = midway - 1
    UNION ALL
    SELECT s.journey_id, s.pos, coalesce(intercept, 0) + coalesce(slope, 1) * predicted
    FROM course c JOIN steps s ON s.journey_id = c.journey_id AND s.pos = c.pos + 1)
SELECT source_id, journey_id, current_stop_number, pos - midway AS horizon, delay AS actual, predicted
FROM steps JOIN course USING (journey_id, pos) WHERE pos > midway
"""
