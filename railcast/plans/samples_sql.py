"""DuckDB reference queries for the sample jobs that involve no randomness."""

from railcast.operators.scaling import SCALED_FEATURES
from railcast.plans.inputs_sql import POSITIONS, is_not_nan_sql
from railcast.sources.schemas import FEATURES

_FLOAT_FEATURES = f"[{', '.join(f'{name}::FLOAT' for name in FEATURES)}]"
_MIN_MAX_AGGREGATES = ", ".join(
    f"min({c}) FILTER ({is_not_nan_sql(c)}) AS low_{c}, max({c}) FILTER ({is_not_nan_sql(c)}) AS high_{c}"
    for c in SCALED_FEATURES
)
_SCALED = ", ".join(
    f"({c} - low_{c}) / coalesce(nullif(high_{c} - low_{c}, 0), 1) AS {c}"
    for c in SCALED_FEATURES
)
_OUT_OF_RANGE_COUNT = " + ".join(
    f"if({is_not_nan_sql(f'r.{c}')} AND r.{c} NOT BETWEEN low_{c} AND high_{c}, 1, 0)"
    for c in SCALED_FEATURES
)

SCALE_NEW_MONTH = f"""
WITH latest AS (SELECT max(source_id) FROM training_rows)
SELECT source_id, journey_id, current_stop_number, {_SCALED}, {_OUT_OF_RANGE_COUNT} AS outside_range
FROM training_rows r
JOIN (SELECT {_MIN_MAX_AGGREGATES} FROM training_rows WHERE source_id < (FROM latest)) ON source_id = (FROM latest)
"""

JOURNEY_FEATURE_MATRICES = f"""
SELECT source_id, journey_id, count(*)::INT AS n_stops,
    list({_FLOAT_FEATURES} ORDER BY current_stop_number) AS features,
    list(arrival_delay_seconds::FLOAT ORDER BY current_stop_number) AS delays
FROM training_rows GROUP BY source_id, journey_id HAVING count(*) >= 10
"""

PAD_SEQUENCE_BATCHES = f"""
WITH {POSITIONS},
samples AS (
    SELECT source_id, journey_id, row_number() OVER (ORDER BY source_id, journey_id) - 1 AS number,
        list({_FLOAT_FEATURES} ORDER BY pos) FILTER (pos < midway) AS known,
        list(delay::FLOAT ORDER BY pos) FILTER (pos > midway) AS ahead
    FROM positions WHERE n >= 10 GROUP BY source_id, journey_id)
SELECT source_id, journey_id, number // 256 AS batch_id,
    (row_number() OVER (batch ORDER BY len(known) DESC, number DESC) - 1)::INT AS batch_position,
    (count(*) OVER batch)::INT AS batch_size, len(known)::INT AS history_length, len(ahead)::INT AS target_length,
    list_resize(known, max(len(known)) OVER batch, {[0] * len(FEATURES)}::FLOAT[]) AS history,
    list_resize(ahead, max(len(ahead)) OVER batch, 0::FLOAT) AS target
FROM samples WINDOW batch AS (PARTITION BY number // 256)
"""

SUMMARIZE_HISTORY = f"""
WITH {POSITIONS},
cuts AS (SELECT source_id, journey_id, pos AS cut FROM positions WHERE n >= 10 AND pos BETWEEN 3 AND n - 6)
SELECT source_id, journey_id, cut, arg_min(delay, pos) AS first_delay, arg_max(delay, pos) AS last_delay,
    min(delay) AS min_delay, max(delay) AS max_delay, avg(delay) AS mean_delay,
    (last_delay - first_delay) / (cut - 1) AS delay_trend,
    arg_max([{', '.join(f'{name}::DOUBLE' for name in FEATURES)}], pos) AS last_features
FROM cuts JOIN positions USING (source_id, journey_id) WHERE pos < cut GROUP BY source_id, journey_id, cut
"""

TEACHER_FORCED_STEPS = f"""
WITH {POSITIONS}
SELECT source_id, journey_id, current_stop_number, midway AS cut, pos - midway AS horizon,
    first(delay) OVER along AS last_delay, lag(delay) OVER along AS previous_delay, delay AS actual
FROM positions WHERE n >= 10 AND (pos = midway - 1 OR pos > midway)
WINDOW along AS (PARTITION BY source_id, journey_id ORDER BY pos)
QUALIFY pos > midway
"""
