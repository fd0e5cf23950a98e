"""DuckDB SQL reference queries for the export jobs."""

from collections.abc import Sequence

from railcast.operators.enrichment import ENRICHED_FIELDS
from railcast.plans.features_sql import ENRICH_STOP_EVENTS
from railcast.plans.inputs_sql import VALID
from railcast.sources.schemas import TRAINING_FIELDS

EXPORT_TRAINING_SAMPLE = """
SELECT row_number() OVER (ORDER BY journey_id, current_stop_number) - 1 AS position, *
FROM training_rows WHERE source_id = (SELECT min(source_id) FROM training_rows)
QUALIFY position < 50000
"""

COMBINE_TRAINING_MONTHS = """
SELECT row_number() OVER (ORDER BY source_id, journey_id, current_stop_number) - 1 AS position,
    dense_rank() OVER (ORDER BY source_id, journey_id) - 1 AS global_journey_id, *
FROM training_rows
"""

EXPORT_SORTED_MONTHS = f"""
WITH {VALID}
SELECT source_id, row_number() OVER (PARTITION BY source_id ORDER BY journey_id, stop_number) - 1 AS position,
    row_order, journey_id, stop_number, delay_arr,
    journey_id AS csv_journey_id, stop_number AS current_stop_number, coalesce(delay_arr, 0) AS arrival_delay_seconds
FROM valid
"""


def _narrowest_types_sql(table: str, columns: Sequence[str]) -> str:
    return f"""
WITH cells AS (
    SELECT source_id, unnest({list(columns)}) AS column_name,
        nullif(unnest([{', '.join(f'{name}::DOUBLE' for name in columns)}]), 'NaN') AS number
    FROM {table})
SELECT source_id, column_name, min(number) AS min_value, max(number) AS max_value, CASE
    WHEN bool_and(number = floor(number)) IS NOT TRUE THEN 'double'
    WHEN min_value >= -(2 ** 7) AND max_value < 2 ** 7 THEN 'tinyint'
    WHEN min_value >= -(2 ** 15) AND max_value < 2 ** 15 THEN 'smallint'
    WHEN min_value >= -(2 ** 31) AND max_value < 2 ** 31 THEN 'int'
    WHEN min_value >= -(2 ** 63) AND max_value < 2 ** 63 THEN 'bigint'
    ELSE 'double' END AS narrow_type
FROM cells GROUP BY source_id, column_name
"""


NARROW_COLUMN_TYPES = _narrowest_types_sql("training_rows", list(TRAINING_FIELDS))

NARROW_ENRICHED_TYPES = _narrowest_types_sql(
    f"({ENRICH_STOP_EVENTS})",
    [
        name
        for name, dtype in ENRICHED_FIELDS.items()
        if dtype in ("int", "bigint", "double")
    ],
)
