"""DuckDB reference queries for the typical-delay jobs."""

from railcast.plans.inputs_sql import VALID


def station_medians_sql(stops_table: str) -> str:
    """Build SQL for the median arrival delay per month and station in ``stops_table``."""
    return f"""
    SELECT source_id, ptcar_id, count(*) AS stops, count(delay_arr) AS delays,
        coalesce(median(delay_arr), 0) AS median_delay
    FROM {stops_table} GROUP BY ALL"""


STATION_MEDIAN_DELAY = f"WITH {VALID} {station_medians_sql('valid')}"

NEXT_STATION_MEDIAN_DELAY = f"""
WITH {VALID}, medians AS ({station_medians_sql('valid')})
SELECT row_order, v.source_id, v.ptcar_id, next_stop_encoded, n.classification_en AS next_classification_en,
    n.complete_name_in_dutch AS next_complete_name_in_dutch, n.latitude AS next_latitude,
    n.longitude AS next_longitude, median_delay AS median_delay_next_station
FROM valid v
LEFT JOIN station n ON n.ptcar_id = next_stop_encoded
LEFT JOIN medians m ON m.source_id = v.source_id AND m.ptcar_id = next_stop_encoded
"""

PRIOR_MONTHS_MEDIAN_DELAY = f"""
WITH {VALID}
SELECT own.source_id, own.ptcar_id, count(delay_arr) AS prior_delays, median(delay_arr) AS prior_median_delay
FROM (SELECT DISTINCT source_id, ptcar_id FROM valid) own
LEFT JOIN valid earlier ON earlier.ptcar_id = own.ptcar_id AND earlier.source_id < own.source_id
GROUP BY ALL
"""
