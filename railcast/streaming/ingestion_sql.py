"""DuckDB reference queries for the streaming ingestion jobs' output after all files are processed."""

from railcast.plans.ingestion_sql import INGEST_STOP_EVENTS

STREAM_INGEST_STOP_EVENTS = f"""
SELECT source_id, status, count(*) AS stored_rows, count(DISTINCT row_order) AS distinct_rows,
    sum(delay_arr)::BIGINT AS delay_arr_sum, max(real_datetime_arr) AS last_real_arrival
FROM ({INGEST_STOP_EVENTS}) GROUP BY ALL
"""

STREAM_DROP_REPEATED_STOPS = (
    "SELECT DISTINCT * EXCLUDE (row_order, source_id) FROM stop_events"
)
