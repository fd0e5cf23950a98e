"""Structured Streaming jobs over the input tables.

Each job processes the files that have arrived since its last run with the same ``output_dir`` and returns its stored
result. Records can arrive months late and must still be processed, so state cannot be evicted with a watermark.
Long-lived state is therefore kept in Parquet tables, and each batch reads only the affected day partitions.
"""
