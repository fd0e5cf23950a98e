"""Batch jobs.

Each job takes a Spark session and the input table directory and returns a DataFrame. Jobs that write output also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each module has a companion ``_sql``
module with equivalent DuckDB SQL queries, which the tests use as a reference implementation.
"""
