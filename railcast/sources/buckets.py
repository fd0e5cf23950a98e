"""Bucketed Parquet tables, which avoid a shuffle for windows, aggregations and joins on the bucket key."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from railcast.sources.files import qualify_path

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, as bucketing requires the catalog. Dropping the external table keeps its files."""
    table_name = f"spark_catalog.default.buckets_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` bucket files, hash-partitioned by ``key`` and each sorted by ``order``."""

    key: Sequence[str]
    order: Sequence[str]
    count: int

    def divide(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` into one partition per bucket."""
        return df.repartition(self.count, *self.key)

    def write(self, partitioned_df: DataFrame, path: str) -> DataFrame:
        """Write a DataFrame already repartitioned by ``divide`` to a new directory, and read it back."""
        spark = partitioned_df.sparkSession
        writer = (
            partitioned_df.write.bucketBy(self.count, *self.key)
            .sortBy(*self.order)
            .option("maxRecordsPerFile", 0)
        )
        with _temp_table_name(spark) as table_name:
            writer.saveAsTable(
                table_name, format="parquet", path=qualify_path(spark, path)
            )
        return self.read(spark, path, partitioned_df.schema.toNullable().toDDL())

    def read(self, spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
        """Read a table saved by ``write``, from any session. ``schema_ddl`` gives the column names and types."""
        bucket_clause = f"CLUSTERED BY ({', '.join(self.key)}) SORTED BY ({', '.join(self.order)}) INTO {self.count} BUCKETS"
        location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {bucket_clause} LOCATION '{location}'"
            )
            return spark.table(table_name).select("*")
