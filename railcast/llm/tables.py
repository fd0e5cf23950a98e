"""Helpers for reading corpus tables and materialising intermediate results in shared storage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.session import configured
from railcast.sources.buckets import MAX_BUCKETS, BucketSpec
from railcast.sources.tables import table_path
from railcast.sources.workspace import scratch_folder, stage

_STORE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table described in README.md, such as ``documents`` (doc_id, text, source)."""
    return spark.read.parquet(table_path(data_dir, name))


def store(table: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialise ``table`` in shared storage and clean up its upstream shuffle files.

    An operator then only needs disk space for its largest step, and completed steps survive executor loss.
    """
    with configured(table.sparkSession, _STORE_SETTINGS):
        return stage(table, partition_by)


def make_bucket_layout(spark: SparkSession, *key_cols: str) -> BucketSpec:
    """Build a bucket spec with one bucket per shuffle partition, capped at ``MAX_BUCKETS``."""
    return BucketSpec(
        key_cols,
        key_cols,
        min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_BUCKETS),
    )


def store_in_buckets(partitioned_df: DataFrame, bucket_spec: BucketSpec) -> DataFrame:
    """Materialise a wide table like ``store``, but bucketed so that joins on the bucket key do not shuffle it."""
    with configured(partitioned_df.sparkSession, _STORE_SETTINGS):
        return bucket_spec.write(
            partitioned_df, f"{scratch_folder(partitioned_df.sparkSession)}/buckets"
        )


def exclude_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``ids`` on ``doc_id``, preserving column order."""
    return docs.alias("docs").join(
        ids.alias("ids").hint("merge"), F.expr("docs.doc_id = ids.doc_id"), "left_anti"
    )
