"""Shuffle a corpus into shards of equal row count using a two-pass external shuffle.

The first pass uses a seeded hash to partition records into buckets that fit in task memory. The second applies a
Fisher-Yates shuffle to each bucket. The concatenated buckets form a uniform permutation, which is split into shards.
Each task handles a few consecutive buckets, so it writes a contiguous slot range and its size stays bounded as the
corpus grows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railcast.functions.draws import DEFAULT_SEED, draw
from railcast.llm.skew import with_running_total
from railcast.llm.tables import store

BUCKET_BYTES = 8 << 20
BUCKETS_PER_TASK = 4
_ROW_OVERHEAD = 64


def shuffle_into_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = DEFAULT_SEED,
    key_cols: Sequence[str] = ("doc_id", "text"),
    bucket_bytes: int = BUCKET_BYTES,
    buckets_per_task: int = BUCKETS_PER_TASK,
) -> DataFrame:
    """Assign each row of ``docs`` a ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Shard row counts differ by at most one, and the order depends only on the rows and the seed. Nulls are preserved,
    and input columns named ``shard`` or ``slot`` are replaced. Duplicate texts with different ids are shuffled
    independently. Rows with identical ``key_cols`` each get a slot but hash to the same bucket: add a distinguishing
    column if there are many. Long texts are never split across slots. Empty input produces empty output.

    Increasing ``buckets_per_task`` gives fewer, larger tasks and files without changing any row's shard or slot.
    """
    if min(n_shards, buckets_per_task) < 1:
        raise ValueError("n_shards and buckets_per_task must be at least 1.")
    n_rows, text_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_buckets = ((text_bytes or 0) + _ROW_OVERHEAD * n_rows) // bucket_bytes + 1
    bucketed = (
        docs.drop("shard", "slot")
        .select(
            F.struct("*").alias("record"),
            draw("shard bucket", seed, *key_cols).alias("lot"),
        )
        .withColumn("bucket", F.pmod("lot", F.lit(n_buckets)))
    )
    bucket_counts = store(bucketed.groupBy("bucket").count())
    bucket_offsets = with_running_total(
        bucket_counts, [], ["bucket"], "count", "end"
    ).selectExpr("bucket", "end - count AS first")

    def shuffle_bucket(bucket: pa.Table) -> pa.Table:
        [offset_row] = bucket.select(["bucket", "first"]).drop_null().to_pylist()
        # Sort by hash so arrival order doesn't matter. The offset row has a null "lot", so it sorts last and is dropped.
        sorted_indices = pc.sort_indices(bucket["lot"]).to_pylist()[:-1]
        order = fisher_yates(
            sorted_indices, np.random.default_rng([seed % 2**64, offset_row["bucket"]])
        )
        position = offset_row["first"] + np.arange(len(order))
        shard = position * n_shards // n_rows
        slot = position - (shard * n_rows + n_shards - 1) // n_shards
        return pa.table(
            {
                "record": bucket["record"].take(order),
                "shard": shard.astype(np.int32),
                "slot": slot,
            }
        )

    schema = (
        StructType()
        .add("record", bucketed.schema["record"].dataType)
        .add("shard", "integer")
        .add("slot", "long")
    )
    n_tasks = -(-n_buckets // buckets_per_task)
    task_id = F.expr(f"int(bucket DIV {buckets_per_task})")
    with_task_ids = bucketed.unionByName(
        bucket_offsets, allowMissingColumns=True
    ).withColumn("task", task_id)
    buckets = with_task_ids.repartitionById(n_tasks, "task").groupBy("task", "bucket")
    return buckets.applyInArrow(shuffle_bucket, schema).select(
        "record.*", "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table partitioned by shard and return a DataFrame that reads it back.

    Reading a shard's files in part-number order yields rows in slot order, so a trainer can stream them without sorting.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def fisher_yates(items: list[int], rng: np.random.Generator) -> list[int]:
    """Shuffle ``items`` in place by swapping each element with a random one at the same or a later index."""
    for i, j in enumerate(rng.integers(np.arange(len(items)), len(items)).tolist()):
        items[i], items[j] = items[j], items[i]
    return items
