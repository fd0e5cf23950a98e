"""Test shuffling documents into shards."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from railcast.functions.draws import draw
from railcast.llm.queries import shuffled_shards
from railcast.llm.sharding import (
    BUCKETS_PER_TASK,
    fisher_yates,
    shuffle_into_shards,
    write_shards,
)
from tests.comparison import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(
        tuple(fisher_yates([0, 1, 2], rng)) for _ in range(6000)
    )
    assert len(permutation_counts) == 6 and all(
        900 < count < 1100 for count in permutation_counts.values()
    )


def test_written_shards_are_balanced_with_contiguous_sorted_slots(
    spark, medium_dir, tmp_path
):
    manifest = shuffled_shards(spark, medium_dir, str(tmp_path), n_shards=7).toPandas()
    assert sorted(manifest.doc_id) == sorted(
        pq.read_table(f"{medium_dir}/documents.parquet")["doc_id"].to_pylist()
    )
    slots = manifest.groupby("shard").slot.apply(sorted)
    assert (
        list(slots.index) == list(range(7))
        and np.ptp([len(shard) for shard in slots]) <= 1
    )
    assert all(shard == list(range(len(shard))) for shard in slots)
    assert all(
        (np.diff(pq.read_table(file)["slot"]) > 0).all()
        for file in tmp_path.rglob("part-*.parquet")
    )


def test_shard_files_are_sequential_and_bounded_in_size(spark, tmp_path):
    n_docs, docs_per_bucket, n_shards = 4000, 100, 3
    docs_df = documents(spark, [(doc_id, "x" * 36) for doc_id in range(n_docs)])
    write_shards(
        shuffle_into_shards(docs_df, n_shards, bucket_bytes=100 * docs_per_bucket),
        str(tmp_path / "shards"),
    )
    shard_dirs = tmp_path.glob("shards/shard=*")
    shards = [
        [
            pq.read_table(file)["slot"].to_pylist()
            for file in sorted(shard_dir.glob("part-*"))
        ]
        for shard_dir in shard_dirs
    ]
    assert all(sum(files, []) == list(range(sum(map(len, files)))) for files in shards)

    row_counts = [len(file) for files in shards for file in files]
    docs_per_task = BUCKETS_PER_TASK * docs_per_bucket
    assert sum(row_counts) == n_docs and max(row_counts) < 1.3 * docs_per_task
    assert len(row_counts) <= n_docs / docs_per_task + n_shards


def test_order_depends_on_seed_not_on_ids_duplicates_or_partitioning(
    spark, strict_spark
):
    records = [
        (doc_id, "copy" if doc_id < 300 else f"text {doc_id}") for doc_id in range(900)
    ]

    def get_shuffled_ids(session, records, seed):
        sharded_df = shuffle_into_shards(
            documents(session, records), 4, seed, bucket_bytes=4000
        )
        return [
            doc_id for (doc_id,) in rows(sharded_df, "doc_id", order=["shard", "slot"])
        ]

    shuffled_ids = get_shuffled_ids(spark, records, 1)
    assert (
        shuffled_ids
        == get_shuffled_ids(strict_spark, records[::-1], 1)
        != get_shuffled_ids(spark, records, 2)
    )
    assert (
        sorted(shuffled_ids) == list(range(900))
        and abs(np.corrcoef(shuffled_ids, range(900))[0, 1]) < 0.1
    )
    assert 0.45 < np.mean(np.diff(shuffled_ids) > 0) < 0.55


def test_every_edge_case_row_is_assigned_a_slot(strict_spark):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, None),
        (None, "x" * 500_000),
    ]
    sharded_df = shuffle_into_shards(
        with_conflicting_columns(documents(strict_spark, records)),
        40,
        bucket_bytes=100_000,
    )
    actual = rows(sharded_df, "doc_id", "text", "record", "shard", "slot")
    assert Counter(row[:3] for row in actual) == Counter(
        (*record, "extra") for record in records
    )
    assert len({row[3] for row in actual}) == len(records) and {
        row[4] for row in actual
    } == {0}


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        write_shards(
            shuffle_into_shards(documents(spark, []), 3), str(tmp_path / "shards")
        ).count()
        == 0
    )


def test_job_reports_size_and_checksum_per_document(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    texts = {doc["doc_id"]: (doc["text"] or "").encode() for doc in docs}
    manifest = rows(shuffled_shards(spark, small_dir).drop("shard", "slot"))
    assert manifest == [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]


def test_order_matches_in_memory_two_pass_shuffle(spark):
    docs_df = documents(spark, [(doc_id, "x" * 36) for doc_id in range(200)])
    n_buckets = 200 * (36 + 64) // 3000 + 1
    buckets, expected = [[] for _ in range(n_buckets)], []
    for random_key, doc_id in sorted(
        docs_df.select(draw("shard bucket", 7, "doc_id", "text"), "doc_id").collect()
    ):
        buckets[random_key % n_buckets].append(doc_id)
    for bucket_id, bucket in enumerate(buckets):
        expected += fisher_yates(bucket, np.random.default_rng([7, bucket_id]))
    actual = rows(
        shuffle_into_shards(docs_df, 4, seed=7, bucket_bytes=3000),
        "shard",
        "slot",
        "doc_id",
    )
    assert actual == [
        (*divmod(position, 50), doc_id) for position, doc_id in enumerate(expected)
    ]
