"""Exact deduplication using a cuckoo filter index that supports inserts and deletes.

Digests are hash-partitioned into buckets, each with its own filter. A document whose digest misses the filter is new
and needs no text comparison. Only filter hits and their potential matches are compared by content.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railcast.llm.cuckoo import CuckooFilter
from railcast.llm.tables import store
from railcast.llm.text import sanitised_text
from railcast.operators.lookups import join_by_shuffle
from railcast.operators.salting import join_salted
from railcast.sources.files import read_json, write_json
from railcast.sources.tables import empty_table

KEYS_PER_BUCKET = 1_000_000

# Matches any whitespace run except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_PROBE_KEYS = 1 << 16
_FILTER_RESULT_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "cuckoo": pa.binary(),
        "key": pa.int64(),
        "n_docs": pa.int64(),
    }
)
_FILTER_RESULT_DDL = "bucket int, cuckoo binary, key bigint, n_docs bigint"


def normalised_text() -> Column:
    """Collapse each whitespace run in ``text`` to one space. Documents with equal normalised text are duplicates."""
    return F.regexp_replace(sanitised_text(), _IRREGULAR_WHITESPACE_PATTERN, " ")


@dataclass(frozen=True)
class DigestIndex:
    """An immutable index of the unique documents currently in a corpus. Updates return a new index.

    ``digests`` holds each document's ``doc_id``, ``text_sha256`` and filter ``key``, ``texts`` holds its content, and
    ``filters`` has one row per bucket. A task loads the keys of one bucket at a time.
    """

    n_buckets: int
    digests: DataFrame
    texts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, capacity: int = 0) -> DigestIndex:
        """Create an empty index with enough buckets for ``capacity`` documents and for all shuffle partitions."""
        return cls(
            max(
                capacity // KEYS_PER_BUCKET,
                4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
            ),
            empty_table(
                spark, {"doc_id": "bigint", "text_sha256": "string", "key": "bigint"}
            ),
            empty_table(spark, {"doc_id": "bigint", "text": "string"}),
            empty_table(spark, {"bucket": "int", "cuckoo": "binary"}),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        """Load an index written by ``save``."""
        tables = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("digests", "texts", "filters")
        )
        return cls(read_json(spark, f"{path}/index.json")["n_buckets"], *tables)

    def save(self, path: str) -> None:
        """Write the index to a new directory. It cannot be loaded until the write is complete."""
        for name in ("digests", "texts", "filters"):
            getattr(self, name).write.parquet(f"{path}/{name}")
        write_json(
            self.digests.sparkSession,
            f"{path}/index.json",
            {"n_buckets": self.n_buckets},
        )

    def insert(self, docs: DataFrame) -> tuple[DataFrame, DigestIndex]:
        """Deduplicate ``docs`` and return the results and a new index that includes the kept documents.

        Results have the same format as ``find_exact_duplicates``. An already indexed document is retained regardless
        of its id, and counts towards the ``group_size`` of its duplicates.
        """
        texts = docs.select("doc_id", F.col("text").cast("string"))
        hashed = texts.select(
            "doc_id", F.sha2(normalised_text(), 256).alias("text_sha256")
        )
        digests = store(hashed.withColumn("key", F.xxhash64("text_sha256")))
        filter_results = self._update_filters(digests, _insert_keys)

        hits = filter_results.where("key IS NOT NULL").select("key", "n_docs")
        candidates = _fetch_candidate_texts(texts, digests, hits).withColumn(
            "is_live", F.lit(False)
        )
        candidates = candidates.unionByName(
            _fetch_candidate_texts(self.texts, self.digests, hits).withColumn(
                "is_live", F.lit(True)
            )
        )
        groups = candidates.groupBy(normalised_text().alias("content")).agg(
            F.expr("min(doc_id) FILTER (WHERE is_live) AS live_id"),
            F.expr("min(doc_id) AS first_id"),
            F.expr("count(*) AS group_size"),
        )
        groups = store(
            groups.withColumn("text_sha256", F.sha2("content", 256)).drop("content")
        )
        resolved = join_salted(
            digests, groups, "text_sha256", "group_size", "doc_id", "left"
        )
        resolved = resolved.withColumn(
            "keep_id", F.coalesce("live_id", "first_id", "doc_id")
        )
        resolved = resolved.withColumn(
            "kept", F.expr("live_id IS NULL AND doc_id <=> keep_id")
        )

        new_digests = resolved.where("kept").select(*self.digests.columns).distinct()
        updated_index = DigestIndex(
            self.n_buckets,
            self.digests.unionByName(new_digests),
            self.texts.unionByName(_join_on_doc_id(texts, new_digests).distinct()),
            _select_filter_rows(filter_results),
        )
        results = resolved.select(
            "doc_id", "keep_id", "group_size", "kept", "text_sha256"
        ).fillna(1, ["group_size"])
        return results, updated_index

    def delete(self, ids: DataFrame) -> DigestIndex:
        """Return an index without the documents whose ``doc_id`` is in ``ids``, so their texts count as new again."""
        filter_results = self._update_filters(
            _join_on_doc_id(self.digests, ids), _delete_keys
        )
        digests, texts = (
            _join_on_doc_id(table, ids, "left_anti")
            for table in (self.digests, self.texts)
        )
        return DigestIndex(
            self.n_buckets, digests, texts, _select_filter_rows(filter_results)
        )

    def _update_filters(
        self, digests: DataFrame, update_fn: Callable[..., pa.Table]
    ) -> DataFrame:
        """Apply ``update_fn`` to each bucket's state and its keys from ``digests``, pre-aggregated map-side."""
        bucket = F.pmod("key", F.lit(self.n_buckets)).cast("int").alias("bucket")
        changes = (
            digests.select("key")
            .mapInArrow(_count_keys, "key bigint, n_docs bigint")
            .select("*", bucket)
        )
        state = self.digests.select("key", bucket).unionByName(
            self.filters, allowMissingColumns=True
        )
        return store(
            changes.groupBy("bucket")
            .cogroup(state.groupBy("bucket"))
            .applyInArrow(update_fn, _FILTER_RESULT_DDL)
        )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    ``keep_id`` is the smallest id in the row's duplicate group, with null ids ranked last. A null text equals the empty
    string, and texts of any length are compared in full. Repeated rows count towards ``group_size`` and get the same
    result. Empty input returns no rows, and other columns are ignored.
    """
    results, _ = DigestIndex.empty(docs.sparkSession, capacity=docs.count()).insert(
        docs
    )
    return results


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates`` with all their columns. Repeated rows are returned once."""
    kept_keys = (
        find_exact_duplicates(docs)
        .where("kept")
        .select(F.struct("doc_id", "text_sha256").alias("identity"))
    )
    join_key = F.struct("doc_id", F.sha2(normalised_text(), 256).alias("text_sha256"))
    records = docs.select(join_key.alias("identity"), F.struct("*").alias("record"))
    row_number = F.row_number().over(
        Window.partitionBy("identity").orderBy(F.xxhash64("record.text"))
    )
    ranked = join_by_shuffle(records, kept_keys, ["identity"], "left_semi").withColumn(
        "repeat", row_number
    )
    return ranked.where("repeat = 1").select("record.*")


def _join_on_doc_id(df: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    return df.join(
        ids.selectExpr("doc_id AS listed").hint("merge"),
        F.expr("doc_id <=> listed"),
        how,
    )


def _fetch_candidate_texts(
    texts: DataFrame, digests: DataFrame, hits: DataFrame
) -> DataFrame:
    """Fetch the texts of filter hits, joining on id rather than digest to avoid skew from large duplicate groups."""
    return _join_on_doc_id(texts, join_salted(digests, hits, "key", "n_docs", "doc_id"))


def _select_filter_rows(filter_results: DataFrame) -> DataFrame:
    return filter_results.where("key IS NULL").select("bucket", "cuckoo")


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            pc.value_counts(batch["key"]).flatten(), names=["key", "n_docs"]
        )


def _load_bucket_state(state: pa.Table) -> tuple[CuckooFilter, np.ndarray]:
    stored_keys = np.unique(state["key"].drop_null().to_numpy())
    serialised = state["cuckoo"].drop_null()
    return (
        CuckooFilter.from_bytes(serialised[0].as_py())
        if len(serialised)
        else CuckooFilter.holding(stored_keys)
    ), stored_keys


def _serialise_filter(bucket: tuple, cuckoo: CuckooFilter) -> pa.Table:
    return pa.Table.from_pylist(
        [{"bucket": bucket[0].as_py(), "cuckoo": cuckoo.to_bytes()}],
        _FILTER_RESULT_SCHEMA,
    )


def _insert_keys(bucket: tuple, arrivals: pa.Table, state: pa.Table) -> pa.Table:
    """Probe the bucket's filter and insert new keys. Return the updated filter and a row for each key that hit."""
    cuckoo, stored_keys = _load_bucket_state(state)

    def insert_or_resize(new_keys: np.ndarray) -> None:
        nonlocal cuckoo, stored_keys
        stored_keys = np.concatenate([stored_keys, new_keys])
        if not cuckoo.insert(new_keys):
            cuckoo = CuckooFilter.holding(stored_keys, 2 * len(cuckoo.nests))

    keys, n_docs = arrivals["key"].to_numpy(), arrivals["n_docs"].to_numpy()
    is_hit = n_docs > 1
    for start in range(0, len(keys), _PROBE_KEYS):
        pending = np.arange(start, min(start + _PROBE_KEYS, len(keys)))
        while len(pending):
            # If duplicate keys miss in the same batch, insert only the first so that the rest hit on the next pass.
            found = cuckoo.contains(keys[pending])
            is_hit[pending[found]] = True
            new_keys, first_indices = np.unique(
                keys[pending[~found]], return_index=True
            )
            insert_or_resize(new_keys)
            pending = np.delete(pending[~found], first_indices)
    # A false positive needs its own slot, or it would be lost when the key it collides with is deleted.
    insert_or_resize(np.setdiff1d(keys[is_hit], stored_keys))

    hits = (
        arrivals.filter(np.isin(keys, keys[is_hit]))
        .group_by("key")
        .aggregate([("n_docs", "sum")])
    )
    hits = hits.rename_columns({"n_docs_sum": "n_docs"})
    return pa.concat_tables(
        [_serialise_filter(bucket, cuckoo), hits], promote_options="default"
    )


def _delete_keys(bucket: tuple, departures: pa.Table, state: pa.Table) -> pa.Table:
    cuckoo, _ = _load_bucket_state(state)
    cuckoo.delete(np.unique(departures["key"].to_numpy()))
    return _serialise_filter(bucket, cuckoo)
