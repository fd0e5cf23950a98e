"""Exact top-k BM25 search that avoids scoring most documents.

The inverted index is partitioned by document into small *segments*, so posting lists stay short even for frequent
terms, and indexing needs no shuffle. Queries run in blocks against progressively larger waves of segments. Each wave
uses the top-k results so far as its threshold, so larger waves prune more and return about the same number of rows.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from railcast.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_start_mask,
)
from railcast.llm.maxscore import (
    DOC_ENTRY_DTYPE,
    DOC_INDEX_DTYPE,
    POSTING_DTYPE,
    DOC_TABLE_KEY,
    BM25Scorer,
    Segment,
    QueryTerm,
)
from railcast.llm.tables import store
from railcast.llm.text import (
    TERM_PATTERN,
    slice_batches,
    extract_lowercase_terms,
    sanitised_text,
)
from railcast.operators.bloom import likely_matching
from railcast.operators.lookups import Lookup
from railcast.sources.files import read_json, write_json
from railcast.sources.schemas import to_ddl
from railcast.sources.tables import empty_table
from railcast.sources.workspace import checkpoint

SEGMENT_BYTES = 8 << 20
TERMS_PER_BLOCK = 50_000

# Pair each term of a logged query with this many of the next rarer terms, as a segment may lack the ones in between.
MAX_PAIR_DISTANCE = 2

# The high bits of a segment id hold its input partition id, so each wave covers a range of input partitions.
_SEGMENTS_PER_PARTITION = 2**24
_FIRST_WAVE = 4 * _SEGMENTS_PER_PARTITION
_WAVE_GROWTH = 16

_POSTING_LIST_SCHEMA = (
    "segment bigint, key string, n_docs bigint, joint_peak bigint, entries binary"
)
_HIT_FIELDS = {"query_id": "bigint", "doc_id": "bigint", "score": "bigint"}
_NEARBY_PAIRS_SQL = f"flatten(transform(terms, (a, i) -> transform(slice(terms, i + 2, {MAX_PAIR_DISTANCE}), b -> array(a, b))))"


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index: the posting lists of all segments and the corpus statistics needed for scoring."""

    lists: DataFrame
    ranking: BM25Scorer
    last_segment: int

    @classmethod
    def of(
        cls, docs: DataFrame, segment_bytes: int = SEGMENT_BYTES, **bm25_params: int
    ) -> LexicalIndex:
        """Index every term in ``text``. Terms are runs of letters, digits and non-ASCII characters, with A-Z lowercased.

        Rows with no terms (such as null or empty text) or a null ``doc_id`` are excluded from the corpus. Duplicate
        rows and ids count as separate documents. Long texts are not truncated, empty input produces an empty index,
        and other columns are ignored. ``bm25_params`` are passed to ``BM25Scorer``.
        """
        texts = docs.select(
            F.col("doc_id").cast("bigint"), sanitised_text().alias("text")
        ).where("doc_id IS NOT NULL")
        inverted_index = texts.mapInArrow(
            partial(_build_posting_lists, segment_bytes),
            f"{_POSTING_LIST_SCHEMA}, n_terms bigint",
        )
        observation = Observation()
        metrics = [
            F.sum(F.when(F.col("key") == DOC_TABLE_KEY, F.col("n_docs"))),
            F.sum("n_terms"),
        ]
        posting_lists = store(
            inverted_index.observe(observation, *metrics, F.max("segment")).drop(
                "n_terms"
            )
        )
        n_docs, n_terms, last_segment = (
            value or 0 for value in observation.get.values()
        )
        return cls(
            posting_lists, BM25Scorer(n_docs, n_terms, **bm25_params), last_segment
        )

    def with_pairs(
        self, query_log: DataFrame, terms_per_block: int = TERMS_PER_BLOCK
    ) -> LexicalIndex:
        """Add term-pair posting lists to speed up the queries in ``query_log``. Search results are unaffected."""
        pairs = (
            self._weighted(query_log)
            .selectExpr(f"explode({_NEARBY_PAIRS_SQL}) AS terms")
            .distinct()
        )
        pair_lists = self._visit(
            self.lists,
            _assign_query_blocks(pairs, terms_per_block),
            "terms.key",
            _build_pair_lists,
            _POSTING_LIST_SCHEMA,
        )
        return replace(self, lists=self.lists.unionByName(store(pair_lists)))

    def search(
        self, queries: DataFrame, k: int, terms_per_block: int = TERMS_PER_BLOCK
    ) -> DataFrame:
        """Return the top ``k`` documents for each query ``text`` as ``query_id``, ``rank``, ``doc_id`` and ``score``.

        Terms are deduplicated per query, and ties are broken by ascending ``doc_id``. Only positive scores are returned,
        so null or empty text matches nothing. Rows with the same ``query_id``, including null, are merged into one query.
        """
        if k < 1:
            raise ValueError("k must be positive")
        query_blocks = _assign_query_blocks(self._weighted(queries), terms_per_block)
        keys_sql = f"concat(terms.key, transform({_NEARBY_PAIRS_SQL}, pair -> array_join(pair.key, ' ')))"
        truncated_entries = F.expr(
            f"if(joint_peak IS NULL, entries, substring(entries, 1, {DOC_INDEX_DTYPE.itemsize * k}))"
        )
        rank_sql = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS rank"

        top_k = empty_table(queries.sparkSession, _HIT_FIELDS | {"rank": "int"})
        start = 0
        end = _FIRST_WAVE
        while start <= self.last_segment:
            thresholds = top_k.where(f"rank = {k}").selectExpr(
                "query_id AS beaten", "array(score, doc_id) AS to_beat"
            )
            wave_queries = query_blocks.join(
                thresholds.hint("merge"), F.expr("query_id <=> beaten"), "left"
            ).drop("beaten")
            wave_postings = self.lists.where(
                f"segment >= {start} AND segment < {end}"
            ).withColumn("entries", truncated_entries)
            hits = self._visit(
                wave_postings,
                wave_queries,
                keys_sql,
                partial(_find_top_k_documents, k),
                to_ddl(_HIT_FIELDS),
            )
            top_k = store(
                hits.union(top_k.select(*_HIT_FIELDS))
                .selectExpr("*", rank_sql)
                .where(f"rank <= {k}")
            )
            start, end = end, end * _WAVE_GROWTH
        return top_k.select("query_id", "rank", "doc_id", "score")

    def save(self, path: str) -> None:
        """Write the index to a new directory at ``path``."""
        self.lists.write.parquet(f"{path}/lists")
        metadata = {"ranking": asdict(self.ranking), "last_segment": self.last_segment}
        write_json(self.lists.sparkSession, f"{path}/corpus.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LexicalIndex:
        """Load an index written by ``save``."""
        metadata = read_json(spark, f"{path}/corpus.json")
        posting_lists = spark.read.schema(_POSTING_LIST_SCHEMA).parquet(f"{path}/lists")
        return cls(
            posting_lists, BM25Scorer(**metadata["ranking"]), metadata["last_segment"]
        )

    def _weighted(self, queries: DataFrame) -> DataFrame:
        """Return each ``query_id`` with its indexed ``terms`` of positive IDF weight, sorted by ascending weight."""
        lowercase_text = F.translate(
            sanitised_text(), string.ascii_uppercase, string.ascii_lowercase
        )
        terms = F.explode(
            F.regexp_extract_all(lowercase_text, F.lit(TERM_PATTERN), 0)
        ).alias("key")
        query_terms = queries.select(F.col("query_id").cast("bigint"), terms)
        posting_lists = _fetch_posting_lists(
            self.lists, query_terms.select("key").distinct()
        )
        weights = (
            posting_lists.groupBy("key")
            .agg(self.ranking.weight(F.sum("n_docs")).alias("weight"))
            .where("weight > 0")
        )
        weighted_terms = Lookup.of(weights).join_to(
            query_terms, ["key"], "inner", spread_by=["query_id"]
        )
        return weighted_terms.groupBy("query_id").agg(
            F.expr("sort_array(collect_set(struct(weight, key))) AS terms")
        )

    def _visit(
        self,
        posting_lists: DataFrame,
        query_blocks: DataFrame,
        keys_sql: str,
        func: Callable,
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each (segment, query block) pair, loading the posting lists selected by ``keys_sql``."""
        scorer = self.ranking

        def process_segment(rows: pa.Table) -> pa.Table:
            segment = Segment.of(rows.drop_columns("asked"), scorer)
            return func(
                rows["segment"][0].as_py(),
                segment,
                rows["asked"].drop_null()[0].as_py(),
            )

        collected_queries = F.collect_list(
            F.struct(*query_blocks.drop("block").columns)
        ).alias("asked")
        doc_table_requests = (
            query_blocks.groupBy("block")
            .agg(collected_queries)
            .withColumn("key", F.lit(DOC_TABLE_KEY))
        )
        posting_requests = query_blocks.selectExpr(
            "block", f"explode({keys_sql}) AS key"
        ).distinct()
        fetched = _fetch_posting_lists(
            posting_lists.drop("n_docs"),
            doc_table_requests.unionByName(posting_requests, allowMissingColumns=True),
        )
        return fetched.groupBy("segment", "block").applyInArrow(process_segment, schema)


def _fetch_posting_lists(posting_lists: DataFrame, requests: DataFrame) -> DataFrame:
    """Join ``posting_lists`` to ``requests`` on ``key``, applying a Bloom filter first if the join needs a shuffle."""
    lookup = Lookup.of(requests)
    candidates = (
        posting_lists
        if lookup.fits
        else likely_matching(
            posting_lists, Lookup.of(lookup.table.select("key").distinct()), ["key"]
        )
    )
    return lookup.join_to(candidates, ["key"], "inner", spread_by=["segment"])


def _assign_query_blocks(asked: DataFrame, terms_per_block: int) -> DataFrame:
    asked = checkpoint(asked)
    n_blocks = (
        asked.agg(F.sum(F.size("terms"))).first()[0] or 0
    ) // terms_per_block + 1
    return asked.withColumn("block", F.pmod(F.xxhash64(*asked.columns), n_blocks))


def _build_posting_lists(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split the documents into segments and yield each segment's document table and posting lists."""
    first_segment_id = TaskContext.get().partitionId() * _SEGMENTS_PER_PARTITION
    for segment_id, batch in enumerate(
        slice_batches(batches, "text", segment_bytes), first_segment_id
    ):
        terms, offsets = extract_lowercase_terms(batch["text"])
        if not len(terms):
            continue
        doc_entries = np.rec.fromarrays(
            [batch["doc_id"].to_numpy(), np.diff(offsets)], DOC_ENTRY_DTYPE
        )[np.diff(offsets) > 0]
        doc_table = _build_posting_batch(
            segment_id,
            pa.array([DOC_TABLE_KEY]),
            doc_entries,
            np.array([0, len(doc_entries)]),
        )
        yield doc_table.append_column("n_terms", pa.array([len(terms)]))

        terms = terms.dictionary_encode()
        occurrences = np.sort(
            terms.indices.to_numpy().astype(np.int64) << 32
            | lengths_to_parent_indices(doc_entries["n_terms"])
        )
        run_starts = np.flatnonzero(run_start_mask(occurrences))
        term_doc_keys = occurrences[run_starts]
        term_freqs = np.diff(run_starts, append=len(occurrences))
        postings = np.rec.fromarrays(
            [term_doc_keys & 0xFFFFFFFF, term_freqs], POSTING_DTYPE
        )
        posting_lists = _build_posting_batch(
            segment_id,
            terms.dictionary,
            postings,
            lengths_to_offsets(np.bincount(term_doc_keys >> 32)),
        )
        yield posting_lists.append_column(
            "n_terms", pa.nulls(len(posting_lists), pa.int64())
        )


def _build_posting_batch(
    segment: int,
    keys: pa.Array,
    entries: np.ndarray,
    offsets: np.ndarray,
    max_joint_impacts: list[int] | None = None,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "segment": np.full(len(keys), segment),
            "key": keys,
            "n_docs": np.diff(offsets),
            "joint_peak": (
                pa.array(max_joint_impacts, pa.int64())
                if max_joint_impacts
                else pa.nulls(len(keys), pa.int64())
            ),
            "entries": to_binary_array(entries, offsets),
        }
    )


def _parse_query_terms(row: dict) -> list[QueryTerm]:
    return [QueryTerm(**term) for term in row["terms"]]


def _build_pair_lists(number: int, segment: Segment, asked: list[dict]) -> pa.Table:
    """Build a posting list for each pair with both terms in the segment. An empty list means they never co-occur."""
    pairs = [
        pair
        for pair in map(_parse_query_terms, asked)
        if all(term.key in segment.postings for term in pair)
    ]
    keys = pa.array([f"{common.key} {rare.key}" for common, rare in pairs], pa.string())
    pair_lists = [segment.intersect(*pair) for pair in pairs]
    doc_indices = np.concatenate(
        [np.empty(0, DOC_INDEX_DTYPE), *(postings.places for postings in pair_lists)]
    ).astype(DOC_INDEX_DTYPE)
    offsets = lengths_to_offsets([len(postings.places) for postings in pair_lists])
    return pa.table(
        _build_posting_batch(
            number,
            keys,
            doc_indices,
            offsets,
            [postings.peak for postings in pair_lists],
        )
    )


def _find_top_k_documents(
    k: int, _: int, segment: Segment, asked: list[dict]
) -> pa.Table:
    doc_ids, scores, _ = zip(
        *(
            segment.search(_parse_query_terms(query), k, query["to_beat"])
            for query in asked
        )
    )
    query_ids = pa.array([query["query_id"] for query in asked], pa.int64()).take(
        lengths_to_parent_indices(list(map(len, scores)))
    )
    return pa.table(
        {
            "query_id": query_ids,
            "doc_id": np.concatenate(doc_ids),
            "score": np.concatenate(scores),
        }
    )
