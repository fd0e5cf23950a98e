"""Pack documents into training sequences that each match the target source proportions.

Each source is a token queue: its documents, shuffled and concatenated. Deficit round-robin takes runs of tokens from
the queues until a sequence is full, and each source's deficit carries over to the next sequence. A task builds a chunk
of consecutive sequences, identified by the ``stretch`` column. It computes the deficits left by all earlier chunks
without waiting for them, so the result matches a single sequential pass over the corpus.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railcast.functions.draws import DEFAULT_SEED, seeded_uniform
from railcast.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    ranges,
    to_contiguous_array,
)
from railcast.llm.byte_pairs import BytePairEncoder
from railcast.llm.round_robin import DeficitRoundRobin
from railcast.llm.tables import make_bucket_layout, store_in_buckets
from railcast.llm.text import slice_batches, sanitised_text
from railcast.llm.workers import broadcast_model
from railcast.operators.lookups import Lookup
from railcast.sources.buckets import BucketSpec

_SLICE_BYTES = 8 << 20
_SUBQUEUES_PER_PARTITION = 8

# Weight of the remaining sources when the configured shares sum to 1: they are served once the others are exhausted.
_LOWEST_PRIORITY_WEIGHT = Fraction(1, 10**30)


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    ``shares`` assigns sources a fraction of every sequence until they run out of tokens. Unlisted sources split the
    remainder in proportion to their token counts, so without ``shares`` every sequence matches the corpus mix. A source
    is skipped until its deficit reaches ``grain`` tokens: larger values give longer pieces, but proportions then hold
    only across several sequences. Sources in ``shares`` and the top ``max_queues`` by document count get their own
    queues; the rest share one.
    """

    sequence_length: int = 2048
    shares: Mapping[str | None, float] = field(default_factory=dict)
    grain: int = 1
    max_queues: int = 128
    end_id: int = 1
    padding_id: int = 0
    sequences_per_stretch: int = 1024
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if min(self.sequence_length, self.grain, self.sequences_per_stretch) < 1:
            raise ValueError("lengths must be positive")
        if (
            not all(share > 0 for share in self.shares.values())
            or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError("shares must be positive and add up to at most 1")


def pack_documents(
    docs: DataFrame, encoder: BytePairEncoder, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per packed sequence: zero-based ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``.

    ``ids`` holds little-endian unsigned 32-bit integers. Only the last sequence can be short; it is padded, unless
    its length is a power of two. Each piece maps ``length`` tokens at ``offset`` in the sequence to position ``start``
    in document ``doc_id``, and records that document's ``source`` and token count, ``doc_tokens``. Every input token
    belongs to exactly one piece, and the result is independent of partitioning.

    Null or empty text yields only the end id, and very long text spans multiple sequences. A null source is treated
    like any other source. Rows with null or duplicate ids, and duplicate rows, are all packed. Empty input yields no
    sequences, and other columns are ignored.
    """
    docs = docs.select(
        "doc_id", F.col("source").cast("string"), sanitised_text().alias("text")
    )
    sources = _get_ordered_sources(docs, config)
    layout = make_bucket_layout(docs.sparkSession, "queue", "lane")
    queued_df = store_in_buckets(
        _assign_queue_positions(docs, sources, encoder, config, layout), layout
    )

    queue_window = Window.partitionBy("queue").orderBy("lane")
    totals_df = queued_df.groupBy("queue", "lane").agg(
        F.sum("doc_tokens").alias("size")
    )
    subqueue_lookup = Lookup.of(
        totals_df.withColumn(
            "lane_start", F.sum("size").over(queue_window) - F.col("size")
        )
    )
    queue_sizes = dict(subqueue_lookup.table.groupBy("queue").sum("size").collect())
    schedule = _PackingSchedule.of(config, sources, queue_sizes, encoder.id_type)

    joined_df = subqueue_lookup.join_in_place(queued_df, layout.key, layout.count)
    joined_df = joined_df.selectExpr(
        "doc_id", "source", "doc_tokens", "queue", "lane_start + place AS place", "ids"
    )
    doc_fields = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, source string, doc_tokens bigint, start bigint"
    parts_df = joined_df.mapInArrow(
        schedule.route,
        f"{doc_fields}, queue int, place bigint, stretch bigint, ids binary",
    )
    pieces_field = f"pieces array<struct<{doc_fields}, length bigint, offset bigint>>"
    output_schema = f"sequence_id bigint, n_tokens bigint, ids binary, {pieces_field}"
    return parts_df.groupBy("stretch").applyInArrow(
        lambda parts: schedule.fill(parts), output_schema
    )


def _get_ordered_sources(docs: DataFrame, config: PackingConfig) -> list[str | None]:
    """Return the sources in round-robin order. The largest goes first, as a sequence may end within the first turn."""
    top_sources = (
        docs.groupBy("source")
        .count()
        .orderBy(F.desc("count"), "source")
        .limit(config.max_queues)
        .collect()
    )
    configured_sources = sorted(config.shares, key=config.shares.get, reverse=True)
    return list(
        dict.fromkeys([*configured_sources, *(row.source for row in top_sources)])
    )


def _assign_queue_positions(
    docs: DataFrame,
    sources: list[str | None],
    encoder: BytePairEncoder,
    config: PackingConfig,
    layout: BucketSpec,
) -> DataFrame:
    """Tokenise each document and assign its ``queue``, a random subqueue (``lane``) and an offset in it (``place``)."""
    broadcast_encoder = broadcast_model(docs.sparkSession, encoder)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            ids, offsets = broadcast_encoder.value.encode(batch["text"])
            ids_with_eos = to_binary_array(
                np.insert(ids, offsets[1:], config.end_id),
                offsets + np.arange(len(offsets)),
            )
            with_counts = batch.drop_columns("text").append_column(
                "doc_tokens", pa.array(np.diff(offsets) + 1)
            )
            yield with_counts.append_column("ids", ids_with_eos)

    queue_cases = (
        F.when(F.col("source").eqNullSafe(source), queue)
        for queue, source in enumerate(sources)
    )
    queue = F.coalesce(*queue_cases, F.lit(len(sources)))
    keyed_df = docs.withColumns(
        {
            "queue": queue,
            "draw": seeded_uniform("packing", config.seed, "doc_id", "text"),
        }
    )
    schema = keyed_df.selectExpr(
        "* EXCEPT (text)", "bigint(NULL) AS doc_tokens", "binary(NULL) AS ids"
    ).schema

    n_subqueues = _SUBQUEUES_PER_PARTITION * layout.count
    encoded_df = layout.divide(
        keyed_df.mapInArrow(encode_batches, schema).withColumn(
            "lane", F.floor(F.col("draw") * n_subqueues)
        )
    )
    window_spec = "PARTITION BY queue, lane ORDER BY draw, doc_id, source ROWS UNBOUNDED PRECEDING"
    return encoded_df.selectExpr(
        "* EXCEPT (draw)", f"sum(doc_tokens) OVER ({window_spec}) - doc_tokens AS place"
    )


@dataclass(frozen=True)
class _PackingSchedule:
    """Queue sizes and weights, from which any task can compute the output position of every token."""

    packing: PackingConfig
    sizes: list[int]
    weights: list[Fraction]
    id_type: np.dtype

    @classmethod
    def of(
        cls,
        config: PackingConfig,
        sources: list[str | None],
        sizes: Mapping[int, int],
        id_type: np.dtype,
    ) -> _PackingSchedule:
        sizes = [sizes.get(queue, 0) for queue in range(len(sources) + 1)]
        shares = [
            Fraction(str(config.shares[source]))
            for source in sources[: len(config.shares)]
        ]
        weight_per_token = max(
            1 - sum(shares, Fraction()), _LOWEST_PRIORITY_WEIGHT
        ) / max(sum(sizes[len(shares) :]), 1)
        return cls(
            config,
            sizes,
            [*shares, *(size * weight_per_token for size in sizes[len(shares) :])],
            id_type,
        )

    @property
    def _stretch_tokens(self) -> int:
        return self.packing.sequences_per_stretch * self.packing.sequence_length

    def _at(self, chunk_id: int) -> DeficitRoundRobin:
        scheduler = DeficitRoundRobin(
            self.sizes, self.weights, self.packing.sequence_length, self.packing.grain
        )
        return scheduler.skip_to(chunk_id * self._stretch_tokens)

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split each document into one part per chunk that it spans."""
        queue_offsets_at = lru_cache(4096)(lambda chunk_id: self._at(chunk_id).sent)
        chunk_ids = range(sum(self.sizes) // self._stretch_tokens + 1)
        for batch in slice_batches(batches, "ids", _SLICE_BYTES):
            parts = []
            spans = zip(
                *(batch[name].to_pylist() for name in ("queue", "place", "doc_tokens"))
            )
            for row, (queue, doc_start, n_tokens) in enumerate(spans):
                position = doc_start
                while position < doc_start + n_tokens:
                    chunk_id = (
                        bisect_right(
                            chunk_ids,
                            position,
                            key=lambda i: queue_offsets_at(i)[queue],
                        )
                        - 1
                    )
                    parts.append((row, position - doc_start, position, chunk_id))
                    position = queue_offsets_at(chunk_id + 1)[queue]
            row, start, position, chunk_id = np.array(parts).T
            ids, offsets = from_binary_array(batch["ids"], self.id_type)
            yield pa.record_batch(
                {
                    name: batch[name].take(row)
                    for name in ("doc_id", "source", "doc_tokens")
                }
                | {
                    "start": start,
                    "queue": batch["queue"].take(row),
                    "place": position,
                    "stretch": chunk_id,
                }
                | {
                    "ids": to_binary_array(
                        ids, np.append(offsets[row] + start, len(ids))
                    )
                }
            )

    def fill(self, parts: pa.Table) -> pa.Table:
        """Build the sequences of one chunk from the document parts routed to it."""
        config = self.packing
        chunk_id = parts["stretch"][0].as_py()
        parts = parts.sort_by([("queue", "ascending"), ("place", "ascending")])
        queued_ids, part_offsets = from_binary_array(parts["ids"], self.id_type)

        scheduler = self._at(chunk_id)
        runs = [
            run
            for _ in range(config.sequences_per_stretch)
            for run in scheduler.serve(config.sequence_length)
        ]
        run_queues, run_lengths = np.array(runs).T
        queue_order = np.argsort(run_queues, kind="stable")
        run_offsets = lengths_to_offsets(run_lengths[queue_order])
        run_targets = lengths_to_offsets(run_lengths)[queue_order]

        # Each piece is the intersection of a scheduled run and a document part.
        piece_offsets = np.union1d(run_offsets, part_offsets)
        run, part = (
            np.searchsorted(offsets, piece_offsets[:-1], "right") - 1
            for offsets in (run_offsets, part_offsets)
        )
        targets = run_targets[run] + piece_offsets[:-1] - run_offsets[run]
        order = np.argsort(targets)
        starts, lengths, part, targets = (
            piece_offsets[order],
            np.diff(piece_offsets)[order],
            part[order],
            targets[order],
        )
        pieces = pa.record_batch(
            {
                name: to_contiguous_array(parts[name]).take(part)
                for name in ("doc_id", "source", "doc_tokens")
            }
            | {
                "start": pc.add(
                    to_contiguous_array(parts["start"]).take(part),
                    starts - part_offsets[part],
                )
            }
            | {"length": lengths, "offset": targets % config.sequence_length}
        )

        offsets = np.append(
            np.arange(0, len(queued_ids), config.sequence_length), len(queued_ids)
        )
        n_tokens = np.diff(offsets)
        n_padding = (
            0
            if int(n_tokens[-1]).bit_count() == 1
            else config.sequence_length - n_tokens[-1]
        )
        ids = np.pad(
            queued_ids[ranges(starts, lengths)].astype("<u4"),
            (0, n_padding),
            constant_values=config.padding_id,
        )
        return pa.table(
            {
                "sequence_id": chunk_id * config.sequences_per_stretch
                + np.arange(len(n_tokens)),
                "n_tokens": n_tokens,
                "ids": to_binary_array(ids, np.append(offsets[:-1], len(ids))),
                "pieces": pa.ListArray.from_arrays(
                    np.searchsorted(targets, offsets), pieces.to_struct_array()
                ),
            }
        )
