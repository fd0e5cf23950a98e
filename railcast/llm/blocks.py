"""Block-level message passing with packed arrays, for operators that emit hundreds of items per document.

With one Spark row per shingle or word, row overhead would far exceed the payload. Instead, documents are partitioned
into blocks of a few megabytes, and keys into the same number of ranges. Each block sends one row of packed items to
each key range, which replies in the same format. Every step is a ``groupBy`` or ``cogroup``. Items are pre-aggregated
within their block, so a range receives even a hot key at most once per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railcast.llm.arrays import to_binary_array, from_binary_array, run_start_mask
from railcast.llm.mail import RoutedMessages, MessageRouter

_BlockReader = Callable[[int, pa.Table, pa.Table], pa.Table]

BLOCK_BYTES = 4 << 20
_ROW_OVERHEAD = 64
_SORT_KEYS = [("doc_id", "ascending"), ("text", "ascending")]


@dataclass(frozen=True)
class DocumentBlocks:
    """Rows of ``doc_id`` and ``text`` partitioned into ``count`` blocks.

    Callbacks receive each block sorted by id, nulls last. All steps of one query reuse a single shuffle of the texts.
    """

    table: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DocumentBlocks:
        """Compute the size of ``docs`` and hash-partition them by id into blocks of about ``block_bytes``."""
        n_rows, n_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
        n_blocks = ((n_bytes or 0) + _ROW_OVERHEAD * n_rows) // block_bytes + 1
        block_id = F.expr(
            f"int(pmod(if(doc_id IS NULL, xxhash64(text), xxhash64(doc_id)), {n_blocks}))"
        )
        return cls(docs.withColumn("block", block_id).repartition("block"), n_blocks)

    def send(
        self, func: Callable[[int, pa.Table], pa.Table], schema: str
    ) -> RoutedMessages:
        """Apply ``func(block_id, docs)`` to each block and route the resulting messages."""
        router = MessageRouter.between(self.count, schema)

        def map_block(key: tuple, docs: pa.Table) -> pa.Table:
            return router.seal(func(key[0].as_py(), docs.sort_by(_SORT_KEYS)))

        return router.carry(
            self.table.groupBy("block").applyInArrow(map_block, router.sealed_schema)
        )

    def answer(
        self,
        messages: RoutedMessages,
        func: Callable[[int, pa.Table], pa.Table],
        schema: str,
    ) -> RoutedMessages:
        """Apply ``func(range_id, messages)`` to each key range's messages and route the resulting replies."""
        request_router = messages.post
        reply_router = MessageRouter.between(self.count, schema)

        def reduce_range(key: tuple, received: pa.Table) -> pa.Table:
            return reply_router.seal(
                func(key[0].as_py(), request_router.open(received))
            )

        return reply_router.carry(
            messages.rows.groupBy("to").applyInArrow(
                reduce_range, reply_router.sealed_schema
            )
        )

    def receive(
        self, replies: RoutedMessages, func: _BlockReader, schema: StructType | str
    ) -> DataFrame:
        """Cogroup each block with its replies and return the rows produced by ``func(block_id, docs, replies)``."""
        router = replies.post

        def process_block(key: tuple, docs: pa.Table, received: pa.Table) -> pa.Table:
            return func(key[0].as_py(), docs.sort_by(_SORT_KEYS), router.open(received))

        return (
            self.table.groupBy("block")
            .cogroup(replies.rows.groupBy("to"))
            .applyInArrow(process_block, schema)
        )

    def follow_up(
        self, replies: RoutedMessages, func: _BlockReader, schema: str
    ) -> RoutedMessages:
        """Like ``receive``, but route the output of ``func`` as another round of messages."""
        router = MessageRouter.between(self.count, schema)
        return router.carry(
            self.receive(
                replies, lambda *args: router.seal(func(*args)), router.sealed_schema
            )
        )


def message_schema(*payload_cols: str) -> str:
    """Return the DDL schema of the rows that ``address`` builds for these payload columns."""
    return ", ".join(
        ["to int", "sender int", *(f"{name} binary" for name in payload_cols)]
    )


def address(
    sender: int, to: np.ndarray, **payload: np.ndarray | tuple[np.ndarray, np.ndarray]
) -> pa.Table:
    """Pack each run of consecutive items with the same receiver into one message row.

    Each payload is either an array with one element per item, or a ``(values, offsets)`` pair of variable-length items.
    """
    offsets = np.append(np.flatnonzero(run_start_mask(to)), len(to))
    packed = {
        name: (
            to_binary_array(items[0], items[1][offsets])
            if isinstance(items, tuple)
            else to_binary_array(items, offsets)
        )
        for name, items in payload.items()
    }
    receivers = to[offsets[:-1]].astype(np.int32)
    return pa.table(
        {"to": receivers, "sender": np.full_like(receivers, sender), **packed}
    )


def unpack_payload(
    messages: pa.Table,
    payload_col: str,
    dtype: np.typing.DTypeLike,
    metadata_col: str = "sender",
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened items of ``payload_col`` and, for each item, its row's ``metadata_col`` value."""
    items, offsets = from_binary_array(messages[payload_col], dtype)
    return items, np.repeat(messages[metadata_col].to_numpy(), np.diff(offsets))


def hash_to_range(hashes: np.ndarray, n_ranges: int | np.ndarray) -> np.ndarray:
    """Map each 64-bit hash to one of ``n_ranges`` equal-width ranges."""
    return (hashes >> 32) * np.asarray(n_ranges, np.uint64) >> 32


@dataclass(frozen=True)
class GlobalKeyCounter:
    """Approximate corpus-wide counts of hashed keys. Each block receives the totals of its own keys that pass a filter.

    Each of the ``n_kinds`` kinds of key is counted separately. Keys are shuffled as a range id plus 32 bits, so
    occasional collisions merge two counts, and each block's contribution to a count is capped at 65,535. Use the counts
    to prune candidates, not as exact results.
    """

    n_ranges: int
    n_kinds: int

    def take(
        self,
        blocks: DocumentBlocks,
        extract_keys: Callable[[pa.Table], Sequence[np.ndarray]],
        predicate: Callable[[np.ndarray], np.ndarray],
    ) -> RoutedMessages:
        """Count the keys from ``extract_keys(docs)`` and reply with those whose totals satisfy ``predicate``."""

        def count_block_keys(block_id: int, docs: pa.Table) -> pa.Table:
            return pa.concat_tables(
                self._report(block_id, kind, keys)
                for kind, keys in enumerate(extract_keys(docs))
            )

        def merge_counts(range_id: int, messages: pa.Table) -> pa.Table:
            keys, senders = unpack_payload(messages, "keys", np.uint32)
            counts, kinds = unpack_payload(messages, "counts", np.uint16, "kind")
            unique_keys, key_indices = np.unique(keys, return_inverse=True)
            totals = np.bincount(
                key_indices * self.n_kinds + kinds,
                counts,
                len(unique_keys) * self.n_kinds,
            )
            totals = (
                np.minimum(totals, 2**31 - 1).astype(np.int32).reshape(-1, self.n_kinds)
            )
            mask = predicate(totals)[key_indices]
            return address(
                range_id,
                senders[mask],
                keys=keys[mask],
                totals=totals[key_indices[mask]],
            )

        partial_counts = blocks.send(
            count_block_keys, f"{message_schema('keys', 'counts')}, kind bigint"
        )
        return blocks.answer(
            partial_counts, merge_counts, message_schema("keys", "totals")
        )

    def look_up(self, replies: pa.Table, keys: np.ndarray) -> np.ndarray:
        """Return a row of per-kind counts for each of a block's ``keys``, with zeros for filtered-out keys."""
        reply_keys, range_ids = unpack_payload(replies, "keys", np.uint32)
        reply_keys, first_indices = np.unique(
            range_ids.astype(np.uint64) << 32 | reply_keys, return_index=True
        )
        totals = unpack_payload(replies, "totals", np.int32)[0].reshape(
            -1, self.n_kinds
        )[first_indices]
        totals = np.vstack([totals, np.zeros(self.n_kinds, np.int64)])
        return totals.take(
            pd.Index(reply_keys).get_indexer(self._shorten(keys)), axis=0
        )

    def _shorten(self, keys: np.ndarray) -> np.ndarray:
        return hash_to_range(keys, self.n_ranges) << 32 | keys & 0xFFFFFFFF

    def _report(self, block_id: int, kind: int, keys: np.ndarray) -> pa.Table:
        short_keys = np.sort(self._shorten(keys))
        run_starts = np.flatnonzero(run_start_mask(short_keys))
        counts = np.minimum(np.diff(run_starts, append=len(short_keys)), 0xFFFF).astype(
            np.uint16
        )
        messages = address(
            block_id,
            short_keys[run_starts] >> 32,
            keys=short_keys[run_starts].astype(np.uint32),
            counts=counts,
        )
        return messages.append_column(
            "kind", pa.array(np.full(messages.num_rows, kind))
        )
