"""Exact substring deduplication: remove long substrings that occur in an earlier document, using suffix sorting.

A single suffix array over the corpus would have to be built on one machine, so the corpus is split into overlapping
pieces that can be sorted independently. A window's anchor (minimizer) is the smallest hash of its substrings, and a
piece is a run of windows with the same anchor. Equal windows have equal anchors, so ``bwt`` can build the
Burrows-Wheeler transform and common prefixes separately for each anchor range. Pieces whose anchor occurs in only one
document cannot match and are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    segment_unique,
    get_bytes_and_offsets,
    hash_spans,
    sliding_uint64_view,
    lengths_to_parent_indices,
    ranges,
    splitmix64,
    run_start_mask,
)
from railcast.llm.blocks import (
    BLOCK_BYTES,
    DocumentBlocks,
    GlobalKeyCounter,
    address,
    message_schema,
    hash_to_range,
    unpack_payload,
)
from railcast.llm.bwt import MAX_WINDOW, window_classes
from railcast.llm.text import sanitised_text
from railcast.sources.workspace import scratch_folder

MAX_DOCS_PER_ANCHOR = 10_000

# Marks the windows from `start` as duplicates, or as inheriting the duplicate flags of the windows from `source`.
_MARK = np.dtype([("start", "<i4"), ("n_windows", "<i4"), ("source", "<i4")])
_SEEN_EARLIER = -1
_NOBODY = 2**31 - 1
_PADDING = 0xFF  # Never occurs in valid UTF-8.
_HASH_CHUNK = 1 << 15
_RESULT = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = BLOCK_BYTES,
    max_docs_per_anchor: int = MAX_DOCS_PER_ANCHOR,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs in a document with a smaller id.

    Each output row has ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans and the ``kept`` bytes, which may
    split a multi-byte character. Substrings are matched on the original input and never cross documents. Null text is
    treated as empty, and long texts are not truncated. Rows with the same id are not deduplicated against each other,
    and null ids sort last. Empty input returns no rows, and other columns are ignored.

    To limit skew, pieces whose anchor occurs in more than ``max_docs_per_anchor`` documents are split into single
    windows and partitioned by content hash. Neither that limit nor ``block_bytes`` affects the result.
    """
    if not 8 <= min_bytes <= MAX_WINDOW:
        raise ValueError(f"min_bytes must be from 8 to {MAX_WINDOW}.")
    blocks = DocumentBlocks.of(
        docs.select(F.col("doc_id").cast("bigint"), sanitised_text().alias("text")),
        block_bytes,
    )
    anchor_counter = GlobalKeyCounter(blocks.count, n_kinds=1)
    stages = _DedupStages(
        min_bytes,
        max_docs_per_anchor,
        anchor_counter,
        scratch_folder(docs.sparkSession),
    )

    shared_anchors = anchor_counter.take(
        blocks, stages.anchors_per_document, lambda n_docs: n_docs[:, 0] > 1
    )
    pieces = blocks.follow_up(
        shared_anchors, stages.send_pieces, message_schema("pieces", "marks")
    )
    marks = blocks.answer(pieces, stages.mark_repeats, message_schema("marks"))
    return blocks.receive(marks, stages.cut_texts, _RESULT)


class _WindowRuns(NamedTuple):
    """Runs of consecutive windows in a block's bytes, each with its partition key."""

    start: np.ndarray
    n_windows: np.ndarray
    key: np.ndarray

    def take(self, selection: np.ndarray) -> _WindowRuns:
        return _WindowRuns(*(values[selection] for values in self))

    def split(self, max_windows: np.ndarray) -> tuple[_WindowRuns, np.ndarray]:
        """Split each run into parts of at most ``max_windows``. Return the parts and their parent run indices."""
        n_parts = -(-self.n_windows // max_windows)
        run_idx = lengths_to_parent_indices(n_parts)
        offsets = ranges(0, n_parts) * max_windows[run_idx]
        n_windows = np.minimum(self.n_windows[run_idx] - offsets, max_windows[run_idx])
        return (
            _WindowRuns(self.start[run_idx] + offsets, n_windows, self.key[run_idx]),
            run_idx,
        )


@dataclass(frozen=True)
class _DedupStages:
    """The per-block and per-anchor-range deduplication stages, in execution order."""

    window: int
    max_docs_per_anchor: int
    census: GlobalKeyCounter
    scratch_uri: str

    @property
    def reach(self) -> int:
        """Number of windows that can contain the same anchor occurrence. An anchor spans about half a window."""
        return self.window - 8 * max(1, self.window // 16) + 1

    @property
    def record(self) -> np.dtype:
        """Record dtype used to serialise a piece for the shuffle."""
        return np.dtype(
            [
                ("doc_id", "<i8"),
                ("start", "<i4"),
                ("symbols", "u1", (self.window + self.reach - 1,)),
            ]
        )

    def anchors_per_document(self, docs: pa.Table) -> list[np.ndarray]:
        """Return the anchors, deduplicated within each document."""
        data, bounds = get_bytes_and_offsets(docs["text"])
        pieces = self._cut(data, bounds)
        return [segment_unique(pieces.key, np.searchsorted(pieces.start, bounds))[0]]

    def send_pieces(
        self, block: int, docs: pa.Table, shared_anchors: pa.Table
    ) -> pa.Table:
        """Emit each distinct piece with a shared anchor once, and route marks for local duplicates to this block."""
        data, bounds = get_bytes_and_offsets(docs["text"])
        doc_ids = docs["doc_id"].fill_null(2**63 - 1).to_numpy()

        def get_doc_ids(positions: np.ndarray) -> np.ndarray:
            return doc_ids[np.searchsorted(bounds, positions, "right") - 1]

        def deduplicate(pieces: _WindowRuns) -> tuple[_WindowRuns, np.ndarray]:
            first_idx, inverse = _distinct_rows(self._symbols(data, pieces))
            is_duplicate = first_idx[inverse] != np.arange(len(inverse))
            duplicates = pieces.take(is_duplicate)
            source = pieces.start[first_idx[inverse[is_duplicate]]]
            source[get_doc_ids(source) < get_doc_ids(duplicates.start)] = _SEEN_EARLIER
            return pieces.take(first_idx), np.rec.fromarrays(
                [duplicates.start, duplicates.n_windows, source], _MARK
            )

        pieces = self._cut(data, bounds)
        pieces, piece_marks = deduplicate(
            pieces.take(self.census.look_up(shared_anchors, pieces.key)[:, 0] > 1)
        )
        is_hot_key = (
            self.census.look_up(shared_anchors, pieces.key)[:, 0]
            > self.max_docs_per_anchor
        )
        pieces, parent_idx = pieces.split(np.where(is_hot_key, 1, self.reach))
        hot_idx = np.flatnonzero(is_hot_key[parent_idx])
        pieces.key[hot_idx] = hash_spans(
            data, pieces.start[hot_idx], np.full(len(hot_idx), self.window)
        )
        pieces, window_marks = deduplicate(pieces)

        pieces = pieces.take(np.argsort(pieces.key))
        records = np.rec.fromarrays(
            [get_doc_ids(pieces.start), pieces.start, self._symbols(data, pieces)],
            self.record,
        )
        marks = np.concatenate([piece_marks, window_marks])
        piece_messages = address(
            block, hash_to_range(pieces.key, self.census.n_ranges), pieces=records
        )
        mark_messages = address(block, np.full(len(marks), block), marks=marks)
        return pa.concat_tables(
            [piece_messages, mark_messages], promote_options="default"
        )

    def mark_repeats(self, key_range: int, messages: pa.Table) -> pa.Table:
        """Suffix-sort the pieces in a key range and mark each window that also occurs under a smaller ``doc_id``."""
        pieces, senders = unpack_payload(messages, "pieces", self.record)
        first_idx, string_idx = _distinct_rows(pieces["symbols"])
        doc_ranks = np.unique(pieces["doc_id"], return_inverse=True)[1].astype(np.int32)
        string_min_ranks = np.full(len(first_idx), _NOBODY, np.int32)
        np.minimum.at(string_min_ranks, string_idx, doc_ranks)
        window_min_ranks = self._first_holders(
            pieces["symbols"][first_idx], string_min_ranks
        )
        piece_idx, offset, n_windows = _find_true_runs(
            window_min_ranks[string_idx] < doc_ranks[:, None]
        )

        starts = pieces["start"][piece_idx] + offset
        new_marks = np.rec.fromarrays(
            [starts, n_windows, np.full(len(piece_idx), _SEEN_EARLIER)], _MARK
        )
        local_marks = messages.filter(messages["marks"].is_valid()).drop_columns(
            "pieces"
        )
        return pa.concat_tables(
            [address(key_range, senders[piece_idx], marks=new_marks), local_marks]
        )

    def cut_texts(self, _: int, docs: pa.Table, messages: pa.Table) -> pa.Table:
        """Merge a block's marked windows into maximal spans and remove them from the texts."""
        data, bounds = get_bytes_and_offsets(docs["text"])
        marks, _ = unpack_payload(messages, "marks", _MARK)
        resolved = marks[marks["source"] == _SEEN_EARLIER]
        refs = marks[marks["source"] != _SEEN_EARLIER]
        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[ranges(resolved["start"], resolved["n_windows"])] = True
        targets = ranges(refs["start"], refs["n_windows"])
        sources = ranges(refs["source"], refs["n_windows"])
        for _ in ("single windows", "the pieces that they are part of"):
            is_duplicate[targets] = is_duplicate[sources]

        _, starts, n_windows = _find_true_runs(is_duplicate[None])
        ends = starts + n_windows - 1 + self.window
        is_span_start = run_start_mask(np.searchsorted(bounds, starts, "right")) | (
            starts > np.roll(ends, 1)
        )
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        span_bounds = np.searchsorted(starts, bounds)
        doc_starts = np.repeat(bounds[:-1], np.diff(span_bounds))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        kept_bytes = np.delete(data, ranges(starts, ends - starts))
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_bytes": np.diff(bounds),
                "removed": pa.ListArray.from_arrays(
                    pa.array(span_bounds, pa.int32()), spans
                ),
                "kept": to_binary_array(
                    kept_bytes, bounds - lengths_to_offsets(ends - starts)[span_bounds]
                ),
            }
        )

    def _first_holders(self, strings: np.ndarray, doc_ranks: np.ndarray) -> np.ndarray:
        """Return, for each window of the distinct ``strings``, the lowest document rank of any string containing it."""
        has_window = strings[:, self.window - 1 :] != _PADDING
        min_ranks = np.where(has_window, doc_ranks[:, None], _NOBODY)

        # Prefilter before sorting: as the corpus grows, more strings share an anchor without sharing a window.
        is_candidate = self._may_share_window(strings, has_window)
        lengths = has_window[is_candidate].sum(axis=1) + self.window - 1
        classes = window_classes(
            strings[is_candidate], lengths, self.window, self.scratch_uri
        )

        class_min_ranks = np.full(classes.max(initial=0) + 2, _NOBODY, np.int32)
        np.minimum.at(class_min_ranks, classes.ravel(), min_ranks[is_candidate].ravel())
        min_ranks[is_candidate] = class_min_ranks[classes]
        return min_ranks

    def _may_share_window(
        self, strings: np.ndarray, has_window: np.ndarray
    ) -> np.ndarray:
        """Flag strings with a duplicated window hash. This is only a prefilter; the BWT finds the exact matches."""
        string_idx, start = np.nonzero(has_window)
        start += string_idx * strings.shape[1]
        uint64s = sliding_uint64_view(strings.ravel())
        offsets = np.append(np.arange(0, self.window - 8, 8), self.window - 8)
        hashes = sum(
            uint64s[offset:][start] * coef
            for offset, coef in zip(offsets, splitmix64(offsets) | 1)
        )
        return (
            np.bincount(
                string_idx[pd.Index(hashes).duplicated(keep=False)],
                minlength=len(strings),
            )
            > 0
        )

    def _cut(self, data: np.ndarray, bounds: np.ndarray) -> _WindowRuns:
        """Group windows into pieces keyed by anchor, excluding windows that cross a document boundary."""
        n_windows = max(len(data) - self.window + 1, 0)
        uint64s = sliding_uint64_view(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[bounds] = is_boundary[np.maximum(bounds - self.window + 1, 0)] = (
            True
        )
        anchors = [np.empty(0, np.uint64)]
        for start in range(0, n_windows, _HASH_CHUNK):
            end = min(start + _HASH_CHUNK, n_windows)
            min_hashes = self._smallest_hashes(
                uint64s[start : end + self.window - 8].copy()
            )
            is_boundary[start:end] |= run_start_mask(min_hashes)
            anchors.append(min_hashes[is_boundary[start:end]])

        starts = np.flatnonzero(is_boundary[:n_windows])
        runs = _WindowRuns(
            starts,
            np.diff(starts, append=n_windows),
            splitmix64(np.concatenate(anchors)),
        )
        runs = runs.take(
            starts + self.window <= bounds[np.searchsorted(bounds, starts, "right")]
        )
        return runs.split(np.full(len(runs.start), self.reach))[0]

    def _smallest_hashes(self, uint64s: np.ndarray) -> np.ndarray:
        """Compute each window's anchor with a sliding minimum that doubles in width on each pass."""
        offsets = np.arange(0, self.window - self.reach + 1, 8)
        n_hashes = len(uint64s) - offsets[-1]
        hashes = sum(
            uint64s[offset : offset + n_hashes] * coef
            for offset, coef in zip(offsets, splitmix64(offsets) | 1)
        )
        width = 1
        while width < self.reach:
            step = min(width, self.reach - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width += step
        return hashes

    def _symbols(self, data: np.ndarray, pieces: _WindowRuns) -> np.ndarray:
        """Return the bytes of each piece as a padded, fixed-width row."""
        width = self.window + self.reach - 1
        rows = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
            pieces.start
        ]
        padding_masks = np.triu(
            np.full((self.reach + 1, width), _PADDING, np.uint8), self.window - 1
        )
        return rows | padding_masks[pieces.n_windows]


def _distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct row, and the inverse mapping from all rows to the distinct rows."""
    inverse = (
        to_binary_array(rows, np.arange(len(rows) + 1))
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.flatnonzero(run_start_mask(np.maximum.accumulate(inverse))), inverse


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start column and length of each run of true values in a boolean matrix."""
    edges = np.flatnonzero(np.diff(mask, axis=1, prepend=False, append=False))
    return *np.divmod(edges[::2], mask.shape[1] + 1), edges[1::2] - edges[::2]
