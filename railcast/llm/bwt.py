"""Column-wise suffix sorting of many short strings (BCR), following Bauer, Cox, Rosone and Sciortino (2012).

The collection's Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array are stored in one external file.
Each iteration inserts one more symbol of every string, from right to left, while sequentially copying that file to its
next version. Only one chunk of the BWT is held in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import closing
from typing import NamedTuple
from uuid import uuid4

import numpy as np
from pyarrow.fs import FileSystem

from railcast.llm.arrays import lengths_to_offsets

CHUNK_ENTRIES = 1 << 17
MAX_WINDOW = 254
_ALPHABET = np.arange(256, dtype=np.uint8)


class _Insertions(NamedTuple):
    """The suffixes inserted in one iteration, in sorted order.

    ``position`` is each suffix's index among all suffixes and ``symbol`` is the byte that precedes it. ``before`` and
    ``after`` are its LCP lengths with the previous and next suffix.
    """

    position: np.ndarray
    symbol: np.ndarray
    before: np.ndarray
    after: np.ndarray


class _Chunk(NamedTuple):
    start: int
    symbols: np.ndarray
    prefixes: np.ndarray


class _DiskBackedBWT:
    """A BWT stored as versioned files in a temporary directory, with one LCP byte and one symbol per suffix."""

    def __init__(self, scratch_uri: str, chunk_entries: int) -> None:
        self._files, parent_dir = FileSystem.from_uri(scratch_uri)
        self._folder = f"{parent_dir}/transform-{uuid4().hex}"
        self._chunk_entries = chunk_entries
        self._version = self._size = 0
        self._files.create_dir(self._folder)
        self._files.open_output_stream(f"{self._folder}/0").close()

    def insert(self, insertions: _Insertions) -> Iterator[_Chunk]:
        """Merge ``insertions`` into the next version of the file, yielding each chunk as it is written."""
        old_path, new_path = (
            f"{self._folder}/{version}"
            for version in (self._version, self._version + 1)
        )
        self._version += 1
        self._size += len(insertions.position)
        with self._files.open_input_stream(
            old_path
        ) as source, self._files.open_output_stream(new_path) as sink:
            for start in range(0, self._size, self._chunk_entries):
                end = min(start + self._chunk_entries, self._size)
                in_chunk = slice(*np.searchsorted(insertions.position, [start, end]))
                offsets = insertions.position[in_chunk] - start
                entries, is_old = np.empty(end - start, np.uint16), np.ones(
                    end - start, bool
                )
                is_old[offsets] = False
                entries[is_old] = np.frombuffer(
                    source.read(2 * (len(entries) - len(offsets))), np.uint16
                )
                entries[offsets] = (
                    insertions.before[in_chunk] << 8 | insertions.symbol[in_chunk]
                )

                preceding = slice(
                    *np.searchsorted(insertions.position, [start - 1, end - 1])
                )
                successors = insertions.position[preceding] + 1 - start
                entries[successors] = (
                    insertions.after[preceding] << 8 | entries[successors] & 0xFF
                )
                sink.write(entries)
                yield _Chunk(
                    start, entries.astype(np.uint8), (entries >> 8).astype(np.uint8)
                )
        self._files.delete_file(old_path)

    def close(self) -> None:
        """Delete the temporary directory."""
        self._files.delete_dir(self._folder)


def window_classes(
    strings: np.ndarray,
    lengths: np.ndarray,
    window: int,
    scratch_uri: str,
    chunk_entries: int = CHUNK_ENTRIES,
) -> np.ndarray:
    """Assign class ids to the substrings of ``window`` bytes, so that two share an id if and only if they are equal.

    ``strings`` has one right-padded string per row. The result has one column per offset, with -1 where the window
    extends past the end of the string. Files are spilled to a new directory under ``scratch_uri``, which is deleted
    afterwards.
    """
    classes = np.full((len(strings), strings.shape[1] - window + 1), -1)
    rows = rank = prev_lcp = next_lcp = np.empty(0, np.int64)
    windows = []
    with closing(_DiskBackedBWT(scratch_uri, chunk_entries)) as bwt:
        for offset in range(lengths.max(initial=0), -1, -1):
            # A string's empty suffix is inserted first. It sorts after earlier empty suffixes and before all others.
            new_rows = np.flatnonzero(lengths == offset)
            n_active = len(rows) + len(new_rows)
            position = np.concatenate([np.arange(len(rows), n_active), n_active + rank])
            rows = np.concatenate([new_rows, rows])
            prev_lcp, next_lcp = (
                np.concatenate([np.zeros_like(new_rows), lcp])
                for lcp in (prev_lcp, next_lcp)
            )
            insertions = _Insertions(
                position, strings[:, offset - 1].copy()[rows], prev_lcp, next_lcp
            )

            n_old_before = position - np.arange(len(position))
            for _, _, window_positions in windows:
                window_positions += np.searchsorted(
                    n_old_before, window_positions, "right"
                )
            has_full_window = lengths[rows] - offset >= window
            windows.append((offset, rows[has_full_window], position[has_full_window]))

            chunks = bwt.insert(insertions)
            if offset:
                order = np.argsort(insertions.symbol, kind="stable")
                rank, prev_lcp, next_lcp = (
                    values[order] for values in _extend_left(insertions, chunks)
                )
                rows, prev_lcp, next_lcp = (
                    rows[order],
                    np.minimum(prev_lcp, window),
                    np.minimum(next_lcp, window),
                )
            else:
                duplicates = [
                    chunk.start + np.flatnonzero(chunk.prefixes >= window)
                    for chunk in chunks
                ]

    # Suffixes that start with the same window are adjacent, and all but the first are duplicates.
    duplicates = np.concatenate([np.empty(0, np.int64), *duplicates])
    for offset, window_rows, window_positions in windows:
        if len(window_rows):
            classes[window_rows, offset] = window_positions - np.searchsorted(
                duplicates, window_positions, "right"
            )
    return classes


def _extend_left(
    insertions: _Insertions, chunks: Iterable[_Chunk]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rank among non-empty suffixes and both LCPs of each inserted suffix with its symbol prepended.

    The extended suffix's neighbours come from the nearest entries with the same symbol. Its LCP with each is one more
    than the minimum LCP over the range up to that entry. A minimum of -1 means there is no such neighbour.
    """
    rank, prev_lcp, next_lcp = (
        np.full(len(insertions.position) + 1, -1) for _ in range(3)
    )
    # Per symbol: its running count, the minimum LCP since its last occurrence, and that occurrence's insertion, if any.
    counts = np.zeros(256, np.int64)
    min_lcp = np.full(256, -1)
    pending = np.full(256, -1)
    for start, symbols, lcp in chunks:
        size = len(symbols)
        lcp = np.append(lcp, np.full(2, 0xFF, np.uint8))
        by_symbol = np.argsort(symbols, kind="stable")
        bounds = np.append(np.searchsorted(symbols, _ALPHABET, sorter=by_symbol), size)
        present = np.flatnonzero(np.diff(bounds))
        leading_min = _range_minima(
            lcp, np.zeros_like(present), by_symbol[bounds[present]]
        )
        next_lcp[pending[present]] = np.minimum(min_lcp[present], leading_min)

        in_chunk = slice(*np.searchsorted(insertions.position, [start, start + size]))
        offsets = insertions.position[in_chunk] - start
        symbol = insertions.symbol[in_chunk].astype(np.int64)
        is_new = np.zeros(size, bool)
        is_new[offsets] = True
        chunk_rank = np.empty_like(offsets)
        chunk_rank[np.argsort(insertions.symbol[in_chunk], kind="stable")] = (
            np.flatnonzero(is_new.take(by_symbol, mode="clip"))
        )
        is_first = chunk_rank == bounds[symbol]
        is_last = chunk_rank + 1 == bounds[symbol + 1]
        prev_min = _range_minima(
            lcp, np.where(is_first, 0, by_symbol[chunk_rank - 1] + 1), offsets
        )
        next_min = _range_minima(
            lcp,
            offsets + 1,
            np.where(is_last, offsets + 1, by_symbol.take(chunk_rank + 1, mode="clip")),
        )
        rank[in_chunk] = (counts - bounds[:-1])[symbol] + chunk_rank
        prev_lcp[in_chunk] = np.where(
            is_first, np.minimum(min_lcp[symbol], prev_min), prev_min
        )
        next_lcp[in_chunk] = np.where(is_last, -1, next_min)

        counts += np.diff(bounds)
        min_lcp = np.minimum(min_lcp, lcp.min())
        min_lcp[present] = _range_minima(
            lcp, by_symbol[bounds[present + 1] - 1] + 1, np.full_like(present, size)
        )
        pending[present] = -1
        pending[symbol[is_last]] = in_chunk.start + np.flatnonzero(is_last)
    return (
        lengths_to_offsets(counts)[insertions.symbol] + rank[:-1],
        prev_lcp[:-1] + 1,
        next_lcp[:-1] + 1,
    )


def _range_minima(lcp: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Return the minimum of each inclusive range. The ranges are reversed so that ``reduceat`` skips the gaps."""
    bounds = np.empty(2 * len(first), np.int64)
    bounds[::2], bounds[1::2] = first[::-1], last[::-1] + 1
    return np.minimum.reduceat(lcp, bounds)[::2][::-1].astype(np.int64)
