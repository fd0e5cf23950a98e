"""Signatures for an exact set similarity join, using the partition-based method of Deng, Li, Wen and Feng (2015).

Similar sets differ in at most ``H`` shingles. Within a size band, all sets hash their shingles into the same segments.
If a set assigns each segment a depth of 0, 1 or 2, and the depths sum to ``H + 1``, then any similar set differs from
it by less than the depth in some segment: the two subsets are either equal or differ by a single shingle deletion.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from railcast.llm.arrays import (
    lengths_to_offsets,
    segment_unique,
    get_bytes_and_offsets,
    hash_spans,
    lengths_to_parent_indices,
    ranges,
    splitmix64,
)
from railcast.llm.blocks import hash_to_range
from railcast.llm.text import extract_lowercase_words

# Wider bands mean fewer sets must probe the band below, but give a band's smaller sets sparser segments.
BAND_RATIO = 1.8


@dataclass(frozen=True)
class JaccardSimilarity:
    """A Jaccard similarity threshold of ``percent``, over shingles of ``shingle_words`` consecutive words."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and percent must be above 0 and at most 100."
            )

    def holds(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Return whether sets of these sizes, with ``overlap`` shingles in common, meet the threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def max_difference(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between similar sets of these sizes."""
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        """Return a text's shingle set. If it has fewer than ``shingle_words`` words, they form a single shingle."""
        words = text.encode().lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def hashed_shingles(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's shingle set as sorted 64-bit hashes in a flat array, with per-text offsets."""
        words, text_offsets = extract_lowercase_words(texts)
        data, word_offsets = get_bytes_and_offsets(words)
        n_words = np.diff(text_offsets)
        padding = np.where(n_words > 0, np.maximum(self.shingle_words - n_words, 0), 0)
        word_hashes = np.insert(
            hash_spans(data, word_offsets[:-1], np.diff(word_offsets)),
            np.repeat(text_offsets[1:], padding),
            0,
        )

        shingles = word_hashes
        for shift in range(1, self.shingle_words):
            shingles = splitmix64(shingles[:-1]) + word_hashes[shift:]
        n_shingles = np.maximum(n_words + padding - self.shingle_words + 1, 0)
        valid_idx = ranges(lengths_to_offsets(n_words + padding)[:-1], n_shingles)
        return segment_unique(
            splitmix64(shingles[valid_idx]), lengths_to_offsets(n_shingles)
        )

    def band_starts(self) -> np.ndarray:
        """Return the minimum set size of each band. A set's smaller matches are in its own band or the one below."""
        starts = [1]
        while starts[-1] < 2**31:
            starts.append(
                max(int(starts[-1] * BAND_RATIO), starts[-1] * 100 // self.percent) + 1
            )
        return np.array(starts)


@dataclass(frozen=True)
class Signatures:
    """Partition signatures for a batch of sets. Each set is indexed in its own band and may also probe the band below.

    Per partition: its ``text`` index, whether it ``is_indexed``, its ``n_segments`` and its required ``total_depth``.
    Per segment: the hash of its ``subset``. Per shingle: its ``segment``, and the subset hash without it, ``deletion``.
    """

    text: np.ndarray
    is_indexed: np.ndarray
    n_segments: np.ndarray
    total_depth: np.ndarray
    subset: np.ndarray
    segment: np.ndarray
    deletion: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, similarity: JaccardSimilarity
    ) -> Signatures:
        """Partition each text's shingle set, skipping texts with no words."""
        shingles, offsets = similarity.hashed_shingles(texts)
        sizes = np.diff(offsets)
        band_starts = similarity.band_starts()
        index_band = np.searchsorted(band_starts, sizes, "right") - 1
        lowest_band = (
            np.searchsorted(band_starts, -(-sizes * similarity.percent // 100), "right")
            - 1
        )
        indexed = np.flatnonzero(sizes)
        probing = np.flatnonzero(lowest_band < index_band)
        text_idx = np.append(indexed, probing)
        band = np.append(index_band[indexed], lowest_band[probing])

        size = sizes[text_idx]
        max_size = band_starts[band + 1] - 1
        n_segments = (
            similarity.max_difference(max_size, max_size * 100 // similarity.percent)
            + 1
        )
        shingles = shingles[ranges(offsets[text_idx], size)]
        segment = hash_to_range(shingles, np.repeat(n_segments, size)).astype(np.int64)
        segment += np.repeat(lengths_to_offsets(n_segments)[:-1], size)
        subset_hashes = splitmix64(
            np.repeat(band, n_segments) << 40 | ranges(0, n_segments)
        )
        np.add.at(subset_hashes, segment, shingles)
        total_depth = similarity.max_difference(size, np.minimum(size, max_size)) + 1
        return cls(
            text_idx,
            band == index_band[text_idx],
            n_segments,
            total_depth,
            subset_hashes,
            segment,
            subset_hashes[segment] - shingles,
        )

    def allocate(self, first_cost: np.ndarray, second_cost: np.ndarray) -> np.ndarray:
        """Allocate a depth to each segment, given the candidate counts added by its first and second depth increments.

        Each partition selects its cheapest increments. The second requires the first, so if it is cheaper their costs
        are averaged.
        """
        total_cost = first_cost + second_cost
        costs = np.column_stack(
            [
                np.minimum(2 * first_cost, total_cost),
                np.maximum(2 * second_cost, total_cost),
            ]
        ).ravel()
        cost_order = np.argsort(
            lengths_to_parent_indices(2 * self.n_segments) << 32
            | np.minimum(costs, 2**32 - 1),
            kind="stable",
        )
        selected = cost_order[
            ranges(lengths_to_offsets(2 * self.n_segments)[:-1], self.total_depth)
        ]
        return np.bincount(selected // 2, minlength=len(self.subset))
