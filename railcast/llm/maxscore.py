"""MaxScore (Turtle and Flood, 1995) on one segment of an inverted index, with upper bounds from term pairs.

A term's *impact* on a document is its IDF weight times its saturated term frequency (TF). Standard MaxScore bounds a
score by the sum of the terms' maximum impacts, as if all occurred in one document. Term-pair posting lists give a
tighter bound, so more terms become non-essential (lookup only) and candidates are pruned earlier.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from railcast.llm.arrays import from_binary_array

# A segment has three kinds of key: empty for its document table, a single term, and a space-separated term pair.
DOC_TABLE_KEY = ""
DOC_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("n_terms", "<i8")])
POSTING_DTYPE = np.dtype([("place", "<u4"), ("count", "<u4")])
DOC_INDEX_DTYPE = POSTING_DTYPE["place"]

_EMPTY_ARRAY = np.empty(0, np.int64)


@dataclass(frozen=True)
class BM25Scorer:
    """Fixed-point BM25 for ``n_docs`` documents with ``n_terms`` terms in total, with k1 in tenths and b in percent."""

    n_docs: int
    n_terms: int
    k1_tenths: int = 20
    b_percent: int = 50

    def weight(self, doc_freq: Column) -> Column:
        """Return the IDF weight of a term with the given document frequency."""
        return F.floor(1000 * F.ln((2.0 * self.n_docs + 2) / (2 * doc_freq + 1)))

    def strengths(self, postings: np.ndarray, doc_lengths: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies of ``postings``, whose ``place`` field indexes ``doc_lengths``."""
        relative_lengths = [
            self.b_percent * length * self.n_docs // self.n_terms
            for length in doc_lengths.tolist()
        ]
        length_norms = self.k1_tenths * (
            100 - self.b_percent + np.array(relative_lengths)
        )
        term_freqs = postings["count"].astype(np.int64)
        return (
            10**9 * term_freqs // (1000 * term_freqs + length_norms[postings["place"]])
        )


class QueryTerm(NamedTuple):
    """A query term and its IDF weight."""

    weight: int
    key: str


class Postings(NamedTuple):
    """A term's posting list: ascending document indices, their saturated TFs, and the maximum saturated TF."""

    places: np.ndarray
    strengths: np.ndarray
    peak: int

    def at(self, doc_indices: np.ndarray) -> np.ndarray:
        """Return the saturated TF for each given document, or 0 where the term is absent."""
        positions = self.places.searchsorted(doc_indices)
        return self.strengths.take(positions, mode="clip") * (
            self.places.take(positions, mode="clip") == doc_indices
        )


class PairPostings(NamedTuple):
    """Indices of the documents containing both terms, by descending joint impact, and the maximum joint impact."""

    places: np.ndarray
    peak: int


class Hits(NamedTuple):
    """A segment's top documents in rank order, and the number of candidates that were fully or partially scored."""

    doc_ids: np.ndarray
    scores: np.ndarray
    n_candidates: int


def compute_prefix_upper_bounds(
    max_impacts: Sequence[int], pairs: Sequence[PairPostings | None]
) -> list[int]:
    """Return score upper bounds for the first 0, 1, 2 ... terms, using the tightest split into single terms and pairs.

    ``max_impacts`` has one entry per term. ``pairs`` has the posting list of each adjacent pair, or None if not indexed.
    """
    upper_bounds = [0, *max_impacts[:1]]
    for adjacent_impacts, pair in zip(pairwise(max_impacts), pairs):
        unpaired_bound = upper_bounds[-1] + adjacent_impacts[1]
        upper_bounds.append(
            unpaired_bound
            if pair is None
            else min(
                unpaired_bound, upper_bounds[-2] + max(*adjacent_impacts, pair.peak)
            )
        )
    return upper_bounds


@dataclass(frozen=True)
class Segment:
    """An index segment of a few thousand documents, with the posting lists needed by one query block."""

    doc_ids: np.ndarray
    postings: dict[str, Postings]
    pairs: dict[str, PairPostings]

    @classmethod
    def of(cls, posting_lists: pa.Table, scorer: BM25Scorer) -> Segment:
        """Decode a segment from its index rows."""
        is_doc_table = pc.field("key") == DOC_TABLE_KEY
        is_pair = pc.field("joint_peak").is_valid()
        terms = posting_lists.filter(~is_doc_table & ~is_pair)
        pairs = posting_lists.filter(is_pair)
        doc_entries, _ = from_binary_array(
            posting_lists.filter(is_doc_table)["entries"], DOC_ENTRY_DTYPE
        )
        entries, offsets = from_binary_array(terms["entries"], POSTING_DTYPE)
        doc_indices = entries["place"].astype(np.int64)
        saturated_tfs = scorer.strengths(entries, doc_entries["n_terms"])
        max_tfs = np.maximum.reduceat(saturated_tfs, offsets[:-1]).tolist()
        postings = map(
            Postings,
            _split_by_offsets(doc_indices, offsets),
            _split_by_offsets(saturated_tfs, offsets),
            max_tfs,
        )
        pair_postings = map(
            PairPostings,
            _split_by_offsets(*from_binary_array(pairs["entries"], DOC_INDEX_DTYPE)),
            pairs["joint_peak"].to_pylist(),
        )
        postings_by_key = (
            dict(zip(rows["key"].to_pylist(), decoded))
            for rows, decoded in ((terms, postings), (pairs, pair_postings))
        )
        return cls(doc_entries["doc_id"], *postings_by_key)

    def intersect(self, common: QueryTerm, rare: QueryTerm) -> PairPostings:
        """Intersect the posting lists of two terms. Both must occur in the segment."""
        doc_indices, rare_tfs, _ = self.postings[rare.key]
        common_tfs = self.postings[common.key].at(doc_indices)
        matches = common_tfs.nonzero()[0]
        impacts = common.weight * common_tfs[matches] + rare.weight * rare_tfs[matches]
        return PairPostings(
            doc_indices[matches[(-impacts).argsort()]], int(impacts.max(initial=0))
        )

    def search(
        self, terms: Sequence[QueryTerm], k: int, cutoff: tuple[int, int] | None = None
    ) -> Hits:
        """Return the top ``k`` hits that outrank the (score, doc_id) ``cutoff``. Pass ``terms`` by ascending weight."""
        terms = [term for term in terms if term.key in self.postings]
        weighted_postings = [(term.weight, self.postings[term.key]) for term in terms]
        pairs = [
            self.pairs.get(f"{common.key} {rare.key}")
            for common, rare in pairwise(terms)
        ]
        upper_bounds = compute_prefix_upper_bounds(
            [weight * postings.peak for weight, postings in weighted_postings], pairs
        )
        threshold = (
            cutoff[0] if cutoff else _initial_threshold(weighted_postings, pairs, k)
        )
        if upper_bounds[-1] < threshold:
            return Hits(_EMPTY_ARRAY, _EMPTY_ARRAY, 0)

        # A document with only non-essential terms can't reach the threshold, so those terms generate no candidates.
        n_nonessential = bisect_left(upper_bounds, threshold) - 1
        partial_scores = np.zeros(len(self.doc_ids), np.int64)
        for weight, postings in weighted_postings[n_nonessential:]:
            partial_scores[postings.places] += weight * postings.strengths
        doc_indices = partial_scores.nonzero()[0]
        scores = partial_scores[doc_indices]
        n_candidates = len(doc_indices)
        for (weight, postings), upper_bound in zip(
            weighted_postings[:n_nonessential][::-1], upper_bounds[n_nonessential::-1]
        ):
            is_competitive = scores >= threshold - upper_bound
            doc_indices = doc_indices[is_competitive]
            if not len(doc_indices):
                return Hits(_EMPTY_ARRAY, _EMPTY_ARRAY, n_candidates)
            scores = scores[is_competitive] + weight * postings.at(doc_indices)

        doc_ids = self.doc_ids[doc_indices]
        meets_threshold = scores >= threshold + (doc_ids >= cutoff[1] if cutoff else 0)
        doc_ids = doc_ids[meets_threshold]
        scores = scores[meets_threshold]
        top_k = np.lexsort([doc_ids, -scores])[:k]
        return Hits(doc_ids[top_k], scores[top_k], n_candidates)


def _initial_threshold(
    weighted_postings: Sequence[tuple[int, Postings]],
    pairs: Sequence[PairPostings | None],
    k: int,
) -> int:
    """Return a lower bound on the k-th best score from the rarest pairs' top documents, or 1 if there are too few."""
    top_pair_docs = [pair.places[:k] for pair in reversed(pairs) if pair is not None]
    doc_indices = np.unique(np.concatenate([_EMPTY_ARRAY, *top_pair_docs])[: 3 * k])
    if len(doc_indices) < k:
        return 1
    return max(
        1,
        int(
            np.sort(
                sum(
                    weight * postings.at(doc_indices)
                    for weight, postings in weighted_postings
                )
            )[-k]
        ),
    )


def _split_by_offsets(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [values[start:end] for start, end in pairwise(offsets.tolist())]
