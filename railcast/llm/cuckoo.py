"""A vectorised cuckoo filter over 64-bit keys, following Fan, Andersen, Kaminsky and Mitzenmacher (2014)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from railcast.llm.arrays import splitmix64

SLOTS_PER_BUCKET = 4
MAX_KICKS = 500
_EMPTY_SLOT = 0


@dataclass(frozen=True)
class CuckooFilter:
    """Stores a 16-bit fingerprint of each key in one of two candidate buckets (rows of ``nests``).

    There are no false negatives, and the false positive rate is about 1 in 10,000.
    """

    nests: np.ndarray

    @classmethod
    def holding(cls, keys: np.ndarray, min_buckets: int = 16) -> CuckooFilter:
        """Build the smallest filter that fits the distinct ``keys``. ``min_buckets`` must be a power of two."""
        n_buckets = min_buckets
        while True:
            cuckoo_filter = cls(np.zeros((n_buckets, SLOTS_PER_BUCKET), np.uint16))
            if cuckoo_filter.insert(keys):
                return cuckoo_filter
            n_buckets *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        """Deserialise a filter from the output of ``to_bytes``."""
        return cls(np.frombuffer(data, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy())

    def to_bytes(self) -> bytes:
        """Serialise the filter for storage in a binary column."""
        return self.nests.astype("<u2").tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may have been inserted."""
        fingerprints, buckets = self._locate(keys)
        candidates = np.hstack(
            [self.nests[buckets], self.nests[self._other(buckets, fingerprints)]]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys, evicting others to their alternate bucket. Return False on overflow, which requires a rebuild."""
        if np.count_nonzero(self.nests) + len(keys) > self.nests.size:
            return False
        fingerprints, buckets = self._locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(MAX_KICKS):
            if len(fingerprints) == 0:
                break
            targets, first_idx = np.unique(buckets, return_index=True)
            is_free = self.nests[targets] == _EMPTY_SLOT
            slot = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(SLOTS_PER_BUCKET, size=len(targets)),
            )
            self.nests[targets, slot], fingerprints[first_idx] = (
                fingerprints[first_idx],
                self.nests[targets, slot],
            )
            fingerprints, buckets = (
                fingerprints[fingerprints != _EMPTY_SLOT],
                buckets[fingerprints != _EMPTY_SLOT],
            )
            buckets = self._other(buckets, fingerprints)
        return len(fingerprints) == 0

    def delete(self, keys: np.ndarray) -> None:
        """Delete previously inserted keys. Other keys with the same fingerprint keep their own slots."""
        fingerprints, buckets = self._locate(keys)
        for _ in range(2 * SLOTS_PER_BUCKET):
            buckets = np.where(
                (self.nests[buckets] == fingerprints[:, None]).any(axis=1),
                buckets,
                self._other(buckets, fingerprints),
            )
            _, idx = np.unique(buckets << 16 | fingerprints, return_index=True)
            self.nests[
                buckets[idx],
                (self.nests[buckets[idx]] == fingerprints[idx, None]).argmax(axis=1),
            ] = _EMPTY_SLOT
            fingerprints = np.delete(fingerprints, idx)
            buckets = np.delete(buckets, idx)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = splitmix64(keys)
        return ((hashes >> 40) % 0xFFFF + 1).astype(np.uint16), (
            hashes % len(self.nests)
        ).astype(np.int64)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (splitmix64(fingerprints) % len(self.nests)).astype(np.int64)
