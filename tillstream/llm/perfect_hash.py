"""Minimal perfect hashing of byte strings using hash-and-displace (Belazzougui et al., 2009)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import xxhash

_KEYS_PER_BUCKET = 3

# Number of candidate displacements evaluated per batch for a bucket.
_DISPLACEMENT_ATTEMPTS = 128

# Multipliers from the SplitMix64 generator.
_STRIDE = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class PerfectHash:
    """Maps each of ``size`` keys to a unique slot in ``[0, size)``. Unknown keys map to an arbitrary slot."""

    size: int
    displacements: np.ndarray

    @classmethod
    def of(cls, keys: Sequence[bytes]) -> PerfectHash:
        """Hash the keys into buckets and give each bucket, largest first, its first collision-free displacement."""
        hashes = _hash_keys(keys)
        if not 0 < len(keys) == len(np.unique(hashes)):
            raise ValueError("A perfect hash needs at least one key, and no key twice")
        displacements = np.zeros(len(keys) // _KEYS_PER_BUCKET + 1, dtype=np.uint64)
        bucket_ids = (hashes % len(displacements)).astype(np.intp)
        bucket_sizes = np.bincount(bucket_ids, minlength=len(displacements))
        buckets = np.split(hashes[np.argsort(bucket_ids)], np.cumsum(bucket_sizes))
        is_free = np.ones(len(keys), dtype=bool)
        for bucket_id in np.argsort(-bucket_sizes, kind="stable")[
            : np.count_nonzero(bucket_sizes)
        ]:
            displacements[bucket_id] = _reserve_slots(buckets[bucket_id], is_free)
        return cls(len(keys), displacements)

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        hashes = _hash_keys(keys)
        return _compute_slots(
            hashes, self.displacements[hashes % len(self.displacements)], self.size
        )


def _hash_keys(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, keys), dtype=np.uint64, count=len(keys)
    )


def _compute_slots(
    hashes: np.ndarray, displacements: np.ndarray, size: int
) -> np.ndarray:
    displaced = hashes + displacements * _STRIDE
    return (
        ((displaced ^ (displaced >> np.uint64(30))) * _MIXER) >> np.uint64(32)
    ).astype(np.intp) % size


def _reserve_slots(hashes: np.ndarray, is_free: np.ndarray) -> int:
    """Return a displacement that maps ``hashes`` to distinct free slots, and mark those slots as occupied."""
    for start in count(0, _DISPLACEMENT_ATTEMPTS):
        candidates = np.arange(start, start + _DISPLACEMENT_ATTEMPTS, dtype=np.uint64)
        slots = _compute_slots(hashes, candidates[:, None], len(is_free))
        for idx in np.flatnonzero(is_free[slots].all(axis=1)):
            if len(set(slots[idx].tolist())) == len(hashes):
                is_free[slots[idx]] = False
                return start + int(idx)
