"""Task-local word shingling, MinHash signatures, and exact and approximate Jaccard comparisons."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import TypeVar

import numpy as np
import xxhash
from pyspark.sql import Column

Sizes = TypeVar("Sizes", np.ndarray, Column)

# The odd 64-bit integer nearest to 2^64 divided by the golden ratio, a common multiplier for mixing hashes.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Matrix elements per chunk, for element-wise operations and matrix products respectively.
_CACHE_CELLS = 1 << 17
_PRODUCT_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are similar if their sets of ``words``-word shingles have a Jaccard index of at least ``threshold``.

    A signature contains ``hashes`` MinHash values. LSH banding and the signature filter are each tuned
    to a false negative rate of at most ``miss_chance`` for pairs exactly at the threshold. The rate
    drops quickly for pairs above it.
    """

    words: int = 5
    threshold: float = 0.8
    hashes: int = 256
    miss_chance: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if self.words < 1 or self.hashes < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Words and hashes must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def band_width(self) -> int:
        """The largest LSH band width that ``miss_chance`` allows, which minimizes false positives."""
        widths = range(1, self.hashes + 1)
        miss_rates = {
            width: (1 - self.threshold**width) ** (self.hashes // width)
            for width in widths
        }
        return max(
            (width for width in widths if miss_rates[width] <= self.miss_chance),
            default=1,
        )

    @property
    def least_agreement(self) -> int:
        """The number of matching MinHash values to require for a false negative rate of at most ``miss_chance``."""
        n, p = self.hashes, self.threshold
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k for k, probability in enumerate(cdf) if probability > self.miss_chance
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes. Texts shorter than a shingle yield one, or none if blank."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), dtype=np.uint64
        )
        count = max(len(word_hashes) - self.words + 1, 1)
        hashes = word_hashes[:count]
        for offset in range(1, min(self.words, len(word_hashes))):
            hashes = (
                hashes ^ (hashes >> np.uint64(29))
            ) * _HASH_MULTIPLIER + word_hashes[offset : offset + count]
        hashes = np.sort(hashes)
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    def sketch(self, texts: list[str]) -> tuple[list[int], list[bytes], list[bytes]]:
        """Return the shingle count, shingle set digest and MinHash signature of each text.

        The hash functions are ``a * x + b`` modulo 2^32 with random odd ``a``. Each MinHash value is
        truncated to one byte, which can cause false matches but never false mismatches.
        """
        multipliers, offsets = np.random.default_rng(self.seed).integers(
            1 << 32, size=(2, self.hashes), dtype="u4"
        )
        multipliers |= 1
        chunk_size = max(_CACHE_CELLS // self.hashes, 1)
        sizes, digests, signatures = [], [], []
        for text in texts:
            shingles = self.shingles(text.encode())
            keys = (shingles >> np.uint64(32)).astype(np.uint32)
            minhashes = np.full(self.hashes, (1 << 32) - 1, dtype=np.uint32)
            for start in range(0, len(keys), chunk_size):
                values = keys[start : start + chunk_size, None] * multipliers
                values += offsets
                np.minimum(minhashes, values.min(axis=0), out=minhashes)
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            signatures.append(minhashes.astype(np.uint8).tobytes())
        return sizes, digests, signatures

    def sets_overlap(
        self, texts: list[bytes], left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a ``left`` by ``right`` mask of the text pairs whose exact Jaccard index meets the threshold."""
        shingle_sets = [self.shingles(text) for text in texts]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersections = _intersection_sizes(shingle_sets, sizes, left, right)
        return self.reached(
            intersections, sizes[left, None] + sizes[right] - intersections
        )

    def reached(self, intersection: Sizes, union: Sizes) -> Sizes:
        """Check whether ``intersection / union`` meets the threshold, using integer arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return intersection * threshold.denominator >= union * threshold.numerator


def signatures_agree(
    least: int, signatures: list[bytes], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a ``left`` by ``right`` mask of the signature pairs with ``least`` or more matching MinHash values."""
    minhashes = np.frombuffer(b"".join(signatures), dtype=np.uint8).reshape(
        len(signatures), -1
    )
    right_hashes = np.ascontiguousarray(minhashes[right].T)
    return np.array(
        [
            (right_hashes == minhashes[i, :, None]).sum(axis=0, dtype=np.uint16)
            >= least
            for i in left
        ]
    )


def _intersection_sizes(
    sets: list[np.ndarray], sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes as products of the incidence matrix of texts and shared shingles."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    is_duplicate = np.concatenate([[False], shingles[1:] == shingles[:-1], [False]])
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    counts = np.zeros((len(left), len(right)), dtype=np.int64)
    num_columns = columns.max(initial=-1) + 1
    chunk_size = max(_PRODUCT_CELLS // len(sets), 1)
    for start in range(0, num_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sets), min(chunk_size, num_columns - start)), dtype=np.float32
        )
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int64)
    return counts
