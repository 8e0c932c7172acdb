"""Shingle sets and their circulant MinHash signatures (Li and Li, "C-MinHash", 2022)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

UNIVERSE_BITS = 22
SHINGLE_BATCH_SIZE = 1024
# The 64-bit golden ratio constant, an odd multiplier with good bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _words(text: str) -> list[bytes]:
    """Split text into lowercase words. Operates on bytes, so only A-Z and ASCII whitespace are recognized."""
    return text.encode().lower().split()


def _combine_hashes(columns) -> np.ndarray:
    """Combine the columns into one 64-bit hash per row."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = (hashes ^ column) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes


@lru_cache(maxsize=1)
def _build_permutations(seed: int, coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial permutation (sigma) and, per position, the second (pi) under each circular shift."""
    rng = np.random.default_rng(seed)
    sigma, pi = (
        rng.permutation(np.arange(1 << UNIVERSE_BITS, dtype=np.int32)) for _ in range(2)
    )
    return sigma, sliding_window_view(
        np.concatenate([pi, pi[: coordinates - 1]]), coordinates
    )


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH over word shingles, matching texts with a Jaccard similarity of at least ``percent`` / 100.

    The band count is chosen so that the false negative probability at that threshold is at most ``miss``.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 5
    miss: float = 1e-7
    seed: int = 1

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and self.shingle_words > 0
            and self.band_rows > 0
            and 0 < self.miss < 1
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def bands(self) -> int:
        collision_prob = (self.percent / 100) ** self.band_rows
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss) / math.log1p(-collision_prob))
        )

    def _windows(self, words):
        """Return columns of words with one shingle per row. Input shorter than a shingle forms a single shingle."""
        width = min(self.shingle_words, len(words))
        return [words[start : len(words) - width + start + 1] for start in range(width)]

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        return set(zip(*self._windows(_words(text))))

    def shingle_hashes(self, text: str) -> np.ndarray:
        """Return the distinct shingles as sorted 64-bit hashes."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, _words(text)), np.uint64
        )
        hashes = (
            np.sort(_combine_hashes(self._windows(word_hashes)))
            if len(word_hashes)
            else word_hashes
        )
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    def similar(self, text: str, other_text: str) -> bool:
        """Check whether the exact Jaccard similarity of the unhashed shingles meets the threshold."""
        left = self.shingles(text)
        right = self.shingles(other_text)
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the signature: permute the set by sigma; coordinate k is its minimum under pi shifted by k."""
        sigma, pi_shifts = _build_permutations(self.seed, self.bands * self.band_rows)
        indices = sigma[hashes >> np.uint64(64 - UNIVERSE_BITS)]
        batches = (
            indices[start : start + SHINGLE_BATCH_SIZE]
            for start in range(0, len(indices), SHINGLE_BATCH_SIZE)
        )
        return np.min([pi_shifts[batch].min(axis=0) for batch in batches], axis=0)

    def sketch(self, text: str) -> tuple[int, bytes | None, np.ndarray | None]:
        """Return the shingle set's size, digest and LSH bucket per band, or ``(0, None, None)`` if it is empty."""
        hashes = self.shingle_hashes(text)
        if not len(hashes):
            return 0, None, None
        rows = (
            self.signature(hashes)
            .astype(np.uint64)
            .reshape(self.bands, self.band_rows)
            .T
        )
        buckets = _combine_hashes(
            [np.arange(1, self.bands + 1, dtype=np.uint64), *rows]
        )
        return len(hashes), xxhash.xxh3_128_digest(hashes), buckets.view(np.int64)
