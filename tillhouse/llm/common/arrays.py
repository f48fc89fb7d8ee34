"""NumPy helpers for vectorized processing of variable-length texts."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# An odd multiplier is invertible modulo 2**64, so a span's hash can be computed from prefix sums.
_HASH_BASE = 0x9E3779B97F4A7C15
_POWER_CACHE_SIZE = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive items with the given ``lengths``, plus the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent item index of each flattened element, given the item ``lengths``."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal ``values``, plus the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def assign_hash_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map unsigned 64-bit ``hashes`` to ``2**bits`` buckets."""
    return ((hashes * np.uint64(_HASH_BASE)) >> np.uint64(64 - bits)).view(np.int64)


class SpanHasher:
    """Polynomial rolling hash of any span of ``codes`` in constant time. Equal spans hash equally at any position."""

    def __init__(self, codes: np.ndarray):
        size = len(codes) + 1
        powers, self._inverses = (
            _get_cached_powers() if size <= _POWER_CACHE_SIZE else _compute_powers(size)
        )
        self._sums = np.zeros(size, np.uint64)
        np.multiply(codes, powers[1:size], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]


def _compute_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )


@lru_cache(maxsize=1)
def _get_cached_powers() -> tuple[np.ndarray, np.ndarray]:
    return _compute_powers(_POWER_CACHE_SIZE)
