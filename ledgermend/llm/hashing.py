"""Hashes of many substrings at once, from one running sum over the bytes."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)


def powers(n: int) -> np.ndarray:
    """BASE to the powers 0..n and to their negatives, modulo 2**64."""
    global _powers
    if _powers.shape[1] <= n:
        steps = np.empty((2, max(n + 1, 1 << 19)), np.uint64)
        steps[:, 0] = 1
        steps[0, 1:], steps[1, 1:] = BASE, pow(BASE, -1, 1 << 64)
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SpanHashes:
    """64-bit hashes of any spans of ``data``; equal bytes give equal hashes anywhere."""

    def __init__(self, data: bytes | np.ndarray):
        values = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
        self.powers = powers(len(values))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values + np.uint64(1)) * self.powers[0, :len(values)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.powers[1, starts])
