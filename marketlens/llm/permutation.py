"""Pseudorandom permutations of any size, computed per index without storing or sorting the full sequence."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

_PASSES = 8

# Shifts and multipliers of the SplitMix64 finalizer.
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in _MIXING_STEPS:
        values = (values ^ values >> shift) * np.uint64(multiplier)
    return values


class Permutation:
    """A seeded permutation of the integers in ``[0, size)``.

    A Feistel network permutes values of the smallest even bit width that covers the range. Out-of-range results are
    permuted again until they are in range (cycle walking), which takes fewer than four iterations on average.
    """

    def __init__(self, size: int, seed: int | Sequence[int]):
        self.size = size
        self._half = max(1, ((size - 1).bit_length() + 1) // 2)
        self._keys = np.random.SeedSequence(seed).generate_state(_PASSES, np.uint64)

    def __call__(self, indices: np.ndarray) -> np.ndarray:
        """Return the permuted position of each index."""
        return self._walk(indices, lambda values: self._feistel(values, self._keys))

    def inverse(self, positions: np.ndarray) -> np.ndarray:
        """Return the original index of each permuted position."""
        return self._walk(
            positions, lambda values: self._feistel(values, self._keys[::-1])
        )

    def _feistel(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        mask = (1 << self._half) - 1
        left, right = values >> self._half, values & mask
        for key in keys:
            left, right = right, left ^ _mix_bits(right + key) & mask
        return right << self._half | left

    def _walk(
        self, indices: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise IndexError(f"the permutation has only {self.size} places")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
