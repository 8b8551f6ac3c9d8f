"""A keyed permutation of ``[0, size)`` for any size, computed without a lookup table (Black and Rogaway, 2002)."""

from collections.abc import Iterable

import numpy as np

from tillstar.llm.arrays import mix64, generate_random_uint64

NUM_ROUNDS = 8


class FeistelPermutation:
    """A Feistel network on the smallest even number of bits that can represent ``size`` values.

    Uses cycle walking: an output of ``size`` or more is permuted again until it is in range. This always terminates
    and takes fewer than four steps on average. Intended for shuffling; not cryptographically secure.
    """

    def __init__(self, size: int, key: int):
        self.size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._keys = generate_random_uint64(key, NUM_ROUNDS)

    def forward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._keys)

    def backward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._keys[::-1])

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = values.astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only the numbers from 0 to {self.size - 1} are permuted")
        pending_indices = np.arange(len(values))
        while len(pending_indices):
            values[pending_indices] = self._network(values[pending_indices], round_keys)
            pending_indices = pending_indices[values[pending_indices] >= self.size]
        return values.astype(np.int64)

    def _network(
        self, values: np.ndarray, round_keys: Iterable[np.uint64]
    ) -> np.ndarray:
        """Apply the Feistel rounds, then swap the halves so that reversing the round keys inverts the network."""
        mask = 2**self._half_bits - 1
        left = values >> self._half_bits
        right = values & mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right + key) & mask)
        return (right << self._half_bits) | left
