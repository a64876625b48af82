"""A keyed pseudorandom permutation of an integer range, with no lookup table or coordination."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from evenkeel.llm.arrays import mix64

_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A bijection on ``0 .. size - 1``, determined by ``key``.

    A Feistel network permutes the smallest domain of even bit width that covers ``size`` values.
    Out-of-range results are re-encrypted, fewer than four times on average. This is known as
    cycle-walking (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
    """

    size: int
    key: int

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the permutation to each index."""
        return self._walk(indices, self._encrypt)

    def backward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to each index."""
        return self._walk(indices, self._decrypt)

    def _walk(
        self, indices: np.ndarray, cipher: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        permuted = indices.astype(np.uint64)
        if (permuted >= self.size).any():
            raise ValueError(f"only the numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(permuted))
        while len(pending):
            permuted[pending] = cipher(permuted[pending])
            pending = pending[permuted[pending] >= self.size]
        return permuted.astype(np.int64)

    def _encrypt(self, values: np.ndarray) -> np.ndarray:
        half_bits, mask, round_keys = self._network()
        left, right = values >> half_bits, values & mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right ^ key) & mask)
        return left << half_bits | right

    def _decrypt(self, values: np.ndarray) -> np.ndarray:
        half_bits, mask, round_keys = self._network()
        left, right = values >> half_bits, values & mask
        for key in round_keys[::-1]:
            left, right = right ^ (mix64(left ^ key) & mask), left
        return left << half_bits | right

    def _network(self) -> tuple[np.uint64, np.uint64, np.ndarray]:
        """Return the half-block width in bits, its bitmask, and the round keys."""
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        seeds = mix64(np.full(_ROUNDS, self.key % (1 << 64), np.uint64))
        round_keys = mix64(seeds + np.arange(1, _ROUNDS + 1, dtype=np.uint64))
        return np.uint64(half_bits), np.uint64((1 << half_bits) - 1), round_keys
