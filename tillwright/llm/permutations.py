"""Pseudorandom permutations computed per index, without materializing or sorting the full permutation."""

import numpy as np

from tillwright.llm.arrays import hash_uint64

_FEISTEL_ROUNDS = 6


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each ``index`` to its position in the permutation of ``range(size)`` determined by its ``key``.

    A Feistel network permutes a domain padded to the next power of four. Cycle walking (reapplying it until the result
    is in range) extends this to any size (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002).
    """
    value = index.astype(np.uint64)
    size = size.astype(np.uint64)
    key = hash_uint64(key.astype(np.uint64) + np.uint64(1))
    half_bits = ((np.frexp(size.astype(float))[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(value))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = value[pending] >> bits
        right = value[pending] & mask
        for round_idx in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                hash_uint64(hash_uint64(right ^ key[pending]) + np.uint64(round_idx))
                & mask
            )
        value[pending] = left << bits | right
        pending = pending[value[pending] >= size[pending]]
    return value.astype(np.int64)
