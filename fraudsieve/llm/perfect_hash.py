"""A minimal perfect hash of 32-byte digests, built as a cascade of bit arrays (Limasset et al., 2017).

Each level hashes the n remaining digests into 2n bits. Digests that do not collide set their bit, and the
rest move to the next level. A digest's slot is the rank of its bit: the number of set bits before it.
"""

from dataclasses import dataclass

import numpy as np

from fraudsieve.llm.words import mix_bits


def _hash_positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.full(len(digests), level, np.uint64)
    for column in digests.T:
        hashes = mix_bits(mix_bits(hashes) + column)
    return (hashes % np.uint64(size)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Maps the n digests it was built on one-to-one to 0 .. n - 1, using about 3.3 bits per digest.

    Digests are passed as a uint64 array of shape (n, 4).
    """

    level_sizes: list[int]
    bits: bytes

    @classmethod
    def build(cls, digests: np.ndarray) -> "PerfectHash":
        """Build a perfect hash over ``digests``, ignoring duplicates."""
        levels, remaining = [], np.unique(digests, axis=0)
        while len(remaining):
            size = 2 * len(remaining)
            positions = _hash_positions(remaining, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            remaining = remaining[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels],
            np.packbits(np.concatenate(levels or [[False]])).tobytes(),
        )

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return each digest's slot. Unknown digests get -1 or another digest's slot, so callers must verify it."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).astype(bool)
        bit_ranks = np.cumsum(bits) - 1
        slots = np.full(len(digests), -1)
        remaining = np.arange(len(digests))
        offset = 0
        for level, size in enumerate(self.level_sizes):
            positions = offset + _hash_positions(digests[remaining], level, size)
            hit = bits[positions]
            slots[remaining[hit]] = bit_ranks[positions[hit]]
            remaining, offset = remaining[~hit], offset + size
        return slots
