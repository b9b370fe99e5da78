"""A minimal perfect hash of 128-bit keys in about four bits per key (Limasset, Rizk, Chikhi and Peterlongo, 2017).

Each level is a bit array. A key that hashes to a position without a collision sets that bit; colliding keys move on
to the next level. A key's slot is the rank of its bit, i.e. the number of set bits before it.
"""

import numpy as np

from cartlake.llm.arrays import mix64, lengths_to_offsets

BITS_PER_KEY = 2
MAX_LEVELS = 64


class PerfectHash:
    """Maps the ``n`` keys it was built from to slots 0 to ``n - 1``. Each key is a row of two 64-bit halves."""

    def __init__(self, level_sizes: list[int], bits: bytes) -> None:
        self.level_sizes, self.bits = level_sizes, bits
        self._words = np.frombuffer(bits, "<u8")
        self._set_before = lengths_to_offsets(np.bitwise_count(self._words))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels = []
        while len(keys):
            if len(levels) == MAX_LEVELS:
                raise ValueError("The keys of a perfect hash must be distinct.")
            size = -(-BITS_PER_KEY * len(keys) // 64) * 64
            positions = _hash_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = b"".join(
            np.packbits(level, bitorder="little").tobytes() for level in levels
        )
        return cls([len(level) for level in levels], bits)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys get -1 or another key's slot, so verify against a fingerprint."""
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level, (start, size) in enumerate(
            zip(lengths_to_offsets(self.level_sizes), self.level_sizes)
        ):
            positions = start + _hash_positions(keys[unresolved], level, size)
            prefix_bits = self._words[positions >> 6] << (63 - (positions & 63)).view(
                np.uint64
            )
            found = prefix_bits >> 63 == 1
            slots[unresolved[found]] = (
                self._set_before[positions >> 6] + np.bitwise_count(prefix_bits) - 1
            )[found]
            unresolved = unresolved[~found]
        return slots


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        mix64(keys[:, 0] ^ mix64(keys[:, 1] + np.uint64(level))) % np.uint64(size)
    ).view(np.int64)
