"""Minimal perfect hashing of 64-bit keys using a cascade of bit arrays (Limasset et al., 2017).

Each key sets a bit at the first level where it collides with no other remaining key. Its slot is that bit's rank (the
number of set bits before it), so ``n`` keys map to slots ``0`` to ``n - 1``. This takes about 3.3 bits per key and 1.6
probes per lookup.
"""

import numpy as np

from cutsmith.llm.words import sizes_to_offsets, mix64

_WORD_DTYPE = np.dtype("<u8")
_BITS_PER_KEY = 2


class PerfectHash:
    """A minimal perfect hash function.

    ``sizes`` holds each level's length in bits, and ``bits`` holds the concatenated bit arrays as 64-bit words.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray) -> None:
        self._sizes, self._bits = sizes, bits
        self._set_before = sizes_to_offsets(np.bitwise_count(bits))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash from distinct keys."""
        if len(np.unique(keys)) < len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        bit_arrays = [np.zeros(0, np.bool_)]
        while len(keys):
            size = -(-_BITS_PER_KEY * len(keys) // 64) * 64
            positions = _hash_to_slots(keys, len(bit_arrays) - 1, size)
            bit_arrays.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~bit_arrays[-1][positions]]
        sizes = np.array([len(bit_array) for bit_array in bit_arrays[1:]], _WORD_DTYPE)
        return cls(
            sizes,
            np.packbits(np.concatenate(bit_arrays), bitorder="little").view(
                _WORD_DTYPE
            ),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        """Deserialize the output of ``to_bytes``."""
        words = np.frombuffer(data, _WORD_DTYPE)
        return cls(words[1 : 1 + int(words[0])], words[1 + int(words[0]) :])

    def to_bytes(self) -> bytes:
        """Serialize the number of levels, followed by their sizes and bit arrays."""
        return np.concatenate(
            [np.array([len(self._sizes)], _WORD_DTYPE), self._sizes, self._bits]
        ).tobytes()

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot. Keys outside the build set map to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        bit_offset = 0
        for level, size in enumerate(self._sizes.tolist()):
            word_idx, bit_idx = np.divmod(
                bit_offset + _hash_to_slots(keys[pending], level, size), 64
            )
            prefix_bits = self._bits[word_idx] << (63 - bit_idx).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                self._set_before[word_idx] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
            bit_offset = bit_offset + size
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = mix64(np.array([level + 1], np.uint64))
    return (mix64(keys ^ seed) % np.uint64(size)).astype(np.int64)
