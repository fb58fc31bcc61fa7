"""A counting quotient filter (Pandey, Bender, Johnson and Patro, 2017), built and read in bulk inside tasks.

A fingerprint's leading bits (the quotient) select its home slot; only the remainder is stored. Remainders with the same
quotient form a sorted run that starts at the home slot, or right after the previous run. The slots therefore hold all
fingerprints in ascending order, and filters can be merged losslessly regardless of their sizes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from cutsmith.llm.words import sizes_to_offsets, concat_ranges

# Maximum ratio of distinct fingerprints to home slots.
MAX_LOAD_FACTOR = 0.9


@dataclass(frozen=True, eq=False)
class QuotientFilter:
    """A multiset of unsigned integers, each ``bits`` bits wide.

    Each slot has three flags: ``occupied`` (it is the home slot of a run), ``run_ends`` (a run ends in it) and
    ``is_digit`` (it holds a counter digit instead of a remainder). A counter stores the number of additional copies of
    the preceding remainder.
    """

    bits: int
    remainder_bits: int
    slots: np.ndarray
    occupied: np.ndarray
    run_ends: np.ndarray
    is_digit: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> Self:
        """Build the smallest filter for strictly increasing fingerprints and their positive counts."""
        quotient_bits = min(
            max(int(len(fingerprints) / MAX_LOAD_FACTOR).bit_length(), 1), bits - 1
        )
        remainder_bits = bits - quotient_bits
        mask = np.uint64((1 << remainder_bits) - 1)
        extra_counts = counts.astype(np.uint64) - 1
        shifts = range(0, int(extra_counts.max(initial=0)).bit_length(), remainder_bits)
        sizes = sum(
            (extra_counts >> shift > 0 for shift in shifts),
            np.ones(len(counts), np.int64),
        )

        quotients = (fingerprints >> remainder_bits).astype(np.int64)
        offsets = sizes_to_offsets(sizes)[:-1]
        starts = np.maximum.accumulate(quotients - offsets) + offsets
        slots = np.zeros(
            int((starts + sizes).max(initial=1 << quotient_bits)), np.uint64
        )
        occupied, run_ends, is_digit = np.zeros((3, len(slots)), np.bool_)
        slots[starts], occupied[quotients] = fingerprints & mask, True
        run_ends[(starts + sizes - 1)[np.diff(quotients, append=-1) != 0]] = True
        for digit_offset, shift in enumerate(shifts, 1):
            has_digit = sizes > digit_offset
            slots[starts[has_digit] + digit_offset] = (
                extra_counts[has_digit] >> shift & mask
            )
            is_digit[starts[has_digit] + digit_offset] = True
        return cls(bits, remainder_bits, slots, occupied, run_ends, is_digit)

    @classmethod
    def merge(cls, filters: Sequence[Self]) -> Self:
        """Merge one or more filters, summing their counts. The stable sort only has to merge the presorted inputs."""
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        order = np.argsort(fingerprints, kind="stable")
        sorted_fingerprints = fingerprints[order]
        starts = np.flatnonzero(
            np.diff(sorted_fingerprints, prepend=~sorted_fingerprints[:1])
        )
        return cls.build(
            sorted_fingerprints[starts],
            np.add.reduceat(counts[order], starts),
            filters[0].bits,
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        quotients = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_ends) + 1
        starts = np.maximum(quotients, np.append(0, ends)[:-1])
        return self._decode(
            concat_ranges(starts, ends - starts), np.repeat(quotients, ends - starts)
        )

    def count(self, fingerprint: int) -> int:
        """Return the count of a fingerprint. The n-th occupied home slot corresponds to the n-th run end."""
        quotient = fingerprint >> self.remainder_bits
        if not self.occupied[quotient]:
            return 0
        rank = np.count_nonzero(self.occupied[:quotient])
        ends = np.append(0, np.flatnonzero(self.run_ends) + 1)
        run = np.arange(max(quotient, ends[rank]), ends[rank + 1])
        fingerprints, counts = self._decode(run, np.full(len(run), quotient))
        return int(counts[fingerprints == fingerprint].sum())

    def to_bytes(self) -> bytes:
        """Serialize as a three-integer header, bit-packed flags, and slots truncated to the bytes a remainder needs."""
        header = np.array([self.bits, self.remainder_bits, len(self.slots)], "<u4")
        flags = np.packbits([self.occupied, self.run_ends, self.is_digit])
        slots = (
            self.slots.astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)[:, : -(-self.remainder_bits // 8)]
        )
        return header.tobytes() + flags.tobytes() + slots.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a filter written by ``to_bytes``."""
        header = np.frombuffer(data, "<u4", 3)
        bits, remainder_bits, n_slots = header.tolist()
        flags, slot_bytes = np.split(
            np.frombuffer(data, np.uint8, offset=header.nbytes), [-(-3 * n_slots // 8)]
        )
        slots = np.zeros((n_slots, 8), np.uint8)
        slots[:, : -(-remainder_bits // 8)] = slot_bytes.reshape(n_slots, -1)
        flags = np.unpackbits(flags, count=3 * n_slots).view(np.bool_).reshape(3, -1)
        return cls(bits, remainder_bits, slots.view("<u8").ravel(), *flags)

    def _decode(
        self, slot_indices: np.ndarray, quotients: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode fingerprints and counts from the slots of complete runs, given each slot's quotient."""
        values = self.slots[slot_indices]
        is_digit = self.is_digit[slot_indices]
        entry_starts = np.flatnonzero(~is_digit)
        digit_indices = np.flatnonzero(is_digit)
        entry_indices = np.searchsorted(entry_starts, digit_indices) - 1
        counts = np.ones(len(entry_starts), np.int64)
        shifts = (digit_indices - entry_starts[entry_indices] - 1) * self.remainder_bits
        np.add.at(
            counts, entry_indices, values[digit_indices].astype(np.int64) << shifts
        )
        return (
            quotients[entry_starts].astype(np.uint64) << self.remainder_bits
            | values[entry_starts],
            counts,
        )
