"""The words and word n-grams of a batch of texts, as NumPy arrays for use inside tasks."""

import re
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash


def byte_class_table(pattern: bytes) -> bytes:
    """A translation table with 1 for the bytes of a character class and 0 for all others."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NON_SPACE = byte_class_table(rb"[^\x20\x09-\x0D]")
LETTERS_AND_DIGITS = byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text, with null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def split_bytes(data: bytes, cuts: np.ndarray) -> pa.Array:
    """The parts of ``data`` between neighbouring cuts, without a copy."""
    cuts = cuts.astype(np.int64, copy=False) if len(cuts) else np.zeros(1, np.int64)
    return pa.Array.from_buffers(
        pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]
    )


def sizes_to_offsets(sizes) -> np.ndarray:
    """Where consecutive parts of these sizes begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, ..., start + size - 1`` for each start and size, in a row."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first row, and each row that differs from the one before it in some column."""
    return np.flatnonzero(
        reduce(
            np.logical_or,
            (np.diff(column, prepend=~column[:1]) != 0 for column in columns),
        )
    )


def rebatch_arrays(arrays: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """The arrays joined into pieces of at least ``size`` items, but for the last, and none of them empty."""
    pending, n_items = [], 0
    for items in arrays:
        pending.append(items)
        n_items += len(items)
        if n_items >= size:
            yield np.concatenate(pending)
            pending, n_items = [], 0
    if n_items:
        yield np.concatenate(pending)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit numbers one-to-one. The constants are those of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty ``data[start:end]``. Up to 16 bytes are read as two numbers, all at once."""
    numbers = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
    sizes = ends - starts
    heads = numbers[starts] << (64 - 8 * np.minimum(sizes, 8)).view(np.uint64)
    hashes = mix64(mix64(heads) + sizes.view(np.uint64))
    longer = np.flatnonzero(sizes > 8)
    hashes[longer] = mix64(hashes[longer] ^ numbers[ends[longer] - 8])
    longest = longer[sizes[longer] > 16]
    spans = zip(starts[longest].tolist(), ends[longest].tolist())
    hashes[longest] = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[start:end]) for start, end in spans), np.uint64
    )
    return hashes


class WordBatch:
    """The longest runs of ``letters`` in some texts, numbered through the whole batch. A null text has none.

    ``data`` holds the texts with a line feed around each, and text ``i`` begins at byte ``text_starts[i]``. Word ``j``
    is ``data[starts[j]:ends[j]]`` and lies in text ``owner[j]``; text ``i`` has words ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(
        self, texts: pa.Array, letters: bytes = NON_SPACE, lower_ascii: bool = False
    ) -> None:
        parts = as_bytes(texts)
        data = b"\n".join([b"", *parts, b""])
        self.data = data.lower() if lower_ascii else data
        self.text_starts = 1 + sizes_to_offsets([len(part) + 1 for part in parts])

        inside = self.mask(letters)
        self._edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.owner = np.repeat(np.arange(len(parts)), self.counts)
        self.hashes = hash_ranges(self.data, self.starts, self.ends)

    def strings(self, numbers: np.ndarray) -> pa.Array:
        """The bytes of the words with these numbers."""
        return split_bytes(self.data, self._edges).take(2 * numbers)

    def mask(self, letters: bytes) -> np.ndarray:
        """Which bytes of ``data`` belong to an alphabet."""
        return np.frombuffer(self.data.translate(letters), np.bool_)

    def fits(self, size: int) -> np.ndarray:
        """For each word, whether its text has ``size`` words from there on."""
        return np.arange(len(self.owner)) + size <= self.bounds[1:][self.owner]

    def grams(self, size: int) -> np.ndarray:
        """For each word, a 64-bit hash of the ``size`` words from there on; it has a meaning where they fit."""
        total = self.hashes.copy()
        for step in range(1, min(size, len(total))):
            total *= np.uint64(0x9E3779B97F4A7C15)
            total[:-step] += self.hashes[step:]
        return mix64(total)

    def winnow(self, size: int, window: int) -> tuple[np.ndarray, np.ndarray]:
        """The first words and signed hashes of the n-grams that are smallest among ``window`` neighbouring ones.

        Texts that share ``size + window - 1`` words in a row therefore both select an n-gram at the same place in them.
        """
        hashes, n = self.grams(size), len(self.hashes)
        padding = np.zeros(window - 1, np.uint64)
        ahead = np.concatenate([hashes, padding])
        smallest = reduce(
            np.minimum, (ahead[step : step + n] for step in range(window))
        ) * self.fits(size + window - 1)
        behind = np.concatenate([padding, smallest])
        best_claim = reduce(
            np.maximum, (behind[step : step + n] for step in range(window))
        )
        chosen = np.flatnonzero((hashes == best_claim) & self.fits(size))
        return chosen, hashes[chosen].view(np.int64)
