"""Encode full texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import re
from collections.abc import Callable
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cutsmith.llm.frames import map_rows
from cutsmith.llm.words import (
    byte_class_table,
    as_bytes,
    sizes_to_offsets,
    hash_ranges,
    concat_ranges,
)

# Token ids are serialized between tasks as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_BLANKS = byte_class_table(rb"[ \n]")
_STOPS = byte_class_table(rb"[.,]")
_LETTERS = byte_class_table(rb"[A-Za-z]")
# The GPT-2 and CLIP normalizers and pre-tokenizers never merge a word with a following space, newline, period or comma.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_CLIP_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_STEPS = (
    [_BYTE_LEVEL | {"use_regex": True}],
    [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
        {
            "type": "Split",
            "pattern": {"Regex": _CLIP_WORDS},
            "behavior": "Removed",
            "invert": True,
        },
        _BYTE_LEVEL | {"use_regex": False},
    ],
)


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _encodes_words_independently(config: dict) -> bool:
    """Return whether the tokenizer pipeline is known to split at word boundaries and no added token can span one."""
    stages = (
        (config["normalizer"], "normalizers"),
        (config["pre_tokenizer"], "pretokenizers"),
    )
    steps = [
        step
        for stage, steps_key in stages
        if stage
        for step in stage.get(steps_key, [stage])
    ]
    spans_boundary = (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search(r"[\s.,]", token["content"])
        for token in config["added_tokens"]
    )
    return (
        steps in _WORDWISE_STEPS
        and not any(spans_boundary)
        and not config["model"].get("dropout")
    )


class Encoder:
    """Tokenizer for use inside Spark tasks. It appends ``end_id`` to each text and adds no other special tokens.

    Many tokenizers never merge a word with a following space, newline, period or comma. For those, texts are split at
    these boundaries and each distinct word is encoded once and cached, which produces the same ids many times faster.
    This is enabled only when the tokenizer config shows it is safe; otherwise texts are encoded whole. With
    ``plain_specials``, special token strings in the input are encoded as ordinary text.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        end_id: int = 0,
        plain_specials: bool = False,
    ) -> None:
        self.end_id = end_id
        self._plain_specials = plain_specials
        # Workers reuse a broadcast value across tasks, which also preserves the loaded tokenizer and the word cache.
        self._state = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text(encoding="utf-8")}
        )
        self._ends_in_space = _white_space_suffix_table()
        # Inspect the tokenizer on a worker to save driver memory; the workers have to load it anyway.
        metadata = map_rows(
            spark.range(1, numPartitions=1),
            "largest_id long, by_word boolean",
            self._describe,
        )
        [(self.largest_id, self._by_word)] = metadata.collect()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text. Nulls are treated as empty."""
        text_bytes = as_bytes(texts)
        data = b"".join(text_bytes)
        text_offsets = sizes_to_offsets([len(text) for text in text_bytes])
        is_boundary = np.zeros(len(data) + 1, np.bool_)
        is_boundary[text_offsets] = True
        if self._by_word:
            is_boundary[self._word_cuts(data)] = True
        boundaries = np.flatnonzero(is_boundary)

        if "memory" not in self._state.value:
            self._state.value["memory"] = _WordCache()
        ids, word_offsets = self._state.value["memory"].ids_of(
            data, boundaries, self._encode_each
        )
        offsets = word_offsets[np.searchsorted(boundaries, text_offsets)]
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _describe(self, _row: dict) -> list[tuple[int, bool]]:
        tokenizer = self._library()
        return [
            (
                max(self.end_id, *tokenizer.get_vocab().values()),
                _encodes_words_independently(json.loads(tokenizer.to_str())),
            )
        ]

    def _word_cuts(self, data: bytes) -> np.ndarray:
        """Return byte offsets of spaces and newlines not after whitespace, and of periods and commas after a letter."""
        padded = b"  " + data
        values = np.frombuffer(padded, np.uint8)
        spaces, punct = (
            np.flatnonzero(np.frombuffer(data.translate(table), np.bool_))
            for table in (_BLANKS, _STOPS)
        )
        after_letter = np.frombuffer(_LETTERS, np.bool_)[values[punct + 1]]
        return np.concatenate(
            [
                spaces[~self._ends_in_space[values[spaces], values[spaces + 1]]],
                punct[after_letter],
            ]
        )

    def _encode_each(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        batches = batched((text.decode(errors="replace") for text in texts), 512)
        encodings = (
            self._library().encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        ids = [encoding.ids for encoding in chain.from_iterable(encodings)]
        return np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), sizes_to_offsets(
            list(map(len, ids))
        )

    def _library(self) -> Tokenizer:
        state = self._state.value
        if "tokenizer" not in state:
            os.environ.setdefault(
                "TOKENIZERS_PARALLELISM", "false"
            )  # Spark already runs one task per core.
            tokenizer = Tokenizer.from_str(state["definition"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            tokenizer.encode_special_tokens = self._plain_specials
            state["tokenizer"] = tokenizer
        return state["tokenizer"]


class _WordCache:
    """Token id cache for recently seen words, keyed by 64-bit hash. Uses up to about 100 MB and resets when full."""

    def __init__(self, slots: int = 1 << 22, capacity: int = 1 << 23) -> None:
        self._hashes = np.zeros(slots, np.uint64)
        self._starts = np.zeros(slots, np.int32)
        self._sizes = np.zeros(slots, np.int32)
        self._ids = np.empty(2 * capacity, TOKEN_ID_DTYPE)
        self._used = 0
        self._capacity = capacity

    def ids_of(
        self, data: bytes, boundaries: np.ndarray, encode: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and offsets of the words between ``boundaries``, calling ``encode`` on cache misses."""
        if self._used > self._capacity:
            self._hashes[:], self._used = 0, 0
        hashes = hash_ranges(data, boundaries[:-1], boundaries[1:])
        slots = hashes.view(np.int64) & (len(self._hashes) - 1)
        starts = self._starts[slots]
        sizes = self._sizes[slots]

        misses = np.flatnonzero(self._hashes[slots] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new = misses[first_indices]
        ids, offsets = encode(
            [
                data[start:end]
                for start, end in zip(
                    boundaries[new].tolist(), boundaries[new + 1].tolist()
                )
            ]
        )
        starts[misses], sizes[misses] = (
            self._store(ids) + offsets[:-1][inverse],
            np.diff(offsets)[inverse],
        )
        new = new[np.unique(slots[new], return_index=True)[1]]
        new_slots = slots[new]
        self._hashes[new_slots], self._starts[new_slots], self._sizes[new_slots] = (
            hashes[new],
            starts[new],
            sizes[new],
        )
        return self._ids[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)

    def _store(self, ids: np.ndarray) -> int:
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[start : self._used] = ids
        return start


def _white_space_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can be the last two bytes of a text ending in whitespace."""
    table = np.zeros((256, 256), np.bool_)
    for character in filter(str.isspace, map(chr, range(0x10000))):
        *prefix, last_byte = character.encode()
        table[prefix[-1] if prefix else slice(None), last_byte] = True
    return table
