"""Line-level quality filtering: remove lines that fail a rule, then reject documents that lost too much text."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cutsmith.llm.frames import annotate, to_list_array
from cutsmith.llm.words import WordBatch, byte_class_table, sizes_to_offsets, mix64

# Phrases that indicate site navigation when they make up an entire line.
NAVIGATION_PHRASES = (
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases that mark a short line as site boilerplate.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "follow us on",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_UTF8_CONTINUATION_BYTES = byte_class_table(
    rb"[\x80-\xBF]"
)  # every byte of a code point except the first
_SYMBOLS = byte_class_table(rb"[#*$%&|<>]")
_EMPHATIC_PUNCTUATION = byte_class_table(rb"[!?]")
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*(\s|$)|[。！？]|:\s*$"""
_MENU_SEPARATOR = r"\||\s[»›·•>/]\s"

_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, n_punctuation_lines long, n_navigation_lines long, n_boilerplate_lines long, removed_chars long,
    clean_text string"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and phrase lists for ``clean_documents``."""

    max_symbol_share: float = 0.2
    max_outcries_per_word: float = 1.0
    max_words_per_menu_item: int = 4
    max_boilerplate_words: int = 30
    navigation_phrases: Sequence[str] = NAVIGATION_PHRASES
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES
    max_removed_percent: int = 40
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add ``clean_text``, the ``kept`` flag and the underlying quality metrics to each document, without a shuffle.

    Words are split on ASCII whitespace and lines on line feeds. A non-blank line is removed if it fails any rule:

    - punctuation: it has no sentence terminator, too many ``#*$%&|<>`` symbols, or too many ``!`` and ``?``;
    - navigation: it is a delimited list of short items, or consists only of a phrase such as "Read more";
    - boilerplate: it is short and contains a phrase such as "privacy policy".

    ``n_<rule>_lines`` counts the lines that fail each rule, and ``removed_chars`` the word characters in all removed
    lines. ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank duplicates of
    an earlier line) and ``n_repeat_words`` (words covered by a repeated n-gram) are computed on the original text.
    ``base_failed`` is true if the document is too short or too repetitive. ``kept`` is true if it passes those checks
    and lost at most ``max_removed_percent`` of its word characters.

    Rows are processed independently, including duplicates and rows without an id. Null text is treated as empty: its
    counts are 0 and it is rejected. Text is never truncated, and empty input produces empty output. Existing columns
    with the same name as an output column are overwritten.
    """
    return annotate(
        docs, "text", _SCHEMA, lambda texts: _evaluate_quality(texts, rules)
    )


class _LineBatch:
    """The flattened lines of a batch of texts. Text ``i`` spans lines ``bounds[i]:bounds[i + 1]`` (at least one)."""

    def __init__(self, texts: pa.Array, words: WordBatch) -> None:
        lines = pc.split_pattern(texts.fill_null(""), "\n")
        self.strings = lines.flatten()
        self.bounds = sizes_to_offsets(pc.list_value_length(lines).to_numpy())
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self._words, self._starts = words, 1 + sizes_to_offsets(
            pc.binary_length(self.strings).to_numpy() + 1
        )
        first_words = np.searchsorted(words.starts, self._starts)
        self.n_words, self.n_symbols = np.diff(first_words), self.count(_SYMBOLS)
        self.n_chars = np.diff(
            sizes_to_offsets(words.ends - words.starts)[first_words]
        ) - self.count(_UTF8_CONTINUATION_BYTES)

    def count(self, byte_class: bytes) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(self._words.mask(byte_class)), self._starts)
        )

    def match(self, pattern: str) -> np.ndarray:
        return pc.match_substring_regex(
            self.strings, pattern, ignore_case=True
        ).to_numpy(zero_copy_only=False)

    def has_phrase(
        self, phrases: Sequence[str], prefix: str, suffix: str
    ) -> np.ndarray:
        alternatives = "|".join(rf"\Q{phrase}\E" for phrase in phrases)
        return self.match(f"{prefix}({alternatives}){suffix}") & bool(phrases)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.bounds[:-1], dtype=np.int64)


def _evaluate_quality(texts: pa.Array, rules: QualityRules) -> dict:
    words = WordBatch(texts)
    lines = _LineBatch(texts, words)
    violations = {
        name: failed & (lines.n_words > 0)
        for name, failed in _check_line_rules(lines, rules).items()
    }
    is_removed = np.logical_or.reduce(list(violations.values()))
    clean_lines = to_list_array(
        lines.strings.filter(~is_removed), sizes_to_offsets(lines.per_text(~is_removed))
    )

    word_chars = lines.per_text(lines.n_chars)
    removed_chars = lines.per_text(lines.n_chars * is_removed)
    n_repeat_words = _count_repeated_words(words, rules.repeat_window)
    base_failed = (words.counts < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * words.counts
    )
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": lines.per_text(lines.n_symbols),
        "n_dup_lines": _count_duplicate_lines(lines),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed
        & (100 * removed_chars <= rules.max_removed_percent * word_chars),
        **{
            f"n_{name}_lines": lines.per_text(failed)
            for name, failed in violations.items()
        },
        "removed_chars": removed_chars,
        "clean_text": pc.binary_join(clean_lines, pa.scalar("\n", lines.strings.type)),
    }


def _check_line_rules(lines: _LineBatch, rules: QualityRules) -> dict[str, np.ndarray]:
    too_many_symbols = lines.n_symbols > rules.max_symbol_share * lines.n_chars
    too_much_emphasis = (
        lines.count(_EMPHATIC_PUNCTUATION) > rules.max_outcries_per_word * lines.n_words
    )
    n_separators = pc.count_substring_regex(lines.strings, _MENU_SEPARATOR).to_numpy()
    is_menu = (n_separators >= 2) & (
        lines.n_words - n_separators
        <= rules.max_words_per_menu_item * (n_separators + 1)
    )
    is_short = lines.n_words <= rules.max_boilerplate_words
    return {
        "punctuation": ~lines.match(_SENTENCE_END)
        | too_many_symbols
        | too_much_emphasis,
        "navigation": is_menu
        | lines.has_phrase(rules.navigation_phrases, r"^[^\pL\pN]*", r"[^\pL\pN]*$"),
        "boilerplate": is_short
        & lines.has_phrase(rules.boilerplate_phrases, r"\b", r"\b"),
    }


def _count_duplicate_lines(lines: _LineBatch) -> np.ndarray:
    codes = lines.strings.dictionary_encode().indices.to_numpy()
    is_duplicate = lines.n_words > 0
    is_duplicate[np.unique(lines.owner * len(codes) + codes, return_index=True)[1]] = (
        False
    )
    return lines.per_text(is_duplicate)


def _count_repeated_words(words: WordBatch, ngram_size: int) -> np.ndarray:
    starts = np.flatnonzero(words.fits(ngram_size))
    keys = (
        words.grams(ngram_size)
        + mix64(np.arange(len(words.counts), dtype=np.uint64))[words.owner]
    )[starts]
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_covered = np.zeros(len(words.owner), np.bool_)
    for offset in range(ngram_size):
        is_covered[repeat_starts + offset] = True
    return np.bincount(words.owner[is_covered], minlength=len(words.counts))
