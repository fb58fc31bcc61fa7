"""Duplicate passage detection, tested against brute-force searches and synthetic duplicates."""

import random
from itertools import combinations, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cutsmith.llm import queries
from cutsmith.llm.chaining import chain_anchors, edit_distance
from cutsmith.llm.passages import PassageSettings, drop_repeated_passages, find_passages
from tests.llm.support import (
    documents,
    apply_random_edits,
    levenshtein,
    read_column_pairs,
    words,
)
from tests.support import collect_sorted_rows


def find_duplicate_windows(words_by_doc):
    """Yield (doc_id, start) for each 50-word window that also occurs in a document with a smaller id."""
    first_doc_by_hash = {}
    for doc_id in sorted(words_by_doc):
        for start in range(len(words_by_doc[doc_id]) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words_by_doc[doc_id][start : start + 50])), doc_id
                )
                != doc_id
            ):
                yield doc_id, start


def test_detects_all_exact_duplicates_without_false_positives(spark, data_dir):
    words_by_doc = {
        doc_id: (text or "").encode().lower().split()
        for doc_id, text in read_column_pairs(data_dir)
    }
    covered = {doc_id: set() for doc_id in words_by_doc}
    for passage in find_passages(queries.read_table(spark, data_dir)).collect():
        passage_words = words_by_doc[passage.doc_id][passage.start : passage.end]
        source_words = words_by_doc[passage.source_id][
            passage.source_start : passage.source_end
        ]
        assert (passage.source_id, passage.source_start) <= (
            passage.doc_id,
            passage.start - 50,
        )
        assert len(passage_words) >= max(50, 5 * passage.edits)
        assert edit_distance(passage_words, source_words, passage.edits) is not None
        covered[passage.doc_id].update(range(passage.start, passage.end))
    windows = list(find_duplicate_windows(words_by_doc))
    assert windows and all(
        not covered[doc_id].isdisjoint(range(start, start + 50))
        for doc_id, start in windows
    )

    for doc_id, text, n_removed, _ in queries.deduplicated_passages(
        spark, data_dir
    ).collect():
        assert n_removed == len(covered[doc_id])
        remaining = [
            word
            for pos, word in enumerate(words_by_doc[doc_id])
            if pos not in covered[doc_id]
        ]
        assert (text or "").encode().lower().split() == remaining


def test_detects_full_near_duplicate_span_and_ignores_short_matches(spark):
    passage, copy = words(200, 1), words(200, 1)
    copy[180:181], copy[120:120], copy[60:63], copy[10] = (
        [],
        ["new", "words"],
        ["other"],
        "changed",
    )
    texts = [
        words(30, 2) + passage,
        words(40, 3) + copy + words(20, 4),
        passage[:49] + words(60, 5),
        passage[150:],
    ]
    actual = collect_sorted_rows(find_passages(documents(spark, *map(" ".join, texts))))
    assert actual == [
        (1, 0, 40, 40 + len(copy), 30, 230, 7),
        (3, 0, 0, 50, 180, 230, 0),
    ]


def test_detects_duplicate_when_all_seeds_occur_in_earlier_fragments(spark):
    passage = words(60, 1)
    texts = [
        passage[:40],
        passage[20:],
        words(9, 2) + passage,
        words(5, 3) + passage + words(5, 4),
    ]
    assert collect_sorted_rows(
        find_passages(documents(spark, *map(" ".join, texts)))
    ) == [(3, 2, 5, 65, 9, 69, 0)]


def test_detects_near_duplicates_with_evenly_spaced_edits(spark):
    cases = [(length, step) for length in (54, 60, 80, 100) for step in (5, 7, 10, 20)]
    originals = [words(length, i) for i, (length, _) in enumerate(cases)]
    copies, expected = [], []
    for i, (length, step) in enumerate(cases):
        edit_positions = range(4, length - 4, step)
        copies.append(
            [
                "changed" if pos in edit_positions else word
                for pos, word in enumerate(originals[i])
            ]
        )
        expected.append((len(cases) + i, i, 0, length, 0, length, len(edit_positions)))
    assert (
        collect_sorted_rows(
            find_passages(documents(spark, *map(" ".join, originals + copies)))
        )
        == expected
    )


def test_detects_near_duplicate_when_all_seeds_occur_in_earlier_fragments(
    spark, large_corpus_plans
):
    a, b = words(60, 1), words(60, 2)
    texts = [a[:40], a[20:], a, [*a[:30], "changed", *a[31:]]]
    # Documents 6 and 7 match both ends of the second passage at the right offsets, but differ too much in between.
    texts += [
        b[:40],
        b[20:],
        *(b[:20] + words(20, seed) + b[40:] for seed in (3, 4)),
        b,
        [*b[:30], "changed", *b[31:]],
    ]
    actual = collect_sorted_rows(find_passages(documents(spark, *map(" ".join, texts))))
    assert actual == [(3, 2, 0, 60, 0, 60, 1), (9, 8, 0, 60, 0, 60, 1)]


def has_shared_passage(a, b):
    """Return whether 50+ words of ``a`` align with a span of ``b``, with matching endpoints and at most 20% edits."""
    for x, y in (
        (x, y) for x in range(len(a) - 49) for y in range(len(b)) if a[x] == b[y]
    ):
        suffix = np.array(b[y:])
        offsets = np.arange(len(b) - y + 1)
        dp_row = offsets
        for length, word in enumerate(a[x:], 1):
            if length >= 50 and (5 * dp_row[:-1][suffix == word] <= length).any():
                return True
            dp_row = np.append(
                length, np.minimum(dp_row[1:] + 1, dp_row[:-1] + (suffix != word))
            )
            dp_row = np.minimum.accumulate(dp_row - offsets) + offsets
    return False


def test_near_duplicate_precision_and_recall_against_brute_force_alignment(spark):
    cases = [
        (length, length * percent // 100)
        for length in (50, 55, 60, 100)
        for percent in (4, 10, 20, 25)
    ] * 15
    originals = [words(length, i) for i, (length, _) in enumerate(cases)]
    copies = [
        apply_random_edits(original, n_edits, i)
        for i, (original, (_, n_edits)) in enumerate(zip(originals, cases))
    ]
    texts = [
        words(12, f"before {i}") + body + words(12, f"after {i}")
        for i, body in enumerate(originals + copies)
    ]
    actual = {
        source_id
        for (source_id,) in collect_sorted_rows(
            find_passages(documents(spark, *map(" ".join, texts))), "source_id"
        )
    }
    expected = {
        i
        for i in range(len(cases))
        if has_shared_passage(texts[len(cases) + i], texts[i])
    }
    assert actual <= expected and len(actual) >= 0.97 * len(expected) > 150


def test_deduplication_within_document_keeps_first_occurrence(spark):
    passage, filler = words(200, 1), words(30, 2)
    docs_df = documents(
        spark, " ".join(passage + filler + passage[:90] + ["changed"] + passage[91:])
    )
    deduplicated_df = drop_repeated_passages(docs_df, PassageSettings(n_passes=1))
    assert collect_sorted_rows(deduplicated_df) == [
        (0, " ".join(passage + filler), 200, [0])
    ]


def test_handles_edge_case_rows(spark):
    long_text = " ".join(words(100_000, 1))
    repetitive_text = "ha " * 5_000
    rows = [
        (1, None),
        (2, ""),
        (None, long_text),
        (3, long_text),
        (3, long_text),
        (4, f"before\n{long_text}\nafter "),
        (5, repetitive_text),
    ]
    assert collect_sorted_rows(
        drop_repeated_passages(documents(spark, *rows, (6, repetitive_text)))
    ) == [
        (1, None, 0, []),
        (2, "", 0, []),
        (3, long_text, 0, []),
        (4, "before\nafter ", 100_000, [3]),
        (5, "ha " * 51, 4_949, [5]),
        (6, " ", 5_000, [5]),
    ]
    assert drop_repeated_passages(documents(spark)).collect() == []


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=12),
    st.lists(st.integers(0, 2), max_size=12),
    st.integers(0, 8),
)
def test_wavefront_edit_distance_matches_levenshtein(a, b, limit):
    assert edit_distance(a, b, limit) == (
        levenshtein(a, b) if levenshtein(a, b) <= limit else None
    )


def test_first_chain_is_highest_scoring_increasing_subsequence():
    def score(chain):
        return 20 * len(chain) - (sum(chain[-1]) - sum(chain[0]))

    rng = random.Random(2)
    for _ in range(100):
        anchors = [(x, rng.randrange(40)) for x in sorted(rng.sample(range(40), 9))]
        subsets = (
            subset for size in range(1, 10) for subset in combinations(anchors, size)
        )
        best_score = max(
            score(subset)
            for subset in subsets
            if all(a[1] < b[1] for a, b in pairwise(subset))
        )
        chains = list(chain_anchors(anchors, max_gap=10))
        assert (
            score(chains[0]) == best_score
            and sorted(anchor for chain in chains for anchor in chain) == anchors
        )
