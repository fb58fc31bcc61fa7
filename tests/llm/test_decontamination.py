"""Tests for winnowing-based benchmark overlap detection against a brute-force sliding-window search."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from cutsmith.llm import decontamination, queries
from cutsmith.llm.decontamination import drop_contaminated, find_contamination
from cutsmith.runtime import literal_table
from tests.llm.support import documents, make_prose, read_column_pairs
from tests.support import collect_sorted_rows


def split(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows, items):
    windows = defaultdict(set)
    for item_id, words in (
        (item_id, split(text)) for item_id, text in items if split(text)
    ):
        for i in range(max(len(words) - 12, 1)):
            windows[words[i : i + 13]].add(item_id)
    sizes = set(map(len, windows))
    for doc_id, words in ((doc_id, split(text)) for doc_id, text in rows):
        matches = [
            (i, n)
            for n in sizes
            for i in range(len(words) - n + 1)
            if words[i : i + n] in windows
        ]
        n_hit = len({i + offset for i, n in matches for offset in range(n)})
        matched_item_ids = sorted(
            {item_id for i, n in matches for item_id in windows[words[i : i + n]]}
        )
        yield doc_id, len(words), n_hit, matched_item_ids, 0 < n_hit and len(
            words
        ) <= 20 * n_hit


def digest(item_ids):
    return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()


def benchmark(spark, *items):
    return literal_table(spark, items, "item_id long, text string")


def test_query_matches_brute_force(spark, data_dir):
    expected = [
        (doc_id, n_words, n_hit, len(item_ids), digest(item_ids), contaminated)
        for doc_id, n_words, n_hit, item_ids, contaminated in brute_force_contamination(
            sorted(read_column_pairs(data_dir)),
            read_column_pairs(data_dir, "benchmark"),
        )
    ]
    assert (
        any(row[-1] for row in expected)
        and collect_sorted_rows(queries.benchmark_overlap(spark, data_dir)) == expected
    )


@pytest.mark.parametrize("gram", [2, 8, 13])
def test_repetitive_text_and_short_items(spark, gram):
    rng = random.Random(gram)
    items = [
        (i, " ".join(rng.choices("ab", [4, 1], k=rng.choice([9, 12, 13, 14, 30]))))
        for i in range(25)
    ]
    rows = [
        (i, ", ".join(rng.choices("ABé", [8, 2, 1], k=rng.randrange(90))))
        for i in range(150)
    ]
    result = find_contamination(
        documents(spark, *rows), benchmark(spark, *items, (99, "é É")), gram=gram
    )
    assert collect_sorted_rows(
        result, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == list(brute_force_contamination(rows, items))


def test_shared_prompt_does_not_cause_join_explosion(
    spark, monkeypatch, large_corpus_plans
):
    prompt = make_prose(20, "prompt")
    join = decontamination.join_counted
    join_row_counts = []
    monkeypatch.setattr(
        decontamination,
        "join_counted",
        lambda *args: join_row_counts.append(join(*args).count()) or join(*args),
    )
    rows, items = (
        [(i, f"{prompt} {make_prose(9, f'{side} {i}')}") for i in range(300)]
        for side in "ab"
    )
    result = find_contamination(documents(spark, *rows), benchmark(spark, *items))
    assert collect_sorted_rows(
        result, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == list(brute_force_contamination(rows, items))
    assert join_row_counts[0] <= 8 * 6 * len(rows)


def test_edge_case_rows(spark):
    item = make_prose(13, 1)
    items = benchmark(
        spark, (1, item), (1, item), (2, None), (3, "?!"), (None, "lonely")
    )
    rows = [
        (1, None),
        (2, ""),
        (None, "Lonely"),
        (3, f"{make_prose(150_000, 2)} {item}"),
        (5, f"{make_prose(248, 3)} {item}"),
    ]
    docs = documents(
        spark, *rows, *[(4, f"{make_prose(247, 3)} {item}")] * 2, (4, "clean")
    )
    assert collect_sorted_rows(
        find_contamination(docs, items), "doc_id", "contaminated", "item_ids", "spans"
    ) == [
        (1, False, [], []),
        (2, False, [], []),
        (3, False, [1], [(150_000, 150_013)]),
        (4, False, [], []),
        *[(4, True, [1], [(247, 260)])] * 2,
        (5, False, [1], [(248, 261)]),
        (None, True, [], [(0, 1)]),
    ]
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns and collect_sorted_rows(
        clean_docs, "doc_id"
    ) == [(doc_id,) for doc_id in range(1, 6)]
    assert collect_sorted_rows(
        find_contamination(documents(spark, item), benchmark(spark)), "n_hit"
    ) == [(0,)]
    assert find_contamination(documents(spark), items).collect() == []
