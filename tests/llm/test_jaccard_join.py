"""Tests for the Jaccard similarity join and connected components against brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import chain, combinations

import numpy as np
import pytest

from cutsmith.llm import jaccard_join, queries
from cutsmith.llm.components import connected_components
from cutsmith.llm.jaccard_join import (
    JoinSettings,
    choose_min_prefix_matches,
    drop_near_duplicates,
    find_similarity_groups,
)
from cutsmith.llm.scratch import Scratch
from cutsmith.runtime import literal_table
from tests.llm.support import (
    documents,
    apply_random_edits,
    make_prose,
    reference_connected_components,
    read_column_pairs,
    words,
)
from tests.support import collect_sorted_rows


def brute_force_jaccard_clusters(rows, size=5, percent=80):
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(tokens[i : i + size]) for i in range(max(len(tokens) - size + 1, 1))
        } - {()}
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and 100 * overlap >= percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    roots = reference_connected_components(shingles, edges)
    degrees = Counter(chain(*edges))
    return sorted(
        (doc_id, len(shingles[doc_id]), roots[doc_id], degrees[doc_id])
        for doc_id in shingles
    )


def test_query_matches_brute_force(spark, data_dir):
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, data_dir)
    ) == brute_force_jaccard_clusters(read_column_pairs(data_dir))


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (1, 50)])
def test_near_threshold_clusters_spanning_many_cells(spark, size, percent):
    rng = random.Random(size)
    bases = [words(length, length) for length in (6, 14, 60, 200)]
    texts = [
        apply_random_edits(base, rng.randrange(1 + len(base) // 30 + 2), seed)
        for seed in range(70)
        for base in bases
    ]
    texts += [bases[3][start : start + 40] for start in range(0, 160, 3)]
    texts += [rng.choices("abc", k=rng.randrange(12)) for _ in range(80)]
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), map(" ".join, texts)))
    docs = documents(spark, *rows)
    settings = JoinSettings(size, percent, cell_shingles=2_000)
    expected = brute_force_jaccard_clusters(rows, size, percent)
    assert (
        collect_sorted_rows(find_similarity_groups(docs, settings, count_links=True))
        == expected
    )
    assert collect_sorted_rows(find_similarity_groups(docs, settings)) == [
        row[:3] for row in expected
    ]


def test_large_near_duplicate_cluster_needs_no_more_tiles_than_cells(
    spark, monkeypatch
):
    base = words(100, 1)
    compare = jaccard_join._compare
    tile_counts = []
    monkeypatch.setattr(
        jaccard_join,
        "_compare",
        lambda *args: tile_counts.append(args[0].count()) or compare(*args),
    )
    near_duplicates = documents(
        spark, *(" ".join([*base, str(i)]) for i in range(2_000))
    )
    result = find_similarity_groups(near_duplicates, JoinSettings(cell_shingles=5_000))
    assert (
        collect_sorted_rows(result.groupBy("component_id").count()) == [(0, 2_000)]
        and sum(tile_counts) <= 100
    )


def test_edge_case_rows(spark):
    long_doc = words(120_000, 1)
    nine_words = words(9, 2)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Ab É"),
        (5, "aB\tÉ"),
        (6, "ab é"),
        (7, " ".join(long_doc)),
    ]
    rows += [
        (8, " ".join(apply_random_edits(long_doc, 500, 1))),
        (9, " ".join(nine_words)),
        (10, " ".join(nine_words[:8])),
    ]
    extra_rows = [(None, "Ab É"), (4, "Ab É"), (4, "AA lesser text")]
    assert collect_sorted_rows(
        find_similarity_groups(documents(spark, *rows, *extra_rows), count_links=True)
    ) == brute_force_jaccard_clusters(rows)
    assert [root for _, _, root, _ in brute_force_jaccard_clusters(rows)] == [
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        7,
        9,
        9,
    ]
    assert find_similarity_groups(documents(spark)).collect() == []


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    docs = documents(
        spark,
        (5, make_prose(30, 1)),
        (2, make_prose(30, 1)),
        (3, make_prose(30, 2)),
        (None, make_prose(30, 1)),
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and collect_sorted_rows(
        deduplicated, "doc_id"
    ) == [(2,), (3,), (None,)]


def test_prefix_extends_while_cheap_and_stops_before_frequent_shingles():
    assert (
        choose_min_prefix_matches(np.zeros(1000), 80)
        > choose_min_prefix_matches(np.zeros(100), 80)
        > 1
    )
    assert choose_min_prefix_matches(np.r_[np.zeros(203), np.full(797, 1e6)], 80) == 3


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = (
        [(node, node + 1) for node in range(70)]
        + [(999, node) for node in range(100, 400)]
        + [(7, 7), (1, 0)]
    )
    edges += [(rng.randrange(500, 800), rng.randrange(500, 800)) for _ in range(200)]
    with Scratch(spark) as scratch:
        actual = collect_sorted_rows(
            connected_components(literal_table(spark, edges, "x long, y long"), scratch)
        )
    assert actual == sorted(
        pair
        for pair in reference_connected_components(chain(*edges), edges).items()
        if pair[0] != pair[1]
    )
