"""Tests for quotient filters and exact deduplication."""

import hashlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cutsmith.llm import queries, queries_sql
from cutsmith.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_duplicate_fingerprints,
)
from cutsmith.llm.quotient_filter import QuotientFilter
from tests.llm.support import documents
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def build_quotient_filter(counts, bits):
    sorted_keys = sorted(counts)
    return QuotientFilter.build(
        np.array(sorted_keys, np.uint64),
        np.array([counts[key] for key in sorted_keys], np.int64),
        bits,
    )


@settings(deadline=None, max_examples=200)
@given(st.sampled_from([2, 5, 9, 33, 64]), st.data())
def test_filters_of_any_size_merge_losslessly(bits, data):
    fingerprints = st.integers(0, 2**bits - 1)
    parts = data.draw(
        st.lists(
            st.dictionaries(fingerprints, st.integers(1, 3) | st.integers(1, 2**40)),
            min_size=1,
        )
    )
    merged = QuotientFilter.merge(
        [
            QuotientFilter.from_bytes(build_quotient_filter(part, bits).to_bytes())
            for part in parts
        ]
    )
    expected = sum(map(Counter, parts), Counter())
    assert list(zip(*(column.tolist() for column in merged.entries()))) == sorted(
        expected.items()
    )
    assert all(
        merged.count(fingerprint) == expected[fingerprint]
        for fingerprint in [*expected, data.draw(fingerprints)]
    )


def test_returns_only_duplicate_fingerprints(spark):
    fingerprints = spark.range(9000, numPartitions=5).selectExpr(
        "if(id % 3 = 0, -1L, id % 8000) AS fingerprint"
    )
    expected = Counter(fingerprint for (fingerprint,) in fingerprints.collect())
    assert collect_sorted_rows(
        find_duplicate_fingerprints(fingerprints, 64, 9000)
    ) == sorted(row for row in expected.items() if row[1] > 1)


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.exact_duplicates(spark, data_dir),
        run_sql(queries_sql.EXACT_DUPLICATES, data_dir),
    )


def test_fingerprint_collisions_above_broadcast_threshold_do_not_affect_result(
    spark, plain_dir, monkeypatch
):
    monkeypatch.setattr("cutsmith.operators.joins.BROADCAST_KEYS", 100)
    result = find_exact_duplicates(
        queries.read_table(spark, plain_dir), fingerprint_bits=7
    )
    assert_same_rows(result, run_sql(queries_sql.EXACT_DUPLICATES, plain_dir))


def test_edge_case_rows(spark):
    long_text = "é word " * 300_000
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (4, "a b"),
        (None, "a\tb"),
        (5, "A b"),
        (6, "a b"),
    ]
    docs = documents(spark, *rows, (7, long_text), (8, long_text + "\v"))
    result = find_exact_duplicates(docs)
    assert collect_sorted_rows(result.drop("text_sha256")) == [
        *((1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True)),
        *((4, 4, 3, False), (4, 4, 3, True), (5, 5, 1, True), (6, 6, 1, True)),
        *((7, 8, 2, False), (8, 8, 2, True), (None, 4, 3, False)),
    ]
    assert collect_sorted_rows(result.filter("doc_id = 1"), "text_sha256") == [
        (hashlib.sha256(b"").hexdigest(),)
    ]
    deduplicated = drop_exact_duplicates(
        docs.selectExpr("*", "1 AS own", "2 AS kept", "3 AS fingerprint")
    )
    assert deduplicated.columns == [*docs.columns, "own", "kept", "fingerprint"]
    assert collect_sorted_rows(deduplicated, "doc_id", "kept") == [
        (doc_id, 2) for doc_id in (3, 4, 5, 6, 8)
    ]


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark)).count() == 0
