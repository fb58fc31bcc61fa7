"""Sequence packing: each chunk is placed once, without gaps, and sequence counts meet bounds and known optima."""

import math
from collections import Counter
from itertools import combinations_with_replacement, groupby

import numpy as np
import pytest

from cutsmith.llm import queries
from cutsmith.llm.packing import assemble_sequences, tokenize_and_split, pack_sequences
from cutsmith.llm.packing_plan import solve_knapsack, plan_sequences
from cutsmith.llm.tokens import Encoder, vocabulary_file
from tests.llm.support import documents, make_prose, read_column_pairs
from tests.llm.test_tokens import WORD_BPE, checksum, reference_token_ids
from tests.support import collect_sorted_rows


def sequence_sizes(packed_df):
    """Return the token count of each sequence, asserting that its chunks are contiguous from offset 0."""
    sizes = []
    for _, chunks in groupby(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"),
        lambda row: row[0],
    ):
        sizes.append(0)
        for _, offset, length in chunks:
            assert offset == sizes[-1]
            sizes[-1] += length
    return sizes


def test_packing_query_matches_reference_ids_and_is_near_optimal(spark, data_dir):
    doc_ids, texts = zip(*sorted(read_column_pairs(data_dir)))
    expected = [
        (
            doc_id,
            start // 2048,
            start,
            len(ids[start : start + 2048]),
            checksum(ids[start : start + 2048]),
        )
        for doc_id, ids in zip(doc_ids, reference_token_ids(WORD_BPE, texts))
        for start in range(0, len(ids), 2048)
    ]
    packed_df = queries.packed_pieces(spark, data_dir)
    assert collect_sorted_rows(packed_df.drop("sequence_id", "offset")) == expected
    sizes = sequence_sizes(packed_df)
    assert max(sizes) <= 2048 and len(sizes) <= math.ceil(sum(sizes) / 2048) + 1


def test_knapsack_matches_brute_force_optimum():
    rng = np.random.default_rng(0)
    feasible = [
        sizes
        for n in range(10)
        for sizes in combinations_with_replacement(range(1, 10), n)
        if sum(sizes) <= 9
    ]
    for _ in range(200):
        prices = np.arange(10) * rng.uniform(0.7, 1, 10) * (rng.random(10) < 0.6)
        solution = solve_knapsack(prices)
        best_value = max(prices[list(sizes)].sum() for sizes in feasible)
        assert sum(solution) <= 9 and prices[list(solution)].sum() == pytest.approx(
            best_value
        )


def test_plan_beats_best_fit_decreasing_on_its_worst_case():
    # 6,000 of (51, 26, 23) and 3,000 of (27, 27, 23, 23) pack exactly; best-fit decreasing needs 11,000 sequences.
    counts = np.bincount([51, 27, 26, 23], [6_000, 6_000, 6_000, 12_000], 101).astype(
        int
    )
    assert plan_sequences(counts).total() <= 9_100


def optimal_sequence_count(lengths, capacity, loads=()):
    """Return the minimum number of sequences by brute-force search over all chunk assignments."""
    if not lengths:
        return len(loads)
    options = {
        (*loads[:i], load + lengths[0], *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    }
    return min(
        optimal_sequence_count(lengths[1:], capacity, option)
        for option in options
        if max(option) <= capacity
    )


@pytest.mark.parametrize("n_classes", [128, None])
def test_small_plans_match_brute_force_optimum(n_classes):
    rng = np.random.default_rng(1)
    for lengths in rng.integers(20, 110, (12, 8)).tolist():
        assert plan_sequences(
            np.bincount(lengths, minlength=161), n_classes
        ).total() == optimal_sequence_count(lengths, 160)


@pytest.mark.parametrize("capacity", [1, 7, 300])
def test_plan_assigns_each_chunk_exactly_once(capacity):
    counts = np.random.default_rng(capacity).choice(
        [0, 1, 5, 10**9], capacity + 1
    ) * (np.arange(capacity + 1) > 0)
    assigned_counts = Counter()
    for lengths, n_sequences in plan_sequences(counts).items():
        assert sum(lengths) <= capacity
        for length in lengths:
            assigned_counts[length] += n_sequences
    assert [
        assigned_counts[length] for length in range(capacity + 1)
    ] == counts.tolist()


def test_packing_handles_skew_duplicate_rows_and_invalid_lengths(spark):
    length_expr = "CASE WHEN id < 6000 THEN 3 WHEN id < 8000 THEN 1 ELSE array(NULL, 0, 11)[id - 8000] END AS length"
    chunks_df = spark.range(8003).selectExpr(
        length_expr, "'own' AS rank", "'old' AS offset", "'own' AS row"
    )
    packed_df = pack_sequences(chunks_df, capacity=10)
    assert packed_df.columns == ["length", "rank", "row", "sequence_id", "offset"]
    assert sequence_sizes(packed_df.filter("sequence_id IS NOT NULL")) == [10] * 2000
    assert collect_sorted_rows(
        packed_df.filter("sequence_id IS NULL"), "length", "offset"
    ) == [(0, None), (11, None), (None, None)]


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "nameless"),
        (3, make_prose(20_000, 1)),
        (4, "twice"),
    ]
    encoder = Encoder(spark, vocabulary_file(WORD_BPE))
    packed_df = pack_sequences(
        tokenize_and_split(documents(spark, *rows, rows[-1]), encoder, 64), 64
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    restored = {doc_id: [] for doc_id, _ in rows}
    for doc_id, _, sequence_id, offset, length in collect_sorted_rows(
        packed_df, "doc_id", "start", "sequence_id", "offset", "length"
    ):
        restored[doc_id] += sequences[sequence_id][offset : offset + length].tolist()
    *unique_doc_tokens, duplicate_doc_tokens = reference_token_ids(
        WORD_BPE, dict(rows).values()
    )
    assert list(restored.values()) == [*unique_doc_tokens, 2 * duplicate_doc_tokens]
    assert pack_sequences(tokenize_and_split(documents(spark), encoder)).collect() == []
