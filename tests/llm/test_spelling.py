"""Tests for grouping spelling variants. All test vocabularies are synthetic."""

import random
from collections import Counter

from cutsmith.llm.scratch import Scratch
from cutsmith.llm.spelling import (
    SpellingSettings,
    generate_candidate_pairs,
    group_variants,
    word_occurrences,
)
from cutsmith.runtime import literal_table
from tests.llm.plain_spelling import reference_variants
from tests.llm.support import documents
from tests.support import collect_sorted_rows


def make_words_df(spark, counts):
    return literal_table(
        spark, ((word,) for word in Counter(counts).elements()), "word string"
    )


def test_dense_vocabulary_matches_brute_force_reference(spark, large_corpus_plans):
    rng = random.Random(1)
    words = ("".join(rng.choices("abé𝒳", k=rng.randint(1, 9))) for _ in range(4000))
    counts = {word: rng.choice([1, 1, 2, 4, 9]) for word in words}
    variants_df = group_variants(
        make_words_df(spark, counts),
        SpellingSettings(min_length=1, min_count=1, dominance=2),
    )
    assert collect_sorted_rows(variants_df) == reference_variants(counts, 1, 1, 2)


def test_resolves_canonical_forms_ties_and_roots(spark):
    counts = {
        "colourful": 200,
        "colorful": 20,
        "colorfull": 2,
        "wanderÿr": 20,
        "wanderer": 20,
        "wanderr": 2,
    }
    variants_df = group_variants(
        make_words_df(
            spark, counts | {"wanderers": 3, "wanderor": 1, "wander": 99, None: 5}
        )
    )
    assert collect_sorted_rows(variants_df) == [
        ("colorful", "colourful", "colourful", 20, 2, 200),
        ("colorfull", "colorful", "colourful", 2, 1, 20),
        ("colourful", None, "colourful", 200, 1, None),
        ("wanderer", None, "wanderer", 20, 3, None),
        ("wanderers", None, "wanderers", 3, 1, None),
        ("wanderr", "wanderer", "wanderer", 2, 2, 20),
        ("wanderÿr", None, "wanderÿr", 20, 2, None),
    ]


def test_shared_prefix_does_not_produce_quadratic_candidate_pairs(spark):
    words_df = spark.range(6000).selectExpr(
        "'internationalised' || left(md5(string(id)), 6) AS word"
    )
    with Scratch(spark) as scratch:
        assert (
            sum(
                pairs_df.count()
                for pairs_df in generate_candidate_pairs(words_df, scratch)
            )
            < 20 * 6000
        )


def test_handles_edge_case_rows(spark):
    long_word = "abcdefgh" * 20_000
    duplicate_row = (1, "ÉCOLIERS-Écoliers 7écoliers short")
    docs_df = documents(
        spark,
        duplicate_row,
        duplicate_row,
        (2, None),
        (3, ""),
        (None, f"{long_word} {long_word}x " * 2),
    )
    assert collect_sorted_rows(
        group_variants(word_occurrences(docs_df).selectExpr("*", "0 AS n", "1 AS form"))
    ) == [
        (long_word, None, long_word, 2, 1, None),
        (long_word + "x", None, long_word + "x", 2, 1, None),
        ("Écoliers", None, "Écoliers", 4, 1, None),
        ("écoliers", None, "écoliers", 2, 1, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_variants(word_occurrences(documents(spark))).count() == 0
