"""Tests for fuzzy line deduplication against a pure-Python reference."""

import random
from collections import Counter, defaultdict
from itertools import chain, combinations

import regex

from cutsmith.llm import queries
from cutsmith.llm.line_dedup import (
    LineDedupSettings,
    _is_similar,
    _normalise_lines,
    _extract_line_occurrences,
    drop_repeated_lines,
)
from cutsmith.llm.simhash import simhash_blocks
from cutsmith.operators.joins import _apply_bloom_filter, bloom_filter_join
from cutsmith.runtime import literal_table
from tests.llm.support import (
    documents,
    apply_random_edits,
    levenshtein,
    make_prose,
    reference_connected_components,
    read_column_pairs,
    make_simhash_collision_pairs,
    words,
)
from tests.support import collect_sorted_rows


def normalised(line):
    return (
        tuple(regex.sub(r"\p{P}", "", line.lower()).split())
        if any(map(str.isalnum, line))
        else ()
    )


def is_near_duplicate(a, b):
    max_edits = max(len(a), len(b)) // 5
    return len(set(a) - set(b)) <= max_edits and levenshtein(a, b) <= max_edits


def test_query_removes_all_exact_duplicates_without_false_positives(spark, data_dir):
    before = [
        line
        for _, text in sorted(read_column_pairs(data_dir))
        for line in (text or "").split("\n")
        if normalised(line)
    ]
    result = collect_sorted_rows(queries.deduplicated_lines(spark, data_dir))
    after = [
        line
        for _, text, _ in result
        for line in (text or "").split("\n")
        if normalised(line)
    ]
    first_occurrences = {}
    retained_keys = set(map(normalised, after))
    for line in before:
        first_occurrences.setdefault(normalised(line), line)
    assert after == [
        line for key, line in first_occurrences.items() if key in retained_keys
    ]
    assert sum(n_removed for *_, n_removed in result) == len(before) - len(after)
    variants = set(first_occurrences) - retained_keys
    lines_by_word = defaultdict(list)
    for line in first_occurrences:
        for word in set(line):
            lines_by_word[word].append(line)
    assert variants
    for line in variants:
        candidates = chain(
            *sorted((lines_by_word[word] for word in set(line)), key=len)
        )
        assert any(
            other != line and is_near_duplicate(line, other) for other in candidates
        )


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("cutsmith.llm.line_dedup._SLICE_LINES", 10)
    lines = [apply_random_edits(words(20, i % 4), i % 7, i) for i in range(120)]
    lines += [words(60, "drift")[start : start + 20] for start in range(0, 40, 2)]
    edges = [
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if is_near_duplicate(lines[a], lines[b])
    ]
    settings = LineDedupSettings(exhaustive=True)
    deduplicated = drop_repeated_lines(
        documents(spark, *map(" ".join, lines)), settings
    )
    retained_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(
            deduplicated.filter("text != ''"), "doc_id"
        )
    ]
    assert retained_ids == sorted(
        set(reference_connected_components(range(len(lines)), edges).values())
    )


def test_default_simhash_blocks_detect_single_word_edits(spark):
    originals = [words(100, i) for i in range(200)]
    texts = [
        " ".join(line)
        for line in originals
        + [apply_random_edits(line, 1, i) for i, line in enumerate(originals)]
    ]
    removed_counts = [
        n
        for _, n in collect_sorted_rows(
            drop_repeated_lines(documents(spark, *texts)), "doc_id", "n_removed_lines"
        )
    ]
    assert sum(removed_counts[:200]) == 0 and sum(removed_counts[200:]) == 200


def test_recall_for_typical_line_lengths(spark):
    min_recall = {
        (6, 1): 1,
        (10, 1): 1,
        (15, 1): 1,
        (20, 1): 1,
        (50, 1): 1,
        (20, 2): 0.99,
        (100, 2): 0.99,
    }
    cases = [(length, n_edits) for length, n_edits in min_recall for _ in range(200)]
    originals = [words(length, i) for i, (length, _) in enumerate(cases)]
    variants = [
        apply_random_edits(line, n_edits, i)
        for i, (line, (_, n_edits)) in enumerate(zip(originals, cases))
    ]
    result = drop_repeated_lines(documents(spark, *map(" ".join, originals + variants)))
    removed_counts = dict(collect_sorted_rows(result, "doc_id", "n_removed_lines"))
    assert not any(removed_counts[doc_id] for doc_id in range(len(cases)))
    detected = Counter(
        case for doc_id, case in enumerate(cases, len(cases)) if removed_counts[doc_id]
    )
    assert all(
        detected[case] >= recall * 200 for case, recall in min_recall.items()
    ), detected


def test_truncated_hash_collisions_do_not_merge_distinct_words(spark):
    # The synthetic words "heen" and "erlywh" have hashes that collide in the lowest 20 bits.
    texts = [
        "heen",
        "erlywh",
        "a b c d e f g heen heen",
        "a b c d e f g erlywh erlywh",
        "\n".join(words(10_000, 1)),
    ]
    assert (
        collect_sorted_rows(
            drop_repeated_lines(documents(spark, *texts)), "n_removed_lines"
        )
        == [(0,)] * 5
    )


def test_exhaustive_search_finds_all_lines_within_edit_threshold(spark):
    cases = [
        (length, length * percent // 100)
        for length in (20, 50, 100)
        for percent in (5, 10, 15, 20)
    ] * 50
    originals = [words(length, i) for i, (length, _) in enumerate(cases)]
    variants = [
        apply_random_edits(line, n_edits, i)
        for i, (line, (_, n_edits)) in enumerate(zip(originals, cases))
    ]
    docs = documents(
        spark, *("\n".join(map(" ".join, lines)) for lines in (originals, variants))
    )
    result = drop_repeated_lines(docs, LineDedupSettings(exhaustive=True))
    assert collect_sorted_rows(result, "doc_id", "n_removed_lines") == [
        (0, 0),
        (1, len(cases)),
    ]
    (_, n_originals_removed), (_, n_variants_removed) = collect_sorted_rows(
        drop_repeated_lines(docs), "doc_id", "n_removed_lines"
    )
    assert n_originals_removed == 0 and n_variants_removed >= 0.95 * len(cases)


def test_short_line_clusters_match_brute_force(spark):
    originals = [words(5 + i % 6, i) for i in range(120)]
    rng = random.Random(1)
    lines = originals + [
        apply_random_edits(line, 1, i) for i, line in enumerate(originals)
    ]
    lines += [rng.choices("abcd", k=rng.randint(1, 16)) for _ in range(400)]
    edges = [
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if is_near_duplicate(lines[a], lines[b])
    ]
    deduplicated = drop_repeated_lines(
        documents(spark, *map(" ".join, lines)), LineDedupSettings(exhaustive=True)
    )
    retained_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(
            deduplicated.filter("text != ''"), "doc_id"
        )
    ]
    assert retained_ids == sorted(
        set(reference_connected_components(range(len(lines)), edges).values())
    )


def test_simhash_block_is_bitwise_majority_of_its_features(spark):
    df = spark.range(12).selectExpr(
        "sort_array(transform(sequence(0, id), no -> xxhash64(id, no))) AS features"
    )
    for features, blocks in df.selectExpr(
        "features", simhash_blocks("features", 12)
    ).collect():
        windows = [(features * 3)[i : i + 3] for i in range(len(features))]
        expected = [
            sum((sum(h >> bit & 1 for h in window) > 1) << bit for bit in range(64))
            for window in windows
        ]
        assert sorted(block % 2**64 for block in blocks) == sorted(expected)


def test_line_hashing_avoids_array_copies(spark, capsys):
    short_line = words(5, 1)
    lines = [
        short_line,
        *(short_line[:pos] + short_line[pos + 1 :] for pos in range(5)),
    ]
    hashed = _extract_line_occurrences(
        documents(spark, *map(" ".join, lines)), LineDedupSettings()
    )
    original, *deletion_variants = hashed.orderBy("place").collect()
    assert original.buckets == [row.line for row in deletion_variants]
    hashed.explain()
    plan = capsys.readouterr().out
    assert "AS buckets" in plan and "slice(" not in plan


def test_simhash_recall_is_at_least_90_percent_of_exhaustive_search(spark, plain_dir):
    lines = [
        line
        for _, text in read_column_pairs(plain_dir)
        for line in map(normalised, (text or "").split("\n"))
        if line
    ]
    docs = queries.read_table(spark, plain_dir)
    n_exact_duplicates = len(lines) - len(set(lines))
    n_simhash, n_exhaustive = (
        drop_repeated_lines(docs, LineDedupSettings(exhaustive=exhaustive))
        .selectExpr("sum(n_removed_lines)")
        .first()[0]
        for exhaustive in (False, True)
    )
    assert (
        0.9 * (n_exhaustive - n_exact_duplicates)
        <= n_simhash - n_exact_duplicates
        <= n_exhaustive - n_exact_duplicates
    )


def test_variants_cluster_via_original_but_shared_phrase_does_not_match(
    spark, large_corpus_plans
):
    original = words(40, "original")
    phrase = words(30, "phrase")
    lines = [*(apply_random_edits(original, 6, i) for i in range(300)), original]
    lines += [words(12, i) + phrase + words(12, -i - 0.5) for i in range(300)]
    result = drop_repeated_lines(
        documents(spark, *map(" ".join, [*lines, apply_random_edits(lines[-1], 2, 0)]))
    )
    removed_counts = [
        n for _, n in collect_sorted_rows(result, "doc_id", "n_removed_lines")
    ]
    assert sum(removed_counts[:301]) >= 0.95 * 300 and removed_counts[301:] == [
        0
    ] * 300 + [1]


def test_skewed_bucket_clusters_match_brute_force(
    spark, monkeypatch, large_corpus_plans
):
    monkeypatch.setattr("cutsmith.llm.line_dedup._SLICE_LINES", 10)
    lines, phrase, rng = (
        make_simhash_collision_pairs(40),
        words(13, "other phrase"),
        random.Random(2),
    )
    lines += [phrase + rng.choices("abcdef", k=rng.randint(9, 13)) for _ in range(150)]
    lines += [
        [*phrase[:pos], f"n{pos}x{i}", *phrase[pos:5]]
        for pos in (0, 2, 5)
        for i in range(40)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if is_near_duplicate(lines[a], lines[b])
    ]
    deduplicated = drop_repeated_lines(documents(spark, *map(" ".join, lines)))
    retained_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(
            deduplicated.filter("text != ''"), "doc_id"
        )
    ]
    assert retained_ids == sorted(
        set(reference_connected_components(range(len(lines)), edges).values())
    )


def test_finds_near_duplicates_sharing_only_a_frequent_segment(
    spark, monkeypatch, large_corpus_plans
):
    monkeypatch.setattr("cutsmith.llm.line_dedup._SLICE_LINES", 10)

    # Each synthetic pair differs in all its long words. Every segment but the first contains one, so only the first matches.
    def make_line(i, side):
        middle = (f"a{i} {word} b{i} c{i}" for word in words(13, f"{side} {i}"))
        return " ".join(
            ["it is as if", *middle, *(f"{letter}{i}" for letter in "defghijkl")]
        )

    texts = [make_line(i, side) for side in ("original", "twin") for i in range(20)]
    docs = documents(spark, *texts, texts[-1], None, "", "one", "One.")
    result = drop_repeated_lines(docs, LineDedupSettings(exhaustive=True))
    assert [n for _, n in collect_sorted_rows(result, "doc_id", "n_removed_lines")] == [
        0
    ] * 20 + [1] * 21 + [0, 0, 0, 1]


def test_outlier_does_not_trigger_redundant_comparisons_within_cluster(
    spark, compared_lines
):
    phrase = words(14, "phrase")
    suffix = [f"a{pos}" for pos in range(14)]
    lines = [
        [*phrase, *suffix[: i % 14], f"v{i}", *suffix[i % 14 + 1 :]] for i in range(200)
    ]
    lines += [phrase + suffix] * 2 + [phrase + [f"b{pos}" for pos in range(14)]]
    result = drop_repeated_lines(documents(spark, *map(" ".join, lines)))
    assert collect_sorted_rows(result.filter("text != ''"), "doc_id") == [(0,), (202,)]
    assert sum(compared_lines) <= len(lines)


def test_similarity_matches_edit_distance_with_common_prefix_and_suffix(spark):
    rng = random.Random(3)
    parts = [
        [
            rng.choices("abc", k=rng.randint(0, max_length))
            for max_length in (9, 5, 5, 9)
        ]
        for _ in range(2000)
    ]
    pairs = [
        (i, prefix + a + suffix, prefix + b + suffix)
        for i, (prefix, a, b, suffix) in enumerate(parts)
        if prefix or suffix
    ]
    df = literal_table(spark, pairs, "no long, a array<string>, b array<string>")
    actual = collect_sorted_rows(df.filter(_is_similar(df["a"], df["b"], 80)), "no")
    assert actual == [(i,) for i, a, b in pairs if is_near_duplicate(a, b)]


def test_normalises_case_punctuation_and_whitespace_across_scripts(spark):
    lines = [
        "One, two.",
        " one  two ",
        "One\t-\ttwo!\r",
        "Один — два",
        "a 中文, b",
        "\U0001d538 ; ไท",
    ]
    result = _normalise_lines(
        literal_table(spark, enumerate(lines), "no long, content string")
    )
    expected = [*["one two"] * 3, "один два", "a 中 文 b", "\U0001d538 ไ ท"]
    assert collect_sorted_rows(result, "no", "content") == list(enumerate(expected))


def test_fuzzy_matches_lines_without_spaces(spark):
    line = "".join(map(chr, random.Random(1).sample(range(0x4E00, 0x9000), 80)))
    docs = documents(spark, line, f"{line[:30]}改{line[31:]}。", line[::-1])
    assert collect_sorted_rows(
        drop_repeated_lines(docs), "doc_id", "n_removed_lines"
    ) == [(0, 0), (1, 1), (2, 0)]


def test_bloom_filter_drops_most_unmatched_rows_and_preserves_join_result(spark):
    df = spark.range(300_000).selectExpr(
        "id", "CASE WHEN id > 9 THEN id WHEN id > 0 THEN 0 END AS key"
    )
    key_counts = df.filter("key % 3 = 0").groupBy("key").count()
    joined = bloom_filter_join(df, key_counts, "key", "count", 50_000)
    expected = df.join(key_counts, "key")
    assert joined.columns == expected.columns and collect_sorted_rows(
        joined
    ) == collect_sorted_rows(expected)
    assert _apply_bloom_filter(df, key_counts, "key").count() < 1.01 * expected.count()


def test_edge_case_rows(spark):
    long_text = make_prose(60_000, 1)
    rows = [
        (1, None),
        (2, ""),
        (3, "One, two!\n\n---\none   TWO\nlast"),
        (4, "---\nLast."),
        (None, "Nameless"),
    ]
    rows += [(5, "twice\nnameless")] * 2 + [
        (6, long_text),
        (7, long_text + " more\nend"),
    ]
    docs = documents(spark, *rows)
    deduplicated = drop_repeated_lines(docs)
    assert deduplicated.columns == [*docs.columns, "n_removed_lines"]
    assert collect_sorted_rows(deduplicated, "doc_id", "text", "n_removed_lines") == [
        (1, None, 0),
        (2, "", 0),
        (3, "One, two!\n\n---\nlast", 1),
        (4, "---", 1),
        *[(5, "twice", 1)] * 2,
        (6, long_text, 0),
        (7, "end", 1),
        (None, "Nameless", 0),
    ]
    assert drop_repeated_lines(documents(spark)).collect() == []
