"""Line-level quality filtering, tested against a Python reference, the provided labels and hand-checked examples."""

import re
from collections import Counter

import pandas as pd

from cutsmith.llm import queries
from cutsmith.llm.quality import QualityRules, clean_documents
from tests.llm.support import documents, make_prose, read_column_pairs
from tests.support import physical_plan, collect_sorted_rows

BASE = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_counts(text):
    split_words = re.compile(r"[^\x20\x09-\x0D]+").findall
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(8)
        }
    )
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_reference_and_filter_agrees_with_labels(spark, data_dir):
    results_df = queries.quality_results(spark, data_dir)
    assert "Exchange" not in physical_plan(results_df)
    assert collect_sorted_rows(results_df, "doc_id", *BASE) == sorted(
        (doc_id, *base_counts(text or ""))
        for doc_id, text in read_column_pairs(data_dir)
    )
    labelled = (
        results_df.where("NOT base_failed")
        .toPandas()
        .merge(pd.read_parquet(f"{data_dir}/labels.parquet"))
    )
    assert (
        labelled.kept[labelled.quality == 1].all()
        and labelled.kept[labelled.quality == 0].mean() < 0.1
    )


def test_drops_failing_lines_and_rejects_documents_over_removal_threshold(spark):
    body = make_prose(60, 1)
    bad_lines = [
        "Home | News | About us | Contact.",
        "Read more...",
        "We use cookies here.",
        "no end",
        "WOW!!! NOW!!!",
    ]
    mixed, mostly_junk = (
        "\n".join([*bad_lines, "", body]),
        f"{make_prose(20, 2)}\nbuy$$$ now### {'x***' * 90}.",
    )
    cleaned_df = clean_documents(documents(spark, mixed, mostly_junk))
    count_columns = ("n_punctuation_lines", "n_navigation_lines", "n_boilerplate_lines")
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "kept", *count_columns, "clean_text"
    ) == [
        (0, True, 2, 2, 1, f"\n{body}"),
        (1, False, 1, 0, 0, make_prose(20, 2)),
    ]
    lenient_rules = QualityRules(boilerplate_phrases=(), max_removed_percent=100)
    assert (
        collect_sorted_rows(
            clean_documents(documents(spark, mixed, mostly_junk), lenient_rules),
            "kept",
            count_columns[2],
        )
        == [(True, 0)] * 2
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, " \n\t\n"),
        (3, "a b 😀\r\n😀\r\n😀\r"),
        (4, "ha " * 9),
        (5, make_prose(150_000, 3)),
    ]
    rows += [(6, make_prose(20, 4))] * 2
    cleaned_df = clean_documents(
        documents(spark, *rows).withColumnRenamed("key", "kept")
    )
    assert Counter(collect_sorted_rows(cleaned_df, "doc_id", *BASE)) == Counter(
        (doc_id, *base_counts(text or "")) for doc_id, text in rows
    )
    assert collect_sorted_rows(cleaned_df.where("kept"), "doc_id", "`a.b`") == [
        (5, "own"),
        (6, "own"),
        (6, "own"),
    ]
    assert clean_documents(documents(spark)).collect() == []


def violates_line_rule(line, rules=QualityRules()):
    words = re.findall(r"(?a)\S+", line)
    lower = line.lower()
    n_separators = len(re.findall(r"(?a)\||\s[»›·•>/]\s", line))
    return bool(words) and (
        not re.search(r"""(?a)[.!?…؟।]["'”’»)\]]*(\s|$)|[。！？]|:\s*$""", line)
        or sum(map(line.count, "#*$%&|<>")) > 0.2 * len("".join(words))
        or sum(map(line.count, "!?")) > len(words)
        or 2 <= n_separators >= (len(words) - 4) / 5
        or re.sub(r"^[\W_]+|[\W_]+$", "", lower) in rules.navigation_phrases
        or len(words) <= 30
        and any(
            re.search(rf"\b{phrase}\b", lower) for phrase in rules.boilerplate_phrases
        )
    )


def test_cleaned_text_matches_line_by_line_reference(spark, data_dir):
    expected = [
        (
            doc_id,
            "\n".join(
                line
                for line in (text or "").split("\n")
                if not violates_line_rule(line)
            ),
        )
        for doc_id, text in sorted(read_column_pairs(data_dir))
    ]
    assert (
        collect_sorted_rows(
            queries.quality_results(spark, data_dir), "doc_id", "clean_text"
        )
        == expected
    )
