"""Tests for secret scanning. All keys and passwords in this file are fake."""

import base64
import hashlib
import math
import random
import re
import string
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cutsmith.llm import queries
from cutsmith.llm.secret_scan import (
    ALPHABET,
    scan_secrets,
    generate_training_samples,
    train_randomness,
)
from cutsmith.runtime import literal_table
from tests.llm.support import documents, read_column_pairs
from tests.support import physical_plan, collect_sorted_rows

KINDS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_pattern_spans(text, whole_match=False):
    spans = [
        (kind, *match.span(0 if whole_match else group))
        for kind, (regex, group, min_length) in KINDS.items()
        for match in re.finditer(regex, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return train_randomness(generate_training_samples(documents(spark)))


def test_query_finds_pattern_spans_without_flagging_prose(spark, data_dir):
    expected = []
    for doc_id, text in sorted(read_column_pairs(data_dir)):
        spans = find_pattern_spans(text or "", whole_match=True)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in KINDS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    spans_df = queries.secret_spans(spark, data_dir)
    assert not re.search("Exchange|Python|Arrow", physical_plan(spans_df))
    assert collect_sorted_rows(spans_df) == expected


def test_query_assignment_span_includes_name_and_min_length_applies_to_value(
    spark, tmp_path
):
    texts = ['😀 Token: "hunter22"', "password=short", "api_key=" + "0a" * 12]
    documents(spark, *texts).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spans = ["assign:2:18", "", "assign:0:32,hex:8:32"]
    expected = [
        (i, hashlib.sha256(serialized.encode()).hexdigest(), serialized)
        for i, serialized in enumerate(spans)
    ]
    assert (
        collect_sorted_rows(
            queries.secret_spans(spark, str(tmp_path)), "doc_id", "base_sha256", "spans"
        )
        == expected
    )


def test_span_offsets_match_python_regex_on_fuzzed_text(spark, model):
    rng = random.Random(5)
    parts = [
        "token",
        "API_KEY",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "é",
        "AKIA",
        "A1B2C3D4",
        "0123456789ab",
        "\n",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(400))) for _ in range(150)] + [
        "token=token =abcdefg"
    ]
    for text, spans in collect_sorted_rows(
        scan_secrets(documents(spark, *texts), model), "text", "secrets"
    ):
        assert [span for span in spans if span.kind != "random"] == find_pattern_spans(
            text
        )


def test_model_distinguishes_held_out_keys_from_identifiers(spark, model):
    rng = random.Random(7)
    keys = [base64.urlsafe_b64encode(rng.randbytes(21)).decode() for _ in range(150)]
    keys += [
        "".join(rng.choices(string.ascii_uppercase + string.digits, k=24))
        for _ in range(150)
    ]
    namespaces = (F, pytest, spark.range(0), spark.sparkContext)
    names = [
        name for namespace in namespaces for name in dir(namespace) if len(name) >= 16
    ]
    scanned_df = scan_secrets(
        documents(spark, *(f"é {token}." for token in keys + names)), model
    )
    results = collect_sorted_rows(scanned_df, "doc_id", "text", "secrets")
    flagged = [spans == [("random", 2, len(text) - 1)] for _, text, spans in results]
    assert (
        len(names) > 100
        and sum(flagged[:300]) >= 0.98 * 300
        and sum(flagged[300:]) <= 0.02 * len(names)
    )


def test_handles_edge_case_rows(spark, model):
    many_secrets = ("0" * 24 + " ") * 30_000
    rows = [
        (1, None),
        (2, ""),
        (None, "passwd=hunter22"),
        (3, many_secrets),
        (3, many_secrets),
    ]
    scanned_df = scan_secrets(
        documents(spark, *rows).withColumnRenamed("key", "secrets"), model
    )
    actual = collect_sorted_rows(
        scanned_df.selectExpr(
            "doc_id", "size(secrets)", "try_element_at(secrets, -1).end"
        )
    )
    assert actual == [
        (1, 0, None),
        (2, 0, None),
        *[(3, 30_000, len(many_secrets) - 1)] * 2,
        (None, 1, 15),
    ]
    assert scan_secrets(documents(spark), model).collect() == []


def test_score_matches_reference_markov_chain_log_likelihood_ratio(spark):
    samples = {True: ["x7Qz", "Q7x7"], False: ["name", "mean_x"]}

    def log_likelihood(token, texts):
        bigram_counts = Counter(pair for text in texts for pair in pairwise(" " + text))
        n_states = len(ALPHABET) + 1
        state_counts = Counter(state for state, _ in bigram_counts.elements())
        probs = (
            (bigram_counts[pair] + 1 / n_states) / (state_counts[pair[0]] + 1)
            for pair in pairwise(" " + token)
        )
        return sum(math.log(0.8 * prob + 0.2 / n_states) for prob in probs)

    labelled = [(text, label) for label, texts in samples.items() for text in texts]
    markov_model = train_randomness(
        literal_table(spark, labelled, "text string, is_random boolean")
    )
    for token, score in (
        documents(spark, "x7Q7", "meame", "Z")
        .select("text", markov_model.score(col("text")))
        .collect()
    ):
        assert score == pytest.approx(
            log_likelihood(token, samples[True])
            - log_likelihood(token, samples[False]),
            abs=1e-3,
        )
