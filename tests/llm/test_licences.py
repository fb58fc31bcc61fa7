"""Tests for licence detection, using notices worded differently from the training data."""

import re
from itertools import pairwise
from pydoc_data.topics import topics

import numpy as np
import pytest

from cutsmith.llm import queries
from cutsmith.llm.licences import (
    LicenceModel,
    find_licences,
    train_default_licence_model,
)
from tests.llm.support import documents, make_prose, read_column_pairs
from tests.support import physical_plan, collect_sorted_rows

# These notices and the copyright holders they name are synthetic test data.
HELD_OUT = {
    "Our little parser comes under the MIT license, so enjoy it.": "mit",
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software and": "mit",
    "// SPDX-License-Identifier: Apache-2.0": "apache",
    "You can share it under the GNU General Public License as published by the foundation.": "gpl",
    "The library is covered by the GNU Lesser General Public License, version 2.1.": "lgpl",
    "The server is offered under the GNU Affero General Public License.": "agpl",
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted.": "bsd",
    "Photo: A. Nobody, CC BY-SA 4.0": "cc-by-sa",
    "These notes are shared under a Creative Commons Attribution-NonCommercial licence.": "cc-by-nc",
    "Figure reused under CC BY 4.0.": "cc-by",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
    "© 2031 Nobody Incorporated. All Rights Reserved.": "proprietary",
    "The tables are dedicated to the public domain under CC0 1.0.": "public-domain",
    "Licensed under the Frobnitz Community License.": "unknown",
    "Released under the Quux Public License, Version 7.": "unknown",
    "He showed his driving license to the general.": None,
    "Ich komme mit, und sie bleibt mit dem Hund zu Hause.": None,
    "The public library has a new version of its software.": None,
}


@pytest.fixture(scope="module")
def model(spark):
    return train_default_licence_model(spark)


def test_classifies_held_out_notices_by_family_or_as_unknown(spark, model):
    actual = collect_sorted_rows(
        find_licences(documents(spark, *HELD_OUT), model), "doc_id", "licences.family"
    )
    assert (
        dict(zip(HELD_OUT, (",".join(families) or None for _, families in actual)))
        == HELD_OUT
    )


def test_prediction_without_template_match_is_unknown(spark, model):
    partial_notice = documents(
        spark, "Permission is hereby granted, free of charge, to any person."
    )
    (strict,), (lenient,) = (
        find_licences(partial_notice, model, threshold).first().licences
        for threshold in (0.9, 0.4)
    )
    assert (strict.predicted, strict.family, lenient.family) == (
        "mit",
        "unknown",
        "mit",
    )


def test_query_finds_exactly_the_notices_in_corpus(spark, data_dir):
    markers = {
        "Apache License": "apache",
        "CC BY-NC": "cc-by-nc",
        "General Public": "gpl",
        "MIT License": "mit",
    }
    markers["All rights reserved"] = "proprietary"
    expected = [
        (
            doc_id,
            ",".join(
                family for marker, family in markers.items() if marker in (text or "")
            ),
        )
        for doc_id, text in read_column_pairs(data_dir)
    ]
    result = queries.licence_families(spark, data_dir)
    assert not re.search("Python|Arrow|RDD", physical_plan(result))
    assert collect_sorted_rows(result, "doc_id", "families") == sorted(expected)


def test_scores_match_reference_with_duplicate_rows(spark, model):
    texts = [*HELD_OUT, "The MIT campus is large."]
    expected = {}
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[^\W_]+", text.lower())
        ngrams = {*words, *map(" ".join, pairwise(words))} & model.weights.keys()
        exp_logits = np.exp(
            np.sum([model.bias, *(model.weights[ngram] for ngram in ngrams)], axis=0)
        )
        expected[doc_id] = (
            model.classes[exp_logits.argmax()],
            pytest.approx(exp_logits.max() / exp_logits.sum(), abs=1e-4),
        )
    actual = collect_sorted_rows(
        find_licences(documents(spark, *list(enumerate(texts)) * 3), model)
    )
    assert [bool(licences) for _, licences in actual[::3]] == [
        bool(HELD_OUT.get(text)) for text in texts
    ]
    assert all(
        (licence.predicted, licence.probability) == expected[doc_id]
        for doc_id, licences in actual
        for licence in licences
    )


def test_held_out_prose_has_no_notices(spark, model):
    texts = [
        text
        for text in topics.values()
        if not re.search("(?i)licen[cs]|copyright", text)
    ]
    assert (
        len(texts) > 50
        and find_licences(documents(spark, *texts), model)
        .filter("size(licences) > 0")
        .isEmpty()
    )


def test_breaks_ties_by_class_name(spark):
    tied_model = LicenceModel(
        ["a", "b"], [0, 0], {"word": [1, 1]}, {"a": [["word"]], "b": [["word"]]}, 0.5
    )
    assert find_licences(documents(spark, "word"), tied_model).first().licences == [
        (0, "a", "a", 0.5, 1)
    ]


def test_edge_case_rows(spark, model):
    notice = "Released under the MIT License."
    rows = [
        (1, None),
        (2, ""),
        (None, notice),
        (3, f"{make_prose(100_000, 1)}\n{notice}"),
        *[(4, notice)] * 2,
        (4, "no"),
    ]
    actual = collect_sorted_rows(find_licences(documents(spark, *rows), model))
    (licence,) = actual[-1][1]
    assert licence[:2] == (0, "mit")
    assert actual == [
        (1, []),
        (2, []),
        (3, [(1, *licence[1:])]),
        (4, []),
        (4, [licence]),
        (4, [licence]),
        (None, [licence]),
    ]
    assert find_licences(documents(spark), model).collect() == []
