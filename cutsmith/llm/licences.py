"""Identify the licences that documents cite or contain, using only DataFrame functions.

A multinomial logistic regression on word unigrams and bigrams classifies each paragraph as a licence family, "unknown"
(a notice for any other licence) or "none". Probabilities are calibrated on held-out paragraphs. A predicted family is
accepted only if it meets the probability threshold and the paragraph matches one of that family's templates. Any other
detection must match a generic notice template.
"""

import json
import zlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    element_at,
    explode,
    expr,
    from_json,
    get,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cutsmith.llm.frames import let, training_sample
from cutsmith.llm.licence_texts import (
    FAMILIES,
    NO_LICENCE,
    NOTICE_KEYWORDS,
    UNKNOWN,
    generate_training_paragraphs,
)
from cutsmith.runtime import SMALL_TABLE_ROWS, collect_bounded

# N-grams made up only of these words carry no signal. Excluding them leaves most paragraphs with no features at all.
_STOP_WORDS = frozenset(
    """a all an and any are as at be by for from if in is it lorem may not of on one or that the this to was with
    you""".split()
)
# A blank line, or a line break after the end of a sentence; other line breaks only wrap a paragraph.
_PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\r?\n))"


@dataclass(frozen=True)
class LicenceModel:
    """Calibrated weights per n-gram and class, and each family's templates as lists of n-grams."""

    classes: Sequence[str]
    bias: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    templates: Mapping[str, Sequence[Sequence[str]]]
    min_probability: float


def train_default_licence_model(spark: SparkSession) -> LicenceModel:
    """Train a model on the families in ``licence_texts``, for users who have no labelled paragraphs of their own."""
    templates = [
        (text, label)
        for label, family in FAMILIES.items()
        for text in (*family.names, *family.passages)
    ]
    templates += [(text, UNKNOWN) for text in NOTICE_KEYWORDS]
    schema = "text string, family string"
    return train_licence_model(
        _table(spark, generate_training_paragraphs(), schema),
        _table(spark, templates, schema),
    )


def train_licence_model(
    labelled_df: DataFrame,
    templates_df: DataFrame,
    sample_size: int = 20_000,
    max_false_accept_rate: float = 0.01,
) -> LicenceModel:
    """Train a model on at most ``sample_size`` rows of ``labelled_df``, keeping all templates in ``templates_df``.

    Both inputs have ``text`` and ``family`` columns. ``family`` may also be "unknown" or, in ``labelled_df``, "none".
    The features are the n-grams of the sample and the templates. A quarter of the sample is held out for temperature
    scaling and to choose the lowest probability threshold (at least 0.5) that accepts a wrong family in at most
    ``max_false_accept_rate`` of cases.
    """

    def collect_examples(df: DataFrame, limit: int) -> list:
        rows = collect_bounded(
            df.select("text", "family", let(_words(col("text")), _extract_ngrams)),
            "paragraphs",
            limit,
        )
        return sorted(
            (text, family, list(filter(_is_informative, grams)))
            for text, family, grams in rows
        )

    sample_df = training_sample(
        labelled_df.select("text", "family").dropna(), "text", sample_size
    )
    paragraphs = collect_examples(sample_df, sample_size)
    templates = collect_examples(templates_df.dropna(), SMALL_TABLE_ROWS)
    classes = sorted({UNKNOWN, NO_LICENCE, *(family for _, family, _ in paragraphs)})
    feature_names = sorted(
        {gram for _, _, grams in paragraphs + templates for gram in grams}
    )
    vocabulary = {name: i for i, name in enumerate(feature_names)}

    def encode_split(held_out: bool) -> _SparseDataset:
        rows = [
            row
            for row in paragraphs
            if (zlib.crc32(row[0].encode()) % 4 == 0) == held_out
        ]
        features = [
            [len(vocabulary), *map(vocabulary.get, grams)] for _, _, grams in rows
        ]
        return _SparseDataset(
            features, [classes.index(family) for _, family, _ in rows]
        )

    weights, validation_set = encode_split(False).fit(
        len(vocabulary) + 1, len(classes)
    ), encode_split(True)
    weights /= min(
        np.geomspace(0.25, 4, 33),
        key=lambda temperature: validation_set.loss(weights / temperature),
    )
    wrong_family_probs = validation_set.probabilities(weights) * np.isin(
        classes, [UNKNOWN, NO_LICENCE], invert=True
    )
    wrong_family_probs[np.arange(len(wrong_family_probs)), validation_set.labels] = 0
    threshold = max(
        0.5,
        float(
            np.quantile(
                np.append(wrong_family_probs.max(axis=1), 0), 1 - max_false_accept_rate
            )
        ),
    )

    templates_by_family = {
        label: [grams for _, family, grams in templates if family == label and grams]
        for label in classes
    }
    *gram_weights, bias = weights.round(4).tolist()
    return LicenceModel(
        classes,
        bias,
        dict(zip(vocabulary, gram_weights)),
        templates_by_family,
        threshold,
    )


def find_licences(
    docs_df: DataFrame, model: LicenceModel, min_template_share: float = 0.7
) -> DataFrame:
    """Return ``doc_id`` and ``licences``, an ordered array of paragraphs with a licence notice, for each input row.

    Each entry has the ``paragraph`` index, the classifier's ``predicted`` class and ``probability``, ``template_share``
    (the fraction of that family's best-matching template's n-grams found in the paragraph) and ``family``. ``family``
    is the predicted class if both scores meet their thresholds. Otherwise it is "unknown", and the paragraph is kept
    only if it matches an "unknown" template or the model has none. Only n-grams in the model's vocabulary are shuffled.

    Every row gets a result, including rows with a null id, and duplicate rows do not affect each other's results.
    Other columns are ignored. Null or empty text gives an empty array. Ties are broken by class name. Texts are never
    truncated, and an empty input gives no rows.
    """
    key_cols = ["doc_id", "text_hash"]
    class_indices = range(len(model.classes))
    texts_df = docs_df.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    paragraphs_df = texts_df.select(
        *key_cols,
        posexplode(split("text", _PARAGRAPH_BREAK)).alias("paragraph", "content"),
    )
    grams_df = paragraphs_df.select(
        *key_cols,
        "paragraph",
        explode(let(_words(col("content")), _extract_ngrams)).alias("gram"),
    )
    weights_df = broadcast(
        _table(
            docs_df.sparkSession,
            model.weights.items(),
            "gram string, weights array<double>",
        )
    )
    logits = array(*(F.sum(col("weights")[i]) + model.bias[i] for i in class_indices))
    features_df = (
        grams_df.join(weights_df, "gram", "semi")
        .groupBy(*key_cols, "paragraph")
        .agg(collect_set("gram").alias("gram"))
    )
    scored = (
        features_df.withColumn("gram", explode(sort_array("gram")))
        .join(weights_df, "gram")
        .groupBy(*key_cols, "paragraph")
    )
    scored = scored.agg(logits.alias("logits"), collect_list("gram").alias("grams"))

    max_logit_df = scored.withColumn("top", array_max("logits"))
    predictions_df = max_logit_df.withColumns(
        {
            "predicted": element_at(
                lit(list(model.classes)), expr("int(array_position(logits, top))")
            ),
            "probability": expr(
                "round(1 / aggregate(logits, 0D, (total, logit) -> total + exp(logit - top)), 4)"
            ),
        }
    ).filter(col("predicted") != NO_LICENCE)

    templates = from_json(
        lit(json.dumps(model.templates)), "map<string, array<array<string>>>"
    )

    def get_max_template_share(family: Column) -> Column:
        shares = transform(
            templates[family],
            lambda template: size(array_intersect(template, "grams")) / size(template),
        )
        return array_max(shares)

    candidates_df = predictions_df.withColumn(
        "template_share", coalesce(get_max_template_share(col("predicted")), lit(0.0))
    )
    is_accepted = (col("probability") >= model.min_probability) & (
        col("template_share") >= min_template_share
    )
    candidates_df = candidates_df.filter(
        is_accepted
        | coalesce(
            get_max_template_share(lit(UNKNOWN)) >= min_template_share, lit(True)
        )
    )
    family = when(is_accepted, col("predicted")).otherwise(UNKNOWN).alias("family")
    detection = struct(
        "paragraph", family, "predicted", "probability", "template_share"
    )

    licences_df = candidates_df.groupBy(struct(*key_cols).alias("key")).agg(
        sort_array(collect_list(detection)).alias("licences")
    )
    joined_df = texts_df.select("doc_id", struct(*key_cols).alias("key")).join(
        licences_df, "key", "left"
    )
    return joined_df.select("doc_id", coalesce("licences", array()).alias("licences"))


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[a-z0-9\p{L}]+"), 0)


def _extract_ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams. The last word has no successor, so it only yields its unigram."""
    return array_union(
        words, transform(words, lambda word, i: concat_ws(" ", word, get(words, i + 1)))
    )


def _is_informative(gram: str) -> bool:
    return not _STOP_WORDS.issuperset(gram.split())


def _table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame by embedding ``rows`` in the query plan as a single JSON literal."""
    column_names = [column.split()[0] for column in schema.split(",")]
    rows_json = json.dumps([dict(zip(column_names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"array<struct<{schema}>>"))
    )


class _SparseDataset:
    """A sparse binary feature matrix with one label per row. Every row has at least one feature."""

    def __init__(self, features: list[list[int]], labels: list[int]) -> None:
        self.labels = np.array(labels, np.int64)
        self._rows = np.repeat(np.arange(len(features)), [len(row) for row in features])
        self._columns = np.array(
            [column for row in features for column in row], np.int64
        )

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        logits = np.stack(
            [
                np.bincount(self._rows, w[self._columns], len(self.labels))
                for w in weights.T
            ],
            axis=1,
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def loss(self, weights: np.ndarray) -> float:
        return -np.log(
            self.probabilities(weights)[np.arange(len(self.labels)), self.labels]
            + 1e-12
        ).sum()

    def fit(
        self,
        n_features: int,
        n_classes: int,
        l2_penalty: float = 0.05,
        iterations: int = 150,
    ) -> np.ndarray:
        """Return weights fitted with AdaGrad to minimise the L2-regularised cross-entropy loss."""
        weights = np.zeros((n_features, n_classes))
        squared_gradient_sum = 1e-8
        for _ in range(iterations):
            errors = self.probabilities(weights) - np.eye(n_classes)[self.labels]
            class_gradients = [
                np.bincount(self._columns, error[self._rows], n_features)
                for error in errors.T
            ]
            gradient = np.stack(class_gradients, axis=1) + l2_penalty * weights
            squared_gradient_sum += gradient**2
            weights -= gradient / np.sqrt(squared_gradient_sum)
        return weights
