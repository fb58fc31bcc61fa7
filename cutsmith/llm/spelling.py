"""Group rare spelling variants under a frequent word at edit distance 1.

Candidate pairs come from a similarity join on asymmetric signatures (Qin, Wang, Lu, Xiao and Lin, 2011). The shorter
or equal-length word emits two disjoint q-chunks, and the other emits positional q-grams of the same sizes. A single
edit leaves one chunk intact and shifts it by at most one position, so joining chunks to the q-grams within that shift
produces no false negatives. The candidates are then verified.

A chunk such as a common prefix may be shared by much of the vocabulary, which would skew the join. Words in these
buckets are not paired directly. Removing the shared chunk leaves them one edit apart, so the remainders are
recursively split into chunks and q-grams.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

from cutsmith.functions.sql import aliased_columns
from cutsmith.llm.scratch import Scratch, materialize_result
from cutsmith.operators.joins import join_counted

# Skew thresholds: a bucket is joined directly if it exceeds neither this many signatures nor candidates per signature.
PAIRED_SIGNATURES = 256
CANDIDATES_PER_SIGNATURE = 8
# `levenshtein` takes quadratic time, so longer words are verified by comparing prefixes and suffixes instead.
_LONG_WORD_LENGTH = 256


@dataclass(frozen=True)
class SpellingSettings:
    """Settings for word extraction and variant grouping.

    A word is a maximal run of ``letters`` with at least ``min_length`` code points and ``min_count`` occurrences.
    It is a variant of a word at edit distance 1 that is at least ``dominance`` times as frequent.
    """

    letters: str = r"[A-Za-zÀ-ÿ]"
    min_length: int = 7
    min_count: int = 2
    dominance: int = 10

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.dominance < 2:
            raise ValueError("min_length must be at least 1 and dominance at least 2")


def word_occurrences(
    docs: DataFrame, settings: SpellingSettings = SpellingSettings()
) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for each run of at least ``min_length`` letters, lowercasing only A-Z.

    Texts and words are never truncated. Null or empty texts produce no rows, duplicate rows are counted separately,
    ``doc_id`` may be null, and other columns are ignored.
    """
    matches = regexp_extract_all(
        "text", lit(f"{settings.letters}{{{settings.min_length},}}"), 0
    )
    return docs.select("doc_id", explode(matches).alias("word")).withColumn(
        "word", _lower_ascii(col("word"))
    )


def group_variants(
    occurrences: DataFrame, settings: SpellingSettings = SpellingSettings()
) -> DataFrame:
    """Return one row per distinct ``word`` with its ``form``, ``root``, count ``n``, ``n_near`` and ``form_n``.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. ``form`` is the most
    frequent neighbour, with ties broken by code-point order, or null if it does not meet the ``dominance`` ratio.
    ``root`` is the last word reached by following ``form`` links.

    Null words and words below ``min_length`` or ``min_count`` are dropped before matching. Other columns are ignored,
    and empty input produces an empty result.
    """
    counts = (
        occurrences.filter(length("word") >= settings.min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    with Scratch(occurrences.sparkSession) as scratch:
        words = scratch.table(counts.filter(col("n") >= settings.min_count))
        both_directions = "inline(array(struct(a.word AS word, b AS other), struct(b.word AS word, a AS other)))"
        agg_exprs = (
            count("*").alias("n_near"),
            expr("min_by(other, struct(-other.n, other.word)) AS best"),
        )
        neighbours = (
            find_one_edit_pairs(words, scratch)
            .selectExpr(both_directions)
            .groupBy("word")
            .agg(*agg_exprs)
        )
        dominant = f"if(best.n div {settings.dominance} >= n, best, NULL)"
        columns = (
            f"{dominant}.word AS form",
            "n",
            "nvl(n_near, 0) AS n_near",
            f"{dominant}.n AS form_n",
        )
        word_forms = scratch.table(
            words.join(neighbours, "word", "left").selectExpr("word", *columns)
        )
        return materialize_result(
            _propagate_roots(word_forms, scratch).select(
                "word", "form", "root", "n", "n_near", "form_n"
            )
        )


def find_one_edit_pairs(words: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each pair of rows at edit distance 1 once, as structs ``a`` and ``b``. ``word`` must be unique."""
    is_long = f"length(a.word) > {_LONG_WORD_LENGTH}"
    prefilter = f"{is_long} OR levenshtein(a.word, b.word, 1) = 1"
    filtered_pairs = [
        scratch.table(pairs.filter(prefilter))
        for pairs in generate_candidate_pairs(words, scratch)
    ]
    return (
        reduce(DataFrame.union, filtered_pairs)
        .filter(f"NOT {is_long} OR {_is_one_edit_apart('a.word', 'b.word')}")
        .distinct()
    )


def generate_candidate_pairs(words: DataFrame, scratch: Scratch) -> Iterator[DataFrame]:
    """Yield one DataFrame per recursion level with the pairs where a chunk of ``a`` matches a q-gram of ``b``."""
    # The two chunks cover `size` code points. A word's q-grams match words of equal length or one code point shorter.
    roles = "stack(3, true, 0, false, 0, false, 1) AS (is_chunk, surplus)"
    pending = words.selectExpr("struct(*) AS own", "word AS rest", roles)
    pending = pending.selectExpr(
        "own", "is_chunk", "rest", "length(rest) - surplus AS size", "0L AS bucket"
    )
    while True:
        signatures = _build_signatures(pending)
        bucket_counts = signatures.groupBy("bucket", "size").agg(
            *aliased_columns(chunks="count_if(is_chunk)", n="count(*)")
        )
        is_skewed = f"n > {PAIRED_SIGNATURES} OR chunks * (1 - chunks / n) > {CANDIDATES_PER_SIGNATURE}"
        # A single code point cannot be split further, and the alphabet size already bounds such a bucket.
        skewed_buckets = scratch.table(
            bucket_counts.filter(f"size > 1 AND ({is_skewed})").drop("size")
        )
        with_counts = join_counted(signatures, skewed_buckets, "bucket", "n")

        chunks = with_counts.filter("n IS NULL AND is_chunk").selectExpr(
            "bucket", "own AS a"
        )
        qgrams = with_counts.filter("n IS NULL AND NOT is_chunk").selectExpr(
            "bucket", "own AS b"
        )
        candidates = chunks.join(qgrams.hint("merge"), "bucket")
        yield candidates.filter(
            "length(a.word) < length(b.word) OR a.word < b.word"
        ).select("a", "b")
        if skewed_buckets.filter("chunks > 0").isEmpty():
            return
        pending = scratch.table(
            with_counts.filter("chunks > 0").select(*pending.columns)
        )


def _build_signatures(pending: DataFrame) -> DataFrame:
    """Hash each chunk and each position-compatible q-gram into a ``bucket``, and remove it from ``rest``.

    An edit after a chunk leaves its position unchanged; an edit before it shifts it by the length difference, 0 or 1.
    """
    half = "int(size div 2)"
    chunks = f"stack(2, 0, {half}, 0, {half}, size - {half}, length(rest) - size) AS (start, q, shift)"
    positions = (
        "explode(if(is_chunk, array(start), sequence(start - 1, start + 1))) AS at"
    )
    return (
        pending.selectExpr("*", chunks)
        .selectExpr("*", positions)
        .filter("at = start + shift")
        .selectExpr(
            "own",
            "is_chunk",
            "overlay(rest, '', at + 1, q) AS rest",
            "size - q AS size",
            "xxhash64(bucket, size, start, q, substr(rest, at + 1, q)) AS bucket",
        )
    )


def _is_one_edit_apart(a: str, b: str) -> str:
    """Build a SQL predicate that checks whether two words have equal suffixes after their first mismatch.

    The words must differ, and ``a`` must not be longer than ``b``.
    """
    prefix_search = f"(n, bit) -> if(startswith({b}, left({a}, n + (1 << bit))), least(n + (1 << bit), length({a})), n)"
    suffixes_match = (
        f"n -> substr({a}, n + 2 + length({a}) - length({b})) = substr({b}, n + 2)"
    )
    return f"length({b}) - length({a}) <= 1 AND aggregate(sequence(29, 0), 0, {prefix_search}, {suffixes_match})"


def _propagate_roots(word_forms: DataFrame, scratch: Scratch) -> DataFrame:
    """Propagate each ``root`` to its variants breadth-first. Counts fall geometrically, so few levels are needed."""
    levels = [word_forms.filter("form IS NULL").withColumn("root", col("word"))]
    while not levels[-1].isEmpty():
        parents = levels[-1].filter("n_near > 0").selectExpr("word AS form", "root")
        levels.append(scratch.table(word_forms.join(parents, "form")))
    return reduce(DataFrame.unionByName, levels)


def _lower_ascii(word: Column) -> Column:
    """Lowercase only A-Z. ``translate`` is slow, so it is used only for words with both A-Z and non-ASCII letters."""
    return (
        when(octet_length(word) == length(word), lower(word))
        .when(
            word.rlike("[A-Z]"),
            translate(word, string.ascii_uppercase, string.ascii_lowercase),
        )
        .otherwise(word)
    )
