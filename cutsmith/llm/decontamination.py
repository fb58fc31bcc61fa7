"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Both sides keep the minimum k-gram hash in each sliding window of words, so a shared window is guaranteed to produce the
same fingerprint at the same offset. Matching fingerprints are expanded into the few windows that contain them, which
are compared word for word. The join uses only distinct benchmark windows, so a prompt shared by many items and
documents does not cause a many-to-many join.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    monotonically_increasing_id,
    pmod,
    sort_array,
    xxhash64,
)

from cutsmith.llm.frames import (
    left_join_as_struct,
    to_list_array,
    map_text_batches,
    merge_spans,
    shuffle_partitions,
)
from cutsmith.llm.scratch import Scratch, materialize_result
from cutsmith.llm.words import (
    LETTERS_AND_DIGITS,
    WordBatch,
    sizes_to_offsets,
    concat_ranges,
)
from cutsmith.operators.joins import join_counted

# Fixed size of the bitmap of benchmark fingerprints (8 MiB). Training fingerprints whose bit is unset cannot match and
# are dropped before the shuffle; a denser bitmap only lets more false positives through to the join.
_PREFILTER_BITS = 1 << 26
# Maximum number of shared windows to broadcast, most frequent first.
_BROADCAST_WINDOWS = 100_000
_FINGERPRINTS_SCHEMA = "prints array<struct<fingerprint: long, at: long, needed: long, before: string, gram: string, after: string>>"


@dataclass(frozen=True)
class _FingerprintScheme:
    """Winnowing parameters: hash k-grams of ``gram`` words to detect every shared run of ``needed`` words."""

    gram: int
    needed: int


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    gram: int = 8,
    min_percent: int = 5,
) -> DataFrame:
    """Measure each document's overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An item's windows are its
    runs of ``window`` words, or all its words if it has fewer. A document word is a hit if a matching window covers it.
    Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, ``item_ids`` (sorted), ``spans`` (maximal runs of hits as
    word offsets, end exclusive) and ``contaminated``: at least one word, and at least ``min_percent`` of all, are hits.

    Returns one row per input row, including duplicates and null ids; other columns are ignored. Null or empty text has
    no words. Duplicate items count once, and items with a null id produce hits but are not listed. Texts are never
    truncated. An empty benchmark produces no hits, and empty ``docs`` produces an empty result.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must lie between 1 and window")
    main_scheme = _FingerprintScheme(gram, window)
    benchmark_prints = materialize_result(
        _fingerprint_benchmark(benchmark, main_scheme)
    )
    schemes = {main_scheme} | {
        _FingerprintScheme(row[0], row[0])
        for row in _collect_short_item_lengths(benchmark_prints, window)
    }
    prefilter = docs.sparkSession.sparkContext.broadcast(
        _build_prefilter(benchmark_prints)
    )

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        def may_match(
            scheme: _FingerprintScheme, row_indices: np.ndarray, hashes: np.ndarray
        ) -> np.ndarray:
            bits = hashes & (_PREFILTER_BITS - 1)
            return (prefilter.value[bits >> 6] >> (bits & 63)) & 1 == 1

        words = WordBatch(batch["text"], LETTERS_AND_DIGITS, lower_ascii=True)
        prints = _compute_fingerprints(words, list(schemes), may_match)
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "n_words": words.counts,
            "prints": prints,
        }

    texts = docs.selectExpr(
        "cast(doc_id AS long)", "xxhash64(text) AS text_hash", "text"
    )
    fingerprinted = map_text_batches(
        texts,
        f"doc_id long, text_hash long, n_words long, {_FINGERPRINTS_SCHEMA}",
        fingerprint_batch,
    )
    indexed_docs = materialize_result(
        fingerprinted.withColumn("row", monotonically_increasing_id())
    )
    with Scratch(docs.sparkSession) as scratch:
        hits = materialize_result(
            _find_hits(
                indexed_docs.selectExpr("row", "inline(prints)"),
                benchmark_prints,
                scratch,
            )
        )
    return indexed_docs.join(hits, "row", "left").selectExpr(
        "doc_id",
        "text_hash",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(spans, array()) AS spans",
        f"coalesce(100 * n_hit >= {min_percent} * n_words, false) AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    contaminated = find_contamination(docs, benchmark, **settings).filter(
        "contaminated"
    )
    contaminated_keys = materialize_result(
        contaminated.select("doc_id", "text_hash").distinct()
    )
    joined, match_col = left_join_as_struct(
        docs, contaminated_keys, doc_id=col("doc_id"), text_hash=xxhash64("text")
    )
    return joined.filter(col(match_col).isNull()).drop(match_col)


def _fingerprint_benchmark(
    benchmark: DataFrame, main_scheme: _FingerprintScheme
) -> DataFrame:
    """Fingerprint each benchmark item. Items shorter than a window get a single fingerprint of all their words."""

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        words = WordBatch(batch["text"], LETTERS_AND_DIGITS, lower_ascii=True)
        short_schemes = [
            _FingerprintScheme(n, n)
            for n in set(words.counts.tolist())
            if 0 < n < main_scheme.needed
        ]
        window_sizes = np.minimum(words.counts, main_scheme.needed)
        prints = _compute_fingerprints(
            words,
            [main_scheme, *short_schemes],
            lambda scheme, row_indices, _: window_sizes[row_indices] == scheme.needed,
        )
        return {"item_id": batch["item_id"], "prints": prints}

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    items = map_text_batches(
        benchmark.select("item_id", "text"),
        f"item_id {id_type}, {_FINGERPRINTS_SCHEMA}",
        fingerprint_batch,
    )
    return items.selectExpr("item_id", "inline(prints)").drop("at").distinct()


def _collect_short_item_lengths(benchmark_prints: DataFrame, window: int) -> list:
    return (
        benchmark_prints.select("needed")
        .filter(col("needed") < window)
        .distinct()
        .collect()
    )


def _build_prefilter(benchmark_prints: DataFrame) -> np.ndarray:
    bits = benchmark_prints.selectExpr(f"fingerprint & {_PREFILTER_BITS - 1} AS bit")
    bitmasks = (
        bits.groupBy(expr("bit div 64"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(_PREFILTER_BITS // 64, np.int64)
    bitmap[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return bitmap


def _compute_fingerprints(
    words: WordBatch,
    schemes: Sequence[_FingerprintScheme],
    wanted: Callable[..., np.ndarray],
) -> pa.Array:
    """Return each text's fingerprints that pass ``wanted``, with enough context to rebuild their enclosing windows."""
    records, row_index_chunks = [], []
    for scheme in schemes:
        context_size = scheme.needed - scheme.gram
        starts, hashes = words.winnow(scheme.gram, context_size + 1)
        mask = wanted(scheme, words.owner[starts], hashes)
        starts, ends, row_indices = (
            starts[mask],
            starts[mask] + scheme.gram,
            words.owner[starts[mask]],
        )
        fields = {
            "fingerprint": hashes[mask],
            "at": starts - words.bounds[row_indices],
            "needed": np.full(len(starts), scheme.needed),
            "before": _join_word_ranges(
                words,
                np.maximum(starts - context_size, words.bounds[row_indices]),
                starts,
            ),
            "gram": _join_word_ranges(words, starts, ends),
            "after": _join_word_ranges(
                words,
                ends,
                np.minimum(ends + context_size, words.bounds[row_indices + 1]),
            ),
        }
        records.append(pa.record_batch(fields).to_struct_array())
        row_index_chunks.append(row_indices)
    row_indices = np.concatenate(row_index_chunks)
    sorted_records = pa.concat_arrays(records).take(
        np.argsort(row_indices, kind="stable")
    )
    return to_list_array(
        sorted_records,
        sizes_to_offsets(np.bincount(row_indices, minlength=len(words.counts))),
    )


def _join_word_ranges(
    words: WordBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    tokens = words.strings(concat_ranges(starts, ends - starts)).cast(pa.binary())
    return pc.binary_join(
        to_list_array(tokens, sizes_to_offsets(ends - starts)), b" "
    ).view(pa.string())


def _expand_to_windows(prints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per complete enclosing ``window``, starting ``lead`` words before it."""
    context = "concat_ws(' ', before, gram, after)"
    before, words = (
        f"array_remove(split({text}, ' '), '')" for text in ("before", context)
    )
    with_context = prints.selectExpr(
        "* EXCEPT (before, gram, after)",
        f"size({before}) AS n_before",
        f"{words} AS words",
    )
    with_offsets = with_context.filter("size(words) >= needed").selectExpr(
        "*", "explode(sequence(0, size(words) - needed)) AS skip"
    )
    window = "struct(fingerprint, array_join(slice(words, int(skip) + 1, int(needed)), ' ') AS words) AS window"
    return with_offsets.selectExpr(
        "* EXCEPT (words)", "n_before - skip AS lead", window
    )


def _find_hits(
    doc_prints: DataFrame, benchmark_prints: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the ``spans``, their word count ``n_hit`` and the matched ``item_ids`` for each ``row`` with a hit.

    Windows that occur in the same set of items share a signature, ``kind``. Item ids are collected once per distinct
    set of signatures.
    """
    item_windows = scratch.table(
        _expand_to_windows(benchmark_prints).select("window", "item_id").distinct()
    )
    span = "struct(at - lead AS start, at - lead + needed AS end) AS span"
    doc_windows = _expand_to_windows(doc_prints).selectExpr("row", "window", span)
    signatures = item_windows.groupBy("window").agg(
        expr("struct(count(*), bit_xor(xxhash64(item_id))) AS kind")
    )
    shared_windows = scratch.table(
        doc_windows.groupBy("window")
        .agg(count("*").alias("n"))
        .join(signatures, "window")
    )

    agg_exprs = (
        merge_spans(collect_set("span")).alias("spans"),
        sort_array(collect_set("kind")).alias("kinds"),
    )
    doc_hits = (
        join_counted(
            doc_windows, shared_windows, "window", "n", "inner", _BROADCAST_WINDOWS
        )
        .groupBy("row")
        .agg(*agg_exprs)
    )
    doc_hits = scratch.table(
        doc_hits.withColumn(
            "slice", pmod(xxhash64("row"), shuffle_partitions(doc_prints))
        )
    )

    signature_items = (
        item_windows.join(shared_windows, "window").select("kind", "item_id").distinct()
    )
    signature_sets = doc_hits.groupBy("kinds").agg(collect_set("slice").alias("slices"))
    item_lists = (
        signature_sets.selectExpr("kinds", "explode(kinds) AS kind")
        .join(signature_items, "kind")
        .groupBy("kinds")
    )
    item_lists = item_lists.agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    ).join(signature_sets, "kinds")
    hits_with_items = doc_hits.join(
        item_lists.selectExpr("kinds", "explode(slices) AS slice", "item_ids"),
        ["kinds", "slice"],
    )
    n_hit = "aggregate(spans, 0L, (n, span) -> n + span.end - span.start) AS n_hit"
    return hits_with_items.selectExpr("row", "spans", n_hit, "item_ids")
