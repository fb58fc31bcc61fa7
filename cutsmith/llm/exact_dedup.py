"""Find exact duplicate documents, ignoring whitespace.

Each task counts its documents' fingerprints in quotient filters, one per shard of the fingerprint range, and the
filters are then merged by shard. A document whose fingerprint occurs once is unique. Only the remaining candidates are
compared byte for byte, so a hash collision costs an extra comparison but never drops a document.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    length,
    lit,
    replace,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from cutsmith.functions.sql import quote
from cutsmith.llm.frames import shuffle_partitions
from cutsmith.llm.quotient_filter import QuotientFilter
from cutsmith.llm.scratch import Scratch, materialize_result
from cutsmith.llm.words import rebatch_arrays
from cutsmith.operators.joins import join_counted

WHITE_SPACE = " \t\n\v\f\r"
# Approximate number of fingerprints a task holds in memory while building filters or merging a shard.
FINGERPRINT_BATCH_SIZE = 1 << 21
# Target rows per salt bucket for documents that share a fingerprint, with at most one bucket per shuffle partition.
SLICE_ROWS = 32

_FILTERS_PER_MERGE = 256


def find_exact_duplicates(
    docs: DataFrame, ignored: str = WHITE_SPACE, fingerprint_bits: int = 56
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are duplicates if their bytes match after removing the ``ignored`` characters; the digest covers those bytes.
    Each group keeps the text with the most code points, breaking ties by smallest id. ``fingerprint_bits`` controls how
    many unique texts are compared because of hash collisions, and does not affect the result.

    Null text is treated as empty, and null ids sort last. Identical rows are counted separately, and at most one of
    them is ``kept``. Texts are never truncated, other columns are ignored, and empty input produces an empty result.
    """
    flagged = _flag_duplicates(docs, ["doc_id"], ignored, fingerprint_bits)
    return flagged.select("own.*", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, ignored: str = WHITE_SPACE, fingerprint_bits: int = 56
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, preserving all columns regardless of their names."""
    return (
        _flag_duplicates(docs, docs.columns, ignored, fingerprint_bits)
        .filter("kept")
        .select("own.*")
    )


def find_duplicate_fingerprints(
    fingerprints: DataFrame, bits: int, n_rows: int
) -> DataFrame:
    """Return each duplicated ``fingerprint`` and its count, ``copies``, given ``n_rows`` values of ``bits`` bits.

    Counts are pre-aggregated within each task before the shuffle, so a hot fingerprint cannot overload a shard.
    """
    n_shards = max(
        n_rows // FINGERPRINT_BATCH_SIZE, 4 * shuffle_partitions(fingerprints)
    )
    filter_bits = max(bits - n_shards.bit_length(), 2)

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = (batch["fingerprint"].to_numpy().view(np.uint64) for batch in batches)
        for hashes in rebatch_arrays(arrays, FINGERPRINT_BATCH_SIZE):
            distinct, counts = np.unique(hashes, return_counts=True)
            shards, shard_starts = np.unique(distinct >> filter_bits, return_index=True)
            parts = zip(
                np.split(distinct % (1 << filter_bits), shard_starts[1:]),
                np.split(counts, shard_starts[1:]),
            )
            filters = [
                QuotientFilter.build(*part, filter_bits).to_bytes() for part in parts
            ]
            yield pa.record_batch({"shard": shards.view(np.int64), "filter": filters})

    def merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            merged = []
            for filter_batch in batched(
                (QuotientFilter.from_bytes(data) for _, data in shard_rows),
                _FILTERS_PER_MERGE,
            ):
                merged = [QuotientFilter.merge([*merged, *filter_batch])]
            distinct, counts = merged[0].entries()
            full_fingerprints = distinct[counts > 1] | np.uint64(shard << filter_bits)
            yield pa.record_batch(
                {
                    "fingerprint": full_fingerprints.view(np.int64),
                    "copies": counts[counts > 1],
                }
            )

    filters = fingerprints.mapInArrow(build_filters, "shard long, filter binary")
    return (
        filters.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(merge_filters, "fingerprint long, copies long")
    )


def _flag_duplicates(
    docs: DataFrame, passthrough_cols: Sequence[str], ignored: str, bits: int
) -> DataFrame:
    """Return the deduplication result columns plus ``own``, a struct of the ``passthrough_cols``."""
    if not 2 <= bits <= 64:
        raise ValueError("fingerprint_bits must be between 2 and 64")
    fingerprinted = docs.select(
        struct(*map(quote, passthrough_cols)).alias("own"),
        "doc_id",
        coalesce(length("text"), lit(0)).alias("n_chars"),
        _remove_characters(coalesce("text", lit("")), ignored)
        .cast("binary")
        .alias("content"),
    ).withColumn("fingerprint", shiftrightunsigned(xxhash64("content"), 64 - bits))

    with Scratch(docs.sparkSession) as scratch:
        fingerprints = scratch.table(fingerprinted.select("fingerprint"))
        duplicate_counts = scratch.table(
            find_duplicate_fingerprints(fingerprints, bits, fingerprints.count())
        )
        with_counts = scratch.table(
            join_counted(
                fingerprinted, duplicate_counts, "fingerprint", "copies"
            ).selectExpr(
                "* EXCEPT (content)",
                "sha2(content, 256) AS text_sha256",
                "if(copies IS NULL, NULL, content) AS content",
                "monotonically_increasing_id() AS serial",
            )
        )
        unique = with_counts.filter("copies IS NULL")
        unique = unique.selectExpr(
            "own",
            "doc_id AS keep_id",
            "1L AS group_size",
            "true AS kept",
            "text_sha256",
        )
        return materialize_result(
            unique.unionByName(
                _group_by_bytes(with_counts.filter("copies IS NOT NULL"))
            )
        )


def _group_by_bytes(candidates: DataFrame) -> DataFrame:
    """Group rows by their bytes using partial aggregation, then attach each group's result with a salted join."""
    n_salts = f"least(ceil(copies / {SLICE_ROWS}), {shuffle_partitions(candidates)})"
    best_row_expr = "min(struct(-n_chars, doc_id IS NULL, doc_id, serial)) AS best"
    groups = candidates.groupBy("fingerprint", "copies", "content").agg(
        expr(best_row_expr), count("*").alias("group_size")
    )
    replicated_groups = groups.selectExpr(
        "* EXCEPT (copies)", f"explode(sequence(0, {n_salts} - 1)) AS slice"
    )
    salted = candidates.selectExpr("*", f"pmod(xxhash64(serial), {n_salts}) AS slice")
    return salted.join(
        replicated_groups.hint("merge"), ["fingerprint", "slice", "content"]
    ).selectExpr(
        "own",
        "best.doc_id AS keep_id",
        "group_size",
        "serial = best.serial AS kept",
        "text_sha256",
    )


def _remove_characters(text: Column, characters: str) -> Column:
    return reduce(
        lambda acc, character: replace(acc, lit(character), lit("")), characters, text
    )
