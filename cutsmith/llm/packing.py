"""Pack tokenized documents into as few training sequences as possible, splitting only those that are too long."""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, pmod, row_number, split, xxhash64

from cutsmith.llm.frames import map_text_batches
from cutsmith.llm.packing_plan import Configuration, plan_sequences
from cutsmith.llm.scratch import materialize_result
from cutsmith.llm.tokens import TOKEN_ID_DTYPE, Encoder
from cutsmith.llm.words import split_bytes, concat_ranges
from cutsmith.runtime import literal_table

# Pieces of the same length are ranked in salted groups of about this size, so common lengths do not cause skew.
_PIECES_PER_GROUP = 1024
_SLOTS_SCHEMA = "length long, first_rank long, n_pieces long, first_sequence long, per_sequence long, first_offset long"


def tokenize_and_split(
    docs: DataFrame, encoder: Encoder, capacity: int = 2048
) -> DataFrame:
    """Tokenize each document and split it into pieces of ``capacity`` tokens. The last piece may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (32-bit, little-endian). Every row is tokenized, including duplicates and null ids; other columns are ignored. Null
    or empty text gives one piece containing only the end token. Empty input gives an empty result.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        token_ids, doc_offsets = encoder.encode(batch["text"])
        n_pieces = -(-np.diff(doc_offsets) // capacity)
        doc_index = np.repeat(np.arange(len(batch)), n_pieces)
        piece_index = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        piece_offsets = np.append(
            doc_offsets[doc_index] + piece_index * capacity, len(token_ids)
        )
        return {
            "doc_id": batch["doc_id"].take(doc_index),
            "piece": piece_index,
            "start": piece_index * capacity,
            "length": np.diff(piece_offsets),
            "ids": split_bytes(
                token_ids.tobytes(), piece_offsets * TOKEN_ID_DTYPE.itemsize
            ),
        }

    texts = docs.select(col("doc_id").cast("long"), "text")
    return map_text_batches(
        texts,
        "doc_id long, piece int, start long, length long, ids binary",
        tokenize_batch,
    )


def pack_sequences(
    pieces: DataFrame, capacity: int = 2048, n_classes: int | None = 128
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` by ``length``, packing contiguously up to ``capacity``.

    The planner receives only the length histogram and decides where the n-th piece of each length goes. Pieces are
    ranked from a materialized table, so placement is stable across task retries. ``n_classes`` sets the length
    resolution of the planner's optimization; None uses the full histogram.

    All columns are preserved, but existing ``sequence_id`` and ``offset`` columns are overwritten. Duplicate rows are
    packed separately. Both outputs are null if the length is null, below 1 or above ``capacity``. Empty input gives an
    empty result.
    """
    input_df = pieces.drop("sequence_id", "offset")
    indexed = materialize_result(
        input_df.selectExpr(
            "struct(*) AS row", "length", "monotonically_increasing_id() AS number"
        )
    )
    is_valid_length = col("length").between(1, capacity)
    length_counts = np.zeros(capacity + 1, np.int64)
    for length, count in (
        indexed.filter(is_valid_length).groupBy("length").count().collect()
    ):
        length_counts[length] = count

    slots = literal_table(
        pieces.sparkSession,
        _assign_slots(plan_sequences(length_counts, n_classes)),
        _SLOTS_SCHEMA,
    )
    join_condition = "piece.length = slot.length AND rank >= first_rank AND rank < first_rank + n_pieces"
    assigned = (
        _rank_within_length(indexed.filter(is_valid_length), length_counts)
        .alias("piece")
        .join(slots.alias("slot"), expr(join_condition))
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * slot.length AS offset",
    ).union(
        indexed.filter(~is_valid_length.eqNullSafe(True)).selectExpr(
            "row.*", "NULL", "NULL"
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated token ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS parts"
    )
    sequences = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    ids_expr = (
        "aggregate(parts.ids, X'', (so_far, more) -> concat(so_far, more)) AS ids"
    )
    return sequences.selectExpr(
        "sequence_id", ids_expr, "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )


def _rank_within_length(df: DataFrame, length_counts: np.ndarray) -> DataFrame:
    """Add a zero-based ``rank`` per length by numbering rows within salted groups and adding each group's offset."""
    n_groups = split(
        lit(" ".join(map(str, 1 + length_counts // _PIECES_PER_GROUP))), " "
    ).cast("array<long>")
    salted = df.withColumn(
        "group", pmod(xxhash64("number"), get(n_groups, col("length").cast("int")))
    )
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("group")) - col(
        "count"
    )
    group_offsets = (
        salted.groupBy("length", "group")
        .count()
        .select("length", "group", offset.alias("before"))
    )
    rank_in_group = row_number().over(
        Window.partitionBy("length", "group").orderBy(xxhash64("number"))
    )
    return salted.join(group_offsets, ["length", "group"]).withColumn(
        "rank", col("before") + rank_in_group - 1
    )


def _assign_slots(plan: Counter[Configuration]) -> Iterator[tuple[int, ...]]:
    """Yield one slot per configuration and distinct length, mapping a range of ranks to sequences and offsets."""
    next_rank, next_sequence = Counter(), 0
    for lengths, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, run in groupby(lengths):
            per_sequence = len(list(run))
            yield length, next_rank[
                length
            ], per_sequence * n_sequences, next_sequence, per_sequence, offset
            next_rank[length] += per_sequence * n_sequences
            offset += per_sequence * length
        next_sequence += n_sequences
