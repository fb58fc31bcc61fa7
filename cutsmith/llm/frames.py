"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    get,
    lit,
    sort_array,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Text is processed in batches of about this size to bound the arrays a task holds in memory.
TEXT_BATCH_BYTES = 1 << 19
# Maximum number of items to broadcast. At a few numeric fields each, this takes tens of megabytes.
BROADCAST_ITEMS = 1_000_000


def temp_column_name() -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def left_join_as_struct(
    docs: DataFrame, lookup: DataFrame, **join_keys: Column
) -> tuple[DataFrame, str]:
    """Left-join ``lookup`` as a single struct column to avoid name collisions. The join is null-safe.

    ``join_keys`` maps each key column of ``lookup`` to an expression on ``docs``. Returns the joined DataFrame and the
    name of the struct column.
    """
    struct_col = temp_column_name()
    conditions = [
        value.eqNullSafe(col(struct_col)[key]) for key, value in join_keys.items()
    ]
    return (
        docs.join(lookup.select(F.struct("*").alias(struct_col)), conditions, "left"),
        struct_col,
    )


def broadcast_if_small(summary: DataFrame, items: DataFrame) -> DataFrame:
    """Broadcast ``summary`` if it aggregates few enough ``items``, to avoid shuffling text; otherwise hint a merge join.

    ``items`` should be narrow and already materialized.
    """
    return summary.hint("broadcast" if items.count() <= BROADCAST_ITEMS else "merge")


def shuffle_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count, which is also the maximum useful number of salt buckets for a hot key."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def transform_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that may drop rows and rewrite ``text``, preserving other columns even if names collide."""
    temp_col = temp_column_name()
    result = transform(
        docs.select(
            "doc_id", "text", F.struct("*").withField("text", lit("")).alias(temp_col)
        )
    )
    return result.select(
        col(temp_col).withField("text", col("text")).alias(temp_col)
    ).select(f"{temp_col}.*")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` with one row per id, for operators whose results refer to documents by id.

    Rows with a null id are dropped, and duplicate ids keep the lexicographically greatest text.
    Only the ids are shuffled unless duplicates exist.
    """
    valid_docs = docs.select(col("doc_id").cast("long"), "text").where(
        "doc_id IS NOT NULL"
    )
    if valid_docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return valid_docs
    return valid_docs.groupBy("doc_id").agg(F.max("text").alias("text"))


def join_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``text`` onto ``df`` by ``doc_id``. ``df`` grows with the corpus, so it is never broadcast."""
    return texts.join(df.hint("merge"), "doc_id")


def training_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample up to ``size`` training rows by smallest hash of ``key``, so the sample is independent of file layout."""
    key_hash = xxhash64(key)
    max_hash = (
        df.select(key_hash.alias("rank"))
        .orderBy("rank")
        .limit(size)
        .agg(F.max("rank"))
        .first()[0]
    )
    return (
        df.where(key_hash <= lit(max_hash).cast("long")).orderBy(key_hash).limit(size)
    )


def portions(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into chunks of about ``TEXT_BATCH_BYTES`` in ``column``. Texts stay intact."""
    chunk_ids = (
        np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        // TEXT_BATCH_BYTES
    )
    offsets = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(batch)]
    return (
        batch.slice(start, stop - start)
        for start, stop in zip(offsets, offsets[1:])
        if stop > start
    )


def map_text_batches(
    docs: DataFrame, schema: str, func: Callable[[pa.RecordBatch], dict]
) -> DataFrame:
    """Apply ``func`` to Arrow batches sized by ``text``. It must return the columns of ``schema``, keyed by name."""
    arrow_schema = pa.schema(to_arrow_type(StructType.fromDDL(schema)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in portions(batch):
                yield pa.RecordBatch.from_pydict(func(chunk), arrow_schema)

    return docs.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame,
    schema: str,
    func: Callable[[dict], Iterable[tuple]],
    batch_size: int = 256,
) -> DataFrame:
    """Flat-map each row, passed to ``func`` as a dict, to zero or more tuples matching ``schema``."""
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                results = [
                    result
                    for row in batch.slice(start, batch_size).to_pylist()
                    for result in func(row)
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(results, arrow_type))

    return df.mapInArrow(process_partition, schema)


def annotate(
    docs: DataFrame, column: str, schema: str, func: Callable[[pa.Array], dict]
) -> DataFrame:
    """Add the columns of ``schema``, computed by ``func`` from ``column``. Only that column is sent to Python."""
    return_type = StructType.fromDDL(schema)
    arrow_schema = pa.schema(to_arrow_type(return_type))

    def annotate_batch(texts: pa.Array) -> pa.Array:
        batches = portions(pa.record_batch({"text": texts}))
        results = [
            pa.RecordBatch.from_pydict(func(batch["text"]), arrow_schema)
            for batch in batches
        ]
        return (
            pa.Table.from_batches(results, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    # Mark the UDF nondeterministic so that a downstream filter on its result does not evaluate it a second time.
    return expand_struct(
        docs,
        arrow_udf(annotate_batch, return_type).asNondeterministic()(
            col(column).cast("string")
        ),
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even when it is used inside a higher-order function."""
    return get(F.transform(array(value), lambda bound: func(bound)), 0)


def named_struct(**fields: Column) -> Column:
    """Build a struct column with one field per keyword argument."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans (``start``, exclusive ``end``) into a sorted array.

    Starts and ends are sorted independently; a merged span closes wherever an end is less than the next start.
    """

    def merge(sorted_bounds: Column) -> Column:
        starts = sorted_bounds["starts"]
        ends = sorted_bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: named_struct(start=start, end=end),
        )

    return let(
        named_struct(starts=sort_array(spans["start"]), ends=sort_array(spans["end"])),
        merge,
    )
