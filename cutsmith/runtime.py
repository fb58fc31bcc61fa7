"""Helpers for caching and materializing intermediate results, with row limits on collecting to the driver."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SMALL_TABLE_ROWS = 50_000


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unique path in the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave that unset, since a cluster's executors cannot see each other's disks.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cutsmith-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to the checkpoint directory, where it survives executor loss."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Partitions lost with an executor are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def materialize_summary(df: DataFrame, limit: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Eagerly compute a narrow summary once, so it can be reused or joined back to its input.

    Results of up to ``limit`` rows become a local relation; larger ones are written to the checkpoint directory.
    Either way Spark knows the actual size and broadcasts the result only if it is under the session's threshold.
    """
    with cached(df):
        return materialize_small(df, limit)


def materialize_small(df: DataFrame, limit: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Materialize a result expected to have a few rows per configured group.

    Unlike ``materialize_summary``, this skips caching, so a result over ``limit`` rows is computed twice.
    """
    arrow_table = df.limit(limit + 1).toArrow()
    return (
        materialize(df)
        if arrow_table.num_rows > limit
        else df.sparkSession.createDataFrame(arrow_table, df.schema)
    )


def collect_bounded(
    df: DataFrame, description: str, limit: int = SMALL_TABLE_ROWS
) -> list[Row]:
    """Collect rows to the driver, raising ``ValueError`` if there are more than ``limit``.

    Intended for results whose size is determined by the configuration, such as fitted constants.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}, found more")
    return rows


def run_concurrently[T](
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent actions concurrently so that one job's small final stages do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
