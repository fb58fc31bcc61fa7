"""Pack training rows into dense blocks for repeated scans by threshold searches.

Each scan compares every row with hundreds of threshold vectors. A join would produce one Spark row per pair; on a
block the comparison takes a few vectorized operations, and each task returns only partial sums.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Generator, Hashable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple, Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cutsmith.functions.sql import is_in, quote, text, string_array
from cutsmith.operators.columns import require_columns
from cutsmith.operators.selection import SIGNAL

BLOCK_ROWS = 32_768
# Blocks hold only a few input columns and are scanned hundreds of times, so coalesce up to this many input splits
# per task, as long as each core still gets a few tasks.
SPLITS_PER_TASK, TASKS_PER_CORE = 16, 2
# Partial sums are collected to the driver up to this task count and total size; otherwise Spark aggregates them first.
FAN_IN = 32
FETCHED_BYTES = 1024 * 1024
# Approximate Arrow batch size for sending cached blocks to Python, regardless of how many blocks a task has.
BATCH_BYTES = 2 * 1024 * 1024

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, np.ndarray]


class Block(NamedTuple):
    """Rows of one region and class. ``matrix`` holds the weights followed by each variable, with NaN where missing."""

    region: str
    is_signal: bool
    matrix: np.ndarray


class Measurement(Protocol):
    """An aggregation of weights over one region's rows, requested by a search."""

    region: str
    shape: tuple[int, ...]

    def sums(self, columns: Columns, weights: np.ndarray) -> np.ndarray:
        """Return the partial sums for one block as an array of ``shape``."""


# A search yields measurement requests, receives the (signal, background) efficiencies, and returns its result.
Search = Generator[Measurement, np.ndarray, Any]
# Maps a block to the index of each applicable measurement and its partial sums, with the block's total weight appended.
BlockSums = Callable[[pa.StructScalar], Iterator[tuple[int, np.ndarray]]]
# Maps a block to output record batches inside a task.
BlockTransform = Callable[[Block], Iterator[pa.RecordBatch]]


def map_blocks(
    rows: DataFrame,
    regions: Sequence[str],
    variables: Sequence[str],
    transform: BlockTransform,
    schema: str,
) -> DataFrame:
    """Pack the rows in ``regions`` into blocks, without a shuffle, and apply ``transform`` to each block.

    Packing and transforming run in the same UDF, so a task needs one Python process and buffers one block per group.
    """
    require_columns(rows, variables, "cut variables")
    region_index = f"array_position({string_array(regions)}, region) - 1"
    numeric_rows = rows.filter(is_in("region", regions)).selectExpr(
        f"2 * ({region_index}) + int(cls = {text(SIGNAL)}) AS group_no",
        *(
            f"double({quote(name)}) AS number_{i}"
            for i, name in enumerate(["weight", *variables])
        ),
    )

    def build_block(group_id: int, chunks: list[np.ndarray]) -> Block:
        return Block(
            regions[group_id // 2], bool(group_id % 2), np.concatenate(chunks, axis=1)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffers = defaultdict(list)
        for batch in batches:
            group_ids, *columns = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            matrix = np.stack(columns)
            for group_id in np.unique(group_ids):
                buffers[group_id].append(matrix.compress(group_ids == group_id, axis=1))
                if sum(chunk.shape[1] for chunk in buffers[group_id]) >= BLOCK_ROWS:
                    yield from transform(build_block(group_id, buffers.pop(group_id)))
        for group_id, chunks in buffers.items():
            yield from transform(build_block(group_id, chunks))

    return numeric_rows.mapInArrow(process_partition, schema)


def unpack_block(
    matrix: pa.Scalar, variables: Sequence[str]
) -> tuple[Columns, np.ndarray]:
    """Deserialize a block into its columns by name, with NaN for missing values, and its weights."""
    weights, *columns = np.frombuffer(matrix.as_buffer()).reshape(
        len(variables) + 1, -1
    )
    return dict(zip(variables, columns)), weights


class TrainingBlocks:
    """Cached blocks shared by multiple searches, which run in lockstep with one Spark job per iteration.

    The cache spills to disk and keeps its lineage, so blocks are recomputed if an executor is lost.
    """

    def __init__(
        self, rows: DataFrame, regions: Sequence[str], variables: Sequence[str]
    ) -> None:
        self._variables = list(variables)
        n_splits = rows.rdd.getNumPartitions()
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        self._n_partitions = max(
            min(n_splits, TASKS_PER_CORE * n_cores),
            math.ceil(n_splits / SPLITS_PER_TASK),
            1,
        )
        self._packed = map_blocks(
            rows, list(regions), self._variables, *self._encoding()
        )
        self._blocks = self._packed.coalesce(self._n_partitions)

    def __enter__(self) -> Self:
        # Materialize the cache eagerly, with one task per split. Doing so during a scan would run two Python processes.
        self._packed.persist().count()
        return self

    def __exit__(self, *_: object) -> None:
        self._packed.unpersist()

    def run(self, searches: Mapping[Hashable, Search]) -> dict:
        """Run all searches to completion and return their results under the same keys."""
        results, responses = {}, dict.fromkeys(searches)
        while responses:
            requests = {}
            for key, response in responses.items():
                try:
                    requests[key] = searches[key].send(response)
                except StopIteration as stop:
                    results[key] = stop.value
            responses = dict(zip(requests, self.measure(list(requests.values()))))
        return {key: results[key] for key in searches}

    def measure(self, measurements: Sequence[Measurement]) -> list[np.ndarray]:
        """Return the (signal, background) efficiencies for each measurement.

        Each sum is divided by its class's total weight. The efficiency is 0 if that total is not positive.
        """
        if not measurements:
            return []
        end_offsets = np.cumsum(
            [math.prod(measurement.shape) + 1 for measurement in measurements]
        )
        blocks, block_sums = self._scan(measurements)
        partials = blocks.mapInArrow(
            _task_sums(block_sums, end_offsets), "sums array<double>"
        )
        sums = np.zeros(2 * end_offsets[-1])
        with _limit_arrow_batch_size(blocks.sparkSession):
            if self._n_partitions <= np.clip(FETCHED_BYTES // sums.nbytes, 1, FAN_IN):
                sums = sum(
                    (
                        partial.values.to_numpy()
                        for partial in partials.toArrow()["sums"]
                    ),
                    sums,
                )
            else:
                positions, totals = (
                    partials.selectExpr("posexplode(sums)")
                    .groupBy("pos")
                    .sum("col")
                    .toArrow()
                    .columns
                )
                sums[positions.to_numpy()] = totals.to_numpy()

        efficiencies = []
        for measurement, class_sums in zip(
            measurements, np.split(sums.reshape(2, -1), end_offsets[:-1], axis=1)
        ):
            passing = class_sums[:, :-1]
            total = class_sums[:, -1:]
            ratios = np.divide(
                passing, total, out=np.zeros_like(passing), where=total > 0
            )
            efficiencies.append(ratios.reshape(2, *measurement.shape))
        return efficiencies

    def _encoding(self) -> tuple[BlockTransform, str]:
        """Return the function that serializes a block for caching, and its output schema."""

        def serialize_dense(block: Block) -> Iterator[pa.RecordBatch]:
            region, is_signal, matrix = block
            yield pa.record_batch(
                {
                    "region": [region],
                    "is_signal": [is_signal],
                    "matrix": [matrix.tobytes()],
                }
            )

        return serialize_dense, "region string, is_signal boolean, matrix binary"

    def _scan(self, measurements: Sequence[Measurement]) -> tuple[DataFrame, BlockSums]:
        """Return the DataFrame of blocks to send to Python and the function that computes each block's partial sums."""
        variables = self._variables

        def compute_block_sums(
            block: pa.StructScalar,
        ) -> Iterator[tuple[int, np.ndarray]]:
            region, (columns, weights) = block["region"].as_py(), unpack_block(
                block["matrix"], variables
            )
            for i, measurement in enumerate(measurements):
                if measurement.region == region:
                    yield i, np.append(
                        measurement.sums(columns, weights), weights.sum()
                    )

        return self._blocks, compute_block_sums


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batch size. A block is one row, so Spark's defaults would send dozens per batch."""
    previous_limit = spark.conf.get(_BATCH_BYTES_SETTING)
    spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_SETTING, previous_limit)


def _task_sums(block_sums: BlockSums, end_offsets: np.ndarray):
    """Build a UDF that aggregates a partition into one vector per class: each measurement's sums, then total weight."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, end_offsets[-1]))
        measurement_views = np.split(sums, end_offsets[:-1], axis=1)
        for block in (block for batch in batches for block in batch.to_struct_array()):
            for i, partial_sums in block_sums(block):
                measurement_views[i][
                    0 if block["is_signal"].as_py() else 1
                ] += partial_sums
        yield pa.record_batch(
            [pa.ListArray.from_arrays([0, sums.size], sums.ravel())], ["sums"]
        )

    return aggregate_partition
