"""Stream raw events from a landing directory and label them as they arrive.

Each query stores its checkpoint in its output directory, so restarting it with that directory resumes processing.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cutsmith.operators.matching import EVENT_KEY, NtupleSpec, build_ntuple
from cutsmith.runtime import literal_table
from cutsmith.sources.tables import BY_SAMPLE, EVENTS_SCHEMA, read_table

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

Trigger = Mapping[str, Any]
# Process all available files, then stop. To keep running, pass e.g. {"processingTime": "1 minute"}.
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})


def follow(
    spark: SparkSession, landing_path: str, schema: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files from a directory, which may be partitioned or given as a glob pattern."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_path)
    )


@contextmanager
def restartable(
    stream: DataFrame, folder: str, trigger: Trigger
) -> Iterator[DataStreamWriter]:
    """Yield a writer that checkpoints to ``<folder>/checkpoint``. Start the query inside the ``with`` block.

    Deduplication stores a key per row, so those queries use RocksDB to keep state on disk rather than on the heap,
    unless the session already sets a state store provider. Running sums have little state and are faster without it.
    """
    conf = stream.sparkSession.conf
    has_deduplication = (
        "Deduplicate" in stream._jdf.queryExecution().analyzed().treeString()
    )
    use_rocksdb = has_deduplication and conf.get(STATE_STORE, None) is None
    if use_rocksdb:
        conf.set(
            STATE_STORE,
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    try:
        yield stream.writeStream.option(
            "checkpointLocation", f"{folder}/checkpoint"
        ).trigger(**trigger)
    finally:
        if use_rocksdb:
            conf.unset(STATE_STORE)


def start_ntuple(
    events: DataFrame,
    folder: str,
    spec: NtupleSpec = NtupleSpec(),
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Write each distinct event's electrons exactly once to ``<folder>/electrons``, partitioned by sample.

    Duplicates can arrive arbitrarily late, so there is no watermark and the state store retains every electron's key
    (not the full row). Events are labelled before deduplication, so only flat rows are shuffled.
    """
    electrons = build_ntuple(events, spec).dropDuplicates([*EVENT_KEY, "electron_idx"])
    with restartable(electrons, folder, trigger) as writer:
        return writer.partitionBy(*BY_SAMPLE).start(f"{folder}/electrons", "parquet")


def read_ntuple(
    spark: SparkSession, folder: str, spec: NtupleSpec = NtupleSpec()
) -> DataFrame:
    """Read the electrons from all micro-batches committed by ``start_ntuple``."""
    schema = build_ntuple(literal_table(spark, [], EVENTS_SCHEMA), spec).schema
    return read_table(spark, f"{folder}/electrons", schema, BY_SAMPLE)
