"""Store a tokenized corpus as raw binary shards, with a minimal perfect hash index for lookups by document id.

::

    shards/<first doc_id>.bin   token ids only: little-endian, 16-bit if the vocabulary fits, otherwise 32-bit
    index/<part>.mph            perfect hash byte length (8 bytes), the hash, and one INDEX_RECORD_DTYPE per slot
    shard_list/                 Parquet: each shard, its token count and the total token count of preceding shards
    store.json                  token id dtype and index partition count; written last as the commit marker

Tasks do their I/O through ``pyarrow.fs``, so the directory may be on a shared mount, HDFS or an object store.
Task retries are idempotent: file names and contents depend only on the input, and files are renamed into place.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr

from cutsmith.llm.frames import TEXT_BATCH_BYTES, portions, deduplicate_by_doc_id
from cutsmith.llm.perfect_hash import PerfectHash
from cutsmith.llm.scratch import Scratch
from cutsmith.llm.tokens import TOKEN_ID_DTYPE, Encoder
from cutsmith.llm.words import mix64
from cutsmith.sources import files

# ``offset`` is the token offset within the shard and ``start`` the token offset within the corpus. The fingerprint is
# a bijective hash of the document id, so lookups never return false positives.
INDEX_RECORD_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("shard", "<i8"),
        ("offset", "<i8"),
        ("start", "<i8"),
        ("n_tokens", "<i8"),
    ]
)
_LOCATION_FIELDS = INDEX_RECORD_DTYPE.names[1:]
# Shards are read in chunks of this many tokens; documents that start in the same chunk are read by the same task.
_CHUNK_TOKENS = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """Handle to a written store. It holds no Spark objects, so it can be passed to a data loader to call ``get``."""

    folder: str
    id_type: str
    n_parts: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        """Open the store in ``folder``, raising an error if it is incomplete."""
        return cls(
            files.qualify_path(spark, folder),
            **json.loads(files.read_text(spark, f"{folder}/store.json")),
        )

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None. Opens one index partition and one shard regardless of corpus size."""
        doc_ids = np.array([doc_id], np.int64)
        found, records = self._probe(_parts(doc_ids, self.n_parts)[0], doc_ids)
        if not found[0]:
            return None
        with _open_input(f"{self.folder}/shards/{records[0]['shard']}.bin") as shard:
            return self._ids(
                shard, int(records[0]["offset"]), int(records[0]["n_tokens"])
            )

    def read(self, keys: DataFrame) -> DataFrame:
        """Return ``start``, ``n_tokens`` and ``ids`` (32-bit, little-endian) for each distinct ``doc_id`` in ``keys``.

        Null and unknown document ids are dropped.
        """

        def lookup_locations(group: pa.Table) -> pa.Table:
            doc_ids = group["doc_id"].to_numpy()
            found, records = self._probe(group["part"][0].as_py(), doc_ids)
            return pa.table(
                {
                    "doc_id": doc_ids[found],
                    **{name: records[name] for name in _LOCATION_FIELDS},
                }
            )

        distinct_keys = keys.select(col("doc_id").cast("long")).dropna().distinct()
        schema = ", ".join(f"{name} long" for name in ("doc_id", *_LOCATION_FIELDS))
        locations = (
            _with_partition_id(distinct_keys, self.n_parts)
            .groupBy("part")
            .applyInArrow(lookup_locations, schema)
        )
        partitioned = locations.repartition(
            "shard", expr(f"offset div {_CHUNK_TOKENS}")
        )
        sorted_locations = partitioned.sortWithinPartitions("shard", "offset")
        return sorted_locations.mapInArrow(
            self._payloads, "doc_id long, start long, n_tokens long, ids binary"
        )

    def _probe(
        self, partition_id: int, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``doc_ids`` in one index partition and return a mask of the ids found, plus their records."""
        fingerprints = _hash_doc_ids(doc_ids)
        with _open_input(f"{self.folder}/index/{partition_id}.mph") as index:
            hash_size = int.from_bytes(index.read(8), "little")
            slots = PerfectHash.from_bytes(index.read(hash_size)).slots(fingerprints)
            found = slots >= 0
            if not found.any():
                return found, np.zeros(0, INDEX_RECORD_DTYPE)
            first = int(slots[found].min())
            last = int(slots.max())
            buffer = index.read_at(
                (last - first + 1) * INDEX_RECORD_DTYPE.itemsize,
                8 + hash_size + first * INDEX_RECORD_DTYPE.itemsize,
            )
        records = np.frombuffer(buffer, INDEX_RECORD_DTYPE)[
            np.maximum(slots - first, 0)
        ]
        found &= records["fingerprint"] == fingerprints
        return found, records[found]

    def _payloads(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        locations = chain.from_iterable(batch.to_pylist() for batch in batches)
        for shard_id, shard_locations in groupby(locations, lambda loc: loc["shard"]):
            with _open_input(f"{self.folder}/shards/{shard_id}.bin") as shard:
                for _, group in groupby(
                    shard_locations,
                    lambda loc: loc["offset"]
                    * TOKEN_ID_DTYPE.itemsize
                    // TEXT_BATCH_BYTES,
                ):
                    rows = [
                        loc
                        | {
                            "ids": bytes(
                                self._ids(shard, loc["offset"], loc["n_tokens"])
                            )
                        }
                        for loc in group
                    ]
                    yield pa.RecordBatch.from_pylist(rows).select(
                        ["doc_id", "start", "n_tokens", "ids"]
                    )

    def _ids(self, shard: pa.NativeFile, offset: int, count: int) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        return np.frombuffer(
            shard.read_at(count * itemsize, offset * itemsize), self.id_type, count
        ).astype(TOKEN_ID_DTYPE)


def write_token_store(
    docs: DataFrame,
    encoder: Encoder,
    folder: str,
    shard_tokens: int = 1 << 28,
    keys_per_part: int = 1 << 16,
) -> TokenStore:
    """Tokenize all documents and write them in ascending ``doc_id`` order to ``folder``, which must not exist yet.

    A shard rolls over soon after ``shard_tokens`` tokens, and a document never spans shards. The index is split into
    partitions of about ``keys_per_part`` keys, so the memory to build or probe one is independent of corpus size.

    A null or empty text is stored as just the end-of-text token. Rows with a null ``doc_id`` are dropped, and
    duplicate ids are deduplicated by keeping the maximum text. Other columns are ignored, and empty input produces a
    valid empty store.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    folder, id_type = files.qualify_path(spark, folder), (
        "<u2" if encoder.largest_id < 1 << 16 else "<u4"
    )

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remaining = chain.from_iterable(map(portions, batches))
        for first_batch in remaining:
            shard_id = first_batch["doc_id"][0].as_py()
            with _open_atomic_output(f"{folder}/shards/{shard_id}.bin") as shard:
                yield from _fill_shard(
                    shard,
                    shard_id,
                    chain([first_batch], remaining),
                    encoder,
                    id_type,
                    shard_tokens,
                )

    with Scratch(spark) as scratch:
        sorted_docs = (
            deduplicate_by_doc_id(docs)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
        )
        locations = scratch.table(
            sorted_docs.mapInArrow(
                write_shards, "doc_id long, shard long, offset long, n_tokens long"
            )
        )
        shard_sizes = locations.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
        shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
        shard_sizes.withColumn("before", shard_start).write.parquet(
            f"{folder}/shard_list"
        )
        shards = spark.read.parquet(f"{folder}/shard_list")
        store = TokenStore(
            folder, id_type, max(1, -(-locations.count() // keys_per_part))
        )
        _write_index(
            locations.join(shards, "shard").withColumn(
                "start", expr("before + offset")
            ),
            store,
        )
    files.write_text(
        spark,
        f"{folder}/store.json",
        json.dumps({"id_type": id_type, "n_parts": store.n_parts}),
    )
    return store


def _fill_shard(
    shard: pa.NativeFile,
    shard_id: int,
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    id_type: str,
    capacity: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize and append document batches until the shard is full, yielding each document's location."""
    n_written = 0
    for batch in batches:
        ids, offsets = encoder.encode(batch["text"])
        shard.write(ids.astype(id_type).tobytes())
        locations = {
            "shard": np.full(len(batch), shard_id),
            "offset": n_written + offsets[:-1],
            "n_tokens": np.diff(offsets),
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], **locations})
        n_written += len(ids)
        if n_written >= capacity:
            return


def _write_index(locations: DataFrame, store: TokenStore) -> None:
    def write_partition(partition: pa.Table, entries: pa.Table) -> pa.Table:
        fingerprints = _hash_doc_ids(entries["doc_id"].to_numpy())
        mph = PerfectHash.build(fingerprints)
        records = np.zeros(len(fingerprints), INDEX_RECORD_DTYPE)
        slots = mph.slots(fingerprints)
        header = mph.to_bytes()
        records["fingerprint"][slots] = fingerprints
        for name in _LOCATION_FIELDS:
            records[name][slots] = entries[name].to_numpy()
        with _open_atomic_output(
            f"{store.folder}/index/{partition['part'][0].as_py()}.mph"
        ) as index:
            index.write(len(header).to_bytes(8, "little") + header + records.tobytes())
        return partition

    # Write empty partitions too, so that a missing file always indicates a corrupt store.
    all_partitions = (
        locations.sparkSession.range(store.n_parts).toDF("part").groupBy("part")
    )
    grouped_entries = _with_partition_id(
        locations.select("doc_id", *_LOCATION_FIELDS), store.n_parts
    ).groupBy("part")
    all_partitions.cogroup(grouped_entries).applyInArrow(
        write_partition, "part long"
    ).count()


def _hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    return mix64(doc_ids.view(np.uint64))


def _parts(doc_ids: np.ndarray, n_partitions: int) -> np.ndarray:
    return (_hash_doc_ids(doc_ids) % np.uint64(n_partitions)).astype(np.int64)


def _with_partition_id(df: DataFrame, n_partitions: int) -> DataFrame:
    def get_partition_ids(doc_ids: pa.Array) -> pa.Array:
        return pa.array(_parts(doc_ids.to_numpy(), n_partitions))

    return df.withColumn("part", arrow_udf(get_partition_ids, "long")("doc_id"))


def _locate(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    # Hadoop does not percent-encode local paths, so ``from_uri`` would parse them incorrectly.
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(uri)


def _open_input(uri: str) -> pa.NativeFile:
    file_system, path = _locate(uri)
    return file_system.open_input_file(path)


@contextmanager
def _open_atomic_output(uri: str) -> Iterator[pa.NativeFile]:
    file_system, path = _locate(uri)
    parent = path.rpartition("/")[0]
    file_system.create_dir(parent)
    temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, path)
