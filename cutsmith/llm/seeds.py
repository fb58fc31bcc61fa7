"""Join each occurrence of a seed to that seed's first occurrence, at the scale of one seed per word.

Most seeds are unique, and one Spark row per seed would cost more than the text itself. Seeds are therefore shuffled as
packed arrays, one per input batch and hash partition, and only repeated seeds become rows. To avoid skew, a seed that
is frequent within a batch sends only its first occurrence (the representative, flagged ``_ENVOY``) to its partition.
The others are salted across partitions (flagged ``_SCATTERED``) and joined to the result afterwards.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cutsmith.llm.scratch import Scratch
from cutsmith.llm.words import split_bytes, rebatch_arrays, mix64, find_run_starts
from cutsmith.operators.joins import join_counted

SEED_DTYPE = np.dtype(
    [("seed", "<u8"), ("doc_id", "<i8"), ("at", "<i4"), ("flags", "i1")]
)
PACKED_SEEDS_SCHEMA = "part long, records binary"
# Caller flags. SILENT: can be a first occurrence but emits no match itself. MARKED: sets ``marked`` on its match.
SILENT, MARKED = 1, 2
# Approximate number of seeds per input batch and per hash partition.
SEED_BATCH_SIZE = 1 << 20

_FREQUENT_SEED_THRESHOLD = 4
_ENVOY, _SCATTERED = 4, 8
_MATCHES_SCHEMA = "doc_id long, at int, marked boolean, source_id long, source_at int, frequent_seed long, silent boolean"


def seed_records(
    seeds: np.ndarray,
    doc_ids: np.ndarray,
    offsets: np.ndarray,
    flags: np.ndarray | int = 0,
) -> np.ndarray:
    """Build a ``SEED_DTYPE`` array of seed occurrences."""
    records = np.empty(len(seeds), SEED_DTYPE)
    records["seed"], records["doc_id"], records["at"], records["flags"] = (
        seeds,
        doc_ids,
        offsets,
        flags,
    )
    return records


def pack_seeds(
    occurrences: Iterable[np.ndarray], n_partitions: int
) -> Iterator[pa.RecordBatch]:
    """Pack ``SEED_DTYPE`` arrays into ``PACKED_SEEDS_SCHEMA`` rows. Runs inside a Spark task."""
    for records in rebatch_arrays(occurrences, SEED_BATCH_SIZE):
        frequent_indices, is_first = _sort_records(
            records, _has_min_count(records["seed"], _FREQUENT_SEED_THRESHOLD)
        )
        records["flags"][frequent_indices] |= np.where(
            is_first, _ENVOY, _SCATTERED
        ).astype(np.int8)
        partition_keys = records["seed"].copy()
        salted_indices = frequent_indices[~is_first]
        partition_keys[salted_indices] += mix64(
            records["doc_id"][salted_indices].astype(np.uint64)
        )

        part_ids = ((partition_keys >> 16) % n_partitions).astype(
            np.min_scalar_type(n_partitions)
        )
        order = np.argsort(part_ids, kind="stable")
        order = order[
            records["flags"][order] & (SILENT | _SCATTERED) != SILENT | _SCATTERED
        ]
        starts = find_run_starts(part_ids[order])
        packed = split_bytes(
            records.take(order).tobytes(),
            np.append(starts, len(order)) * SEED_DTYPE.itemsize,
        )
        yield pa.record_batch(
            {
                "part": part_ids[order[starts]].astype(np.int64),
                "records": packed.cast(pa.binary()),
            }
        )


def match_first_occurrences(packed: DataFrame, scratch: Scratch) -> DataFrame:
    """Match each later occurrence (``doc_id``, ``at``, ``marked``) to the first one (``source_id``, ``source_at``)."""
    matches = scratch.table(
        packed.groupBy("part").applyInArrow(_match_partition, _MATCHES_SCHEMA)
    )
    aggs = (F.max(name).alias(name) for name in ("source_id", "source_at"))
    sources = (
        matches.filter("frequent_seed IS NOT NULL")
        .groupBy("frequent_seed")
        .agg(*aggs, count("*").alias("n"))
    )
    salted = matches.filter("source_id IS NULL").drop("source_id", "source_at")
    salted_matches = join_counted(
        salted, scratch.table(sources), "frequent_seed", "n", "inner"
    ).drop("n")
    all_matches = matches.filter("source_id IS NOT NULL").unionByName(salted_matches)
    return all_matches.filter(
        "NOT silent AND (doc_id != source_id OR at != source_at)"
    ).drop("frequent_seed", "silent")


def _match_partition(part: pa.Table) -> pa.Table:
    records = np.frombuffer(b"".join(part["records"].to_pylist()), SEED_DTYPE)
    is_salted = records["flags"] & _SCATTERED > 0
    is_representative = records["flags"] & _ENVOY > 0
    repeated, is_first = _sort_records(
        records, (_has_min_count(records["seed"], 2) | is_representative) & ~is_salted
    )
    first_indices = repeated[is_first][np.cumsum(is_first) - 1]
    should_emit = is_representative[repeated] | ~is_first & (
        records["flags"][repeated] & SILENT == 0
    )

    salted_indices = np.flatnonzero(is_salted)
    target, source = (
        records.take(np.append(rows[should_emit], salted_indices))
        for rows in (repeated, first_indices)
    )
    flags = target["flags"]
    return pa.table(
        {
            "doc_id": target["doc_id"].copy(),
            "at": target["at"].copy(),
            "marked": flags & MARKED > 0,
            "source_id": pa.array(source["doc_id"].copy(), mask=flags & _SCATTERED > 0),
            "source_at": pa.array(source["at"].copy(), mask=flags & _SCATTERED > 0),
            "frequent_seed": pa.array(
                target["seed"].astype(np.int64), mask=flags & (_SCATTERED | _ENVOY) == 0
            ),
            "silent": flags & SILENT > 0,
        }
    )


def _has_min_count(seeds: np.ndarray, min_count: int) -> np.ndarray:
    """Return a mask of the seeds that occur at least ``min_count`` times."""
    sorted_seeds = np.sort(seeds)
    shifted = sorted_seeds[min_count - 1 :]
    frequent_seeds = pa.array(shifted[shifted == sorted_seeds[: len(shifted)]])
    return pc.is_in(seeds.copy(), frequent_seeds).to_numpy(zero_copy_only=False)


def _sort_records(
    records: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected records' indices, sorted by seed and position, and a mask of each seed's first occurrence."""
    indices = np.flatnonzero(mask)
    indices = indices[
        np.lexsort([records[name][indices] for name in ("at", "doc_id", "seed")])
    ]
    is_first = np.zeros(len(indices), np.bool_)
    is_first[find_run_starts(records["seed"][indices])] = True
    return indices, is_first
