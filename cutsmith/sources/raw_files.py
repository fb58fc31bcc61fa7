"""Read lists of raw event files, tolerating missing or corrupt files."""

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cutsmith.functions.sql import aliased_columns
from cutsmith.runtime import literal_table
from cutsmith.sources import files

READ = "read"
DAMAGED = "damaged"
ABSENT = "absent"
# File lists are processed in batches to limit the size of each query plan, broadcast and collected summary.
FILES_PER_BATCH = 10_000


class RawFile(NamedTuple):
    """A file list entry. The entry, not the file's contents, determines which sample its events belong to."""

    sample_name: str
    file_id: int
    path: str
    state: str = ABSENT
    n_events: int = 0


RAW_FILE_SCHEMA = (
    "sample_name string, file_id bigint, path string, state string, n_events bigint"
)


def read_footers(
    spark: SparkSession, batch: Sequence[RawFile], schema: str
) -> list[RawFile]:
    """Return the files with qualified paths, setting ``state`` and ``n_events`` from their Parquet footers.

    Executors count rows without decoding events. A file that yields no rows is considered empty only if its footer
    confirms it.
    """
    resolved = list(_resolve_files(spark, batch))
    counts_df = (
        _scan_ignoring_corrupt_files(
            spark, [raw for raw in resolved if raw.state != ABSENT], schema
        )
        .groupBy("uri")
        .count()
    )
    counts = dict(
        counts_df.select(*aliased_columns(path=files.PATH_OF_URI), "count").collect()
    )
    for raw in resolved:
        if (
            raw.state != ABSENT
            and raw.path not in counts
            and files.read_parquet_row_count(spark, raw.path) == 0
        ):
            counts[raw.path] = 0
    return [
        (
            raw._replace(state=READ, n_events=counts[raw.path])
            if raw.path in counts
            else raw
        )
        for raw in resolved
    ]


def decode_files(
    spark: SparkSession, batch: Sequence[RawFile], schema: str
) -> DataFrame:
    """Read events from the files that have a valid footer.

    A partially corrupt file yields fewer rows than its ``n_events``, so callers should compare the two.
    """
    if len(batch) > FILES_PER_BATCH:
        raise ValueError(f"a batch has at most {FILES_PER_BATCH} files")
    non_empty_files = [raw for raw in batch if raw.n_events]
    events = _scan_ignoring_corrupt_files(spark, non_empty_files, schema)
    file_lookup = literal_table(spark, non_empty_files, RAW_FILE_SCHEMA).select(
        "path", "sample_name", "file_id"
    )
    # This always-true filter forces both arrays to be fully decoded, so column pruning cannot hide corruption.
    decoded = events.filter("nvl(array_size(reco), 0) + nvl(array_size(truth), 0) >= 0")
    events_with_path = decoded.drop("sample_name", "file_id").select(
        "*", *aliased_columns(path=files.PATH_OF_URI)
    )
    return events_with_path.join(file_lookup.hint("broadcast"), "path").select(
        *events.drop("uri").columns
    )


def _resolve_files(
    spark: SparkSession, raw_files: Iterable[RawFile]
) -> Iterator[RawFile]:
    """Yield the files with qualified paths. Existing files are marked ``DAMAGED`` until their footer is read."""

    @lru_cache(maxsize=64)
    def list_folder(folder: str) -> tuple[str, set[str]]:
        return files.qualify_path(spark, folder), set(files.list_names(spark, folder))

    for raw in raw_files:
        folder, _, name = raw.path.rpartition("/")
        qualified_folder, names = list_folder(folder or ".")
        yield raw._replace(
            path=f"{qualified_folder}/{name}",
            state=DAMAGED if name in names else ABSENT,
        )


def _scan_ignoring_corrupt_files(
    spark: SparkSession, raw_files: Sequence[RawFile], schema: str
) -> DataFrame:
    """Read events with their source file ``uri``, skipping the rest of a file after a read error."""
    if not raw_files:
        return literal_table(spark, [], f"{schema}, uri string")
    options = {
        "ignoreCorruptFiles": True,
        "ignoreMissingFiles": True,
        "parquet.page.verify-checksum.enabled": True,
    }
    events = (
        spark.read.schema(schema)
        .options(**options)
        .parquet(*files.escape_globs({raw.path for raw in raw_files}))
    )
    return events.selectExpr("*", "_metadata.file_path AS uri")
