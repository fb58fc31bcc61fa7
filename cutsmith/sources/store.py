"""A store of append-only Parquet tables for incremental jobs that may be interrupted at any time.

Rows are written to new ``write_id=...`` partitions and become visible only once a commit file references that write.
Readers therefore never see partial output from an interrupted job, and no cleanup is needed before a restart. A store
supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cutsmith.functions.sql import text
from cutsmith.operators.columns import with_columns
from cutsmith.sources import files
from cutsmith.sources.tables import read_table


@dataclass(frozen=True)
class Commit:
    """Schemas, partition columns and job metadata for a set of tables written together."""

    write_id: str
    schemas: dict[str, dict]
    partition_by: dict[str, Sequence[str]]
    note: dict[str, Any] = field(default_factory=dict)


class TableStore:
    """Tables stored under one directory. ``latest`` is the most recent commit, or None."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        names = [
            name
            for name in files.list_names(spark, f"{folder}/commits")
            if name.endswith(".json")
        ]
        self._n_commits = len(names)
        self.latest = (
            Commit(
                **json.loads(files.read_text(spark, f"{folder}/commits/{names[-1]}"))
            )
            if names
            else None
        )

    def write(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, Sequence[str]] | None = None,
    ) -> Commit:
        """Append rows to each table using its partition columns. The rows are not visible until ``commit``."""
        write_id = uuid.uuid4().hex
        schemas = {}
        partition_by = dict(partition_by or {})
        for name, df in tables.items():
            tagged_df = with_columns(df, write_id=text(write_id))
            partition_columns = [*partition_by.get(name, ()), "write_id"]
            tagged_df.write.mode("append").partitionBy(*partition_columns).parquet(
                f"{self._folder}/{name}"
            )
            schemas[name] = tagged_df.schema.jsonValue()
        return Commit(write_id, schemas, partition_by)

    def commit(self, pending_write: Commit, **metadata: Any) -> None:
        """Commit a write, making all of its tables visible atomically."""
        committed = replace(pending_write, note=metadata)
        path = f"{self._folder}/commits/{self._n_commits:08d}.json"
        files.write_text(self._spark, path, json.dumps(asdict(committed)))
        self.latest, self._n_commits = committed, self._n_commits + 1

    def commits(self) -> DataFrame:
        """Return the ``write_id`` and ``note`` of every commit. Non-string note values are returned as JSON."""
        return self._spark.read.json(
            f"{self._folder}/commits", "write_id string, note map<string, string>"
        )

    def read(self, name: str) -> DataFrame:
        """Read all committed rows of a table, including their ``write_id``."""
        return self._all_writes(name).join(self.commits(), "write_id", "semi")

    def read_latest(self, name: str) -> DataFrame:
        """Read only the latest commit's rows, for tables where each commit writes a full snapshot."""
        return (
            self._all_writes(name)
            .filter(f"write_id = {text(self.latest.write_id)}")
            .drop("write_id")
        )

    def _all_writes(self, name: str) -> DataFrame:
        if self.latest is None:
            raise FileNotFoundError(f"nothing has been committed in {self._folder}")
        schema = StructType.fromJson(self.latest.schemas[name])
        partition_by = self.latest.partition_by.get(name, ())
        return read_table(self._spark, f"{self._folder}/{name}", schema, partition_by)
