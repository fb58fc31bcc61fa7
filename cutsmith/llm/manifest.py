"""Build a Merkle manifest for a corpus, with a single root digest and a compact inclusion proof for each document.

Each source has a Merkle tree over its documents, ordered by id. A top-level tree combines the per-source subroots.

::

    manifest.json     root digest and build parameters; written last
    leaves/           each document's position in its source's tree
    sources/          each source's subroot and its path to the root
    log/              the nodes of all trees, in postorder
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
)

from cutsmith.functions.sql import quote
from cutsmith.llm.postorder_log import (
    EMPTY_PATH,
    SEGMENTS_SCHEMA,
    TreeShape,
    build_tiers,
    compute_root_from_path,
    get_tree_roots,
    with_proof_paths,
)
from cutsmith.llm.scratch import Scratch, materialize_result
from cutsmith.operators.splitting import number_rows
from cutsmith.sources import files
from cutsmith.sources.tables import write_table

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Tree keys are never null, and the key for a null source sorts first.
_TREE_KEY_EXPR = "nvl(concat('+', source), '')"
_SOURCE_EXPR = "if(tree = '', NULL, substr(tree, 2))"


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Return the SHA-256 of the concatenated ``fields``, each encoded as ``<bytes>:<value>``, or ``-`` if null."""
    values = (col(quote(name)).cast("string") for name in fields)
    encoded = (
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    )
    return sha2(concat(*encoded), 256)


@dataclass(frozen=True)
class Manifest:
    """A persisted Merkle manifest. ``root`` is None for an empty corpus."""

    spark: SparkSession
    folder: str
    root: str | None
    fields: Sequence[str]
    shape: TreeShape
    n_tiers: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Load the manifest from ``folder``. A partially written manifest is treated as missing."""
        metadata = json.loads(files.read_text(spark, f"{folder}/manifest.json"))
        return cls(
            spark, folder, **metadata | {"shape": TreeShape(**metadata["shape"])}
        )

    def subroots(self) -> DataFrame:
        """Return each ``source`` and its ``subroot``, for detecting which sources changed between corpus versions."""
        return self._table("sources").selectExpr(
            f"{_SOURCE_EXPR} AS source", "root AS subroot"
        )

    def proofs(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Return inclusion proofs for all leaves, or only for ``doc_ids`` if given.

        The columns are ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof``. A proof lists the sibling
        digests ``before`` and ``after`` the node at each level up to the root.
        """
        positions = self._table("leaves").select("doc_id", "tree", "leaf_no")
        return self._proven(
            positions
            if doc_ids is None
            else positions.join(doc_ids.select("doc_id"), "doc_id", "semi")
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row against the manifest.

        Returns the ``proofs`` columns, the root recomputed from the row's content (``folded_root``) and ``verified``.
        Rows are matched to a leaf by digest, falling back to the first leaf with the same id. Unmatched rows keep only
        their id and fail verification. Duplicate rows are verified separately; other columns are ignored.
        """
        leaves = self._table("leaves").selectExpr(
            "doc_id", "digest AS found", "struct(tree, leaf_no) AS place"
        )
        digest_lookup = leaves.groupBy("found").agg(F.min("place").alias("by_digest"))
        id_lookup = leaves.groupBy("doc_id").agg(F.min("place").alias("by_id"))
        doc_digests = docs.select("doc_id", leaf_digest(self.fields).alias("found"))
        joined = doc_digests.join(digest_lookup, "found", "left").join(
            id_lookup, "doc_id", "left"
        )
        positions = joined.selectExpr(
            "doc_id", "found", "nvl(by_digest, by_id) AS place"
        )
        positions = materialize_result(positions.select("doc_id", "found", "place.*"))
        matched = self._proven(positions.filter("tree IS NOT NULL"))
        matched = matched.withColumn(
            "folded_root", compute_root_from_path(col("found"), col("proof"))
        ).drop("found")
        unmatched = positions.filter("tree IS NULL").select("doc_id")
        return matched.unionByName(unmatched, True).selectExpr(
            "*", "(folded_root = root) IS TRUE AS verified"
        )

    def _proven(self, positions: DataFrame) -> DataFrame:
        reader = self.spark.read.schema(SEGMENTS_SCHEMA)
        tiers = [
            reader.parquet(f"{self.folder}/log/leaves-{tier}")
            for tier in range(self.n_tiers)
        ]
        return with_proof_paths(
            positions, tiers, self._table("sources"), self.shape
        ).select(
            *positions.drop("tree", "leaf_no").columns,
            expr(_SOURCE_EXPR).alias("source"),
            col("digest").alias("leaf"),
            col("root").alias("subroot"),
            lit(self.root).cast("string").alias("root"),
            col("path").alias("proof"),
        )

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")


def write_manifest(
    docs: DataFrame,
    folder: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Write a manifest for ``docs`` to ``folder``, which must not already contain one.

    ``docs`` needs ``doc_id``, ``source`` and the ``fields`` to hash. Text is read once, in full, and never shuffled.
    Numbering and hashing are distributed across tasks, even within a single large source.

    Every row becomes a leaf, including duplicates. Null sources and ids sort first, and id ties are broken by digest.
    Null and empty fields hash differently. Other columns are ignored. Empty input gives a manifest with no root.
    """
    spark = docs.sparkSession

    def write_trees(leaves: DataFrame, name: str) -> list[DataFrame]:
        return build_tiers(
            leaves,
            shape,
            lambda tier, segments: write_table(segments, f"{folder}/log/{name}-{tier}"),
        )

    with Scratch(spark) as scratch:
        # Use a unique tiebreaker as the last sort key so duplicates of one row can be spread across tasks.
        tiebreaker = monotonically_increasing_id().alias("copy_no")
        hashed = docs.select(
            expr(_TREE_KEY_EXPR).alias("tree"),
            "doc_id",
            leaf_digest(fields).alias("digest"),
            tiebreaker,
        )
        numbered = _number_leaves(scratch.table(hashed), "doc_id", "digest", "copy_no")
        leaves = write_table(numbered.drop("copy_no"), f"{folder}/leaves")
    tiers = write_trees(leaves, "leaves")

    subroots = get_tree_roots(reduce(DataFrame.union, tiers)).selectExpr(
        "struct(*) AS own", "'' AS tree", "root AS digest"
    )
    subroots = _number_leaves(subroots, "own")
    top_tiers = write_trees(subroots, "sources")
    top_root = get_tree_roots(top_tiers[-1]).selectExpr("*", f"{EMPTY_PATH} AS path")
    write_table(
        with_proof_paths(subroots, top_tiers, top_root, shape).select("own.*", "path"),
        f"{folder}/sources",
    )

    root = next((row.root for row in top_root.take(1)), None)
    metadata = {
        "root": root,
        "fields": list(fields),
        "shape": asdict(shape),
        "n_tiers": len(tiers),
    }
    files.write_text(spark, f"{folder}/manifest.json", json.dumps(metadata, indent=2))
    return Manifest.open(spark, folder)


def _number_leaves(df: DataFrame, *order_cols: str) -> DataFrame:
    numbered = number_rows(df, ["tree"], *order_cols)
    return numbered.selectExpr(
        "* EXCEPT (row_no, group_size)",
        "row_no - 1 AS leaf_no",
        "group_size AS n_leaves",
    )
