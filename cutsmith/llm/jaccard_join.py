"""Exact Jaccard self-join on word shingles, using adaptive prefix filtering (Wang, Li and Feng, 2012).

Shingles are ordered by frequency. If two sets meet the similarity threshold, their minimal prefixes share a shingle,
and prefixes extended by ``m - 1`` shingles share ``m``. Each document picks the prefix length that minimises its
estimated candidate cost, and a pair is verified only if it has the overlap that its prefix lengths require.

Identical sets are deduplicated before the join. Documents are then blocked by their most frequent prefix shingle (the
blocking key, ``theme``), and each block is hash-partitioned into cells of bounded size. A tile is a pair of cells from
candidate blocks; one task compares them and returns a spanning forest, so document pairs are never materialized as
rows. A large cluster of near duplicates is first connected through one of its cells, in linear time, and documents
already known to be connected are not compared again.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, first, least

from cutsmith.llm.components import connected_components, add_root_rows
from cutsmith.llm.frames import (
    left_join_as_struct,
    to_list_array,
    map_text_batches,
    portions,
    deduplicate_by_doc_id,
    join_texts,
)
from cutsmith.llm.scratch import Scratch, materialize_result
from cutsmith.llm.words import WordBatch, sizes_to_offsets

# Shingle frequencies are estimated with this many hashed counters (8 MiB). Shingle order affects cost, never results.
_SEGMENTS, _SEGMENT_SIZE = 512, 4096
_NUM_COUNTERS = _SEGMENTS * _SEGMENT_SIZE
# Cost model, in units of one joined prefix shingle: the expected number of other documents containing a shingle that
# the counters cannot distinguish from a unique one, and the cost of verifying one shingle of a candidate.
_CHANCE_SHARERS, _VERIFY_COST = 0.1, 0.1
# Per-document overhead, in shingles, when sizing cells. This also bounds the number of documents per cell.
_DOCUMENT_WEIGHT = 128


@dataclass(frozen=True)
class JoinSettings:
    """Documents are linked if their ``shingle_words``-word shingle sets have Jaccard similarity >= ``min_percent``."""

    shingle_words: int = 5
    min_percent: int = 80
    cell_shingles: int = 1 << 16

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive and min_percent between 1 and 100"
            )


def find_similarity_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings(), count_links: bool = False
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest id in its connected component).

    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle gets a single shingle of
    all its words. Shingles are compared by 64-bit hash. ``count_links`` adds ``n_links``, each document's degree in the
    similarity graph; this requires verifying every pair of non-identical near duplicates, even in large clusters.

    Null or empty text has no shingles and no links. Rows with a null id are dropped, and duplicate ids keep the
    lexicographically greatest text. Other columns are ignored. Texts are never truncated, and empty input produces an
    empty result.
    """
    spark = docs.sparkSession
    texts = deduplicate_by_doc_id(docs)
    counters = spark.sparkContext.broadcast(_count_shingles(texts, settings))
    with Scratch(spark) as scratch:
        with Scratch(spark) as prefix_scratch:
            signatures = prefix_scratch.table(
                _compute_signatures(texts, counters, settings)
            )
            distinct_signatures = prefix_scratch.table(_deduplicate_sets(signatures))
            members, sets = (
                scratch.table(table.drop("matches", "prefix"))
                for table in (signatures, distinct_signatures)
            )
            postings = _find_shared_prefix_shingles(distinct_signatures, scratch)
        doc_blocks = scratch.table(_assign_blocking_keys(postings, sets))
        large_blocks = scratch.table(
            _summarise_blocks(doc_blocks, settings).filter("n_cells > 2")
        )
        candidates = doc_blocks.join(large_blocks, "theme", "left").selectExpr(
            "doc_id", "n_cells IS NOT NULL AS in_large_theme"
        )
        doc_shingles = scratch.table(
            _load_shingle_sets(join_texts(candidates, texts), counters, settings)
        )
        known_components = spark.range(0).selectExpr("id AS node", "id AS root")
        if not count_links and not large_blocks.isEmpty():
            known_components, doc_blocks = _split_large_blocks(
                large_blocks,
                doc_blocks,
                doc_shingles.filter("in_large_theme"),
                settings,
                scratch,
            )
        block_stats = scratch.table(_summarise_blocks(doc_blocks, settings))
        tiles = scratch.table(
            _find_candidate_tiles(postings, doc_blocks, block_stats, scratch)
        )
        edges = scratch.table(
            _compare(
                tiles, doc_blocks.join(block_stats, "theme"), doc_shingles, settings
            )
        )

        roots = connected_components(
            edges.select("node", "neighbour").union(known_components), scratch
        )
        degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
        nodes = sets.selectExpr("digest", "doc_id AS node", "copies")
        node_results = scratch.table(
            nodes.join(roots, "node", "left").join(degrees, "node", "left")
        )
        columns = [
            "doc_id",
            "n_shingles",
            "coalesce(root, node, doc_id) AS component_id",
        ]
        columns += [
            "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links"
        ] * count_links
        return materialize_result(
            members.join(node_results, "digest", "left").selectExpr(*columns)
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep rows with a null id or the smallest id in their ``find_similarity_groups`` group, preserving all columns."""
    duplicate_ids = materialize_result(
        find_similarity_groups(docs, settings)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    joined, match_col = left_join_as_struct(docs, duplicate_ids, doc_id=col("doc_id"))
    return joined.filter(col(match_col).isNull()).drop(match_col)


def choose_min_prefix_matches(doc_frequencies: np.ndarray, min_percent: int) -> int:
    """Choose a set's required prefix overlap, given how many other documents contain each shingle, rarest first.

    A longer prefix joins more rows but requires more matches per candidate. The candidate count is at most the joined
    rows divided by the required matches, and verifying each candidate costs one pass over the set.
    """
    min_length = _prefix_length(len(doc_frequencies), 1, min_percent)
    joined_rows = np.cumsum(doc_frequencies + _CHANCE_SHARERS)[min_length - 1 :]
    matches = np.arange(1, len(joined_rows) + 1)
    return 1 + int(
        np.argmin(
            matches
            + joined_rows
            + _VERIFY_COST * len(doc_frequencies) * joined_rows / matches
        )
    )


def _prefix_length(size: int, matches: int, min_percent: int) -> int:
    return size * (100 - min_percent) // 100 + matches


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words = WordBatch(texts, lower_ascii=True)
    grams = words.grams(size).view(np.int64)
    offsets = words.bounds.tolist()
    for start, end in zip(offsets, offsets[1:]):
        if end - start >= size:
            shingles = np.sort(grams[start : end - size + 1])
            yield shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
        else:
            text_digest = (
                xxhash.xxh3_64_digest(words.hashes[start:end].tobytes())
                if end > start
                else b""
            )
            yield np.frombuffer(text_digest, np.int64)


def _count_shingles(texts: DataFrame, settings: JoinSettings) -> np.ndarray:
    """Count shingles in hashed counters, subtracting the median to remove collision noise from rare shingles."""

    def to_record_batch(counts: np.ndarray) -> pa.RecordBatch:
        segments = counts.reshape(_SEGMENTS, -1)
        nonzero_segments = np.flatnonzero(segments.any(axis=1))
        packed = pa.array(
            [segments[i].tobytes() for i in nonzero_segments], pa.binary()
        )
        return pa.record_batch({"segment": nonzero_segments, "counts": packed})

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        segments = np.zeros((_SEGMENTS, _SEGMENT_SIZE), np.int64)
        for batch in batches:
            for segment, counts in zip(batch["segment"].to_pylist(), batch["counts"]):
                segments[segment] += np.frombuffer(counts.as_buffer(), np.int64)
        return segments.ravel()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_COUNTERS, np.int64)
        for chunk in (chunk for batch in batches for chunk in portions(batch)):
            shingles = np.concatenate(
                list(_shingle_sets(chunk["text"], settings.shingle_words))
            )
            np.add.at(counts, shingles & (_NUM_COUNTERS - 1), 1)
        yield to_record_batch(counts)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield to_record_batch(sum_counts(batches))

    schema = "segment long, counts binary"
    segment_counts = (
        texts.select("text")
        .mapInArrow(count_partition, schema)
        .repartition("segment")
        .mapInArrow(merge_counts, schema)
    )
    counts = sum_counts(segment_counts.toArrow().to_batches())
    return np.clip(counts - int(np.median(counts)), -(2**31), 2**31 - 1).astype(
        np.int32
    )


def _order_shingles_by_frequency(
    texts: pa.Array, counters: np.ndarray, settings: JoinSettings
) -> Iterator[tuple[np.ndarray, int, int]]:
    """Yield each text's shingles (rarest first), required number of prefix matches and prefix length."""
    for shingles in _shingle_sets(texts, settings.shingle_words):
        frequencies = counters[shingles & (_NUM_COUNTERS - 1)]
        order = np.argsort(frequencies, kind="stable")
        matches = (
            choose_min_prefix_matches(
                np.maximum(frequencies[order] - 1.0, 0), settings.min_percent
            )
            if len(order)
            else 0
        )
        yield shingles[order], matches, _prefix_length(
            len(order), matches, settings.min_percent
        )


def _compute_signatures(
    texts: DataFrame, counters: Broadcast, settings: JoinSettings
) -> DataFrame:
    def compute_batch_signatures(batch: pa.RecordBatch) -> dict:
        sets, matches, prefix_lengths = zip(
            *_order_shingles_by_frequency(batch["text"], counters.value, settings)
        )
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": list(map(len, sets)),
            "digest": [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            "matches": matches,
            "prefix": to_list_array(
                np.concatenate(
                    [shingles[:n] for shingles, n in zip(sets, prefix_lengths)]
                ),
                sizes_to_offsets(prefix_lengths),
            ),
        }

    return map_text_batches(
        texts,
        "doc_id long, n_shingles long, digest binary, matches int, prefix array<long>",
        compute_batch_signatures,
    )


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with its smallest ``doc_id`` and number of ``copies``."""
    first_values = (
        first(name).alias(name) for name in ("n_shingles", "matches", "prefix")
    )
    by_digest = signatures.filter("n_shingles > 0").groupBy("digest")
    return by_digest.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies"), *first_values
    )


def _find_shared_prefix_shingles(sets: DataFrame, scratch: Scratch) -> DataFrame:
    """Return postings for shingles in multiple prefixes, with their prefix count and minimum required matches."""
    postings = sets.selectExpr("doc_id", "matches", "explode(prefix) AS shingle")
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("matches").alias("fewest")
    )
    return scratch.table(
        postings.join(scratch.table(shingle_stats.filter("holders > 1")), "shingle")
    )


def _assign_blocking_keys(postings: DataFrame, sets: DataFrame) -> DataFrame:
    """Keep documents with enough shared prefix shingles to match, using the most frequent one as the blocking key."""
    blocking_key = expr("max_by(shingle, struct(holders, shingle)) AS theme")
    candidates = (
        postings.groupBy("doc_id")
        .agg(blocking_key, expr("count(*) >= min(fewest) AS enough"))
        .filter("enough")
    )
    return candidates.join(sets, "doc_id").selectExpr(
        "doc_id", "n_shingles", "copies", "theme", "false AS in_crowd"
    )


def _summarise_blocks(doc_blocks: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each block's cell count and whether its documents still need to be compared with each other."""
    n_cells = expr(
        f"ceil(sum(n_shingles + {_DOCUMENT_WEIGHT}) / {settings.cell_shingles})"
    )
    needs_comparison = expr("count(*) > 1 AND NOT every(in_crowd) AS undecided")
    return doc_blocks.groupBy("theme").agg(
        least(n_cells, count("*")).alias("n_cells"), needs_comparison
    )


def _split_large_blocks(
    large: DataFrame,
    doc_blocks: DataFrame,
    doc_shingles: DataFrame,
    settings: JoinSettings,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Compare each ``large`` block's cells with its first cell, and give each resulting component its own block.

    Returns those components, and all documents with their updated blocking keys.
    """
    cell_pairs = large.selectExpr(
        "theme AS a", "0L AS i", "theme AS b", "explode(sequence(0, n_cells - 1)) AS j"
    )
    edges = _compare(
        _pairs_to_tiles(cell_pairs),
        doc_blocks.join(large, "theme"),
        doc_shingles,
        settings,
    )
    components = connected_components(edges.select("node", "neighbour"), scratch)
    regrouped = doc_blocks.join(
        add_root_rows(components), expr("doc_id = node"), "left"
    )
    regrouped = regrouped.withColumns(
        {"theme": coalesce("root", "theme"), "in_crowd": col("root").isNotNull()}
    )
    return components, scratch.table(regrouped.select(*doc_blocks.columns))


def _find_candidate_tiles(
    postings: DataFrame, doc_blocks: DataFrame, block_stats: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return tiles within blocks that still need comparison, and between blocks with enough prefix overlap to link."""
    block_postings = scratch.table(
        postings.join(doc_blocks, "doc_id")
        .groupBy("shingle", "theme")
        .agg(F.min("matches").alias("matches"))
    )
    cross_block_pairs = (
        block_postings.toDF("shingle", "a", "matches_a")
        .join(block_postings.toDF("shingle", "b", "matches_b"), "shingle")
        .filter("a < b")
        .groupBy("a", "b")
        .agg(expr("count(*) >= min(least(matches_a, matches_b)) AS enough"))
        .filter("enough")
        .select("a", "b")
    )
    pairs = cross_block_pairs.union(
        block_stats.filter("undecided").select("theme", "theme")
    )
    for block_col, cell_col in (("a", "i"), ("b", "j")):
        cells = block_stats.selectExpr(
            f"theme AS {block_col}", f"explode(sequence(0, n_cells - 1)) AS {cell_col}"
        )
        pairs = pairs.join(cells, block_col)
    return _pairs_to_tiles(pairs.filter("a != b OR i <= j"))


def _pairs_to_tiles(pairs: DataFrame) -> DataFrame:
    """Convert cell ``i`` of block ``a`` and cell ``j`` of block ``b`` to ``cells``, an array of one or two cell ids."""
    return pairs.selectExpr(
        "array_distinct(array(xxhash64(a, i), xxhash64(b, j))) AS cells"
    )


def _load_shingle_sets(
    wanted: DataFrame, counters: Broadcast, settings: JoinSettings
) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> dict:
        sets, _, prefix_lengths = zip(
            *_order_shingles_by_frequency(batch["text"], counters.value, settings)
        )
        passthrough_cols = {name: batch[name] for name in ("doc_id", "in_large_theme")}
        return passthrough_cols | {
            "prefix": prefix_lengths,
            "shingles": [shingles.tobytes() for shingles in sets],
        }

    return map_text_batches(
        wanted,
        "doc_id long, in_large_theme boolean, prefix long, shingles binary",
        shingle_batch,
    )


def _compare(
    tiles: DataFrame,
    doc_blocks: DataFrame,
    doc_shingles: DataFrame,
    settings: JoinSettings,
) -> DataFrame:
    """Return one row per tile and linked document, with its component root and link count within that tile."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            components = [
                _find_tile_components(
                    list(map(_Cell, tile.as_py())), settings.min_percent
                )
                for tile in batch["sides"]
            ]
            yield pa.record_batch(
                list(np.concatenate(components, axis=1)), ["node", "neighbour", "links"]
            )

    doc_cells = doc_blocks.selectExpr(
        "doc_id", "copies", "xxhash64(theme, pmod(xxhash64(doc_id), n_cells)) AS cell"
    )
    members = expr("collect_list(struct(doc_id, copies, prefix, shingles)) AS members")
    cells = (
        doc_shingles.join(doc_cells.hint("merge"), "doc_id")
        .groupBy("cell")
        .agg(members)
    )
    # Shuffle only the first cell of each pair, to the partition that holds the second.
    pairs = tiles.filter("size(cells) = 2").selectExpr(
        "cells[0] AS cell", "cells[1] AS host"
    )
    two_cell_tiles = pairs.join(cells, "cell").selectExpr(
        "host AS cell", "array(members) AS guests"
    )
    single_cell_tiles = tiles.filter("size(cells) = 1").selectExpr(
        "cells[0]", "array()"
    )
    populated_tiles = (
        two_cell_tiles.union(single_cell_tiles)
        .join(cells.hint("merge"), "cell")
        .selectExpr("guests || array(members) AS sides")
    )
    return populated_tiles.mapInArrow(
        compare_tiles, "node long, neighbour long, links long"
    )


class _Cell:
    def __init__(self, members: list[dict]) -> None:
        self.sets = [np.frombuffer(member["shingles"], np.int64) for member in members]
        self.prefixes = [
            shingles[: member["prefix"]] for shingles, member in zip(self.sets, members)
        ]
        metadata = [
            (m["doc_id"], m["copies"], len(s), len(s) - m["prefix"])
            for m, s in zip(members, self.sets)
        ]
        self.ids, self.copies, self.sizes, self.suffixes = np.array(
            metadata, np.int64
        ).T


def _find_tile_components(cells: list[_Cell], min_percent: int) -> np.ndarray:
    """Return three rows: linked document ids, the smallest id in each one's tile-local component, and link counts."""
    a, b = cells[0], cells[-1]
    min_overlap = -(
        -min_percent * np.add.outer(a.sizes, b.sizes) // (100 + min_percent)
    )
    # Any shared shingles beyond the prefix that ends first must be in that set's suffix.
    links = _intersection_sizes(
        a.prefixes, b.prefixes
    ) >= min_overlap - np.maximum.outer(a.suffixes, b.suffixes)
    links &= (min_overlap <= np.minimum.outer(a.sizes, b.sizes)) & np.not_equal.outer(
        a.ids, b.ids
    )
    rows = np.flatnonzero(links.any(axis=1))
    columns = np.flatnonzero(links.any(axis=0))
    if not len(rows):
        return np.zeros((3, 0), np.int64)
    candidates = np.ix_(rows, columns)
    links[candidates] &= (
        _intersection_sizes([a.sets[i] for i in rows], [b.sets[i] for i in columns])
        >= min_overlap[candidates]
    )

    labels_a = a.ids
    labels_b = b.ids
    previous_labels = None
    while not np.array_equal(labels_a, previous_labels):
        previous_labels = labels_a
        labels_b = np.minimum(
            labels_b, np.where(links, labels_a[:, None], labels_b).min(axis=0)
        )
        labels_a = np.minimum(
            labels_a, np.where(links, labels_b, labels_a[:, None]).min(axis=1)
        )
    cell_results = [
        (a.ids, labels_a, links @ b.copies),
        (b.ids, labels_b, a.copies @ links),
    ]
    components = np.concatenate(cell_results[: len(cells)], axis=1)
    return components[:, components[2] > 0]


def _intersection_sizes(
    left: list[np.ndarray], right: list[np.ndarray], width: int = 4096
) -> np.ndarray:
    """Compute pairwise intersection sizes of the left and right sets by multiplying binary incidence matrices."""
    rows = np.repeat(
        np.arange(len(left) + len(right)), [len(shingles) for shingles in left + right]
    )
    distinct, columns = np.unique(np.concatenate(left + right), return_inverse=True)
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(distinct), width):
        incidence = np.zeros(
            (len(left) + len(right), min(width, len(distinct) - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + width)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        sizes += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return sizes
