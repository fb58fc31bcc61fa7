"""Find and remove passages that are exact or near duplicates of earlier text.

Every word n-gram is a seed. Each seed is joined only with its first occurrence in the corpus, so the number of matches
grows linearly, not quadratically, with the number of copies. The matches between two documents are chained, and each
chain is aligned using the surrounding words.

A passage's source may not contain the first occurrences of its seeds, for example when fragments of it appear earlier.
The source is then dense with matches itself, so a second search covers only the dense regions. It joins each seed, each
pair of seeds half or a whole passage apart, and each passage-length run of seeds with its first occurrence there.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    collect_set,
    expr,
    flatten,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cutsmith.llm.chaining import Alignment, Anchor, align_chain, chain_anchors
from cutsmith.llm.frames import (
    broadcast_if_small,
    left_join_as_struct,
    let,
    map_rows,
    map_text_batches,
    merge_spans,
    portions,
    shuffle_partitions,
    deduplicate_by_doc_id,
)
from cutsmith.llm.scratch import Scratch, materialize_result
from cutsmith.llm.seeds import (
    MARKED,
    PACKED_SEEDS_SCHEMA,
    SEED_BATCH_SIZE,
    SILENT,
    match_first_occurrences,
    pack_seeds,
    seed_records,
)
from cutsmith.llm.words import WordBatch, mix64, find_run_starts

_MATCH_COLUMNS = ("doc_id", "at", "source_id", "source_at")
_EXCERPT_SCHEMA = "struct<doc_id: long, start: int, end: int, copy_no: int>"
_CHAINS_SCHEMA = (
    f"own {_EXCERPT_SCHEMA}, source {_EXCERPT_SCHEMA}, anchors array<array<int>>"
)
_PASSAGES_SCHEMA = "doc_id long, source_id long, start int, end int, source_start int, source_end int, edits int"
# Estimated bytes per word and seeds per match, used only to size partitions.
_WORD_BYTES, _SEEDS_PER_MATCH = 6, 2
# Number of salt values. A hot excerpt is replicated up to this many times to spread its chains across tasks.
_EXCERPT_COPIES = 251


@dataclass(frozen=True)
class PassageSettings:
    """Settings for duplicate passage detection.

    A passage has at least ``min_words`` words, of which at most ``100 - min_percent`` percent are edited, and begins
    and ends with an unedited word. With the defaults it shares at least 7 seeds with its source: 50 words contain 47
    4-grams, and each of 10 edits invalidates up to 4.

    Seeds are split by hash and shuffled in ``n_passes`` passes. More passes use less disk but scan the texts more
    often; they do not change the result.
    """

    min_words: int = 50
    min_percent: int = 80
    seed_words: int = 4
    n_passes: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.seed_words <= self.min_words or self.n_passes < 1:
            raise ValueError(
                "a seed must fit into the shortest passage, and there must be a pass"
            )

    @property
    def max_edits(self) -> int:
        """Maximum number of edits in a minimum-length passage."""
        return self.min_words * (100 - self.min_percent) // 100

    @property
    def n_seeds(self) -> int:
        """Number of seeds in a minimum-length passage."""
        return self.min_words - self.seed_words + 1

    @property
    def min_seeds(self) -> int:
        """Minimum seed count for aligning a chain: half the number a passage is guaranteed to share with its source."""
        return max((self.n_seeds - self.seed_words * self.max_edits + 1) // 2, 1)

    @property
    def margin(self) -> int:
        """Number of context words available when aligning a chain, and the maximum gap within a chain."""
        return self.min_words + self.max_edits + self.seed_words


def find_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return one row per duplicate passage.

    Words ``start:end`` of ``doc_id`` duplicate ``source_start:source_end`` of ``source_id``, with ``edits`` words
    differing. The source has a smaller id, or starts at least ``min_words`` earlier in the same document. Words are
    split on ASCII whitespace, indexed from 0 and compared by hash after lowercasing A-Z. Passages may overlap. A
    passage is missed only if nearly all seeds and seed pairs it shares with its source also occur in even earlier text.

    Null or empty texts have no passages. Rows with a null id are dropped, and rows sharing an id are deduplicated by
    keeping the maximum text. Other columns are ignored. Texts are never truncated, and empty input gives an empty
    result.
    """
    return _detect_passages(deduplicate_by_doc_id(docs), settings)


def drop_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove duplicate passages, returning ``doc_id``, ``text``, ``n_removed_words`` and ``source_ids`` per document.

    Input is handled as in ``find_passages``. Each passage is removed along with its leading whitespace, and null texts
    stay null.
    """
    texts = deduplicate_by_doc_id(docs)
    passages = _detect_passages(texts, settings)
    doc_spans = passages.groupBy("doc_id").agg(
        merge_spans(collect_set(struct("start", "end"))).alias("spans"),
        sort_array(collect_set("source_id")).alias("source_ids"),
    )
    joined, struct_col = left_join_as_struct(
        texts, broadcast_if_small(doc_spans, passages), doc_id=F.col("doc_id")
    )
    spans = F.col(struct_col)["spans"]

    def remove_spans(words: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(words))
        return array_join(
            flatten(zip_with(starts, ends, lambda a, b: F.slice(words, a + 1, b - a))),
            "",
        )

    deduplicated_text = let(split("text", r"(?=\s)(?<=\S)"), remove_spans)
    n_removed = aggregate(
        spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return joined.select(
        "doc_id",
        when(spans.isNull(), F.col("text")).otherwise(deduplicated_text).alias("text"),
        coalesce(n_removed, lit(0)).alias("n_removed_words"),
        coalesce(F.col(struct_col)["source_ids"], array()).alias("source_ids"),
    )


def _detect_passages(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    n_words = (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) // _WORD_BYTES

    def n_partitions(n_items: int) -> int:
        return max(n_items // SEED_BATCH_SIZE, 2 * shuffle_partitions(texts))

    def partition_by_doc(df: DataFrame) -> GroupedData:
        return df.withColumn("part", pmod(xxhash64("doc_id"), n_match_parts)).groupBy(
            "part"
        )

    def chain_and_align(matches: DataFrame) -> DataFrame:
        chains = scratch.table(
            _chain_matches(partition_by_doc(matches.where(has_valid_source)), settings)
        )
        return scratch.table(
            _align_chains(
                chains, scratch.table(_extract_excerpts(texts, chains)), settings
            )
        )

    n_seed_parts = n_partitions(n_words // settings.n_passes)
    n_match_parts = n_partitions(n_words // _SEEDS_PER_MATCH)
    has_valid_source = f"doc_id != source_id OR at - source_at >= {settings.min_words}"
    with Scratch(texts.sparkSession) as scratch:
        passes = (
            _build_word_seeds(texts, pass_idx, n_seed_parts, settings)
            for pass_idx in range(settings.n_passes)
        )
        matches = reduce(
            DataFrame.union,
            (match_first_occurrences(seeds, scratch) for seeds in passes),
        ).drop("marked")
        passages = chain_and_align(matches)

        dense_seeds = _build_dense_seeds(
            partition_by_doc(matches),
            partition_by_doc(passages),
            n_match_parts,
            settings,
        )
        dense_matches = match_first_occurrences(dense_seeds, scratch)
        passages = passages.union(chain_and_align(dense_matches.drop("marked")))
        runs = _runs_to_passages(
            dense_matches.where("marked").where(has_valid_source), settings
        )
        return materialize_result(
            passages.unionByName(_find_uncovered_runs(runs, passages)).distinct()
        )


def _build_word_seeds(
    texts: DataFrame, pass_idx: int, n_parts: int, settings: PassageSettings
) -> DataFrame:
    """Build the packed n-gram seeds for one pass."""

    def extract_seeds(batch: pa.RecordBatch) -> np.ndarray:
        words = WordBatch(batch["text"], lower_ascii=True)
        seeds = words.grams(settings.seed_words)
        in_pass = seeds.astype(np.uint16) % settings.n_passes == pass_idx
        word_idx = np.flatnonzero(words.fits(settings.seed_words) & in_pass)
        doc_idx = words.owner[word_idx]
        return seed_records(
            seeds[word_idx],
            batch["doc_id"].to_numpy()[doc_idx],
            word_idx - words.bounds[doc_idx],
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return pack_seeds(
            (extract_seeds(chunk) for batch in batches for chunk in portions(batch)),
            n_parts,
        )

    return texts.mapInArrow(pack_partition, PACKED_SEEDS_SCHEMA)


def _build_dense_seeds(
    matches: GroupedData, passages: GroupedData, n_parts: int, settings: PassageSettings
) -> DataFrame:
    """Build packed seeds, seed pairs and ``MARKED`` runs for regions where at least half the seeds are duplicates.

    Seeds are identified by their first occurrence, so no text is read. Seeds within a detected passage serve only as
    sources. Those deep inside an exact duplicate are skipped, since its own source has the same words.
    """
    max_offset = settings.n_seeds - 1
    half_offset = settings.n_seeds // 2

    def extract_seeds(
        match_table: pa.Table, passage_table: pa.Table
    ) -> Iterator[np.ndarray]:
        positions, (doc_ids, offsets, source_ids, source_offsets) = _sort_matches(
            match_table, by_source=False
        )
        dense_starts = np.flatnonzero(
            positions[half_offset:] - positions[: len(positions[half_offset:])]
            <= max_offset
        )
        doc_starts = find_run_starts(doc_ids)
        is_exact = passage_table["edits"].to_numpy() == 0
        bases = (positions - offsets)[
            doc_starts[
                pc.index_in(
                    passage_table["doc_id"], pa.array(doc_ids[doc_starts])
                ).to_numpy()
            ]
        ]
        starts = bases + passage_table["start"].to_numpy()
        ends = bases + passage_table["end"].to_numpy()
        is_redundant = _in_any_span(
            positions,
            starts[is_exact] + max_offset,
            ends[is_exact] - settings.min_words,
        )
        is_dense = (
            _in_any_span(
                np.arange(len(positions)), dense_starts, dense_starts + half_offset + 1
            )
            & ~is_redundant
        )
        doc_ids = doc_ids[is_dense]
        offsets = offsets[is_dense]
        positions = positions[is_dense]
        seeds = mix64(
            mix64(source_ids[is_dense].astype(np.uint64))
            + source_offsets[is_dense].astype(np.uint64)
            + 1
        )

        flags = SILENT * _in_any_span(positions, starts, ends)
        yield seed_records(seeds, doc_ids, offsets, flags)
        for distance in (half_offset, max_offset):
            pair_idx = np.searchsorted(positions, positions + distance)
            start_idx = np.flatnonzero(
                np.append(positions, -1)[pair_idx] == positions + distance
            )
            pair_hashes = mix64(
                mix64(seeds[start_idx] + distance) + seeds[pair_idx[start_idx]]
            )
            yield seed_records(
                pair_hashes, doc_ids[start_idx], offsets[start_idx], flags[start_idx]
            )
        start_idx = np.flatnonzero(
            positions[max_offset:] - positions[: len(positions[max_offset:])]
            == max_offset
        )
        run_seeds = (
            seeds[start_idx + step]
            for step in (*range(0, max_offset, settings.seed_words), max_offset)
        )
        run_hashes = reduce(
            lambda acc, seed: mix64(acc + seed), run_seeds, np.uint64(0)
        )
        yield seed_records(
            run_hashes,
            doc_ids[start_idx],
            offsets[start_idx],
            flags[start_idx] | MARKED,
        )

    def pack_partition(match_table: pa.Table, passage_table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            pack_seeds(extract_seeds(match_table, passage_table), n_parts), arrow_schema
        )

    arrow_schema = pa.schema(to_arrow_type(StructType.fromDDL(PACKED_SEEDS_SCHEMA)))
    return matches.cogroup(passages).applyInArrow(pack_partition, PACKED_SEEDS_SCHEMA)


def _chain_matches(matches: GroupedData, settings: PassageSettings) -> DataFrame:
    """Chain matches, returning each chain's ``anchors`` and the excerpt bounds to align in both documents."""
    margin = settings.margin
    arrow_type = to_arrow_type(StructType.fromDDL(_CHAINS_SCHEMA))

    def make_excerpt_key(
        doc_id: int, first: int, last: int, salt: int
    ) -> tuple[int, int, int, int]:
        # Round the bounds outwards so that chains matching a frequently copied passage share a few excerpts.
        return (
            doc_id,
            max(first // margin - 1, 0) * margin,
            (last // margin + 2) * margin,
            salt,
        )

    def chain_partition(partition: pa.Table) -> pa.Table:
        rows = []
        for doc_id, source_id, anchors in _group_nearby_anchors(partition, settings):
            for chain in _iter_valid_chains(anchors, settings):
                (x0, y0, _), (x1, y1, n) = chain[0], chain[-1]
                source_key = make_excerpt_key(
                    source_id, y0, y1 + n - 1, doc_id % _EXCERPT_COPIES
                )
                rows.append(
                    (make_excerpt_key(doc_id, x0, x1 + n - 1, 0), source_key, chain)
                )
        return pa.Table.from_struct_array(pa.array(rows, arrow_type))

    return matches.applyInArrow(chain_partition, _CHAINS_SCHEMA)


def _group_nearby_anchors(
    matches: pa.Table, settings: PassageSettings
) -> Iterator[tuple[int, int, list[Anchor]]]:
    """Yield ``(doc_id, source_id, anchors)`` for each group of at least ``min_seeds`` nearby matches.

    Each run of consecutive matches without edits is merged into one anchor.
    """
    positions, (doc_ids, offsets, source_ids, source_offsets) = _sort_matches(
        matches, by_source=True
    )
    unique_idx = find_run_starts(positions)
    source_offsets = np.minimum.reduceat(source_offsets, unique_idx)
    positions, doc_ids, offsets, source_ids = (
        col[unique_idx] for col in (positions, doc_ids, offsets, source_ids)
    )
    group_bounds = np.append(
        np.flatnonzero(np.diff(positions, prepend=-(1 << 32)) > settings.margin),
        len(offsets),
    )
    starts = find_run_starts(
        positions - np.arange(len(offsets)), offsets - source_offsets
    )
    anchors = np.stack(
        [offsets[starts], source_offsets[starts], np.diff(starts, append=len(offsets))],
        axis=1,
    )
    bounds = np.searchsorted(starts, group_bounds)
    for i in np.flatnonzero(np.diff(group_bounds) >= settings.min_seeds):
        yield int(doc_ids[group_bounds[i]]), int(source_ids[group_bounds[i]]), anchors[
            bounds[i] : bounds[i + 1]
        ].tolist()


def _iter_valid_chains(
    anchors: list[Anchor], settings: PassageSettings
) -> Iterator[list[Anchor]]:
    """Yield chains with at least ``min_seeds`` seeds.

    Chains are split at gaps longer than a passage, since duplicated text of that length would contain a matching seed.
    """
    for chain in chain_anchors(anchors, settings.margin):
        gaps = (max(x1 - x, y1 - y) - n for (x, y, n), (x1, y1, _) in pairwise(chain))
        for start, end in pairwise(
            [
                0,
                *(i for i, gap in enumerate(gaps, 1) if gap >= settings.margin),
                len(chain),
            ]
        ):
            if sum(n for _, _, n in chain[start:end]) >= settings.min_seeds:
                yield chain[start:end]


def _extract_excerpts(texts: DataFrame, chains: DataFrame) -> DataFrame:
    """Return the 32-bit word hashes of each excerpt referenced by a chain, tokenizing each document only once."""

    def extract_batch(batch: pa.RecordBatch) -> dict:
        words = WordBatch(batch["text"], lower_ascii=True)
        doc_hashes = np.split(words.hashes.astype(np.uint32), words.bounds[1:-1])
        hashes_and_keys = zip(doc_hashes, batch["places"].to_pylist())
        excerpts = [
            hashes[key["start"] : key["end"]].tobytes()
            for hashes, keys in hashes_and_keys
            for key in keys
        ]
        return {"place": batch["places"].flatten(), "words": excerpts}

    excerpt_keys = chains.selectExpr("explode(array(own, source)) AS place")
    doc_keys = excerpt_keys.groupBy(F.col("place.doc_id").alias("doc_id")).agg(
        collect_set("place").alias("places")
    )
    return map_text_batches(
        texts.join(broadcast_if_small(doc_keys, chains), "doc_id"),
        f"place {_EXCERPT_SCHEMA}, words binary",
        extract_batch,
    )


def _align_chains(
    chains: DataFrame, excerpts: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Align the two excerpts of each chain and return the resulting passages."""

    def align_row(row: dict) -> Iterator[tuple]:
        target, source = row["own"], row["source"]
        a, b = (
            np.frombuffer(row[col], np.uint32).tolist()
            for col in ("own_words", "source_words")
        )
        chain = [
            (x - target["start"], y - source["start"], n) for x, y, n in row["anchors"]
        ]
        offsets = (
            target["start"],
            target["start"],
            source["start"],
            source["start"],
            0,
        )
        for alignment in align_chain(
            a, b, chain, settings.seed_words, settings.min_words, settings.min_percent
        ):
            passage = Alignment(*map(sum, zip(alignment, offsets)))
            if (
                target["doc_id"] != source["doc_id"]
                or passage.start - passage.source_start >= settings.min_words
            ):
                yield target["doc_id"], source["doc_id"], *passage

    with_target = chains.join(excerpts.toDF("own", "own_words"), "own")
    return map_rows(
        with_target.join(excerpts.toDF("source", "source_words"), "source"),
        _PASSAGES_SCHEMA,
        align_row,
    )


def _runs_to_passages(runs: DataFrame, settings: PassageSettings) -> DataFrame:
    """Convert duplicate runs to passages.

    Only the first and last run starting in each ``min_words``-wide bucket are kept, since they cover the rest.
    """
    min_max = expr(
        "array(min(struct(at, source_id, source_at)), max(struct(at, source_id, source_at))) AS both"
    )
    selected = runs.groupBy("doc_id", expr(f"at div {settings.min_words}")).agg(min_max)
    selected = selected.select("doc_id", inline("both"))
    ends = (
        f"at + {settings.min_words} AS end",
        f"source_at + {settings.min_words} AS source_end",
    )
    return selected.selectExpr(
        "doc_id",
        "source_id",
        "at AS start",
        "source_at AS source_start",
        *ends,
        "0 AS edits",
    )


def _find_uncovered_runs(runs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return runs not covered by their document's passages, e.g. in text whose repeat period is too short to chain."""
    doc_spans = passages.groupBy("doc_id").agg(
        merge_spans(collect_set(struct("start", "end"))).alias("spans")
    )
    is_covered = "exists(spans, part -> part.start <= start AND end <= part.end)"
    return (
        runs.join(doc_spans, "doc_id", "left")
        .where(f"{is_covered} IS NOT TRUE")
        .drop("spans")
    )


def _sort_matches(
    matches: pa.Table, by_source: bool
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return sorted global match positions and the match columns in the same order.

    Each document, or document-source pair if ``by_source`` is set, gets its own widely separated range of positions.
    """
    doc_ids, offsets, source_ids, _ = columns = [
        matches[name].to_numpy() for name in _MATCH_COLUMNS
    ]
    keys = mix64(doc_ids.astype(np.uint64)) + source_ids.astype(np.uint64) * by_source
    positions = (np.unique(keys, return_inverse=True)[1] << 32) + offsets
    order = np.argsort(positions)
    return positions[order], [col[order] for col in columns]


def _in_any_span(
    positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the positions that fall within any ``[start, end)`` span."""
    n_started, n_ended = (
        np.searchsorted(np.sort(edges[starts < ends]), positions, "right")
        for edges in (starts, ends)
    )
    return n_started > n_ended
