"""Remove exact and near-duplicate lines across a corpus using only DataFrame functions.

Candidate pairs come from bucketing lines by SimHash block. Lines that allow only one edit are too short for SimHash
and are bucketed by their single-word deletions instead. Candidates match if their edit similarity reaches the
threshold, and one occurrence is kept per connected component. Candidate generation shuffles only hashes; words are
shuffled only for candidate lines. Exhaustive mode adds an exact similarity join across groups to find missed matches.
"""

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    array_size,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    decode,
    explode,
    expr,
    greatest,
    lit,
    lpad,
    pmod,
    posexplode,
    regexp_replace,
    replace,
    reverse,
    sequence,
    size,
    split,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from cutsmith.functions import sql
from cutsmith.llm.components import connected_components, add_root_rows
from cutsmith.llm.frames import (
    BROADCAST_ITEMS,
    left_join_as_struct,
    let,
    named_struct,
    shuffle_partitions,
)
from cutsmith.llm.scratch import Scratch, materialize_result
from cutsmith.llm.simhash import with_simhash_blocks
from cutsmith.operators.joins import join_counted, bloom_filter_join

_LINE_LOCATION = "struct(doc_id, text_hash, line_no)"
_SKETCH = "struct(length, n_shared, n_from_key, masks) AS sketch"
_AROUND_GAP = "substring_index(content, ' ', gap), substring_index(content, ' ', gap + 1 - length)"
_HASH_WITHOUT_GAP = f"xxhash64(trim(concat_ws(' ', {_AROUND_GAP})))"
# Matches one character of a script written without spaces: Thai, Lao, Myanmar, Khmer, kana or Chinese.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]"
)
# Matches text whose code points are all below those ranges.
_SPACED_SCRIPTS_ONLY_PATTERN = r"^[\x00-\u0DFF]*\z"
# Characters that need no normalisation, enumerated because Java matches an explicit list faster than ranges.
_PLAIN_CHARS = (
    " "
    + string.digits
    + string.ascii_lowercase
    + "".join(map(chr, range(ord("ß"), ord("ÿ") + 1)))
)
# Buckets not fully connected through their representative are salted into slices of about this many lines.
_SLICE_LINES = 1000
# Number of 64-bit masks used to encode the words a line shares with others in an oversized bucket.
_NUM_MASKS = 8
# Maximum number of hot keys to broadcast when rows are narrow and cheap to shuffle.
_FREQUENT_KEYS = 10_000
# Broadcast limit for other joins. The driver builds each broadcast table, and a search needs about a dozen in sequence.
_BROADCAST_KEYS = 150_000
# Approximate number of line locations packed into each row of the lookup table joined to the documents.
_MAX_LISTED_LINES = 32
# Exhaustive mode shuffles word n-grams in this many passes, freeing disk space after each one.
_NUM_PASSES = 5


@dataclass(frozen=True)
class LineDedupSettings:
    """Line deduplication settings. Two lines match if their edit similarity is at least ``min_percent``.

    Edit similarity is one minus the word-level edit distance divided by the word count of the longer line.

    Each line is bucketed by ``n_blocks`` SimHash blocks, and similar lines that share a block always end up in the same
    group. Buckets with more than ``max_paired`` lines use prefix filtering on the rarest words, which affects only
    performance. Some pairs near the threshold share no block. ``exhaustive`` mode finds those too and gives the same
    groups as an all-pairs comparison, but shuffles about one row per word.
    """

    min_percent: int = 80
    n_blocks: int = 8
    max_paired: int = 32
    exhaustive: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100 or self.n_blocks < 1:
            raise ValueError(
                "min_percent must be between 1 and 100, and n_blocks positive"
            )


def drop_repeated_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add or overwrite the ``n_removed_lines`` column.

    Lines are normalised by lowercasing, stripping punctuation and splitting on whitespace; in scripts without spaces,
    each character is a word. Each group of matching lines keeps its first occurrence in the document with the smallest
    ``doc_id``. Lines without a letter or digit are always kept. Exact duplicates are detected by a 64-bit hash of the
    normalised line.

    All rows and other columns are preserved. Null text stays null, and text with every line removed becomes empty.
    Null ids sort first. Rows with the same id and text are treated as one document and get the same result; other id
    ties are broken by text hash. Lines are never truncated. Empty input gives an empty result.
    """
    with Scratch(docs.sparkSession) as scratch:
        occurrences = scratch.table(_extract_line_occurrences(docs, settings))
        grouped = _group_by_simhash_blocks(occurrences, docs, settings, scratch)
        if settings.exhaustive:
            grouped = _merge_remaining_matches(grouped, docs, settings, scratch)
        group_stats = grouped.groupBy("group").agg(
            F.min("first").alias("keeper"), F.sum("copies").alias("n")
        )
        canonical = join_counted(
            grouped,
            scratch.table(group_stats.filter("n > 1")),
            "group",
            "n",
            "inner",
            _FREQUENT_KEYS,
        )
        canonical = scratch.table(canonical.select("line", "copies", "keeper"))
        duplicates = bloom_filter_join(
            occurrences, canonical, "line", "copies", _FREQUENT_KEYS
        )
        duplicates = materialize_result(
            duplicates.filter("place != keeper").select("place.*").distinct()
        )

    joined, removed_col_name = _join_line_numbers(docs, duplicates)
    removed = col(removed_col_name)
    remaining = let(
        split("text", "\n"),
        lambda lines: transform(
            array_except(sequence(lit(0), size(lines) - 1), removed), lambda i: lines[i]
        ),
    )
    return joined.withColumns(
        {
            "text": when(
                array_size(removed) > 0, array_join(remaining, "\n")
            ).otherwise(col("text")),
            "n_removed_lines": coalesce(array_size(removed), lit(0)),
        }
    ).drop(removed_col_name)


def _join_line_numbers(docs: DataFrame, locations: DataFrame) -> tuple[DataFrame, str]:
    """Add each document's line numbers from the materialized ``locations``; return the result and the new column name.

    Documents without a match get null or an empty array. Each lookup row packs several documents into flat arrays at
    about 20 bytes per location, so even many locations can be broadcast, which avoids shuffling the text.
    """
    n_locations = locations.count()

    def compute_slot(text_hash: Column) -> Column:
        return pmod(
            xxhash64("doc_id", text_hash), lit(n_locations // _MAX_LISTED_LINES + 1)
        )

    lookup = locations.groupBy(compute_slot(col("text_hash")).alias("slot")).agg(
        expr(f"collect_list({_LINE_LOCATION}) AS places")
    )
    lookup = lookup.select(
        "slot", "places.doc_id", "places.text_hash", "places.line_no"
    )
    lookup = lookup.hint("broadcast" if n_locations <= BROADCAST_ITEMS else "merge")
    joined, col_name = left_join_as_struct(
        docs, lookup, slot=compute_slot(xxhash64("text"))
    )
    doc_ids, hashes, line_numbers = (
        col(col_name)[field] for field in ("doc_id", "text_hash", "line_no")
    )

    def filter_to_document(text_hash: Column) -> Column:
        return F.filter(
            line_numbers,
            lambda _, i: (hashes[i] == text_hash)
            & doc_ids[i].eqNullSafe(col("doc_id")),
        )

    return (
        joined.withColumn(col_name, let(xxhash64("text"), filter_to_document)),
        col_name,
    )


def _lines(docs: DataFrame) -> DataFrame:
    """Return the location (``place``), hash (``line``) and normalised ``content`` of lines with a letter or digit."""
    texts = docs.selectExpr("doc_id", "xxhash64(text) AS text_hash", "text")
    lines = texts.select(
        "doc_id",
        "text_hash",
        posexplode(split("text", "\n")).alias("line_no", "content"),
    )
    # Fast path: lines starting with an ASCII letter do not need to be decoded for the regex.
    content = col("content")
    lines = _normalise_lines(
        lines.filter(
            content.between("A", "Z")
            | content.between("a", "z")
            | content.rlike(r"\p{LD}")
        )
    )
    return lines.selectExpr(
        f"{_LINE_LOCATION} AS place", "xxhash64(content) AS line", "content"
    )


def _extract_line_occurrences(
    docs: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Return the location (``place``), hash (``line``), ``length`` and ``buckets`` of lines with a letter or digit."""
    deletion_hashes = (
        f"transform(array_repeat(0, length), (unused, gap) -> {_HASH_WITHOUT_GAP})"
    )
    max_match_length = f"(length * 100L div {settings.min_percent})"
    needs_blocks = f"{_max_edits(max_match_length, settings)} > 1"
    buckets = f"IF({_max_edits('length', settings)} = 1, {deletion_hashes}, array()) || IF({needs_blocks}, blocks, array())"
    hashed = with_simhash_blocks(_lines(docs), settings.n_blocks)
    return hashed.selectExpr("place", "line", "length", f"{buckets} AS buckets")


def _normalise_lines(lines: DataFrame) -> DataFrame:
    """Normalise ``content`` to words separated by single spaces, skipping expensive regexes that would be no-ops."""
    content = col("content")
    spaced = when(content.rlike(_SPACED_SCRIPTS_ONLY_PATTERN), content).otherwise(
        regexp_replace(content, _UNSPACED_SCRIPT_PATTERN, " $0 ")
    )
    cleaned = regexp_replace(spaced, r"\p{P}", "")
    for whitespace in "\t\r":
        cleaned = replace(cleaned, lit(whitespace), lit(" "))
    lines = lines.withColumn(
        "content", expr("replace(replace(lower(content), '.'), ',')")
    )
    lines = lines.withColumn(
        "content",
        when(content.rlike(rf"^[{_PLAIN_CHARS}]*\z"), content).otherwise(cleaned),
    )
    collapsed = when(
        content.contains("  "), regexp_replace(content, " +", " ")
    ).otherwise(content)
    return lines.withColumn("content", trim(collapsed))


def _group_by_simhash_blocks(
    occurrences: DataFrame,
    docs: DataFrame,
    settings: LineDedupSettings,
    output_scratch: Scratch,
) -> DataFrame:
    """Return each candidate ``line`` with its ``first`` location, ``copies`` and ``group`` (its minimum line hash)."""
    with Scratch(docs.sparkSession) as scratch:
        lines = scratch.table(_find_candidate_lines(occurrences, scratch))
        contents = _load_line_contents(lines.filter("size(shared) > 0"), docs, scratch)
        members = lines.selectExpr(
            "line", "typicality", "length", "explode(shared) AS bucket"
        )
        roots = _cluster_bucket_members(
            members.selectExpr("*", "bucket != line AS is_block"),
            contents,
            settings,
            scratch,
        )
        with_roots = lines.join(roots, "line", "left")
        return output_scratch.table(
            with_roots.selectExpr("line", "first", "copies", "nvl(root, line) AS group")
        )


def _find_candidate_lines(occurrences: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each ``line`` that has exact ``copies`` or ``shared`` buckets, along with its ``first`` location.

    ``typicality`` is the occurrence count times the mean bucket size, and is highest for the source of many variants.
    """
    exploded = occurrences.selectExpr(
        "*",
        "size(buckets) AS n_buckets",
        "explode(array_append(buckets, line)) AS bucket",
    )
    agg_exprs = (
        count("*").alias("n"),
        F.min("line").alias("least"),
        expr("min(line) < max(line) AS mixed"),
    )
    # Include large buckets even if they hold only one distinct line, so the join can handle every hot key.
    bucket_filter = f"mixed OR n > {_SLICE_LINES} OR least = bucket AND n > 1"
    bucket_sizes = scratch.table(
        exploded.groupBy("bucket").agg(*agg_exprs).filter(bucket_filter).drop("least")
    )
    return (
        bloom_filter_join(exploded, bucket_sizes, "bucket", "n", _FREQUENT_KEYS)
        .groupBy("line", "length")
        .agg(
            F.min("place").alias("first"),
            expr("greatest(count_if(bucket = line), 1) AS copies"),
            expr("sum(n) / (max(n_buckets) + 1) AS typicality"),
            expr("collect_set(bucket) FILTER (WHERE mixed) AS shared"),
        )
    )


def _load_line_contents(
    lines: DataFrame, docs: DataFrame, scratch: Scratch
) -> DataFrame:
    """Reload the normalised ``content`` of each ``line`` from its first occurrence."""
    joined, line_numbers_col = _join_line_numbers(
        docs.select("doc_id", "text"), lines.select("first.*")
    )
    selected = let(
        split("text", "\n"),
        lambda doc_lines: transform(line_numbers_col, lambda i: doc_lines[i]),
    )
    raw_lines = joined.select(
        explode(when(array_size(line_numbers_col) > 0, selected)).alias("content")
    )
    contents = scratch.table(
        _normalise_lines(raw_lines).selectExpr("xxhash64(content) AS line", "content")
    )
    # Deduplication is only needed when the input contains duplicate document rows.
    return (
        contents
        if contents.count() == lines.count()
        else scratch.table(contents.distinct())
    )


def _max_edits(length: str, settings: LineDedupSettings) -> str:
    """Return SQL for the maximum edit distance allowed when the longer line has ``length`` words."""
    return f"int({length} * {100 - settings.min_percent}L div 100)"


def _verified(
    pairs: DataFrame, contents: DataFrame, words: str, settings: LineDedupSettings
) -> DataFrame:
    """Return the candidate pairs (``x``, ``y``) that meet the similarity threshold, deduplicated as (``a``, ``b``).

    Other ``contents`` columns are included with suffixes ``_a`` and ``_b``. ``words`` is a SQL template for a line's
    word array, with ``{}`` as the placeholder for the side.
    """
    joined = pairs.selectExpr("least(x, y) AS a", "greatest(x, y) AS b").distinct()
    for side in "ab":
        names = (
            side if name == "line" else f"{name}_{side}" for name in contents.columns
        )
        joined = joined.join(contents.toDF(*names).hint("merge"), side)
    return joined.filter(
        _is_similar(
            expr(words.format("a")), expr(words.format("b")), settings.min_percent
        )
    )


def _cluster_bucket_members(
    members: DataFrame,
    contents: DataFrame,
    settings: LineDedupSettings,
    scratch: Scratch,
) -> DataFrame:
    """Cluster similar lines that share a bucket, mapping each non-root ``line`` to its component's ``root``.

    To avoid generating all pairs, each line is first compared with the bucket's representative (``leader``): the line
    with the highest typicality that has the bucket as a block. This connects large sets of variants in linear time.
    Only unmatched lines (``stray``) are then compared with the rest of the bucket. Oversized (``crowded``) buckets with
    unmatched lines are split by finer blocking keys, whose lines are compared with the key's representative and then
    across the remaining groups. Exhaustive mode defers unmatched lines in oversized buckets to its corpus-wide pass.
    """

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return _verified(pairs, contents, "split(content_{}, ' ')", settings).select(
            "a", "b"
        )

    def build_length_filter(other_length: str) -> str:
        return f"x != y AND abs({other_length} - length) <= {_max_edits(f'greatest({other_length}, length)', settings)}"

    representative = expr(
        "max(struct(typicality, line, length)) FILTER (WHERE is_block) AS leader"
    )
    representatives = members.groupBy("bucket").agg(
        representative, count_if("is_block").alias("n_blocks"), count("*").alias("n")
    )
    representatives = scratch.table(representatives.filter("n > 1 AND n_blocks > 0"))
    other_members = join_counted(
        members, representatives, "bucket", "n", "inner", _FREQUENT_KEYS
    ).filter("line != leader.line")
    other_members = scratch.table(other_members)
    initial_pairs = other_members.selectExpr(
        "*", "leader.line AS x", "line AS y"
    ).filter(build_length_filter("leader.length"))
    initial_edges = scratch.table(verify_pairs(initial_pairs))

    remaining = other_members.filter("n_blocks > 1 AND n > 2")
    remaining = remaining.selectExpr(
        "*", "least(line, leader.line) AS a", "greatest(line, leader.line) AS b"
    )
    remaining = remaining.join(
        initial_edges.withColumn("linked", lit(True)), ["a", "b"], "left"
    ).selectExpr(
        *(
            "bucket",
            "line",
            "typicality",
            "length",
            "is_block",
            "linked IS NULL AS stray",
        ),
        f"n > {settings.max_paired} AS crowded",
        f"ceil(n / {_SLICE_LINES}) AS n_slices",
    )
    remaining = scratch.table(remaining)
    left = remaining.filter("is_block AND NOT crowded").withColumn(
        "slice", expr("explode(sequence(0, n_slices - 1))")
    )
    unmatched_flags = "explode(array_distinct(array(true, NOT stray))) AS stray"
    left = left.selectExpr(
        "bucket", "slice", unmatched_flags, "line AS x", "length AS block_length"
    )
    right = remaining.filter("NOT crowded").withColumn(
        "slice", expr("pmod(line, n_slices)")
    )
    right = right.selectExpr("bucket", "slice", "stray", "line AS y", "length")
    candidates = (
        left.join(right, ["bucket", "slice", "stray"])
        .filter(build_length_filter("block_length"))
        .select("x", "y")
    )

    def find_roots(edges: DataFrame) -> DataFrame:
        return connected_components(edges, scratch).toDF("line", "root")

    if settings.exhaustive or remaining.filter("crowded AND stray").isEmpty():
        return find_roots(initial_edges.union(verify_pairs(candidates)))
    keys = scratch.table(
        _build_blocking_keys(remaining.filter("crowded"), contents, settings, scratch)
    )
    roots = find_roots(
        initial_edges.union(
            verify_pairs(
                candidates.union(_pair_with_representatives(keys, settings, scratch))
            )
        )
    )
    grouped = scratch.table(
        keys.join(roots, "line", "left").selectExpr("*", "nvl(root, line) AS group")
    )
    cross_group_edges = scratch.table(
        verify_pairs(_find_cross_group_pairs(grouped, settings, scratch))
    )
    return (
        roots
        if cross_group_edges.isEmpty()
        else find_roots(roots.union(cross_group_edges))
    )


def _build_blocking_keys(
    oversized: DataFrame,
    contents: DataFrame,
    settings: LineDedupSettings,
    scratch: Scratch,
) -> DataFrame:
    """Build blocking keys for oversized buckets so that similar lines in a bucket share at least one key.

    Returns ``key``, ``line``, ``typicality``, ``stray`` and ``sketch``, only for buckets with unmatched lines. If one
    edit is allowed, the key is the edit position. Otherwise the keys are the line's rarest words. Frequencies are
    counted per bucket, so the common phrase that inflates the bucket ranks last.
    """
    is_short = expr(f"{_max_edits('max(length)', settings)} <= 1 AS is_short")
    buckets = oversized.groupBy("bucket").agg(
        is_short, count("*").alias("n"), bool_or("stray").alias("has_strays")
    )
    members = join_counted(
        oversized,
        scratch.table(buckets.filter("has_strays")),
        "bucket",
        "n",
        "inner",
        _FREQUENT_KEYS,
    )
    line_buckets = expr("collect_list(struct(bucket, is_short, stray)) AS buckets")
    line_buckets = members.groupBy("line", "typicality").agg(line_buckets)
    lines = scratch.table(line_buckets.join(contents.hint("merge"), "line"))
    lines = lines.repartition(shuffle_partitions(lines), "line").withColumn(
        "words", split("content", " ")
    )
    lines = lines.selectExpr(
        "line",
        "typicality",
        "content",
        "words",
        "size(words) AS length",
        "inline(buckets)",
    )
    line_cols = ("bucket", "line", "typicality", "stray", "length")

    edit_positions = f"IF(bucket = line, sequence(0, length), filter(sequence(0, length - 1), gap -> {_HASH_WITHOUT_GAP} = bucket))"
    default_sketch = (
        "length AS n_shared",
        "length AS n_from_key",
        f"array_repeat(0L, {_NUM_MASKS}) AS masks",
    )
    position_keys = lines.filter("is_short").selectExpr(
        *line_cols, *default_sketch, f"explode({edit_positions}) AS mark"
    )

    words = lines.filter("NOT is_short").selectExpr(
        *line_cols, "explode(words) AS word"
    )
    word_keys = _select_rarest_words(
        words.selectExpr(*line_cols, "xxhash64(bucket, word) AS mark"),
        settings,
        scratch,
    )
    keys = word_keys.unionByName(position_keys)
    return keys.selectExpr(
        "xxhash64(bucket, mark) AS key", "line", "typicality", "stray", _SKETCH
    )


def _select_rarest_words(
    words: DataFrame, settings: LineDedupSettings, scratch: Scratch
) -> DataFrame:
    """Given one row per word hash (``mark``), keep the rarest words of each line and add the sketch fields.

    This is prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): in frequency order, every word before the rarest one
    shared by two similar lines requires an edit, so that word is among the first few of both.

    A sketch holds the line's ``length``, the count (``n_shared``) and bitmasks (``masks``) of its non-unique words, and
    ``n_from_key``, an upper bound on how many of those are at least as frequent as the key.
    """
    line_cols = words.drop("mark").columns
    counts = scratch.table(
        words.groupBy("mark").agg(count("*").alias("n")).filter("n > 1")
    )
    bit = "shiftleft(1L, int(mark & 63))"
    masks = sql.array(
        f"bit_or(IF(pmod(mark div 64, {_NUM_MASKS}) = {i}, {bit}, 0L))"
        for i in range(_NUM_MASKS)
    )
    rarest = "array_distinct(slice(marks, 1, greatest(n_keys, 0)))"
    return (
        join_counted(words, counts, "mark", "n", "inner", _BROADCAST_KEYS)
        .groupBy(*line_cols)
        .agg(
            expr("sort_array(collect_list(struct(n, mark))).mark AS marks"),
            expr(f"{masks} AS masks"),
        )
        .selectExpr(
            "*",
            f"size(marks) - length + {_max_edits('length', settings)} + 1 AS n_keys",
        )
        .selectExpr(
            *line_cols,
            "size(marks) AS n_shared",
            "masks",
            f"posexplode({rarest}) AS (rank, mark)",
        )
        .selectExpr("* EXCEPT (rank)", "n_shared - rank AS n_from_key")
    )


def _may_be_similar(a: str, b: str, settings: LineDedupSettings) -> str:
    """Return a SQL word-overlap filter on two sketches. Similar lines always pass it at their rarest shared key."""

    def max_overlap(sketch: str, other: str) -> str:
        n_missing = " + ".join(
            f"bit_count({sketch}.masks[{i}] & ~{other}.masks[{i}])"
            for i in range(_NUM_MASKS)
        )
        return f"least({sketch}.n_from_key, {sketch}.n_shared - ({n_missing}))"

    max_length = f"greatest({a}.length, {b}.length)"
    return f"least({max_overlap(a, b)}, {max_overlap(b, a)}) >= {max_length} - {_max_edits(max_length, settings)}"


def _pair_with_representatives(
    keys: DataFrame, settings: LineDedupSettings, scratch: Scratch
) -> DataFrame:
    """Pair each blocking key's highest-typicality line ``x`` with every candidate line ``y`` that has the same key.

    At least one side must be unmatched (``stray``); other lines are already connected via the bucket representative.
    """
    agg_exprs = sql.aliased_columns(
        leader="max(struct(typicality, line, stray, sketch))",
        n="count(*)",
        wanted="bool_or(stray)",
    )
    representatives = scratch.table(
        keys.groupBy("key").agg(*agg_exprs).filter("n > 1 AND wanted")
    )
    pairs = join_counted(
        keys, representatives, "key", "n", "inner", _FREQUENT_KEYS
    ).filter("stray OR leader.stray")
    pairs = pairs.filter(
        f"line != leader.line AND {_may_be_similar('leader.sketch', 'sketch', settings)}"
    )
    return pairs.selectExpr("leader.line AS x", "line AS y")


def _find_cross_group_pairs(
    grouped: DataFrame, settings: LineDedupSettings, scratch: Scratch
) -> DataFrame:
    """Return all line pairs (``x``, ``y``) from different groups that share a ``key`` and pass the ``sketch`` filter.

    Each key's largest group (``host``) appears on only one side of the join, which avoids a quadratic self-join.
    """
    largest_group = expr("max_by(group, struct(count, group)) AS host")
    key_stats = grouped.groupBy("key", "group").count().groupBy("key")
    key_stats = key_stats.agg(
        largest_group, F.sum("count").alias("n"), count("*").alias("n_groups")
    ).filter("n_groups > 1")
    candidates = scratch.table(
        bloom_filter_join(grouped, scratch.table(key_stats), "key", "n", _FREQUENT_KEYS)
    )
    candidates = candidates.withColumn("n_slices", expr(f"ceil(n / {_SLICE_LINES})"))
    replicated = candidates.filter("group != host").selectExpr(
        "key",
        "explode(sequence(0, n_slices - 1)) AS slice",
        "line AS x",
        "group AS guest",
        "sketch AS guest_sketch",
    )
    salted = candidates.selectExpr(
        "key", "pmod(line, n_slices) AS slice", "line AS y", "group", "host", "sketch"
    )
    pairs = salted.repartition(shuffle_partitions(grouped), "key", "slice").join(
        replicated.hint("merge"), ["key", "slice"]
    )
    pairs = pairs.filter(
        f"(group = host OR guest < group) AND {_may_be_similar('guest_sketch', 'sketch', settings)}"
    )
    return pairs.select("x", "y")


def _merge_remaining_matches(
    grouped: DataFrame,
    docs: DataFrame,
    settings: LineDedupSettings,
    output_scratch: Scratch,
) -> DataFrame:
    """Merge groups and ungrouped lines connected by any pair of similar lines. Words are compared by 64-bit hash."""
    with Scratch(docs.sparkSession) as scratch:
        hashed = _lines(docs).withColumn(
            "words", expr("transform(split(content, ' '), word -> xxhash64(word))")
        )
        lines = hashed.groupBy("line").agg(
            *sql.aliased_columns(
                first="min(place)", copies="count(*)", words="first(words)"
            )
        )
        lines = lines.join(
            grouped.selectExpr("line", "group AS known").hint("merge"), "line", "left"
        )
        # The word arrays are as large as the corpus, so free their disk space before generating pairs.
        with Scratch(docs.sparkSession) as words_scratch:
            lines = words_scratch.table(
                lines.selectExpr(
                    "*", "nvl(known, line) AS group", "size(words) AS length"
                )
            )
            candidates = scratch.table(
                lines.join(
                    _find_shared_segments(lines, settings, words_scratch).hint("merge"),
                    "line",
                )
            )
            lines = scratch.table(lines.drop("words", "length"))

        keys = scratch.table(_build_segment_keys(candidates, settings, scratch))
        roots = add_root_rows(
            _merge_groups(
                keys, candidates.select("line", "group", "words"), settings, scratch
            )
        )
        merged = lines.join(roots.toDF("group", "root"), "group", "left")
        merged = merged.selectExpr(
            "line", "first", "copies", "nvl(root, known) AS group"
        )
        return output_scratch.table(merged.filter("group IS NOT NULL"))


def _merge_groups(
    keys: DataFrame, contents: DataFrame, settings: LineDedupSettings, scratch: Scratch
) -> DataFrame:
    """Merge groups through similar lines that share a ``key``, mapping each non-root group (``node``) to its ``root``.

    For keys with many groups, lines are first compared with a single representative, which merges large clusters in
    linear time. This repeats while each round cuts the key's group count by at least 10%. Only lines that are still in
    different groups are then compared pairwise.
    """

    def build_edges(pairs: DataFrame) -> DataFrame:
        return _verified(pairs, contents, "words_{}", settings).selectExpr(
            "group_a AS node", "group_b AS root"
        )

    # Sample a representative per key from its smallest groups, so one outlier cannot keep a large cluster from merging.
    sampled_line = expr("min(struct(xxhash64(key, line) AS lot, line)) AS drawn")
    agg_exprs = sql.aliased_columns(
        leader="min(struct(size, drawn)).drawn.line", n="sum(size)", n_groups="count(*)"
    )
    roots = keys.selectExpr("group AS node", "group AS root").limit(0)
    grouped = keys
    hot_keys = None
    while True:
        active_rows = (
            grouped
            if hot_keys is None
            else bloom_filter_join(grouped, hot_keys, "key", "n", _BROADCAST_KEYS)
        )
        key_stats = (
            active_rows.groupBy("key", "group")
            .agg(count("*").alias("size"), sampled_line)
            .groupBy("key")
            .agg(*agg_exprs)
        )
        if hot_keys is not None:
            key_stats = key_stats.join(
                hot_keys.selectExpr("key", "n_groups AS before"), "key"
            ).filter("n_groups <= 0.9 * before")
        hot_keys = scratch.table(
            key_stats.filter(f"n_groups > {settings.max_paired}").drop("before")
        )
        if hot_keys.isEmpty():
            break
        representatives = bloom_filter_join(
            grouped, hot_keys, "key", "n", _BROADCAST_KEYS
        ).filter("line = leader")
        representatives = scratch.table(
            representatives.selectExpr("key", "n", "struct(line, group, sketch) AS x")
        )
        candidates = bloom_filter_join(
            grouped, representatives, "key", "n", _BROADCAST_KEYS // 4 + 1
        )
        candidates = candidates.filter(
            f"group != x.group AND {_may_be_similar('x.sketch', 'sketch', settings)}"
        )
        new_edges = scratch.table(
            build_edges(candidates.selectExpr("x.line AS x", "line AS y"))
        )
        if new_edges.isEmpty():
            break
        roots = connected_components(roots.union(new_edges), scratch)
        join_hint = "broadcast" if roots.count() <= _BROADCAST_KEYS else "merge"
        grouped = keys.join(roots.hint(join_hint), expr("group = node"), "left")
        grouped = grouped.selectExpr(
            "key", "line", "nvl(root, group) AS group", "sketch"
        )
    return connected_components(
        roots.union(build_edges(_find_cross_group_pairs(grouped, settings, scratch))),
        scratch,
    )


def _find_shared_segments(
    lines: DataFrame, settings: LineDedupSettings, output_scratch: Scratch
) -> DataFrame:
    """Return each ``line`` that may match another group, its rare n-grams (``runs``) and a ``common`` n-gram flag.

    A line that allows ``k`` edits is split into ``k + 1`` segments of consecutive words. Any similar line of equal or
    shorter length contains one of them unchanged, as an n-gram near the same position (Li, Deng, Wang and Feng, 2011).
    An n-gram is common if many lines contain it, even within one group: otherwise a line close to a large cluster
    would be paired with every member once per n-gram.
    """

    def segment_width(length: str) -> str:
        return f"int({length} div ({_max_edits(length, settings)} + 1))"

    def hash_ngrams(positions: DataFrame) -> DataFrame:
        return positions.selectExpr(
            "xxhash64(slice(words, at + 1, width)) AS run",
            "line",
            "group",
            "length",
            "at",
        )

    max_edits = _max_edits("length", settings)
    segments = lines.filter(f"{max_edits} > 0").selectExpr(
        "*", f"{segment_width('length')} AS width"
    )
    segments = segments.selectExpr(
        "*", f"explode(sequence(0, {max_edits} * width, width)) AS at"
    )
    match_lengths = f"filter(sequence(length, int(length * 100L div {settings.min_percent})), n -> {segment_width('n')} < n)"
    ngrams = lines.selectExpr(
        "*",
        f"explode_outer(array_distinct(transform({match_lengths}, n -> {segment_width('n')}))) AS width",
    )
    ngrams = ngrams.filter("width <= length").selectExpr(
        "*", "explode(sequence(0, length - width)) AS at"
    )

    shift = "(greatest(earliest, least(latest, at)) - at)"
    position_filter = f"length <= longer AND abs({shift}) + abs(longer - length - {shift}) <= {_max_edits('longer', settings)}"

    def match_segments(pass_index: int, scratch: Scratch) -> DataFrame:
        pass_filter = f"pmod(words[at] ^ shiftright(words[at + width - 1], 1), {_NUM_PASSES}) = {pass_index}"
        # Pre-aggregate each cluster of variants to a few rows, so its n-grams are not compared with every member.
        segment_index = (
            hash_ngrams(segments.filter(pass_filter))
            .groupBy("run", "group", "length")
            .agg(F.min("at"), F.max("at"))
        )
        segment_index = segment_index.toDF(
            "segment", "holder", "longer", "earliest", "latest"
        ).hint("merge")
        join_condition = expr(
            f"run = segment AND group != holder AND {position_filter}"
        )
        return scratch.table(
            hash_ngrams(ngrams.filter(pass_filter))
            .join(segment_index, join_condition, "semi")
            .select("run", "line")
        )

    def count_ngrams(df: DataFrame) -> DataFrame:
        return df.groupBy("run").agg(count("*").alias("n"))

    with Scratch(lines.sparkSession) as scratch:
        matched_ngrams = reduce(
            DataFrame.union,
            (match_segments(pass_index, scratch) for pass_index in range(_NUM_PASSES)),
        )
        matched_segments = bloom_filter_join(
            hash_ngrams(segments),
            scratch.table(count_ngrams(matched_ngrams)),
            "run",
            "n",
            _BROADCAST_KEYS,
        )
        matches = matched_ngrams.union(
            scratch.table(matched_segments.select("run", "line"))
        )
        common_ngrams = scratch.table(
            count_ngrams(matches).filter(f"n > {_SLICE_LINES}")
        )
        matches = join_counted(
            matches, common_ngrams, "run", "n", "left", _BROADCAST_KEYS
        ).groupBy("line")
        agg_exprs = sql.aliased_columns(
            runs="collect_set(run) FILTER (WHERE n IS NULL)", common="count(n) > 0"
        )
        return output_scratch.table(matches.agg(*agg_exprs))


def _build_segment_keys(
    candidates: DataFrame, settings: LineDedupSettings, scratch: Scratch
) -> DataFrame:
    """Return ``key``, ``line``, ``group`` and ``sketch``. Keys are n-grams, with rare words replacing common ones."""
    line_cols = ("line", "group", "length")
    set_bit_expr = f"IF(shiftright(word, 6) & {_NUM_MASKS - 1} = no, mask | shiftleft(1L, int(word & 63)), mask)"
    masks = f"transform(sequence(0L, {_NUM_MASKS - 1}L), no -> aggregate(words, 0L, (mask, word) -> {set_bit_expr})) AS masks"
    keys = candidates.selectExpr(
        *line_cols, "runs", "length AS n_shared", "length AS n_from_key", masks
    )
    keys = keys.selectExpr("* EXCEPT (runs)", "explode(runs) AS mark")
    if not (hot_key_lines := candidates.filter("common")).isEmpty():
        words = hot_key_lines.repartition(
            shuffle_partitions(hot_key_lines), "line"
        ).selectExpr(*line_cols, "explode(words) AS mark")
        keys = keys.unionByName(_select_rarest_words(words, settings, scratch))
    return keys.selectExpr("mark AS key", "line", "group", _SKETCH)


def _word_edit_distance(a: Column, b: Column, limit: Column) -> Column:
    """Return the edit distance between two word arrays, or -1 if it exceeds ``limit``.

    ``levenshtein`` compares code points, so each word is encoded as one, using its index among ``a``'s distinct words.
    """

    def encode_words(words: Column, vocab: Column) -> Column:
        hex_codes = transform(
            words,
            lambda word: lpad(F.hex(array_position(vocab, word) + 0x10000), 8, "0"),
        )
        return decode(unhex(array_join(hex_codes, "")), "UTF-32")

    return let(
        array_distinct(a),
        lambda vocab: call_function(
            "levenshtein", encode_words(a, vocab), encode_words(b, vocab), limit
        ),
    )


def _strip_common_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common prefix of unequal arrays ``a`` and ``b`` and reverse both, preserving their edit distance."""
    a, b = pair["a"], pair["b"]

    def reverse_suffixes(start: Column) -> Column:
        return named_struct(
            a=reverse(F.slice(a, start, size(a))), b=reverse(F.slice(b, start, size(b)))
        )

    return let(
        array_position(zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int"),
        reverse_suffixes,
    )


def _is_similar(
    words_a: Column, words_b: Column, min_percent: int, chunk_size: int = 512
) -> Column:
    """Check whether two word arrays meet the edit similarity threshold.

    Linear-time bounds are tried first: words found in only one array give a lower bound on the edit distance, and
    element-wise and chunk-wise comparisons give upper bounds. The exact distance is computed only if these are
    inconclusive, after stripping the common prefix and suffix.
    """

    def meets_threshold(pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        max_length = greatest(size(a), size(b))
        max_edits = (max_length.cast("long") * (100 - min_percent) / 100).cast("int")
        upper_bound = aggregate(
            sequence(lit(1), max_length, lit(chunk_size)),
            lit(0),
            lambda acc, start: acc
            + _word_edit_distance(
                F.slice(a, start, chunk_size),
                F.slice(b, start, chunk_size),
                lit(chunk_size),
            ),
        )
        trimmed_pair = let(
            _strip_common_prefix_and_reverse(pair), _strip_common_prefix_and_reverse
        )
        return (
            when(
                size(array_remove(zip_with(a, b, lambda x, y: x.eqNullSafe(y)), True))
                <= max_edits,
                True,
            )
            .when(size(array_except(a, b)) > max_edits, False)
            .when((max_length > chunk_size) & (upper_bound <= max_edits), True)
            .otherwise(
                let(
                    trimmed_pair,
                    lambda trimmed: _word_edit_distance(
                        trimmed["a"], trimmed["b"], max_edits
                    ),
                )
                >= 0
            )
        )

    return let(named_struct(a=words_a, b=words_b), meets_threshold)
