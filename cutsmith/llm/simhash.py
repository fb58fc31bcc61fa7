"""Sparse SimHash (Charikar, 2002) of a line of words, in SQL: each bit is a majority vote over feature hashes.

In a dense SimHash, every feature votes on every bit. Replacing a tenth of a line's words then flips a seventh of the
bits, so no block wide enough to distinguish billions of lines stays intact. Here there is one 64-bit block per feature,
computed from three features that are adjacent in hash order. Changing a feature affects at most five blocks, so by the
pigeonhole principle, lines with few changes match on all the remaining blocks.
"""

from pyspark.sql import DataFrame

from cutsmith.functions.sql import array, let

# Words shorter than this many bytes are likely to be common, so they are only used in a bigram with the next word.
LONG_WORD_LENGTH = 6
# A line is hashed by its long words if it has at least ENOUGH_LONG_WORDS of them, and by all its words if it has fewer
# than MANY_LONG_WORDS. The ranges overlap so that similar lines share a hashing scheme.
ENOUGH_LONG_WORDS, MANY_LONG_WORDS = 8, 13


def with_simhash_blocks(lines: DataFrame, n_blocks: int) -> DataFrame:
    """Add the word count (``length``) and SimHash ``blocks`` of ``content``, which must be single-space separated.

    Long-word features yield ``n_blocks`` blocks. All-word features yield 1.5 times as many, since an edit affects more
    of them.
    """
    is_long = f"octet_length(word) >= {LONG_WORD_LENGTH}"
    all_hashes = f"transform(words, (word, at) -> IF({is_long}, xxhash64(word), xxhash64(word, get(words, at + 1))))"
    all_hashes = let(all_hashes, words="split(content, ' ')")
    # Avoid materializing the words as a column, since string arrays are slow to write and read back.
    word_hashes = f"transform(split(content, ' '), word -> IF({is_long}, xxhash64(word), 0L)) AS marks"
    long_hashes = "sort_array(array_distinct(array_remove(marks, 0L))) AS by_long"
    hashed = lines.selectExpr("*", word_hashes).selectExpr(
        "* EXCEPT (marks)", "size(marks) AS length", long_hashes
    )
    hashed = hashed.selectExpr(
        "*",
        f"IF(size(by_long) < {MANY_LONG_WORDS}, sort_array(array_distinct({all_hashes})), NULL) AS by_all",
    )
    hashed = hashed.selectExpr(
        "*",
        f"{_rank_features('by_long')} AS long_ranks",
        f"{_rank_features('by_all')} AS all_ranks",
    )
    blocks = f"""array_union(
        IF(size(by_long) >= {ENOUGH_LONG_WORDS}, {simhash_blocks("by_long", n_blocks, "long_ranks")}, array()),
        IF(by_all IS NOT NULL, {simhash_blocks("by_all", n_blocks * 3 // 2, "all_ranks")}, array()))"""
    return hashed.selectExpr(
        "* EXCEPT (by_long, by_all, long_ranks, all_ranks)", f"{blocks} AS blocks"
    )


def simhash_blocks(features: str, n_blocks: int, ranks: str | None = None) -> str:
    """Return a SQL expression for up to ``n_blocks`` SimHash blocks of a column of hashes in ascending order.

    Blocks are ranked by the low 32 bits of their first feature, so similar lines select consistently among the blocks
    they share. ``ranks`` names a column with the precomputed ranking; otherwise it is recomputed for every block.
    """

    def build_block(rank: str) -> str:
        index = f"({rank} & {2**32 - 1}L)"
        a, b, c = f"{features}[{index}]", *(
            f"{features}[({index} + {offset}) % size({features})]" for offset in (1, 2)
        )
        return f"({a} & {b}) | ({c} & ({a} | {b}))"

    ranks = ranks or _rank_features(features)
    # Unroll the blocks, since Spark does not apply codegen inside lambdas.
    unrolled = array(build_block(f"{ranks}[{i}]") for i in range(n_blocks))
    return f"IF(size({features}) >= {n_blocks}, {unrolled}, transform({ranks}, rank -> {build_block('rank')}))"


def _rank_features(features: str) -> str:
    """Return a SQL expression for the sorted rank keys: each feature's low 32 bits followed by its index."""
    return (
        f"sort_array(transform({features}, (voter, at) -> shiftleft(voter, 32) | at))"
    )
