"""Joins against per-key lookup tables that handle both data skew and high key cardinality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

# Maximum number of rows to broadcast: tens of megabytes for a few numeric columns.
BROADCAST_KEYS = 400_000
# Bloom filter size as maximum rows and bit masks per row: about 5 MB regardless of the number of keys.
_SIEVE_SLOTS, _SIEVE_MASKS = 1 << 16, 4


def join_counted(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    count: str,
    how: str = "left",
    broadcast_limit: int | None = None,
) -> DataFrame:
    """Inner- or left-join ``rows`` to a lookup with one row per ``key`` and that key's frequency in column ``count``.

    A lookup with few keys is broadcast to avoid a shuffle. Otherwise only the hot keys, whose number is bounded, are
    broadcast, and the rest use a shuffle join without skew. Lower ``broadcast_limit`` (a key count) for wide rows.
    """
    broadcast_limit = broadcast_limit or BROADCAST_KEYS
    n_keys, n_rows = lookup_df.agg(F.count("*"), F.sum(count)).first()
    if n_keys <= broadcast_limit:
        return rows.join(lookup_df.hint("broadcast"), key, how)
    is_hot_key = col(count) > n_rows // broadcast_limit
    hot_keys_df = lookup_df.filter(is_hot_key).hint("broadcast")
    shuffle_joined_df = rows.join(hot_keys_df, key, "anti").join(
        lookup_df.filter(~is_hot_key), key, how
    )
    return rows.join(hot_keys_df, key).unionByName(shuffle_joined_df)


def bloom_filter_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, count: str, broadcast_limit: int
) -> DataFrame:
    """Run an inner ``join_counted`` with a Bloom filter before the shuffle. Use when many ``rows`` have no match."""
    candidates_df = (
        rows
        if lookup_df.count() <= broadcast_limit
        else _apply_bloom_filter(rows, lookup_df, key)
    )
    return join_counted(candidates_df, lookup_df, key, count, "inner", broadcast_limit)


def _apply_bloom_filter(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Keep ``rows`` whose ``key`` may be in ``lookup_df``, using a Bloom filter stored as a small table of bit masks.

    The false positive rate is about 0.2% at one million keys and one third at six million.
    """
    bucket = expr(f"xxhash64({key}) & {_SIEVE_SLOTS - 1}")
    shifts = {f"sieve_mask_{i}": 32 + 6 * i for i in range(_SIEVE_MASKS)}
    bits = {
        mask: f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
        for mask, shift in shifts.items()
    }
    masks = (expr(f"bit_or({bit}) AS {mask}") for mask, bit in bits.items())
    bloom_df = lookup_df.groupBy(bucket.alias("sieve_slot")).agg(*masks)
    all_bits_set = expr(
        " AND ".join(f"({mask} & {bit}) != 0" for mask, bit in bits.items())
    )
    return rows.join(
        bloom_df.hint("broadcast"), (bucket == col("sieve_slot")) & all_bits_set
    ).drop(*bloom_df.columns)
