"""Exact-size splits and samples, stratified by region and class.

Groups can be heavily skewed, so a group is never ranked in a single task. Rows are ordered by a seeded hash of
``row_id``, the hash at the boundary rank is found by counting, and rows are labelled by comparison with it. The result
depends only on the ids, not on partitioning, input order or task retries. Rows that share an id are duplicates and
stay in the same split, except at each group's boundary id, where they may be separated to get the exact size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cutsmith.functions.numeric import safe_divide, sum_where
from cutsmith.functions.sql import explode_strings, aliased_columns, number, text
from cutsmith.operators.columns import with_columns
from cutsmith.operators.quantiles import weighted_quantiles
from cutsmith.operators.selection import CLASSES
from cutsmith.runtime import materialize, materialize_summary, materialize_small

GROUP = ("region", "cls")
# Number of leading hex digits of a digest used for ranking; 15 digits (60 bits) fit in a bigint.
DIGEST_DIGITS = 15


def split_rows(
    rows: DataFrame, train_ratio: float, seed: int | None, ids: DataFrame | None = None
) -> DataFrame:
    """Add ``split``, assigning exactly ceil((1 - train_ratio) * n) of a group's n rows to 'valid', the rest to 'train'.

    Validation rows are sampled at random, or are the last rows by ``record_order_columns`` if ``seed`` is None.
    If given, ``ids`` is used to compute the boundary of a random split. It should be a cheaper source of the same
    rows, with their group columns and ``row_id``.
    """
    if seed is None:
        return split_with_row_numbers(rows, train_ratio).drop("row_no")
    sort_key = _random_order_expr(seed)
    n_train = _train_size("total", train_ratio)
    ranks = {"first_valid": f"{n_train} + 1"}
    n_tied_train = f"max({n_train} - below)"
    bounds = materialize_small(
        _rank_values(
            rows if ids is None else ids, sort_key, ranks, n_spare=n_tied_train
        )
    )
    with_bounds = rows.join(bounds, list(GROUP), "left")
    labelled = with_columns(
        with_bounds, split=f"IF({sort_key} >= first_valid, 'valid', 'train')"
    )
    if not bounds.filter("n_spare > 0").isEmpty():
        # A boundary falls within a set of duplicates. Number only those rows and assign the first n_spare to 'train'.
        duplicate_no = (
            f"row_number() OVER (PARTITION BY {', '.join(GROUP)} ORDER BY row_id)"
        )
        tied = labelled.filter(f"{sort_key} = first_valid")
        tied = with_columns(tied, split=f"IF({duplicate_no} > n_spare, split, 'train')")
        labelled = labelled.filter(f"{sort_key} IS DISTINCT FROM first_valid").union(
            tied
        )
    return labelled.drop("first_valid", "n_spare")


def record_order_columns(rows: DataFrame) -> list[str]:
    """Return the columns that sort rows in recording order.

    Use sample, file and position if present, since ``row_id`` is then only a hash. Otherwise use ``row_id``.
    """
    for position_cols in (["attempt", "event_id", "electron_idx"], ["row_index"]):
        if set(order_cols := ["sample_name", "file_id", *position_cols]) <= set(
            rows.columns
        ):
            return order_cols
    return ["row_id"]


def split_with_row_numbers(rows: DataFrame, train_ratio: float) -> DataFrame:
    """Split each group sequentially by ``record_order_columns``, adding ``split`` and a per-group ``row_no``."""
    numbered = number_rows(rows, GROUP, *record_order_columns(rows))
    is_train = f"row_no <= {_train_size('group_size', train_ratio)}"
    return with_columns(numbered, split=f"IF({is_train}, 'train', 'valid')").drop(
        "group_size"
    )


def cap_rows(rows: DataFrame, caps: Mapping[str, int], seed: int) -> DataFrame:
    """Uniformly sample exactly min(n, class cap) rows from each group of n rows."""
    sort_key = _random_order_expr(seed)
    cap = _class_cap_expr(caps)
    with_bounds = _with_rank_values(
        rows, sort_key, {"last_drawn": f"IF(total > {cap}, {cap}, NULL)"}
    )
    return with_bounds.filter(f"last_drawn IS NULL OR {sort_key} <= last_drawn").drop(
        "last_drawn"
    )


def capped_sample(
    rows: DataFrame, caps: Mapping[str, int], fit_ratio: float, seed: int
) -> DataFrame:
    """Sample as in ``cap_rows``, adding the group's sample size ``n_drawn`` and a ``role``.

    In each group, floor(fit_ratio * n_drawn) rows are assigned to 'fit' and the rest to 'test'.
    """
    sort_key = _random_order_expr(seed)
    sample_size = f"least(total, {_class_cap_expr(caps)})"
    ranks = {
        "last_drawn": sample_size,
        "first_test": f"floor({number(fit_ratio)} * {sample_size}) + 1",
    }
    sampled = _with_rank_values(
        rows, sort_key, ranks, n_drawn=f"max({sample_size})"
    ).filter(f"{sort_key} <= last_drawn")
    return with_columns(
        sampled, role=f"IF({sort_key} >= first_test, 'test', 'fit')"
    ).drop(*ranks)


def inner_split(rows: DataFrame, fit_ratio: float, seed: int) -> DataFrame:
    """Add ``role``, assigning the first floor(fit_ratio * n) of a group's n rows to 'fit' and the rest to 'test'.

    Rows are ordered by the MD5 digest of ``<seed>:<row_id>``, so other tools can reproduce the split. The boundary is
    computed from the first 60 bits; the full digest is needed only if rows on both sides share that prefix. Duplicate
    rows always get the same role.
    """
    digest = f"md5(concat('{int(seed)}:', row_id))"
    sort_key = f"bigint(conv(left({digest}, {DIGEST_DIGITS}), 16, 10))"
    n_fit = f"floor({float(fit_ratio)}BD * total)"
    bounds = materialize_small(
        _rank_values(
            rows,
            sort_key,
            {"boundary": f"{n_fit} + 1"},
            n_spare=f"max({n_fit} - below)",
        )
    )
    if bounds.filter("n_spare > 0").isEmpty():
        digest_bounds = with_columns(
            bounds, first_test=f"lower(lpad(hex(boundary), {DIGEST_DIGITS}, '0'))"
        )
    else:
        tied = (
            rows.join(bounds, list(GROUP))
            .filter(f"{sort_key} = boundary")
            .groupBy(*GROUP)
        )
        digest_bounds = materialize_small(
            tied.agg(
                *aliased_columns(
                    first_test=f"sort_array(collect_list({digest}))[int(max(n_spare))]"
                )
            )
        )
    with_bounds = rows.join(
        digest_bounds.select(*GROUP, "first_test"), list(GROUP), "left"
    )
    return with_columns(
        with_bounds, role=f"IF({digest} >= first_test, 'test', 'fit')"
    ).drop("first_test")


def number_rows(rows: DataFrame, keys: Sequence[str], *order_cols: str) -> DataFrame:
    """Add ``group_size`` and a 1-based ``row_no`` per group, ordered by ``order_cols`` with ties broken arbitrarily.

    Range partitioning spreads each group across tasks, which number their rows locally. The local numbering is
    materialized before use so that task retries cannot change it.
    """
    sorted_rows = rows.repartitionByRange(*keys, *order_cols).sortWithinPartitions(
        *keys, *order_cols
    )
    indexed = materialize(
        with_columns(
            sorted_rows,
            part="spark_partition_id()",
            serial="monotonically_increasing_id()",
        )
    )
    partition_by = f"PARTITION BY {', '.join(keys)}"
    offsets = (
        indexed.groupBy(*keys, "part")
        .agg(*aliased_columns(n="count(*)", last_serial="max(serial)"))
        .select(
            *keys,
            "part",
            *aliased_columns(
                shift=f"sum(n) OVER ({partition_by} ORDER BY part) - last_serial",
                group_size=f"sum(n) OVER ({partition_by})",
            ),
        )
    )
    numbered = with_columns(
        indexed.join(materialize_summary(offsets), [*keys, "part"]),
        row_no="serial + shift",
    )
    return numbered.drop("part", "serial", "shift")


def split_summary(prepared: DataFrame) -> DataFrame:
    """Count train and validation rows per region and class, including classes with no rows."""
    counts = prepared.groupBy("region", "split", *aliased_columns(found="cls")).agg(
        *aliased_columns(n="count(*)")
    )
    sizes = (
        with_columns(counts, cls=explode_strings(CLASSES))
        .groupBy(*GROUP)
        .agg(
            *aliased_columns(
                n_train=sum_where("found = cls AND split = 'train'", "n"),
                n_valid=sum_where("found = cls AND split = 'valid'", "n"),
            )
        )
    )
    n_total = "n_train + n_valid"
    return with_columns(
        sizes,
        n_total=n_total,
        train_percent=safe_divide("100D * n_train", n_total, "0D"),
    )


def _random_order_expr(seed: int) -> str:
    """Build a pseudorandom sort key. The hash is a bijection on 64-bit ids, so distinct ids never collide."""
    return f"xxhash64({int(seed)}L, row_id)"


def _train_size(n: str, train_ratio: float) -> str:
    if not 0 <= train_ratio <= 1:
        raise ValueError(f"train_ratio must lie between 0 and 1, got {train_ratio}")
    return f"({n} - ceil({number(1 - train_ratio)} * {n}))"


def _class_cap_expr(caps: Mapping[str, int]) -> str:
    return f"CASE cls {' '.join(f'WHEN {text(cls)} THEN {int(cap)}L' for cls, cap in caps.items())} END"


def _with_rank_values(
    rows: DataFrame, sort_key: str, ranks: Mapping[str, str], **summaries: str
) -> DataFrame:
    return rows.join(
        _rank_values(rows, sort_key, ranks, **summaries), list(GROUP), "left"
    )


def _rank_values(
    rows: DataFrame, sort_key: str, ranks: Mapping[str, str], **summaries: str
) -> DataFrame:
    """Return the ``sort_key`` value at each named rank, per group. Ranks are 1-based SQL expressions over ``total``."""
    sort_values = rows.selectExpr(*GROUP, f"{sort_key} AS value", "1L AS weight")
    quantiles = weighted_quantiles(
        sort_values, GROUP, [f"reached >= {rank}" for rank in ranks.values()]
    )
    rank_aggs = {
        name: f"max(value) FILTER (WHERE goal_no = {idx})"
        for idx, name in enumerate(ranks)
    }
    return quantiles.groupBy(*GROUP).agg(*aliased_columns(**rank_aggs, **summaries))
