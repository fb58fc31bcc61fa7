"""Weighted two-sample Kolmogorov-Smirnov distance for groups of any size, without sorting or shuffling the input rows.

Each scan sums both samples' weights in value buckets (cells), which gives the exact difference between their empirical
CDFs at every cell edge. Within a cell, the change in that difference is bounded by the cell's weight fractions. Only
the few cells that could exceed the current maximum are subdivided in the next scan, ultimately into distinct values.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame

from cutsmith.functions.numeric import is_present
from cutsmith.functions.sql import aliased_columns
from cutsmith.operators.columns import with_columns
from cutsmith.operators.joins import join_counted
from cutsmith.runtime import materialize_summary

# Values map to order-preserving integer codes, 2**40 per octave. Each scan drops this many low bits to get the cell id.
CELL_SHIFTS = (34, 26, 18, 10, 2)
# Cells with at most this many rows are split directly into their distinct values.
SMALL_CELL_ROWS = 256

_VALUE_CODE_EXPR = "bigint(signum(value)) * nvl(bigint((least(log2(abs(value)), 1100D) + 1100) * pow(2, 40)), 0L)"
_UNDECIDED = "lo < hi AND reach > ks"


def ks_distances(
    values_df: DataFrame, keys: Sequence[str], in_first_sample: str
) -> DataFrame:
    """Compute ``ks`` per group: the maximum absolute difference between two samples' weighted empirical CDFs.

    ``values_df`` must have the keys, a ``value`` and a non-negative ``weight``; ``in_first_sample`` is a SQL condition.
    Rows with a missing value are dropped, and a group is omitted unless both samples still have positive weight.
    """
    weight_exprs = {
        "first": f"IF({in_first_sample}, weight, 0D)",
        "second": f"IF({in_first_sample}, 0D, weight)",
    }
    valid_df = values_df.filter(is_present("value")).select(
        "value", *aliased_columns(group=f"struct({', '.join(keys)})", **weight_exprs)
    )
    agg_cols = aliased_columns(
        n="count(*)",
        lo="min(value)",
        hi="max(value)",
        **{name: f"sum({name})" for name in weight_exprs},
    )

    cells_df = valid_df.groupBy(
        "group", *aliased_columns(cell=f"{_VALUE_CODE_EXPR} >> {CELL_SHIFTS[0]}")
    ).agg(*agg_cols)
    total_exprs = {
        f"{name}_total": f"sum({name}) OVER (PARTITION BY group)"
        for name in weight_exprs
    }
    cells_df = with_columns(cells_df, **total_exprs, parent="0L", before="0D", ks="0D")
    scan_dfs = [
        _update_ks_bounds(cells_df.filter("first_total > 0 AND second_total > 0"))
    ]
    for shift, next_shift in pairwise((*CELL_SHIFTS, 0)):
        unresolved_df = scan_dfs[-1].filter(_UNDECIDED)
        if unresolved_df.isEmpty():
            break
        parent_cells_df = unresolved_df.selectExpr(
            "struct(group, cell) AS place", "n AS held", "before", "ks", *total_exprs
        )
        keyed_df = with_columns(
            valid_df,
            place=f"struct(group, shiftright({_VALUE_CODE_EXPR}, {shift}) AS cell)",
        )
        exact_value_expr = (
            f"IF(held <= {SMALL_CELL_ROWS}, value, NULL)" if next_shift else "value"
        )
        subcell_cols = aliased_columns(
            parent="place.cell",
            cell=f"{_VALUE_CODE_EXPR} >> {next_shift}",
            exact=exact_value_expr,
        )
        matched_df = join_counted(keyed_df, parent_cells_df, "place", "held", "inner")
        scan_dfs.append(
            _update_ks_bounds(
                matched_df.groupBy(
                    "group", "before", "ks", *total_exprs, *subcell_cols
                ).agg(*agg_cols)
            )
        )
    distances_df = reduce(
        DataFrame.union, (scan_df.select("group", "ks") for scan_df in scan_dfs)
    )
    return (
        distances_df.groupBy("group")
        .agg(*aliased_columns(ks="least(max(ks), 1D)"))
        .select("group.*", "ks")
    )


def _update_ks_bounds(cells_df: DataFrame) -> DataFrame:
    """Update ``before`` (the CDF difference below a cell) and ``ks``, and add ``reach`` (the cell's upper bound).

    Keeps only the cells that are unresolved or that set a new ``ks``.
    """
    first_fraction = "first / first_total"
    second_fraction = "second / second_total"
    cumulative_window = (
        "PARTITION BY group, parent ORDER BY lo ROWS UNBOUNDED PRECEDING"
    )
    bounds_df = with_columns(
        with_columns(
            cells_df,
            after=f"before + sum({first_fraction} - {second_fraction}) OVER ({cumulative_window})",
        ),
        before=f"after - {first_fraction} + {second_fraction}",
        reach=f"greatest(abs(after + {second_fraction}), abs(after - {first_fraction}))",
        ks="greatest(ks, max(abs(after)) OVER (PARTITION BY group))",
    )
    return materialize_summary(bounds_df.filter(f"{_UNDECIDED} OR abs(after) = ks"))
