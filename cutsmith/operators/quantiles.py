"""Compute exact order statistics for groups of any size, without sorting or shuffling the input rows.

Spark's ``percentile`` holds all of a group's values in one task. Here each scan only counts rows in a bounded number
of value buckets (cells) and keeps the cell containing the target rank, which the next scan subdivides. Two scans
resolve groups of about a million values, and each additional scan multiplies that size by ``SUBDIVISIONS``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cutsmith.functions.numeric import is_finite
from cutsmith.functions.sql import array, aliased_columns, number
from cutsmith.operators.columns import with_columns
from cutsmith.runtime import materialize_small

CELLS_PER_OCTAVE = 32
SUBDIVISIONS = 16_384

_CELL_AGGREGATES = {
    "n": "count(*)",
    "cell_weight": "sum(weight)",
    "lo": "min(value)",
    "hi": "max(value)",
}


def weighted_quantiles(
    values_df: DataFrame,
    keys: Sequence[str],
    goal_conditions: Sequence[str],
    subdivisions: int = SUBDIVISIONS,
) -> DataFrame:
    """Find the smallest value whose cumulative weight satisfies each goal condition, per group.

    ``values_df`` must have non-null ``keys``, a numeric ``value`` without NaN and a non-negative ``weight``. Each goal
    is a SQL condition on ``reached`` (the cumulative weight up to and including the value) and ``total`` (the group's
    weight, including null values). Conditions must be monotonic: once true, they stay true as ``reached`` increases.

    The result has the keys, ``goal_no``, ``total``, ``value`` and the cumulative weights ``below`` (exclusive) and
    ``reached`` (inclusive). Goals that are never satisfied produce no row.
    """
    goal_met = f"CASE goal_no {' '.join(f'WHEN {goal_no} THEN {condition}' for goal_no, condition in enumerate(goal_conditions))} END"
    log_cell_cols = aliased_columns(
        side="signum(value)", octave=f"rint({CELLS_PER_OCTAVE} * log2(abs(value)))"
    )
    cells_df = with_columns(
        values_df.groupBy(*keys, *log_cell_cols).agg(
            *aliased_columns(**_CELL_AGGREGATES)
        ),
        total=f"sum(cell_weight) OVER (PARTITION BY {', '.join(keys)})",
        below=_preceding_weight_expr(keys),
    )
    cells_df = with_columns(
        cells_df.filter("lo IS NOT NULL"),
        goal_no=f"explode(sequence(0, {len(goal_conditions) - 1}))",
    )
    intervals_df = _first_qualifying_cells(cells_df, keys, goal_met)

    resolved_df = intervals_df.filter("lo = hi")
    while not (unresolved_df := intervals_df.filter("lo < hi")).isEmpty():
        # The last cell always qualifies: summing in a different order can miss the goal by a rounding error.
        intervals_df = _first_qualifying_cells(
            _subdivide(values_df, unresolved_df, keys, subdivisions),
            keys,
            f"{goal_met} OR hi = stop",
        )
        resolved_df = resolved_df.unionByName(intervals_df.filter("lo = hi"))
    return resolved_df.selectExpr(
        *keys, "goal_no", "total", "below", "reached", "lo AS value"
    )


def quantiles(
    values_df: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    rank_error: float = 0.0,
) -> DataFrame:
    """Compute the count ``n`` and the named quantiles of the finite ``value``s in each group.

    Quantiles are exact and linearly interpolated by default. If ``rank_error`` is set, they are approximated in one
    scan, each to within ``rank_error * n`` ranks.
    """
    finite_df = values_df.filter(is_finite("value"))
    if rank_error:
        approx_expr = f"percentile_approx(value, {array(map(number, probabilities.values()))}, {round(1 / rank_error)})"
        estimate_exprs = {
            name: f"{approx_expr}[{i}]" for i, name in enumerate(probabilities)
        }
        return finite_df.groupBy(*keys).agg(
            *aliased_columns(n="count(*)", **estimate_exprs)
        )

    goal_conditions, interpolation_exprs = [], {}
    for name, probability in probabilities.items():
        position = f"({number(probability)} * (total - 1))"
        lower, upper = (
            f"max(value) FILTER (WHERE goal_no = {len(goal_conditions) + offset})"
            for offset in (0, 1)
        )
        interpolation_exprs[name] = (
            f"{lower} + ({position} - floor({position})) * ({upper} - {lower})"
        )
        goal_conditions += [
            f"reached > floor({position})",
            f"reached > ceil({position})",
        ]
    order_stats_df = weighted_quantiles(
        finite_df.selectExpr(*keys, "value", "1L AS weight"), keys, goal_conditions
    )
    return (
        order_stats_df.groupBy(*keys, "total")
        .agg(*aliased_columns(**interpolation_exprs))
        .withColumnRenamed("total", "n")
    )


def _preceding_weight_expr(keys: Sequence[str]) -> str:
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY lo NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"coalesce(sum(cell_weight) OVER ({window_spec}), 0)"


def _first_qualifying_cells(
    cells_df: DataFrame, keys: Sequence[str], condition: str
) -> DataFrame:
    """Return the lowest cell that satisfies ``condition`` for each group and goal."""
    agg_cols = aliased_columns(
        **{
            name: f"min_by({name}, lo)"
            for name in ("total", "below", "reached", "n", "lo", "hi")
        }
    )
    qualifying_df = with_columns(cells_df, reached="below + cell_weight").filter(
        condition
    )
    return materialize_small(qualifying_df.groupBy(*keys, "goal_no").agg(*agg_cols))


def _subdivide(
    values_df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    subdivisions: int,
) -> DataFrame:
    """Split each interval into equal-width cells, or into its distinct values if it has few enough rows."""
    ranges_df = intervals_df.selectExpr(
        *keys,
        "goal_no",
        "total",
        "below",
        "lo AS start",
        "hi AS stop",
        "double(hi) - double(lo) AS span",
        "n AS held",
    )
    use_exact_values = f"held <= {subdivisions} OR span = 0"
    cell_cols = aliased_columns(
        exact=f"IF({use_exact_values}, value, NULL)",
        part=f"IF({use_exact_values}, NULL, rint((double(value) - double(start)) / span * {subdivisions}))",
    )
    cells_df = (
        values_df.join(ranges_df, list(keys))
        .filter("value BETWEEN start AND stop")
        .groupBy(*keys, "goal_no", "total", "below", "stop", *cell_cols)
        .agg(*aliased_columns(**_CELL_AGGREGATES))
    )
    return with_columns(
        cells_df, below=f"below + {_preceding_weight_expr([*keys, 'goal_no'])}"
    )
