"""Compute the Pareto frontier of scored threshold vectors and select the best cuts for each target efficiency.

One vector dominates another if its ``eff_s`` is no lower, its ``eff_b`` is no higher, and at least one differs.
Efficiencies are rounded to ``RANKING_DECIMALS`` decimals so floating-point summation order cannot affect the ranking.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cutsmith.functions.sql import array, aliased_columns, number
from cutsmith.operators.columns import with_columns
from cutsmith.operators.scoring import RANKING_DECIMALS

# Number of distinct rounded signal efficiencies per cell. Vectors in the same cell are compared in a single task.
CELL_WIDTH = 100_000


def skyline(scores: DataFrame, keys: Sequence[str], tie_break: str) -> DataFrame:
    """Return the non-dominated rows of each group, breaking efficiency ties by the lowest ``tie_break``.

    To avoid processing a whole group in one task, keep the best row per signal efficiency and bucket these into cells.
    A row is retained if its background is lower than that of every higher-signal row in its cell and of every higher
    cell. Only per-cell minima are compared across cells.
    """
    signal, background = (
        f"bigint(rint({name} * 1e{RANKING_DECIMALS}))" for name in ("eff_s", "eff_b")
    )
    rounded = scores.select(
        *keys,
        *aliased_columns(
            own="struct(*)", signal=signal, background=background, tie_break=tie_break
        ),
    )
    best_row_aggs = aliased_columns(
        own="min_by(own, struct(background, tie_break))", background="min(background)"
    )
    best_rows = with_columns(
        rounded.groupBy(*keys, "signal").agg(*best_row_aggs),
        cell=f"signal div {CELL_WIDTH}",
    )

    cells = best_rows.groupBy(*keys, "cell").agg(
        *aliased_columns(background="min(background)")
    )
    cells = _filter_dominated(cells, keys, "cell").selectExpr(
        *keys, "cell", "to_beat AS ceiling"
    )
    candidates = best_rows.join(cells, [*keys, "cell"]).filter(
        "(background >= ceiling) IS NOT TRUE"
    )
    return _filter_dominated(candidates, [*keys, "cell"], "signal").select("own.*")


def best_at_targets(
    frontier: DataFrame, keys: Sequence[str], targets: Sequence[float]
) -> DataFrame:
    """Return the lowest-background ``skyline`` row that reaches each ``target`` signal efficiency, per group.

    If no row reaches a target, return the row with the highest signal efficiency and set ``reached`` to false.
    Background increases along the frontier, so each row covers the targets in (previous ``eff_s``, its ``eff_s``].
    """
    over_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY eff_s)"
    intervals = with_columns(
        frontier, below=f"lag(eff_s) {over_clause}", above=f"lead(eff_s) {over_clause}"
    )
    targets_expr = f"CAST({array(map(number, targets))} AS array<double>)"
    covered_targets = f"filter({targets_expr}, t -> (below IS NULL OR t > below) AND (t <= eff_s OR above IS NULL))"
    matches = with_columns(intervals, target=f"explode({covered_targets})").drop(
        "below", "above"
    )
    return with_columns(matches, reached="eff_s >= target")


def _filter_dominated(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep rows whose ``background`` is below ``to_beat``, the group minimum over rows with a higher ``order_col``."""
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {order_col} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return with_columns(df, to_beat=f"min(background) OVER ({window_spec})").filter(
        "(background >= to_beat) IS NOT TRUE"
    )
