"""Format working points for display: standard names, one-sided thresholds and a table of upper bounds."""

from collections.abc import Iterable
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame

from cutsmith.functions.numeric import is_finite
from cutsmith.functions.sql import aliased_columns, number, text
from cutsmith.operators.columns import with_columns
from cutsmith.operators.scoring import GREATER, LESS
from cutsmith.operators.working_points import OPEN_BOUND, POINT, cut_for_variable

_WP_DIGITS = "nullif(regexp_extract(wp, '[0-9]+', 0), '')"


def name_targets(targets: Iterable[float]) -> dict[str, float]:
    """Map standard names to target efficiencies (e.g. 'WP57' to 0.57), ordered from loosest to tightest."""
    sorted_targets = sorted(targets, reverse=True)
    targets_by_name = {
        f"WP{(100 * Decimal(str(target))).quantize(Decimal(1), ROUND_HALF_UP)}": target
        for target in sorted_targets
    }
    if len(targets_by_name) < len(sorted_targets):
        raise ValueError(
            f"targets must round to different percentages, got {sorted_targets}"
        )
    return targets_by_name


def one_sided_thresholds(table: DataFrame, cut_variables: DataFrame) -> DataFrame:
    """Return one row per cut with its index (``step``), bounds, ``direction`` and ``threshold`` (null if unbounded).

    Also add the point's standard ``label``, matching ``name_targets``, and the ``wp_number`` parsed from its name.
    """
    lower_bound_vars = (
        cut_variables.filter(f"direction = {text(GREATER)}")
        .select("variable", "direction")
        .distinct()
    )
    cuts = table.selectExpr("*", "posexplode(cuts) AS (step, cut)").select(
        *POINT, "target_eff", "step", "cut.*"
    )
    bound = "IF(direction IS NULL, hi, lo)"
    percent = "round(100 * try_cast(string(target_eff) AS decimal(30, 20)))"
    return with_columns(
        cuts.join(lower_bound_vars, "variable", "left"),
        direction=f"nvl(direction, {text(LESS)})",
        threshold=f"IF(abs({bound}) < {number(OPEN_BOUND)}, {bound}, NULL)",
        label=f"IF({is_finite('target_eff')}, concat('WP', string({percent})), NULL)",
        wp_number=f"try_cast({_WP_DIGITS} AS bigint)",
    )


def threshold_table(table: DataFrame) -> DataFrame:
    """Return each region's upper bounds in long format, with one row per cut variable and working point.

    ``column_no`` orders working points for display by source, then the number in the name (nulls last), then name.
    """
    order_by = f"source, try_cast({_WP_DIGITS} AS decimal(38, 0)) NULLS LAST, wp"
    numbered_points = with_columns(
        table.filter("size(cuts) > 0"),
        column_no=f"row_number() OVER (PARTITION BY region ORDER BY {order_by})",
        lines="array_distinct(flatten(collect_set(cuts.variable) OVER (PARTITION BY region)))",
    )
    cells = with_columns(numbered_points, variable="explode(lines)")
    return cells.select(
        "region",
        "variable",
        "column_no",
        "source",
        "wp",
        *aliased_columns(hi=f"{cut_for_variable('variable')}.hi"),
    )
