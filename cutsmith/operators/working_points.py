"""Working points: named sets of inclusive cut windows, stored as a table (source, region, wp, target_eff, cuts)."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cutsmith.functions.numeric import INFINITY, NAN, nan_to_null
from cutsmith.functions.sql import array, aliased_columns, quote, text, string_array
from cutsmith.operators.columns import require_columns, with_columns
from cutsmith.runtime import collect_bounded, literal_table

POINT = ("region", "source", "wp")
CUTS_TYPE = "array<struct<variable: string, lo: double, hi: double>>"
WORKING_POINTS_SCHEMA = (
    f"source string, region string, wp string, target_eff double, cuts {CUTS_TYPE}"
)
# Sentinel value for the unbounded side of a cut window.
OPEN_BOUND = 1e30


@dataclass(frozen=True)
class WorkingPoints:
    """A table of working points and their distinct cut variables.

    Cut bounds are joined to the input as data, so query plans do not grow with the number of working points.
    """

    table: DataFrame
    variables: tuple[str, ...]

    @classmethod
    def of(cls, table: DataFrame) -> Self:
        """Wrap a table, looking up its cut variables."""
        names = collect_bounded(
            table.selectExpr("explode(cuts.variable)").distinct(), "cut variables"
        )
        return cls(table, tuple(sorted(name for (name,) in names)))

    @classmethod
    def from_upper_limits(
        cls,
        spark: SparkSession,
        source: str,
        limits: Mapping[str, Mapping[str, Mapping[str, float]]],
    ) -> Self:
        """Create the working points for one source from a ``{region: {wp: {variable: upper_limit}}}`` mapping."""
        rows = [
            (
                source,
                region,
                wp,
                None,
                [(variable, None, limit) for variable, limit in cuts.items()],
            )
            for region, points in limits.items()
            for wp, cuts in points.items()
        ]
        variables = sorted({variable for *_, cuts in rows for variable, _, _ in cuts})
        return cls(literal_table(spark, rows, WORKING_POINTS_SCHEMA), tuple(variables))

    def check(self, df: DataFrame) -> None:
        """Raise if a cut references a column missing from ``df``."""
        require_columns(df, self.variables, "working-point cuts")

    def apply(self, df: DataFrame) -> DataFrame:
        """Evaluate the cuts, returning one row per input row and working point (``source``, ``wp``) in its region.

        ``passes`` requires lo <= value <= hi for every cut and ``passes_strict`` requires lo < value < hi; missing
        values fail. ``n_failed`` counts the failed cuts, and ``only_failed`` names the variable if exactly one fails.
        Catalyst prunes any of these columns that are unused.
        """
        joined, cut_cols = self._with_windows(df)
        failure_flags = [
            f"int({value} < {lo} OR {value} > {hi})" for value, lo, hi in cut_cols
        ]
        strictly_inside = [
            f"({value} > {lo} AND {value} < {hi} OR isnan({hi}))"
            for value, lo, hi in cut_cols
        ]
        # Pack the failed-cut count into the upper 32 bits and the sum of their variable indices into the lower 32.
        packed = with_columns(
            joined,
            tally=" + ".join(
                [
                    "0L",
                    *(
                        f"{flag} * {2**32 + idx}L"
                        for idx, flag in enumerate(failure_flags)
                    ),
                ]
            ),
            passes_strict=" AND ".join(["true", *strictly_inside]),
        )
        return with_columns(
            packed,
            passes="tally = 0",
            n_failed="int(tally >> 32)",
            only_failed=f"IF(tally >> 32 = 1, get({string_array(self.variables)}, int(tally % {2**32})), NULL)",
        ).drop("tally", *chain(*cut_cols))

    def slot(self, variable_expr: str) -> str:
        """Build SQL for the 0-based index in ``variables`` of the variable named by ``variable_expr``."""
        return (
            f"int(array_position({string_array(self.variables)}, {variable_expr})) - 1"
        )

    def with_passed(self, df: DataFrame) -> DataFrame:
        """Add ``passed_points``, a sorted array of (source, wp, target_eff) for the working points each row passes.

        Unlike ``apply``, this does not fan out rows. Rows in regions with no working points are dropped.
        """
        values_df, value_cols = self._with_values(df)
        window_struct = f"struct({self.slot('c.variable')} AS slot, nvl(c.lo, -{INFINITY}) AS lo, nvl(c.hi, {INFINITY}) AS hi)"
        point_struct = f"struct(struct(source, wp, target_eff) AS point, transform(cuts, c -> {window_struct}) AS windows)"
        points_by_region = self.table.groupBy("region").agg(
            *aliased_columns(offered=f"sort_array(collect_list({point_struct}))")
        )
        # Exploding a single-element array makes Catalyst evaluate the values once instead of once per cut.
        with_value_array = with_columns(
            values_df,
            cut_values=f"explode(array(CAST({array(value_cols.values())} AS array<double>)))",
        )
        in_bounds = "cut_values[w.slot] >= w.lo AND cut_values[w.slot] <= w.hi"
        passed_expr = f"filter(offered, p -> forall(p.windows, w -> {in_bounds}))"
        evaluated = with_columns(
            with_value_array.join(points_by_region, "region"),
            passed_points=f"explode(array({passed_expr}.point))",
        )
        return evaluated.select(*map(quote, df.columns), "passed_points")

    def _with_values(self, df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        """Add a copy of each cut variable with nulls replaced by NaN; return the DataFrame and the new column names.

        Spark orders NaN above infinity, so it fails any upper bound. Avoiding null checks halves the code per cut.
        """
        self.check(df)
        value_cols = {
            variable: f"cut_value_{idx}" for idx, variable in enumerate(self.variables)
        }
        value_exprs = {
            name: f"coalesce(double({quote(variable)}), {NAN})"
            for variable, name in value_cols.items()
        }
        return with_columns(df, **value_exprs), value_cols

    def _with_windows(
        self, df: DataFrame
    ) -> tuple[DataFrame, list[tuple[str, str, str]]]:
        """Join rows to their working points; return the DataFrame and each variable's (value, lo, hi) column names.

        If a working point has no cut on a variable, ``hi`` is NaN, the only upper bound a missing value satisfies.
        """
        values_df, value_cols = self._with_values(df)
        cut_cols = [(name, f"{name}_lo", f"{name}_hi") for name in value_cols.values()]
        bounds = {}
        for variable, (_, lo, hi) in zip(self.variables, cut_cols):
            bounds[lo] = f"coalesce(windows[{text(variable)}].lo, -{INFINITY})"
            bounds[hi] = f"coalesce(windows[{text(variable)}].hi, {NAN})"
        window_struct = (
            f"struct(nvl(c.lo, -{INFINITY}) AS lo, nvl(c.hi, {INFINITY}) AS hi)"
        )
        windows = aliased_columns(
            windows=f"map_from_arrays(cuts.variable, transform(cuts, c -> {window_struct}))"
        )
        return (
            values_df.join(
                self.table.select(*POINT, *windows).select(
                    *POINT, *aliased_columns(**bounds)
                ),
                "region",
            ),
            cut_cols,
        )


def cut_for_variable(variable_expr: str) -> str:
    """Build SQL that looks up a working point's cut on the variable named by ``variable_expr`` (null if absent)."""
    return f"get(cuts, int(array_position(cuts.variable, {variable_expr})) - 1)"


def selected_rows(df: DataFrame, points: WorkingPoints) -> DataFrame:
    """Return rows passing any working point, adding the count ``n_passed``, names ``passed`` and ``tightest`` point."""
    target_eff = nan_to_null("p.target_eff")
    return with_columns(
        points.with_passed(df).filter("size(passed_points) > 0"),
        n_passed="size(passed_points)",
        passed="array_join(sort_array(passed_points.wp), ',')",
        tightest=f"array_min(transform(passed_points, p -> struct({target_eff} IS NULL, {target_eff}, p.wp AS wp))).wp",
    ).drop("passed_points")


def removable_cuts(table: DataFrame) -> DataFrame:
    """Return the distinct cut variables per region and source, in a column named ``removed``."""
    return table.selectExpr(
        "region", "source", "explode(cuts.variable) AS removed"
    ).distinct()
