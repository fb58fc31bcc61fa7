"""Shared aggregation for all working-point reports.

To avoid duplicating rows per working point, each point is assigned a *lane*: a bitmask column with one bit per failed
cut, plus conditional sums over the rows whose relevant bits are clear. Grouping sets compute these sums overall and
per bin of every axis in a single pass, so a task's state size depends on the configuration rather than the data. Only
the aggregated sums are expanded to one row per working point.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, batched, zip_longest
from typing import Self

from pyspark.sql import DataFrame, Row

from cutsmith.functions.binning import Axes, Binning
from cutsmith.functions.numeric import NAN, sum_where
from cutsmith.functions.sql import array, aliased_columns, quote, string_array
from cutsmith.operators.columns import require_columns, with_columns
from cutsmith.operators.working_points import POINT, WorkingPoints
from cutsmith.runtime import collect_bounded, literal_table, materialize_small

# Maximum number of a region's working points per batch. Limits the width of the query plan.
LANES = 32
_MASK_BITS = 63

# Per-cut aggregations. Each maps a cut's index and the number of cuts to the indices of the cuts to apply.
CUT_VIEWS: Mapping[str, Callable[[int, int], Iterable[int]]] = {
    "without": lambda cut_idx, n_cuts: (idx for idx in range(n_cuts) if idx != cut_idx),
    "alone": lambda cut_idx, n_cuts: [cut_idx],
    "so_far": lambda cut_idx, n_cuts: range(cut_idx + 1),
}


@dataclass(frozen=True)
class Tally:
    """Sums over all rows and over passing rows, per working point, group and bin."""

    sums: DataFrame
    lanes: DataFrame
    axes: tuple[tuple[str, Binning], ...]
    unfolded: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        points: WorkingPoints,
        *axes: Axes,
        keys: Sequence[str] = ("cls",),
        views: Sequence[str] = (),
        **measures: str,
    ) -> Self:
        """Aggregate by ``region`` and ``keys``. Measure ``w`` is the row weight; extra ``measures`` are SQL expressions.

        Each measure produces the columns ``total_<measure>`` and ``passed_<measure>``. Each ``CUT_VIEWS`` key in
        ``views`` produces an array column ``<view>_w``, aligned with the working point's ``variables`` array.
        """
        unique_axes = tuple(
            dict.fromkeys(axis for axis_map in axes for axis in axis_map.items())
        )
        points.check(df)
        require_columns(
            df, (variable for variable, _ in unique_axes), "histogram variables"
        )
        layout, measures = _LaneLayout(points), {"w": "weight", **measures}

        bins = {
            "bin_0": "0",
            **{
                f"bin_{idx}": axis.index(quote(name))
                for idx, (name, axis) in enumerate(unique_axes, 1)
            },
        }
        group_cols = ["region", "batch_no", *keys]
        summands = {f"summand_{name}": expr for name, expr in measures.items()}
        projected = df.select(
            "region",
            *keys,
            *aliased_columns(**bins, **summands, cut_values=layout.cut_values()),
        )
        with_masks = projected.join(layout.windows(), "region")
        with_masks = with_masks.select(
            *group_cols, *bins, *summands, *aliased_columns(**layout.failure_masks())
        )

        agg_exprs = {}
        output_exprs = [*POINT, *keys, "variables"]
        for name, summand in zip(measures, summands):
            pass_conditions = (
                layout.meets(lane, range(width))
                for lane, width in enumerate(layout.widths)
            )
            agg_exprs[f"total_{name}"] = f"sum({summand})"
            agg_exprs[f"passed_{name}"] = array(
                sum_where(condition, summand) for condition in pass_conditions
            )
            output_exprs += [f"total_{name}", f"passed_{name}[lane] AS passed_{name}"]
        for view in views:
            pass_conditions = (
                layout.meets(lane, CUT_VIEWS[view](cut_idx, layout.widths[lane]))
                for lane, cut_idx in layout.cuts
            )
            agg_exprs[view] = (
                f"CAST({array(sum_where(condition, 'summand_w') for condition in pass_conditions)} AS array<double>)"
            )
            output_exprs.append(
                f"slice({view}, first_cut + 1, size(variables)) AS {view}_w"
            )

        axis_no = f"CASE {' '.join(f'WHEN {name} IS NOT NULL THEN {idx}' for idx, name in enumerate(bins))} END"
        aggregated = with_masks.groupingSets(
            [[*group_cols, name] for name in bins], *group_cols, *bins
        ).agg(*aliased_columns(**agg_exprs))
        aggregated = aggregated.select(
            *group_cols,
            *agg_exprs,
            *aliased_columns(axis_no=axis_no, bin=f"coalesce({', '.join(bins)})"),
        )
        return cls(aggregated, layout.lanes(), unique_axes, tuple(output_exprs))

    def computed(self) -> Self:
        """Materialize the sums so that multiple reports can share a single scan of the input."""
        return replace(self, sums=materialize_small(self.sums))

    def overall(self) -> DataFrame:
        """Return the sums per working point and group."""
        return self._on_axes([0]).selectExpr(*self.unfolded)

    def along(self, axes: Axes) -> DataFrame:
        """Return sums per working point, group, ``variable`` and non-empty ``bin`` for a subset of the tally's axes."""
        variable_expr = (
            f"{string_array(name for name, _ in self.axes)}[axis_no - 1] AS variable"
        )
        axis_numbers = [self.axes.index(axis) + 1 for axis in axes.items()]
        return self._on_axes(axis_numbers).selectExpr(
            *self.unfolded, variable_expr, "bin"
        )

    def _on_axes(self, axis_numbers: Sequence[int]) -> DataFrame:
        axis_sums = self.sums.filter(self.sums["axis_no"].isin(axis_numbers))
        return axis_sums.join(self.lanes, ["region", "batch_no"])


class _LaneLayout:
    """Assignment of working points to lanes, by descending cut count so lane widths are similar across regions."""

    def __init__(self, points: WorkingPoints) -> None:
        self._spark = points.table.sparkSession
        self._variables = points.variables
        by_region = defaultdict(list)
        table = with_columns(
            points.table.select(*POINT, "cuts"), cuts="nvl(cuts, array())"
        )
        for point in sorted(
            collect_bounded(table, "working points"), key=lambda point: -len(point.cuts)
        ):
            by_region[point.region].append(point)
        self._batches: dict[tuple[str, int], Sequence[Row]] = {
            (region, batch_no): batch
            for region, region_points in by_region.items()
            for batch_no, batch in enumerate(batched(region_points, LANES))
        }
        cut_counts = (
            [len(point.cuts) for point in batch] for batch in self._batches.values()
        )
        self.widths = [
            max(lane_counts)
            for lane_counts in zip_longest([0], *cut_counts, fillvalue=0)
        ]
        self.cuts = [
            (lane, cut_idx)
            for lane, width in enumerate(self.widths)
            for cut_idx in range(width)
        ]

    def cut_values(self) -> str:
        """A row's cut variables. A missing one is NaN, which Spark orders above every bound."""
        return f"CAST({array(f'nvl(double({quote(name)}), {NAN})' for name in self._variables)} AS array<double>)"

    def windows(self) -> DataFrame:
        """Return one row per batch with the variable index and bounds of each lane's cuts, padded with nulls."""

        def get_cut_window(batch: Sequence[Row], lane: int, cut_idx: int) -> tuple:
            if lane >= len(batch) or cut_idx >= len(batch[lane].cuts):
                return None, None, None
            variable, lo, hi = batch[lane].cuts[cut_idx]
            return (
                self._variables.index(variable),
                -math.inf if lo is None else lo,
                math.inf if hi is None else hi,
            )

        rows = (
            (
                *key,
                *(value for cut in self.cuts for value in get_cut_window(batch, *cut)),
            )
            for key, batch in self._batches.items()
        )
        columns = (
            f"slot_{idx} int, lo_{idx} double, hi_{idx} double"
            for idx in range(len(self.cuts))
        )
        return literal_table(
            self._spark, rows, ", ".join(["region string, batch_no int", *columns])
        )

    def failure_masks(self) -> dict[str, str]:
        """Build each lane's failed-cut bitmask from ``cut_values`` and ``windows``, using as many bigints as needed."""
        mask_terms = defaultdict(list)
        for idx, (lane, cut_idx) in enumerate(self.cuts):
            fails_cut = f"cut_values[slot_{idx}] < lo_{idx} OR cut_values[slot_{idx}] > hi_{idx}"
            mask_terms[f"failed_{lane}_{cut_idx // _MASK_BITS}"].append(
                f"IF({fails_cut}, {1 << cut_idx % _MASK_BITS}L, 0L)"
            )
        return {name: " | ".join(terms) for name, terms in mask_terms.items()}

    def meets(self, lane: int, cut_indices: Iterable[int]) -> str:
        """Build a SQL predicate over ``failure_masks`` that is true if a row passes the given cuts of a lane."""
        masks = defaultdict(int)
        for cut_idx in cut_indices:
            masks[f"failed_{lane}_{cut_idx // _MASK_BITS}"] |= 1 << cut_idx % _MASK_BITS
        return (
            " AND ".join(f"({name} & {mask}L) = 0" for name, mask in masks.items())
            or "true"
        )

    def lanes(self) -> DataFrame:
        """Return each working point's batch, lane, ``variables`` and offset into the per-cut sum arrays."""
        cut_offsets = [0, *accumulate(self.widths)]
        rows = (
            (
                *key,
                point.source,
                point.wp,
                lane,
                cut_offsets[lane],
                [cut.variable for cut in point.cuts],
            )
            for key, batch in self._batches.items()
            for lane, point in enumerate(batch)
        )
        columns = (
            "source string, wp string, lane int, first_cut int, variables array<string>"
        )
        return literal_table(
            self._spark, rows, f"region string, batch_no int, {columns}"
        )
