"""Performance reports for working points on weighted, labelled rows.

Reports are derived from a ``Tally``. Each builds its own or accepts a shared one that covers its axes.
Weights are used as is, including negative ones. A ratio is null if its denominator is not positive.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from cutsmith.functions.binning import Axes, Binning
from cutsmith.functions.numeric import safe_divide, root, sum_where
from cutsmith.functions.sql import explode_strings, is_in, aliased_columns, quote, text
from cutsmith.operators.columns import with_columns, with_default_weight
from cutsmith.operators.histograms import density, histograms, fill_missing_bins
from cutsmith.operators.reweighting import (
    cell_columns,
    reweight_by_region,
    with_cells,
    with_mixed_cells,
)
from cutsmith.operators.selection import BACKGROUND, CLASSES, SIGNAL
from cutsmith.operators.tally import Tally
from cutsmith.operators.working_points import (
    POINT,
    WorkingPoints,
    cut_for_variable,
    removable_cuts,
)
from cutsmith.runtime import collect_bounded

log = logging.getLogger(__name__)

_IS_SIGNAL = f"cls = {text(SIGNAL)}"
_IS_BACKGROUND = f"cls = {text(BACKGROUND)}"


@dataclass(frozen=True)
class HeldOut:
    """Validation rows for regions with both classes in that split; ``skipped`` lists the excluded regions."""

    rows: DataFrame
    regions: tuple[str, ...]
    skipped: tuple[str, ...]

    @classmethod
    def of(cls, prepared: DataFrame, expected_regions: Sequence[str] = ()) -> Self:
        """Select the validation split, default weights to 1, and log any observed or expected regions skipped."""
        valid_df = with_default_weight(prepared.filter("split = 'valid'"))
        region_classes = set(
            map(
                tuple,
                collect_bounded(valid_df.select("region", "cls").distinct(), "regions"),
            )
        )
        all_regions = sorted(
            {region for region, _ in region_classes} | set(expected_regions)
        )
        regions = [
            region
            for region in all_regions
            if all((region, name) in region_classes for name in CLASSES)
        ]
        skipped = [region for region in all_regions if region not in regions]
        if skipped:
            log.warning(
                "regions skipped for lack of held-out signal or background: %s",
                ", ".join(skipped),
            )
        return cls(
            valid_df.filter(is_in("region", regions)), tuple(regions), tuple(skipped)
        )

    def points_of(self, points: WorkingPoints) -> DataFrame:
        """Return the working points for the regions in this validation set."""
        return points.table.filter(is_in("region", self.regions))

    def reweighted(
        self, grid: Mapping[str, int | Binning], target: str = SIGNAL
    ) -> Self:
        """Reweight the other class to match the ``target`` class's distribution in each region.

        The original weight is kept as ``old_weight``. ``grid`` maps each variable to a fixed binning or to a number
        of equal-width bins over the region's range.
        """
        df = reweight_by_region(with_mixed_cells(self.rows, grid), grid, target)
        return replace(
            self, rows=with_columns(df, old_weight="weight", weight="new_weight")
        )


def efficiency(condition: str, measure: str = "w") -> str:
    """Build a SQL aggregate for the passing fraction of a measure, over the tally groups matching ``condition``."""
    return safe_divide(
        sum_where(condition, f"passed_{measure}"),
        sum_where(condition, f"total_{measure}"),
    )


def full_tally(validation_set: HeldOut, points: WorkingPoints, *axes: Axes) -> Tally:
    """Build a tally that can be shared by the ROC points and all curves and distributions along ``axes``."""
    return Tally.of(validation_set.rows, points, *axes, views=["without"], n="1L")


def pass_counts(
    evaluated: DataFrame, keys: Sequence[str], weight: str = "weight"
) -> DataFrame:
    """Compute ``n``, ``n_passed``, ``total_w``, ``passed_w`` and ``eff`` per group, for batch or streaming input."""
    return evaluated.groupBy(*map(quote, keys)).agg(
        *aliased_columns(
            n="count(*)",
            n_passed="count_if(passes)",
            total_w=f"sum({weight})",
            passed_w=sum_where("passes", weight),
            eff=safe_divide(sum_where("passes", weight), f"sum({weight})"),
        )
    )


def roc_points(
    validation_set: HeldOut, points: WorkingPoints, tally: Tally | None = None
) -> DataFrame:
    """Compute ``efficiencies`` on the validation set."""
    return efficiencies(validation_set.rows, points, tally)


def efficiencies(
    df: DataFrame, points: WorkingPoints, tally: Tally | None = None
) -> DataFrame:
    """Compute row counts, signal and background efficiencies, and background rejection per working point."""
    metrics = aliased_columns(
        n_signal=sum_where(_IS_SIGNAL, "total_n"),
        n_background=sum_where(_IS_BACKGROUND, "total_n"),
        n_signal_passed=sum_where(_IS_SIGNAL, "passed_n"),
        n_background_passed=sum_where(_IS_BACKGROUND, "passed_n"),
        eff_s=efficiency(_IS_SIGNAL),
        eff_b=efficiency(_IS_BACKGROUND),
        rejection=f"1 - {efficiency(_IS_BACKGROUND)}",
    )
    return (
        (tally or Tally.of(df, points, n="1L")).overall().groupBy(*POINT).agg(*metrics)
    )


def reweighted_roc_points(
    validation_set: HeldOut, points: WorkingPoints, n_bins: Mapping[str, int]
) -> DataFrame:
    """Compute each working point's background efficiency before and after ``HeldOut.reweighted``."""
    metrics = aliased_columns(
        eff_s=efficiency(_IS_SIGNAL),
        eff_b_before=efficiency(_IS_BACKGROUND, "old"),
        eff_b_after=efficiency(_IS_BACKGROUND),
    )
    return (
        Tally.of(validation_set.reweighted(n_bins).rows, points, old="old_weight")
        .overall()
        .groupBy(*POINT)
        .agg(*metrics)
    )


def efficiency_curves(
    validation_set: HeldOut,
    points: WorkingPoints,
    axes: Axes,
    tally: Tally | None = None,
) -> DataFrame:
    """Compute the efficiency and binomial error per working point, class, variable and bin."""
    keys = [*POINT, "cls", "variable", "bin"]
    bin_sums = (
        (tally or Tally.of(validation_set.rows, points, axes))
        .along(axes)
        .select(*keys, "total_w", "passed_w")
    )
    curves = _with_binomial_errors(
        _fill_missing_class_bins(
            validation_set.points_of(points).select(*POINT), bin_sums, axes
        )
    )
    return curves.select(
        *keys,
        "center",
        *aliased_columns(half_width="width / 2"),
        "total_w",
        "passed_w",
        "eff",
        "err",
    )


def nminus1_curves(
    validation_set: HeldOut,
    points: WorkingPoints,
    axes: Axes,
    tally: Tally | None = None,
) -> DataFrame:
    """Compute N-1 ``efficiency_curves``, omitting each of the source's cuts in turn (named in ``removed``)."""
    bin_sums = (
        tally or Tally.of(validation_set.rows, points, axes, views=["without"])
    ).along(axes)
    groups = (
        validation_set.points_of(points)
        .select(*POINT)
        .join(removable_cuts(points.table), ["region", "source"])
    )
    curves = _with_binomial_errors(
        with_columns(
            _fill_missing_class_bins(groups, bin_sums, axes),
            passed_w=_nminus1_passed_weight("removed"),
        )
    )
    return curves.select(
        *POINT, "removed", "cls", "variable", "bin", "total_w", "passed_w", "eff", "err"
    )


def nminus1_distributions(
    validation_set: HeldOut,
    points: WorkingPoints,
    axes: Axes,
    tally: Tally | None = None,
) -> DataFrame:
    """Compute each variable's histogram over rows passing all cuts on other variables, with its own cut bounds."""
    group_cols = [*POINT, "cls"]
    bin_sums = (
        tally or Tally.of(validation_set.rows, points, axes, views=["without"])
    ).along(axes)
    filled = with_columns(
        _fill_missing_class_bins(validation_set.points_of(points), bin_sums, axes),
        sum_w=_nminus1_passed_weight("variable"),
    )
    distribution_cols = aliased_columns(
        density=density(group_cols),
        lo=f"{cut_for_variable('variable')}.lo",
        hi=f"{cut_for_variable('variable')}.hi",
    )
    return filled.select(*group_cols, "variable", "bin", "sum_w", *distribution_cols)


def cut_distributions(
    validation_set: HeldOut,
    points: WorkingPoints,
    axes: Axes,
    tally: Tally | None = None,
) -> DataFrame:
    """Compute each variable's signal and background densities before cuts, with each working point's upper bound."""
    if tally:
        agg_exprs = aliased_columns(
            signal_w=sum_where(_IS_SIGNAL, "total_w"),
            background_w=sum_where(_IS_BACKGROUND, "total_w"),
        )
        bin_sums = tally.along(axes).groupBy(*POINT, "variable", "bin").agg(*agg_exprs)
    else:
        agg_exprs = {
            "signal_w": sum_where(_IS_SIGNAL, "weight"),
            "background_w": sum_where(_IS_BACKGROUND, "weight"),
        }
        bin_sums = histograms(validation_set.rows, ["region"], axes, **agg_exprs)
    distribution_cols = aliased_columns(
        density_signal=density(POINT, "signal_w"),
        density_background=density(POINT, "background_w"),
        hi=f"{cut_for_variable('variable')}.hi",
    )
    filled = fill_missing_bins(validation_set.points_of(points), bin_sums, axes)
    return filled.select(*POINT, "variable", "bin", *distribution_cols)


def efficiency_maps(
    validation_set: HeldOut, points: WorkingPoints, grid: Axes
) -> DataFrame:
    """Compute the efficiency per working point, class and non-empty grid cell."""
    cell_keys = ["cls", *map(quote, cell_columns(grid))]
    sums = Tally.of(
        with_cells(validation_set.rows, grid).filter("in_grid"),
        points,
        keys=cell_keys,
        n="1L",
    ).overall()
    projected = sums.selectExpr(
        *POINT, *cell_keys, "total_n AS n", "total_w", "passed_w"
    )
    return with_columns(projected, eff=safe_divide("passed_w", "total_w"))


def cut_flows(validation_set: HeldOut, points: WorkingPoints) -> DataFrame:
    """Compute the individual, cumulative and N-1 efficiency for each cut."""
    views = ("alone", "so_far", "without")
    sums = Tally.of(validation_set.rows, points, views=views).overall()
    efficiency_cols = aliased_columns(
        **{f"eff_{view}": safe_divide(f"{view}_w[place]", "total_w") for view in views}
    )
    steps = sums.selectExpr("*", "posexplode(variables) AS (place, variable)")
    return steps.select(
        *POINT, "cls", *aliased_columns(step="place + 1"), "variable", *efficiency_cols
    )


def overlaps(validation_set: HeldOut, points: WorkingPoints) -> DataFrame:
    """For each pair of working points in a region, count the rows per class that pass both, only one or neither.

    Rows are pre-aggregated by pass/fail pattern, so the join with the pairs fans out a few patterns, not every row.
    """
    passed_keys = (
        "transform(passed_points, p -> struct(p.source AS source, p.wp AS wp))"
    )
    evaluated = points.with_passed(validation_set.rows)
    patterns = evaluated.groupBy(
        "region", "cls", *aliased_columns(passed=passed_keys)
    ).agg(*aliased_columns(n="count(*)"))
    left, right = (
        points.table.selectExpr("region", f"struct(source, wp) AS {side}")
        for side in "ab"
    )
    pairs = left.join(right, "region").filter("a < b")
    passes_a = "array_contains(passed, a)"
    passes_b = "array_contains(passed, b)"
    counts = aliased_columns(
        n_both=sum_where(f"{passes_a} AND {passes_b}", "n"),
        n_only_a=sum_where(f"{passes_a} AND NOT {passes_b}", "n"),
        n_only_b=sum_where(f"NOT {passes_a} AND {passes_b}", "n"),
        n_neither=sum_where(f"NOT {passes_a} AND NOT {passes_b}", "n"),
    )
    pair_cols = aliased_columns(
        source_a="a.source", wp_a="a.wp", source_b="b.source", wp_b="b.wp"
    )
    grouped = patterns.join(pairs, "region").groupBy("region", "cls", *pair_cols)
    return with_columns(grouped.agg(*counts), nested="n_only_a = 0 OR n_only_b = 0")


def overtraining(prepared: DataFrame, points: WorkingPoints) -> DataFrame:
    """Compute each working point's train and validation efficiencies and their difference in standard errors."""
    agg_exprs = {}
    for split in ("train", "valid"):
        agg_exprs[f"{split}_w"] = sum_where(f"split = {text(split)}", "total_w")
        agg_exprs[f"eff_{split}"] = efficiency(f"split = {text(split)}")
    std_error = root(
        "eff_train * (1 - eff_train) / train_w + eff_valid * (1 - eff_valid) / valid_w"
    )
    pull = aliased_columns(pull=safe_divide("eff_train - eff_valid", std_error))
    return (
        Tally.of(with_default_weight(prepared), points, keys=["cls", "split"])
        .overall()
        .groupBy(*POINT, "cls")
        .agg(*aliased_columns(**agg_exprs))
        .filter("train_w > 0 AND valid_w > 0")
        .select(*POINT, "cls", "train_w", "valid_w", "eff_train", "eff_valid", *pull)
    )


def _nminus1_passed_weight(variable_expr: str) -> str:
    """Build SQL over a tally for the weight passing all cuts except the one on the variable ``variable_expr`` names."""
    return f"nvl(get(without_w, int(array_position(variables, {variable_expr})) - 1), passed_w)"


def _fill_missing_class_bins(
    groups: DataFrame, bin_sums: DataFrame, axes: Axes
) -> DataFrame:
    return fill_missing_bins(
        with_columns(groups, cls=explode_strings(CLASSES)), bin_sums, axes
    )


def _with_binomial_errors(sums: DataFrame) -> DataFrame:
    """Add ``eff`` and its binomial error ``err``, treating the sum of weights as the sample size."""
    with_eff = with_columns(sums, eff=safe_divide("passed_w", "total_w"))
    return with_columns(with_eff, err=root(safe_divide("eff * (1 - eff)", "total_w")))
