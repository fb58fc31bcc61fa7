"""Reweight one class to match the other's spectrum in each cell of an N-dimensional grid."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from cutsmith.functions.binning import Axes, Binning, uniform_bin_index
from cutsmith.functions.numeric import is_finite, safe_divide, sum_where
from cutsmith.functions.sql import aliased_columns, number, quote, text
from cutsmith.operators.columns import require_columns, with_columns
from cutsmith.operators.selection import BACKGROUND, CLASSES, SIGNAL
from cutsmith.runtime import materialize_summary


def cell_columns(variables: Iterable[str]) -> list[str]:
    """Return the ``<variable>_bin`` column names that identify a row's grid cell."""
    return [f"{name}_bin" for name in variables]


def with_cells(df: DataFrame, grid: Axes) -> DataFrame:
    """Add the bin columns and an ``in_grid`` flag. Rows outside the grid are assigned to the nearest cell."""
    require_columns(df, grid, "grid variables")
    in_grid = " AND ".join(
        binning.contains(quote(name)) for name, binning in grid.items()
    )
    bin_exprs = [binning.nearest(quote(name)) for name, binning in grid.items()]
    return with_columns(df, in_grid=in_grid, **dict(zip(cell_columns(grid), bin_exprs)))


def with_range_cells(df: DataFrame, n_bins: Mapping[str, int]) -> DataFrame:
    """Assign cells like ``with_cells``, using equal-width bins that span each region's data range.

    Rows with a non-finite value are not assigned a cell.
    """
    require_columns(df, n_bins, "grid variables")
    all_finite = " AND ".join(is_finite(quote(name)) for name in n_bins)
    range_exprs, bin_exprs = {}, []
    for axis_no, (name, bin_count) in enumerate(n_bins.items()):
        min_expr = f"min({quote(name)})"
        max_expr = f"max({quote(name)})"
        margin = f"IF({min_expr} = {max_expr}, 0.5D, 0D)"
        range_exprs[f"start_{axis_no}"] = f"{min_expr} - {margin}"
        range_exprs[f"step_{axis_no}"] = (
            f"nullif((({max_expr} + {margin}) - ({min_expr} - {margin})) / {bin_count}, 0D)"
        )
        bin_index = uniform_bin_index(
            quote(name), f"start_{axis_no}", f"step_{axis_no}", str(bin_count)
        )
        bin_exprs.append(f"IF({all_finite}, {bin_index}, NULL)")
    ranges_df = materialize_summary(
        df.filter(all_finite).groupBy("region").agg(*aliased_columns(**range_exprs))
    )
    joined_df = df.join(ranges_df, "region", "left")
    return with_columns(
        joined_df, in_grid=all_finite, **dict(zip(cell_columns(n_bins), bin_exprs))
    ).drop(*range_exprs)


def with_mixed_cells(df: DataFrame, grid: Mapping[str, int | Binning]) -> DataFrame:
    """Apply ``with_cells`` to variables with fixed bins and ``with_range_cells`` to those with only a bin count."""
    fixed_axes = {
        name: axis for name, axis in grid.items() if isinstance(axis, Binning)
    }
    bin_counts = {name: axis for name, axis in grid.items() if name not in fixed_axes}
    if not fixed_axes or not bin_counts:
        return (
            with_cells(df, fixed_axes)
            if fixed_axes
            else with_range_cells(df, bin_counts)
        )
    binned_df = with_cells(
        with_range_cells(df, bin_counts).withColumnRenamed("in_grid", "in_range"),
        fixed_axes,
    )
    return with_columns(binned_df, in_grid="in_grid AND in_range").drop("in_range")


def cell_histogram(df: DataFrame, grid: Axes, weight_expr: str) -> DataFrame:
    """Compute the row count ``n`` and total weight ``sum_w`` per class and non-empty cell."""
    in_grid_df = with_cells(df, grid).filter("in_grid")
    return in_grid_df.groupBy("cls", *cell_columns(grid)).agg(
        *aliased_columns(n="count(*)", sum_w=f"sum({weight_expr})")
    )


def class_spectra(
    binned_df: DataFrame, cell_keys: Sequence[str], weight_expr: str
) -> DataFrame:
    """Compute ``sum_signal`` and ``sum_background`` per non-empty cell; ``cell_keys`` may include the region."""
    sum_exprs = {
        f"sum_{cls}": sum_where(f"cls = {text(cls)}", weight_expr) for cls in CLASSES
    }
    return (
        binned_df.filter("in_grid")
        .groupBy(*map(quote, cell_keys))
        .agg(*aliased_columns(**sum_exprs))
    )


def fill_missing_cells(
    groups_df: DataFrame, spectra_df: DataFrame, n_bins: Mapping[str, int]
) -> DataFrame:
    """Expand the spectra to the full grid for each row of ``groups_df``, filling the sums of empty cells with 0."""
    grid_df = groups_df
    for column, bin_count in zip(cell_columns(n_bins), n_bins.values()):
        grid_df = with_columns(
            grid_df, **{column: f"explode(sequence(0, {bin_count - 1}))"}
        )
    return grid_df.join(spectra_df, grid_df.columns, "left").fillna(
        0.0, ["sum_signal", "sum_background"]
    )


def cell_factor(target_class: str, empty: float) -> str:
    """Build the SQL expression that scales the other class's weight in a cell to match ``target_class``.

    The expression is evaluated on the output of ``class_spectra``.
    """
    if target_class not in CLASSES:
        raise ValueError(
            f"the class to reweight to must be one of {CLASSES}, got {target_class!r}"
        )
    source_class = BACKGROUND if target_class == SIGNAL else SIGNAL
    return safe_divide(f"sum_{target_class}", f"sum_{source_class}", number(empty))


def with_factor(
    binned_df: DataFrame, spectra_df: DataFrame, target_class: str, empty: float
) -> DataFrame:
    """Add ``factor``: 1 for ``target_class``, and the cell's weight ratio for the other class.

    ``empty`` is the fallback factor when the reweighted class has no positive weight or the row has no cell.
    """
    factor_expr = (
        f"IF(cls = {text(target_class)}, 1D, {cell_factor(target_class, empty)})"
    )
    join_keys = [name for name in spectra_df.columns if name in binned_df.columns]
    return with_columns(
        binned_df.join(materialize_summary(spectra_df), join_keys, "left"),
        factor=factor_expr,
    ).drop("sum_signal", "sum_background")


def reweight_by_region(
    binned_df: DataFrame, variables: Iterable[str], target_class: str
) -> DataFrame:
    """Add ``factor`` and ``new_weight`` from each region's weighted spectra, using a factor of 0 for empty cells."""
    spectra_df = class_spectra(
        binned_df, ["region", *cell_columns(variables)], "weight"
    )
    return with_columns(
        with_factor(binned_df, spectra_df, target_class, empty=0.0),
        new_weight="weight * factor",
    )
