"""Compute weighted histograms of many variables in a single scan, in long format: (group, variable, bin)."""

import json
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from cutsmith.functions.binning import Axes, axis_bin_index, in_axis_range
from cutsmith.functions.numeric import safe_divide
from cutsmith.functions.sql import (
    double_array,
    explode_strings,
    aliased_columns,
    text,
    string_array,
)
from cutsmith.operators.columns import require_columns, with_columns


def combinations(spark: SparkSession, **values_by_column: Sequence[str]) -> DataFrame:
    """Return the Cartesian product of the given values, such as the groups a report must list even when empty."""
    groups_df = spark.sql("SELECT 1 AS seed")
    for column, values in values_by_column.items():
        groups_df = with_columns(groups_df, **{column: explode_strings(values)})
    return groups_df.drop("seed")


def histograms(
    rows: DataFrame, keys: Sequence[str], axes: Axes, **sums: str
) -> DataFrame:
    """Aggregate per group, variable and non-empty bin, by default to row count ``n`` and total weight ``sum_w``.

    Missing and out-of-range values are excluded. Supports batch and streaming DataFrames.
    """
    require_columns(rows, axes, "histogram variables")
    sums = sums or {"n": "count(*)", "sum_w": "sum(weight)"}
    binnings = list(axes.values())
    return (
        rows.selectExpr(
            "*", f"posexplode({double_array(axes)}) AS (axis_no, axis_value)"
        )
        .filter(in_axis_range(binnings, "axis_no", "axis_value"))
        .groupBy(
            *keys,
            "axis_no",
            *aliased_columns(bin=axis_bin_index(binnings, "axis_no", "axis_value")),
        )
        .agg(*aliased_columns(**sums))
        .select(
            *keys,
            *aliased_columns(variable=f"{string_array(axes)}[axis_no]"),
            "bin",
            *sums,
        )
    )


def fill_missing_bins(
    groups_df: DataFrame, hist_df: DataFrame, axes: Axes
) -> DataFrame:
    """Return one row per group in ``groups_df``, variable and bin, with the bin's ``center`` and ``width``.

    ``hist_df`` is left-joined on the shared columns, and its aggregates are filled with 0 for missing bins.
    """
    bins = [
        {
            "variable": name,
            "bin": bin_idx,
            "center": (low + high) / 2,
            "width": high - low,
        }
        for name, binning in axes.items()
        for bin_idx, (low, high) in enumerate(pairwise(binning.edges))
    ]
    schema = "array<struct<variable: string, bin: int, center: double, width: double>>"
    grid_df = groups_df.selectExpr(
        "*", f"inline(from_json({text(json.dumps(bins))}, '{schema}'))"
    )
    joined_df = grid_df.join(
        hist_df, [name for name in grid_df.columns if name in hist_df.columns], "left"
    )
    return joined_df.fillna(
        0, [name for name in hist_df.columns if name not in grid_df.columns]
    )


def density(keys: Sequence[str], weight: str = "sum_w") -> str:
    """Build a SQL expression over ``fill_missing_bins`` output that normalises each histogram to unit area."""
    return safe_divide(
        weight, f"width * sum({weight}) OVER (PARTITION BY {', '.join(keys)}, variable)"
    )


def densities(rows: DataFrame, groups_df: DataFrame, axes: Axes) -> DataFrame:
    """Return the zero-filled histogram and density of every variable for each group in ``groups_df``."""
    keys = groups_df.columns
    filled_df = fill_missing_bins(groups_df, histograms(rows, keys, axes), axes)
    return filled_df.select(
        *keys,
        "variable",
        "bin",
        "center",
        "n",
        "sum_w",
        *aliased_columns(density=density(keys)),
    )


def summed_file_densities(
    rows: DataFrame, groups_df: DataFrame, file_key: Sequence[str], axes: Axes
) -> DataFrame:
    """Sum per-file densities so that all files count equally, skipping files whose total weight is not positive."""
    keys = [*groups_df.columns, "variable"]
    file_window = f"PARTITION BY {', '.join([*keys, *file_key])}"
    per_file_df = with_columns(
        histograms(rows, [*groups_df.columns, *file_key], axes),
        file_total=f"sum(sum_w) OVER ({file_window})",
        first_bin=f"min(bin) OVER ({file_window})",
    )
    shares_df = (
        per_file_df.filter("file_total > 0")
        .groupBy(*keys, "bin")
        .agg(
            *aliased_columns(
                share="sum(sum_w / file_total)",
                files_starting="count_if(bin = first_bin)",
            )
        )
    )
    return fill_missing_bins(groups_df, shares_df, axes).select(
        *keys,
        "bin",
        *aliased_columns(
            n_files=f"sum(files_starting) OVER (PARTITION BY {', '.join(keys)})",
            density_sum="share / width",
        ),
    )
