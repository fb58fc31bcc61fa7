"""Compute profiles: a statistic of y in bins of x, per |eta| slice. Corrections are fitted to the resulting points."""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, Self

from pyspark.sql import DataFrame

from cutsmith.functions.binning import Binning, axis_bin_index, in_axis_range
from cutsmith.functions.numeric import is_finite
from cutsmith.functions.sql import choose, aliased_columns, text
from cutsmith.operators.columns import resolving, with_columns
from cutsmith.operators.quantiles import quantiles

_CELL = ("profile_no", "slice_no", "bin")


@dataclass(frozen=True)
class Profile:
    """Profile definition, where ``x`` and ``y`` are SQL expressions.

    ``statistic`` is 'mean', 'contourNN' (the NN-th percentile) or 'none' (raw rows). All slices and bins, including
    the last, exclude their upper edge.
    """

    x: str
    y: str
    eta_slices: Binning
    x_bins: Binning | None = None
    statistic: str = "mean"

    def __post_init__(self) -> None:
        if not re.fullmatch(r"mean|none|contour(100|\d{1,2})", self.statistic):
            raise ValueError(
                f"statistic must be 'mean', 'none' or 'contour0' to 'contour100', got {self.statistic!r}"
            )
        if self.x_bins is None and self.statistic != "none":
            raise ValueError(f"statistic {self.statistic!r} needs x_bins")

    @classmethod
    def from_config(cls, config: Mapping[str, Any]) -> Self:
        """Build a profile from a config mapping; ``eta_slices`` is always a list of edges."""
        x_bins = Binning.from_config(config["x_bins"]) if "x_bins" in config else None
        return cls(
            **{
                **config,
                "eta_slices": Binning.from_edges(config["eta_slices"]),
                "x_bins": x_bins,
            }
        )


Profiles = Mapping[str, Profile]


def raw_points(
    df: DataFrame, profiles: Profiles, keys: Sequence[str] = ()
) -> DataFrame:
    """Return a point (variable, slice_no, x, y) for each row with finite x and y, regardless of the x range."""
    return _assign_slices(df, profiles, keys).select(
        *keys,
        *aliased_columns(variable=_variable_name_expr(profiles)),
        "slice_no",
        "x",
        "y",
    )


def mean_profiles(
    df: DataFrame, profiles: Profiles, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the count ``n`` and ``mean_y`` of finite y values per non-empty bin. Supports batch and streaming."""
    means_df = (
        _assign_bins(df, profiles, keys)
        .groupBy(*keys, *_CELL)
        .agg(*aliased_columns(n="count(*)", mean_y="avg(y)"))
    )
    return _label_bins(means_df, profiles, keys, ["mean_y"])


def quantile_profiles(
    df: DataFrame,
    profiles: Profiles,
    probabilities: Mapping[str, float],
    rank_error: float = 0.0,
) -> DataFrame:
    """Compute the count ``n`` and the named quantiles of y per non-empty bin, exact unless ``rank_error`` is set."""
    values_df = _assign_bins(df, profiles).selectExpr(*_CELL, "y AS value")
    return _label_bins(
        quantiles(values_df, _CELL, probabilities, rank_error),
        profiles,
        (),
        list(probabilities),
    )


def profile_points(df: DataFrame, profiles: Profiles) -> DataFrame:
    """Compute each profile's points (variable, slice_no, x, y) using its configured statistic.

    ``n_rows`` is the number of input rows per point. Profiles with the same statistic share a scan.
    """
    point_dfs = []
    bin_exprs = ("variable", "slice_no", "center AS x")
    for statistic in dict.fromkeys(profile.statistic for profile in profiles.values()):
        profile_group = {
            name: profile
            for name, profile in profiles.items()
            if profile.statistic == statistic
        }
        if statistic == "none":
            point_dfs.append(with_columns(raw_points(df, profile_group), n_rows="1L"))
        elif statistic == "mean":
            point_dfs.append(
                mean_profiles(df, profile_group).selectExpr(
                    *bin_exprs, "mean_y AS y", "n AS n_rows"
                )
            )
        else:
            contour_df = quantile_profiles(
                df, profile_group, {"y": int(statistic.removeprefix("contour")) / 100}
            )
            point_dfs.append(contour_df.selectExpr(*bin_exprs, "y", "n AS n_rows"))
    return reduce(DataFrame.unionByName, point_dfs)


def _assign_slices(
    df: DataFrame, profiles: Profiles, keys: Sequence[str] = ()
) -> DataFrame:
    stack_args = ", ".join(
        f"{i}, double({profile.x}), double({profile.y})"
        for i, profile in enumerate(profiles.values())
    )
    with resolving("profiles"):
        unpivoted_df = df.selectExpr(
            *keys,
            "abs(eta) AS abs_eta",
            f"stack({len(profiles)}, {stack_args}) AS (profile_no, x, y)",
        )
    slices = [profile.eta_slices for profile in profiles.values()]
    in_slice = in_axis_range(slices, "profile_no", "abs_eta", closed=False)
    valid_df = unpivoted_df.filter(
        f"{is_finite('x')} AND {is_finite('y')} AND {in_slice}"
    )
    return with_columns(
        valid_df, slice_no=axis_bin_index(slices, "profile_no", "abs_eta")
    )


def _assign_bins(
    df: DataFrame, profiles: Profiles, keys: Sequence[str] = ()
) -> DataFrame:
    binnings = [profile.x_bins for profile in profiles.values()]
    in_range_df = _assign_slices(df, profiles, keys).filter(
        in_axis_range(binnings, "profile_no", "x", closed=False)
    )
    return with_columns(in_range_df, bin=axis_bin_index(binnings, "profile_no", "x"))


def _variable_name_expr(profiles: Profiles) -> str:
    return choose("profile_no", map(text, profiles))


def _label_bins(
    bin_stats_df: DataFrame,
    profiles: Profiles,
    keys: Sequence[str],
    stat_cols: Sequence[str],
) -> DataFrame:
    centers_json = json.dumps([profile.x_bins.centers for profile in profiles.values()])
    variable_col, center_col = aliased_columns(
        variable=_variable_name_expr(profiles),
        center=f"from_json({text(centers_json)}, 'array<array<double>>')[profile_no][bin]",
    )
    return bin_stats_df.select(
        *keys, variable_col, "slice_no", "bin", center_col, "n", *stat_cols
    )
