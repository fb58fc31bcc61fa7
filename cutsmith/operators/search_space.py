"""Compute threshold search ranges and the efficiencies of individual cuts."""

import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from cutsmith.functions.numeric import nan_to_null, safe_divide, sum_where
from cutsmith.functions.sql import (
    array,
    double_array,
    explode_strings,
    is_in,
    aliased_columns,
    number,
    quote,
    text,
    string_array,
)
from cutsmith.operators.blocks import Columns
from cutsmith.operators.columns import require_columns, with_columns
from cutsmith.operators.quantiles import weighted_quantiles, quantiles
from cutsmith.operators.scoring import passing_sums, sign
from cutsmith.operators.selection import BACKGROUND, SIGNAL
from cutsmith.runtime import collect_bounded, literal_table

# Signal quantiles that bound a search range; the tails beyond them are excluded.
TAIL_QUANTILES = {"q_low": 0.001, "q_high": 0.999}


@dataclass(frozen=True, eq=False)
class SearchSpace:
    """The allowed threshold ranges for one variable set in one region.

    Searches treat every cut as an upper limit on ``sign * value``, ranging from ``tight`` to ``loose``.
    ``stated_tight`` is the tight bound before clamping, which exceeds the loose bound when the range is empty.
    """

    region: str
    tag: str
    variables: tuple[str, ...]
    signs: np.ndarray
    tight: np.ndarray
    loose: np.ndarray
    stated_tight: np.ndarray | None = None

    def features(self, columns: Columns) -> np.ndarray:
        """Return a block's feature matrix, signed so that lower values are always more signal-like."""
        return (
            np.stack([columns[name] for name in self.variables]) * self.signs[:, None]
        )

    def thresholds(self, limits: np.ndarray) -> dict[str, float]:
        """Convert signed upper limits to thresholds on the original variables."""
        return dict(zip(self.variables, (limits * self.signs + 0.0).tolist()))

    def limits(self, thresholds: Mapping[str, float]) -> np.ndarray:
        """Convert thresholds to signed upper limits; the inverse of ``thresholds``."""
        return np.array([thresholds[name] for name in self.variables]) * self.signs

    def bounds(self) -> dict[str, list[float]]:
        """Return the [lower, upper] threshold bounds of each variable, as originally specified."""
        tight = self.thresholds(
            self.tight if self.stated_tight is None else self.stated_tight
        )
        loose = self.thresholds(self.loose)
        return {
            name: [tight[name], loose[name]][:: int(sign)]
            for name, sign in zip(self.variables, self.signs)
        }

    def within(self, limits: np.ndarray) -> Self:
        """Return the subspace that is at least as tight as ``limits``."""
        return replace(self, loose=np.clip(limits, self.tight, self.loose))

    def random_stream(self, seed: int) -> np.random.Generator:
        """Create a random generator seeded per region and tag, so that concurrent searches are independent."""
        return np.random.default_rng(
            [seed, zlib.crc32(self.region.encode()), zlib.crc32(self.tag.encode())]
        )


@dataclass(frozen=True, eq=False)
class Efficiencies:
    """Measurement that computes the efficiency of each candidate (row of ``limits``)."""

    space: SearchSpace
    limits: np.ndarray

    @property
    def region(self) -> str:
        return self.space.region

    @property
    def shape(self) -> tuple[int, ...]:
        return (len(self.limits),)

    def sums(self, columns: Columns, weights: np.ndarray) -> np.ndarray:
        features = self.space.features(columns)
        passes_loosest = (features < self.limits.max(axis=0)[:, None]).all(axis=0)
        return passing_sums(
            features.compress(passes_loosest, axis=1),
            self.limits,
            weights[passes_loosest],
        )[0]


def cut_bounds(
    train_df: DataFrame,
    cut_variables_df: DataFrame,
    min_threshold: float | None = 0.0,
    rank_error: float = 0.0,
) -> DataFrame:
    """Compute the signal tail quantiles and resulting search range [lo, hi] per region and ``cut_variables_df`` row.

    The range is also bounded by the configured limits and ``min_threshold``. Quantiles are exact unless
    ``rank_error`` is set.
    """
    variables = sorted(
        row.variable
        for row in collect_bounded(
            cut_variables_df.select("variable").distinct(), "variables"
        )
    )
    require_columns(train_df, variables, "cut variables")
    signal_df = train_df.filter(f"cls = {text(SIGNAL)}")
    values_df = signal_df.selectExpr(
        "region", f"posexplode({double_array(variables)}) AS (variable_no, value)"
    )
    tail_quantiles_df = quantiles(
        values_df, ["region", "variable_no"], TAIL_QUANTILES, rank_error
    )
    range_cols = aliased_columns(
        lo=f"greatest({nan_to_null('min_value')}, q_low, {number(min_threshold)})",
        hi=f"least({nan_to_null('max_value')}, q_high)",
    )
    return (
        with_columns(
            tail_quantiles_df, variable=f"{string_array(variables)}[variable_no]"
        )
        .join(cut_variables_df, "variable")
        .select("region", "tag", "variable", "n", *TAIL_QUANTILES, *range_cols)
    )


def search_spaces(
    train_df: DataFrame,
    cut_variables_df: DataFrame,
    regions: Sequence[str],
    min_threshold: float | None = 0.0,
) -> list[SearchSpace]:
    """Build one search space per region and tag, with variables sorted by name.

    A threshold is fixed at its loose bound if its range is empty, and at 0 if no signal value defines a range.
    """
    bounds_df = cut_bounds(
        train_df.filter(is_in("region", regions)), cut_variables_df, min_threshold
    )
    requested_df = with_columns(
        cut_variables_df.select("tag", "variable", "direction"),
        region=explode_strings(regions),
    )
    cuts = collect_bounded(
        requested_df.join(bounds_df, ["region", "tag", "variable"], "left").fillna(0.0),
        "search ranges",
    )
    spaces = []
    for region, tag in sorted({(cut.region, cut.tag) for cut in cuts}):
        space_cuts = sorted(
            (cut for cut in cuts if (cut.region, cut.tag) == (region, tag)),
            key=lambda cut: cut.variable,
        )
        signs = np.array([sign(cut.direction) for cut in space_cuts])
        lo, hi = np.array([(cut.lo, cut.hi) for cut in space_cuts]).T
        tight, loose = np.where(signs > 0, [lo, hi], [-hi, -lo])
        variables = tuple(cut.variable for cut in space_cuts)
        spaces.append(
            SearchSpace(
                region, tag, variables, signs, np.minimum(tight, loose), loose, tight
            )
        )
    return spaces


def single_cuts(
    train_df: DataFrame,
    cut_variables_df: DataFrame,
    regions: Sequence[str],
    targets: Mapping[str, float],
) -> DataFrame:
    """Find the tightest inclusive cut that reaches each target signal efficiency, per region, variable and direction.

    Weights must be non-negative. Missing values fail the cut but count toward the total. Unreachable targets produce
    nulls.
    """
    features = sorted(
        map(
            tuple,
            collect_bounded(
                cut_variables_df.select("variable", "direction").distinct(), "variables"
            ),
        )
    )
    require_columns(train_df, (variable for variable, _ in features), "cut variables")
    signed_values_expr = array(
        f"{number(sign(direction))} * {quote(variable)}"
        for variable, direction in features
    )
    values_df = train_df.filter(is_in("region", regions)).selectExpr(
        "region",
        "cls",
        "weight",
        f"posexplode({signed_values_expr}) AS (feature_no, value)",
    )
    values_df = with_columns(values_df, value=nan_to_null("value"))
    keys = ["region", "feature_no"]

    goal_conditions = [
        f"{safe_divide('reached', 'total', '0D')} >= {number(target)}"
        for target in targets.values()
    ]
    signal_quantiles_df = weighted_quantiles(
        values_df.filter(f"cls = {text(SIGNAL)}"), keys, goal_conditions
    )
    goal_indices = range(len(goal_conditions))
    limits_expr = array(
        f"max(value) FILTER (WHERE goal_no = {i})" for i in goal_indices
    )
    efficiencies_expr = array(
        safe_divide(sum_where(f"value <= limits[{i}]", "weight"), "sum(weight)")
        for i in goal_indices
    )
    background_eff_df = (
        values_df.filter(f"cls = {text(BACKGROUND)}")
        .join(
            signal_quantiles_df.groupBy(*keys).agg(
                *aliased_columns(limits=limits_expr)
            ),
            keys,
        )
        .groupBy(*keys)
        .agg(*aliased_columns(kept=efficiencies_expr))
    )

    requested_df = literal_table(
        train_df.sparkSession,
        (
            (region, feature_no, variable, direction, sign(direction), goal_no, wp)
            for region in regions
            for feature_no, (variable, direction) in enumerate(features)
            for goal_no, wp in enumerate(targets)
        ),
        "region string, feature_no int, variable string, direction string, sign double, goal_no int, wp string",
    )
    score_cols = aliased_columns(
        threshold="sign * value + 0D",
        eff_s="try_divide(reached, total)",
        eff_b="IF(value IS NULL, NULL, nvl(kept[goal_no], 0D))",
    )
    return (
        requested_df.join(signal_quantiles_df, [*keys, "goal_no"], "left")
        .join(background_eff_df, keys, "left")
        .select("region", "variable", "direction", "wp", *score_cols)
    )
