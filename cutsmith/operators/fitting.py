"""Grouped least-squares fits of (x, y) points, computed with Spark aggregations."""

import logging
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cutsmith.functions.descent import LevenbergMarquardt
from cutsmith.functions.numeric import safe_divide
from cutsmith.functions.sql import array, let, aliased_columns
from cutsmith.operators.columns import resolving, with_columns
from cutsmith.operators.joins import join_counted
from cutsmith.runtime import cached, literal_table, materialize, materialize_summary

log = logging.getLogger(__name__)

# Relative precision of a sum of squares; anything smaller is treated as rounding error.
SUM_PRECISION = 1e-14
# Groups with at most this many points are fitted entirely within one task.
POINTS_PER_TASK = 32_768
# For larger groups: the maximum number of fit states to inline in the query plan, and to broadcast.
PINNED_FITS, BROADCAST_FITS = 1_000, 50_000
# Maximum number of non-converged fits to log.
MAX_LOGGED_FAILURES = 10


def linear_fit(
    points_df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Fit y = slope * x + intercept for each group with at least two distinct x values.

    Returns ``n``, both parameters, their standard errors (null for two points) and any additional ``aggregates``.
    """
    moments = aliased_columns(
        n="count(*)",
        varies="min(x) < max(x)",
        x_mean="avg(x)",
        y_mean="avg(y)",
        sxx="var_pop(x) * count(*)",
        syy="var_pop(y) * count(*)",
        sxy="covar_pop(x, y) * count(*)",
    )
    sse = "syy - sxy * sxy / sxx"
    variance = safe_divide(f"IF({sse} > {SUM_PRECISION} * syy, {sse}, 0D)", "n - 2")
    fit_cols = aliased_columns(
        slope="sxy / sxx",
        intercept="y_mean - sxy / sxx * x_mean",
        slope_err=f"sqrt({variance} / sxx)",
        intercept_err=f"sqrt({variance} * (1 / n + x_mean * x_mean / sxx))",
    )
    moments_df = points_df.groupBy(*keys).agg(*moments, *aliased_columns(**aggregates))
    return moments_df.filter("varies AND sxx > 0").select(
        *keys, "n", *fit_cols, *aggregates
    )


@dataclass(frozen=True)
class Model:
    """A Spark SQL expression in ``x`` and the parameters ``A1``, ``A2``, ..."""

    expression: str
    parameters: tuple[str, ...]

    @classmethod
    def from_formula(cls, formula: str) -> Self:
        """Accept a formula such as ``y = A1 * pow(x, A2)``."""
        lhs, _, expression = re.sub(r"\bA(\d+)\b", r"a\1", formula).partition("=")
        suffixes = sorted(set(re.findall(r"\ba(\d+)\b", expression)), key=int)
        if lhs.strip() != "y" or expression.startswith("=") or not suffixes:
            raise ValueError(
                f"a model must have the form 'y = <expression in x and A1, A2, ...>', got {formula!r}"
            )
        return cls(expression.strip(), tuple(f"a{suffix}" for suffix in suffixes))

    def check(self, points_df: DataFrame) -> None:
        """Raise if Spark cannot resolve the expression. Does not read any data."""
        with resolving("model"):
            points_df.selectExpr(
                *(f"1D AS {name}" for name in ("x", *self.parameters))
            ).selectExpr(self.expression)

    def linear_parameters(self, spark: SparkSession) -> tuple[int, ...]:
        """Return the indices of a parameter subset in which the model is jointly linear, based on a few samples."""
        k = len(self.parameters)
        base = 1.1 + np.sqrt(np.arange(k) + 2) / 7
        steps = np.vstack([np.eye(k) * 0.37, np.zeros(k)])
        step_pairs = list(combinations_with_replacement(range(k + 1), 2))
        samples = [
            (x, *(base + steps[i] + steps[j]))
            for i, j in step_pairs
            for x in (0.043, 0.71, 2.9, 23.7)
        ]
        df = literal_table(
            spark,
            samples,
            ", ".join(f"{name} double" for name in ("x", *self.parameters)),
        )
        values = np.array(
            df.selectExpr(f"double({self.expression})").collect(), float
        ).reshape(len(step_pairs), -1)
        y = dict(zip(step_pairs, values[:, np.isfinite(values).all(axis=0)]))
        linear_indices = []
        for idx in range(k):
            if all(
                np.allclose(y[i, idx] + y[k, k], y[i, k] + y[idx, k], 1e-9, 0)
                for i in (*linear_indices, idx)
            ):
                linear_indices.append(idx)
        return tuple(linear_indices) if len(y[k, k]) else ()


def fit_model(
    points_df: DataFrame,
    keys: Sequence[str],
    formula: str,
    min_distinct: int = 0,
    max_steps: int = 20_000,
    keep_skipped: bool = False,
) -> DataFrame:
    """Fit a user-defined formula to each group with Levenberg-Marquardt, initialising all parameters to 1.

    Each fit's state is a DataFrame row updated on the executors, so the number of groups is unbounded. Small groups
    are fitted within a single task. Large groups are iterated together, with one aggregation per step.

    Returns the keys, ``n``, ``a1``, ..., ``a1_err``, ..., ``sse``, ``n_steps`` and ``converged``. A model may have no
    minimum, so a fit is stopped, flagged and logged after ``max_steps`` evaluations. Groups need ``min_distinct``
    distinct x values, and at least one per parameter; ``keep_skipped`` includes the other groups with zero steps.
    """
    model = Model.from_formula(formula)
    model.check(points_df)
    solver = LevenbergMarquardt(
        model.expression,
        model.parameters,
        model.linear_parameters(points_df.sparkSession),
        max_steps,
    )
    required_distinct = max(min_distinct, len(model.parameters))

    keyed_df = points_df.select(
        *aliased_columns(
            group=f"struct({', '.join(keys)})",
            point="struct(double(x) AS x, double(y) AS y)",
        )
    )
    with cached(keyed_df) as keyed_df:
        counts_df = keyed_df.groupBy("group").agg(*aliased_columns(n="count(*)"))
        large_groups_df = materialize_summary(
            counts_df.filter(f"n > {POINTS_PER_TASK}"), PINNED_FITS
        )
        joined_df = join_counted(keyed_df, large_groups_df, "group", "n")
        fits_df = _fit_within_tasks(
            joined_df.filter("n IS NULL"), solver, required_distinct
        )
        if not large_groups_df.isEmpty():
            fits_df = fits_df.unionByName(
                _fit_by_aggregation(
                    joined_df.filter("n IS NOT NULL").drop("n"),
                    solver,
                    required_distinct,
                )
            )
        fits_df = with_columns(fits_df, errors=solver.errors("n"))
        result_df = materialize(
            fits_df.select(
                "group.*",
                "n",
                *aliased_columns(
                    **{
                        name: f"fit.best.parameters[{i}]"
                        for i, name in enumerate(model.parameters)
                    }
                ),
                *aliased_columns(
                    **{
                        f"{name}_err": f"errors[{i}]"
                        for i, name in enumerate(model.parameters)
                    }
                ),
                *aliased_columns(
                    sse="fit.best.sse",
                    n_steps="nvl(fit.n_steps, 0)",
                    converged="nvl(fit.converged, false)",
                ),
            )
        )
    for *key, n_steps in (
        result_df.filter("n_steps > 0 AND NOT converged")
        .select(*keys, "n_steps")
        .take(MAX_LOGGED_FAILURES)
    ):
        log.warning(
            "the fit of %r did not converge for %s after %d steps",
            formula,
            tuple(key),
            n_steps,
        )
    return result_df if keep_skipped else result_df.filter("n_steps > 0")


def report_failures(fits_df: DataFrame, path: str) -> DataFrame:
    """Write the rows of ``fit_model`` that did not converge as CSV to a new folder, and return all rows."""
    fits_df.filter("NOT converged").hint("rebalance").write.csv(path, header=True)
    return fits_df


def _fit_within_tasks(
    points_df: DataFrame, solver: LevenbergMarquardt, min_distinct: int
) -> DataFrame:
    """Compute the final ``fit`` state of each ``group`` by iterating over an array of its points."""
    products = array(
        f"so_far[{idx}] + term[{i}] * term[{j}]"
        for idx, (i, j) in enumerate(solver.pairs())
    )
    zeros = f"array_repeat(0D, {len(solver.pairs())})"
    merge_expr = let(products, term=array(solver.terms()))
    loop_expr = solver.advance(
        f"aggregate(points, {zeros}, (so_far, point) -> {merge_expr})"
    )
    # SQL loops cannot exit early, so nest three short loops instead of one long one to reduce no-op iterations.
    for _ in range(3):
        rounds = f"sequence(0, {math.ceil(math.cbrt(solver.max_steps))})"
        loop_expr = f"aggregate({rounds}, fit, (fit, round_no) -> IF(fit.finished, fit, {loop_expr}))"
    fit_expr = f"IF(size(array_distinct(points.x)) >= {min_distinct}, {let(loop_expr, fit=solver.start())}, NULL)"
    n_partitions = int(points_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped_df = (
        points_df.repartition(n_partitions, "group")
        .groupBy("group")
        .agg(*aliased_columns(points="sort_array(collect_list(point))"))
    )
    # Exploding a one-element array makes Catalyst evaluate the fit once instead of once per accessed field.
    return grouped_df.select(
        "group",
        *aliased_columns(n="bigint(size(points))", fit=f"explode(array({fit_expr}))"),
    )


def _fit_by_aggregation(
    points_df: DataFrame, solver: LevenbergMarquardt, min_distinct: int
) -> DataFrame:
    """Compute the final ``fit`` state of each ``group`` with one aggregation per step, shuffling only partial sums."""
    # The HyperLogLog sketch has a fixed size and is exact at low cardinality.
    init_expr = f"IF(hll_sketch_estimate(hll_sketch_agg(xxhash64(point.x))) >= {min_distinct}, {solver.start()}, NULL)"
    terms = aliased_columns(
        **{f"term_{i}": term for i, term in enumerate(solver.terms())}
    )
    products = aliased_columns(
        totals=array(f"sum(term_{i} * term_{j})" for i, j in solver.pairs())
    )
    next_state = aliased_columns(
        fit=f"IF(totals IS NULL, fit, {solver.advance('totals')})"
    )

    states_df = materialize_summary(
        points_df.groupBy("group").agg(*aliased_columns(n="count(*)", fit=init_expr)),
        PINNED_FITS,
    )
    while not (active_df := states_df.filter("NOT fit.finished")).isEmpty():
        trials_df = with_columns(active_df, fit="struct(fit.trial, fit.widths)")
        joined_df = join_counted(
            points_df, trials_df, "group", "n", "inner", BROADCAST_FITS
        )
        sums_df = joined_df.select("group", *terms).groupBy("group").agg(*products)
        states_df = materialize_summary(
            states_df.join(sums_df, "group", "left").select("group", "n", *next_state),
            PINNED_FITS,
        )
    return states_df
