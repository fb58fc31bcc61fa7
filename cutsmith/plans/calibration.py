"""Fit a chain of corrections on signal electrons, publish them, and check residuals and pileup closure."""

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from cutsmith.functions.binning import Binning
from cutsmith.functions.numeric import is_finite
from cutsmith.functions.sql import (
    choose,
    referenced_names,
    aliased_columns,
    number,
    quote,
    text,
)
from cutsmith.operators.columns import dependency_waves, resolving, with_columns
from cutsmith.operators.corrections import Corrections, StepFunction
from cutsmith.operators.fitting import Model, fit_model, linear_fit
from cutsmith.operators.profiles import Profiles, profile_points
from cutsmith.runtime import cached, collect_bounded, literal_table, materialize_summary
from cutsmith.sources import files
from cutsmith.sources.correction_files import write_correction_set

log = logging.getLogger(__name__)

CORRECTION_SET = "corrections.json"
_SLICE = ("variable", "slice_no")


class SliceFit(NamedTuple):
    """Linear fit for one correction in one |eta| slice. The slope is the correction value."""

    correction: str
    slice_no: int
    eta_min: float
    eta_max: float
    n_points: int
    slope: float
    intercept: float
    slope_err: float | None = None
    intercept_err: float | None = None
    n_rows: int | None = None


class Parameter(NamedTuple):
    """A fitted parameter and its standard error for one correction and slice. ``fit`` is 'line' or 'model'."""

    correction: str
    slice_no: int
    fit: str
    parameter: str
    eta_min: float
    eta_max: float
    n_points: int
    value: float | None
    err: float | None


FITS_SCHEMA = """
    correction string, slice_no int, eta_min double, eta_max double, n_points bigint, slope double, intercept double,
    slope_err double, intercept_err double, n_rows bigint"""
_PARAMETERS_SCHEMA = """
    correction string, slice_no int, fit string, parameter string, eta_min double, eta_max double, n_points bigint,
    value double, err double"""


def derive_corrections(
    signal_df: DataFrame,
    definitions: Profiles,
    folder: str,
    models: Mapping[str, str] = MappingProxyType({}),
    max_evaluations: int = 20_000,
) -> DataFrame:
    """Fit the corrections, write ``corrections.json`` and one CSV per correction, and return the linear fits.

    ``models`` maps corrections to additional formulas, fitted to the same points within ``max_evaluations``. The
    correction value is always the linear fit's slope. All parameters and their errors are written to
    ``fits/parameters.csv``, and skipped or unconverged fits to ``fits/failures.csv``.
    """
    spark, fits, parameters, unconverged = signal_df.sparkSession, [], [], set()
    for formula in models.values():
        Model.from_formula(formula).check(signal_df)
    for points, linear_fits in _fit_in_dependency_order(
        signal_df, definitions, reuse_points=bool(models)
    ):
        fits += linear_fits
        for fit, row, names in _fit_models(
            points, linear_fits, models, max_evaluations
        ):
            parameters += [
                _make_parameter(
                    fit, "model", name.upper(), row[name], row[f"{name}_err"]
                )
                for name in names
            ]
            unconverged |= (
                set() if row.converged else {(fit.correction, fit.slice_no, "model")}
            )
    for fit in fits:
        parameters.append(_make_parameter(fit, "line", "A1", fit.slope, fit.slope_err))
        parameters.append(
            _make_parameter(fit, "line", "A2", fit.intercept, fit.intercept_err)
        )

    slices = [
        (name, i)
        for name, profile in definitions.items()
        for i in range(profile.eta_slices.n_bins)
    ]
    expected = {
        (name, i, kind)
        for name, i in slices
        for kind in ("line", "model")
        if kind == "line" or name in models
    }
    failures = [
        (*key, "too few points")
        for key in expected - {parameter[:3] for parameter in parameters}
    ]
    failures += [(*key, "not converged") for key in unconverged]
    files.write_csv(
        spark, f"{folder}/fits/parameters.csv", [Parameter._fields, *sorted(parameters)]
    )
    files.write_csv(
        spark,
        f"{folder}/fits/failures.csv",
        [(*Parameter._fields[:3], "reason"), *sorted(failures)],
    )
    publish_corrections(spark, fits, definitions, folder)
    return literal_table(spark, fits, FITS_SCHEMA)


def read_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Read the fit parameters and errors written by ``derive_corrections``."""
    return spark.read.csv(
        f"{folder}/fits/parameters.csv", _PARAMETERS_SCHEMA, header=True, escape='"'
    )


def fit_corrections(signal_df: DataFrame, definitions: Profiles) -> list[SliceFit]:
    """Fit the corrections in dependency order.

    A reference to an earlier correction resolves to its fitted slope for the row's slice.
    """
    return [
        fit
        for _, fits in _fit_in_dependency_order(signal_df, definitions)
        for fit in fits
    ]


def fit_lines(points: DataFrame) -> DataFrame:
    """Fit a line to the profile points of each (variable, slice_no)."""
    return linear_fit(points, _SLICE, n_rows="sum(n_rows)")


def slice_fits(fits_df: DataFrame, definitions: Profiles) -> list[SliceFit]:
    """Collect the output of ``fit_lines`` as a sorted list of ``SliceFit`` records."""
    fits = []
    for row in collect_bounded(fits_df, "fitted slices"):
        edges = definitions[row.variable].eta_slices.edges[
            row.slice_no : row.slice_no + 2
        ]
        estimates = (row.slope, row.intercept, row.slope_err, row.intercept_err)
        fits.append(
            SliceFit(row.variable, row.slice_no, *edges, row.n, *estimates, row.n_rows)
        )
    return sorted(fits)


def with_fitted_slopes(
    df: DataFrame, definitions: Profiles, fits: Sequence[SliceFit]
) -> DataFrame:
    """Add one column per correction with the slope fitted for the row's slice, or 0 outside the fitted slices."""
    columns = {}
    for name, profile in definitions.items():
        slopes = {fit.slice_no: fit.slope for fit in fits if fit.correction == name}
        slope_literals = (
            number(slopes.get(slice_no))
            for slice_no in range(profile.eta_slices.n_bins)
        )
        columns[name] = (
            f"nvl({choose(profile.eta_slices.index('abs(eta)', closed=False), slope_literals)}, 0D)"
        )
    return with_columns(df, **columns)


def fit_residuals(
    signal_df: DataFrame, definitions: Profiles, fits: Sequence[SliceFit]
) -> DataFrame:
    """Return each profile point (x, y) with its ``fitted`` value and ``residual``, to help diagnose poor fits."""
    points = profile_points(
        with_fitted_slopes(signal_df, definitions, fits), definitions
    )
    fits_df = literal_table(signal_df.sparkSession, fits, FITS_SCHEMA)
    residual_columns = aliased_columns(
        fitted="slope * x + intercept", residual="y - (slope * x + intercept)"
    )
    joined_df = points.withColumnRenamed("variable", "correction").join(
        fits_df, ["correction", "slice_no"]
    )
    return joined_df.select("correction", "slice_no", "x", "y", *residual_columns)


def as_step_functions(fits: Sequence[SliceFit], names: Iterable[str]) -> Corrections:
    """Convert fits to step functions, extending each fitted slice to the start of the next fitted slice.

    A correction with no fitted slices maps to None.
    """
    corrections = dict.fromkeys(names)
    for name in corrections:
        if correction_fits := sorted(fit for fit in fits if fit.correction == name):
            edges = (
                *(fit.eta_min for fit in correction_fits),
                correction_fits[-1].eta_max,
            )
            corrections[name] = StepFunction(
                edges, tuple(fit.slope for fit in correction_fits)
            )
        else:
            log.warning("no slice of correction %s has enough points for a fit", name)
    return corrections


def publish_corrections(
    spark: SparkSession, fits: Sequence[SliceFit], names: Iterable[str], folder: str
) -> None:
    """Write each correction's slices to ``<name>.csv``, then write the full correction set."""
    corrections = as_step_functions(fits, names)
    for name in corrections:
        rows = [
            (fit.slope, fit.eta_min, fit.eta_max)
            for fit in fits
            if fit.correction == name
        ]
        files.write_csv(
            spark,
            f"{folder}/{files.file_name(name)}.csv",
            [("value", "eta_min", "eta_max"), *rows],
        )
    write_correction_set(spark, corrections, f"{folder}/{CORRECTION_SET}")


def pileup_closure(
    df: DataFrame, corrected_to_raw: Mapping[str, str], rho_range: Binning
) -> DataFrame:
    """Compute each variable's mean and slope against rho per region, before and after correction."""
    stack_args = ", ".join(
        f"{text(name)}, {quote(raw)}, {quote(name)}"
        for name, raw in corrected_to_raw.items()
    )
    points = (
        df.filter(rho_range.contains("rho", closed=False))
        .selectExpr(
            "region",
            "rho AS x",
            f"stack({len(corrected_to_raw)}, {stack_args}) AS (variable, raw, y)",
        )
        .filter(f"{is_finite('raw')} AND {is_finite('y')}")
    )
    fits_df = linear_fit(
        points,
        ["region", "variable"],
        slope_before="regr_slope(raw, x)",
        mean_before="avg(raw)",
        mean_after="avg(y)",
    )
    return fits_df.selectExpr(
        "region",
        "variable",
        "n",
        "slope_before",
        "slope AS slope_after",
        "mean_before",
        "mean_after",
    )


def _fit_in_dependency_order(
    signal_df: DataFrame, definitions: Profiles, reuse_points: bool = False
) -> Iterator[tuple[DataFrame, list[SliceFit]]]:
    """Yield the profile points and linear fits for each group of mutually independent corrections.

    The source is scanned once: all passes share a cache of only the columns that the definitions reference.
    """
    expressions = {
        name: f"{profile.x} {profile.y}" for name, profile in definitions.items()
    }
    levels = [
        {name: definitions[name] for name in names}
        for names in dependency_waves(expressions)
    ]
    _check_columns(signal_df, levels)
    required_columns = referenced_names(
        " ".join(["eta", *expressions.values()]), signal_df.columns
    )
    with cached(signal_df.select(*map(quote, required_columns))) as df:
        for level in levels:
            points = (
                materialize_summary(profile_points(df, level))
                if reuse_points
                else profile_points(df, level)
            )
            fits = slice_fits(fit_lines(points), level)
            yield points, fits
            df = with_fitted_slopes(df, level, fits)


def _fit_models(
    points: DataFrame,
    linear_fits: Sequence[SliceFit],
    models: Mapping[str, str],
    max_evaluations: int,
) -> Iterator[tuple[SliceFit, Row, Sequence[str]]]:
    """Yield the linear fit, ``fit_model`` result row and model parameter names for each slice.

    Corrections that share a formula are fitted together.
    """
    fits_by_slice = {fit[:2]: fit for fit in linear_fits if fit.correction in models}
    for formula in sorted({models[name] for name, _ in fits_by_slice}):
        model_points = points.filter(
            points["variable"].isin(
                [name for name in models if models[name] == formula]
            )
        )
        for row in collect_bounded(
            fit_model(model_points, _SLICE, formula, 2, max_evaluations),
            "fitted slices",
        ):
            yield fits_by_slice[row[:2]], row, Model.from_formula(formula).parameters


def _make_parameter(
    fit: SliceFit, kind: str, name: str, value: float | None, err: float | None
) -> Parameter:
    return Parameter(
        fit.correction,
        fit.slice_no,
        kind,
        name,
        fit.eta_min,
        fit.eta_max,
        fit.n_points,
        value,
        err,
    )


def _check_columns(signal_df: DataFrame, levels: Sequence[Profiles]) -> None:
    """Resolve all correction expressions against the schema to fail fast, before any data is scanned."""
    for level in levels:
        with resolving("corrections"):
            signal_df.selectExpr(
                "eta",
                *(f"struct({profile.x}, {profile.y})" for profile in level.values()),
            )
        signal_df = with_columns(signal_df, **dict.fromkeys(level, "0D"))
