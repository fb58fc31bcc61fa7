"""Calibration studies: signal electron profiles, their fits, and the resulting corrections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cutsmith.functions.binning import Binning
from cutsmith.operators import corrections
from cutsmith.operators.fitting import fit_model, linear_fit, report_failures
from cutsmith.operators.profiles import (
    Profile,
    Profiles,
    mean_profiles,
    profile_points,
    quantile_profiles,
    raw_points,
)
from cutsmith.operators.selection import SIGNAL, assign_regions
from cutsmith.plans import calibration
from cutsmith.plans.preparation import classified, with_id_variables
from cutsmith.plans.stability import fit_stability
from cutsmith.runtime import new_scratch_path
from cutsmith.settings import standard_settings
from cutsmith.sources.correction_files import parse_correction_bins
from cutsmith.sources.tables import Tables

# Corrections defined as the slope of an isolation sum versus rho.
EFFECTIVE_AREAS = ("ie_ea", "ih_ea", "it_ea")
# Maps each pile-up-corrected variable to the raw variable it is compared with.
RAW_VARIABLES = {
    "hovere_calibrated": "hovere",
    "relecalisowithea": "relecaliso",
    "relhcalisowithea": "relhcaliso",
    "reltrackisowithea": "reltrackiso",
}
# Model of relative isolation as a function of 1/E.
POWER_LAW = "y = A1 * pow(x, A2)"
# Output columns for a correction's linear fit.
FITTED_LINE = (
    "correction",
    "slice_no",
    "eta_min",
    "eta_max",
    "int(n_points) AS n_points",
    "slope",
    "intercept",
)

_SLICE = ["variable", "slice_no"]


def derive_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the chain of eight pile-up and energy corrections per |eta| slice, and publish them."""
    signal = _signal_electrons(Tables(spark, data_dir))
    fits = calibration.derive_corrections(
        signal, standard_settings().corrections, new_scratch_path(spark, "calibration")
    )
    return fits.selectExpr(*FITTED_LINE)


def published_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the corrections, write them as a JSON set, and read them back as the |eta| bins that downstream stages use."""
    folder = new_scratch_path(spark, "calibration")
    calibration.derive_corrections(
        _signal_electrons(Tables(spark, data_dir)),
        standard_settings().corrections,
        folder,
    )
    published = spark.read.text(
        f"{folder}/{calibration.CORRECTION_SET}", wholetext=True
    )
    bins = parse_correction_bins(
        published.selectExpr("0L AS set_id", "value AS body"), f"{folder}/quarantine"
    )
    return bins.select("correction", "bin", "eta_min", "eta_max", "factor")


def correction_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the profile points of all eight corrections with their fitted lines."""
    signal = _signal_electrons(Tables(spark, data_dir))
    definitions = standard_settings().corrections
    return calibration.fit_residuals(
        signal, definitions, calibration.fit_corrections(signal, definitions)
    )


def backfill_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the effective areas and assign them to each signal electron by slice, using 0 outside the fitted slices."""
    signal = _signal_electrons(Tables(spark, data_dir))
    areas = {name: standard_settings().corrections[name] for name in EFFECTIVE_AREAS}
    backfilled = calibration.with_fitted_slopes(
        signal, areas, calibration.fit_corrections(signal, areas)
    )
    return backfilled.select("row_id", *areas)


def profile_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean isolation versus rho in each |eta| slice, the input to the effective-area fits."""
    return mean_profiles(
        _signal_electrons(Tables(spark, data_dir)), _isolation_profiles()
    )


def profile_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 90th percentile of hadronic energy versus rho in each |eta| slice."""
    return quantile_profiles(
        _signal_electrons(Tables(spark, data_dir)), _hadronic_profile(), {"q90": 0.9}
    ).drop("variable")


def profile_quantile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the 50th, 90th and 95th percentiles of hadronic energy in one scan, with at most 0.1% rank error."""
    levels = (50, 90, 95)
    probabilities = {f"q{level}": level / 100 for level in levels}
    contours = quantile_profiles(
        _signal_electrons(Tables(spark, data_dir)),
        _hadronic_profile(),
        probabilities,
        rank_error=0.001,
    )
    stack_args = ", ".join(f"{level}, q{level}" for level in levels)
    unpivoted = contours.selectExpr(
        "*", f"stack({len(levels)}, {stack_args}) AS (level, contour)"
    )
    return unpivoted.select("slice_no", "bin", "level", "n", "contour")


def linear_fit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an unbinned linear fit of isolation versus rho in each slice, with standard errors."""
    return linear_fit(
        raw_points(_signal_electrons(Tables(spark, data_dir)), _isolation_profiles()),
        _SLICE,
    )


def effective_area_by_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the effective areas per signal sample, to check whether one calibration applies to all samples."""
    profiles = mean_profiles(
        _signal_electrons(Tables(spark, data_dir)),
        _isolation_profiles(),
        ["sample_name"],
    )
    points = profiles.withColumnsRenamed(
        {"center": "x", "mean_y": "y", "n": "n_in_bin"}
    )
    fits = linear_fit(points, ["sample_name", *_SLICE], n_rows="sum(n_in_bin)")
    return fits.selectExpr(
        "sample_name",
        *_SLICE,
        "int(n) AS n_points",
        "n_rows",
        "slope",
        "intercept",
        "slope_err",
    )


def model_fit_quadratic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quadratic with no intercept to each isolation profile, to check whether a linear model is sufficient."""
    points = profile_points(
        _signal_electrons(Tables(spark, data_dir)), _isolation_profiles()
    )
    fits = report_failures(
        fit_model(points, _SLICE, "y = A1 * x + A2 * x * x"),
        new_scratch_path(spark, "unconverged"),
    )
    return fits.selectExpr(
        *_SLICE, "int(n) AS n_points", "a1", "a2", "a1_err", "a2_err"
    )


def model_fit_nonlinear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit relative isolation as a power law in 1/E to all signal rows in the barrel and endcap slices."""
    settings = standard_settings()
    points = _relative_isolation(
        Tables(spark, data_dir), settings.corrections["ie_scale"].eta_slices
    )
    fits = fit_model(
        points,
        ["slice_no"],
        POWER_LAW,
        min_distinct=3,
        max_steps=settings.max_fit_evaluations,
    )
    return report_failures(fits, new_scratch_path(spark, "unconverged")).drop(
        "converged"
    )


def fit_stability_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the power law per input file and fine |eta| slice, and compare each exponent with the overall fit."""
    settings = standard_settings()
    group_keys = settings.stability_groups
    slices = settings.corrections["ie_ea"].eta_slices
    points = _relative_isolation(Tables(spark, data_dir), slices, group_keys)
    fits = fit_stability(
        points, ["slice_no"], POWER_LAW, settings, new_scratch_path(spark, "stability")
    )
    fit_columns = ("a1", "a2", "a2_err", "sse", "a2_all", "a2_pull AS pull")
    return fits.selectExpr(*group_keys, "slice_no", "n", "converged", *fit_columns)


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up all stored correction factors for each electron by its |eta|."""
    tables = Tables(spark, data_dir)
    corrected = corrections.apply_corrections(
        tables.electrons, corrections.load_step_functions(tables.corrections)
    )
    return corrected.select("row_id", *standard_settings().corrections)


def id_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sixteen derived identification variables for each electron, corrected for pile-up."""
    return corrected_electrons(Tables(spark, data_dir)).select(
        "row_id", *standard_settings().variables
    )


def calibration_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each variable's residual dependence on rho after the stored corrections, per region."""
    tables = Tables(spark, data_dir)
    settings = standard_settings()
    signal = classified(
        corrected_electrons(tables), tables.sample_catalog, settings, [SIGNAL]
    )
    signal_with_regions = assign_regions(signal, settings.region_predicates)
    return calibration.pileup_closure(
        signal_with_regions, RAW_VARIABLES, Binning.from_edges([10, 50])
    )


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the |eta| bins of all valid corrections in the archive, and quarantine the invalid ones."""
    return parse_correction_bins(
        Tables(spark, data_dir).correction_files, new_scratch_path(spark, "quarantine")
    )


def corrected_electrons(tables: Tables) -> DataFrame:
    """Return all electrons with the stored corrections and the standard derived variables."""
    return with_id_variables(
        tables.electrons,
        corrections.load_step_functions(tables.corrections),
        standard_settings(),
    )


def _signal_electrons(tables: Tables) -> DataFrame:
    return classified(
        tables.electrons, tables.sample_catalog, standard_settings(), [SIGNAL]
    )


def _relative_isolation(
    tables: Tables, slices: Binning, keys: Sequence[str] = ()
) -> DataFrame:
    """Return unbinned points of relative isolation (isolation / E) versus 1/E for signal electrons."""
    profile = Profile(
        "1 / (pt * cosh(eta))", "ecaliso / (pt * cosh(eta))", slices, statistic="none"
    )
    return raw_points(_signal_electrons(tables), {"relecaliso": profile}, keys)


def _isolation_profiles() -> Profiles:
    """Return the effective-area profiles, keyed by isolation variable."""
    return {
        profile.y: profile
        for profile in map(standard_settings().corrections.get, EFFECTIVE_AREAS)
    }


def _hadronic_profile() -> Profiles:
    return {"hadronic_energy": standard_settings().corrections["c_rho"]}
