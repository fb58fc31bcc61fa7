"""Tests for non-linear fits over many groups and large groups, using a NumPy exponent grid search as reference."""

import numpy as np
import pytest

from cutsmith.operators.fitting import Model, fit_model
from cutsmith.plans.stability import fit_stability
from cutsmith.queries import calibration, calibration_sql
from cutsmith.runtime import literal_table
from cutsmith.settings import standard_settings
from tests.support import near, collect_sorted_rows, run_sql


def min_power_law_sse(x, y, exponents):
    """Return the sum of squared residuals of the best-fit power law for each exponent."""
    powers = (x / np.exp(np.log(x).mean())) ** exponents[:, None]
    return ((y - powers * (powers @ y / (powers**2).sum(axis=1))[:, None]) ** 2).sum(
        axis=1
    )


@pytest.mark.parametrize(
    ("expression", "linear"),
    [
        ("A1 * pow(x, A2)", (0,)),
        ("A1 * exp(-A2 * x) + A3", (0, 2)),
        ("A1 * A2 * x", (0,)),
        ("ln(-A1 * x)", ()),
    ],
)
def test_detects_linear_parameters(spark, expression, linear):
    assert Model.from_formula(f"y = {expression}").linear_parameters(spark) == linear


def test_per_file_fits_converge_when_minimum_is_unique(spark, data_dir):
    points_pdf = run_sql(calibration_sql.POWER_LAW_POINTS, data_dir).to_pandas()
    points_pdf["slice_no"] = np.digitize(
        points_pdf.eta.abs(), [1.0, 1.479, 2.0, 2.2, 2.3, 2.4]
    )
    groups = {
        key: pdf
        for key, pdf in points_pdf.groupby(["sample_name", "file_id", "slice_no"])
        if pdf.x.nunique() >= 3
    }
    fits = calibration.fit_stability_by_file(spark, data_dir).collect()
    assert sorted(fit[:3] for fit in fits) == sorted(groups)

    exponents = np.linspace(-30, 30, 1201)
    for fit in fits:
        x, y = groups[fit[:3]][["x", "y"]].to_numpy().T
        slopes = np.diff(min_power_law_sse(x, y, exponents))
        minima = exponents[1:-1][
            (slopes[:-1] < -1e-13 * y @ y) & (slopes[1:] > 1e-13 * y @ y)
        ]
        if len(minima) == 1 and abs(minima[0]) < 5:
            assert fit.converged and abs(fit.a2 - minima[0]) <= 0.05, fit
        if fit.converged:
            assert fit.sse == near(((y - fit.a1 * x**fit.a2) ** 2).sum())
            assert (
                fit.sse
                <= min_power_law_sse(x, y, fit.a2 + np.linspace(-0.01, 0.01, 21)).min()
                + 1e-8 * y @ y
            ), fit
        else:
            assert (fit.a1, fit.a2, fit.a2_err, fit.sse) == (None,) * 4
        assert fit.pull == near(
            (fit.a2 - fit.a2_all) / fit.a2_err
            if fit.a2_err and fit.a2_all is not None
            else None
        )


def test_distributed_fits_match_single_task_fits(spark, monkeypatch):
    rng = np.random.default_rng(2)
    sizes = {"tiny": 5, "large": 40, None: 300}
    rows = [
        (name, x, 3 * x**1.2 + rng.normal(0, 0.01))
        for name, n in sizes.items()
        for x in rng.uniform(0.5, 2, n)
    ]
    points_df = literal_table(
        spark, rows + [("flat", 1, 1)] * 20, "name string, x double, y double"
    )
    expected = collect_sorted_rows(
        fit_model(points_df, ["name"], calibration.POWER_LAW).drop("n_steps")
    )
    monkeypatch.setattr("cutsmith.operators.fitting.POINTS_PER_TASK", 10)
    monkeypatch.setattr("cutsmith.operators.fitting.BROADCAST_FITS", 1)
    assert len(expected) == 3
    assert collect_sorted_rows(
        fit_model(points_df, ["name"], calibration.POWER_LAW).drop("n_steps")
    ) == near(expected)


def test_fit_converges_after_hundreds_of_iterations(spark):
    # Each iteration can reduce this model's predictions by at most a factor of e.
    points_df = literal_table(
        spark, [(0, x, 1.0) for x in (300, 320, 340)], "no int, x double, y double"
    )
    (fit,) = fit_model(points_df, ["no"], "y = exp(A1 * x)").collect()
    assert fit.converged and fit.n_steps > 300 and fit.a1 == near(0)


def test_skipped_and_unconverged_fits_are_reported(spark, folder):
    rows = (
        [("exact", x, 2 * x) for x in (1, 2, 3)]
        + [("steep", x, x**6) for x in (1, 2, 3)]
        + [("few", 1, 1)] * 4
    )
    points_df = literal_table(spark, rows, "run string, x double, y double").selectExpr(
        "*", "0 AS slice_no"
    )
    settings = standard_settings().override(
        stability_groups=["run"], max_fit_evaluations=3
    )
    fits_df = fit_stability(
        points_df, ["slice_no"], calibration.POWER_LAW, settings, folder
    )
    assert collect_sorted_rows(fits_df, "run", "a1", "a2", "a2_all") == near(
        [("exact", 2, 1, None), ("steep", None, None, None)]
    )
    assert collect_sorted_rows(
        spark.read.csv(f"{folder}/failures", header=True), "run", "reason"
    ) == [
        ("few", "too few distinct x"),
        ("steep", "not converged"),
        (None, "not converged"),
    ]
    assert spark.read.parquet(f"{folder}/fits/run=exact").count() == 1
