"""Tests for model fitting, chained corrections and correction files."""

import json
from pathlib import Path

import numpy as np
import pytest

from cutsmith.functions.binning import Binning
from cutsmith.operators.columns import MissingColumnError
from cutsmith.operators.corrections import StepFunction, apply_corrections
from cutsmith.operators.fitting import Model, fit_model, linear_fit, report_failures
from cutsmith.operators.profiles import Profile
from cutsmith.plans.calibration import (
    SliceFit,
    derive_corrections,
    read_parameters,
    with_fitted_slopes,
)
from cutsmith.queries import calibration, calibration_sql
from cutsmith.runtime import literal_table
from cutsmith.sources.correction_files import parse_correction_bins, read_correction_set
from tests.support import (
    NAN,
    near,
    no_spark_job,
    physical_plan,
    collect_sorted_rows,
    run_sql,
)


def points(spark, **groups):
    rows = [
        (name, float(x), float(y)) for name, pairs in groups.items() for x, y in pairs
    ]
    return literal_table(spark, rows, "name string, x double, y double")


def test_linear_fit_returns_coefficients_and_standard_errors(spark):
    points_df = points(
        spark,
        noisy=[(0, 1), (1, 3), (2, 4), (3, 8)],
        perfect=[(x, 0.1 * x + 0.7) for x in (0.1, 0.7, 1.3, 9.1)],
        two=[(0, 1), (2, 5)],
        upright=[(0.1, 1), (0.1, 2), (0.1, 3)],
    )
    fits = {name: stats for name, *stats in linear_fit(points_df, ["name"]).collect()}
    assert fits == {
        "noisy": pytest.approx([4, 2.2, 0.7, 0.424264, 0.793725], abs=1e-6),
        "perfect": near([4, 0.1, 0.7, 0, 0]),
        "two": near([2, 2, 1, None, None]),
    }


@pytest.mark.parametrize(
    "formula", ["A1 * x", "z = A1 * x", "y == A1", "y = 2 * x", "y =", "energy = A1"]
)
def test_malformed_formulas_are_rejected(formula):
    with pytest.raises(ValueError, match="y = "):
        Model.from_formula(formula)


def test_nonlinear_fit_recovers_known_parameters(spark):
    x = np.linspace(0.1, 4, 40)
    points_df = points(
        spark,
        decay=zip(x, 5 * np.exp(-0.7 * x) + 2),
        no_offset=zip(x, 3 * np.exp(-2 * x)),
        few=[(1, 1)] * 9,
    )
    fits = {
        fit.name: fit
        for fit in fit_model(
            points_df, ["name"], "y = A1 * exp(-A2 * x) + A10"
        ).collect()
    }
    assert {
        name: [fit.a1, fit.a2, fit.a10, fit.converged] for name, fit in fits.items()
    } == {
        "decay": near([5, 0.7, 2, True]),
        "no_offset": near([3, 2, 0, True]),
    }


def test_linear_model_converges_quickly_on_zeros_or_two_close_points(spark):
    points_df = points(
        spark,
        zeros=[(x, 0) for x in (11, 13, 49)],
        close=[(x, 2 * x - x * x) for x in (48.5, 49.5)],
    )
    fits_df = fit_model(points_df, ["name"], "y = A1 * x + A2 * x * x").where(
        "converged AND n_steps <= 5"
    )
    assert collect_sorted_rows(fits_df, "name", "a1", "a2", "a1_err") == near(
        [("close", 2, -1, None), ("zeros", 0, 0, 0)]
    )


def test_unconverged_fits_are_flagged_and_logged(spark, caplog):
    points_df = points(
        spark,
        slow=[(x, 40 * x**-2.5) for x in range(1, 9)],
        undefined=[(-1, 1), (2, 1), (3, 2)],
    )
    fits = {
        fit.name: fit
        for fit in fit_model(
            points_df, ["name"], "y = A1 * exp(A2 * ln(x))", max_steps=2
        ).collect()
    }
    assert (fits["slow"].converged, fits["slow"].n_steps) == (False, 2)
    assert (fits["undefined"].converged, fits["undefined"].a1) == (False, None)
    assert caplog.text.count("did not converge") == 2


def test_power_law_fit_matches_bisection_reference(spark, data_dir):
    slices = (
        run_sql(calibration_sql.POWER_LAW_POINTS, data_dir)
        .to_pandas()
        .groupby("slice_no")
    )
    fits = calibration.model_fit_nonlinear(spark, data_dir).collect()
    assert len(fits) == slices.ngroups
    for fit in fits:
        x, y = slices.get_group(fit.slice_no)[["x", "y"]].to_numpy().T
        low, high = 0.0, 3.0
        for _ in range(60):
            a2 = (low + high) / 2
            a1 = (y * x**a2).sum() / (x ** (2 * a2)).sum()
            residuals = y - a1 * x**a2
            jacobian = np.stack([x**a2, a1 * x**a2 * np.log(x)])
            low, high = (a2, high) if jacobian[1] @ residuals > 0 else (low, a2)
        sse = residuals @ residuals
        std_errors = np.sqrt(
            np.diag(sse / (len(x) - 2) * np.linalg.inv(jacobian @ jacobian.T))
        )
        assert list(fit[1:7]) == pytest.approx(
            [len(x), a1, a2, *std_errors, sse], rel=1e-8
        )


def test_stored_corrections_clamp_but_fitted_slopes_are_zero_out_of_range(spark):
    df = literal_table(
        spark, enumerate([-1, 1.479, 2.5, 0.1, NAN]), "no int, eta double"
    )
    step_fn = StepFunction((0.25, 1.479, 2.5), (0.1, 0.2))
    corrected_rows = collect_sorted_rows(
        apply_corrections(df, {"c": step_fn, "unfitted": None}), "no", "c", "unfitted"
    )
    assert [row[1:] for row in corrected_rows] == [
        (0.1, None),
        (0.2, None),
        (0.2, None),
        (0.1, None),
        (None, None),
    ]

    fits = [
        SliceFit("c", 0, 0.25, 1.479, 2, 0.1, 0),
        SliceFit("c", 1, 1.479, 2.5, 2, 0.2, 0),
    ]
    slopes_df = with_fitted_slopes(
        df, {"c": Profile("x", "y", Binning(step_fn.edges), statistic="none")}, fits
    )
    assert [slope for _, slope in collect_sorted_rows(slopes_df, "no", "c")] == [
        0.1,
        0.2,
        0,
        0,
        0,
    ]


def test_correction_chain_recovers_and_writes_known_slopes(spark, folder):
    true_slopes = {0.5: 0.1, -2.5: 0.3}
    rows = [
        (eta, rho + 0.5, u, area * (rho + 0.5) + 2 * u)
        for eta, area in true_slopes.items()
        for rho in range(4)
        for u in (1, 2, 3)
    ]
    edge_case_rows = [
        (1.5, 0.5, 1, 9),
        (0.5, 0.5, 1, NAN),
        (None, 0.5, 1, 9),
        (3, 1.5, 1, 9),
    ]
    signal_df = literal_table(
        spark, rows + edge_case_rows, "eta double, rho double, u double, iso double"
    )
    slices = Binning.from_edges([0, 1, 2, 3])
    rho_bins = Binning.equal(0, 4, 4)
    profiles = {
        "area": Profile("rho", "iso", slices, rho_bins),
        "scale": Profile("u", "iso - area * rho", slices, statistic="none"),
        "top": Profile("rho", "iso", slices, rho_bins, "contour100"),
        "hopeless": Profile("rho + 99", "iso", slices, rho_bins),
    }
    fits = collect_sorted_rows(
        derive_corrections(signal_df, profiles, folder),
        "correction",
        "slice_no",
        "n_points",
        "slope",
        "intercept",
    )
    expected = [
        *[("area", 0, 4, 0.1, 4), ("area", 2, 4, 0.3, 4)],
        *[("scale", 0, 12, 2, 0), ("scale", 2, 12, 2, 0)],
        *[("top", 0, 4, 0.1, 6), ("top", 2, 4, 0.3, 6)],
    ]
    assert fits == near(expected)

    corrections = read_correction_set(spark, f"{folder}/corrections.json")
    assert list(corrections) == ["area", "scale", "top"]
    assert corrections["area"] == StepFunction((0, 2, 3), (fits[0][3], fits[1][3]))
    assert (
        Path(folder, "area.csv").read_text()
        == f"value,eta_min,eta_max\n{fits[0][3]},0.0,1.0\n{fits[1][3]},2.0,3.0\n"
    )


def test_missing_column_in_last_correction_fails_before_any_spark_job(spark, folder):
    signal_df = spark.range(9).selectExpr("double(id) AS eta")
    slices = Binning.from_edges([0, 9])
    profiles = {
        "a": Profile("eta", "eta", slices, statistic="none"),
        "b": Profile("a", "absent", slices, statistic="none"),
    }
    with no_spark_job(spark), pytest.raises(MissingColumnError, match="absent"):
        derive_corrections(signal_df, profiles, folder)


def test_invalid_corrections_are_quarantined_and_valid_ones_are_parsed(spark, folder):
    def make_entry(name="ok", **overrides):
        return {
            "name": name,
            "data": {
                "nodetype": "binning",
                "flow": "clamp",
                "edges": [0, 1],
                "content": [5],
                **overrides,
            },
        }

    # The invalid entries and JSON bodies are synthetic test data.
    invalid_entries = [
        *(
            make_entry(edges=edges)
            for edges in ([1, 1], [0], [0, "1"], [False, True], None)
        ),
        *(make_entry(content=content) for content in ([], [None], [1, 2])),
        *[
            make_entry(flow="error"),
            make_entry(nodetype="category"),
            make_entry(name=None),
            make_entry(name=7),
            None,
            [],
        ],
    ]
    valid_body = json.dumps(
        {
            "schema_version": 2,
            "corrections": [
                *invalid_entries,
                make_entry(),
                make_entry(edges=[0, 1, 2], content=[6, 7]),
            ],
        }
    )
    bodies = [
        valid_body,
        None,
        "",
        valid_body[:-1],
        f"{valid_body} tail",
        "[]",
        valid_body.replace('version": 2', 'version": "2"'),
        "[" * 10**5,
    ]
    bins_df = parse_correction_bins(
        literal_table(spark, enumerate(bodies), "set_id bigint, body string"), folder
    )
    assert collect_sorted_rows(bins_df) == [
        (0, 14, "ok", 0, 0, 1, 5),
        (0, 15, "ok", 0, 0, 1, 6),
        (0, 15, "ok", 1, 1, 2, 7),
    ]
    quarantined = collect_sorted_rows(
        spark.read.parquet(folder).where("reason != ''"), "set_id", "correction_no"
    )
    assert quarantined == [(0, i) for i in range(len(invalid_entries))] + [
        (i, None) for i in range(1, len(bodies))
    ]


def test_100k_groups_are_fitted_on_executors(spark):
    points_df = spark.range(200_000).selectExpr(
        "id div 2 AS slope", "id % 2 + 1 AS x", "slope * x AS y"
    )
    fits_df = fit_model(points_df, ["slope"], "y = A1 * x")
    assert "LocalTableScan" not in physical_plan(fits_df)
    assert (
        fits_df.where(
            "converged AND abs(a1 - slope) <= 1e-9 * slope AND a1_err = 0"
        ).count()
        == 100_000
    )


def test_unconverged_fit_is_written_to_failure_report(spark, folder):
    fits_df = fit_model(
        points(spark, steep=[(x, x**3) for x in range(1, 6)]),
        ["name"],
        "y = pow(x, A1)",
        max_steps=2,
    )
    assert report_failures(fits_df, folder).count() == 1
    assert collect_sorted_rows(
        spark.read.csv(folder, header=True), "name", "converged"
    ) == [("steep", "false")]


def test_parameters_are_written_with_standard_errors_and_skipped_fits_are_reported(
    spark, folder
):
    df = literal_table(
        spark, [(0.5, 1, 3), (0.5, 2, 5)], "eta double, a double, b double"
    )
    profiles = dict.fromkeys(
        ("flat", "curved"),
        Profile("a", "b", Binning.from_edges([0, 1, 2]), statistic="none"),
    )
    derive_corrections(
        df,
        profiles,
        folder,
        {"flat": "y = A1", "curved": "y = A1 + A2 * x + A3 * x * x"},
    )
    parameters_df = read_parameters(spark, folder).where("correction = 'flat'")
    assert collect_sorted_rows(
        parameters_df, "fit", "parameter", "value", "err"
    ) == near([("line", "A1", 2, None), ("line", "A2", 1, None), ("model", "A1", 4, 1)])
    skipped_fits = [
        "curved,0,model",
        "curved,1,line",
        "curved,1,model",
        "flat,1,line",
        "flat,1,model",
    ]
    _, *report_lines = Path(folder, "fits", "failures.csv").read_text().splitlines()
    assert report_lines == [f"{fit},too few points" for fit in skipped_fits]
