"""Tests for working-point evaluation and validation reports, using hand-computed expected results."""

import csv
from pathlib import Path

import numpy as np
import pytest

from cutsmith.functions.binning import Binning
from cutsmith.operators import validation
from cutsmith.operators.columns import MissingColumnError
from cutsmith.operators.thresholds import name_targets, one_sided_thresholds
from cutsmith.operators.validation import HeldOut
from cutsmith.operators.working_points import (
    WORKING_POINTS_SCHEMA,
    WorkingPoints,
    selected_rows,
)
from cutsmith.plans.validation import (
    validate_working_points,
    write_reports,
    write_threshold_tables,
)
from cutsmith.runtime import literal_table
from cutsmith.settings import standard_settings
from cutsmith.sources.tables import CUT_VARIABLES_SCHEMA
from tests.support import NAN, assert_same_rows, near, no_spark_job, collect_sorted_rows

AXES = {"a": Binning.equal(0, 6, 2)}
BOX_CUTS = [("a", None, 1), ("b", -1e30, 1)]


def table(spark, *points):
    return literal_table(spark, points, WORKING_POINTS_SCHEMA)


def make_working_points(spark, **cuts):
    return WorkingPoints.of(
        table(
            spark, *(("s", "r", name, None, wp_cuts) for name, wp_cuts in cuts.items())
        )
    )


@pytest.fixture(scope="module")
def prepared(spark):
    rows = [
        ("r", "valid", "signal", None, a, b)
        for a, b in [(0, 0), (2, 0), (2, 0), (0, 2)]
    ]
    rows += [
        ("r", "valid", "background", 3, 0, 0),
        ("r", "valid", "background", -1, 2, NAN),
    ]
    rows += [("r", "train", "signal", 1, 0, 0), ("gap", "valid", "background", 1, 0, 0)]
    return literal_table(
        spark,
        rows,
        "region string, split string, cls string, weight double, a double, b double",
    )


def test_windows_are_inclusive_and_missing_values_fail_only_applied_cuts(spark):
    df = literal_table(
        spark,
        [("r", *row) for row in enumerate([0.1, 0.2, NAN, None])],
        "region string, no int, x double",
    )
    points = make_working_points(
        spark, below=[("x", None, 0.2)], above=[("x", 0.2, None)], uncut=[]
    )
    results = collect_sorted_rows(
        points.apply(df), "wp", "no", "passes", "passes_strict", "only_failed"
    )
    passes = (True, True, None)
    on_bound = (True, False, None)
    fails = (False, False, "x")
    assert [row[2:] for row in results] == [
        *[fails, on_bound, fails, fails],
        *[passes, on_bound, fails, fails],
        *[passes] * 4,
    ]
    passed_df = points.with_passed(df).selectExpr("explode(passed_points.wp)", "no")
    assert collect_sorted_rows(passed_df) == [row[:2] for row in results if row[2]]


def test_efficiency_curves_keep_empty_bins_and_return_null_for_undefined_errors(
    spark, prepared
):
    curves_df = validation.efficiency_curves(
        HeldOut.of(prepared), make_working_points(spark, box=BOX_CUTS), AXES
    )
    assert collect_sorted_rows(
        curves_df, "cls", "bin", "total_w", "eff", "err"
    ) == near(
        [
            ("background", 0, 2, 1.5, None),
            ("background", 1, 0, None, None),
            ("signal", 0, 4, 0.25, (0.25 * 0.75 / 4) ** 0.5),
            ("signal", 1, 0, None, None),
        ]
    )


def test_nminus1_curves_handle_removing_an_absent_cut_or_the_only_cut(spark, prepared):
    curves_df = validation.nminus1_curves(
        HeldOut.of(prepared),
        make_working_points(spark, box=BOX_CUTS, lone=BOX_CUTS[:1]),
        AXES,
    )
    assert collect_sorted_rows(
        curves_df.where("cls = 'signal' AND bin = 0"), "wp", "removed", "eff"
    ) == [
        ("box", "a", 0.75),
        ("box", "b", 0.5),
        ("lone", "a", 1),
        ("lone", "b", 0.5),
    ]


def test_reports_handle_working_points_without_cuts(spark, prepared):
    validation_set = HeldOut.of(prepared)
    points = make_working_points(spark, uncut=[])
    assert collect_sorted_rows(
        validation.roc_points(validation_set, points), "eff_s", "rejection"
    ) == [(1, 0)]
    assert validation.nminus1_distributions(validation_set, points, AXES).count() == 4
    assert (
        validation.cut_flows(validation_set, points).count()
        == validation.overlaps(validation_set, points).count()
        == 0
    )


def test_tightest_passed_working_point_has_lowest_target_efficiency(spark):
    targets = {"b": 0.9, "a": 0.9, "C": None, "d": NAN, "z": 0.5}
    points_df = table(
        spark,
        *(
            ("s", "r", wp, target, [("x", 0, target if wp in "abz" else 5)])
            for wp, target in targets.items()
        ),
    )
    df = literal_table(
        spark,
        [("r", x) for x in (0.1, 0.7, 3, 9)] + [("other", 0)],
        "region string, x double",
    )
    assert collect_sorted_rows(
        selected_rows(df, WorkingPoints.of(points_df)),
        "x",
        "n_passed",
        "passed",
        "tightest",
    ) == [
        (0.1, 5, "C,a,b,d,z", "z"),
        (0.7, 4, "C,a,b,d", "a"),
        (3, 2, "C,d", "C"),
    ]
    assert selected_rows(df, WorkingPoints.of(table(spark))).count() == 0


def test_reports_are_partitioned_by_region(spark, prepared, folder):
    axes = {"a": [0, 6, 2]}
    settings = standard_settings().override(
        monitored=axes, studied=axes, validation_reweighting={"a": 2}
    )
    points = WorkingPoints.of(
        table(
            spark,
            ("s", "r", "box", None, BOX_CUTS),
            ("s", "nowhere", "box", None, BOX_CUTS),
        )
    )
    roc_df = validate_working_points(prepared, points, settings, folder)["roc_points"]
    assert collect_sorted_rows(roc_df, "region", "eff_s", "eff_b") == [("r", 0.25, 1)]
    expected_reports = [
        "cut_distribution",
        "efficiency_curve",
        "nminus1_distribution",
        "nminus1_efficiency",
        "roc_points",
    ]
    assert (
        sorted(path.parent.name for path in Path(folder).glob("*/region=r"))
        == expected_reports
    )
    assert Path(folder, "thresholds", "r.csv").exists()
    assert Path(folder, "skipped_regions.csv").read_text() == "region\ngap\nnowhere\n"


def test_cut_on_unknown_column_fails_before_any_spark_job(spark, prepared, folder):
    points = make_working_points(spark, typo=[("A", 0, 1)])
    with no_spark_job(spark), pytest.raises(MissingColumnError, match="A"):
        validate_working_points(prepared, points, standard_settings(), folder)


def test_invalid_reweighting_settings_fail_before_any_spark_job(
    spark, prepared, folder
):
    points = make_working_points(spark, box=BOX_CUTS)
    for invalid_override in (
        {"validation_reweighted": "data"},
        {"validation_reweighted": "signal"},
    ):
        with pytest.raises(ValueError, match="one each"):
            standard_settings().override(**invalid_override)
    with no_spark_job(spark), pytest.raises(
        MissingColumnError, match="validation_reweighting"
    ):
        validate_working_points(
            prepared,
            points,
            standard_settings().override(validation_reweighting={"z": 2}),
            folder,
        )


def test_signal_reweighting_combines_explicit_binning_and_bin_counts(prepared):
    validation_set = HeldOut.of(prepared).reweighted(
        {"a": 2, "b": Binning.equal(0, 1, 1)}, target="background"
    )
    signal_rows = collect_sorted_rows(
        validation_set.rows.where("cls = 'signal'"), "a", "b", "weight"
    )
    assert signal_rows == [(0, 0, 3), (0, 2, 3), (2, 0, 0), (2, 0, 0)]


def test_threshold_table_escapes_special_characters_in_names(spark, folder):
    write_threshold_tables(
        table(spark, ('a,"b"', "x/y", "w\n1", None, [("v,1", 0, -1e30)])), folder
    )
    with open(Path(folder, "x%2Fy.csv"), newline="") as csv_file:
        header, row = csv.reader(csv_file)
    assert (
        header == ["variable", 'a,"b"/w\n1']
        and row[0] == "v,1"
        and float(row[1]) == -1e30
    )


def test_threshold_table_sorts_columns_numerically(spark, folder):
    points_df = make_working_points(
        spark, veto=[("a", 0, None)], WP100=[("b", 0, 0.03125)], WP9x1=BOX_CUTS, WP5=[]
    ).table
    write_threshold_tables(points_df, folder)
    assert (
        Path(folder, "r.csv").read_text()
        == "variable,s/WP9x1,s/WP100,s/veto\na,1.0000,,\nb,1.0000,0.0312,\n"
    )


def test_labels_round_half_up_in_python_and_spark(spark):
    labels = {0.995: "WP100", 0.575: "WP58", 0.57: "WP57", 0.285: "WP29", 0.0001: "WP0"}
    assert name_targets(labels) == {label: target for target, label in labels.items()}
    points_df = table(
        spark,
        *(
            ("s", "r", str(i), target, BOX_CUTS[:1])
            for i, target in enumerate([*labels, NAN, None])
        ),
    )
    actual = collect_sorted_rows(
        one_sided_thresholds(points_df, literal_table(spark, [], CUT_VARIABLES_SCHEMA)),
        "wp",
        "label",
    )
    assert [label for _, label in actual] == [*labels.values(), None, None]
    with pytest.raises(ValueError, match="different percentages"):
        name_targets([0.901, 0.899])


def test_nminus1_curves_match_row_level_results_with_many_points_and_cuts(
    spark, monkeypatch
):
    monkeypatch.setattr("cutsmith.operators.tally.LANES", 3)
    rng = np.random.default_rng(3)
    variables = [f"v{i}" for i in range(66)]
    values = rng.choice(
        [0, 1, 2, NAN], (60, len(variables)), p=[0.9, 0.08, 0.01, 0.01]
    ).tolist()
    schema = f"region string, cls string, weight double, {', '.join(f'{name} double' for name in variables)}"
    df = literal_table(
        spark,
        (("r", "signal", i, *row_values) for i, row_values in enumerate(values)),
        schema,
    )
    cuts = {
        f"w{i}": [(name, 0, i % 2) for name in variables[i : 2 * i]] for i in range(7)
    }
    points = make_working_points(
        spark, all=[(name, None, 1) for name in variables], **cuts
    )

    curves_df = validation.nminus1_curves(
        HeldOut(df, ("r",), ()), points, {"weight": Binning.equal(0, 60, 1)}
    )
    results_pdf = (
        points.apply(df).select("wp", "weight", "passes", "only_failed").toPandas()
    )
    assert collect_sorted_rows(
        curves_df.where("cls = 'signal'"), "wp", "removed", "passed_w"
    ) == sorted(
        (wp, name, group.weight[group.passes | (group.only_failed == name)].sum())
        for wp, group in results_pdf.groupby("wp")
        for name in variables
    )


def test_write_reports_scans_input_once(spark, prepared, folder):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    validation_set = HeldOut.of(prepared)
    points = make_working_points(spark, box=BOX_CUTS, lone=BOX_CUTS[:1])
    instrumented_set = HeldOut(
        validation_set.rows.mapInArrow(count_rows, validation_set.rows.schema),
        validation_set.regions,
        (),
    )
    settings = standard_settings().override(
        monitored={"a": [0, 6, 2]}, studied={"a": [0, 3, 3], "b": [0, 3, 3]}
    )
    reports = write_reports(instrumented_set, points, settings, folder)
    assert rows_read.value == 6
    assert_same_rows(
        reports["nminus1_efficiency"],
        validation.nminus1_curves(validation_set, points, settings.monitored),
    )
    assert_same_rows(
        reports["cut_distribution"],
        validation.cut_distributions(validation_set, points, settings.studied),
    )
