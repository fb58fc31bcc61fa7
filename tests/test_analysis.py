"""Tests for config-driven analyses: stage execution, completion markers and files passed between stages."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from cutsmith.__main__ import main
from cutsmith.operators.columns import MissingColumnError
from cutsmith.operators.corrections import load_step_functions
from cutsmith.operators.working_points import WorkingPoints
from cutsmith.plans.analysis import StageRun, run_stages
from cutsmith.plans.identification import select_electrons
from cutsmith.plans.preparation import prepare_datasets
from cutsmith.queries import analysis, analysis_sql, calibration_sql, preparation_sql
from cutsmith.settings import decode_config, standard_settings
from cutsmith.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    near,
    no_spark_job,
    collect_sorted_rows,
    run_sql,
)


def note_settings(context):
    if context.inputs.get("options", {}).get("crash"):
        Path(context.folder).mkdir(parents=True)
        raise RuntimeError("stopped midway")
    Path(context.folder).mkdir(parents=True, exist_ok=True)
    return (
        Path(context.folder).name,
        context.settings.train_ratio,
        context.settings.split_seed,
    )


RECORD_SETTINGS_STEP = {"function": f"{__name__}:note_settings"}


def test_stage_settings_override_global_settings_and_skipped_stages_do_not_run(
    spark, folder
):
    stages = {
        "second": {**RECORD_SETTINGS_STEP, "train_ratio": 0.5},
        "calibrate": {"skip": True},
        "first": RECORD_SETTINGS_STEP,
    }
    results = run_stages(
        spark, {"output": folder, "train_ratio": 0.6, "stages": stages}
    )
    assert list(results.items()) == [
        ("second", ("run-0001", 0.5, 42)),
        ("first", ("run-0001", 0.6, 42)),
    ]


@pytest.mark.parametrize(
    ("last_stage", "complaint"),
    [
        ({"plot": {"skip": True}}, "unknown stage 'plot'"),
        ({"train": {"tragets": [0.9]}}, "unknown settings: tragets"),
        ({"prepare": {"regions": ["Forward"]}}, "regions must be"),
        ({"prepare": {"reweight_to": "data"}}, "reweight_to must be"),
        ({"calibrate": {"correction_models": {"c_e": "A1 * x"}}}, "must have the form"),
        (
            {"calibrate": {"correction_models": {"c_x": "y = A1 * x"}}},
            "not a correction",
        ),
    ],
)
def test_invalid_config_is_rejected_before_any_stage_runs(
    spark, folder, last_stage, complaint
):
    with pytest.raises(ValueError, match=complaint):
        run_stages(
            spark,
            {"output": folder, "stages": {"note": RECORD_SETTINGS_STEP, **last_stage}},
        )
    assert not Path(folder).exists()


def test_failed_stage_keeps_marker_on_last_successful_run(spark, folder):
    run_stages(spark, {"output": folder, "stages": {"note": RECORD_SETTINGS_STEP}})
    with pytest.raises(RuntimeError):
        run_stages(
            spark,
            {
                "output": folder,
                "stages": {
                    "note": {**RECORD_SETTINGS_STEP, "options": {"crash": True}}
                },
            },
        )
    assert Path(folder, "note", "DONE").read_text() == "run-0001\n"
    resumed = [
        run_stages(
            spark,
            {
                "output": folder,
                "stages": {"note": {**RECORD_SETTINGS_STEP, "resume": True}},
            },
        )
        for _ in range(2)
    ]
    assert [result["note"][0] for result in resumed] == ["run-0002", "run-0003"]


def test_skipping_upstream_stage_with_missing_output_raises(spark, folder):
    with no_spark_job(spark), pytest.raises(
        FileNotFoundError, match="stage 'calibrate' has no finished files"
    ):
        run_stages(
            spark,
            {"output": folder, "stages": {"calibrate": {"skip": True}, "prepare": {}}},
        )


def test_preparation_fails_fast_on_missing_column(spark, plain_dir, folder):
    tables = Tables(spark, plain_dir)
    settings = standard_settings()
    electrons_df = tables.electrons.drop("ooemoop")
    corrections = dict.fromkeys(settings.corrections)
    with no_spark_job(spark), pytest.raises(MissingColumnError, match="ooemoop"):
        prepare_datasets(
            electrons_df, tables.sample_catalog, corrections, settings, folder
        )


def test_config_formats_decode_identically():
    pytest.importorskip("yaml")
    files = {
        "a.toml": "[stages.train]\nskip = true",
        "a.json": '{"stages": {"train": {"skip": true}}}',
        "a.yml": "stages: {train: {skip: True}}",
    }
    assert all(
        decode_config(text, name) == {"stages": {"train": {"skip": True}}}
        for name, text in files.items()
    )


def test_prepares_sample_folders_with_file_limit_and_region_on_derived_variable(
    spark, tmp_path, folder
):
    for sample, status in (("peak", 1.0), ("jets", 0.0)):
        (tmp_path / sample).mkdir()
        for file_index in range(3):
            pdf = pd.DataFrame(
                {
                    "status": status,
                    "pt": [5.0, 20, 30, 40],
                    "eta": 0.0,
                    "Pileup.nPU": file_index,
                }
            )
            pdf.to_parquet(tmp_path / sample / f"output_{file_index}.parquet")
    config = {
        "output": folder,
        "sample_folders": str(tmp_path),
        "sample_catalog": {"signal": {"peak": 2}, "background": {"jets": 1}},
        "max_files": {"peak": 2},
        "corrections": {},
        "variables": {"npu": "`Pileup.nPU`", "energy": "pt * cosh(eta)"},
        "region_definitions": {"hard": "energy > 25"},
        "regions": ["hard"],
        "stages": {"prepare": {"reweight_to": "none", "train_ratio": 0.5}},
    }
    prepared_df = run_stages(spark, config)["prepare"]
    assert collect_sorted_rows(prepared_df.groupBy("cls", "weight", "npu").count()) == [
        *(("background", 1, npu, 2) for npu in range(3)),
        *(("signal", 2, npu, 2) for npu in range(2)),
    ]
    split_sizes = pd.read_csv(f"{folder}/prepare/run-0001/split_summary.csv")
    assert split_sizes[["cls", "n_train", "n_valid"]].values.tolist() == [
        ["background", 3, 3],
        ["signal", 2, 2],
    ]


def test_stage_can_start_from_existing_prepared_table(spark, plain_dir, folder):
    path = f"{plain_dir}/prepared_electrons.parquet"
    stages = {"inspect": {"regions": ["Endcap"], "inspected": {"eta": [-9, 9, 1]}}}
    histograms_df = run_stages(
        spark, {"output": folder, "prepared": path, "stages": stages}
    )["inspect"]
    expected = (
        pd.read_parquet(path).query("region == 'Endcap'").groupby("cls").eta.count()
    )
    assert collect_sorted_rows(histograms_df, "cls", "n") == list(expected.items())
    written = pd.read_parquet(f"{folder}/inspect/run-0001/histograms/region=Endcap")
    assert dict(zip(written.cls, written.n)) == expected.to_dict()


def test_global_max_files_overrides_stored_catalog_limits(spark, plain_dir):
    inputs = {"sample_catalog": f"{plain_dir}/sample_catalog.parquet", "max_files": 7}
    assert collect_sorted_rows(
        StageRun(spark, "", standard_settings(), inputs)
        .catalog()
        .select("max_files")
        .distinct()
    ) == [(7,)]


def test_standard_analysis_is_reproducible_and_matches_metrics_recomputed_from_output(
    spark, plain_dir, tmp_path, folder
):
    inputs = {
        name: f"{plain_dir}/{name}.parquet"
        for name in ("electrons", "sample_catalog", "cut_variables")
    }
    (tmp_path / "analysis.json").write_text(json.dumps({"output": folder, **inputs}))
    main(["analyse", str(tmp_path / "analysis.json")])
    assert sorted(path.parent.name for path in Path(folder).glob("*/DONE")) == [
        "calibrate",
        "prepare",
        "train",
        "validate",
    ]

    prepared = pd.read_parquet(f"{folder}/prepare/run-0001/splits")
    assert {
        *pd.read_parquet(inputs["electrons"]).columns,
        "c_rho",
        "esc",
        "weight",
    } <= set(prepared.columns)
    split_sizes = (
        run_sql(preparation_sql.ORDERED_SPLIT, plain_dir)
        .to_pandas()
        .value_counts(["region", "cls", "split"])
    )
    working_points = analysis.run_analysis(spark, plain_dir).collect()
    assert len(working_points) == 2 * (4 + 4 + 1)
    for point in working_points:
        if point.source == "default":
            limits = standard_settings().default_working_points[point.region][point.wp]
            windows = {name: (-1e30, limit) for name, limit in limits.items()}
        else:
            entries = json.loads(
                Path(
                    folder, "train", "run-0001", point.source, f"{point.region}.json"
                ).read_text()
            )
            windows = entries[point.wp]["window_cuts"]
        for cls, n, eff in (
            ("signal", point.n_signal, point.eff_s),
            ("background", point.n_background, point.eff_b),
        ):
            rows = prepared[
                (prepared.region == point.region)
                & (prepared.split == "valid")
                & (prepared.cls == cls)
            ]
            passes = pd.concat(
                [rows[name].between(*window) for name, window in windows.items()],
                axis=1,
            ).all(axis=1)
            assert n == len(rows) == split_sizes[point.region, cls, "valid"]
            assert eff == near(rows.weight[passes].sum() / rows.weight.sum())


def test_resume_after_calibration_matches_uninterrupted_run(spark, data_dir):
    assert_same_rows(
        analysis.resume_analysis(spark, data_dir),
        run_sql(analysis_sql.RESUME_ANALYSIS, data_dir),
    )


def test_example_analysis_meets_target_efficiencies_on_validation_split(
    spark, plain_dir
):
    working_points = analysis.run_custom_analysis(spark, plain_dir).collect()
    assert {(point.region, point.source) for point in working_points} == {
        (region, source)
        for region in ("Central", "Forward", "All")
        for source in ("shape", "full", "calo")
    }
    for point in working_points:
        assert point.eff_s == pytest.approx(
            int(point.wp.removeprefix("WP")) / 100, abs=0.1
        )
        assert point.eff_b < point.eff_s and abs(point.signal_pull) < 4


def test_calibration_uses_only_current_rows_after_each_merge(spark, data_dir):
    expected = run_sql(analysis_sql.RECALIBRATE_AFTER_RERUNS, data_dir)
    assert_same_rows(analysis.recalibrate_after_reruns(spark, data_dir), expected)


def test_linear_and_model_fits_match_least_squares_reference(spark, data_dir):
    powers = {"c_rho": [1, 2], "c_e": [1], "ea": [1, 0, 2], "scale": [1, 0.5]}
    expected = []
    points = run_sql(calibration_sql.CORRECTION_RESIDUALS, data_dir).to_pandas()
    for (name, slice_no), group in points.groupby(["correction", "slice_no"]):
        for fit, exponents in (
            ("line", [1, 0]),
            ("model", powers.get(name) or powers[name[3:]]),
        ):
            design = group.x.to_numpy()[:, None] ** exponents
            dof = len(group) - len(exponents)
            pseudoinverse = np.linalg.pinv(design)
            coeffs = pseudoinverse @ group.y
            errors = np.sqrt(
                ((group.y - design @ coeffs) ** 2).sum()
                / max(dof, 1)
                * (pseudoinverse**2).sum(axis=1)
            )
            for i in range(len(exponents) if dof >= 0 else 0):
                estimates = [
                    pytest.approx(estimate, rel=1e-6, abs=1e-10)
                    for estimate in (coeffs[i], errors[i])
                ]
                value, err = estimates if dof else (estimates[0], None)
                expected.append(
                    (name, slice_no, fit, f"A{i + 1}", len(group), value, err)
                )
    assert (
        collect_sorted_rows(
            analysis.fit_correction_models(spark, data_dir).drop("eta_min", "eta_max")
        )
        == expected
    )


def test_cut_shapes_match_validation_split_histograms(spark, plain_dir):
    shapes = analysis.trained_cut_shapes(spark, plain_dir).toPandas().sort_values("bin")
    validation = (
        pd.read_parquet(f"{plain_dir}/prepared_electrons.parquet")
        .query("split == 'valid'")
        .fillna({"weight": 1})
    )
    cuts = shapes.groupby(["region", "tag", "wp", "variable"])
    assert cuts.ngroups == 2 * 4 * len(
        pd.read_parquet(f"{plain_dir}/cut_variables.parquet")
    )
    for (region, _, _, variable), cut_shape in cuts:
        for cls, rows in (
            validation[validation.region == region]
            .dropna(subset=variable)
            .groupby("cls")
        ):
            edges = standard_settings().inspected[variable].edges
            density, _ = np.histogram(
                rows[variable], edges, weights=rows.weight, density=True
            )
            assert cut_shape[f"density_{cls}"].to_numpy() == pytest.approx(
                density, abs=1e-9
            )


def test_training_report_uses_binning_of_each_variable_set(spark, plain_dir, folder):
    variable_sets = {
        tag: {"hovere": {"direction": "less", "binning": [0, 1, n]}}
        for tag, n in (("coarse", 2), ("fine", 5))
    }
    stage = {
        "regions": ["Barrel"],
        "targets": [0.9, 0.8],
        "training_report": True,
        "cut_variables": variable_sets,
    }
    config = {
        "output": folder,
        "prepared": f"{plain_dir}/prepared_electrons.parquet",
        "stages": {"train": stage},
    }
    trained = run_stages(spark, config)["train"].toPandas()
    shapes = pd.read_parquet(f"{folder}/train/run-0001/cut_shapes").astype(
        {"tag": str, "region": str}
    )
    assert shapes.merge(trained).value_counts("tag").to_dict() == {
        "coarse": 4,
        "fine": 10,
    }
    roc = pd.read_csv(f"{folder}/train/run-0001/fine/Barrel.roc.csv")
    assert roc.wp.tolist() == ["WP80", "WP90"] and roc.eff_b.is_monotonic_increasing


@pytest.fixture
def sample_folder(tmp_path):
    (tmp_path / "peak").mkdir()
    for file_index in range(3):
        pdf = pd.DataFrame(
            {"status": 1.0, "pt": np.arange(10.0) + 20 + 10 * file_index, "eta": 0.0}
        )
        pdf.to_parquet(tmp_path / "peak" / f"output_{file_index}.parquet")
    return tmp_path


def test_unshuffled_split_assigns_last_fifth_to_validation(
    spark, sample_folder, folder
):
    config = {
        "output": folder,
        "sample_folders": str(sample_folder),
        "sample_catalog": {"signal": {"peak": 1}},
        "stages": {
            "prepare": {
                "corrections": {},
                "variables": {},
                "reweight_to": "none",
                "shuffle": False,
            }
        },
    }
    validation_df = run_stages(spark, config)["prepare"].where("split = 'valid'")
    assert collect_sorted_rows(validation_df, "pt") == [(pt,) for pt in range(44, 50)]


def test_selected_electrons_are_partitioned_by_sample_and_keep_all_columns(
    spark, plain_dir, folder
):
    tables = Tables(spark, plain_dir)
    settings = standard_settings()
    working_points = WorkingPoints.from_upper_limits(
        spark, "mine", {"Barrel": {"loose": {"hovere": 0.1}}}
    )
    select_electrons(
        tables.electrons,
        load_step_functions(tables.corrections),
        working_points,
        settings,
        folder,
    )
    expected = pd.read_parquet(tables.path("electrons")).query(
        "abs(eta) < 1.442 and hovere <= 0.1"
    )
    expected = expected.set_index("row_id").sort_index().drop(columns="written_at")
    written = (
        pd.read_parquet(folder)
        .astype({"sample_name": str})
        .set_index("row_id")
        .sort_index()
    )
    assert (
        len(list(Path(folder).glob("sample_name=*"))) == expected.sample_name.nunique()
    )
    assert {"written_at", *settings.variables, *settings.corrections} <= set(
        written.columns
    )
    pd.testing.assert_frame_equal(written[expected.columns], expected)
