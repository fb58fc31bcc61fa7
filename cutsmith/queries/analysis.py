"""End-to-end analyses, each driven by a configuration file."""

import json
from collections import defaultdict
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cutsmith.functions.numeric import is_finite
from cutsmith.functions.sql import aliased_columns, number
from cutsmith.operators.columns import with_columns
from cutsmith.operators.validation import efficiencies, overtraining
from cutsmith.operators.working_points import OPEN_BOUND, POINT
from cutsmith.plans import (
    analysis,
    calibration,
    inner_test,
    production,
    training_report,
)
from cutsmith.queries.calibration import FITTED_LINE
from cutsmith.runtime import collect_bounded, new_scratch_path
from cutsmith.settings import load_preset, standard_settings
from cutsmith.sources import files
from cutsmith.sources.tables import Tables, write_table


def run_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate, prepare, train and validate, and compare the trained working points with the default ones."""
    results = _run_with_config(
        Tables(spark, data_dir), new_scratch_path(spark, "analysis")
    )
    return results["validate"].select(
        *POINT, "n_signal", "n_background", "eff_s", "eff_b"
    )


def resume_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run calibration only, resume from its output with that stage skipped, and summarise the prepared datasets."""
    tables = Tables(spark, data_dir)
    folder = new_scratch_path(spark, "analysis")
    _run_with_config(tables, folder, stages={"calibrate": {}})
    prepared = _run_with_config(
        tables, folder, stages={"calibrate": {"skip": True}, "prepare": {}}
    )["prepare"]
    mean_columns = {
        "mean_hovere": "hovere_fullcalibrated",
        "mean_ecal": "relecalisowithea_calibrated",
        "mean_hcal": "relhcalisowithea_calibrated",
    }
    return prepared.groupBy("region", "cls").agg(
        *aliased_columns(
            n_train="count_if(split = 'train')",
            n_valid="count_if(split = 'valid')",
            sum_w="sum(weight)",
        ),
        *aliased_columns(
            **{
                name: f"avg({column}) FILTER (WHERE {is_finite(column)})"
                for name, column in mean_columns.items()
            }
        ),
    )


def run_custom_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``presets/high_pt_example.toml``; return each working point's ROC point and its pull from the custom stage."""
    results = _run_with_config(
        Tables(spark, data_dir),
        new_scratch_path(spark, "analysis"),
        **load_preset("high_pt_example"),
    )
    pulls = (
        results["overtraining"]
        .filter("cls = 'signal'")
        .selectExpr(*POINT, "pull AS signal_pull")
    )
    roc = results["validate"].select(
        *POINT, "n_signal", "n_background", "eff_s", "eff_b"
    )
    return roc.join(pulls, list(POINT), "left")


def fit_correction_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate with the models in ``presets/correction_models.toml`` and return all fit parameters with their errors."""
    folder = new_scratch_path(spark, "analysis")
    _run_with_config(
        Tables(spark, data_dir), folder, **load_preset("correction_models")
    )
    parameters = calibration.read_parameters(
        spark, _completed_run_context(spark, folder).folder_of("calibrate")
    )
    return with_columns(parameters, n_points="int(n_points)")


def recalibrate_after_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge four batches of deliveries, the last one a replay, and recalibrate on the stored table after each batch."""
    tables = Tables(spark, data_dir)
    folder = new_scratch_path(spark, "reruns")
    calibrations = []
    for batch_no, batch_filter in enumerate(
        ("attempt < 2", "attempt > 2", "attempt = 2", "attempt < 2"), start=1
    ):
        production.merge_deliveries(
            tables.collisions.filter(batch_filter),
            f"{folder}/flat",
            standard_settings().ntuple,
        )
        fits = _run_with_config(
            tables,
            f"{folder}/analysis",
            electrons=f"{folder}/flat",
            stages={"calibrate": {}},
        )["calibrate"]
        calibrations.append(
            fits.selectExpr(
                f"{batch_no} AS batch_no", *FITTED_LINE[:5], "n_rows", *FITTED_LINE[5:]
            )
        )
    return reduce(DataFrame.union, calibrations)


def trained_cut_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training report: the held-out distributions of each trained variable, with its learned thresholds."""
    tables = Tables(spark, data_dir)
    folder = new_scratch_path(spark, "analysis")
    variable_sets = defaultdict(dict)
    binnings = load_preset("electron_id")["inspected"]
    for tag, variable, direction, min_value, max_value in collect_bounded(
        tables.cut_variables, "cut variables"
    ):
        variable_sets[tag][variable] = {
            "direction": direction,
            "min": min_value,
            "max": max_value,
            "binning": binnings[variable],
        }
    _run_with_config(
        tables,
        folder,
        prepared=_prepared_path_template(tables),
        cut_variables=variable_sets,
        stages={"train": {"training_report": True}},
    )
    return training_report.read_shapes(
        spark, _completed_run_context(spark, folder).folder_of("train")
    )


def train_with_inner_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the train split, and compare efficiencies and distributions with the remaining 20%."""
    tables = Tables(spark, data_dir)
    folder = new_scratch_path(spark, "analysis")
    _run_with_config(
        tables,
        folder,
        prepared=_prepared_path_template(tables),
        stages={"train": {"inner_test": True}},
    )
    return inner_test.read_inner_test(
        spark, _completed_run_context(spark, folder).folder_of("train")
    )


def cuts_for_any_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store each frontier once, then look up the cuts for signal efficiency targets in 1% steps."""
    tables = Tables(spark, data_dir)
    folder = new_scratch_path(spark, "analysis")
    stages = {
        "train_frontier": {},
        "look_up_cuts": {"targets": [percent / 100 for percent in range(1, 101)]},
    }
    cuts = _run_with_config(
        tables, folder, prepared=_prepared_path_template(tables), stages=stages
    )["look_up_cuts"]
    percent_expr = "int(round(100 * target)) AS target_percent"
    return cuts.selectExpr(
        "region",
        "tag",
        percent_expr,
        "variable",
        "threshold",
        "eff_s",
        "eff_b",
        "reached",
    )


def analyse_production(tables: Tables, production_dir: str) -> DataFrame:
    """Run the standard analysis on a production's output directory and return one row per validated cut.

    Each row has the cut window, the working point's efficiencies on the validation split and on all rows, and the
    region's row count, total weight and mean corrected H/E, which depend on every upstream stage.
    """
    folder = new_scratch_path(tables.spark, "analysis")
    validation_metrics = _run_with_config(tables, folder, electrons=production_dir)[
        "validate"
    ]
    context = _completed_run_context(tables.spark, folder)
    prepared = context.prepared()
    points = context.working_points(context.settings.regions)
    overall_metrics = efficiencies(prepared, points).select(
        *POINT, *aliased_columns(all_eff_s="eff_s", all_eff_b="eff_b")
    )
    mean_hovere = f"avg(hovere_fullcalibrated) FILTER (WHERE {is_finite('hovere_fullcalibrated')})"
    region_stats = prepared.groupBy("region").agg(
        *aliased_columns(
            n_rows="count(*)", sum_w="sum(weight)", mean_hovere=mean_hovere
        )
    )
    windows = aliased_columns(
        lo=f"nvl(lo, {number(-OPEN_BOUND)})", hi=f"nvl(hi, {number(OPEN_BOUND)})"
    )
    cuts = points.table.selectExpr(*POINT, "inline(cuts)").select(
        *POINT, "variable", *windows
    )
    validated = cuts.join(
        validation_metrics.select(*POINT, "n_signal", "n_background", "eff_s", "eff_b"),
        list(POINT),
    )
    return validated.join(region_stats, "region").join(overall_metrics, list(POINT))


def overtraining_stage(context: analysis.StageRun) -> DataFrame:
    """Custom stage that compares the configured working points on the train and validation splits."""
    comparison = overtraining(
        context.prepared(), context.working_points(context.settings.regions)
    )
    return write_table(comparison, f"{context.folder}/pulls")


def _prepared_path_template(tables: Tables) -> str:
    """Return the prepared table's path with braces escaped, for use as a path template in a configuration."""
    return tables.path("prepared_electrons").replace("{", "{{").replace("}", "}}")


def _completed_run_context(spark: SparkSession, folder: str) -> analysis.StageRun:
    """Create a context for reading the outputs of a completed standard analysis."""
    return analysis.StageRun(spark, folder, standard_settings(), {})


def _run_with_config(tables: Tables, folder: str, **own: Any) -> dict[str, DataFrame]:
    inputs = {
        name: tables.path(name)
        for name in ("electrons", "sample_catalog", "cut_variables")
    }
    files.write_text(
        tables.spark,
        f"{folder}/analysis.json",
        json.dumps({"output": folder, **inputs, **own}, indent=2),
    )
    return analysis.run_analysis(tables.spark, f"{folder}/analysis.json")
