"""Run the configured analysis stages in order, with each stage reading the output of earlier stages.

Each stage run writes to a new folder, ``<output>/<stage>/run-NNNN``. The ``<output>/<stage>/DONE`` marker points to
that folder only after all files are written, so a failed stage leaves the previous result in use.
"""

import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from string import Formatter
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cutsmith.functions.binning import Binning
from cutsmith.functions.sql import is_in
from cutsmith.operators.columns import require_columns, with_columns
from cutsmith.operators.selection import (
    SIGNAL,
    limit_files_per_sample,
    max_files_per_sample,
)
from cutsmith.operators.validation import HeldOut
from cutsmith.operators.working_points import WorkingPoints
from cutsmith.plans import calibration, frontier, preparation, training, validation
from cutsmith.plans.identification import default_points
from cutsmith.plans.inner_test import write_inner_test
from cutsmith.plans.training_report import write_training_report
from cutsmith.runtime import collect_bounded, literal_table
from cutsmith.settings import Settings, decode_config, standard_settings
from cutsmith.sources import files, wp_files
from cutsmith.sources.correction_files import read_correction_set
from cutsmith.sources.flat_table import read_electrons, table_path
from cutsmith.sources.sample_folders import list_produced_files, read_sample_folders
from cutsmith.sources.splits import read_splits
from cutsmith.sources.tables import CATALOG_SCHEMA, CUT_VARIABLES_SCHEMA, write_table

log = logging.getLogger(__name__)

STANDARD_STAGES = ("calibrate", "prepare", "train", "validate")
# Config keys that describe the input data. All other keys belong to `Settings`.
INPUT_KEYS = (
    "electrons",
    "sample_folders",
    "sample_catalog",
    "max_files",
    "cut_variables",
    "correction_set",
    "prepared",
    "options",
)


@dataclass(frozen=True)
class StageRun:
    """A stage's settings, inputs and output ``folder``, with access to the output of upstream stages."""

    spark: SparkSession
    output: str
    settings: Settings
    inputs: Mapping[str, Any]
    folder: str = ""

    def folder_of(self, stage: str) -> str:
        """Return the output folder of a stage's latest completed run."""
        marker = f"{_stage_root(self.output, stage)}/DONE"
        if not files.exists(self.spark, marker):
            raise FileNotFoundError(
                f"stage {stage!r} has no finished files in {self.output}; run it first"
            )
        return f"{_stage_root(self.output, stage)}/{files.read_text(self.spark, marker).strip()}"

    def electrons(self) -> DataFrame:
        """Read catalogued samples from ``sample_folders`` if set, else the ``electrons`` table or production folder.

        When files can be identified by folder or name, file limits are applied to the listing, so excluded files are
        never opened.
        """
        if "sample_folders" in self.inputs:
            catalog = collect_bounded(self.catalog(), "samples")
            file_limits = (
                max_files_per_sample(catalog) if self.settings.cap_files else {}
            )
            samples = {row.sample_name for row in catalog}
            return read_sample_folders(
                self.spark, self.inputs["sample_folders"], samples, file_limits
            )
        path = table_path(self.spark, self._input("electrons"))
        df = read_electrons(self.spark, path)
        if (
            self.settings.cap_files
            and (listing := list_produced_files(self.spark, path)) is not None
        ):
            return limit_files_per_sample(
                df,
                listing,
                max_files_per_sample(collect_bounded(self.catalog(), "samples")),
            )
        return df

    def catalog(self) -> DataFrame:
        """Load ``sample_catalog`` from a Parquet path or a mapping of weights by class and sample.

        ``max_files``, either a single limit or one per sample, overrides the catalog's file limits.
        """
        source = self._input("sample_catalog")
        max_files = self.inputs.get("max_files")
        if isinstance(source, str):
            catalog = self.spark.read.schema(CATALOG_SCHEMA).parquet(source)
        else:
            rows = [
                (name, cls, weight, None)
                for cls, weights in source.items()
                for name, weight in weights.items()
            ]
            catalog = literal_table(self.spark, rows, CATALOG_SCHEMA)
        if isinstance(max_files, Mapping):
            limits_df = literal_table(
                self.spark, max_files.items(), "sample_name string, max_files int"
            )
            return catalog.drop("max_files").join(limits_df, "sample_name", "left")
        return (
            catalog
            if max_files is None
            else with_columns(catalog, max_files=str(int(max_files)))
        )

    def cut_variables(self) -> DataFrame:
        """Load ``cut_variables`` from a Parquet path or an inline mapping.

        The mapping gives ``direction``, ``min`` and ``max`` by tag and variable.
        """
        source = self._input("cut_variables")
        if isinstance(source, str):
            return self.spark.read.schema(CUT_VARIABLES_SCHEMA).parquet(source)
        rows = [
            (tag, variable, cut["direction"], cut.get("min"), cut.get("max"))
            for tag, cuts in source.items()
            for variable, cut in cuts.items()
        ]
        return literal_table(self.spark, rows, CUT_VARIABLES_SCHEMA)

    def cut_binnings(self) -> dict[tuple[str, str], Binning]:
        """Return the ``binning`` for each (tag, variable) in ``cut_variables``, falling back to ``inspected``."""
        source = self._input("cut_variables")
        binnings = {}
        for tag, variable in collect_bounded(
            self.cut_variables().select("tag", "variable"), "cut variables"
        ):
            if not isinstance(source, str) and "binning" in source[tag][variable]:
                binnings[tag, variable] = Binning.from_config(
                    source[tag][variable]["binning"]
                )
            elif variable in self.settings.inspected:
                binnings[tag, variable] = self.settings.inspected[variable]
            else:
                log.warning(
                    "cut variable %s of %s has no binning, so its shape is not reported",
                    variable,
                    tag,
                )
        return binnings

    def prepared(self) -> DataFrame:
        """Read the configured regions from the ``prepared`` table, falling back to the 'prepare' stage's output."""
        if "prepared" in self.inputs:
            df = self.spark.read.parquet(self.path(self.inputs["prepared"]))
        else:
            df = read_splits(
                self.spark, f"{self.folder_of('prepare')}/{preparation.SPLITS}"
            )
        return df.filter(is_in("region", self.settings.regions))

    def working_points(self, regions: Sequence[str]) -> WorkingPoints:
        """Load the ``wp_sources`` working points for the given regions and union them with the defaults."""
        paths = {
            (source, region): self.path(template, region=files.file_name(region))
            for source, template in self.settings.wp_sources.items()
            for region in regions
        }
        loaded_df = wp_files.read_files(self.spark, paths).drop(
            "thresholds", "metadata"
        )
        return WorkingPoints.of(
            loaded_df.unionByName(default_points(self.spark, self.settings).table)
        )

    def path(self, template: str, **values: str) -> str:
        """Format a path template with ``values``, resolving any remaining ``{<stage>}`` to that stage's folder."""
        stages = {
            name
            for _, name, _, _ in Formatter().parse(template)
            if name and name not in values
        }
        return template.format(
            **values, **{stage: self.folder_of(stage) for stage in stages}
        )

    def _input(self, key: str) -> Any:
        if key not in self.inputs:
            raise ValueError(f"the configuration does not say where {key!r} is")
        return self.inputs[key]


Stage = Callable[[StageRun], DataFrame | None]


def calibrate(run: StageRun) -> DataFrame:
    """Fit and publish the corrections."""
    signal_df = preparation.classified(
        run.electrons(), run.catalog(), run.settings, [SIGNAL]
    )
    models = run.settings.correction_models
    max_evaluations = run.settings.max_fit_evaluations
    return calibration.derive_corrections(
        signal_df, run.settings.corrections, run.folder, models, max_evaluations
    )


def prepare(run: StageRun) -> DataFrame:
    """Write the training and validation sets, corrected with ``correction_set`` or else the 'calibrate' output."""
    corrections = dict.fromkeys(run.settings.corrections)
    if corrections or "correction_set" in run.inputs:
        template = run.inputs.get(
            "correction_set", f"{{calibrate}}/{calibration.CORRECTION_SET}"
        )
        corrections |= read_correction_set(run.spark, run.path(template))
    return preparation.prepare_datasets(
        run.electrons(), run.catalog(), corrections, run.settings, run.folder
    )


def inspect(run: StageRun) -> DataFrame:
    """Compute histograms of the prepared data."""
    return preparation.inspect_distributions(run.prepared(), run.settings, run.folder)


def train(run: StageRun) -> DataFrame:
    """Train working points that minimize background efficiency."""
    return _train_with(training.train_working_points, run)


def train_genetic(run: StageRun) -> DataFrame:
    """Train working points using a tuned genetic search."""
    return _train_with(training.train_genetic_working_points, run)


def train_frontier(run: StageRun) -> DataFrame:
    """Store the best cuts across all signal efficiencies using a single, target-independent search."""
    return frontier.train_frontier(
        run.prepared(), run.cut_variables(), run.settings, run.folder
    )


def look_up_cuts(run: StageRun) -> DataFrame:
    """Write the cuts for ``targets`` from the 'train_frontier' output, without reading electron data."""
    frontier_df = frontier.read_frontier(run.spark, run.folder_of("train_frontier"))
    return write_table(
        frontier.cuts_for_targets(frontier_df, run.settings.targets),
        f"{run.folder}/cuts",
    )


def validate(run: StageRun) -> DataFrame:
    """Validate the ``wp_sources`` and default working points in the regions that have data."""
    prepared_df = run.prepared()
    require_columns(
        prepared_df, run.settings.validation_reweighting, "validation_reweighting"
    )
    holdout = HeldOut.of(prepared_df, run.settings.regions)
    reports = validation.write_reports(
        holdout, run.working_points(holdout.regions), run.settings, run.folder
    )
    return reports["roc_points"]


BUILT_IN_STAGES: Mapping[str, Stage] = {
    stage.__name__: stage
    for stage in (
        calibrate,
        prepare,
        inspect,
        train,
        train_genetic,
        train_frontier,
        look_up_cuts,
        validate,
    )
}


def run_analysis(spark: SparkSession, config_path: str) -> dict[str, DataFrame | None]:
    """Run the analysis defined in a TOML, JSON or YAML config file; see ``run_stages``."""
    return run_stages(
        spark, decode_config(files.read_text(spark, config_path), config_path)
    )


def run_stages(
    spark: SparkSession, config: Mapping[str, Any]
) -> dict[str, DataFrame | None]:
    """Run the configured ``stages`` in order and return their main results, keyed by stage name.

    Stage-level keys override global keys, which override the standard settings. ``skip`` skips a stage, ``resume``
    lets a trainer continue in the folder of its interrupted run, and ``function`` ("module:name") runs any function
    that takes a ``StageRun`` as a stage. All stages and settings are validated before the first stage starts.
    """
    global_config = {
        key: value for key, value in config.items() if key not in ("output", "stages")
    }
    planned_stages = []
    for name, overrides in config.get("stages", dict.fromkeys(STANDARD_STAGES)).items():
        stage_config = {**global_config, **(overrides or {})}
        stage = _find_stage(name, stage_config.pop("function", None))
        skip = stage_config.pop("skip", False)
        resume = stage_config.pop("resume", False)
        inputs = {
            key: stage_config.pop(key) for key in INPUT_KEYS if key in stage_config
        }
        settings = standard_settings().override(
            **{"cap_files": "max_files" in inputs, **stage_config}
        )
        if not skip:
            planned_stages.append(
                (
                    name,
                    stage,
                    resume,
                    StageRun(spark, config["output"], settings, inputs),
                )
            )

    results = {}
    for name, stage, resume, run in planned_stages:
        root = _stage_root(run.output, name)
        run_name = _next_run_name(spark, root, resume)
        log.info("stage %s writes to %s/%s", name, root, run_name)
        results[name] = stage(replace(run, folder=f"{root}/{run_name}"))
        files.write_text(spark, f"{root}/DONE", f"{run_name}\n")
    return results


def _train_with(trainer: Callable[..., DataFrame], run: StageRun) -> DataFrame:
    prepared_df = run.prepared()
    cut_variables = run.cut_variables()
    trained_cuts = trainer(prepared_df, cut_variables, run.settings, run.folder)
    if run.settings.training_report:
        write_training_report(
            prepared_df, trained_cuts, cut_variables, run.cut_binnings(), run.folder
        )
    if run.settings.inner_test:
        write_inner_test(
            prepared_df, trained_cuts, cut_variables, run.settings, run.folder
        )
    return trained_cuts


def _find_stage(name: str, function: str | None) -> Stage:
    if function:
        return pkgutil.resolve_name(function)
    if name not in BUILT_IN_STAGES:
        raise ValueError(
            f"unknown stage {name!r}: use one of {', '.join(BUILT_IN_STAGES)}, or name its function"
        )
    return BUILT_IN_STAGES[name]


def _stage_root(output: str, stage: str) -> str:
    return f"{output}/{files.file_name(stage)}"


def _next_run_name(spark: SparkSession, root: str, resume: bool) -> str:
    names = files.list_names(spark, root)
    last_run_no = max(
        (int(name.removeprefix("run-")) for name in names if name.startswith("run-")),
        default=0,
    )
    completed_run = (
        files.read_text(spark, f"{root}/DONE").strip() if "DONE" in names else None
    )
    was_interrupted = last_run_no > 0 and completed_run != f"run-{last_run_no:04d}"
    return f"run-{last_run_no if resume and was_interrupted else last_run_no + 1:04d}"
