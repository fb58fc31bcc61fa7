"""Apply working points to electrons that have not been prepared for training."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cutsmith.functions.sql import referenced_names, aliased_columns
from cutsmith.operators.columns import define_variables, get_required_definitions
from cutsmith.operators.corrections import Corrections
from cutsmith.operators.event_studies import FILE_KEY, newest_attempts
from cutsmith.operators.matching import build_ntuple, electron_fields
from cutsmith.operators.selection import assign_regions
from cutsmith.operators.validation import pass_counts
from cutsmith.operators.working_points import WorkingPoints, selected_rows
from cutsmith.plans.preparation import classified, with_id_variables
from cutsmith.settings import Settings
from cutsmith.sources.tables import BY_SAMPLE, write_table


def select_electrons(
    electrons: DataFrame,
    corrections: Corrections,
    points: WorkingPoints,
    settings: Settings,
    folder: str,
) -> DataFrame:
    """Write the corrected electrons that pass a working point for their region, partitioned by sample."""
    region_df = assign_regions(electrons, settings.region_predicates)
    return write_table(
        selected_rows(with_id_variables(region_df, corrections, settings), points),
        folder,
        BY_SAMPLE,
    )


def default_points(spark: SparkSession, settings: Settings) -> WorkingPoints:
    """Return the configured default working points, with their source set to 'default'."""
    return WorkingPoints.from_upper_limits(
        spark, "default", settings.default_working_points
    )


def apply_default_working_points(
    electrons: DataFrame, catalog: DataFrame, settings: Settings
) -> DataFrame:
    """Classify batch or streaming electrons and flag whether each passes its region's default working point."""
    points = default_points(electrons.sparkSession, settings)
    df = assign_regions(
        classified(electrons, catalog, settings), settings.region_predicates
    )
    return points.apply(
        define_variables(
            df, get_required_definitions(points.variables, settings.variables)
        )
    )


def default_efficiency_by_sample(
    events: DataFrame, catalog: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the default working point's efficiency on deduplicated events from each raw file's latest attempt.

    To avoid shuffling events, deduplication runs on the pass/fail results and stale attempts are filtered out after
    aggregation.
    """
    variables = default_points(events.sparkSession, settings).variables
    definitions = get_required_definitions(variables, settings.variables)
    sql = " ".join(
        [
            *variables,
            *definitions.values(),
            *settings.classes.values(),
            *settings.region_predicates.values(),
        ]
    )
    spec = replace(
        settings.ntuple, electron_fields=referenced_names(sql, electron_fields(events))
    )

    attempt_key = [*FILE_KEY, "attempt"]
    pass_flags = (
        apply_default_working_points(build_ntuple(events, spec), catalog, settings)
        .select(
            *attempt_key,
            "event_id",
            "electron_idx",
            "cls",
            "region",
            "sample_weight",
            "passes"
        )
        .distinct()
    )
    return (
        pass_counts(pass_flags, [*attempt_key, "cls", "region"], "sample_weight")
        .join(newest_attempts(events), attempt_key, "left_semi")
        .groupBy("sample_name", "cls", "region")
        .agg(
            *aliased_columns(
                n="sum(n)",
                n_passed="sum(n_passed)",
                eff="sum(n_passed) / sum(n)",
                passed_w="sum(passed_w)",
            )
        )
    )
