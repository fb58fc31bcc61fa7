"""Build weighted training and validation sets from the flat electron table, and compare signal with background."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cutsmith.functions.binning import Axes
from cutsmith.functions.numeric import safe_divide, sum_where
from cutsmith.functions.sql import referenced_names, aliased_columns, quote, text
from cutsmith.operators.columns import define_variables, require_columns, with_columns
from cutsmith.operators.corrections import Corrections, apply_corrections
from cutsmith.operators.histograms import (
    combinations,
    densities,
    histograms,
    fill_missing_bins,
)
from cutsmith.operators.reweighting import (
    cell_columns,
    class_spectra,
    with_cells,
    with_factor,
)
from cutsmith.operators.selection import (
    BACKGROUND,
    CLASSES,
    SIGNAL,
    assign_regions,
    load_samples,
    select_classes,
)
from cutsmith.operators.splitting import split_rows, split_summary
from cutsmith.runtime import cached, collect_bounded
from cutsmith.settings import Settings
from cutsmith.sources import files
from cutsmith.sources.splits import write_splits
from cutsmith.sources.tables import write_table

SPLITS = "splits"


def with_id_variables(
    electrons: DataFrame, corrections: Corrections, settings: Settings
) -> DataFrame:
    """Add the correction factors and the derived variables."""
    return define_variables(
        apply_corrections(electrons, corrections), settings.variables
    )


def classified(
    electrons: DataFrame,
    catalog: DataFrame,
    settings: Settings,
    class_names: Sequence[str] = CLASSES,
) -> DataFrame:
    """Select electrons in the configured classes, applying per-sample file limits if ``cap_files`` is set."""
    select_fn = load_samples if settings.cap_files else select_classes
    return select_fn(
        electrons, catalog, {name: settings.classes[name] for name in class_names}
    )


def with_weights(
    df: DataFrame, selected_df: DataFrame, settings: Settings
) -> DataFrame:
    """Add each row's grid cell and ``weight``.

    The weight is the sample weight, multiplied by the cell's ratio for rows in the reweighted class. Ratios are
    computed from all electrons in ``selected_df``, including those outside every region.
    """
    if settings.reweight_to == "none":
        return with_columns(df, weight="sample_weight")
    grid = settings.reweight_grid
    spectra = class_spectra(
        with_cells(selected_df, grid), cell_columns(grid), "sample_weight"
    )
    factor_df = with_factor(
        with_cells(df, grid), spectra, settings.reweight_to, empty=1.0
    )
    return with_columns(factor_df, weight="sample_weight * factor").drop(
        "factor", "in_grid"
    )


def weighted_electrons(
    electrons: DataFrame, catalog: DataFrame, settings: Settings
) -> DataFrame:
    """Return one weighted row per electron, class and region, before the train/validation split."""
    selected_df = classified(electrons, catalog, settings)
    return with_weights(
        assign_regions(selected_df, settings.region_predicates), selected_df, settings
    )


def prepare_datasets(
    electrons: DataFrame,
    catalog: DataFrame,
    corrections: Corrections,
    settings: Settings,
    folder: str,
) -> DataFrame:
    """Apply corrections, derive variables, then select, split and reweight the electrons.

    Writes ``splits`` and their sizes, and returns the written rows. Split boundaries and reweighting ratios share one
    scan of a narrow projection. The full rows are then read once and written without a shuffle.
    """
    selection_sql = " ".join(
        [
            *settings.classes.values(),
            *settings.region_predicates.values(),
            *settings.reweight_grid,
        ]
    )
    derive_first = bool(
        referenced_names(selection_sql, [*corrections, *settings.variables])
    )
    derived_df = with_id_variables(electrons, corrections, settings)
    selected_df = classified(
        derived_df if derive_first else electrons, catalog, settings
    )
    region_df = assign_regions(selected_df, settings.region_predicates)
    if settings.reweight_to != "none":
        require_columns(selected_df, settings.reweight_grid, "reweight_grid")

    projection = dict.fromkeys(
        [
            "row_id",
            "cls",
            "sample_weight",
            *referenced_names(selection_sql, selected_df.columns),
        ]
    )
    with cached(selected_df.select(*map(quote, projection))) as narrow_df:
        seed = settings.split_seed if settings.shuffle else None
        ids = assign_regions(narrow_df, settings.region_predicates)
        split_df = split_rows(region_df, settings.train_ratio, seed, ids)
        prepared_df = with_weights(split_df, narrow_df, settings).drop(
            *cell_columns(settings.reweight_grid)
        )
    if not derive_first:
        # Adding the columns last keeps the joins narrow enough for whole-stage code generation.
        prepared_df = with_id_variables(prepared_df, corrections, settings)
    written_df = write_splits(prepared_df, f"{folder}/{SPLITS}")
    summary_df = split_summary(written_df)
    csv_rows = [summary_df.columns, *sorted(collect_bounded(summary_df, "regions"))]
    files.write_csv(electrons.sparkSession, f"{folder}/split_summary.csv", csv_rows)
    return written_df


def inspect_distributions(
    weighted_df: DataFrame, settings: Settings, folder: str
) -> DataFrame:
    """Write and return per-class histograms and densities of the inspected variables, partitioned by region."""
    groups = combinations(
        weighted_df.sparkSession, region=settings.regions, cls=CLASSES
    )
    return write_table(
        densities(weighted_df, groups, settings.inspected),
        f"{folder}/histograms",
        ["region"],
    )


def reweighting_closure(
    weighted_df: DataFrame, regions: Sequence[str], axes: Axes
) -> DataFrame:
    """Compute per-bin weight sums for background and for signal before and after reweighting.

    ``closure`` is the ratio of reweighted signal to background.
    """
    is_signal = f"cls = {text(SIGNAL)}"
    is_background = f"cls = {text(BACKGROUND)}"
    sums = {
        "signal_before": sum_where(is_signal, "sample_weight"),
        "signal_after": sum_where(is_signal, "weight"),
        "background": sum_where(is_background, "weight"),
    }
    histogram_df = histograms(weighted_df, ["region"], axes, **sums)
    dense_df = fill_missing_bins(
        combinations(weighted_df.sparkSession, region=regions), histogram_df, axes
    )
    return dense_df.select(
        "region",
        "variable",
        "bin",
        *sums,
        *aliased_columns(closure=safe_divide("signal_after", "background")),
    )
